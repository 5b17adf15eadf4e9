"""Full loads that build the five star schema tables from the four text exports."""
