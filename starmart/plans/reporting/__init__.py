"""Dashboard reporting: indicators, trends, breakdowns and supplier rankings."""
