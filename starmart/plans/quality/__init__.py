"""Data quality checks for raw exports and stored tables."""
