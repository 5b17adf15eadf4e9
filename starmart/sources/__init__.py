"""Data sources and sinks: CSV exports, Parquet folders and the warehouse."""
