"""Data sources and sinks: Parquet folders, crawler dumps and relational databases."""
