"""Data sources and sinks: Parquet tables, JSON Lines files and relational databases."""
