"""Readers: Parquet tables, JDBC tables and queries, and topic streams."""
