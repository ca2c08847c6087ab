"""Sinks for job output: Parquet tables, the quarantine table and the console."""
