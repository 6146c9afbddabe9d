"""Readers and writers: Parquet tables, raw CSV, the raw-zone listing, JDBC."""
