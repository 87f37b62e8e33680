"""Readers and writers: source feeds, delimited text, JDBC and partitioned Parquet tables."""
