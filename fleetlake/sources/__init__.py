"""Readers and writers: the raw feed, positions tables, the Parquet lake, boundary layers
and JDBC databases."""
