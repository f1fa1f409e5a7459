"""Readers and writers: Parquet input tables, JDBC, ORC, delimited text and search documents."""
