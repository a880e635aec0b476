"""Readers and writers: delimited text, Parquet, delivery lines and SQL views."""
