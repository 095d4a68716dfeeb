"""Readers and writers: Parquet tables, CSV files, workbooks and relational databases."""
