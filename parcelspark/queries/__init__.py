"""Predefined queries: each takes a SparkSession and an input directory and returns a DataFrame.

A query that runs a job writes to a new scratch warehouse, so it never changes existing tables.
Each module has a matching ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""
