"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL over the same tables. The SQL
is written for clarity rather than scale and serves as the reference implementation in tests.
"""
