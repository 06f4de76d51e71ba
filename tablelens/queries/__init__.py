"""Predefined queries over a lender's applications, contacts, documents and conversations.

Every query takes a SparkSession and a directory containing the tables as ``<name>.parquet``, and returns a
DataFrame. Queries that persist results write to a new scratch directory. Each query module has a matching
``*_sql`` module with DuckDB SQL reference implementations; the tests compare the two.
"""
