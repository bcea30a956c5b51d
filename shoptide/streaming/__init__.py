"""Structured Streaming jobs.

Each job has three parts: ``start_...`` starts the query on the given streams, ``..._table`` returns its output
table, and a function taking ``(spark, data_dir)`` runs it on a directory of input tables and returns the stored result.
Each ``x_sql`` module holds the DuckDB reference queries for module ``x``; the tests compare their results.
"""
