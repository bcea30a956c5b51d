"""Batch jobs, reports and serving queries.

Each ``x_sql`` module holds DuckDB reference queries for module ``x``; the tests compare their results.
"""
