"""Registered jobs: each function takes (spark, tables_dir, **parameters),
reads the landed tables it needs from ``tables_dir`` and returns a DataFrame.

The SQL constants next to the jobs state the same results in plain SQL over
the raw tables (views named like the tables); the test suite runs them on
DuckDB and compares.
"""
