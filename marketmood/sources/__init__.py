"""Scans of landed data: raw tables in, typed and flattened DataFrames out.

Vendor payloads are parsed with Spark's JSON reader against declared schemas,
so a malformed body never stops a job; it is classified and set aside.
"""
