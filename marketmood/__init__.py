"""marketmood: market-sentiment analytics on Spark.

Reads landed price bars, vendor news responses, forum and micro-blog posts and
saved search pages; cleans and attributes text to companies; scores sentiment;
aligns scores with trading days; and computes features, correlations and
models. Every step is a DataFrame-to-DataFrame function, so one plan serves any
number of symbols and Catalyst sees the whole job.
"""

__all__ = ["session", "tables"]
