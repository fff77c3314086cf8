"""Column-to-column expressions: text cleaning, parsing, dates and statistics.

Everything here is a native Spark expression except the t-tail in
:mod:`marketmood.functions.stats`, which runs vectorised over already
aggregated rows.
"""
