"""Joins of sentiment onto prices.

Prices and daily sentiment are both keyed by (symbol, date), so the equi-joins
shuffle both sides on that key once; a per-company dimension of one row per
symbol is broadcast by Spark while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

KEY = ["symbol", "date"]


def join_daily_sentiment(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Inner join on (symbol, date): a day with k sentiment rows gives k rows,
    and sentiment on a day without a price row is dropped."""
    return prices.join(sentiment, KEY, "inner")


def join_static_sentiment(prices: DataFrame, scores: DataFrame, key: str = "symbol") -> DataFrame:
    """Put one whole-period score row per company on each of its price rows."""
    return prices.join(scores, key, "inner")


def align_to_calendar(calendar: DataFrame, series: DataFrame, key=None) -> DataFrame:
    """Keep exactly the calendar's rows; a day without a series value is NULL.

    ``series`` must hold at most one row per key (average it per day first),
    so the result has one row per calendar row.
    """
    return calendar.join(series, key or KEY, "left")


def pair_series(left: DataFrame, right: DataFrame, key=None) -> DataFrame:
    """Bind two aligned series into one table: a one-to-one join on their key."""
    return left.join(right, key or KEY, "inner")
