"""Labeled news items and per-symbol news summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.functions.dates import date_key, epoch_seconds_to_timestamp
from marketmood.functions.text import label_to_score


def scan_labeled_news(labels: DataFrame) -> DataFrame:
    """Each labeled item with its day (first ten characters of published_at, no
    zone shift) and a score of 1, -1 or 0. Repeated deliveries are kept."""
    return labels.select(
        "label_id", "symbol",
        date_key("published_at").alias("date"),
        label_to_score("sentiment").alias("sentiment_score"),
    )


def scan_company_news(news: DataFrame) -> DataFrame:
    """News summaries in feed order with a UTC publication time (NULL for 0 or NULL)."""
    ts = F.when(F.col("datetime").isNotNull() & (F.col("datetime") != 0),
                epoch_seconds_to_timestamp(F.col("datetime")))
    return news.select("news_id", "symbol", "seq", "summary", ts.alias("published_at"))
