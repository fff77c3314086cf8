"""Saved search-page jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmood.sources import pages as src
from marketmood.tables import read_table


def extract_posts_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time and text of each complete post element on the saved pages.

    Write the (timestamp, text) rows with ``marketmood.sinks.write_posts_csv``,
    which also reports how many rows it wrote.
    """
    pages = read_table(spark, tables_dir, "saved_pages").select("page_id", "html")
    return src.extract_posts_from_pages(pages)
