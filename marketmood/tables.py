"""Loading landed tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than cores over all cores.

    A large table arrives in many files and splits and is left alone. A file
    written as a single row group scans as one partition, and every per-row
    text step after it would run on one core; a round-robin repartition (one
    cheap shuffle of a small input) fixes that.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Tables whose rows carry long texts; per-row text work follows their scans.
TEXT_TABLES = frozenset({"microposts", "company_news", "forum_posts", "api_responses", "saved_pages",
                         "company_reports"})


def read_table(spark: SparkSession, base_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters.

    Text tables are spread over all cores when they scan as too few
    partitions, unless ``spread_rows`` is off because the caller shuffles
    the rows right away anyway.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_rows and name in TEXT_TABLES else df
