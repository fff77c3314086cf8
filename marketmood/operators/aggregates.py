"""Grouped summaries of scores and series.

All are single group-bys whose aggregates combine map-side, so a hot group
(one company or query with a large share of rows) adds one partial row per
task to the shuffle, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.operators.filters import filter_valid_scores


def mean_nonzero_sentiment(df: DataFrame, keys, score: str = "sentiment_score",
                           out: str = "mean_sentiment") -> DataFrame:
    """Mean of the valid non-zero scores per group, with their count; repeats
    count, and a group without one is left out."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return filter_valid_scores(df, score).groupBy(*keys).agg(
        F.avg(score).alias(out), F.count(F.lit(1)).alias("n_scored"))


def sentiment_shares(df: DataFrame, keys, label: str = "label", neutral: bool = True) -> DataFrame:
    """Per group: n_posts and the percentages of positive and negative labels,
    plus neutral as the remainder when ``neutral``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    lab = F.col(label)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_posts"),
                                F.count_if(lab == "positive").alias("_pos"),
                                F.count_if(lab == "negative").alias("_neg"))
    pos = 100.0 * F.col("_pos") / F.col("n_posts")
    neg = 100.0 * F.col("_neg") / F.col("n_posts")
    cols = [*keys, "n_posts", pos.alias("positive_pct"), neg.alias("negative_pct")]
    if neutral:
        cols.append((100.0 - pos - neg).alias("neutral_pct"))
    return out.select(*cols)


def summary_statistics(df: DataFrame, keys, columns, name_col: str = "series") -> DataFrame:
    """Per group and column: count, mean, sample deviation, minimum, exact
    quartiles (linear interpolation) and maximum of the non-NULL values."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    long = df.unpivot(keys, list(columns), name_col, "_value")
    v = F.col("_value")
    return long.groupBy(*keys, name_col).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("q25"), F.percentile(v, 0.5).alias("q50"),
        F.percentile(v, 0.75).alias("q75"), F.max(v).alias("max"))
