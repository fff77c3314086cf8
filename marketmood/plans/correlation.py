"""Sentiment-and-price alignment and correlation jobs.

Daily label sentiment is put on each symbol's trading days (the current
bars), filled by row position, and compared with closes and returns. All
series steps share one partitioning by symbol, and the statistics are single
partially-aggregated group-bys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.stats import clip_unit, pair_count, pearson_p_value, pearson_r
from marketmood.operators.aggregates import summary_statistics
from marketmood.operators.joins import align_to_calendar, join_daily_sentiment
from marketmood.operators.series import (carried_forward, interpolate_by_position,
                                         relative_change, series_window)
from marketmood.plans.news import daily_label_sentiment, scan_labeled_news
from marketmood.plans.prices import PRICE_FEATURES_SQL, price_features
from marketmood.plans.news import DAILY_LABEL_SENTIMENT_SQL, LABELED_NEWS_SQL

MAX_LAG = 5
ROLLING_ROWS = 60


def aligned_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price features with the day's mean label score and its position-wise fill."""
    feats = price_features(spark, tables_dir)
    daily = daily_label_sentiment(spark, tables_dir).select(
        "symbol", "date", F.col("mean_score").alias("sentiment"))
    return interpolate_by_position(align_to_calendar(feats, daily), "sentiment", "sentiment_filled")


def aligned_label_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current bar: close, the day's sentiment and the filled sentiment."""
    return aligned_features(spark, tables_dir).select(
        "symbol", "date", "close", "sentiment", "sentiment_filled")


def aligned_series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of close and
    filled sentiment per symbol (quartiles interpolate linearly, as pandas does)."""
    return summary_statistics(aligned_label_series(spark, tables_dir), "symbol",
                              ["close", "sentiment_filled"])


def label_price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: r and two-sided p of close against filled sentiment, and r of
    their daily relative changes (each series carried forward over gaps)."""
    aligned = aligned_label_series(spark, tables_dir)
    staged = aligned.withColumns({
        "_cc": carried_forward("close"), "_cs": carried_forward("sentiment_filled")})
    staged = staged.withColumns({
        "_dc": relative_change("_cc"), "_ds": relative_change("_cs")})
    stats = staged.groupBy("symbol").agg(
        pair_count("close", "sentiment_filled").alias("n_levels"),
        pearson_r("close", "sentiment_filled").alias("r_levels"),
        pair_count("_dc", "_ds").alias("n_changes"),
        pearson_r("_dc", "_ds").alias("r_changes"))
    return stats.select("symbol", "n_levels", "r_levels",
                        pearson_p_value(F.col("r_levels"), F.col("n_levels")).alias("p_levels"),
                        "n_changes", "r_changes")


def lagged_sentiment_correlation(spark: SparkSession, tables_dir: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Per symbol and lag k in 0..max_lag: r of filled sentiment on day t with the
    return k trading days later."""
    aligned = aligned_features(spark, tables_dir)
    w = series_window()
    staged = aligned.select("symbol", "sentiment_filled", *[
        F.lead("return_pct", k).over(w).alias(f"_ret{k}") for k in range(max_lag + 1)])
    leads = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_ret{k}").alias("ret"))
                      for k in range(max_lag + 1)])
    pairs = staged.select("symbol", "sentiment_filled", F.explode(leads).alias("p"))
    return (pairs.groupBy("symbol", F.col("p.lag").cast("int").alias("lag"))
            .agg(pair_count("sentiment_filled", "p.ret").alias("n"),
                 pearson_r("sentiment_filled", "p.ret").alias("r")))


def rolling_sentiment_correlation(spark: SparkSession, tables_dir: str, rows: int = ROLLING_ROWS) -> DataFrame:
    """Per bar: r of return and filled sentiment over it and the previous rows - 1
    bars; NULL unless all of them exist with both values."""
    aligned = aligned_features(spark, tables_dir)
    frame = series_window().rowsBetween(1 - rows, 0)
    x, y = F.col("return_pct"), F.col("sentiment_filled")
    n = F.regr_count(y, x).over(frame)
    r = F.try_divide(F.regr_sxy(y, x).over(frame),
                     F.sqrt(F.regr_sxx(y, x).over(frame) * F.regr_syy(y, x).over(frame)))
    return aligned.select("symbol", "date", F.when(n == rows, clip_unit(r)).alias("r60"))


def label_direction_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: how often a bullish (bearish) news day precedes an up (not up) close."""
    daily = daily_label_sentiment(spark, tables_dir)
    feats = price_features(spark, tables_dir).select("symbol", "date", "price_up")
    joined = daily.join(feats, ["symbol", "date"])
    bull, bear = F.col("mean_score") > 0, F.col("mean_score") < 0
    out = joined.groupBy("symbol").agg(
        F.count_if(bull).alias("n_bullish"), F.count_if(bear).alias("n_bearish"),
        (F.count_if(bull & (F.col("price_up") == 1)) + F.count_if(bear & (F.col("price_up") == 0)))
        .alias("_hits"))
    return out.select("symbol", "n_bullish", "n_bearish",
                      F.try_divide(F.col("_hits").cast("double"),
                                   F.col("n_bullish") + F.col("n_bearish")).alias("hit_rate"))


def price_sentiment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labeled item joined to its symbol's price features on the same day."""
    feats = price_features(spark, tables_dir)
    labels = scan_labeled_news(spark, tables_dir).filter(F.col("date").isNotNull())
    return join_daily_sentiment(feats, labels).select(
        "label_id", "symbol", "date", "close", "moving_avg", "return_pct", "sentiment_score",
        "price_up")


ALIGNED_FEATURES_SQL = f"""
WITH f AS ({PRICE_FEATURES_SQL}),
d AS ({DAILY_LABEL_SENTIMENT_SQL}),
a AS (SELECT f.*, d.mean_score AS sentiment FROM f LEFT JOIN d USING (symbol, date)),
p AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS pos FROM a),
q AS (
  SELECT *,
         last_value(CASE WHEN sentiment IS NOT NULL THEN pos END IGNORE NULLS) OVER wa AS pp,
         last_value(sentiment IGNORE NULLS) OVER wa AS pv,
         first_value(CASE WHEN sentiment IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS np,
         first_value(sentiment IGNORE NULLS) OVER wf AS nv
  FROM p
  WINDOW wa AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT symbol, date, close, volume, moving_avg, return_pct, price_up, sentiment,
       CASE WHEN sentiment IS NOT NULL THEN sentiment
            WHEN pp IS NULL THEN NULL
            WHEN np IS NULL THEN pv
            ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS sentiment_filled
FROM q
"""

ALIGNED_LABEL_SERIES_SQL = f"""
SELECT symbol, date, close, sentiment, sentiment_filled FROM ({ALIGNED_FEATURES_SQL})
"""

ALIGNED_SERIES_SUMMARY_SQL = f"""
WITH a AS ({ALIGNED_LABEL_SERIES_SQL}),
l AS (SELECT symbol, 'close' AS series, close AS value FROM a
      UNION ALL SELECT symbol, 'sentiment_filled', sentiment_filled FROM a)
SELECT symbol, series, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY symbol, series
"""

# Two-sided p of Pearson's r by the finite series for integer degrees of
# freedom nu = n - 2 (Abramowitz and Stegun 26.7.3 and 26.7.4), with
# s = |r| = sin(theta) and c2 = 1 - r^2 = cos^2(theta).
def _p_series(r: str, n: str) -> str:
    return f"""
CASE WHEN {r} IS NULL OR {n} < 3 THEN NULL
     WHEN abs({r}) >= 1 THEN 0.0
     WHEN ({n} - 2) % 2 = 0 THEN 1 - abs({r}) * list_sum(list_transform(range(0, (({n} - 2) // 2)::BIGINT),
          lambda k: exp(lgamma(2 * k + 1) - 2 * lgamma(k + 1) - k * ln(4) + k * ln(1 - {r} * {r}))))
     WHEN {n} - 2 = 1 THEN 1 - 2 / pi() * asin(abs({r}))
     ELSE 1 - 2 / pi() * (asin(abs({r})) + abs({r}) * sqrt(1 - {r} * {r})
          * list_sum(list_transform(range(0, (({n} - 3) // 2)::BIGINT),
          lambda k: exp(k * ln(4) + 2 * lgamma(k + 1) - lgamma(2 * k + 2) + k * ln(1 - {r} * {r})))))
END"""


def _clip_sql(r: str) -> str:
    return f"CASE WHEN ({r}) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, {r})) END"


def pearson_sql(x, y):
    return _clip_sql(f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)")


LABEL_PRICE_CORRELATION_SQL = f"""
WITH a AS ({ALIGNED_LABEL_SERIES_SQL}),
c AS (SELECT *,
        last_value(close IGNORE NULLS) OVER wa AS cc,
        last_value(sentiment_filled IGNORE NULLS) OVER wa AS cs
      FROM a WINDOW wa AS (PARTITION BY symbol ORDER BY date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *,
        cc / nullif(lag(cc) OVER w, 0) - 1 AS dc,
        cs / nullif(lag(cs) OVER w, 0) - 1 AS ds
      FROM c WINDOW w AS (PARTITION BY symbol ORDER BY date)),
s AS (SELECT symbol, regr_count(sentiment_filled, close) AS n_levels,
             {pearson_sql('close', 'sentiment_filled')} AS r_levels,
             regr_count(ds, dc) AS n_changes, {pearson_sql('dc', 'ds')} AS r_changes
      FROM d GROUP BY symbol)
SELECT symbol, n_levels, r_levels,
       {_p_series('r_levels', 'n_levels')} AS p_levels,
       n_changes, r_changes
FROM s
"""

LAGGED_SENTIMENT_CORRELATION_SQL = f"""
WITH a AS ({ALIGNED_FEATURES_SQL}),
p AS (SELECT symbol, sentiment_filled, k AS lag,
             CASE k WHEN 0 THEN return_pct
                    WHEN 1 THEN lead(return_pct, 1) OVER w WHEN 2 THEN lead(return_pct, 2) OVER w
                    WHEN 3 THEN lead(return_pct, 3) OVER w WHEN 4 THEN lead(return_pct, 4) OVER w
                    WHEN 5 THEN lead(return_pct, 5) OVER w END AS ret
      FROM a, range(0, 6) t(k)
      WINDOW w AS (PARTITION BY symbol, k ORDER BY date))
SELECT symbol, lag::INTEGER AS lag, regr_count(ret, sentiment_filled) AS n,
       {pearson_sql('sentiment_filled', 'ret')} AS r
FROM p GROUP BY symbol, lag
"""

ROLLING_SENTIMENT_CORRELATION_SQL = f"""
WITH a AS ({ALIGNED_FEATURES_SQL})
SELECT symbol, date,
       CASE WHEN regr_count(sentiment_filled, return_pct) OVER w = 60 THEN
         {_clip_sql("regr_sxy(sentiment_filled, return_pct) OVER w / nullif(sqrt(regr_sxx(sentiment_filled, return_pct) OVER w * regr_syy(sentiment_filled, return_pct) OVER w), 0)")} END AS r60
FROM a
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

LABEL_DIRECTION_HIT_RATE_SQL = f"""
WITH d AS ({DAILY_LABEL_SENTIMENT_SQL}), f AS ({PRICE_FEATURES_SQL})
SELECT symbol,
       count(*) FILTER (WHERE mean_score > 0) AS n_bullish,
       count(*) FILTER (WHERE mean_score < 0) AS n_bearish,
       ((count(*) FILTER (WHERE mean_score > 0 AND price_up = 1))
        + (count(*) FILTER (WHERE mean_score < 0 AND price_up = 0)))::DOUBLE
        / nullif(count(*) FILTER (WHERE mean_score <> 0), 0) AS hit_rate
FROM d JOIN f USING (symbol, date)
GROUP BY symbol
"""

PRICE_SENTIMENT_FEATURES_SQL = f"""
WITH l AS ({LABELED_NEWS_SQL}), f AS ({PRICE_FEATURES_SQL})
SELECT l.label_id, l.symbol, l.date, f.close, f.moving_avg, f.return_pct, l.sentiment_score,
       f.price_up
FROM l JOIN f ON l.symbol = f.symbol AND l.date = f.date
"""
