"""How prices move around news: an event study and a portfolio that trades on it.

A symbol's bars are bounded by the trading calendar, so every per-symbol
window here fits one task; statistics over dates or offsets are partially
aggregated group-bys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmood.operators.series import series_window
from marketmood.plans.news import LABELED_NEWS_SQL, scan_labeled_news
from marketmood.plans.prices import PRICE_FEATURES_SQL, price_features

EVENT_REACH = 5


def event_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's ``return_pct`` with the ``direction`` of the news that falls on it.

    News counts on its symbol's first bar on or after its date; news before
    the first bar or after the last counts nowhere. ``direction`` is
    'positive' or 'negative' by the sign of the summed scores, else NULL.

    Bars and news days are merged per symbol and the scores summed up in date
    order: what a bar adds to the previous bar's running sum is the news since
    then, so no range join is needed.
    """
    bars = price_features(spark, tables_dir).select("symbol", "date", "return_pct", F.lit(True).alias("_bar"))
    news = (scan_labeled_news(spark, tables_dir).filter(F.col("date").isNotNull())
            .groupBy("symbol", "date").agg(F.sum("sentiment_score").alias("_score")))
    w = series_window()
    merged = (bars.join(news, ["symbol", "date"], "full")
              .withColumn("_score", F.coalesce("_score", F.lit(0)))
              .withColumn("_sum", F.sum("_score").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .filter(F.col("_bar")))
    # The first bar takes only the news of its own day.
    score = F.col("_sum") - F.coalesce(F.lag("_sum").over(w), F.col("_sum") - F.col("_score"))
    return (merged.withColumn("_net", score)
            .select("symbol", "date", "return_pct",
                    F.when(F.col("_net") > 0, "positive").when(F.col("_net") < 0, "negative").alias("direction")))


def news_event_study(spark: SparkSession, tables_dir: str, reach: int = EVENT_REACH) -> DataFrame:
    """Mean abnormal return in the ``reach`` bars before and after good and bad news.

    A bar's abnormal return is its return minus the mean return of all symbols
    that date. One row per direction and offset, also for offsets without
    events; ``cumulative`` adds up the means from the earliest offset on.
    """
    bars = event_bars(spark, tables_dir)
    market = bars.groupBy("date").agg(F.avg("return_pct").alias("_market"))
    w = series_window()
    offsets = range(-reach, reach + 1)
    around = F.array(*[F.struct(F.lit(k).alias("offset"), F.lead("_abnormal", k).over(w).alias("abnormal"))
                       for k in offsets])
    events = (bars.join(market, "date").withColumn("_abnormal", F.col("return_pct") - F.col("_market"))
              .withColumn("_around", around)
              .filter(F.col("direction").isNotNull())
              .select("direction", F.explode("_around").alias("_a")).select("direction", "_a.*"))
    stats = events.groupBy("direction", "offset").agg(
        F.count("abnormal").alias("n"), F.avg("abnormal").alias("mean_abnormal"),
        F.stddev_samp("abnormal").alias("std_abnormal"))
    grid = spark.createDataFrame([(d, k) for d in ("positive", "negative") for k in offsets],
                                 "direction string, offset int")
    so_far = Window.partitionBy("direction").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(stats, ["direction", "offset"], "left")
            .select("direction", "offset", F.coalesce("n", F.lit(0)).alias("n"), "mean_abnormal", "std_abnormal",
                    F.sum(F.coalesce("mean_abnormal", F.lit(0.0))).over(so_far).alias("cumulative")))


def sentiment_portfolio_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily portfolio that holds each symbol for one bar after its news.

    Long after good news, short after bad news, equal weights on each side,
    no trading costs. One row per trading date; ``equity`` is the growth of 1
    up to and including that date.
    """
    held = F.lag("direction").over(series_window())
    positions = event_bars(spark, tables_dir).withColumn("_held", held)
    gain = {side: F.when(F.col("_held") == side, F.col("return_pct")) for side in ("positive", "negative")}
    days = positions.groupBy("date").agg(
        F.count(gain["positive"]).alias("n_long"), F.count(gain["negative"]).alias("n_short"),
        F.avg(gain["positive"]).alias("long_return"), F.avg(gain["negative"]).alias("short_return"))
    none = F.lit(0.0)
    days = days.withColumn("portfolio_return",
                           (F.coalesce("long_return", none) - F.coalesce("short_return", none)) / 2)
    # One row per trading date is left, so a single ordered window is small.
    # The running product is taken through logarithms, its sign and zeros apart.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    growth = 1 + F.col("portfolio_return") / 100
    size = F.exp(F.sum(F.when(growth != 0, F.ln(F.abs(growth))).otherwise(0.0)).over(so_far))
    losses = F.count_if(growth < 0).over(so_far)
    equity = (F.when(F.count_if(growth == 0).over(so_far) > 0, 0.0)
              .when(losses % 2 == 1, -size).otherwise(size))
    return days.withColumn("equity", equity)


_EVENTS_SQL = f"""
f AS ({PRICE_FEATURES_SQL}),
landed AS (SELECT l.symbol, l.sentiment_score,
                  (SELECT min(f.date) FROM f WHERE f.symbol = l.symbol AND f.date >= l.date) AS date
           FROM ({LABELED_NEWS_SQL}) l
           WHERE l.date >= (SELECT min(f.date) FROM f WHERE f.symbol = l.symbol)),
net AS (SELECT symbol, date, sum(sentiment_score) AS score FROM landed WHERE date IS NOT NULL GROUP BY ALL),
b AS (SELECT f.symbol, f.date, f.return_pct,
             CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' END AS direction,
             row_number() OVER (PARTITION BY f.symbol ORDER BY f.date) AS pos
      FROM f LEFT JOIN net ON f.symbol = net.symbol AND f.date = net.date)
"""

NEWS_EVENT_STUDY_SQL = f"""
WITH {_EVENTS_SQL},
a AS (SELECT *, return_pct - avg(return_pct) OVER (PARTITION BY date) AS abnormal FROM b),
grid AS (SELECT direction, k::INTEGER AS "offset"
         FROM (VALUES ('positive'), ('negative')) d(direction), range(-5, 6) t(k)),
s AS (SELECT e.direction, (x.pos - e.pos)::INTEGER AS "offset", count(x.abnormal) AS n,
             avg(x.abnormal) AS mean_abnormal, stddev_samp(x.abnormal) AS std_abnormal
      FROM a e JOIN a x ON x.symbol = e.symbol AND x.pos BETWEEN e.pos - 5 AND e.pos + 5
      WHERE e.direction IS NOT NULL GROUP BY ALL)
SELECT direction, "offset", coalesce(n, 0) AS n, mean_abnormal, std_abnormal,
       sum(coalesce(mean_abnormal, 0)) OVER (PARTITION BY direction ORDER BY "offset") AS cumulative
FROM grid LEFT JOIN s USING (direction, "offset")
"""

SENTIMENT_PORTFOLIO_BACKTEST_SQL = f"""
WITH {_EVENTS_SQL},
p AS (SELECT x.date, x.return_pct, e.direction
      FROM b x LEFT JOIN b e ON e.symbol = x.symbol AND e.pos = x.pos - 1),
d AS (SELECT date, count(return_pct) FILTER (WHERE direction = 'positive') AS n_long,
             count(return_pct) FILTER (WHERE direction = 'negative') AS n_short,
             avg(return_pct) FILTER (WHERE direction = 'positive') AS long_return,
             avg(return_pct) FILTER (WHERE direction = 'negative') AS short_return
      FROM p GROUP BY date),
r AS (SELECT *, (coalesce(long_return, 0) - coalesce(short_return, 0)) / 2 AS portfolio_return FROM d)
SELECT *, product(1 + portfolio_return / 100) OVER (ORDER BY date) AS equity FROM r
"""
