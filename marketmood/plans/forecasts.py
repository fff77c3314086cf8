"""Forecasts of the next close from prices and public sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators.forecast import weighted_sum, weights_by_period
from marketmood.operators.series import series_window
from marketmood.plans.panels import public_sentiment_panel
from marketmood.session import checkpoint_dir

# Rows of a symbol that a forecast looks at, its own included.
HISTORY = 130
# Spans of rows whose means describe the history, in prices and in sentiment.
PRICE_SPANS = (5, 20, 60, HISTORY)
PUBLIC_SPANS = (5, 20, HISTORY)
# No forecast moves a price by more than a factor of e**LARGEST_MOVE.
LARGEST_MOVE = 0.5


# What the public said on a day: tone and amount of news, posts and forum entries.
PUBLIC_SIGNALS = {
    "_news_tone": "coalesce(news_score, 0.0D)",
    "_post_tone": "coalesce(post_score, 0.0D)",
    "_news_size": "log1p(news_items)",
    "_post_size": "log1p(posts)",
    "_forum_size": "log1p(forum_items)",
    "_forum_votes": "sign(forum_upvotes) * log1p(abs(forum_upvotes))",
}
# Places of a constant and the price features among all features; the public ones follow.
FROM_PRICES = list(range(2 + len(PRICE_SPANS)))
FROM_ALL = list(range(len(FROM_PRICES) + len(PUBLIC_SIGNALS) * (1 + len(PUBLIC_SPANS))))


def described_history(panel: DataFrame) -> DataFrame:
    """Each row with a usable close and a full history: its features and what came next.

    Prices count as the distance of the log close from the last one before it
    and from its mean over each span; public signals as the day's value and the
    mean over each span. ``move`` is the log change to the next row's close, null
    where either is unusable, and ``next_date`` the day on which it is known.
    """
    whole = series_window()

    def latest(rows: int, end: int = 0):
        return whole.rowsBetween(1 - rows, end)

    usable = (F.col("close") > 0) & (F.col("close") < float("inf"))  # NaN counts as above infinity
    staged = panel.withColumns({"_log": F.when(usable, F.log("close")),
                                **{name: F.expr(rule) for name, rule in PUBLIC_SIGNALS.items()}})
    features = [F.lit(1.0), F.col("_log") - F.coalesce(F.last("_log", ignorenulls=True).over(latest(HISTORY, -1)), "_log"),
                *[F.col("_log") - F.avg("_log").over(latest(n)) for n in PRICE_SPANS],
                *[F.col(name) for name in PUBLIC_SIGNALS],
                *[F.avg(name).over(latest(n)) for name in PUBLIC_SIGNALS for n in PUBLIC_SPANS]]
    return staged.select(
        "symbol", "date", "close", F.lead("close").over(whole).alias("next_close"),
        F.lead("date").over(whole).alias("next_date"), (F.lead("_log").over(whole) - F.col("_log")).alias("move"),
        F.array(*features).alias("features"), F.row_number().over(whole).alias("_n"),
    ).filter((F.col("_n") >= HISTORY) & usable).drop("_n")


def next_close_forecasts(panel: DataFrame, start: str) -> DataFrame:
    """The next close of each row of ``panel`` from ``start`` on, forecast with and without public sentiment.

    Every calendar quarter has models of its own, fitted on rows whose next
    close was known before the quarter began. ``forecast`` sees prices and
    sentiment, ``price_forecast`` only prices. Before anything can be learnt, both
    expect no change.
    """
    checkpoint_dir(panel.sparkSession)
    rows = (described_history(panel)
            .withColumns({"quarter": F.trunc("date", "quarter"), "known": F.trunc("next_date", "quarter")}).checkpoint())
    asked = rows.filter(F.col("date") >= F.lit(start).cast("date"))
    quarters = [r["quarter"] for r in asked.select("quarter").distinct().collect()]
    models = weights_by_period(rows, "features", "move", "known", quarters, {"forecast": FROM_ALL, "price_forecast": FROM_PRICES})

    def forecast(weights: str) -> Column:
        move = F.greatest(F.lit(-LARGEST_MOVE), F.least(F.lit(LARGEST_MOVE), weighted_sum("features", weights)))
        return (F.col("close") * F.exp(move)).alias(weights)

    # The models are one row per quarter.
    return (asked.join(F.broadcast(models), asked["quarter"] == models["period"])
            .select("symbol", "date", "close", "next_close", forecast("forecast"), forecast("price_forecast")))


def forecast_next_close(spark: SparkSession, tables_dir: str, start: str = "2023-01-01") -> DataFrame:
    """Forecasts of every company's next close; see :func:`next_close_forecasts`."""
    return next_close_forecasts(public_sentiment_panel(spark, tables_dir), start)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Median relative error per quarter of both forecasts and of expecting no change."""
    def error(guess: str) -> Column:
        return F.percentile(F.abs(F.col(guess) / F.col("next_close") - 1), F.lit(0.5))

    return (forecasts.filter((F.col("next_close") > 0) & (F.col("next_close") < float("inf")))
            .groupBy(F.trunc("date", "quarter").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("n"), error("forecast").alias("forecast_error"),
                 error("price_forecast").alias("price_forecast_error"), error("close").alias("no_change_error")))


def forecast_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the forecasts of each quarter were off, beside expecting no change."""
    return forecast_errors(forecast_next_close(spark, tables_dir))
