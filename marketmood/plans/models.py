"""Model jobs over the complete price feature rows of all symbols."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators import models as ops
from marketmood.operators.filters import drop_incomplete_rows
from marketmood.operators.joins import join_daily_sentiment
from marketmood.operators.series import series_window
from marketmood.plans.news import scan_labeled_news
from marketmood.plans.prices import price_features
from marketmood.session import checkpoint_dir

log = logging.getLogger(__name__)

SCALED_COLUMNS = ("close", "volume", "moving_avg", "return_pct")


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` kept in the checkpoint folder, for steps that read them several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def complete_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete_rows(price_features(spark, tables_dir), SCALED_COLUMNS)


def minmax_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted minimum and maximum per feature column, over all symbols."""
    return ops.fit_minmax(complete_features(spark, tables_dir), SCALED_COLUMNS)


def scaled_price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feature rows min-max scaled to [0, 1] with one fit over all rows."""
    return scale_features(complete_features(spark, tables_dir))


def scale_features(rows: DataFrame) -> DataFrame:
    """Feature rows scaled with the minima and maxima of these same rows."""
    fit = ops.fit_minmax(rows, SCALED_COLUMNS)
    scaled = ops.apply_minmax(rows, fit, SCALED_COLUMNS)
    return scaled.select("symbol", "date", *SCALED_COLUMNS, "price_up")


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42,
                     test_share: float = 0.2) -> DataFrame:
    """A seeded 80/20 split of the scaled rows, keyed only on (symbol, date)."""
    scaled = scaled_price_features(spark, tables_dir)
    return ops.seeded_split(scaled, ["symbol", "date"], seed, test_share).select("symbol", "date", "part")


def direction_forest(spark: SparkSession, tables_dir: str, seed: int = 42, model_dir: str | None = None):
    """Fit the 100-tree forest on the train rows; return (model, test predictions,
    accuracy, saved model path).

    Scaling, training and prediction all read the feature rows, training more
    than once, so these are computed once and stored; so are the predictions.
    """
    rows = stored(complete_features(spark, tables_dir).select("symbol", "date", *SCALED_COLUMNS, "price_up"))
    scaled = ops.seeded_split(scale_features(rows), ["symbol", "date"], seed)
    train = scaled.filter(F.col("part") == "train")
    test = scaled.filter(F.col("part") == "test")
    model = ops.fit_direction_forest(train, SCALED_COLUMNS, seed=seed)
    path = model_dir or os.path.join(checkpoint_dir(spark), "models", f"direction-forest-{uuid.uuid4().hex}")
    model.write().overwrite().save(path)
    model = PipelineModel.load(path)  # judge what was saved
    predictions = stored(ops.predict_direction(model, test).select("symbol", "date", "price_up", "prediction"))
    accuracy = ops.holdout_accuracy(predictions)
    log.info("direction forest hold-out accuracy %.4f (model saved to %s)", accuracy, path)
    return model, predictions, accuracy, path


def direction_forest_accuracy(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Held-out predictions of the next-day direction forest, one row per test row."""
    _, predictions, _, _ = direction_forest(spark, tables_dir, seed)
    return predictions


SENTIMENT_FEATURES = ("close", "moving_avg", "return_pct", "sentiment_score")
HELD_OUT_SHARE = 5  # the latest 1 / 5 of the dates


def sentiment_forest(spark: SparkSession, tables_dir: str, seed: int = 42, model_dir: str | None = None):
    """Fit a forest on prices joined to news and judge it on later dates; return
    (held-out predictions, accuracy, saved model path).

    The latest fifth of the dates is held out. A bar whose direction is only
    known from a bar on a held-out date is not trained on, so the model never
    sees the future. Without a held-out date there is nothing to judge, and
    without a training row nothing to fit: the result is then empty and the
    accuracy and path are None. The joined rows and the predictions are read
    several times, so both are computed once and stored.
    """
    feats = price_features(spark, tables_dir).withColumn("_next", F.lead("date").over(series_window()))
    news = scan_labeled_news(spark, tables_dir).filter(F.col("date").isNotNull())
    joined = drop_incomplete_rows(join_daily_sentiment(feats, news), SENTIMENT_FEATURES)
    rows = stored(joined.select("label_id", "symbol", "date", *SENTIMENT_FEATURES, "price_up", "_next"))
    dates = rows.select("date").distinct()
    first_held_out = dates.orderBy(F.desc("date")).limit(dates.count() // HELD_OUT_SHARE).agg(F.min("date")).first()[0]
    cutoff = F.lit(first_held_out).cast("date")
    train = rows.filter((F.col("date") < cutoff) & (F.col("_next").isNull() | (F.col("_next") < cutoff)))
    test = rows.filter(F.col("date") >= cutoff)
    columns = ("label_id", "symbol", "date", "price_up", "prediction")
    if train.isEmpty():
        return test.limit(0).withColumn("prediction", F.lit(0)).select(*columns), None, None
    path = model_dir or os.path.join(checkpoint_dir(spark), "models", f"sentiment-forest-{uuid.uuid4().hex}")
    ops.fit_direction_forest(train, SENTIMENT_FEATURES, seed=seed).write().overwrite().save(path)
    predictions = stored(ops.predict_direction(PipelineModel.load(path), test).select(*columns))
    accuracy = ops.holdout_accuracy(predictions)
    log.info("sentiment forest hold-out accuracy %.4f (model saved to %s)", accuracy, path)
    return predictions, accuracy, path


def sentiment_direction_forest(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Next-day direction of the latest news days, predicted from prices and sentiment."""
    return sentiment_forest(spark, tables_dir, seed)[0]
