"""A trained news classifier, and how its sentiment moves with prices."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.dates import exchange_wall_clock
from marketmood.functions.stats import pair_count, pearson_p_value, pearson_r
from marketmood.operators.classify import LABELS, classify_texts, fit_text_classifier
from marketmood.operators.models import holdout_accuracy, seeded_split
from marketmood.operators.series import (carried_forward, interpolate_by_position, positional_dates,
                                         relative_change)
from marketmood.plans.news import scan_company_news
from marketmood.plans.prices import current_bars
from marketmood.plans.social import unified_text_corpus
from marketmood.session import checkpoint_dir
from marketmood.tables import read_table

log = logging.getLogger(__name__)

SUMMARY_TOKENS = 512
SPLIT_SEED = 42


def labeled_examples(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Annotated texts with one of the three labels, each in ``part`` 'train' or
    'test' by a hash of its text, so copies of a text are never split up."""
    rows = read_table(spark, tables_dir, "labeled_texts").filter(F.col("label").isin(*LABELS))
    return seeded_split(rows, ["text"], seed)


def trained_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> str:
    """Fit the classifier on the 'train' examples and save it; returns its path."""
    path = model_dir or f"{checkpoint_dir(spark).rstrip('/')}/models/news-classifier-{uuid.uuid4().hex}"
    model = fit_text_classifier(labeled_examples(spark, tables_dir).filter(F.col("part") == "train"))
    model.write().overwrite().save(path)
    return path


def classified_examples(spark: SparkSession, tables_dir: str, model_dir: str | None = None):
    """Fit, save and load the classifier; return (all examples scored, hold-out accuracy, model path)."""
    path = trained_classifier(spark, tables_dir, model_dir)
    scored = classify_texts(labeled_examples(spark, tables_dir), PipelineModel.load(path))
    accuracy = holdout_accuracy(scored.filter(F.col("part") == "test"), "label")
    log.info("news classifier hold-out accuracy %.4f (model saved to %s)", accuracy, path)
    out = scored.select("example_id", "label", "part", "prediction",
                        *[F.col("probabilities")[x].alias(x) for x in ("positive", "negative", "neutral")],
                        "confidence")
    return out, accuracy, path


def train_news_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every annotated example with its part, predicted label and class probabilities."""
    return classified_examples(spark, tables_dir)[0]


def _classified_news(spark, tables_dir, model_dir, max_tokens=None):
    model = PipelineModel.load(model_dir or trained_classifier(spark, tables_dir))
    return classify_texts(scan_company_news(spark, tables_dir), model, "summary", max_tokens)


def classify_news_summaries(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each summary, cut to 512 tokens, classified: label, probability map, confidence.

    ``model_dir`` names a saved classifier; without it one is trained first.
    """
    news = _classified_news(spark, tables_dir, model_dir, SUMMARY_TOKENS)
    return news.select("news_id", "symbol", F.col("prediction").alias("label"), "probabilities", "confidence")


def corpus_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every news summary, forum post and micropost scored by one freshly trained classifier.

    ``score`` is the share of 'positive' minus that of 'negative'. Texts are read
    whole; a null text has no result. The classifier is saved and its hold-out
    accuracy logged.
    """
    _, _, path = classified_examples(spark, tables_dir)
    scored = classify_texts(unified_text_corpus(spark, tables_dir), PipelineModel.load(path))
    known, shares = F.col("text").isNotNull(), F.col("probabilities")
    return scored.select("source", "source_key", F.when(known, F.col("prediction")).alias("label"),
                         F.when(known, F.col("confidence")).alias("confidence"),
                         F.when(known, shares["positive"] - shares["negative"]).alias("score"))


def _with_filled_sentiment(spark, tables_dir, news: DataFrame) -> DataFrame:
    """Current bars with the day's mean ``value`` of dated ``news``, gaps filled by position."""
    daily = (news.filter(F.col("date").isNotNull()).groupBy("symbol", "date")
             .agg(F.avg("value").alias("sentiment")))
    bars = current_bars(spark, tables_dir).select("symbol", "date", "close")
    return interpolate_by_position(bars.join(daily, ["symbol", "date"], "left"), "sentiment", "sentiment_filled")


def sentiment_price_correlation(spark: SparkSession, tables_dir: str, dating: str = "published",
                                score: str = "signed", start: str = "2024-10-01",
                                zone: str = "America/New_York", model_dir: str | None = None) -> DataFrame:
    """Per symbol: correlation of close with classifier sentiment on trading days.

    dating='published' dates each summary by its exchange-local publication
    day; 'positional' gives the i-th summary start + i days (the dates are then
    invented, so only the mechanics are meaningful). score='signed' uses
    P(positive) - P(negative); 'confidence' uses the top probability. Scores
    are averaged per day, put on the symbol's current bars, filled by row
    position, and correlated in levels and in daily changes.
    """
    news = _classified_news(spark, tables_dir, model_dir)
    signed = F.col("probabilities")["positive"] - F.col("probabilities")["negative"]
    news = news.withColumn("value", F.col("confidence") if score == "confidence" else signed)
    if dating == "positional":
        news = positional_dates(news, start, out="date")
    else:
        news = news.withColumn("date", F.to_date(exchange_wall_clock(F.col("published_at"), zone)))
    aligned = _with_filled_sentiment(spark, tables_dir, news)
    staged = aligned.withColumns({"_cc": carried_forward("close"), "_cs": carried_forward("sentiment_filled")})
    staged = staged.withColumns({"price_change": relative_change("_cc"),
                                 "sentiment_change": relative_change("_cs")})
    stats = staged.groupBy("symbol").agg(
        pair_count("close", "sentiment_filled").alias("n_levels"),
        pearson_r("close", "sentiment_filled").alias("r_levels"),
        pair_count("price_change", "sentiment_change").alias("n_changes"),
        pearson_r("price_change", "sentiment_change").alias("r_changes"))
    return stats.select("symbol", "n_levels", "r_levels",
                        pearson_p_value(F.col("r_levels"), F.col("n_levels")).alias("p_levels"),
                        "n_changes", "r_changes")


def sentiment_price_correlation_published(spark: SparkSession, tables_dir: str, zone: str = "America/New_York",
                                          model_dir: str | None = None) -> DataFrame:
    """Per symbol: r and two-sided p of close against the classifier's confidence in
    its news, each summary dated by its publication day on the exchange's clock."""
    news = _classified_news(spark, tables_dir, model_dir).select(
        "symbol", F.to_date(exchange_wall_clock(F.col("published_at"), zone)).alias("date"),
        F.col("confidence").alias("value"))
    stats = _with_filled_sentiment(spark, tables_dir, news).groupBy("symbol").agg(
        pair_count("close", "sentiment_filled").alias("n"), pearson_r("close", "sentiment_filled").alias("r"))
    return stats.select("symbol", "n", "r", pearson_p_value(F.col("r"), F.col("n")).alias("p"))
