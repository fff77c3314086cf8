"""Company-report and forum valence jobs.

Each company may file a later second version of its report; the latest
filing is the company's whole-period text. Its valence scores are a
dimension of one row per company, joined onto every price row by broadcast
after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators.joins import join_static_sentiment
from marketmood.operators.sentiment import valence_scores
from marketmood.plans.prices import current_bars, features_from_bars
from marketmood.plans.social import scan_forum_posts
from marketmood.tables import read_table

VALENCE_PARTS = ["neg", "neu", "pos", "compound"]


def score_valence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """neg, neu, pos and compound valence of every report and every forum body."""
    lexicon = read_table(spark, tables_dir, "lexicon")
    reports = read_table(spark, tables_dir, "company_reports").select(
        F.lit("report").alias("source"), F.col("report_id").cast("string").alias("source_key"),
        "symbol", F.lit(None).cast("string").alias("company"), "text")
    forum = scan_forum_posts(spark, tables_dir).select(
        F.lit("forum").alias("source"), F.col("id").alias("source_key"),
        F.lit(None).cast("string").alias("symbol"), "company", "text")
    docs = reports.unionByName(forum).withColumn("_doc", F.concat_ws(":", "source", "source_key"))
    scores = valence_scores(docs, lexicon, "_doc", "text", carry_cols=("source", "source_key", "symbol", "company"))
    return scores.select("source", "source_key", "symbol", "company", *VALENCE_PARTS)


def latest_report_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valence of each listed company's latest report: one row per symbol."""
    reports = read_table(spark, tables_dir, "company_reports")
    latest = (reports.groupBy("symbol")
              .agg(F.max(F.struct("filed_at", "report_id", "text")).alias("r"))
              .select("symbol", F.col("r.report_id").alias("report_id"), F.col("r.text").alias("text")))
    companies = read_table(spark, tables_dir, "companies").select("symbol", "company").dropDuplicates(["symbol"])
    listed = latest.join(companies, "symbol")
    lexicon = read_table(spark, tables_dir, "lexicon")
    scores = valence_scores(listed, lexicon, "report_id", "text", carry_cols=("symbol", "company"))
    return scores.select("symbol", "company", "report_id", *VALENCE_PARTS)


def report_static_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current bar with its company's whole-period report compound score."""
    scores = latest_report_scores(spark, tables_dir).select(
        "symbol", "company", "report_id", F.col("compound").alias("report_sentiment"))
    bars = current_bars(spark, tables_dir).select("symbol", "date", "close")
    return join_static_sentiment(bars, scores).select(
        "symbol", "company", "date", "close", "report_id", "report_sentiment")


def report_sentiment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price features with the company's four report valence parts on every row."""
    scores = latest_report_scores(spark, tables_dir).select("symbol", *VALENCE_PARTS)
    feats = features_from_bars(current_bars(spark, tables_dir))
    return join_static_sentiment(feats, scores).select(
        "symbol", "date", "close", "volume", "moving_avg", "return_pct", "price_up", *VALENCE_PARTS)
