"""Labeled news and per-symbol news summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.dates import exchange_wall_clock
from marketmood.operators.filters import filter_dates, filter_symbols
from marketmood.operators.series import positional_dates
from marketmood.operators.text import attach_first_mention, top_per_group
from marketmood.sources import news as src
from marketmood.tables import read_table


def scan_labeled_news(spark: SparkSession, tables_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Every labeled item (repeats kept) with its day and a 1 / -1 / 0 score,
    optionally only some symbols and days [start, end)."""
    labels = read_table(spark, tables_dir, "news_labels")
    if symbols is not None:
        labels = filter_symbols(labels, symbols)
    out = src.scan_labeled_news(labels)
    return filter_dates(out, "date", start, end) if start is not None or end is not None else out


def daily_from_labels(labeled: DataFrame) -> DataFrame:
    score = F.col("sentiment_score")
    return (labeled.filter(F.col("date").isNotNull())
            .groupBy("symbol", "date")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.avg(score).cast("double").alias("mean_score"),
                 F.count_if(score == 1).alias("n_positive"),
                 F.count_if(score == -1).alias("n_negative")))


def daily_label_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (symbol, day): item count, mean score (zeros included) and label counts."""
    return daily_from_labels(scan_labeled_news(spark, tables_dir))


def scan_company_news(spark: SparkSession, tables_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """News summaries with feed position and a UTC publication time, optionally
    only some symbols and publication times [start, end)."""
    news = read_table(spark, tables_dir, "company_news")
    if symbols is not None:
        news = filter_symbols(news, symbols)
    out = src.scan_company_news(news)
    return filter_dates(out, "published_at", start, end) if start is not None or end is not None else out


def first_news_per_symbol_capped(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` summaries of each symbol in feed order (seq, then news_id)."""
    ranked = top_per_group(scan_company_news(spark, tables_dir), ["symbol"], ["seq", "news_id"], n)
    return ranked.select("symbol", F.col("rank").cast("int"), "news_id", "summary")


def positional_news_dates(spark: SparkSession, tables_dir: str, start: str = "2024-10-01") -> DataFrame:
    """Each summary dated start + i days, i its 0-based position in its symbol's feed."""
    news = scan_company_news(spark, tables_dir).select("news_id", "symbol", "seq")
    return positional_dates(news, start).select("news_id", "symbol", "seq", "positional_date")


def news_exchange_time(spark: SparkSession, tables_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Summary times as the exchange's zone-less wall clock and local trading date."""
    news = scan_company_news(spark, tables_dir).filter(F.col("published_at").isNotNull())
    local = exchange_wall_clock(F.col("published_at"), zone)
    return news.select("news_id", "symbol", local.alias("local_time"),
                       F.to_date(local).alias("local_date"))


def tag_first_mention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each summary attributed to the lowest-priority company whose ticker or
    name it contains (case-sensitive, also inside words); no match, no row."""
    news = scan_company_news(spark, tables_dir).select("news_id", "symbol", "summary")
    companies = read_table(spark, tables_dir, "companies")
    tagged = attach_first_mention(news, "summary", companies)
    return tagged.select("news_id", "symbol", "mentioned_symbol", "mentioned_priority")


LABELED_NEWS_SQL = """
SELECT label_id, symbol,
       CASE WHEN regexp_matches(substr(published_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN try_strptime(substr(published_at, 1, 10), '%Y-%m-%d')::DATE END AS date,
       CASE WHEN sentiment = 'positive' THEN 1 WHEN sentiment = 'negative' THEN -1 ELSE 0 END
         AS sentiment_score
FROM news_labels
"""

DAILY_LABEL_SENTIMENT_SQL = f"""
SELECT symbol, date, count(*) AS n_items, avg(sentiment_score)::DOUBLE AS mean_score,
       count(*) FILTER (WHERE sentiment_score = 1) AS n_positive,
       count(*) FILTER (WHERE sentiment_score = -1) AS n_negative
FROM ({LABELED_NEWS_SQL}) WHERE date IS NOT NULL
GROUP BY symbol, date
"""

COMPANY_NEWS_SQL = """
SELECT news_id, symbol, seq, summary,
       CASE WHEN datetime IS NOT NULL AND datetime <> 0 THEN to_timestamp(datetime) END
         AS published_at
FROM company_news
"""

FIRST_NEWS_CAPPED_SQL = f"""
SELECT symbol, rank::INTEGER AS rank, news_id, summary FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq, news_id) AS rank
  FROM ({COMPANY_NEWS_SQL}))
WHERE rank <= 100
"""

POSITIONAL_NEWS_DATES_SQL = f"""
SELECT news_id, symbol, seq,
       (DATE '2024-10-01' + (row_number() OVER (PARTITION BY symbol ORDER BY seq, news_id) - 1)::INTEGER)
         AS positional_date
FROM ({COMPANY_NEWS_SQL})
"""

NEWS_EXCHANGE_TIME_SQL = f"""
SELECT news_id, symbol, timezone('America/New_York', published_at) AS local_time,
       timezone('America/New_York', published_at)::DATE AS local_date
FROM ({COMPANY_NEWS_SQL}) WHERE published_at IS NOT NULL
"""

TAG_FIRST_MENTION_SQL = """
SELECT news_id, symbol, mentioned_symbol, mentioned_priority FROM (
  SELECT n.news_id, n.symbol, c.symbol AS mentioned_symbol, c.priority AS mentioned_priority,
         row_number() OVER (PARTITION BY n.news_id ORDER BY c.priority, c.symbol) AS rn
  FROM company_news n JOIN companies c
    ON length(n.summary) > 0
   AND (contains(n.summary, c.symbol) OR (length(c.company) > 0 AND contains(n.summary, c.company))))
WHERE rn = 1
"""
