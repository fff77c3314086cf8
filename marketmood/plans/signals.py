"""What news says about prices: words before rises and falls, and a comparison of ready-made sentiment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.stats import pearson_r
from marketmood.operators.filters import filter_valid_scores
from marketmood.operators.series import series_window
from marketmood.plans import responses
from marketmood.plans.correlation import pearson_sql
from marketmood.plans.news import DAILY_LABEL_SENTIMENT_SQL, NEWS_EXCHANGE_TIME_SQL, daily_label_sentiment, news_exchange_time
from marketmood.plans.prices import PRICE_FEATURES_SQL, price_features
from marketmood.tables import read_table

SOURCES = ("labels", "highlights", "articles", "daily")


def with_next_return(rows: DataFrame, features: DataFrame, day: str = "date") -> DataFrame:
    """``rows`` with ``next_return``, the return of the symbol's first bar after
    ``day``. Rows without a later bar are dropped.

    Every bar stands for the calendar days since the bar before it, so this is
    an equi-join on (symbol, day) however many rows a symbol has.
    """
    previous = F.lag("date").over(series_window())
    bars = features.select("symbol", "date", F.col("return_pct").alias("next_return"), previous.alias("_previous"))
    eve = F.date_sub("date", 1)
    days = bars.select("symbol", "next_return", F.explode(F.sequence(F.coalesce("_previous", eve), eve)).alias("_day"))
    first = features.groupBy("symbol").agg(F.date_sub(F.min("date"), 1).alias("_first"))
    return (rows.join(first, "symbol").withColumn("_day", F.greatest(day, "_first"))
            .join(days, ["symbol", "_day"]).drop("_day", "_first"))


def market_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word of the news with the mean return that followed it, beside its lexicon weight.

    A story counts each of its words once; its return is that of the symbol's
    first bar after the story's day on the exchange.
    """
    news = read_table(spark, tables_dir, "company_news").select("news_id", "summary")
    dated = news_exchange_time(spark, tables_dir).join(news, "news_id").select("symbol", "local_date", "summary")
    stories = with_next_return(dated, price_features(spark, tables_dir), "local_date").filter(F.col("next_return").isNotNull())
    words = F.array_distinct(F.transform(F.regexp_extract_all("summary", F.lit("[A-Za-z]+"), 0), F.lower))
    # The null word stands for all stories, those without any word included.
    every = F.array(F.lit(None).cast("string"))
    r = F.col("next_return")
    stats = (stories.select("next_return", F.explode(F.concat(every, F.coalesce(words, F.array().cast("array<string>")))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n_stories"), F.avg(r).alias("mean_return"),
                                  F.when(F.min(r) < F.max(r), F.stddev_samp(r)).alias("_deviation")))
    mean = stats.filter(F.col("word").isNull()).select(F.col("mean_return").alias("_mean"))
    weights = (read_table(spark, tables_dir, "lexicon").filter(F.col("kind") == "word")
               .select(F.col("token").alias("word"), F.col("weight").alias("lexicon_weight")))
    effect = F.col("mean_return") - F.col("_mean")
    return (stats.filter(F.col("word").isNotNull()).withColumn("_mean", mean.scalar()).join(weights, "word", "left")
            .select("word", "n_stories", "mean_return", effect.alias("effect"),
                    F.try_divide(effect, F.col("_deviation") / F.sqrt("n_stories")).alias("t_value"), "lexicon_weight"))


def source_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source``, ``symbol``, ``date`` and ``score`` of the four ready-made news sentiments."""
    highlights = (filter_valid_scores(responses.attributed_highlights(spark, tables_dir))
                  .select("symbol", responses.date_key("published_at").alias("date"), F.col("sentiment_score").alias("score")))
    articles = (filter_valid_scores(responses.tag_symbol_news(spark, tables_dir))
                .select("symbol", F.col("publication_date").alias("date"), F.col("sentiment_score").alias("score")))
    feeds = read_table(spark, tables_dir, "companies").select("symbol", "feed_symbol").distinct()
    daily = (responses.daily_sentiment_index(spark, tables_dir).join(feeds, "feed_symbol")
             .select("symbol", "date", F.col("normalized").alias("score")))
    labels = daily_label_sentiment(spark, tables_dir).select("symbol", "date", F.col("mean_score").alias("score"))
    named = [rows.withColumn("source", F.lit(name)) for name, rows in zip(SOURCES, (labels, highlights, articles, daily))]
    return (reduce(DataFrame.unionByName, named).filter(F.col("date").isNotNull() & F.col("score").isNotNull())
            .groupBy("source", "symbol", "date").agg(F.avg("score").alias("score")))


def news_source_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source of news sentiment: its coverage, its agreement with the others, and with the next return."""
    scores = source_scores(spark, tables_dir)
    # At most one score per source, so a day's list is short.
    by_day = scores.groupBy("symbol", "date").agg(F.array_sort(F.collect_list(F.struct("source", "score"))).alias("all"))
    each = by_day.select("symbol", "date", "all", F.inline("all"))
    others = F.filter("all", lambda s: s["source"] != F.col("source"))
    mean = F.aggregate(others, F.lit(0.0), lambda total, s: total + s["score"])
    each = each.select("source", "symbol", "date", "score", F.try_divide(mean, F.size(others)).alias("others"))
    features = price_features(spark, tables_dir).select("symbol", "date", "return_pct")
    followed = with_next_return(scores, features).groupBy("source").agg(
        F.count("next_return").alias("n_next"), pearson_r("score", "next_return").alias("r_next"))
    covered = (each.groupBy("source", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.count("others").alias("shared")).groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_symbols"), F.sum("n").alias("n_days"), F.sum("shared").alias("n_shared")))
    agreed = each.groupBy("source").agg(pearson_r("score", "others").alias("r_others"))
    sources = spark.createDataFrame([(name,) for name in SOURCES], "source string")
    out = sources.join(covered, "source", "left").join(agreed, "source", "left").join(followed, "source", "left")
    return out.select("source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_symbols", "n_days", "n_shared")],
                      "r_others", F.coalesce("n_next", F.lit(0)).alias("n_next"), "r_next")


MARKET_LEXICON_SQL = f"""
WITH s AS (SELECT t.news_id, n.summary, f.return_pct AS r
           FROM ({NEWS_EXCHANGE_TIME_SQL}) t JOIN company_news n USING (news_id)
           ASOF JOIN ({PRICE_FEATURES_SQL}) f ON t.symbol = f.symbol AND t.local_date < f.date),
k AS (SELECT news_id, r, unnest(list_distinct(list_transform(regexp_extract_all(summary, '[A-Za-z]+'), lambda w: lower(w)))) AS word
      FROM s WHERE r IS NOT NULL),
g AS (SELECT word, count(*) AS n_stories, avg(r) AS mean_return,
             avg(r) - (SELECT avg(r) FROM s) AS effect,
             CASE WHEN min(r) < max(r) THEN stddev_samp(r) END AS s
      FROM k GROUP BY word)
SELECT word, n_stories, mean_return, effect, effect / (s / sqrt(n_stories)) AS t_value, l.weight AS lexicon_weight
FROM g LEFT JOIN lexicon l ON l.token = g.word AND l.kind = 'word'
"""

NEWS_SOURCE_SCORECARD_SQL = f"""
WITH h AS (SELECT r.symbol, try_strptime(substr(e.published_at, 1, 10), '%Y-%m-%d')::DATE AS date, r.sentiment_score AS score
           FROM ({responses.NEWS_HIGHLIGHT_REPORT_SQL}) r
           JOIN ({responses.ENTITY_NEWS_SQL}) e USING (response_id, article_pos, entity_pos, highlight_pos)),
a AS (SELECT 'labels' AS source, symbol, date, mean_score AS score FROM ({DAILY_LABEL_SENTIMENT_SQL})
      UNION ALL SELECT 'highlights', symbol, date, score FROM h WHERE score <> 0
      UNION ALL SELECT 'articles', symbol, publication_date, sentiment_score FROM ({responses.TAG_SYMBOL_NEWS_SQL})
                WHERE sentiment_score <> 0
      UNION ALL SELECT 'daily', c.symbol, d.date, d.normalized
                FROM ({responses.DAILY_SENTIMENT_INDEX_SQL}) d JOIN (SELECT DISTINCT symbol, feed_symbol FROM companies) c USING (feed_symbol)),
s AS (SELECT source, symbol, date, avg(score) AS score FROM a WHERE date IS NOT NULL AND score IS NOT NULL GROUP BY ALL),
o AS (SELECT s.source, s.symbol, s.date, any_value(s.score) AS score, avg(t.score) AS others
      FROM s LEFT JOIN s t ON t.symbol = s.symbol AND t.date = s.date AND t.source <> s.source GROUP BY ALL),
n AS (SELECT o.*, f.return_pct AS r FROM o ASOF LEFT JOIN ({PRICE_FEATURES_SQL}) f ON o.symbol = f.symbol AND o.date < f.date)
SELECT source, count(DISTINCT symbol) AS n_symbols, count(score) AS n_days, count(others) AS n_shared,
       {pearson_sql('score', 'others')} AS r_others, count(r) AS n_next, {pearson_sql('score', 'r')} AS r_next
FROM (SELECT unnest(['labels', 'highlights', 'articles', 'daily']) AS source) LEFT JOIN n USING (source) GROUP BY source
"""
