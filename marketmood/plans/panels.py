"""Jobs that bring posts, news and prices together per company and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.dates import utc_day
from marketmood.functions.text import clean_post
from marketmood.operators.influence import influence
from marketmood.operators.sentiment import micropost_polarity
from marketmood.operators.text import search_keywords
from marketmood.plans import social
from marketmood.plans.news import DAILY_LABEL_SENTIMENT_SQL, daily_label_sentiment
from marketmood.plans.prices import PRICE_FEATURES_SQL, price_features
from marketmood.session import checkpoint_dir
from marketmood.tables import read_table


def scored_company_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post, symbol) pairs with the post's author, UTC day, polarity and label.

    A post speaks about every symbol whose search terms it holds, once per
    symbol. Posts are scored inside their rows before their tokens are matched.
    """
    posts = social.texted_posts(spark, tables_dir, "author", "created_at", "text").select(
        "post_id", "author", utc_day("created_at").alias("date"), "text", clean_post("text").alias("clean_text"))
    scored = micropost_polarity(posts, read_table(spark, tables_dir, "lexicon"),
                                carry_cols=("author", "date", "text"))
    return search_keywords(scored, read_table(spark, tables_dir, "companies"), company_col="symbol",
                           carry_cols=("author", "date", "polarity", "label"))


def author_call_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each author's posts about a company agreed with its next price move.

    Per author, symbol and day, more positive than negative posts call 'up',
    more negative ones 'down', and a tie calls nothing. Only days on which the
    symbol has a bar count.
    """
    sign = F.when(F.col("label") == "positive", 1).when(F.col("label") == "negative", -1).otherwise(0)
    calls = (scored_company_posts(spark, tables_dir).groupBy("author", "symbol", "date")
             .agg(F.sum(sign).alias("_net")).filter(F.col("_net") != 0))
    moves = price_features(spark, tables_dir).select("symbol", "date", "price_up")
    right = (F.col("_net") > 0) == (F.col("price_up") == 1)
    # Calls are counted per author and symbol first, so the number of symbols
    # needs no distinct aggregate.
    per_symbol = (calls.join(moves, ["symbol", "date"]).groupBy("author", "symbol")
                  .agg(F.count(F.lit(1)).alias("_n"), F.count_if(right).alias("_right")))
    out = per_symbol.groupBy("author").agg(F.sum("_n").alias("n_calls"), F.sum("_right").alias("n_right"),
                                           F.count(F.lit(1)).alias("n_symbols"))
    return out.withColumn("hit_rate", F.col("n_right") / F.col("n_calls"))


# A repost names whom it repeats before anything else.
REPOST_PATTERN = "^RT @([A-Za-z0-9_]+):"


def author_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author and everyone reposted, with the reposts by others and the influence these give."""
    posts = social.scan_microposts(spark, tables_dir).select(
        "author", F.regexp_extract("text", REPOST_PATTERN, 1).alias("person"))
    pairs = posts.groupBy("author", "person").agg(F.count(F.lit(1)).alias("n"))
    checkpoint_dir(spark)
    pairs = pairs.checkpoint()
    people = (pairs.select(F.explode(F.array("author", "person")).alias("person"))
              .filter(F.length("person") > 0).distinct())
    reposts = pairs.filter((F.length("person") > 0) & (F.col("person") != F.col("author")))
    made = reposts.groupBy("author").agg(F.sum("n").alias("made"))
    shares = reposts.join(made, "author").select(F.col("author").alias("reposter"), "person",
                                                 (F.col("n") / F.col("made")).alias("share"))
    got = reposts.groupBy("person").agg(F.sum("n").alias("n_reposts"), F.count(F.lit(1)).alias("n_reposters"))
    return (influence(shares.checkpoint(), people).join(got, "person", "left")
            .select(F.col("person").alias("author"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_reposts", "n_reposters")],
                    "influence"))


def public_sentiment_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bar with that day's news, micro-blog and forum sentiment.

    Each source is reduced to one row per (symbol, date) before its join, so
    none multiplies rows. A day without items has counts of 0 and NULL scores.
    """
    keys = ["symbol", "date"]
    news = daily_label_sentiment(spark, tables_dir).select(
        *keys, F.col("n_items").alias("news_items"), F.col("mean_score").alias("news_score"))
    posts = scored_company_posts(spark, tables_dir).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("post_score"))
    names = read_table(spark, tables_dir, "companies").select("symbol", "company").distinct()
    forum = (social.forum_daily_activity(spark, tables_dir).withColumnRenamed("day", "date")
             .join(names, "company").groupBy(*keys)
             .agg(F.sum("n_posts").alias("forum_items"), F.sum("total_upvotes").alias("forum_upvotes")))
    panel = price_features(spark, tables_dir).select(*keys, "close", "return_pct", "price_up")
    for source in (news, posts, forum):
        panel = panel.join(source, keys, "left")
    return panel.select(*keys, "close", "return_pct", "price_up",
                        F.coalesce("news_items", F.lit(0)).alias("news_items"), "news_score",
                        F.coalesce("posts", F.lit(0)).alias("posts"), "post_score",
                        F.coalesce("forum_items", F.lit(0)).alias("forum_items"),
                        F.coalesce("forum_upvotes", F.lit(0)).alias("forum_upvotes"))


_COMPANY_POSTS_SQL = f"""
SELECT DISTINCT m.post_id, c.symbol, m.author, m.created_at::DATE AS date, s.polarity, s.label
FROM ({social.SEARCH_KEYWORDS_SQL}) k
JOIN companies c USING (company_id)
JOIN ({social.MICROPOSTS_SQL}) m ON m.post_id = k.post_id
JOIN ({social.MICROPOST_POLARITY_SQL}) s ON s.post_id = k.post_id
"""

AUTHOR_CALL_RECORD_SQL = f"""
WITH p AS ({_COMPANY_POSTS_SQL}), f AS ({PRICE_FEATURES_SQL}),
c AS (SELECT author, symbol, date,
             count(*) FILTER (WHERE label = 'positive') AS pos, count(*) FILTER (WHERE label = 'negative') AS neg
      FROM p GROUP BY ALL)
SELECT author, count(*) AS n_calls,
       count(*) FILTER (WHERE (pos > neg AND price_up = 1) OR (pos < neg AND price_up = 0)) AS n_right,
       count(DISTINCT symbol) AS n_symbols, n_right / n_calls AS hit_rate
FROM c JOIN f USING (symbol, date) WHERE pos <> neg GROUP BY author
"""

PUBLIC_SENTIMENT_PANEL_SQL = f"""
WITH p AS ({_COMPANY_POSTS_SQL}),
posts AS (SELECT symbol, date, count(DISTINCT post_id) AS posts, avg(polarity) AS post_score FROM p GROUP BY ALL),
forum AS (SELECT n.symbol, a.day AS date, sum(n_posts)::BIGINT AS forum_items,
                 sum(total_upvotes)::BIGINT AS forum_upvotes
          FROM ({social.FORUM_DAILY_ACTIVITY_SQL}) a
          JOIN (SELECT DISTINCT symbol, company FROM companies) n USING (company) GROUP BY ALL)
SELECT f.symbol, f.date, f.close, f.return_pct, f.price_up,
       coalesce(d.n_items, 0) AS news_items, d.mean_score AS news_score,
       coalesce(posts.posts, 0) AS posts, posts.post_score,
       coalesce(forum.forum_items, 0) AS forum_items, coalesce(forum.forum_upvotes, 0) AS forum_upvotes
FROM ({PRICE_FEATURES_SQL}) f
LEFT JOIN ({DAILY_LABEL_SENTIMENT_SQL}) d USING (symbol, date)
LEFT JOIN posts USING (symbol, date)
LEFT JOIN forum USING (symbol, date)
"""
