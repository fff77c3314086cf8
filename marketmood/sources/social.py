"""Forum submissions and micro-blog posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.functions.dates import epoch_seconds_to_timestamp

MICROPOST_COLUMNS = ["post_id", "query", "seq", "author", "text", "retweet_count", "lang",
                     "created_at"]


def scan_forum_posts(posts: DataFrame) -> DataFrame:
    """Forum submissions once each.

    A post fetched twice is an identical row, so whole-row ``distinct`` is the
    dedup: a hash aggregate on the row, combined map-side before the shuffle.
    """
    return (posts.select("id", "company", "title", "selftext", "score", "created_utc").distinct()
            .select("id", "company", "title",
                    F.coalesce(F.col("selftext"), F.lit("")).alias("text"),
                    F.col("score").alias("upvotes"),
                    epoch_seconds_to_timestamp(F.col("created_utc")).alias("created_at")))


def scan_microposts(posts: DataFrame, columns=MICROPOST_COLUMNS) -> DataFrame:
    """Searched microposts once each, raw text untouched, ``seq`` ordering arrival.

    Only ``columns`` (which must name ``post_id``) are read and shuffled.

    Re-delivered rows are identical, so a whole-row ``distinct`` removes
    them. The rows are hash-partitioned on ``post_id`` first (a post has only
    a few re-deliveries, so no key is hot); the distinct then runs inside
    each partition, and every later per-post aggregate, such as summing a
    post's token scores, reuses that partitioning instead of shuffling again.
    """
    return posts.select(*columns).repartition("post_id").distinct()
