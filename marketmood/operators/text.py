"""Attributing text to companies, keyword search and micropost dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.operators.lookup import with_dictionary

def attach_first_mention(rows: DataFrame, text_col: str, dictionary: DataFrame,
                         term_cols=("symbol", "company"), priority_col: str = "priority",
                         label_col: str = "symbol", carry_cols=()) -> DataFrame:
    """``rows`` with the dictionary entry of lowest priority whose terms occur in the
    text as case-sensitive substrings, also inside longer words.

    Adds ``mentioned_<label_col>`` and ``mentioned_priority`` (and
    ``mentioned_<c>`` for each of ``carry_cols``, taken from the winning entry).
    Rows that mention no entry, or have no text, are dropped. Among entries of
    equal priority the smaller label wins.

    Each text is read once, inside its row: from every character that some term
    begins with, a stretch as long as the longest term is cut, and its
    beginnings, one per length that terms have, are looked up among the terms.
    """
    entry = F.struct(F.col(priority_col).cast("int").alias("priority"), F.col(label_col).alias("label"),
                     *[F.col(c).alias(f"carry_{c}") for c in carry_cols])
    terms = (dictionary.select(entry.alias("entry"), F.explode(F.array(*[F.col(c) for c in term_cols])).alias("term"))
             .filter(F.length("term") > 0).groupBy("term").agg(F.min("entry").alias("entry")))
    shape = terms.agg(F.array_sort(F.collect_set(F.length("term"))).alias("lengths"),
                      F.collect_set(F.substring("term", 1, 1)).alias("letters")).first()
    letters = "".join(f"\\x{{{ord(letter):x}}}" for letter in shape["letters"]) or "\\x{0}"
    stretch = f"(?s)(?=([{letters}].{{0,{max(shape['lengths'], default=1) - 1}}}))"
    packed, look_up = with_dictionary(rows, terms, "term", "entry", "_terms")
    stretches = F.array_distinct(F.regexp_extract_all(F.col(text_col), F.lit(stretch), 1))
    # A stretch shorter than a term is looked up whole, which does no harm.
    found = F.transform(stretches, lambda s: F.array_min(F.array(
        *[look_up(F.substring(s, 1, n)) for n in shape["lengths"] or [1]])))
    best = packed.withColumn("_best", F.array_min(found)).filter(F.col("_best").isNotNull())
    return best.select(*rows.columns, F.col("_best.label").alias(f"mentioned_{label_col}"),
                       F.col("_best.priority").alias("mentioned_priority"),
                       *[F.col(f"_best.carry_{c}").alias(f"mentioned_{c}") for c in carry_cols])


TOKEN_PATTERN = r"[#$]?[A-Za-z0-9]+"


def search_tokens(c) -> F.Column:
    """Distinct lower-cased tokens: runs of ASCII letters and digits, each
    optionally led by one '#' or '$'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0),
                                        lambda t: F.lower(t)))


def search_keywords(posts: DataFrame, companies: DataFrame, text_col: str = "text",
                    id_col: str = "post_id", carry_cols=(), company_col: str = "company_id") -> DataFrame:
    """(post, company) pairs where a company's search term equals a token of
    the post, words, hashtags and cashtags alike; n_terms counts distinct
    matching terms. Case never matters; an empty term list matches nothing.

    While the terms table is small, Spark broadcasts it and hot terms (one
    cashtag may carry a large share of posts) cost no shuffle skew; past that,
    adaptive execution splits skewed keys.
    ``carry_cols`` (constant per post, and small) ride along as grouping
    keys, so no join back to the posts is needed. ``company_col`` names the
    column that tells companies apart.
    """
    terms = (companies.select(company_col, F.explode("search_terms").alias("term"))
             .select(company_col, F.lower("term").alias("term"))
             .filter(F.col("term").isNotNull())
             .distinct())
    carry = [c for c in carry_cols if c != id_col]
    tokens = (posts.filter(F.col(text_col).isNotNull())
              .select(id_col, *carry, F.explode(search_tokens(F.col(text_col))).alias("term")))
    pairs = tokens.join(terms, "term")
    return (pairs.groupBy(id_col, company_col, *carry)
            .agg(F.count_distinct("term").cast("int").alias("n_terms")))


def conditional_dedup(posts: DataFrame, group_cols=("query", "text"), order_col: str = "seq",
                      keep_col: str = "retweet_count", id_col: str = "post_id",
                      carry_cols=()) -> DataFrame:
    """Drop a post only when it has no retweets and an earlier post (smaller
    ``order_col``) of its group carries the same raw text.

    Returns the group columns, ``order_col``, ``id_col``, ``keep_col`` and
    ``carry_cols`` of the kept posts. A group of copies can hold a large share
    of all posts, so no window or join is keyed on it. Every post competes to
    be the first of its group, and a post with retweets also stands alone,
    under its own id: one partially-aggregated minimum (combined before the
    shuffle) over one read of the posts settles both.
    """
    groups = list(group_cols)
    carried = [c for c in carry_cols if c not in groups]
    own = F.col(id_col)
    alone = F.explode(F.when(F.col(keep_col) != 0, F.array(own, F.lit(None))).otherwise(F.array(F.lit(None))))
    post = F.struct(F.col(order_col), own, F.col(keep_col), *[F.col(c) for c in carried])
    return (posts.select("*", alone.alias("_alone")).groupBy(*groups, "_alone").agg(F.min(post).alias("_first"))
            .filter(F.col("_alone").isNotNull() | (F.col(f"_first.{keep_col}") == 0))
            .select(*groups, "_first.*"))


def top_per_group(df: DataFrame, group_cols, order_cols, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order_cols`` order, ranked 1..n.

    Spark plans ``row_number() <= n`` as a group limit that is applied before
    the shuffle as well, so a hot group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n))
