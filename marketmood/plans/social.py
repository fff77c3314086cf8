"""Forum and micro-blog jobs: scans, activity, top posts, cleaning, dedup,
polarity reports, keyword attribution and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.dates import iso_utc_text, utc_day
from marketmood.functions.text import clean_post
from marketmood.operators import sentiment
from marketmood.operators import text as ops
from marketmood.operators.aggregates import sentiment_shares
from marketmood.operators.filters import filter_recent
from marketmood.operators.reshape import union_by_name
from marketmood.sources import social as src
from marketmood.tables import read_table

DEFAULT_AS_OF = "2024-12-31T00:00:00Z"
RECENT_DAYS = 90
TOP_POSTS = 100
SAMPLES_PER_LABEL = 10
TOP_CASHTAGS = 10
DEDUP_COLUMNS = ("query", "seq", "retweet_count")

# Posts that name one of these companies and one of these topics.
TERM_GROUPS = (("#arnwell", "$ARN", "#torvane", "$TOR", "#kelmont", "$KEL"), ("defense", "contract", "earnings"))


def scan_forum_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forum submissions once each, with body and UTC creation time."""
    return src.scan_forum_posts(read_table(spark, tables_dir, "forum_posts"))


def forum_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per searched company and UTC day: posts, total upvotes and removed bodies."""
    posts = scan_forum_posts(spark, tables_dir)
    return (posts.groupBy("company", utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("upvotes").alias("total_upvotes"),
                 F.count_if(F.col("text") == "[removed]").alias("n_removed")))


def forum_recent_top_posts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                           days: int = RECENT_DAYS, k: int = TOP_POSTS) -> DataFrame:
    """The recent members of each company's all-time top ``k`` posts by upvotes.

    The rank is taken over all of a company's posts first and the recency
    filter applied after, so an old post can push a recent one out of the top.
    """
    posts = scan_forum_posts(spark, tables_dir)
    top = ops.top_per_group(posts, ["company"], [F.col("upvotes").desc(), F.col("id").asc()], k)
    recent = filter_recent(top, "created_at", as_of, days)
    return recent.select("company", F.col("rank").cast("int"), "id", "title", "text", "upvotes",
                         iso_utc_text("created_at").alias("date"))


def forum_sentiment_export(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recent top posts per company with the body's compound valence as sentiment_score.

    The title is not scored. Write it with ``marketmood.sinks.write_company_json``.
    """
    recent = forum_recent_top_posts(spark, tables_dir, as_of)
    lexicon = read_table(spark, tables_dir, "lexicon")
    # At most k posts per company reach the scorer, so their columns ride
    # along with the scores instead of being joined back.
    scores = sentiment.valence_scores(recent, lexicon, "id", "text",
                                      carry_cols=("company", "title", "text", "upvotes", "date"))
    return scores.select("company", "id", "title", "text", "upvotes", "date",
                         F.col("compound").alias("sentiment_score"))


def forum_archive(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, scored: bool = True) -> DataFrame:
    """One row per dictionary company: ``company``, the ``path`` of its archive
    file and its recent top ``posts`` in rank order, an empty list when it has none.

    With ``scored``, each post also holds its body's compound valence. A
    company has at most ``TOP_POSTS`` posts, so its list is small.
    """
    recent = forum_recent_top_posts(spark, tables_dir, as_of)
    fields = ["title", "text", "upvotes", "date"]
    if scored:
        recent = sentiment.valence_scores(recent, read_table(spark, tables_dir, "lexicon"), "id", "text",
                                          carry_cols=("company", "rank", *fields))
        recent = recent.withColumnRenamed("compound", "sentiment_score")
        fields.append("sentiment_score")
    ranked = recent.groupBy("company").agg(F.array_sort(F.collect_list(F.struct("rank", *fields))).alias("_ranked"))
    posts = F.transform("_ranked", lambda p: F.struct(*[p[f].alias(f) for f in fields]))
    names = read_table(spark, tables_dir, "companies").select("company").distinct()
    listed = names.join(ranked, "company", "left").withColumn("posts", posts)
    path = F.format_string("fin_text/%s/social_media/reddit/%s_reddit_data.json", "company", "company")
    return listed.select("company", path.alias("path"), F.coalesce("posts", F.array()).alias("posts"))


def company_forum_archive(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every dictionary company with its recent top posts, for one JSON array per company.

    ``marketmood.sinks.write_json_arrays`` writes the scored form of these rows.
    """
    return forum_archive(spark, tables_dir, as_of, scored=False)


def scan_microposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searched microposts once each, raw text kept, in arrival order."""
    return src.scan_microposts(read_table(spark, tables_dir, "microposts"))


def texted_posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Microposts that have a text, once each: ``post_id``, ``text`` and ``columns`` only."""
    wanted = dict.fromkeys(("post_id", "text", *columns))
    posts = src.scan_microposts(read_table(spark, tables_dir, "microposts"), list(wanted))
    return posts.filter(F.col("text").isNotNull())


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micropost texts without mentions, links and non-ASCII-alphanumeric characters."""
    return texted_posts(spark, tables_dir).select("post_id", clean_post("text").alias("clean_text"))


def conditional_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts kept when first of their (query, raw text) group or retweeted."""
    kept = ops.conditional_dedup(texted_posts(spark, tables_dir, *DEDUP_COLUMNS))
    return kept.select("post_id", "query", "seq", "retweet_count")


def micropost_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lexicon polarity of each cleaned post and its sign label."""
    lexicon = read_table(spark, tables_dir, "lexicon")
    return sentiment.micropost_polarity(clean_posts(spark, tables_dir), lexicon)


def labeled_kept_posts(spark: SparkSession, tables_dir: str,
                       carry=("query", "seq", "text", "created_at")) -> DataFrame:
    """Posts kept by the conditional dedup, each with its polarity label.

    Only the ``carry`` columns travel through the dedup and the scoring, so
    a report that needs the query alone never ships post texts.
    """
    carry = tuple(dict.fromkeys(("query",) + tuple(carry)))
    extra = tuple(c for c in carry if c not in ("query", "seq", "text"))
    kept = ops.conditional_dedup(texted_posts(spark, tables_dir, *DEDUP_COLUMNS, *extra), carry_cols=extra)
    lexicon = read_table(spark, tables_dir, "lexicon")
    staged = kept.select("post_id", *carry, clean_post("text").alias("clean_text"))
    return sentiment.micropost_polarity(staged, lexicon, carry_cols=carry)


def micropost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query: percentages of positive, negative and neutral kept posts."""
    return sentiment_shares(labeled_kept_posts(spark, tables_dir, carry=("query",)), ["query"])


def sentiment_shares_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query and UTC day of posting: percentages of positive and negative kept posts."""
    posts = labeled_kept_posts(spark, tables_dir, carry=("query", "created_at"))
    return sentiment_shares(posts.withColumn("day", utc_day("created_at")), ["query", "day"], neutral=False)


def micropost_samples(spark: SparkSession, tables_dir: str, n: int = SAMPLES_PER_LABEL) -> DataFrame:
    """Per query, the first ``n`` positive and first ``n`` negative kept posts by arrival."""
    posts = labeled_kept_posts(spark, tables_dir, carry=("query", "seq", "text"))
    top = ops.top_per_group(posts, ["query", "label"], ["seq"], n)
    # Neutral groups are ranked too (at most n rows each) and dropped after the
    # ranking. The test reads the rank, so Catalyst keeps it above the window
    # instead of pushing a copy of the text scoring below the dedup.
    wanted = F.when(F.col("rank") <= n, F.col("label")).isin("positive", "negative")
    return top.filter(wanted).select("query", "label", F.col("rank").cast("int"), "post_id", "text")


def search_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post, company) pairs whose search terms equal a token of the post."""
    return ops.search_keywords(texted_posts(spark, tables_dir),
                               read_table(spark, tables_dir, "companies"))


def search_term_groups(spark: SparkSession, tables_dir: str, groups=TERM_GROUPS, lang: str = "en",
                       since: str = "2023-01-01") -> DataFrame:
    """Posts that hold at least one term of every group, in one language, since a UTC day.

    Terms equal whole tokens (a leading '#' or '$' counts, case does not); a
    group without terms matches nothing. Language and time are compared on raw
    columns, so both reach the Parquet scan.
    """
    posts = read_table(spark, tables_dir, "microposts").filter(
        (F.col("lang") == lang) & (F.col("created_at") >= F.lit(f"{since}T00:00:00Z").cast("timestamp")))
    tokens = ops.search_tokens(F.col("text"))
    found = F.lit(True)
    for group in groups:
        terms = F.array(*[F.lower(F.lit(term)) for term in group]).cast("array<string>")
        found = found & F.arrays_overlap(tokens, terms)
    wanted = posts.filter(F.col("text").isNotNull() & found)
    return src.scan_microposts(wanted, ["post_id", "created_at", "author", "text"])


def company_mention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct matching posts and authors per company and UTC day.

    The keyword pairs hold each (post, company) once and posts are read once
    each, so matching posts are counted by a plain count; the only distinct
    aggregate left, authors, is planned as a group-by on (company, day,
    author) first, so a busy company-day is spread by author.
    """
    pairs = ops.search_keywords(texted_posts(spark, tables_dir, "author", "created_at"),
                                read_table(spark, tables_dir, "companies"),
                                carry_cols=("author", "created_at"))
    return (pairs.groupBy("company_id", utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count_distinct("author").alias("n_authors")))


def approx_distinct_authors(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct authors per query from a HyperLogLog++ sketch (relative
    standard deviation ``rsd``), merged map-side, so a hot query costs no skew."""
    posts = read_table(spark, tables_dir, "microposts")
    return posts.groupBy("query").agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("distinct_authors"))


def approx_top_cashtags(spark: SparkSession, tables_dir: str, k: int = TOP_CASHTAGS) -> DataFrame:
    """Per UTC day, the ``k`` cashtags found in the most posts (each post counts a tag once).

    Counts are exact (a partially aggregated group-by on day and tag), which is
    within any approximation margin; the ranking keeps at most ``k`` rows per
    day before the final shuffle.
    """
    posts = texted_posts(spark, tables_dir, "created_at")
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"\$([A-Za-z]+)"), 1),
                                        lambda t: F.concat(F.lit("$"), F.upper(t))))
    per_post = posts.select(utc_day("created_at").alias("day"), F.explode(tags).alias("cashtag"))
    counts = per_post.groupBy("day", "cashtag").agg(F.count(F.lit(1)).alias("posts"))
    top = ops.top_per_group(counts, ["day"], [F.col("posts").desc(), F.col("cashtag").asc()], k)
    return top.select("day", F.col("rank").cast("int"), "cashtag", "posts")


def unified_text_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News summaries, forum posts and microposts stacked into one tagged text table."""
    from marketmood.plans.news import scan_company_news

    news = scan_company_news(spark, tables_dir).select(
        F.lit("company_news").alias("source"), F.col("news_id").cast("string").alias("source_key"),
        "symbol", F.col("published_at").alias("ts"), F.col("summary").alias("text"))
    forum = scan_forum_posts(spark, tables_dir).select(
        F.lit("forum").alias("source"), F.col("id").alias("source_key"),
        F.lit(None).cast("string").alias("symbol"), F.col("created_at").alias("ts"),
        F.when(F.col("text") == "", F.col("title"))
        .otherwise(F.concat_ws(" ", "title", "text")).alias("text"))
    micro = scan_microposts(spark, tables_dir).select(
        F.lit("micropost").alias("source"), F.col("post_id").cast("string").alias("source_key"),
        F.lit(None).cast("string").alias("symbol"), F.col("created_at").alias("ts"), "text")
    return union_by_name(news, forum, micro)


FORUM_POSTS_SQL = """
SELECT DISTINCT ON (id) id, company, title, coalesce(selftext, '') AS text, score AS upvotes,
       make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) AS created_at
FROM forum_posts
"""

FORUM_DAILY_ACTIVITY_SQL = f"""
SELECT company, created_at::DATE AS day, count(*) AS n_posts, sum(upvotes)::BIGINT AS total_upvotes,
       count(*) FILTER (WHERE text = '[removed]') AS n_removed
FROM ({FORUM_POSTS_SQL}) GROUP BY company, day
"""

FORUM_RECENT_TOP_POSTS_SQL = f"""
SELECT company, rank::INTEGER AS rank, id, title, text, upvotes,
       CASE WHEN microsecond(created_at) % 1000000 <> 0
            THEN strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f')
            ELSE strftime(created_at, '%Y-%m-%dT%H:%M:%S') END AS date
FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY upvotes DESC, id ASC) AS rank
      FROM ({FORUM_POSTS_SQL}))
WHERE rank <= 100 AND created_at >= TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 90 DAY
"""

MICROPOSTS_SQL = """
SELECT DISTINCT ON (post_id) post_id, query, seq, author, text, retweet_count, lang, created_at
FROM microposts
"""

# Post cleaning in SQL (RE2): Python's Unicode classes are spelled out.
_NOT_SPACE = "[^\\s\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{85}]"
CLEAN_POSTS_SQL = f"""
SELECT post_id,
       trim(regexp_replace(regexp_replace(text,
            '(@[A-Za-z0-9]+)|([^0-9A-Za-z \\t])|([\\pL\\pN_]+://{_NOT_SPACE}+)', ' ', 'g'),
            '[ \\t]+', ' ', 'g')) AS clean_text
FROM ({MICROPOSTS_SQL}) WHERE text IS NOT NULL
"""

CONDITIONAL_DEDUP_SQL = f"""
SELECT post_id, query, seq, retweet_count FROM (
  SELECT *, row_number() OVER (PARTITION BY query, text ORDER BY seq, post_id) AS rn
  FROM ({MICROPOSTS_SQL}) WHERE text IS NOT NULL)
WHERE rn = 1 OR retweet_count <> 0
"""

MICROPOST_POLARITY_SQL = f"""
WITH c AS ({CLEAN_POSTS_SQL}),
t AS (SELECT post_id, regexp_extract_all(lower(clean_text), '[a-z]+') AS toks FROM c),
u AS (SELECT post_id, toks, generate_subscripts(toks, 1) AS i FROM t),
v AS (SELECT u.post_id, w.kind AS wk, w.weight AS ww, a.kind AS ak, a.weight AS aw, b.kind AS bk
      FROM u LEFT JOIN lexicon w ON w.token = u.toks[u.i]
             LEFT JOIN lexicon a ON u.i >= 2 AND a.token = u.toks[u.i - 1]
             LEFT JOIN lexicon b ON u.i >= 3 AND b.token = u.toks[u.i - 2]),
s AS (SELECT post_id,
             avg(CASE WHEN wk = 'word' THEN
                   ww * (CASE WHEN ak = 'booster' THEN 1 + aw ELSE 1 END)
                      * (CASE WHEN ak = 'negator' OR (ak = 'booster' AND bk = 'negator') THEN -0.5 ELSE 1 END)
                 END) AS m
      FROM v GROUP BY post_id),
p AS (SELECT c.post_id, greatest(-1.0, least(1.0, coalesce(s.m / 4.0, 0.0))) AS polarity
      FROM c LEFT JOIN s USING (post_id))
SELECT post_id, polarity,
       CASE WHEN polarity > 0 THEN 'positive' WHEN polarity = 0 THEN 'neutral' ELSE 'negative' END AS label
FROM p
"""

_LABELED_KEPT_SQL = f"""
SELECT d.post_id, d.query, d.seq, m.text, m.created_at, p.label
FROM ({CONDITIONAL_DEDUP_SQL}) d JOIN ({MICROPOST_POLARITY_SQL}) p USING (post_id)
JOIN ({MICROPOSTS_SQL}) m USING (post_id)
"""

MICROPOST_REPORT_SQL = f"""
SELECT query, count(*) AS n_posts,
       100.0 * count(*) FILTER (WHERE label = 'positive') / count(*) AS positive_pct,
       100.0 * count(*) FILTER (WHERE label = 'negative') / count(*) AS negative_pct,
       100.0 - 100.0 * count(*) FILTER (WHERE label = 'positive') / count(*)
             - 100.0 * count(*) FILTER (WHERE label = 'negative') / count(*) AS neutral_pct
FROM ({_LABELED_KEPT_SQL}) GROUP BY query
"""

SENTIMENT_SHARES_BY_DAY_SQL = f"""
SELECT query, created_at::DATE AS day, count(*) AS n_posts,
       100.0 * count(*) FILTER (WHERE label = 'positive') / count(*) AS positive_pct,
       100.0 * count(*) FILTER (WHERE label = 'negative') / count(*) AS negative_pct
FROM ({_LABELED_KEPT_SQL}) GROUP BY query, day
"""

MICROPOST_SAMPLES_SQL = f"""
SELECT query, label, rank::INTEGER AS rank, post_id, text FROM (
  SELECT *, row_number() OVER (PARTITION BY query, label ORDER BY seq) AS rank
  FROM ({_LABELED_KEPT_SQL}) WHERE label IN ('positive', 'negative'))
WHERE rank <= 10
"""

SEARCH_KEYWORDS_SQL = f"""
WITH p AS (SELECT post_id, unnest(list_distinct(list_transform(
                  regexp_extract_all(text, '[#$]?[A-Za-z0-9]+'), lambda t: lower(t)))) AS term
           FROM ({MICROPOSTS_SQL}) WHERE text IS NOT NULL),
c AS (SELECT DISTINCT company_id, lower(unnest(search_terms)) AS term FROM companies)
SELECT post_id, company_id, count(DISTINCT term)::INTEGER AS n_terms
FROM p JOIN c USING (term) GROUP BY post_id, company_id
"""

SEARCH_TERM_GROUPS_SQL = f"""
SELECT post_id, created_at, author, text FROM (
  SELECT *, list_transform(regexp_extract_all(text, '[#$]?[A-Za-z0-9]+'), lambda t: lower(t)) AS tokens
  FROM ({MICROPOSTS_SQL}))
WHERE lang = 'en' AND created_at >= TIMESTAMP '2023-01-01 00:00:00'
  AND list_has_any(tokens, ['#arnwell', '$arn', '#torvane', '$tor', '#kelmont', '$kel'])
  AND list_has_any(tokens, ['defense', 'contract', 'earnings'])
"""

COMPANY_FORUM_ARCHIVE_SQL = f"""
SELECT company, 'fin_text/' || company || '/social_media/reddit/' || company || '_reddit_data.json' AS path,
       coalesce(posts, []) AS posts
FROM (SELECT DISTINCT company FROM companies)
LEFT JOIN (SELECT company, list({{'title': title, 'text': text, 'upvotes': upvotes, 'date': date}} ORDER BY rank) AS posts
           FROM ({FORUM_RECENT_TOP_POSTS_SQL}) GROUP BY company) USING (company)
"""

COMPANY_MENTION_DAILY_SQL = f"""
SELECT k.company_id, m.created_at::DATE AS day, count(DISTINCT k.post_id) AS n_posts,
       count(DISTINCT m.author) AS n_authors
FROM ({SEARCH_KEYWORDS_SQL}) k JOIN ({MICROPOSTS_SQL}) m USING (post_id)
GROUP BY k.company_id, day
"""

UNIFIED_TEXT_CORPUS_SQL = f"""
SELECT 'company_news' AS source, news_id::VARCHAR AS source_key, symbol,
       CASE WHEN datetime IS NOT NULL AND datetime <> 0 THEN to_timestamp(datetime) END AS ts,
       summary AS text
FROM company_news
UNION ALL
SELECT 'forum', id, NULL, created_at, CASE WHEN text = '' THEN title ELSE title || ' ' || text END
FROM ({FORUM_POSTS_SQL})
UNION ALL
SELECT 'micropost', post_id::VARCHAR, NULL, created_at, text FROM ({MICROPOSTS_SQL})
"""
