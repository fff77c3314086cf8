"""Filters, reshapes, joins and grouped summaries on small hand-built rows,
odd ones included (NULLs, NaN, repeated keys), checked against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from pyspark.sql import functions as F

from marketmood.operators import aggregates, filters, joins, reshape

D = dt.date


def _bars(spark):
    rows = [("ARN", D(2024, 1, 2), 10.0), ("ARN", D(2024, 1, 3), None), ("arn", D(2024, 1, 2), 1.0),
            ("TOR", D(2024, 1, 2), 5.0), ("TOR", D(2024, 1, 4), 6.0), ("KEL", D(2023, 12, 29), 7.0)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_filter_symbols_list_and_table(spark):
    bars = _bars(spark)
    short = {r["symbol"] for r in filters.filter_symbols(bars, ["ARN", "KEL", "ARN"]).collect()}
    assert short == {"ARN", "KEL"}
    table = spark.createDataFrame([("TOR",), ("TOR",), ("NONE",)], "s string")
    assert filters.filter_symbols(bars, table).count() == 2
    many = [f"X{i}" for i in range(2000)] + ["arn"]
    assert [r["symbol"] for r in filters.filter_symbols(bars, many).collect()] == ["arn"]


def test_filter_dates_half_open(spark):
    bars = _bars(spark)
    got = sorted(r["date"] for r in filters.filter_dates(bars, "date", "2024-01-02", "2024-01-04").collect())
    assert got == [D(2024, 1, 2), D(2024, 1, 2), D(2024, 1, 2), D(2024, 1, 3)]
    assert filters.filter_dates(bars, "date", start="2024-01-04").count() == 1
    assert filters.filter_dates(bars, "date", end="2024-01-01").count() == 1


def test_filter_recent_and_language(spark):
    rows = [(1, dt.datetime(2024, 10, 2, 0, 0), "en"), (2, dt.datetime(2024, 10, 1, 23, 59), "de"),
            (3, None, None)]
    df = spark.createDataFrame(rows, "id int, ts timestamp, language string")
    recent = filters.filter_recent(df, "ts", "2024-12-31T00:00:00Z", 90)
    assert [r["id"] for r in recent.collect()] == [1]
    assert [r["id"] for r in filters.filter_language(df, "de").collect()] == [2]


def test_filter_article_entities(spark):
    df = spark.createDataFrame([(1, [("ARN",), ("XYZ",), ("TOR",)]), (2, [])],
                               "id int, entities array<struct<symbol:string>>")
    out = {r["id"]: [e["symbol"] for e in r["entities"]]
           for r in filters.filter_article_entities(df, ["TOR", "ARN"]).collect()}
    assert out == {1: ["ARN", "TOR"], 2: []}


def test_valid_scores_and_labels(spark):
    df = spark.createDataFrame([(0.5, "positive"), (0.0, "neutral"), (None, None), (float("nan"), "x"),
                                (-1.0, "negative")], "sentiment_score double, label string")
    assert sorted(r[0] for r in filters.filter_valid_scores(df).collect()) == [-1.0, 0.5]
    assert filters.filter_by_label(df, "negative").count() == 1


def test_drop_incomplete_rows_and_project(spark):
    bars = _bars(spark)
    assert filters.drop_incomplete_rows(bars, ["close"]).count() == 5
    out = filters.project_records(bars, {"ticker": "symbol", "day": "date"}, {"source": "bars"})
    assert out.columns == ["ticker", "day", "source"]
    assert {r["source"] for r in out.collect()} == {"bars"}


def test_long_to_wide_and_back(spark):
    bars = _bars(spark)
    wide = reshape.long_to_wide(bars, ["ARN", "TOR"], ["close"])
    assert wide.columns == ["date", "close_ARN", "close_TOR"]
    by_date = {r["date"]: (r["close_ARN"], r["close_TOR"]) for r in wide.collect()}
    assert by_date == {D(2024, 1, 2): (10.0, 5.0), D(2024, 1, 3): (None, None), D(2024, 1, 4): (None, 6.0)}
    back = reshape.wide_to_long(wide, ["ARN", "TOR"], ["close"])
    want = {(r["symbol"], r["date"], r["close"]) for r in bars.collect()
            if r["symbol"] in ("ARN", "TOR") and r["close"] is not None}
    assert {(r["symbol"], r["date"], r["close"]) for r in back.collect()} == want


def test_union_by_name_pads_and_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x")], "id int, text string")
    b = spark.createDataFrame([("y", 1), ("y", 1)], "text string, id int")
    c = spark.createDataFrame([(2,)], "id int")
    rows = sorted((r["id"], r["text"]) for r in reshape.union_by_name(a, b, c).collect())
    assert rows == [(1, "x"), (1, "y"), (1, "y"), (2, None)]


def test_expand_scores(spark):
    df = spark.createDataFrame([("ARN", (0.1, 0.8, 0.1, 0.2))],
                               "symbol string, scores struct<neg:double,neu:double,pos:double,compound:double>")
    assert reshape.expand_scores(df).columns == ["symbol", "neg", "neu", "pos", "compound"]


def test_joins(spark):
    bars = _bars(spark)
    news = spark.createDataFrame([("ARN", D(2024, 1, 2), 1), ("ARN", D(2024, 1, 2), -1),
                                  ("ARN", D(2024, 1, 6), 1)], "symbol string, date date, s int")
    assert joins.join_daily_sentiment(bars, news).count() == 2
    daily = news.groupBy("symbol", "date").agg(F.avg("s").alias("s"))
    aligned = joins.align_to_calendar(bars, daily)
    assert aligned.count() == bars.count()
    scores = spark.createDataFrame([("TOR", 0.3)], "symbol string, compound double")
    assert {r["compound"] for r in joins.join_static_sentiment(bars, scores).collect()} == {0.3}
    assert joins.pair_series(bars.filter("symbol = 'TOR'"), bars.filter("symbol = 'TOR'")
                             .withColumnRenamed("close", "c2")).count() == 2


def test_mean_nonzero_and_shares(spark):
    df = spark.createDataFrame([("A", 0.5), ("A", 0.5), ("A", 0.0), ("A", None), ("B", 0.0)],
                               "company string, sentiment_score double")
    out = {r["company"]: (r["mean_sentiment"], r["n_scored"])
           for r in aggregates.mean_nonzero_sentiment(df, "company").collect()}
    assert out == {"A": (0.5, 2)}
    posts = spark.createDataFrame([("q", "positive"), ("q", "negative"), ("q", "neutral"), ("q", None)],
                                  "query string, label string")
    r = aggregates.sentiment_shares(posts, "query").first()
    assert (r["n_posts"], r["positive_pct"], r["negative_pct"], r["neutral_pct"]) == (4, 25.0, 25.0, 50.0)


def test_summary_statistics_matches_python(spark):
    vals = [3.0, 1.0, None, 4.0, 1.5, 9.0]
    df = spark.createDataFrame([("S", v) for v in vals], "symbol string, x double")
    r = aggregates.summary_statistics(df, "symbol", ["x"]).first()
    xs = sorted(v for v in vals if v is not None)

    def quantile(q):
        pos = q * (len(xs) - 1)
        lo = math.floor(pos)
        return xs[lo] + (xs[min(lo + 1, len(xs) - 1)] - xs[lo]) * (pos - lo)

    assert r["n"] == 5 and math.isclose(r["mean"], statistics.mean(xs))
    assert math.isclose(r["std"], statistics.stdev(xs))
    assert (r["min"], r["max"]) == (1.0, 9.0)
    assert [r["q25"], r["q50"], r["q75"]] == [quantile(0.25), quantile(0.5), quantile(0.75)]
