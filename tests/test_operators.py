"""Operators on hand-built rows, checked against the worked cases and against
brute-force loops written from the definitions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketmood.operators import series, text as ops
from marketmood.operators.sentiment import micropost_polarity


def _series(spark, values, ddl="v double"):
    rows = [("S", dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"symbol string, date date, {ddl}")


def _col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def test_moving_average_needs_full_window(spark):
    df = _series(spark, [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0])
    out = _col(df.withColumn("m", series.moving_average("v", 3)), "m")
    assert out == [None, None, 2.0, None, None, None, 6.0]


def test_relative_change_with_carry(spark):
    df = _series(spark, [10.0, None, 12.0, 0.0, 0.0, 5.0]).withColumn("c", series.carried_forward("v"))
    out = _col(df.withColumn("r", series.relative_change("c")), "r")
    assert out[0] is None and out[1] == 0.0 and math.isclose(out[2], 0.2) and out[3] == -1.0
    assert out[4] is None and out[5] is None


def test_next_is_higher(spark):
    df = _series(spark, [1.0, 2.0, 2.0, 1.0])
    assert _col(df.withColumn("u", series.next_is_higher("v")), "u") == [1, 0, 0, 0]


def test_interpolate_by_position(spark):
    df = _series(spark, [None, 1.0, None, None, 4.0, None])
    out = _col(series.interpolate_by_position(df, "v", "f"), "f")
    assert out == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_interpolate_matches_pandas(spark):
    rng = random.Random(7)
    values = [rng.choice([None, rng.uniform(-1, 1)]) for _ in range(200)]
    got = _col(series.interpolate_by_position(_series(spark, values), "v", "f"), "f")
    s = pd.Series(values, dtype=float)
    first = s.first_valid_index()
    want = s.interpolate(method="linear", limit_direction="forward")
    want[: first] = float("nan")
    for g, w in zip(got, want):
        assert (g is None and math.isnan(w)) or math.isclose(g, w, abs_tol=1e-12)


def test_sequence_windows(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0])
    out = series.sequence_windows(df, ["v"], "v", 2).orderBy("date").collect()
    assert [(r["window"], r["target"]) for r in out] == [([[1.0], [2.0]], 3.0), ([[2.0], [3.0]], 4.0)]


@pytest.mark.parametrize("n", [0, 3, 4, 9, 10])
def test_sequence_windows_across_chunks(spark, n):
    df = _series(spark, [float(i) for i in range(n)]) if n else _series(spark, [1.0]).limit(0)
    out = series.sequence_windows(df, ["v"], "v", 3).orderBy("date").collect()
    assert [([v[0] for v in r["window"]], r["target"]) for r in out] == [([i - 3.0, i - 2.0, i - 1.0], i) for i in range(3, n)]


def test_conditional_dedup_worked_case(spark):
    rows = [(1, "q", 1, "a", 0), (2, "q", 2, "a", 0), (3, "q", 3, "a", 2), (4, "q", 4, "b", 1), (5, "q", 5, "b", 0)]
    df = spark.createDataFrame(rows, "post_id long, query string, seq long, text string, retweet_count long")
    assert sorted(r["post_id"] for r in ops.conditional_dedup(df).collect()) == [1, 3, 4]


def test_conditional_dedup_matches_loop(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["q1", "q2"]), i, rng.choice(["x", "y", "RT @a: x", "z "]), rng.choice([0, 0, 1]))
            for i in range(300)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "post_id long, query string, seq long, text string, retweet_count long")
    seen, want = set(), set()
    for pid, q, seq, t, rt in sorted(rows, key=lambda r: r[2]):
        if (q, t) not in seen or rt != 0:
            want.add(pid)
        seen.add((q, t))
    assert {r["post_id"] for r in ops.conditional_dedup(df).collect()} == want


def test_first_mention_worked_cases(spark):
    comps = spark.createDataFrame([(0, "LMT", "Lockheed"), (1, "RTX", "Raytheon"), (2, "HON", "Honeywell")],
                                  "priority int, symbol string, company string")
    texts = spark.createDataFrame([(1, "LMT beats RTX"), (2, "PHONE"), (3, "honeywell"), (4, "")],
                                  "id long, t string")
    got = {r["id"]: r["mentioned_symbol"] for r in ops.attach_first_mention(texts, "t", comps).collect()}
    assert got == {1: "LMT", 2: "HON"}


def test_first_mention_matches_loop(spark):
    rng = random.Random(11)
    letters = "ABCab "
    comps = [(i, "".join(rng.choice("ABC") for _ in range(rng.choice([2, 3, 4]))),
              "".join(rng.choice("ABCab") for _ in range(rng.choice([1, 5, 8])))) for i in range(25)]
    texts = [(i, "".join(rng.choice(letters) for _ in range(rng.randint(0, 40)))) for i in range(200)]
    cdf = spark.createDataFrame(comps, "priority int, symbol string, company string")
    tdf = spark.createDataFrame(texts, "id long, t string")
    want = {}
    for i, t in texts:
        for prio, sym, name in sorted(comps):
            if t and (sym in t or name in t):
                want[i] = (sym, prio)
                break
    got = {r["id"]: (r["mentioned_symbol"], r["mentioned_priority"])
           for r in ops.attach_first_mention(tdf, "t", cdf).collect()}
    assert got == want
    rows = ops.attach_first_mention(tdf, "t", cdf, carry_cols=("company",)).collect()
    assert {r["id"]: (r["mentioned_symbol"], r["mentioned_priority"]) for r in rows} == want
    assert all(r["t"] == texts[r["id"]][1] for r in rows)
    names = {prio: name for prio, _, name in comps}
    assert all(r["mentioned_company"] == names[r["mentioned_priority"]] for r in rows)


def test_first_mention_with_a_large_dictionary(spark):
    # Made-up names.
    comps = spark.range(5000).select(F.col("id").cast("int").alias("priority"),
                                     F.format_string("S%05d", "id").alias("symbol"),
                                     F.format_string("Company %05d Holdings", "id").alias("company"))
    texts = spark.createDataFrame([(1, "xS04321x and Company 00017 Holdings"), (2, "Company 00017 Holding"), (3, "S9")],
                                  "id long, t string")
    got = [tuple(r) for r in ops.attach_first_mention(texts, "t", comps).select("id", "mentioned_symbol").collect()]
    assert got == [(1, "S00017")]


def test_attach_first_mention_empty_dictionary(spark):
    comps = spark.createDataFrame([], "priority int, symbol string, company string")
    texts = spark.createDataFrame([(1, "LMT")], "id long, t string")
    assert ops.attach_first_mention(texts, "t", comps).count() == 0


def test_search_keywords(spark):
    comps = spark.createDataFrame([(1, ["arnwell", "#arnwell", "$ARN"]), (2, []), (3, ["tor"])],
                                  "company_id long, search_terms array<string>")
    posts = spark.createDataFrame([(10, "Go $arn! #Arnwell"), (11, "torvane tor"), (12, None), (13, "$$ARN")],
                                  "post_id long, text string")
    got = {(r["post_id"], r["company_id"]): r["n_terms"] for r in ops.search_keywords(posts, comps).collect()}
    assert got == {(10, 1): 2, (11, 3): 1, (13, 1): 1}


def test_top_per_group_then_recent(spark):
    rows = [("c", "old", 9, dt.datetime(2020, 1, 1)), ("c", "new", 5, dt.datetime(2024, 12, 1))]
    df = spark.createDataFrame(rows, "company string, id string, upvotes long, created_at timestamp")
    top = ops.top_per_group(df, ["company"], [F.col("upvotes").desc()], 1)
    assert top.filter(F.col("created_at") >= F.lit("2024-10-01").cast("timestamp")).count() == 0


def test_micropost_polarity_rules(spark):
    # Made-up lexicon weights for the test.
    lex = spark.createDataFrame([("good", "word", 2.0), ("bad", "word", -2.0), ("very", "booster", 0.5),
                                 ("not", "negator", -0.74)], "token string, kind string, weight double")
    posts = spark.createDataFrame([(1, "good"), (2, "very good"), (3, "not good"), (4, "not very good"),
                                   (5, "nothing here"), (6, ""), (7, "GOOD bad bad"), (8, None)],
                                  "post_id long, clean_text string")
    got = {r["post_id"]: (r["polarity"], r["label"])
           for r in micropost_polarity(posts, lex).collect()}
    assert got[8] == (0.0, "neutral")
    assert got[1] == (0.5, "positive")
    assert math.isclose(got[2][0], 0.75)
    assert math.isclose(got[3][0], -0.25)
    assert math.isclose(got[4][0], -0.375)
    assert got[5] == (0.0, "neutral") and got[6] == (0.0, "neutral")
    assert math.isclose(got[7][0], -2.0 / 3 / 4) and got[7][1] == "negative"


def test_positions_by_key_match_row_number_with_a_hot_key(spark):
    # One key holds most rows and spans several range partitions; order ties
    # on seq are broken by the unique id.
    rng = random.Random(7)
    rows = [("HOT" if rng.random() < 0.7 else f"K{rng.randrange(5)}", rng.randrange(50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "symbol string, seq int, news_id int")
    got = {r["news_id"]: r["position"]
           for r in series.positions_by_key(df, "symbol", ("seq", "news_id"), partitions=7,
                                                     task_rows=100).collect()}
    want = {}
    for sym in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == sym), key=lambda r: (r[1], r[2]))
        want.update({r[2]: i for i, r in enumerate(ordered)})
    assert got == want


def test_positional_dates_start_plus_position(spark):
    df = spark.createDataFrame([("A", 5, 1), ("A", 2, 2), ("B", 1, 3), ("A", 2, 0)],
                               "symbol string, seq int, news_id int")
    out = {r["news_id"]: r["positional_date"] for r in series.positional_dates(df, "2024-10-01").collect()}
    assert out == {0: dt.date(2024, 10, 1), 2: dt.date(2024, 10, 2), 1: dt.date(2024, 10, 3),
                   3: dt.date(2024, 10, 1)}


def test_micropost_polarity_paths_agree_with_loop(spark):
    # Made-up lexicon and posts for the test.
    rng = random.Random(5)
    vocab = {"up": ("word", 1.5), "down": ("word", -1.0), "meh": ("word", 0.25), "so": ("booster", 0.3),
             "no": ("negator", -0.74), "never": ("negator", -0.74)}
    lex = spark.createDataFrame([(k, kind, w) for k, (kind, w) in vocab.items()],
                                "token string, kind string, weight double")
    words = list(vocab) + ["x", "y"]
    texts = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 9)))) for i in range(300)]
    posts = spark.createDataFrame(texts, "post_id long, clean_text string")

    def score(text):
        toks, vals = text.split(), []
        for i, t in enumerate(toks):
            if vocab.get(t, ("", 0))[0] != "word":
                continue
            v = vocab[t][1]
            a = vocab.get(toks[i - 1]) if i >= 1 else None
            b = vocab.get(toks[i - 2]) if i >= 2 else None
            boosted = a is not None and a[0] == "booster"
            if boosted:
                v *= 1 + a[1]
            if (a is not None and a[0] == "negator") or (boosted and b is not None and b[0] == "negator"):
                v *= -0.5
            vals.append(v)
        return max(-1.0, min(1.0, sum(vals) / len(vals) / 4)) if vals else 0.0

    # Made-up entries that no text holds make the lexicon large; the scores stay the same.
    more = spark.range(20000).select(F.format_string("w%d", "id"), F.lit("word"), F.lit(1.0))
    for entries in (lex, lex.union(more)):
        got = {r["post_id"]: r["polarity"] for r in micropost_polarity(posts, entries).collect()}
        assert all(math.isclose(got[i], score(t), abs_tol=1e-12) for i, t in texts)
