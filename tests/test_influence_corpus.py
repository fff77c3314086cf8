"""Influence among authors against a dense solution, and one classifier over all texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmood.operators.classify import classify_texts, fit_text_classifier
from marketmood.plans import classifier, panels, social


def test_influence_equals_dense_solution(spark, tmp_path):
    # Made-up authors; handles differ by case, and some reposts are malformed or of oneself.
    rng = random.Random(5)
    names = [f"a{i}" for i in range(12)] + ["A1", "ghost_1"]
    texts = [rng.choice(["RT @{}: hi RT @a2: x", "RT @{}: again", "rt @{}: no", "RT @{} no", "plain", None, "RT @: x"]) for _ in range(300)]
    posts = [(i, "q", i, rng.choice(names[:9]), t and t.format(rng.choice(names)), 0, "en") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(posts, "post_id long, query string, seq long, author string, text string, retweet_count long, lang string")
    now = F.timestamp_seconds(F.lit(0))
    frame.withColumns({"created_at": now, "ingested_at": now}).union(
        frame.withColumns({"created_at": now, "ingested_at": now}).limit(20)).write.parquet(f"{tmp_path}/microposts.parquet")
    edges, people = Counter(), set()
    for _, _, _, author, text, *_ in posts:
        found = re.match(r"RT @([A-Za-z0-9_]+):", text or "")
        people |= {author} | ({found[1]} if found else set())
        if found and found[1] != author:
            edges[author, found[1]] += 1
    people = sorted(people)
    n = len(people)
    passes = np.full((n, n), 1 / n)
    for j, q in enumerate(people):
        made = sum(c for (a, _), c in edges.items() if a == q)
        if made:
            passes[:, j] = [edges[q, p] / made for p in people]
    want = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    got = {r.author: r for r in panels.author_influence_rank(spark, str(tmp_path)).collect()}
    assert sorted(got) == people
    for p, value in zip(people, want):
        assert got[p].influence == pytest.approx(value, rel=1e-4)
        assert got[p].n_reposts == sum(c for (_, b), c in edges.items() if b == p)
        assert got[p].n_reposters == sum(b == p for _, b in edges)


def test_classifier_reads_words_in_order(spark):
    # Made-up sentences: "not" turns the word after it around.
    rng = random.Random(1)
    rows = []
    for _ in range(1500):
        good = rng.random() < 0.5
        turned = rng.random() < 0.5
        word = rng.choice(["gain", "rise", "growth"] if good else ["loss", "fall", "decline"])
        rows.append((" ".join(["shares", "not" if turned else "now", word, "today"]), "positive" if good != turned else "negative"))
    # Plain sentences are more frequent, so single words still lean one way.
    rows += [(f"{w} today", label) for w, label in [("gain", "positive"), ("rise", "positive"), ("growth", "positive"), ("loss", "negative"), ("fall", "negative"), ("decline", "negative")] for _ in range(150)]
    model = fit_text_classifier(spark.createDataFrame(rows, "text string, label string"))
    asked = spark.createDataFrame([("shares now gain",), ("shares not gain",), ("gain not shares",)], "text string")
    got = [r.probabilities["positive"] for r in classify_texts(asked, model).collect()]
    assert got[0] > 0.5 > got[1] and got[2] > got[1]


def test_one_classifier_scores_the_whole_corpus(spark, small_dir):
    scored = classifier.corpus_sentiment(spark, small_dir).cache()
    corpus = social.unified_text_corpus(spark, small_dir)
    assert scored.count() == corpus.count()
    rows = scored.join(corpus, ["source", "source_key"])
    assert rows.filter(F.col("text").isNull() != F.col("label").isNull()).count() == 0
    assert rows.filter("label = 'positive' AND score < 0 OR label = 'negative' AND score > 0 OR confidence < 0.333").count() == 0
    assert rows.groupBy("text").agg(F.count_distinct(F.struct("label", "score")).alias("n")).filter("n > 1").count() == 0
    polarity = social.micropost_polarity(spark, small_dir).select(F.col("post_id").cast("string").alias("source_key"), "polarity")
    means = dict(rows.filter("source = 'micropost'").join(polarity, "source_key").groupBy("label").agg(F.avg("polarity")).collect())
    assert means.get("positive", 1) > means.get("negative", -1)
