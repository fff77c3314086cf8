"""Saved-page extraction, valence scoring, the classifier path and the models."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketmood.operators import models
from marketmood.operators.classify import classify_texts, fit_text_classifier
from marketmood.operators.sentiment import valence_scores
from marketmood.plans import classifier
from marketmood.plans import models as model_jobs
from marketmood.sources.pages import extract_posts_from_pages, posts_of_page

# A made-up saved page: a comment hides one article, a script holds markup,
# one article lacks a time, one has two lang divs, entities need decoding.
PAGE = """<html><head><script>var s = "<article><div lang='en'>no</div><time datetime='x'></time></article>";</script>
<style>article{}</style></head><body>
<!-- <article><div lang="en">hidden</div><time datetime="h"></time></article> -->
<article><div lang="en">Rates&nbsp;&amp; <b>bonds</b>
 up</div><time datetime="2021-01-01T00:00:00Z">1h</time></article>
<article><div lang="de">kein Zeit</div></article>
<article><time datetime="2021-01-02T00:00:00Z"></time><div lang="fr">un</div><div lang="en">two</div></article>
</body></html>"""


def test_posts_of_page():
    assert posts_of_page(PAGE) == [
        {"article_pos": 0, "timestamp": "2021-01-01T00:00:00Z", "text": "Rates & bonds up"},
        {"article_pos": 2, "timestamp": "2021-01-02T00:00:00Z", "text": "un"},
    ]
    assert posts_of_page(None) == [] and posts_of_page("") == []


def test_extract_posts_from_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>none</p>")], "page_id long, html string")
    rows = extract_posts_from_pages(pages).collect()
    assert [(r["page_id"], r["article_pos"], r["text"]) for r in rows] == [(1, 0, "Rates & bonds up"), (1, 2, "un")]


def test_valence_scores(spark):
    # Made-up lexicon weights for the test.
    lex = spark.createDataFrame([("good", "word", 2.0), ("bad", "word", -2.0), ("very", "booster", 0.293),
                                 ("not", "negator", -0.74)], "token string, kind string, weight double")
    docs = spark.createDataFrame([(1, "good"), (2, "not good"), (3, None), (4, "very good!"), (5, "plain words")],
                                 "id long, text string")
    got = {r["id"]: r for r in valence_scores(docs, lex, "id", "text").collect()}
    assert got[1]["compound"] > 0 > got[2]["compound"]
    assert got[3]["compound"] == 0.0 and got[5]["compound"] == 0.0 and got[5]["neu"] == 1.0
    assert got[4]["compound"] > got[1]["compound"]
    assert abs(got[1]["compound"] - round(2 / np.sqrt(4 + 15), 4)) < 1e-12


def test_valence_does_not_depend_on_lexicon_size(spark):
    # Made-up lexicon and texts for the test: capitals, "but", '!' and
    # apostrophes mixed in at random.
    rng = random.Random(3)
    lex = spark.createDataFrame([("good", "word", 1.9), ("bad", "word", -2.5), ("meh", "word", -0.3),
                                 ("very", "booster", 0.293), ("so", "booster", 0.293),
                                 ("not", "negator", -0.74), ("isnt", "negator", -0.74)],
                                "token string, kind string, weight double")
    words = ["good", "GOOD", "bad", "Bad", "meh", "very", "so", "not", "isn't", "but", "BUT", "x", "yy", "!"]
    texts = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 14)))) for i in range(300)]
    docs = spark.createDataFrame(texts + [(300, None)], "id long, text string")
    more = spark.range(20000).select(F.format_string("w%d", "id"), F.lit("word"), F.lit(1.0))
    small = {r["id"]: r for r in valence_scores(docs, lex, "id", "text", carry_cols=("text",)).collect()}
    large = {r["id"]: r for r in valence_scores(docs, lex.union(more), "id", "text").collect()}
    assert small.keys() == large.keys()
    for k, r in small.items():
        assert r["text"] == (texts[k][1] if k < 300 else None)
        for part in ("neg", "neu", "pos", "compound"):
            assert r[part] == large[k][part], (k, part)


def test_text_classifier_from_saved_model(spark, tmp_path):
    # Made-up texts: one telling word among filler decides the label.
    words = {"positive": "gain", "negative": "loss", "neutral": "flat"}
    rows = [(f"shares {w} on day {i}", label) for label, w in words.items() for i in range(20)] + [("loss", "unsure")]
    path = str(tmp_path / "model")
    fit_text_classifier(spark.createDataFrame(rows, "text string, label string")).write().save(path)
    df = spark.createDataFrame([(1, "big GAIN today"), (2, "a loss"), (3, "day day loss"), (4, None)], "id long, text string")
    model = PipelineModel.load(path)
    out = {r["id"]: r for r in classify_texts(df, model).collect()}
    assert out[1]["prediction"] == "positive" and out[2]["prediction"] == out[3]["prediction"] == "negative"
    assert all(abs(sum(r["probabilities"].values()) - 1) < 1e-9 for r in out.values())
    assert all(r["confidence"] == max(r["probabilities"].values()) for r in out.values())
    cut = {r["id"]: r for r in classify_texts(df, model, max_tokens=2).collect()}
    assert cut[3]["probabilities"]["negative"] < out[3]["probabilities"]["negative"]


def test_news_classifier_holds_out_whole_texts(spark, mid_dir):
    scored, accuracy, _ = classifier.classified_examples(spark, mid_dir)
    assert accuracy >= 0.66
    texts = spark.read.parquet(f"{mid_dir}/labeled_texts.parquet").select("example_id", "text")
    parts = scored.join(texts, "example_id").groupBy("text").agg(F.count_distinct("part").alias("n"))
    assert parts.filter("n > 1").isEmpty()


def test_sentiment_forest_never_trains_on_later_dates(spark, mid_dir, monkeypatch):
    seen = {}
    fit = models.fit_direction_forest

    def recording(train, *args, **kwargs):
        seen["last"], seen["looks_ahead_to"] = train.agg(F.max("date"), F.max("_next")).first()
        return fit(train, *args, **{**kwargs, "num_trees": 5})

    monkeypatch.setattr(models, "fit_direction_forest", recording)
    predictions, accuracy, _ = model_jobs.sentiment_forest(spark, mid_dir)
    first = predictions.agg(F.min("date")).first()[0]
    assert seen["last"] < first and seen["looks_ahead_to"] < first
    assert 0 <= accuracy <= 1


@pytest.mark.parametrize("forest", ["sentiment_forest", "direction_forest"])
def test_forests_train_and_report_on_stored_rows(spark, tmp_path, monkeypatch, forest):
    days = spark.range(120).selectExpr("explode(array('A', 'B')) AS symbol", "date_add(DATE'2021-01-01', int(id)) AS date",
                                       "50 + 10 * sin(id) AS close", "id")
    days.selectExpr("symbol", "date", "close AS open", "close AS high", "close AS low", "close", "1000 + id AS volume",
                    "timestamp(date) AS ingested_at").write.parquet(str(tmp_path / "price_bars.parquet"))
    days.selectExpr("2 * id + int(symbol = 'B') AS label_id", "symbol", "concat(date, 'T12:00:00Z') AS published_at",
                    "if(id % 3 = 0, 'positive', 'negative') AS sentiment").write.parquet(str(tmp_path / "news_labels.parquet"))
    seen = {}
    fit = models.fit_direction_forest

    def recording(train, *args, **kwargs):
        seen["train"] = train
        seen["model"] = fit(train, *args, **{**kwargs, "num_trees": 2})
        return seen["model"]

    monkeypatch.setattr(models, "fit_direction_forest", recording)
    out = getattr(model_jobs, forest)(spark, str(tmp_path))
    predictions = out[0] if forest == "sentiment_forest" else out[1]
    for rows in (seen["train"], predictions):  # reading them again computes no price features again
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" not in plan and "Relation" not in plan
    assert "UDF" not in predictions._jdf.queryExecution().optimizedPlan().toString()
    assert seen["model"].stages[-1].getOrDefault("cacheNodeIds")


def test_minmax_and_split(spark):
    df = spark.createDataFrame([("A", i, float(i), 5.0) for i in range(100)], "symbol string, d int, x double, c double")
    fit = models.fit_minmax(df, ["x", "c"])
    out = models.apply_minmax(df, fit, ["x", "c"])
    assert out.agg(F.min("x"), F.max("x"), F.max("c")).first() == (0.0, 1.0, 0.0)
    a = models.seeded_split(df, ["symbol", "d"]).select("d", "part")
    b = models.seeded_split(df.repartition(7).orderBy(F.desc("d")), ["symbol", "d"]).select("d", "part")
    assert sorted(a.collect()) == sorted(b.collect())


def test_forest_learns_planted_signal(spark):
    rng = np.random.default_rng(0)
    rows = [(float(x), float(rng.normal()), int(x > 0.5)) for x in rng.uniform(size=400)]
    df = spark.createDataFrame(rows, "f1 double, f2 double, price_up int")
    model = models.fit_direction_forest(df, ["f1", "f2"], num_trees=20, max_depth=4)
    assert models.holdout_accuracy(models.predict_direction(model, df)) > 0.9
