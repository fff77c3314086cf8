"""Job outputs written by the runner read back to the rows the jobs return."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F
from marketmood import run, sinks
from marketmood.plans import pages, prices, social
from marketmood.plans import models


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_every_job_is_known(spark):
    assert set(run.PUBLISHERS) <= set(run.JOBS)


def test_feature_csv_round_trip(spark, small_dir, tmp_path):
    summary = run.run_job(spark, "price_features", small_dir, str(tmp_path))
    feats = prices.price_features(spark, small_dir)
    back = spark.read.schema(feats.schema).option("header", "true").csv(summary["csv"])
    assert back.columns == feats.columns
    assert _rows(back) == _rows(feats)
    assert _rows(spark.read.parquet(summary["table"])) == _rows(feats)


def test_one_csv_and_one_header_per_company(spark, tmp_path):
    # Made-up rows in many partitions, with text that CSV has to quote.
    rows = spark.range(0, 3000, 1, 7).select(F.when(F.col("id") % 3 == 0, "A/B: c").otherwise("TOR").alias("company"),
                                             F.col("id").alias("Number"), F.lit('say "hi",\nü').alias("Some Text"))
    for _ in range(2):  # a second run replaces the files
        sinks.write_company_csv(rows, str(tmp_path))
    files = glob.glob(f"{tmp_path}/**/*", recursive=True, include_hidden=True)
    files = [f for f in files if os.path.isfile(f)]
    assert len(files) == 2 and all(f.endswith("/rows.csv") for f in files)
    assert all(open(f).read().count("Number") == 1 for f in files)
    back = spark.read.options(header="true", multiLine="true", escape='"').csv(str(tmp_path))
    assert {(r.company, int(r.Number), r["Some Text"]) for r in back.collect()} == {tuple(r) for r in rows.collect()}
    assert back.count() == 3000


def test_posts_csv_reports_rows(spark, small_dir, tmp_path):
    summary = run.run_job(spark, "extract_posts_from_pages", small_dir, str(tmp_path))
    posts = pages.extract_posts_from_pages(spark, small_dir)
    assert summary["rows_written"] == posts.count()
    back = spark.read.option("header", "true").option("multiLine", "true").csv(summary["csv"])
    assert back.columns == ["timestamp", "text"]
    assert _rows(back) == _rows(posts.select("timestamp", "text"))


def test_scaler_fit_table(spark, small_dir, tmp_path):
    summary = run.run_job(spark, "scaled_price_features", small_dir, str(tmp_path))
    fit = {r["column"]: (r["min"], r["max"]) for r in spark.read.parquet(summary["fit_table"]).collect()}
    rows = models.complete_features(spark, small_dir)
    for c in models.SCALED_COLUMNS:
        lo, hi = rows.agg(F.min(c).cast("double"), F.max(c).cast("double")).first()
        assert fit[c] == (lo, hi)


def test_forum_json_per_company(spark, small_dir, tmp_path):
    summary = run.run_job(spark, "forum_sentiment_export", small_dir, str(tmp_path))
    export = social.forum_sentiment_export(spark, small_dir)
    back = spark.read.json(summary["json_by_company"])
    assert back.count() == export.count()
    assert {"company", "channel", "source", "sentiment_score"} <= set(back.columns)


def test_forum_archive_has_one_array_per_company(spark, small_dir, tmp_path):
    for _ in range(2):  # a second run replaces the arrays
        summary = run.run_job(spark, "company_forum_archive", small_dir, str(tmp_path))
    listed = spark.read.parquet(summary["table"]).collect()
    scores = {r["id"]: r["sentiment_score"] for r in social.forum_sentiment_export(spark, small_dir).collect()}
    files = [p for p in glob.glob(os.path.join(summary["json_arrays"], "**"), recursive=True) if os.path.isfile(p)]
    assert len([p for p in files if p.endswith(".json")]) == len(listed)
    assert all(p.endswith((".json", ".crc")) for p in files)
    found = []
    for row in listed:
        with open(os.path.join(summary["json_arrays"], row["path"]), encoding="utf-8") as f:
            entries = json.load(f)
        assert [{k: e[k] for k in ("title", "text", "upvotes", "date")} for e in entries] \
            == [p.asDict() for p in row["posts"]]
        found += [e["sentiment_score"] for e in entries]
    assert any(not row["posts"] for row in listed) or len(found) > 0
    assert sorted(found) == sorted(scores.values())
