"""Whole jobs over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from marketmood.plans import models, prices, social

POSTS = ("post_id long, query string, seq long, author string, text string, retweet_count long, lang string, "
         "created_at timestamp, ingested_at timestamp")
BARS = ("symbol string, date date, open double, high double, low double, close double, volume long, "
        "ingested_at timestamp")


def _posts(spark, folder) -> str:
    # Made-up posts; post 1 is delivered twice.
    day, next_day = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 2, 12)
    rows = [(1, "a", 1, "ann", "$ARN up, $arn again", 0, "en", day, day), (2, "a", 2, "bob", "$TOR and $ARN", 0, "en", day, day),
            (3, "a", 3, "ann", None, 0, "en", day, day), (4, "b", 4, "cy", "$TOR", 0, "en", next_day, next_day)]
    spark.createDataFrame([*rows, rows[0]], POSTS).write.parquet(f"{folder}/microposts.parquet")
    return str(folder)


def _bars(spark, folder, days: int) -> str:
    # A made-up price that doubles every day.
    start = dt.date(2023, 1, 2)
    rows = [("ARN", start + dt.timedelta(i), 1.0, 1.0, 1.0, float(2 ** (i % 40)), 10 + i, dt.datetime(2024, 1, 1)) for i in range(days)]
    spark.createDataFrame(rows, BARS).write.parquet(f"{folder}/price_bars.parquet")
    return str(folder)


def test_distinct_authors(spark, tmp_path):
    got = {r["query"]: r["distinct_authors"] for r in social.approx_distinct_authors(spark, _posts(spark, tmp_path)).collect()}
    assert got == {"a": 2.0, "b": 1.0}


def test_top_cashtags_count_posts_once(spark, tmp_path):
    got = sorted((r["day"], r["rank"], r["cashtag"], r["posts"])
                 for r in social.approx_top_cashtags(spark, _posts(spark, tmp_path)).collect())
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert got == [(first, 1, "$ARN", 2), (first, 2, "$TOR", 1), (second, 1, "$TOR", 1)]


def test_return_quantiles_of_a_doubling_price(spark, tmp_path):
    (row,) = prices.approx_return_quantiles(spark, _bars(spark, tmp_path, 30)).collect()
    assert tuple(row) == ("ARN", *[100.0] * 5)  # in percent


def test_split_does_not_depend_on_other_rows(spark, tmp_path):
    def parts(days):
        folder = tmp_path / str(days)
        return {r["date"]: r["part"] for r in models.train_test_split(spark, _bars(spark, folder, days)).collect()}

    few, many = parts(120), parts(400)
    # The first 49 days have no moving average yet.
    assert len(few) == 71 and set(many.values()) == {"train", "test"}
    assert all(many[day] == part for day, part in few.items())
