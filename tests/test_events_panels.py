"""Event, portfolio, panel and search jobs on hand-worked rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketmood.plans import events, panels, social

BARS = "symbol string, date date, open double, high double, low double, close double, volume bigint, ingested_at timestamp"
LABELS = "label_id bigint, symbol string, published_at string, sentiment string"
COMPANIES = "company_id bigint, symbol string, company string, search_terms array<string>"
POSTS = ("post_id bigint, query string, seq bigint, author string, text string, retweet_count bigint, lang string, "
         "created_at timestamp")


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def at(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, n, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two symbols: A moves 100, 110, 99, 99 and B stays at 50, on days 2, 3, 5 and 8."""
    root = str(tmp_path_factory.mktemp("events"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    closes = {"A": [100.0, 110.0, 99.0, 99.0], "B": [50.0] * 4}
    save("price_bars", [(s, day(d), c, c, c, c, 1, at(d)) for s, series in closes.items()
                        for d, c in zip((2, 3, 5, 8), series)], BARS)
    save("news_labels", [(1, "A", "2024-01-01T09:00:00Z", "negative"),  # before the first bar
                         (2, "A", "2024-01-02T09:00:00Z", "positive"),
                         (3, "A", "2024-01-04T09:00:00Z", "negative"),  # falls on day 5
                         (4, "A", "2024-01-09T09:00:00Z", "positive"),  # after the last bar
                         (5, "B", "2024-01-03T09:00:00Z", "positive"),
                         (6, "B", "2024-01-03T10:00:00Z", "negative")], LABELS)  # cancels out
    save("companies", [(1, "A", "Alpha", ["$AA", "alpha"]), (2, "A", "Alpha Labs", ["labs"]),
                       (3, "B", "Beta", ["beta"])], COMPANIES)
    save("lexicon", [("good", "word", 2.0), ("bad", "word", -2.0)], "token string, kind string, weight double")
    save("microposts", [(1, "q", 1, "ann", "good alpha labs", 0, "en", at(2)),
                        (2, "q", 2, "ann", "bad alpha", 0, "en", at(3)),
                        (2, "q", 2, "ann", "bad alpha", 0, "en", at(3)),  # delivered twice
                        (3, "q", 3, "bob", "good beta #defense", 0, "en", at(2)),
                        (4, "q", 4, "bob", "good BETA bad defense", 0, "en", at(3)),
                        (5, "q", 5, "bob", "good beta defense", 0, None, at(4)),
                        (6, "q", 6, "cat", None, 0, "en", at(2))], POSTS)
    save("forum_posts", [("x", "Alpha", "t", "good", 3, float(at(2).timestamp())),
                         ("y", "Alpha Labs", "t", None, 4, float(at(2).timestamp()))],
         "id string, company string, title string, selftext string, score bigint, created_utc double")
    return root


def test_event_days(spark, tables):
    got = {(r["symbol"], r["date"].day): r["direction"] for r in events.event_bars(spark, tables).collect()}
    assert {k: v for k, v in got.items() if v} == {("A", 2): "positive", ("A", 5): "negative"}


def test_event_study(spark, tables):
    got = {(r["direction"], r["offset"]): r for r in events.news_event_study(spark, tables).collect()}
    assert len(got) == 22
    # A's returns are null, 10, -10 and 0 percent, B's 0: half of A's is abnormal.
    assert got["positive", 1]["mean_abnormal"] == pytest.approx(5) and got["positive", 1]["n"] == 1
    assert got["positive", 0]["n"] == 0 and got["positive", 0]["mean_abnormal"] is None
    assert got["negative", 0]["mean_abnormal"] == pytest.approx(-5) and got["negative", 0]["std_abnormal"] is None
    assert got["negative", 5]["cumulative"] == pytest.approx(0)


def test_portfolio(spark, tables):
    got = {r["date"].day: r for r in events.sentiment_portfolio_backtest(spark, tables).collect()}
    assert [got[d]["n_long"] for d in (2, 3, 5, 8)] == [0, 1, 0, 0]
    assert [got[d]["n_short"] for d in (2, 3, 5, 8)] == [0, 0, 0, 1]
    assert got[3]["portfolio_return"] == pytest.approx(5) and got[3]["short_return"] is None
    assert math.isclose(got[8]["equity"], 1.05)


def test_author_calls(spark, tables):
    got = {r["author"]: tuple(r)[1:] for r in panels.author_call_record(spark, tables).collect()}
    # ann: up on day 2 (A rose) and down on day 3 (A fell); bob: up on day 2 (B
    # did not rise), a tie on day 3, and no bar on day 4.
    assert got == {"ann": (2, 2, 1, 1.0), "bob": (1, 0, 1, 0.0)}


def test_panel(spark, tables):
    got = {(r["symbol"], r["date"].day): r for r in panels.public_sentiment_panel(spark, tables).collect()}
    assert len(got) == 8
    first = got["A", 2]
    assert (first["news_items"], first["posts"], first["forum_items"], first["forum_upvotes"]) == (1, 1, 2, 7)
    assert first["post_score"] == pytest.approx(0.5)
    assert got["B", 8]["posts"] == 0 and got["B", 8]["post_score"] is None


def test_term_groups(spark, tables):
    def found(*groups, **more):
        return {r["post_id"] for r in social.search_term_groups(spark, tables, groups, **more).collect()}

    assert found(("beta", "alpha"), ("defense",)) == {4}
    assert found(("beta",), ("#Defense", "nothing")) == {3}
    assert found(("beta",), ()) == set()
    assert found(("beta",), since="2024-01-03") == {4}
