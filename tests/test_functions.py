"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmood.functions import dates, stats, text


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw,clean", [
    ("a<br>b", "ab"),
    ("1 < 2 and 3 > 2", "1 2"),
    ("a &amp; b <> c", "a &amp; b <> c"),
    ("x y z", "x y z"),
    ("  <em>Big</em>\n\tnews  ", "Big news"),
    ("", ""),
])
def test_clean_markup(spark, raw, clean):
    assert one(spark, text.clean_markup, raw) == clean


@pytest.mark.parametrize("raw,clean", [
    ("@bob_x loves $RTX! https://t.co/a1 #win", "x loves RTX win"),
    ("don't café", "don t caf"),
    ("RT @a1: up\tup", "RT up up"),
    ("", ""),
])
def test_clean_post(spark, raw, clean):
    assert one(spark, text.clean_post, raw) == clean


def test_label_to_score(spark):
    df = spark.createDataFrame([("positive",), ("negative",), ("Positive",), (None,), (" positive",)], "v string")
    assert [r[0] for r in df.select(text.label_to_score("v")).collect()] == [1, -1, 0, 0, 0]


@pytest.mark.parametrize("raw,value", [
    ("", None), (" 0.5 ", 0.5), ("n/a", None), ("NaN", None), ("-0.25", -0.25), ("1e-2", 0.01),
    ("0", 0.0), (None, None), ("1d", None),
])
def test_parse_score(spark, raw, value):
    assert one(spark, text.parse_score, raw) == value


@pytest.mark.parametrize("raw,day", [
    ("2024-10-15T23:30:00-05:00", "2024-10-15"), ("2024-02-30T00:00:00Z", None),
    ("2024-10-15 01:00:00", "2024-10-15"), (None, None), ("15/10/2024", None),
])
def test_date_key(spark, raw, day):
    got = one(spark, dates.date_key, raw)
    assert (str(got) if got else None) == day


def test_iso_utc_text(spark):
    df = spark.createDataFrame([(1700000000.0,), (1700000000.25,)], "v double")
    out = [r[0] for r in df.select(dates.iso_utc_text(dates.epoch_seconds_to_timestamp("v"))).collect()]
    assert out == ["2023-11-14T22:13:20", "2023-11-14T22:13:20.250000"]


def test_polarity_to_label(spark):
    df = spark.createDataFrame([(0.2,), (0.0,), (-0.1,), (None,)], "v double")
    assert [r[0] for r in df.select(text.polarity_to_label("v")).collect()] == \
        ["positive", "neutral", "negative", None]


def test_pearson_and_p_value(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0)], "x double, y double")
    row = df.agg(stats.pearson_r("x", "y").alias("r"), stats.pair_count("x", "y").alias("n")).first()
    assert math.isclose(row["r"], 0.6)
    p = spark.createDataFrame([(row["r"], row["n"])], "r double, n long").select(
        stats.pearson_p_value(F.col("r"), F.col("n"))).first()[0]
    assert math.isclose(p, 0.4, rel_tol=1e-9)


def test_pearson_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0), (1.0, 4.0)], "x double, y double")
    assert df.agg(stats.pearson_r("x", "y")).first()[0] is None


def test_p_value_edges(spark):
    df = spark.createDataFrame([(1.0, 10), (-1.0, 10), (0.5, 2), (None, 10), (0.0, 30)], "r double, n long")
    out = [r[0] for r in df.select(stats.pearson_p_value(F.col("r"), F.col("n"))).collect()]
    assert out[0] == 0.0 and out[1] == 0.0 and out[2] is None and out[3] is None
    assert math.isclose(out[4], 1.0)


def test_p_value_equals_numeric_integral(spark):
    rows = [(r, n) for r in (1e-4, 0.03, -0.2, 0.5, 0.97) for n in (3, 4, 5, 30, 1000, 20000)]
    df = spark.createDataFrame(rows, "r double, n long")
    got = [x[0] for x in df.select(stats.pearson_p_value("r", "n")).collect()]
    for (r, n), p in zip(rows, got):
        # P(|R| > r) for a density in proportion to (1 - u^2)^(n/2 - 2), with u = sin(angle).
        steps = (np.arange(400_000) + 0.5) / 400_000
        low = math.asin(abs(r))
        above = np.cos(low + (math.pi / 2 - low) * steps) ** (n - 3)
        whole = np.cos(math.pi / 2 * steps) ** (n - 3)
        want = above.mean() * (math.pi / 2 - low) / (whole.mean() * math.pi / 2)
        assert math.isclose(p, want, rel_tol=1e-6, abs_tol=1e-9), (r, n, p, want)


def test_softmax_confidence(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0],), ([0.0, 1000.0, 0.0],)], "v array<double>")
    out = [r[0] for r in df.select(stats.softmax_confidence("v")).collect()]
    assert math.isclose(out[0], 1 / 3) and math.isclose(out[1], 1.0)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    # 2024-03-10 02:30:00.25 UTC: in New York still the 9th, and a clock time
    # that does not exist there on the 10th.
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        t = F.timestamp_micros(F.lit(1710037800250000))
        got = spark.range(1).select(dates.utc_day(t).cast("string"), dates.iso_utc_text(t),
                                    dates.iso_utc_text(F.timestamp_seconds(F.lit(-1))),
                                    dates.exchange_wall_clock(t).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == ("2024-03-10", "2024-03-10T02:30:00.250000", "1969-12-31T23:59:59", "2024-03-09 21:30:00.25")
