"""Forecasts of the next close on prices made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from marketmood.operators.forecast import PRIOR_ROWS, weights_by_period
from marketmood.plans import forecasts

PANEL = ("symbol string, date date, close double, news_items bigint, news_score double, posts bigint, post_score double, "
         "forum_items bigint, forum_upvotes bigint")


def panel_rows(symbols: int = 4, days: int = 700, seed: int = 3) -> list[tuple]:
    """Closes that move by 2 percent in the direction of the last day's news, and a little at random."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(symbols):
        close, tone = 50.0, 0
        for d in range(days):
            close *= math.exp(0.02 * tone + rng.normal(0, 0.002))
            tone = int(rng.integers(-1, 2))
            rows.append((f"S{s}", dt.date(2022, 1, 1) + dt.timedelta(d), close, abs(tone), float(tone) if tone else None,
                         0, None, 0, 0))
    return rows


def forecast(spark, rows, start="2022-04-01"):
    got = forecasts.next_close_forecasts(spark.createDataFrame(rows, PANEL), start)
    return {(r.symbol, r.date): r for r in got.collect()}


def test_sentiment_that_leads_prices_is_learnt(spark):
    rows = panel_rows()
    got = forecast(spark, rows)
    # 129 earlier rows come first.
    assert len(got) == 4 * (700 - 129) and min(d for _, d in got) == dt.date(2022, 1, 1) + dt.timedelta(129)
    errors = {r.quarter: r for r in forecasts.forecast_errors(spark.createDataFrame(list(got.values()))).collect()}
    last = errors[dt.date(2023, 10, 1)]
    assert last.forecast_error < 0.6 * last.no_change_error and last.price_forecast_error > 0.9 * last.no_change_error
    # Nothing is known before the first quarter with a full history.
    first = got["S0", dt.date(2022, 6, 1)]
    assert first.forecast == first.price_forecast == first.close


def test_forecasts_know_nothing_of_later_days(spark):
    rows, day = panel_rows(2, 500), dt.date(2023, 2, 10)
    before = forecast(spark, rows)
    after = forecast(spark, [r if r[1] <= day else (r[0], r[1], r[2] * 7, 9, -1.0, 9, 1.0, 9, 9) for r in rows])
    same = [k for k in before if k[1] <= day]
    assert len(same) > 500
    for k in same:
        assert before[k].forecast == pytest.approx(after[k].forecast, rel=1e-12)
        assert before[k].price_forecast == pytest.approx(after[k].price_forecast, rel=1e-12)


def test_unusable_closes_get_no_forecast(spark):
    rows = panel_rows(1, 300)
    for place, close in ((200, None), (210, float("nan")), (220, 0.0), (230, -1.0), (240, float("inf"))):
        rows[place] = (*rows[place][:2], close, *rows[place][3:])
    got = forecast(spark, rows)
    assert len(got) == 300 - 129 - 5
    assert all(math.isfinite(r.forecast) and r.forecast > 0 and math.isfinite(r.price_forecast) for r in got.values())
    assert got["S0", rows[199][1]].next_close is None and got["S0", rows[299][1]].next_close is None


def test_models_equal_a_ridge_regression_on_earlier_rows(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(400), rng.normal(2, 3, 400), np.zeros(400), rng.normal(0, 0.01, 400)])
    y = 0.5 * x[:, 1] - 20 * x[:, 3] + rng.normal(0, 0.1, 400)
    quarters = [dt.date(2024, 1 + 3 * (i % 3), 1) for i in range(400)]
    rows = spark.createDataFrame([(a.tolist(), float(b), q) for a, b, q in zip(x, y, quarters)],
                                 "x array<double>, y double, known date")
    asked = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
    got = {r.period: r for r in weights_by_period(rows, "x", "y", "known", asked, {"whole": [0, 1, 2, 3], "part": [0, 1]}).collect()}
    assert got[asked[0]].whole == [0.0] * 4
    for period in asked[1:]:
        past = np.array([q < period for q in quarters])
        for name, used in (("whole", [0, 1, 3]), ("part", [0, 1])):
            a, want = x[past][:, used], np.zeros(4)
            scale = np.sqrt((a ** 2).mean(0))
            # As if each column, brought to one scale, had PRIOR_ROWS further rows of its own with target 0.
            a = np.vstack([a / scale, np.sqrt(PRIOR_ROWS) * np.eye(len(used))])
            want[used] = np.linalg.lstsq(a, np.append(y[past], np.zeros(len(used))), rcond=None)[0] / scale
            assert got[period][name] == pytest.approx(want, abs=1e-9)
