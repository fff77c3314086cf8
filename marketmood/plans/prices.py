"""Price jobs: current bars, quality flags, features, panels and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators import series
from marketmood.operators.filters import filter_dates, filter_symbols
from marketmood.operators.reshape import long_to_wide, wide_to_long
from marketmood.sources.prices import ingest_price_bars as _ingest
from marketmood.tables import read_table

DEFAULT_PANEL_SYMBOLS = ("ARN", "TOR", "KEL")
PANEL_FIELDS = ("close", "moving_avg", "return_pct")
MOVING_AVERAGE_ROWS = 50
SEQUENCE_LENGTH = 130


def delivered_bars(spark: SparkSession, tables_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Delivered bars, optionally only some symbols and days [start, end).

    The filters compare raw columns, so they reach the Parquet scan.
    """
    bars = read_table(spark, tables_dir, "price_bars")
    if symbols is not None:
        bars = filter_symbols(bars, symbols)
    if start is not None or end is not None:
        bars = filter_dates(bars, "date", start, end)
    return bars


def current_bars(spark: SparkSession, tables_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """One current bar per (symbol, date), later corrections applied.

    Repeats and corrections are combined before anything is shuffled by
    symbol, so a symbol that is delivered again and again makes no hot
    partition; its current bars are bounded by the trading calendar.
    """
    return _ingest(delivered_bars(spark, tables_dir, symbols, start, end))


def ingest_price_bars(spark: SparkSession, tables_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Delivered bars to the current bars table (latest delivery wins, NaN to NULL)."""
    return current_bars(spark, tables_dir, symbols, start, end)


def price_bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars that break a basic bar rule, one flag column per rule."""
    bars = current_bars(spark, tables_dir)
    no = F.lit(False)
    prices = ["open", "high", "low", "close"]
    flags = {
        "missing_close": F.col("close").isNull(),
        "missing_open": F.col("open").isNull(),
        "bad_range": F.coalesce(F.col("high") < F.col("low"), no),
        "close_outside": F.coalesce((F.col("close") < F.col("low")) | (F.col("close") > F.col("high")), no),
        "open_outside": F.coalesce((F.col("open") < F.col("low")) | (F.col("open") > F.col("high")), no),
        "non_positive": F.coalesce(F.greatest(*[F.col(p) <= 0 for p in prices]), no),
        "bad_volume": F.col("volume").isNull() | F.coalesce(F.col("volume") < 0, no),
    }
    flagged = bars.select("symbol", "date", *[v.alias(k) for k, v in flags.items()])
    return flagged.filter(F.greatest(*[F.col(k) for k in flags]))


def features_from_bars(bars: DataFrame) -> DataFrame:
    return series.price_features(bars, MOVING_AVERAGE_ROWS)


def price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-row moving average, daily return and next-day direction per current bar."""
    return features_from_bars(current_bars(spark, tables_dir))


def price_wide_panel(spark: SparkSession, tables_dir: str, symbols=DEFAULT_PANEL_SYMBOLS) -> DataFrame:
    """One row per date with close_S, moving_avg_S and return_pct_S per listed symbol.

    Built as conditional aggregation on date (partial aggregation before the
    shuffle); only the listed symbols are read past the filter.
    """
    return long_to_wide(price_features(spark, tables_dir), symbols, PANEL_FIELDS)


def price_panel_rows(spark: SparkSession, tables_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """One row per date and symbol of a panel with a column per field and symbol.

    ``panel`` may hold any symbols, in any order of columns; without one it is
    the panel of the default symbols.
    """
    panel = price_wide_panel(spark, tables_dir) if panel is None else panel
    return wide_to_long(panel, None, PANEL_FIELDS, keep_empty=True)


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close, moving average and return of every bar as known at the end of its day,
    beside their final values. A bar that came later has no row."""
    known = series.features_as_known(delivered_bars(spark, tables_dir), MOVING_AVERAGE_ROWS)
    final = price_features(spark, tables_dir).select(
        "symbol", "date", *[F.col(c).alias(f"final_{c}") for c in PANEL_FIELDS])
    return known.join(final, ["symbol", "date"])


def sequence_windows(spark: SparkSession, tables_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The previous ``length`` complete feature rows, oldest first, with this row's close."""
    feats = price_features(spark, tables_dir).filter(
        F.col("close").isNotNull() & F.col("moving_avg").isNotNull() & F.col("return_pct").isNotNull())
    return series.sequence_windows(feats, ["close", "moving_avg", "return_pct"], "close", length)


RETURN_QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def approx_return_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate return percentiles per symbol from a mergeable quantile sketch
    (rank error at most n / accuracy)."""
    feats = price_features(spark, tables_dir).filter(F.col("return_pct").isNotNull())
    q = F.percentile_approx("return_pct", list(RETURN_QUANTILES), accuracy)
    out = feats.groupBy("symbol").agg(q.alias("_q"))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return out.select("symbol", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


CURRENT_BARS_SQL = """
SELECT symbol, date,
       CASE WHEN open::VARCHAR ILIKE '%nan%' THEN NULL ELSE open END AS open,
       CASE WHEN high::VARCHAR ILIKE '%nan%' THEN NULL ELSE high END AS high,
       CASE WHEN low::VARCHAR ILIKE '%nan%' THEN NULL ELSE low END AS low,
       CASE WHEN close::VARCHAR ILIKE '%nan%' THEN NULL ELSE close END AS close,
       volume, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC) AS rn
      FROM price_bars)
WHERE rn = 1
"""

PRICE_FEATURES_SQL = f"""
WITH bars AS ({CURRENT_BARS_SQL}),
staged AS (
  SELECT symbol, date, close, volume,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS moving_avg,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         CASE WHEN lead(close) OVER w > close THEN 1 ELSE 0 END AS price_up
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY date),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, date, close, volume, moving_avg,
       100 * (c / NULLIF(lag(c) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) AS return_pct,
       price_up
FROM staged
"""

PRICE_BAR_QUALITY_SQL = f"""
WITH bars AS ({CURRENT_BARS_SQL}),
flags AS (
  SELECT symbol, date,
         close IS NULL AS missing_close,
         open IS NULL AS missing_open,
         coalesce(high < low, false) AS bad_range,
         coalesce(close < low OR close > high, false) AS close_outside,
         coalesce(open < low OR open > high, false) AS open_outside,
         coalesce(open <= 0, false) OR coalesce(high <= 0, false)
           OR coalesce(low <= 0, false) OR coalesce(close <= 0, false) AS non_positive,
         volume IS NULL OR coalesce(volume < 0, false) AS bad_volume
  FROM bars)
SELECT * FROM flags
WHERE missing_close OR missing_open OR bad_range OR close_outside OR open_outside
   OR non_positive OR bad_volume
"""

PRICE_WIDE_PANEL_SQL = f"""
WITH f AS ({PRICE_FEATURES_SQL})
SELECT date,
       max(CASE WHEN symbol = 'ARN' THEN close END) AS close_ARN,
       max(CASE WHEN symbol = 'ARN' THEN moving_avg END) AS moving_avg_ARN,
       max(CASE WHEN symbol = 'ARN' THEN return_pct END) AS return_pct_ARN,
       max(CASE WHEN symbol = 'TOR' THEN close END) AS close_TOR,
       max(CASE WHEN symbol = 'TOR' THEN moving_avg END) AS moving_avg_TOR,
       max(CASE WHEN symbol = 'TOR' THEN return_pct END) AS return_pct_TOR,
       max(CASE WHEN symbol = 'KEL' THEN close END) AS close_KEL,
       max(CASE WHEN symbol = 'KEL' THEN moving_avg END) AS moving_avg_KEL,
       max(CASE WHEN symbol = 'KEL' THEN return_pct END) AS return_pct_KEL
FROM f WHERE symbol IN ('ARN', 'TOR', 'KEL')
GROUP BY date
"""

PRICE_PANEL_ROWS_SQL = f"""
WITH p AS ({PRICE_WIDE_PANEL_SQL})
SELECT date, 'ARN' AS symbol, close_ARN AS close, moving_avg_ARN AS moving_avg, return_pct_ARN AS return_pct FROM p
UNION ALL SELECT date, 'TOR', close_TOR, moving_avg_TOR, return_pct_TOR FROM p
UNION ALL SELECT date, 'KEL', close_KEL, moving_avg_KEL, return_pct_KEL FROM p
"""

# For each day, the latest delivery of every earlier bar that had come by then.
POINT_IN_TIME_FEATURES_SQL = f"""
WITH b AS (SELECT symbol, date, ingested_at, CASE WHEN close::VARCHAR ILIKE '%nan%' THEN NULL ELSE close END AS close
           FROM price_bars),
k AS (SELECT d.symbol, d.date AS day, b.date, arg_max({{'c': b.close}}, b.ingested_at).c AS close
      FROM (SELECT DISTINCT symbol, date FROM b) d
      JOIN b ON b.symbol = d.symbol AND b.date <= d.date AND b.ingested_at < d.date + INTERVAL 1 DAY GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY date DESC) AS back FROM k),
f AS (SELECT symbol, day AS date, max(close) FILTER (back = 1) AS close,
             CASE WHEN count(close) FILTER (back <= 50) = 50 THEN avg(close) FILTER (back <= 50) END AS moving_avg,
             100 * (arg_max(close, date) / nullif(arg_max(close, date) FILTER (back > 1), 0) - 1) AS return_pct
      FROM n GROUP BY symbol, day HAVING max(date) = day)
SELECT f.*, p.close AS final_close, p.moving_avg AS final_moving_avg, p.return_pct AS final_return_pct
FROM f JOIN ({PRICE_FEATURES_SQL}) p USING (symbol, date)
"""
