"""Per-symbol time-series windows over daily rows.

Every daily-series window here is partitioned by the series key (``symbol``
by default) and ordered by ``date``, and frames count rows, not calendar days:
a missing trading day is simply skipped. Daily bars give a few hundred rows per
symbol a year, so one symbol per task is cheap; all windows of one step share
a single sort. Feeds of news items are not bounded by a calendar, so their
positions come from ``positions_by_key``, which splits a hot key.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Python workers get the replay below with the task, so they need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def series_window(key="symbol", order="date"):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def moving_average(value: str, n: int = 50, key="symbol", order="date") -> Column:
    """Mean of the last ``n`` rows including this one; NULL unless all ``n``
    rows exist and have a value."""
    frame = series_window(key, order).rowsBetween(1 - n, 0)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def carried_forward(value: str, key="symbol", order="date") -> Column:
    """The last non-null value up to this row."""
    frame = series_window(key, order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(value, ignorenulls=True).over(frame)


def relative_change(value: str, scale: float = 1.0, key="symbol", order="date") -> Column:
    """scale * (value / previous value - 1); NULL on the first row, for a NULL
    on either side, or a previous value of 0."""
    prev = F.lag(value).over(series_window(key, order))
    return (F.try_divide(F.col(value), prev) - 1) * scale


def next_is_higher(value: str, key="symbol", order="date") -> Column:
    """1 when the next row's value is strictly greater, else 0 (ties, the last
    row and NULL comparisons give 0)."""
    nxt = F.lead(value).over(series_window(key, order))
    return F.when(nxt > F.col(value), 1).otherwise(0).cast("int")


def price_features(bars: DataFrame, window: int = 50, key="symbol") -> DataFrame:
    """Moving average, daily return (percent, close carried forward over gaps)
    and next-day direction for every bar.

    Input: one current bar per (symbol, date). Output columns: symbol, date,
    close, volume, moving_avg, return_pct, price_up.
    """
    staged = bars.select(key, "date", "close", "volume").withColumns({
        "moving_avg": moving_average("close", window, key),
        "price_up": next_is_higher("close", key),
        "_c": carried_forward("close", key),
    })
    return staged.select(
        key, "date", "close", "volume", "moving_avg",
        relative_change("_c", 100.0, key).alias("return_pct"),
        "price_up",
    )


def features_as_known(deliveries: DataFrame, window: int = 50) -> DataFrame:
    """Close, moving average and daily return of every bar, from only those
    deliveries that had come by the end of its day (UTC).

    A symbol's days are replayed in order: each day's deliveries first replace
    the bars that they correct, then the day's row is read off. Deliveries of
    one bar on one day count as the last of them, combined before the shuffle,
    so a symbol has at most one row per bar and day of delivery.
    """
    day = F.greatest(F.to_date("ingested_at"), F.col("date"))
    daily = (deliveries.groupBy("symbol", "date", day.alias("known"))
             .agg(F.max_by(F.struct(F.nanvl("close", F.lit(None).cast("double")).alias("close")), "ingested_at").alias("bar"))
             .select("symbol", F.unix_date("date").alias("date"), F.unix_date("known").alias("known"), F.col("bar.close").alias("close")))

    def replay(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("known", "ascending"), ("date", "ascending")])
        known, date = rows["known"].to_numpy(), rows["date"].to_numpy()
        close = rows["close"].to_numpy()
        days = np.unique(date)
        place, came = np.searchsorted(days, date), np.searchsorted(known, days, "right")
        present, value, done, out = np.zeros(len(days), bool), np.full(len(days), np.nan), 0, []
        for i, day in enumerate(days):
            value[place[done:came[i]]], present[place[done:came[i]]] = close[done:came[i]], True
            done = came[i]
            if present[i]:
                seen = value[:i + 1][present[:i + 1]]
                priced = np.flatnonzero(~np.isnan(seen))
                earlier = priced[priced < len(seen) - 1]
                last = seen[-window:]
                base = seen[earlier[-1]] if len(earlier) else 0.0
                out.append((day, value[i], last.mean() if len(last) == window else np.nan,
                            100 * (seen[priced[-1]] / base - 1) if base else np.nan))
        columns = np.array(out, float).reshape(-1, 4).T
        return pa.table({"symbol": rows["symbol"].slice(0, 1).take(pa.array(np.zeros(len(out), np.int64))),
                         "date": pa.array(columns[0].astype(np.int32)).cast(pa.date32()),
                         **{name: pa.array(c, from_pandas=True) for name, c in zip(("close", "moving_avg", "return_pct"), columns[1:])}})

    return daily.groupBy("symbol").applyInArrow(
        replay, "symbol string, date date, close double, moving_avg double, return_pct double")


def interpolate_by_position(df: DataFrame, value: str, out: str, key="symbol",
                            order="date") -> DataFrame:
    """Linear fill of NULLs by row position, ignoring calendar distance.

    A known value stays; a NULL between known values a (row i) and b (row j)
    at row k gets a + (b - a) * (k - i) / (j - i); leading NULLs stay NULL and
    trailing NULLs repeat the last known value. The look-ahead runs as a
    running frame over a descending sort, so no frame reaches to the end of
    the partition (which Spark would evaluate quadratically).
    """
    keys = [key] if isinstance(key, str) else list(key)
    asc = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    running_asc = asc.rowsBetween(Window.unboundedPreceding, 0)
    running_desc = desc.rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_pos").alias("p"),
                                                      F.col(value).alias("v")))
    staged = (df.withColumn("_pos", F.row_number().over(asc))
              .withColumn("_known", known)
              .withColumn("_prev", F.last("_known", ignorenulls=True).over(running_asc))
              .withColumn("_next", F.last("_known", ignorenulls=True).over(running_desc)))
    prev_v, prev_p = F.col("_prev.v"), F.col("_prev.p")
    next_v, next_p = F.col("_next.v"), F.col("_next.p")
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
              .when(F.col("_next").isNull(), prev_v)
              .otherwise(prev_v + (next_v - prev_v) * (F.col("_pos") - prev_p) / (next_p - prev_p)))
    return staged.withColumn(out, filled).drop("_pos", "_known", "_prev", "_next")


def sequence_windows(rows: DataFrame, features, target: str = "close", length: int = 130,
                     key="symbol", order="date") -> DataFrame:
    """Pair each row after the first ``length`` of a series with the previous
    ``length`` rows' feature vectors (oldest first) and its own target.

    A series of n rows gives max(n - length, 0) samples. The output is
    ``length`` times the input by nature, so project and filter before.

    The series is cut into chunks of ``length`` rows. Each chunk is gathered
    once, behind the chunk before it, and all its windows are slices of that
    one array.
    """
    keys = [key] if isinstance(key, str) else list(key)
    row = F.struct(F.col(order).alias("at"), F.array(*[F.col(c).cast("double") for c in features]).alias("v"),
                   F.col(target).cast("double").alias("target"))
    chunk = F.floor((F.row_number().over(series_window(key, order)) - 1) / length)
    gathered = (rows.select(*keys, row.alias("row"), chunk.alias("chunk"))
                .select(*keys, "row", F.explode(F.array(F.col("chunk"), F.col("chunk") + 1)).alias("chunk"))
                .groupBy(*keys, "chunk").agg(F.array_sort(F.collect_list("row")).alias("rows"))
                .filter((F.col("chunk") > 0) & (F.size("rows") > length))
                .select(*keys, "rows", F.transform("rows", lambda r: r["v"]).alias("vectors")))
    samples = F.transform(F.sequence(F.lit(0), F.size("rows") - length - 1), lambda i: F.struct(
        F.get("rows", i + length)["at"].alias(order), F.slice("vectors", i + 1, length).alias("window"),
        F.get("rows", i + length)["target"].alias("target")))
    return gathered.select(*keys, F.inline(samples))


# A key with at most this many rows is numbered by a plain window (one task
# per key); a larger key is split over range partitions.
TASK_ROWS = 5_000_000


def positions_by_key(df: DataFrame, key="symbol", order=("seq", "news_id"), out: str = "position",
                     partitions: int | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its key, in ``order``.

    ``order`` must be a total order inside a key (end it with a unique
    column). One aggregate over the keys finds the largest key first. When
    it fits in one task (``task_rows``), a window partitioned by the key
    numbers the rows. A larger key, such as one symbol holding a large share
    of all rows, would not: then the rows are range-partitioned on (key,
    order), so the hot key spans many partitions, and sorted inside each.
    A row's position is then its index
    inside its partition minus the index of its key's first row there, plus
    the rows of that key in all earlier partitions. Those offsets come from a
    small table with one row per (partition, key). The ranged rows are
    checkpointed to the shared checkpoint folder, which fixes their partition
    and order for both uses and cuts the lineage.
    """
    from marketmood.session import checkpoint_dir

    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    order = [order] if isinstance(order, str) else list(order)
    largest = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    if largest is None or largest <= task_rows:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(out, F.row_number().over(w) - 1)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    # monotonically_increasing_id is (partition index << 33) + index inside the partition.
    ranged = (df.repartitionByRange(n, *keys, *order)
              .sortWithinPartitions(*keys, *order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    ranged = ranged.withColumns({"_part": part, "_local": local})
    per_part = ranged.groupBy("_part", *keys).agg(F.min("_local").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = ranged.join(offsets.select("_part", *keys, "_first", "_before"), ["_part", *keys])
    position = F.col("_before") + F.col("_local") - F.col("_first")
    return joined.withColumn(out, position).drop("_mid", "_part", "_local", "_first", "_before")


def positional_dates(df: DataFrame, start: str, key="symbol", order=("seq", "news_id"),
                     out: str = "positional_date") -> DataFrame:
    """Date the i-th row of each series (0-based, in ``order``) as start + i days."""
    ranked = positions_by_key(df, key, order, "_i")
    return ranked.withColumn(out, F.date_add(F.lit(start).cast("date"), F.col("_i").cast("int"))).drop("_i")
