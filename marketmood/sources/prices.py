"""Daily price bars as a vendor delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "ingested_at"]
PRICE_FIELDS = ["open", "high", "low", "close"]


def nan_to_null(df: DataFrame, columns=PRICE_FIELDS) -> DataFrame:
    """NaN is not a price: turn it into NULL so aggregates and comparisons skip it."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def ingest_price_bars(bars: DataFrame) -> DataFrame:
    """One current bar per (symbol, date): the delivery with the latest ingested_at.

    Exact repeats collapse; a later correction replaces the earlier delivery.
    This is one hash aggregate with map-side partial aggregation, so repeats
    and corrections are combined before the shuffle, and the key is as fine as
    (symbol, date), so a heavily traded symbol does not make a hot task.
    Running it on its own output changes nothing.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in BAR_COLUMNS]), F.col("ingested_at"))
    current = (nan_to_null(bars.select(*BAR_COLUMNS))
               .groupBy("symbol", "date")
               .agg(latest.alias("bar")))
    # The keys come from the grouping itself, so a partitioning by symbol
    # made upstream is still known to hold for the per-symbol windows after.
    return current.select("symbol", "date", *[F.col(f"bar.{c}").alias(c) for c in BAR_COLUMNS[2:]])
