"""Stacking and reshaping tables: long tables with a symbol column are the
working form; a panel with one column per symbol and field is a report form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; a column missing from a
    frame is NULL in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def long_to_wide(df: DataFrame, symbols, fields, index: str = "date", key: str = "symbol") -> DataFrame:
    """One row per ``index`` with a ``<field>_<symbol>`` column per listed symbol
    and field; a symbol without a row on a date gives NULL there.

    Conditional aggregation on the index (combined map-side before the
    shuffle); only the listed symbols pass the filter, so the column count
    never depends on the data.
    """
    symbols = list(dict.fromkeys(symbols))
    aggs = [F.max(F.when(F.col(key) == s, F.col(f))).alias(f"{f}_{s}") for s in symbols for f in fields]
    return df.filter(F.col(key).isin(symbols)).groupBy(index).agg(*aggs)


def panel_symbols(panel: DataFrame, fields) -> list[str]:
    """The symbols of a panel, read from its ``<field>_<symbol>`` columns, in order of name."""
    return sorted({c[len(f) + 1:] for c in panel.columns for f in fields if c.startswith(f"{f}_")})


def wide_to_long(panel: DataFrame, symbols, fields, index: str = "date", key: str = "symbol",
                 keep_empty: bool = False) -> DataFrame:
    """The inverse of ``long_to_wide``: one row per index and symbol with common
    field names. Without ``symbols`` they come from the panel's column names.

    A symbol whose fields are all NULL on a date gives no row unless
    ``keep_empty`` is set; a column that the panel lacks counts as NULL.
    """
    symbols = panel_symbols(panel, fields) if symbols is None else list(dict.fromkeys(symbols))

    def value(field, symbol):
        name = f"{field}_{symbol}"
        return (panel[f"`{name}`"] if name in panel.columns else F.lit(None)).cast("double").alias(field)

    fields_type = ", ".join(f"`{f}`: double" for f in fields)
    per_symbol = F.array(*[F.struct(F.lit(s).alias(key), *[value(f, s) for f in fields]) for s in symbols])
    rows = panel.select(index, F.inline(per_symbol.cast(f"array<struct<`{key}`: string, {fields_type}>>")))
    present = [F.col(f).isNotNull() for f in fields]
    return rows if keep_empty else rows.filter(present[0] if len(present) == 1 else F.greatest(*present))


def expand_scores(df: DataFrame, col: str = "scores") -> DataFrame:
    """Turn a struct of scores into one column per part, next to the other columns."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")
