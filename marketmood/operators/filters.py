"""Row filters and projections.

Feeds are requested for some symbols, a date range or one language; over
landed tables those requests become filters. Each compares the raw column
with literals, so Catalyst pushes it into the Parquet scan and row groups
outside the range are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_symbols(df: DataFrame, symbols, col: str = "symbol") -> DataFrame:
    """Keep rows whose ``col`` is one of ``symbols`` (a list, or a DataFrame
    whose first column holds them). Comparison is exact; case matters."""
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(F.col(symbols.columns[0]).alias(col)).distinct()
        return df.join(wanted, col, "left_semi")
    return df.filter(F.col(col).isin(list(dict.fromkeys(symbols))))


def filter_dates(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Keep ``start <= col < end``; either bound may be omitted (``start``
    alone means everything since that day). Bounds are dates, timestamps or
    ISO text and are cast to the column's type."""
    dtype = df.schema[col].dataType.simpleString()
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast(dtype))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(end).cast(dtype))
    return df.filter(cond)


def filter_language(df: DataFrame, language: str, col: str = "language") -> DataFrame:
    """Keep rows in one language (an exact code such as 'en')."""
    return df.filter(F.col(col) == language)


def filter_recent(df: DataFrame, ts_col: str, as_of, days: int) -> DataFrame:
    """Keep rows at or after ``as_of`` minus ``days`` days; no upper bound."""
    cutoff = F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(days))
    return df.filter(F.col(ts_col) >= cutoff)


def filter_article_entities(df: DataFrame, symbols: Iterable[str] | Column, col: str = "entities",
                            field: str = "symbol") -> DataFrame:
    """Trim each row's array of entity structs to the entities of ``symbols``, a
    list for all rows or an array column with each row's own."""
    wanted = symbols if isinstance(symbols, Column) else F.array(*[F.lit(s) for s in dict.fromkeys(symbols)])
    return df.withColumn(col, F.filter(F.col(col), lambda e: F.array_contains(wanted, e[field])))


def valid_score(c) -> Column:
    """True for a score that parsed and is not zero."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (c != 0)


def filter_valid_scores(df: DataFrame, col: str = "sentiment_score") -> DataFrame:
    """Keep rows whose score parsed and is not zero (the rows a mean counts)."""
    return df.filter(valid_score(col))


def filter_by_label(df: DataFrame, label: str, col: str = "label") -> DataFrame:
    """Keep rows with one sentiment label ('positive', 'negative' or 'neutral')."""
    return df.filter(F.col(col) == label)


def drop_incomplete_rows(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (all columns by default), such as
    the warm-up rows of a moving average."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def project_records(df: DataFrame, columns: dict, constants: dict | None = None) -> DataFrame:
    """Select and rename (``{new: old}``), then add constant columns (``{name: value}``)."""
    out = df.select(*[F.col(old).alias(new) for new, old in columns.items()])
    return out.withColumns({k: F.lit(v) for k, v in (constants or {}).items()}) if constants else out
