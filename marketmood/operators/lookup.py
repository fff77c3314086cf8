"""Dictionaries of a language or a market, looked up inside a text's row.

Such a dictionary does not grow with the texts. It is packed into one hash
table, an array of short lists, that every task reads as a constant: nothing is
exploded, joined or shuffled, and a look-up costs the same whatever its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The table is one row, held by every task.
LARGEST_DICTIONARY = 2_000_000


def with_dictionary(df: DataFrame, entries: DataFrame, key: str, value: str,
                    column: str = "_table") -> tuple[DataFrame, Callable[[Column], Column]]:
    """``df`` with the packed dictionary in ``column``, and a function from a key to
    its ``value`` in ``entries`` (NULL when absent; one of them when repeated)."""
    size = max(1, entries.count())
    if size > LARGEST_DICTIONARY:
        raise ValueError(f"a dictionary of {size} entries does not fit into every task; join it instead "
                         f"(the limit is {LARGEST_DICTIONARY})")

    def place(k) -> Column:
        return F.pmod(F.xxhash64(k), F.lit(size)).cast("int")

    # Every place has a list, also one without keys.
    places = df.sparkSession.range(size).select(F.col("id").cast("int").alias("at"), F.lit(None).alias("e"))
    lists = (entries.select(place(F.col(key)).alias("at"), F.struct(F.col(key).alias("key"), F.col(value).alias("value")).alias("e"))
             .union(places).groupBy("at").agg(F.collect_list("e").alias("found")))
    table = (lists.agg(F.array_sort(F.collect_list(F.struct("at", "found"))).alias("lists"))
             .select(F.transform("lists", lambda one: one["found"])))

    def look_up(k) -> Column:
        return F.get(F.filter(F.get(F.col(column), place(k)), lambda e: e["key"] == k), F.lit(0))["value"]

    return df.withColumn(column, table.scalar()), look_up
