"""Remove repeated lines: runs of consecutive lines seen before in the corpus.

Every three consecutive lines of a text form a window; windows overlap. A
window whose lines already stood earlier, in a smaller document or further up
in the same one, is a repeat, and all lines that repeats cover are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm.common import carried, uncarried


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """``docs`` without the lines that later occurrences of a window cover.

    Returns one row per input row: ``row`` (struct of all input columns),
    ``kept`` (the remaining lines, joined by a line feed), ``n_lines`` and
    ``n_removed``. The first occurrence, by key (null first) and position,
    stays. Texts of fewer than ``width`` lines have no window and stay whole,
    as do windows of blank lines only. A null text stays null with 0 lines.
    Rows equal in key and text are one document delivered twice: they are
    treated alike. Memory for a text grows in proportion to its length.
    """
    keyed = docs.select(carried(docs).alias("row"), docs[key].alias("key"), docs[text].alias("text"),
                        F.xxhash64(docs[key], docs[text]).alias("row_key"))
    # Lines become hashes before windows are made, so no row of a window carries text.
    # Two hashes of the same line make collisions negligible at any corpus size.
    hashed = F.transform(F.split("text", "\n"), lambda line: F.struct(
        F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"), line.rlike(r"\S").alias("filled")))
    # A window is hashed inside its text's row: what is exploded are a few numbers per line.
    after = F.greatest(F.size("lines") - (width - 1), F.lit(0))
    lines = [str(i) for i in range(width)]
    hashes = F.transform(F.arrays_zip(*[F.slice("lines", i + 1, after).alias(name) for i, name in enumerate(lines)]), lambda window: F.struct(
        F.xxhash64(*[window[i]["h1"] for i in lines]).alias("h1"), F.xxhash64(*[window[i]["h2"] for i in lines]).alias("h2"),
        F.greatest(*[window[i]["filled"] for i in lines]).alias("filled")))
    windows = (keyed.select("key", "row_key", hashed.alias("lines")).select("key", "row_key", hashes.alias("windows"))
               .select("key", "row_key", F.posexplode("windows").alias("at", "window"))
               .where("window.filled").select("key", "row_key", "at", "window.h1", "window.h2"))
    place = F.struct("key", "row_key", "at")
    repeated = (windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
                .where("n > 1").select("h1", "h2", "first"))
    later = (windows.join(repeated, ["h1", "h2"])
             .where(~(F.col("row_key").eqNullSafe(F.col("first.row_key")) & (F.col("at") == F.col("first.at")))))
    covered = (later.groupBy("row_key").agg(F.collect_set("at").alias("starts"))
               .select("row_key", F.array_distinct(F.flatten(F.transform(
                   "starts", lambda at: F.sequence(at, at + (width - 1))))).alias("covered")))

    rest = keyed.join(covered, "row_key", "left").withColumn("lines", F.split("text", "\n"))
    # Both uses of ``lines`` stand in one expression: Spark then splits a text once, not once per line.
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("covered"))
    kept = F.when(F.col("covered").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(places, lambda at: F.get("lines", at)), "\n"))
    return rest.select("row", kept.alias("kept"),
                       F.coalesce(F.greatest(F.size("lines"), F.lit(0)), F.lit(0)).alias("n_lines"),
                       F.coalesce(F.size("covered"), F.lit(0)).alias("n_removed"))


def without_repeated_lines(docs: DataFrame, text: str = "text", length: str = "n_chars", **options) -> DataFrame:
    """``docs`` with the remaining text and its length; documents left without any line go."""
    cleaned = remove_repeated_lines(docs, text=text, **options)
    return uncarried(cleaned.where("n_removed = 0 OR n_removed < n_lines"), "row",
                     {text: F.col("kept"), length: F.when(F.col("n_removed") > 0, F.length("kept").cast("long"))
                      .otherwise(F.col("row")[length])})
