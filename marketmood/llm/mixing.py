"""Mix sources to target weights by systematic sampling.

Every source gets a share of all words by weight, at most ``max_repeats``
times its own size. A document of a source is expected ``target / size``
times in the mix. Documents of a source stand in one order, these expectations
are summed along it from one random offset, and a document is emitted once for
each whole number its stretch of the sum crosses.

The order goes by size class first, so that a source's taken words come near
its target even when few long documents hold most of its words. The running
sum never needs a source in one task: counts per (source, size class, slot)
give each slot its start, and only the documents of one slot are ranked
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmood.llm.common import WORD_PATTERN, carried, materialise, uncarried

# Slots per source and size class: documents of one size never meet in one task.
SLOTS = 1024
# Expected copies are whole multiples of 1 / UNIT, so running sums are exact.
SHIFT = 24
UNIT = 1 << SHIFT


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size; one row per source).

    Sources in code point order, null last, weigh ``cycle``, repeating. They
    share the sum of all sizes by weight; a target stops at ``max_repeats``
    times its source's size and the excess is shared again by weight. That
    ends at one common level of words per weight: the highest found when the
    sources are capped one after the other, smallest allowance per weight first.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in cycle]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(cycle))) + 1)
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * max_repeats)
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def copies_in_mix(docs: DataFrame, carry: list[str] | None = None, text: str = "text", source: str = "source",
                  key: str = "doc_id", cycle: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                  seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``row`` (struct of the columns named in
    ``carry``, all by default), ``size`` (words), ``source_size``, ``target``
    (both of the document's source) and ``copies``. A null source is a source
    of its own; null, empty and blank texts have size 0 and belong to size
    class 0. Rows equal in key and text are interchangeable; each counts. An
    empty table gives an empty result. The same input and seed give the same mix.
    """
    sized = docs.select(
        carried(docs, carry).alias("row"), docs[source].alias("source"), word_count(docs[text]).alias("size"),
        F.xxhash64(F.lit(seed), docs[key], docs[text]).alias("place"))
    sized = (sized.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
             .withColumn("slot", F.pmod("place", F.lit(SLOTS)).cast("int")))
    slots = materialise(sized.groupBy("source", "size_class", "slot")
                        .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")))
    classes = slots.groupBy("source", "size_class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))

    def ahead(order: str, *keys: str) -> Column:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(w), F.lit(0))

    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), cycle, max_repeats)
    class_starts = classes.select("source", "size_class", ahead("size_class", "source").alias("class_start"))
    starts = (slots.withColumn("slot_start", ahead("slot", "source", "size_class")).drop("n", "words").alias("s")
              .join(class_starts.alias("c"), F.expr("s.source <=> c.source AND s.size_class = c.size_class"))
              .join(targets.alias("t"), F.expr("s.source <=> t.source"))
              .select("s.source", "s.size_class", "s.slot", "t.source_size", "t.target",
                      (F.col("class_start") + F.col("slot_start")).alias("start")))

    starts = starts.withColumns({
        "expected": F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long"),
        "offset": F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(UNIT))})
    in_slot = Window.partitionBy("source", "size_class", "slot").orderBy("place", "size")
    ranked = (sized.withColumn("rank", F.row_number().over(in_slot)).alias("d")
              .join(starts.alias("s"), F.expr(
                  "d.source <=> s.source AND d.size_class = s.size_class AND d.slot = s.slot")))
    # Whole numbers that the running sum crosses at a document.
    before = F.col("offset") + (F.col("start") + F.col("rank") - 1) * F.col("expected")
    crossed = F.shiftright(before + F.col("expected"), SHIFT) - F.shiftright(before, SHIFT)
    return ranked.select("row", "size", "source_size", "target", crossed.alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as :func:`copies_in_mix` takes it."""
    counted = copies_in_mix(docs, **options).where("copies > 0")
    return uncarried(counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), "row")
