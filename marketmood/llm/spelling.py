"""Group spelling variants: rare words one edit away from a much more frequent one.

Two words one edit apart agree in at least two of three parts, so words meet by
their beginning, their end, or both ends; each such group is searched with a
bit-sliced index (``bitslices``). No word is compared with the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm.bitslices import one_edit_apart
from marketmood.llm.common import materialise

SHORTEST, LEAST = 7, 2
# A word is a variant of a near word with so many times its occurrences.
RATIO = 10
GROUP_ROWS = 1 << 15


def word_parts(words: DataFrame) -> DataFrame:
    """``words`` once per part that a near word may share with it: ``kind`` and ``parts``.

    Of a pair, the shorter word's length counts, so each word stands among
    those of its own length and one less. ``parts`` has the hashed beginning,
    end, and both ends for that length; ``kind`` says which one the row is for.
    """
    length = F.length("word")
    sizes = words.withColumn("size", F.explode(F.array(length, length - 1)))
    head, tail = F.expr("CAST((size + 1) div 3 AS INT)"), F.expr("CAST((size + 2) div 3 AS INT)")

    def left(n):
        return F.substring("word", F.lit(1), n)

    def right(n):
        return F.substring("word", length - n + 1, n)

    size = F.col("size")
    parts = F.array(F.xxhash64("size", left(size - tail)), F.xxhash64("size", right(size - head), F.lit(1)),
                    F.xxhash64("size", left(head), right(tail), F.lit(2)))
    return sizes.select("word", "n", "size", parts.alias("parts")).select(
        "*", F.posexplode("parts").alias("kind", "part"))


def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by part: per word the number of near words there, and the most frequent one."""
    for table in whole_groups(batches):
        part = table["part"].to_numpy()
        # A word alone in its group has no near word there.
        same = part[1:] == part[:-1]
        table = table.filter(pa.array(np.append(same, False) | np.append(False, same))).combine_chunks()
        if not len(table):
            continue
        words = table["word"].combine_chunks()
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        sizes, part, kind, size = (table[c].to_numpy() for c in ("length", "part", "kind", "size"))
        parts = table["parts"].combine_chunks().flatten().to_numpy().reshape(-1, 3)
        standing = np.empty(len(table), np.int64)
        standing[pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy()] = np.arange(len(table))
        group = np.cumsum(np.diff(part, prepend=part[:1]) != 0)
        near, best = np.zeros(len(table), np.int64), np.full(len(table), len(table))
        for i, j in one_edit_apart(letters, sizes.astype(np.int64), group):
            # Pairs that share several parts count for the first one alone.
            own = np.minimum(sizes[i], sizes[j]) == size[i]
            for earlier in range(2):
                own &= (kind[i] <= earlier) | (parts[i, earlier] != parts[j, earlier])
            near += np.bincount(i[own], minlength=len(table))
            np.minimum.at(best, i[own], standing[j[own]])
        some = np.flatnonzero(near)
        by_standing = np.argsort(standing)
        form = by_standing[best[some]]
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(some)), pa.array(near[some]), words.take(pa.array(form)), pa.array(table["n"].to_numpy()[form])],
            ["word", "n_near", "form", "form_n"])


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``GROUP_ROWS`` rows that split no part.

    A part leaves a third of a word open, so its words are few beside the vocabulary.
    """
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= GROUP_ROWS:
            part = batch.column("part").to_numpy()
            cut = int(np.searchsorted(part, part[-1]))
            if cut:
                yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
                held, rows = [batch.slice(cut)], len(batch) - cut
    if held:
        yield pa.Table.from_batches(held)


def spelling_variants(words: DataFrame, word: str = "word", count: str = "n", shortest: int = SHORTEST, least: int = LEAST,
                      ratio: int = RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of ``words``.

    Counts of a word that comes in several rows are added up. Words shorter
    than ``shortest`` letters or rarer than ``least`` are left out, as null
    words are. ``n_near`` counts the words at exactly one inserted, deleted or
    replaced letter; ``form`` is the most frequent of them (the first in code
    point order among equals) if it has ``ratio`` times the occurrences, else
    null. ``root`` is where the forms lead in the end, or the word itself.
    """
    if shortest < 4:
        raise ValueError("words of fewer than four letters have no parts to meet by")
    known = materialise(words.where(F.length(word) >= shortest).groupBy(F.col(word).alias("word"))
                        .agg(F.sum(count).cast("bigint").alias("n")).where(F.col("n") >= least))
    parts = word_parts(known).withColumn("length", F.length("word")).repartition("part").sortWithinPartitions("part")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    near = (parts.mapInArrow(nearest, "word string, n_near bigint, form string, form_n bigint")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best))
    frequent = -F.col("best.order") >= F.col("n") * ratio
    forms = materialise(known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n")))
    roots = variant_roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def variant_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` after following ``root`` until it has none; every round doubles the steps."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialise(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if joined.where("next IS NOT NULL").isEmpty():
            return joined.select("word", "root")
        forms = joined.select("word", "root")
