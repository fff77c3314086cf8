"""Find benchmark items inside training documents, word for word.

An item counts as leaked where ``WIDTH`` consecutive words of it stand in a
document. Windows of that size are joined to the documents by a filtered
prefix: a window's runs of ``SHINGLE`` words are ordered by how rare they are in
the documents, and as a window must occur whole, its rarest run is the only one
that has to be joined. The place of that run gives the window's bounds in the
document; windows that would leave it are dropped, the others are compared
word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.llm.common import carried, materialise, nullable
from marketmood.llm.passages import ranges
from marketmood.llm.wordbytes import Words, in_chunks, name_filter, sequence_names

WIDTH, SHINGLE = 10, 3
CHUNK_BYTES = 4 << 20
# Words are runs of digits, letters and anything beyond ASCII.
INSIDE = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def cut(words: Words, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """The ``size`` words from each of ``first`` on, joined by one blank."""
    # Every word is followed by one blank in ``spaced``; the last blank of a piece is left out.
    ends = words.offsets[1:] + np.arange(1, len(words) + 1)
    spaced = np.full(len(words.letters) + len(words), ord(" "), np.uint8)
    spaced[np.arange(len(words.letters)) + np.repeat(np.arange(len(words)), np.diff(words.offsets))] = words.letters
    begin = np.concatenate([[0], ends])[first]
    length = ends[first + size - 1] - 1 - begin
    return pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(np.concatenate([[0], np.cumsum(length)]).astype(np.int64)),
        pa.py_buffer(spaced[ranges(begin, length)])).cast(pa.string())


def item_windows(items: DataFrame, key: str, text: str, width: int = WIDTH) -> DataFrame:
    """The distinct windows of all items: ``window`` (its words), ``width``, ``shingles`` (names, in order) and ``items``.

    An item of fewer than ``width`` words is one window; one without words has none.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_chunks(batches, "text", CHUNK_BYTES):
            words = Words(table["text"], INSIDE)
            names = words.names()
            ends = np.cumsum(words.counts)
            size = np.minimum(words.counts, width)
            number = np.where(size > 0, words.counts - size + 1, 0)
            first, size = ranges(ends - words.counts, number), np.repeat(size, number)
            item = table["item"].combine_chunks().take(pa.array(np.repeat(np.arange(len(table)), number)))
            run = np.minimum(size, SHINGLE)
            count = size - run + 1
            at, shingle = ranges(first, count), np.zeros(count.sum(), np.int64)
            for s in range(1, SHINGLE + 1):
                own = np.repeat(run == s, count)
                shingle[own] = sequence_names(names, s).view(np.int64)[at[own]]
            offsets = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [item, cut(words, first, size), pa.array(size, pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(shingle))],
                ["item", "window", "width", "shingles"])

    rows = items.select(items[key].cast("string").alias("item"), items[text].alias("text")).distinct()
    return (rows.mapInArrow(windows, "item string, window string, width int, shingles array<bigint>")
            .groupBy("window").agg(F.first("width").alias("width"), F.first("shingles").alias("shingles"),
                                   F.sort_array(F.collect_set("item")).alias("items")))


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
               width: int = WIDTH, carry: list[str] | None = None) -> DataFrame:
    """``row`` (struct of the carried columns), ``n_words``, ``spans``, ``n_hit`` and ``items`` per document.

    ``spans`` has the first word and the number of words of every stretch that
    occurrences of item windows cover, ``n_hit`` their words together, and
    ``items`` the keys, as sorted strings, of all items with a window in the
    document. Null and empty texts have no words, on either side; an item
    without a key marks words but is not listed. Repeated rows count alone.
    """
    windows = materialise(item_windows(items, item_key, item_text, width))
    texts = docs.select(carried(docs, carry).alias("row"), docs[text].alias("text"))
    rarest = rarest_shingles(windows, texts)
    wanted = name_filter(rarest, "shingle")
    reach = width - SHINGLE

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_chunks(batches, "text", CHUNK_BYTES):
            words = Words(table["text"], INSIDE)
            names, ends = words.names(), np.cumsum(words.counts)
            found = []
            for s in range(1, SHINGLE + 1):
                name = sequence_names(names, s)
                at = np.flatnonzero(wanted.may_hold(name) & (words.text[:len(name)] == words.text[s - 1:][:len(name)]))
                around = reach if s == SHINGLE else 0
                own = words.text[at]
                lo = np.maximum(at - around, (ends - words.counts)[own])
                found.append((at, name[at], lo, np.minimum(at + s + around, ends[own]) - lo))
            at, name, lo, size = (np.concatenate(one) for one in zip(*found))
            order = np.argsort(at, kind="stable")
            at, name, lo, size = at[order], name[order], lo[order], size[order]
            own = words.text[at]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=len(table)))])
            start = (ends - words.counts)[own]
            places = pa.StructArray.from_arrays(
                [pa.array(name.view(np.int64)), pa.array(at - start, pa.int32()), pa.array(lo - start, pa.int32()), cut(words, lo, size)],
                ["shingle", "at", "begin", "around"])
            yield pa.RecordBatch.from_arrays(
                [nullable(table["row"].combine_chunks()), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), places)],
                ["row", "n_words", "places"])

    row = texts.schema["row"].dataType.simpleString()
    # The checkpoint fixes the ids.
    marked = materialise(texts.mapInArrow(candidates, f"row {row}, n_words bigint, places "
                                          "array<struct<shingle:bigint,at:int,begin:int,around:string>>")
                         .withColumn("id", F.monotonically_increasing_id()))
    first = F.col("at") - F.col("offset")
    inside = (first >= F.col("begin")) & (first + F.col("width") <= F.col("n_words"))
    same = F.array_join(F.slice(F.split("around", " "), first - F.col("begin") + 1, F.col("width")), " ") == F.col("window")
    hits = (marked.where(F.size("places") > 0).select("id", "n_words", F.inline("places")).join(rarest, "shingle")
            .where(F.when(inside, same).otherwise(False)).select("id", first.alias("first"), "width", "group"))
    in_order = Window.partitionBy("id").orderBy("first")
    end = F.col("first") + F.col("width")
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("first") <= before, 0).otherwise(1)
    covered = (hits.withColumn("new", new).withColumn("span", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("id", "span").agg(F.min("first").alias("first"), (F.max(end) - F.min("first")).alias("size"))
               .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "size"))).alias("spans"), F.sum("size").alias("n_hit")))
    # Items with the same windows come as one group, so a document lists each group once.
    groups = rarest.groupBy("group").agg(F.first("items").alias("items"))
    listed = (hits.select("id", "group").distinct().join(groups, "group").groupBy("id")
              .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return (marked.select("id", "row", "n_words").join(covered, "id", "left").join(listed, "id", "left")
            .select("row", "n_words", F.coalesce("spans", F.array().cast("array<struct<first:int,size:int>>")).alias("spans"),
                    F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def rarest_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Each window with its rarest ``shingle`` in ``texts`` and that one's ``offset``; windows that cannot occur are left out."""
    known = name_filter(windows.select(F.explode("shingles").alias("shingle")).distinct(), "shingle")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_chunks(batches, "text", CHUNK_BYTES):
            words = Words(table["text"], INSIDE)
            names = words.names()
            for s in range(1, SHINGLE + 1):
                name = sequence_names(names, s)
                found, n = np.unique(name[known.may_hold(name)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    counts = texts.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    each = windows.select("window", F.posexplode("shingles").alias("offset", "shingle")).join(counts, "shingle", "left")
    # A run that no document has rules out its window.
    best = (each.groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("best"))
            .where("best.n > 0"))
    return materialise(best.join(windows, "window").select(
        "window", "width", "items", F.xxhash64("items").alias("group"), "best.shingle", "best.offset"))
