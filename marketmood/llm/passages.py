"""Remove passages that repeat anywhere in a corpus, found with suffix trees.

Every run of ``LENGTH`` words is the beginning of a suffix of its document. A
run stands twice if two suffixes share an inner node of the suffix tree that
deep. One tree over all suffixes would fit no machine, so it is built as many
subtrees, each over the suffixes that agree in some words:

* Of the ``PREFIX``-word sequences in a run, the one of least hash is its
  anchor. Equal runs have equal anchors. Runs whose anchor occurs once in the
  corpus cannot repeat and need no tree; most are settled this way.
* The others are handed out by anchor, neighbours with a common anchor as one
  stretch of text. A task takes whole anchors until its memory share is full.
* An anchor too frequent for one share is split by the longest prefix there is,
  the run itself: each block names its distinct runs once, and equal names meet
  in sorted order, so nothing is held however often a passage stands.
* In a subtree, suffixes are told apart by prefixes of doubling length. The
  nodes ``LENGTH`` words deep with two or more suffixes are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm.common import carried, in_blocks, nullable, unpack

LENGTH, PREFIX = 35, 8
# Bytes of text per list of anchors, and words per group of subtrees.
LIST_BYTES, TREE_WORDS = 8 << 20, 1 << 20

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BASE = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def word_names(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for every word of the texts, and the number of words per text."""
    data = [t.as_py().encode() for t in texts]
    joined = np.frombuffer(b" ".join([*data, b" "]), np.uint8)
    blank = SPACE[joined]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    texts_end = np.cumsum([len(d) + 1 for d in data])
    counts = np.diff(np.searchsorted(starts, texts_end), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    sizes = ends - starts
    letters = joined[~blank].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(sizes.max(), BASE))
    return scramble(np.add.reduceat(letters * powers[ranges(np.zeros_like(sizes), sizes)], first)), counts


class Stretches:
    """The runs of ``LENGTH`` words in some texts, neighbours with a common anchor taken together.

    Stretch ``i`` holds the runs that begin at ``first[i]`` and the next
    ``runs[i] - 1`` words; equal ``content`` means equal words.
    """

    def __init__(self, texts: pa.ChunkedArray):
        self.names, self.counts = word_names(texts)
        self.first = self.runs = np.empty(0, np.int64)
        self.anchor = self.content = np.empty(0, np.uint64)
        size = len(self.names)
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        inside = np.flatnonzero(text[:max(0, size - LENGTH + 1)] == text[LENGTH - 1:])
        if not len(inside):
            return
        prefix = np.zeros(size - PREFIX + 1, np.uint64)
        for k in range(PREFIX):
            prefix = prefix * BASE + self.names[k:k + len(prefix)]
        prefix = scramble(prefix)
        least = sliding_window_view(prefix, LENGTH - PREFIX + 1).argmin(1)[inside] + inside
        new = np.flatnonzero((np.diff(least, prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
        self.first, self.runs = inside[new], np.diff(np.append(new, len(inside)))
        self.anchor = prefix[least[new]]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(self.names * np.cumprod(np.full(size, BASE)))])
        self.shift = np.cumprod(np.full(size, np.uint64(pow(int(BASE), -1, 1 << 64))))
        self.content = self.named(self.first, self.runs + LENGTH - 1) + self.runs.astype(np.uint64)

    def named(self, starts: np.ndarray, sizes: np.ndarray | int = LENGTH) -> np.ndarray:
        """A 64-bit name for the ``sizes`` words from each start, runs by default."""
        # Sums of names times powers of an odd base, shifted to a common start.
        return scramble((self.sums[starts + sizes] - self.sums[starts]) * self.shift[starts])

    def distinct(self, among: np.ndarray) -> np.ndarray:
        """The first stretch of each content among those given."""
        return among[np.unique(self.content[among], return_index=True)[1]]


def repeated_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each word, whether a run starts there that starts elsewhere too.

    ``words`` holds the names of the words in stretches of ``sizes``; ties
    between prefixes are found by doubling their length, each step numbering
    the nodes of one depth.
    """
    node, depth = np.unique(words, return_inverse=True)[1].astype(np.uint64), 1
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        node = np.unique(node[:-step] << np.uint64(32) | node[step:], return_inverse=True)[1].astype(np.uint64)
        depth += step
    ends = np.repeat(np.cumsum(sizes), sizes)
    whole = np.flatnonzero(np.arange(len(words)) + LENGTH <= ends)
    node = node[whole].astype(np.int64)
    found = np.zeros(len(words), bool)
    found[whole] = np.bincount(node)[node] > 1
    return found


def handed_out(blocks: DataFrame, lists: int) -> DataFrame:
    """What may repeat of each block: ``anchor``, ``block``, ``first`` and ``words`` per stretch.

    No anchor has more than ``TREE_WORDS`` words. Runs of more frequent ones
    come by themselves, without ``words``: their name stands as ``anchor``, and
    ``first`` says how often the block holds them.
    """
    def anchors(group: pa.Table) -> pa.Table:
        found, count = np.unique(Stretches(unpack(group["packed"])["text"]).anchor, return_counts=True)
        order = np.argsort(found % np.uint64(lists), kind="stable")
        cuts = np.searchsorted((found % np.uint64(lists))[order], np.arange(lists + 1))
        full = np.flatnonzero(np.diff(cuts))
        parts = [order[cuts[i]:cuts[i + 1]] for i in full]
        return pa.table({"block": np.full(len(full), group["block"][0].as_py()), "list": full.astype(np.int32),
                         "anchors": pa.array([found[part].view(np.int64) for part in parts], pa.list_(pa.int64())),
                         "counts": pa.array([count[part].astype(np.int32) for part in parts], pa.list_(pa.int32()))})

    def repeated_anchors(group: pa.Table) -> pa.Table:
        found, which = np.unique(group["anchors"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        count = np.bincount(which, group["counts"].combine_chunks().flatten().to_numpy())
        # A stretch has at most 2 * LENGTH - PREFIX words.
        often, large = found[count > 1], found[count * (2 * LENGTH - PREFIX) > TREE_WORDS]
        own = [np.intersect1d(one.values.to_numpy(), often) for one in group["anchors"]]
        return pa.table({"block": group["block"], "anchors": pa.array(own, pa.list_(pa.int64())),
                         "large": pa.array([one[np.isin(one, large)] for one in own], pa.list_(pa.int64()))})

    def stretches(group: pa.Table, often: pa.Table) -> pa.Table:
        all_ = Stretches(unpack(group["packed"])["text"])
        block = group["block"][0].as_py()
        often, large = (often[name].combine_chunks().flatten().to_numpy().view(np.uint64) if len(often) else []
                        for name in ("anchors", "large"))
        alone = np.isin(all_.anchor, large)
        sent = all_.distinct(np.flatnonzero(np.isin(all_.anchor, often) & ~alone))
        sizes = all_.runs[sent] + LENGTH - 1
        words = all_.names[ranges(all_.first[sent], sizes)].view(np.int64)
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        whole = pa.table({"anchor": all_.anchor[sent].view(np.int64), "block": np.full(len(sent), block),
                          "first": all_.first[sent], "words": pa.ListArray.from_arrays(ends, pa.array(words))})
        if not alone.any():
            return whole
        run, count = np.unique(all_.named(ranges(all_.first[alone], all_.runs[alone])), return_counts=True)
        return pa.concat_tables([whole, pa.table({
            "anchor": run.view(np.int64), "block": np.full(len(run), block), "first": count.astype(np.int64),
            "words": pa.nulls(len(run), pa.list_(pa.int64()))}).cast(whole.schema)])

    often = (blocks.groupBy("block").applyInArrow(anchors, "block bigint, list int, anchors array<bigint>, counts array<int>")
             .groupBy("list").applyInArrow(repeated_anchors, "block bigint, anchors array<bigint>, large array<bigint>"))
    return (blocks.groupBy("block").cogroup(often.groupBy("block"))
            .applyInArrow(stretches, "anchor bigint, block bigint, first bigint, words array<bigint>"))


def remove_passages(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row`` (struct of the carried columns), ``n_words``, ``n_removed`` and ``kept`` per document.

    ``kept`` has the words outside all repeated runs, joined by one blank.
    Every occurrence of a repeated run goes, the first one too. Null and empty
    texts have no words; texts shorter than a run lose none. Repeated rows
    repeat each other, so they lose all runs.
    """
    rows = docs.select(carried(docs, carry).alias("row"), F.coalesce(docs[text], F.lit("")).alias("text"))
    lists = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // LIST_BYTES))
    blocks = in_blocks(rows, "text")

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_anchors(batches):
            if part["words"].null_count:
                # Single runs, answered by name with no bits.
                name = part["anchor"].to_numpy()
                same = name[1:] == name[:-1]
                again = (part["first"].to_numpy() > 1) | np.append(same, False) | np.append(False, same)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part["block"].to_numpy()[again]), pa.array(name[again]), pa.array(np.zeros(again.sum(), np.int64))],
                    ["block", "first", "repeats"])
                continue
            words = part["words"].combine_chunks()
            sizes = words.value_lengths().to_numpy()
            found = repeated_runs(words.flatten().to_numpy(), sizes)
            at = np.flatnonzero(found)
            stretch = np.searchsorted(np.cumsum(sizes), at, "right")
            # Bit i stands for the stretch's run i.
            bits = np.zeros(len(sizes), np.int64)
            np.bitwise_or.at(bits, stretch, 1 << (at - (np.cumsum(sizes) - sizes)[stretch]))
            some = bits != 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["block"].to_numpy()[some]), pa.array(part["first"].to_numpy()[some]), pa.array(bits[some])],
                ["block", "first", "repeats"])

    def remove(group: pa.Table, repeats: pa.Table) -> pa.Table:
        group = unpack(group["packed"])
        all_ = Stretches(group["text"])
        content, at, count = np.unique(all_.content, return_index=True, return_counts=True)
        # A stretch that the block holds twice repeats as a whole; others as their subtree says.
        bits = np.where(count > 1, -1, 0)
        first, found = repeats["first"].to_numpy(), repeats["repeats"].to_numpy()
        whole = found != 0
        if whole.any():
            known = np.searchsorted(all_.first, first[whole])
            bits[np.searchsorted(content, all_.content[known])] |= found[whole]
        bits = np.repeat(bits[np.searchsorted(content, all_.content)], all_.runs)
        starts = ranges(all_.first, all_.runs)
        again = bits >> ranges(np.zeros_like(all_.runs), all_.runs) & 1 == 1
        if not whole.all():
            again |= np.isin(all_.named(starts), first[~whole].view(np.uint64))
        starts = starts[again]
        edge = np.zeros(len(all_.names) + 1, np.int64)
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + LENGTH, -1)
        stays = np.cumsum(edge)[:-1] == 0
        ends = np.cumsum(all_.counts)
        parts = [stays[end - n:end] for end, n in zip(ends, all_.counts)]
        return pa.table({
            "row": nullable(group["row"]), "n_words": all_.counts.astype(np.int64),
            "n_removed": np.array([len(p) - np.count_nonzero(p) for p in parts], np.int64),
            "kept": pa.array([b" ".join(compress(t.as_py().encode().split(), p)).decode() for t, p in zip(group["text"], parts)], pa.string())})

    repeats = (handed_out(blocks, lists).repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(subtrees, "block bigint, first bigint, repeats bigint"))
    row = rows.schema["row"].dataType.simpleString()
    return (blocks.groupBy("block").cogroup(repeats.groupBy("block"))
            .applyInArrow(remove, f"row {row}, n_words bigint, n_removed bigint, kept string"))


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Stretches of whole anchors, about TREE_WORDS words at a time, from rows sorted by anchor.

    Single runs come in tables of their own, as they are read; each begins with
    the last run of the one before.
    """
    held, words, last = [], 0, []
    for batch in batches:
        if batch.column("words").null_count:
            alone = batch.column("words").is_null()
            runs = pa.Table.from_batches([*last, batch.filter(alone)]).combine_chunks()
            yield runs
            last = runs.slice(len(runs) - 1).to_batches()
            batch = batch.filter(pc.invert(alone))
        anchor = batch.column("anchor").to_numpy()
        total = np.cumsum(batch.column("words").value_lengths().to_numpy())
        lo = 0
        while lo < len(batch):
            if words >= TREE_WORDS and held[-1].column("anchor")[-1].as_py() != anchor[lo]:
                yield pa.Table.from_batches(held)
                held, words = [], 0
            # Up to the end of the anchor that fills the share.
            before = total[lo - 1] if lo else 0
            full = min(len(batch) - 1, int(np.searchsorted(total, before + max(1, TREE_WORDS - words))))
            hi = int(np.searchsorted(anchor, anchor[full], "right"))
            held.append(batch.slice(lo, hi - lo))
            words += int(total[hi - 1] - before)
            lo = hi
    if held:
        yield pa.Table.from_batches(held)
