"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint takes, for each of 64 bits, the majority among the hashes of all
word shingles of a text. Equal fingerprints are grouped first. Distinct ones
within ``max_bits`` (3 at most) of each other are found with the Gray-order
index of :mod:`marketmood.llm.gray_index`, one part of it per task: two
fingerprints that differ in 3 bits agree on one of four 16-bit bands, and on
one of four 12-bit bands of the rest. The agreed 28 bits are the top node of
the index, and tasks share out these nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmood.llm.common import carried, materialise, uncarried
from marketmood.llm.components import connected_components, local_roots
from marketmood.llm.gray_index import GrayIndex

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Shingle hashes counted at once, and fingerprints indexed at once.
HASHES = 1 << 16
INDEXED = 1 << 12
# Values of one byte as eight 0/1 columns, highest bit first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned SimHash of a text; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for lo in range(0, total, HASHES):
        part = words[lo:lo + HASHES + shingle - 1]
        runs = zip(*[part[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
        hashes = np.array([digest(b" ".join(run), seed) for run in runs], ">u8")
        lanes = hashes.view(np.uint8).reshape(-1, 8)
        for lane in range(8):
            ones[8 * lane:8 * lane + 8] += np.bincount(lanes[:, lane], minlength=256) @ BITS
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, seed: int = 42,
                 carry: list[str] | None = None) -> DataFrame:
    """``row`` (struct of the carried columns) and ``fingerprint`` (its 64 bits as a bigint) per document."""
    @F.arrow_udf("bigint")
    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(np.array([fingerprint(t.as_py(), shingle, seed) for t in batch], np.uint64).view(np.int64))

    return docs.select(carried(docs, carry).alias("row"), simhash.asNondeterministic()(docs[text]).alias("fingerprint"))


def near_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``fingerprint`` within ``max_bits`` of each other.

    Not every pair comes out, but every pair is connected by the links.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    bits = F.col("fingerprint")
    nodes = []
    for i in range(4):
        low = 16 * i
        rest = F.shiftrightunsigned(bits, low + 16) if i < 3 else F.lit(0).cast("bigint")
        rest = F.shiftleft(rest, low).bitwiseOR(bits.bitwiseAND(F.lit((1 << low) - 1)))
        band = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit(0xFFFF))
        for j in range(4):
            inner = F.shiftrightunsigned(rest, 12 * j).bitwiseAND(F.lit(0xFFF))
            nodes.append(F.shiftleft(band, 12).bitwiseOR(inner) + F.lit((4 * i + j) << 28))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, top in _whole_nodes(batches):
            index = GrayIndex(values, top)
            root = np.arange(len(index.values))
            for a, b in index.pairs_within(max_bits):
                root = local_roots(len(root), np.concatenate([a, np.arange(len(root))]), np.concatenate([b, root]))
            linked = root != np.arange(len(root))
            found = index.values.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(found[root[linked]])], ["a", "b"])

    routed = distinct.select("fingerprint", F.explode(F.array(*nodes)).alias("node"))
    # A set number of parts, as their work is large for their size.
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (routed.repartition(parts, "node").sortWithinPartitions("node")
            .mapInArrow(link, "a bigint, b bigint"))


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and their top nodes, whole nodes of about INDEXED at a time, from rows sorted by node."""
    held, size = [], 0
    for batch in batches:
        values, nodes = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
        if size >= INDEXED:
            # The last node held may go on in this batch.
            last = held[-1][1][-1]
            cut = int(np.searchsorted(nodes, last, "right"))
            held.append((values[:cut], nodes[:cut]))
            if cut == len(nodes):
                size += cut
                continue
            yield tuple(map(np.concatenate, zip(*held)))
            held, size, values, nodes = [], 0, values[cut:], nodes[cut:]
        held.append((values, nodes))
        size += len(values)
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3,
                    seed: int = 42, carry: list[str] | None = None) -> DataFrame:
    """``row``, ``fingerprint`` and ``component`` (smallest key linked directly or through others) per document.

    Null, empty and blank texts have fingerprint 0 and link like any other;
    texts shorter than a shingle count as one. Repeated rows keep one result
    each. A component whose keys are all null has a null component.
    """
    with_key = docs.columns if carry is None else list(dict.fromkeys([*carry, key]))
    marked = materialise(fingerprints(docs, text, shingle, seed, with_key))
    rooted = _rooted(marked, F.col("row")[key], max_bits)
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.join(firsts, "root").select("fingerprint", "component")
    return marked.join(named, "fingerprint").select("row", "fingerprint", "component")


def _rooted(marked: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """``fingerprint``, its least ``order`` as ``first``, and ``root``, the smallest fingerprint of its component."""
    groups = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = connected_components(near_links(groups, max_bits))
    return groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3,
                        seed: int = 42) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one of the smallest key.

    Keys may be null or stand for several texts: a document without a key stays
    only if none of its component has one, and ties go by a hash of the text.
    """
    keyed = docs.select(carried(docs).alias("row"), docs[key].alias("key"), docs[text].alias("text"),
                        F.xxhash64(docs[key].isNull(), docs[key], docs[text]).alias("row_key"))
    marked = materialise(fingerprints(keyed, "text", shingle, seed, ["key", "row_key"]))
    order = F.struct(F.col("row.key").isNull().alias("no_key"), "row.key", "row.row_key")
    chosen = _rooted(marked, order, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.row_key")
    # Rows equal in key and text share a row key; one of them stays. They are cut
    # before the join, where each task drops its own copies ahead of the shuffle.
    once = Window.partitionBy("row_key").orderBy("row_key")
    single = keyed.withColumn("place", F.row_number().over(once)).where("place = 1")
    return uncarried(single.join(chosen, "row_key"), "row")
