"""The words of many texts at once, as Arrow and numpy arrays, and a filter over their 64-bit names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.llm.passages import BASE, scramble

# A filter has so many bits per name while it stays below the largest size: 16 MB.
BITS_PER_NAME, LARGEST_BITS = 32, 1 << 27


class Words:
    """The words of ``texts``: runs of bytes that ``inside`` marks (a table of 256), A-Z lower-cased.

    ``strings`` has every word in order, ``text`` the number of its text and
    ``counts`` the words per text. A null text has none.
    """

    def __init__(self, texts: pa.ChunkedArray | pa.Array, inside: np.ndarray):
        data = [b"" if t is None else t.encode() for t in texts.to_pylist()]
        self.bytes = np.frombuffer(b"\n".join([*data, b""]).lower(), np.uint8)
        within = inside[self.bytes]
        edges = np.flatnonzero(np.diff(within, prepend=False))
        self.starts, ends = edges[::2], edges[1::2]
        self.offsets = np.concatenate([[0], np.cumsum(ends - self.starts)]).astype(np.int32)
        self.letters = self.bytes[within]
        self.strings = pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(self.offsets), pa.py_buffer(self.letters))
        text_ends = np.cumsum([len(d) + 1 for d in data]).astype(np.int64)
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)
        self.text = np.repeat(np.arange(len(data)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def names(self) -> np.ndarray:
        """A 64-bit name for every word."""
        encoded = self.strings.dictionary_encode()
        return string_names(encoded.dictionary)[encoded.indices.to_numpy()]


def string_names(strings: pa.Array) -> np.ndarray:
    """A 64-bit name for every string."""
    return np.fromiter(map(xxhash.xxh64_intdigest, strings.to_pylist()), np.uint64, len(strings))


def sequence_names(names: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for the ``size`` words from each word on, as far as there are so many."""
    out = np.full(max(0, len(names) - size + 1), size, np.uint64)
    for k in range(size):
        out = scramble(out * BASE + names[k:k + len(out)])
    return out


def in_chunks(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``size`` bytes of text; a longer text has one of its own size."""
    held, total = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < len(batch):
            before = ends[lo - 1] if lo else 0
            hi = min(len(batch), int(np.searchsorted(ends, before + size - total)) + 1)
            held.append(batch.slice(lo, hi - lo))
            total, lo = total + int(ends[hi - 1] - before), hi
            if total >= size:
                yield pa.Table.from_batches(held)
                held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)


class NameFilter:
    """Tells which 64-bit names are surely not in a set, whatever the set's size.

    The bit table is bounded, so it can be sent to every task. A very large set
    fills it: more strangers pass then, but no member is ever turned away.
    """

    def __init__(self, table: Broadcast):
        self.table = table

    def may_hold(self, names: np.ndarray) -> np.ndarray:
        table, found = self.table.value, np.ones(len(names), bool)
        for place in (names, names >> np.uint64(32)):
            place = place & np.uint64(64 * len(table) - 1)
            found &= table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
        return found


def name_filter(names: DataFrame, column: str) -> NameFilter:
    """A filter for the bigint names in ``column``; only its bits come to the driver."""
    wanted = BITS_PER_NAME * names.count()
    bits = min(LARGEST_BITS, 1 << max(10, wanted.bit_length()))

    def place(name: Column) -> Column:
        return name.bitwiseAND(F.lit(bits - 1).cast("long"))

    places = names.select(F.explode(F.array(place(F.col(column)), place(F.shiftrightunsigned(column, 32)))).alias("at"))
    words = places.groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(at & 63 AS INT)))").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return NameFilter(names.sparkSession.sparkContext.broadcast(table))
