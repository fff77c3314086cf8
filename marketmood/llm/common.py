"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.session import checkpoint_dir

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def carried(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The named columns (all by default) as one struct.

    Operators carry their caller's columns this way, so no name of theirs can
    clash with a working column.
    """
    names = df.columns if columns is None else columns
    return F.struct(*[df[f"`{name}`"].alias(name) for name in names])


def uncarried(df: DataFrame, row: str, replaced: dict[str, Column] | None = None) -> DataFrame:
    """The columns of struct ``row`` again, some with a new value."""
    replaced = replaced or {}
    fields = df.schema[row].dataType.fieldNames()
    return df.select(*[replaced.get(name, F.col(row)[name]).alias(name) for name in fields])


def nullable(column: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """``column`` with a type that allows nulls at every level, as columns returned to Spark must have."""
    def loose(kind: pa.DataType) -> pa.DataType:
        if pa.types.is_struct(kind):
            return pa.struct([pa.field(field.name, loose(field.type)) for field in kind])
        if pa.types.is_list(kind):
            return pa.list_(pa.field(kind.value_field.name, loose(kind.value_type)))
        if pa.types.is_map(kind):
            return pa.map_(loose(kind.key_type), loose(kind.item_type))
        return kind

    return column.cast(loose(column.type))


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def in_blocks(texts: DataFrame, text: str, block_bytes: int = 8 << 20) -> DataFrame:
    """The rows of ``texts`` packed into blocks of about ``block_bytes`` of text: ``block`` (an id) and ``packed``.

    Rows that are read together share a block, so no key or group of copies
    makes one larger. A block is one compressed Arrow stream for :func:`unpack`;
    its id comes from its content, so a task that runs again gives it again.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
            lo = 0
            while lo < len(batch):
                before = ends[lo - 1] if lo else 0
                hi = min(len(batch), int(np.searchsorted(ends, before + block_bytes - size)) + 1)
                held.append(batch.slice(lo, hi - lo))
                size += int(ends[hi - 1] - before)
                lo = hi
                if size >= block_bytes:
                    yield one(held)
                    held, size = [], 0
        if held:
            yield one(held)

    def one(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(held).combine_chunks())
        packed = sink.getvalue().to_pybytes()
        block = np.array([xxhash.xxh64_intdigest(packed)], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(block), pa.array([packed], pa.binary())], ["block", "packed"])

    return texts.mapInArrow(pack, "block bigint, packed binary")


def unpack(packed: pa.ChunkedArray) -> pa.Table:
    """The rows of one block."""
    return pa.concat_tables(pa.ipc.open_stream(p.as_buffer()).read_all() for p in packed).combine_chunks()
