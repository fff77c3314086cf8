"""Near-duplicate vectors by cosine, estimated from binary codes and confirmed exactly.

Unit vectors are turned by random rotations; the signs of the result are a
binary code, and the inner product of the vector with its own code is stored
as a correction factor. A turned vector times another one's code, divided by
that factor, is an unbiased estimate of their cosine with a known error bound.
Only pairs whose bound reaches the threshold are computed exactly.

Vectors meet when a byte of their codes agrees; every byte position is a table
of its own. With the default 16 positions a pair at cosine 0.9 meets with
probability 0.996, one at 0.95 with 0.9998.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.llm.common import materialise
from marketmood.llm.components import connected_components, local_roots

CODE_BITS = 128
# Vectors of one side compared in one task, and rows and pairs of them held at once.
BLOCK, ROWS, PAIRS = 4096, 512, 1 << 16
# Width of the confidence bound in standard errors.
SURE = 4.0


def finite(vector: Column) -> Column:
    """Whether a vector is not null, not empty and has only finite components."""
    inf = F.lit(float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < inf))


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    """A list column of equally long vectors as one matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def rotations(size: int, seed: int) -> np.ndarray:
    """Random orthogonal matrices side by side, enough for CODE_BITS columns."""
    rng = np.random.default_rng([seed, size])
    turns = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-CODE_BITS // size))]
    return np.concatenate(turns, axis=1).astype(np.float32)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def encode(distinct: DataFrame, seed: int) -> DataFrame:
    """Add ``code`` (packed signs) and ``factors`` (one per rotation) to ``node``, ``n``, ``vector``."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = {}
        for batch in batches:
            sizes = np.asarray(batch.column("vector").value_lengths())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                turn = turns.setdefault(size, rotations(size, seed))
                turned = unit(matrix(part.column("vector"))).astype(np.float32) @ turn
                factors = np.abs(turned).reshape(len(turned), -1, size).sum(2) / np.sqrt(size)
                code = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(code, pa.binary()), pa.array(list(factors), pa.list_(pa.float32()))],
                    [*part.schema.names, "code", "factors"])

    return distinct.mapInArrow(codes, "node bigint, n bigint, vector array<double>, code binary, factors array<float>")


def vector_links(coded: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Per task and linked ``node``: how many vectors it met (``links``) and a node it is connected to (``root``)."""
    table = F.explode(F.sequence(F.lit(1), F.lit(CODE_BITS // 8)))
    routed = (coded.withColumn("table", table)
              .withColumn("bucket", F.concat_ws("/", F.size("vector"), "table", F.hex(F.expr("substring(code, table, 1)")))))
    # One row per vector length, table and byte value: small at any number of vectors.
    blocks = routed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # A large bucket is cut into blocks; each pair of blocks is a task of its own.
    met = (routed.join(F.broadcast(blocks), "bucket")
           .withColumn("own", F.pmod("node", "blocks").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                   "own", "table", "node", "n", "vector", "code", "factors"))

    def link(group: pa.Table) -> pa.Table:
        node, n = group["node"].to_numpy(), group["n"].to_numpy()
        own, before = group["own"].to_numpy(), group["table"][0].as_py() - 1
        x = unit(matrix(group["vector"]))
        size = x.shape[1]
        turned = (x.astype(np.float32) @ rotations(size, seed)).reshape(len(x), -1, size)
        code = np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(len(x), -1)
        signs = np.where(np.unpackbits(code, axis=1)[:, :turned[0].size], 1, -1).astype(np.float32)
        factors = matrix(group["factors"], np.float32)
        # Each half of the estimate is turned vector times code over the code's factor.
        scaled = (signs.reshape(turned.shape) / factors[:, :, None] / np.sqrt(size) / factors.shape[1]).reshape(len(x), -1)
        doubt = SURE * np.sqrt((1 / factors ** 2 - 1).clip(0).mean(1) / max(1, size - 1))
        first = np.flatnonzero(own == own.min())
        second = np.flatnonzero(own == own.max())
        links, root = np.zeros(len(x), np.int64), np.arange(len(x))
        for lo in range(0, len(first), ROWS):
            rows = first[lo:lo + ROWS]
            likely = turned[rows].reshape(len(rows), -1) @ scaled[second].T + doubt[second] >= threshold
            a, b = np.nonzero(likely)
            a, b = rows[a], second[b]
            keep = a < b if own.min() == own.max() else slice(None)
            a, b = a[keep], b[keep]
            for at in range(0, len(a), PAIRS):
                i, j = a[at:at + PAIRS], b[at:at + PAIRS]
                near = np.einsum("ij,ij->i", x[i], x[j]) >= threshold
                i, j = i[near], j[near]
                # A pair that met in an earlier table is counted there.
                new = ~(code[i, :before] == code[j, :before]).any(1)
                i, j = i[new], j[new]
                np.add.at(links, i, n[j])
                np.add.at(links, j, n[i])
                root = local_roots(len(x), np.concatenate([i, np.arange(len(x))]), np.concatenate([j, root]))
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "root": node[root[some]]})

    return met.groupBy("bucket", "low", "high").applyInArrow(link, "node bigint, links bigint, root bigint")


def near_vectors(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding",
                 seed: int = 5) -> DataFrame:
    """``key``, ``n_links`` and ``component`` of every vector, linked at cosine ``threshold`` or more.

    ``n_links`` counts the other vectors linked directly, copies included;
    ``component`` is the smallest key reachable, the vector's own included.
    Null, empty and zero vectors and those with a null or non-finite component
    link with nothing; neither do vectors of different length. Repeated rows
    are vectors of their own.
    """
    values = vectors[vector].cast("array<double>")
    usable = finite(values) & F.exists(values, lambda x: x != 0)
    keyed = vectors.select(vectors[key].alias("key"), F.when(usable, values).alias("vector"))
    keyed = keyed.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = (keyed.where("node IS NOT NULL").groupBy("node")
                .agg(F.count(F.lit(1)).alias("n"), F.first("vector").alias("vector")))
    found = materialise(vector_links(materialise(encode(distinct, seed)), threshold, seed))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    copies = keyed.where("node IS NOT NULL").groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first"))
    known = (copies.join(links, "node", "left").join(roots, "node", "left")
             .select("node", "first", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("root")))
    firsts = known.groupBy("root").agg(F.min("first").alias("component"))
    named = known.join(firsts, "root").select("node", "n_links", "component")
    return keyed.select("key", "node").join(named, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("key")).otherwise(F.col("component")).alias("component"))
