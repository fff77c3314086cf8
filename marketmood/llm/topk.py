"""Exact top-k search by inner product, by aggregating sorted lists.

For every dimension, a block of candidates has a list sorted by that component.
A query reads its lists in sequence, from the end that raises its score, and
adds up what it reads. A candidate's lower bound counts every component not yet
read as its list's worst, the upper bound as the last entry read. Reading stops
when few candidates can still reach the k-th best lower bound; only their scores are
then computed in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.llm.vectors import finite, matrix

# Candidates of one block: at most LARGEST, and no fewer than SMALLEST just to occupy all cores.
LARGEST, SMALLEST = 1 << 16, 1 << 12
# Reading stops at so many candidates per wanted result.
LEFT = 16
# Shares of the lists after which the bounds are compared.
DEPTHS = (0.75, 0.875, 0.9375, 1.0)


class SortedLists:
    """One sorted list per dimension over the integer vectors ``x``, readable from both ends."""

    def __init__(self, x: np.ndarray):
        self.order = np.argsort(x.T, axis=1)
        self.values = np.take_along_axis(x.T, self.order, axis=1).astype(np.float64)
        self.place = np.empty(x.shape, np.int32)
        np.put_along_axis(self.place.T, self.order, np.arange(len(x), dtype=np.int32)[None], axis=1)

    def able(self, query: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, float]:
        """Positions of the ``k`` best candidates and maybe more, and the share of the lists that was read.

        ``own`` marks candidates that the query must not find.
        """
        n = len(own)
        left = np.flatnonzero(~own)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        weight_up, weight_down = query[up, None].astype(np.float64), query[down, None].astype(np.float64)
        worst_up, worst_down = self.values[up, :1], self.values[down, -1:]
        lower = np.full(n, (weight_up * worst_up).sum() + (weight_down * worst_down).sum())
        # Sums of products beyond 2**53 are rounded; no candidate goes for that.
        rounding = 1e-12 * np.abs(query) @ np.abs(self.values[:, [0, -1]]).max(1)
        read = 0
        for depth in DEPTHS:
            if len(left) <= LEFT * k:
                break
            last, read = read, max(1, int(n * depth))
            high, low = slice(n - read, n - last), slice(last, read)
            entries = np.concatenate([self.order[up, high], self.order[down, low]])
            gains = np.concatenate([weight_up * (self.values[up, high] - worst_up),
                                    weight_down * (self.values[down, low] - worst_down)])
            lower += np.bincount(entries.ravel(), gains.ravel(), n)
            # What an unread component can add at most.
            more = np.maximum(query * (self.values[:, n - read] - self.values[:, 0]),
                              query * (self.values[:, read - 1] - self.values[:, -1]))
            bar = np.partition(lower[left], len(left) - k)[len(left) - k] - rounding
            left = left[lower[left] + more.sum() >= bar]
            unread = (self.place[left] < np.where(query > 0, n - read, read)) == (query > 0)
            upper = lower[left] + unread.astype(np.float64) @ more
            left = left[upper >= bar]
        return left, read / n


def best_in_blocks(rows: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best candidates of each block for each of its queries.

    ``rows`` come block by block, candidates before queries. One block is held at
    a time; queries pass by, however many there are.
    """
    block, keys, vectors, lists = None, [], [], None
    for batch in rows:
        blocks = np.column_stack([batch["size"].to_numpy(), batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)])
        starts = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]).any(1)])
        found = [np.empty((0, 3), np.int64)]
        for lo, hi in zip(starts, [*starts[1:], len(batch)]):
            part, asks = batch.slice(lo, hi - lo), blocks[lo, 2]
            if block != tuple(blocks[lo, :2]):
                block, keys, vectors, lists = tuple(blocks[lo, :2]), [], [], None
            x, key = matrix(part["x"], np.int64), part["key"].to_numpy()
            if not asks:
                keys.append(key)
                vectors.append(x)
            elif keys:
                if lists is None:
                    keys, vectors = [np.concatenate(keys)], [np.concatenate(vectors)]
                    lists = SortedLists(vectors[0])
                for query_key, query in zip(key, x):
                    at, _ = lists.able(query, k, keys[0] == query_key)
                    score = vectors[0][at] @ query
                    best = np.lexsort((keys[0][at], -score))[:k]
                    found.append(np.column_stack([np.full(len(best), query_key), keys[0][at][best], score[best]]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T], ["query_id", "key", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: int = 256, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of each query's ``k`` best candidates.

    Components count as ``floor(scale * x)`` and scores are their integer inner
    products; ties go to the smaller key. A candidate with the query's own key
    is left out. Vectors that are null, empty or hold a null or non-finite
    component take no part, nor do pairs of different length. Repeated rows are
    candidates of their own; of repeated query keys with different vectors, each
    row is searched and the results share one ranking.

    Every candidate is sent to one block, and every query to all blocks.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = df[vector].cast("array<double>")
        return (df.where(finite(values) & df[key].isNotNull())
                .select(df[key].cast("bigint").alias("key"), F.transform(values, lambda x: F.floor(x * scale)).alias("x"))
                .withColumn("size", F.size("x")))

    offered = usable(candidates)
    n, cores = offered.count(), candidates.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-n // LARGEST), min(cores, n // SMALLEST))
    offered = offered.withColumns({"block": F.pmod(F.xxhash64("key", "x"), F.lit(blocks)).cast("int"), "asks": F.lit(False)})
    asked = usable(queries).distinct().withColumns(
        {"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asks": F.lit(True)})
    met = (offered.unionByName(asked).repartitionById(blocks, "block")
           .sortWithinPartitions("size", "block", "asks"))
    found = met.mapInArrow(lambda rows: best_in_blocks(rows, k), "query_id bigint, key bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("key").alias(key), "score"))
