"""A hierarchical index over 64-bit fingerprints for search within a few bits.

Fingerprints sorted by Gray rank have neighbours that differ in few bits.
Consecutive ones form a node that stores only the bits all of them share;
nodes are grouped the same way, and a shared bit is kept in the highest node
that has it. A search adds up differing bits on the way down and leaves a
whole group as soon as the sum exceeds the limit.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
# (query, node) pairs held at once.
FRONTIER = 1 << 18


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each value in the binary-reflected Gray sequence."""
    x = x.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """Index of uint64 fingerprints; ``values`` holds them by ``top`` node, if given, and Gray rank."""

    def __init__(self, values: np.ndarray, top: np.ndarray | None = None):
        rank = gray_rank(values)
        self.values = values[np.argsort(rank) if top is None else np.lexsort((rank, top))]
        shared = [(self.values, np.full(len(values), ~np.uint64(0)))]
        while len(shared[-1][0]) > 1:
            bits, mask = shared[-1]
            starts = np.arange(0, len(bits), FANOUT)
            ones = np.bitwise_and.reduceat(bits & mask, starts)
            zeros = np.bitwise_and.reduceat(~bits & mask, starts)
            shared.append((ones, ones | zeros))
        # Below the top, a node keeps only the bits its parent does not hold.
        self.levels = [shared[-1]]
        for (bits, mask), (_, above) in zip(shared[-2::-1], shared[:0:-1]):
            self.levels.append((bits, mask & ~np.repeat(above, FANOUT)[:len(mask)]))

    def pairs_within(self, limit: int):
        """Yield arrays (i, j), i < j, of positions in ``values`` that differ in at most ``limit`` bits."""
        n = len(self.values)
        todo = [(0, np.arange(lo, min(n, lo + FRONTIER // 64)), None, None) for lo in range(0, n, FRONTIER // 64)]
        while todo:
            level, query, node, spent = todo.pop()
            if node is None:
                node, spent = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint8)
            bits, mask = self.levels[level]
            spent = spent + np.bitwise_count((self.values[query] ^ bits[node]) & mask[node])
            # The last fingerprint below a node must stand behind the query's own.
            behind = (node + 1) * FANOUT ** (len(self.levels) - 1 - level) - 1 > query
            keep = (spent <= limit) & behind
            query, node, spent = query[keep], node[keep], spent[keep]
            if level == len(self.levels) - 1:
                if len(query):
                    yield query, node
                continue
            width = len(self.levels[level + 1][0])
            for lo in range(0, len(query), FRONTIER // FANOUT):
                part = slice(lo, lo + FRONTIER // FANOUT)
                child = (node[part, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = child < width
                todo.append((level + 1, np.repeat(query[part], FANOUT)[real], child[real], np.repeat(spent[part], FANOUT)[real]))
