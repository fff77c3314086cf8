"""An FM-index over the word ids of one shard, to count phrases of a few words.

Suffixes are sorted by their first ``depth`` words. A phrase stands for an
interval of that order, and its size is the phrase's count. An interval is
extended to the left by the words before its suffixes (the Burrows-Wheeler
transform) and to the right by the next words, which stand in the order itself
and so need no second transform.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from marketmood.llm.passages import ranges

HALF = 32


class WordIndex:
    """``ids``: positive word ids, with 0 between pieces and at the end. Phrases have up to ``depth`` words."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.size = len(ids)
        self.ids = np.concatenate([ids, np.zeros(depth, ids.dtype)])
        rank, sorted_by = ids.astype(np.int64), 1
        while True:
            step = min(sorted_by, depth - sorted_by)
            pair = rank << HALF | np.concatenate([rank[step:], np.zeros(step, np.int64)])
            sorted_by += step
            if sorted_by == depth:
                break
            rank = np.unique(pair, return_inverse=True)[1] + 1
        self.order = np.argsort(pair, kind="stable")

    @cached_property
    def before(self) -> np.ndarray:
        """The word before each suffix, in suffix order."""
        return self.ids[self.order - 1 + self.size * (self.order == 0)]

    @cached_property
    def places(self) -> np.ndarray:
        """Word and suffix of ``before``, sorted: searching it maps an interval to the one with a word put in front."""
        by_word = np.argsort(self.before, kind="stable")
        return self.before[by_word].astype(np.int64) << HALF | by_word

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of all words, by id."""
        ends = np.cumsum(np.bincount(self.ids[:self.size]))
        return ends[:-1], ends[1:]

    def at(self, lo: np.ndarray) -> np.ndarray:
        """Where in the text one occurrence of each interval's phrase begins."""
        return self.order[lo]

    def right(self, lo: np.ndarray, hi: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of all phrases that are one of the given, ``length`` words long, and one more word."""
        suffix = ranges(lo, hi - lo)
        phrase = np.repeat(np.arange(len(lo)), hi - lo)
        word = self.ids[self.order[suffix] + length]
        new = np.flatnonzero((np.diff(phrase, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
        start, count = suffix[new], np.diff(np.append(new, len(suffix)))
        inside = word[new] != 0
        return start[inside], (start + count)[inside]

    def left(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of all phrases that are a word and one of the given."""
        word = self.before[ranges(lo, hi - lo)].astype(np.int64)
        pair = np.repeat(np.arange(len(lo)), hi - lo) << HALF | word
        pair, count = np.unique(pair[word != 0], return_counts=True)
        phrase, word = pair >> HALF, pair & ((1 << HALF) - 1)
        start = np.searchsorted(self.places, word << HALF | lo[phrase])
        return start, start + count
