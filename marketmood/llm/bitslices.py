"""Find words one edit apart with a bit-sliced position index.

The index has one bitset over the words for every position and letter. A query
reads its own letters from left to right and keeps four sets at once: words that
agree so far, and words that agree but for one letter replaced, missing or
added, whose positions are then shifted by one. Each step handles 64 words by a
few operations on one machine word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from marketmood.llm.passages import ranges

LANE = 64
# Queries against lanes, and bytes of index, held at once.
PAIRS, INDEX_BYTES = 1 << 18, 64 << 20


def one_edit_apart(letters: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of words of the same group that differ by exactly one edit, in both directions.

    ``letters`` has the letters of all words, ``sizes`` their numbers per word;
    words of a group stand together.
    """
    n = len(sizes)
    first = np.cumsum(sizes) - sizes
    letters = np.unique(letters, return_inverse=True)[1]
    alphabet, depth = int(letters.max(initial=0)) + 1, int(sizes.max(initial=0)) + 2
    lo, hi = np.searchsorted(group, group), np.searchsorted(group, group, "right")
    lanes = -(-n // LANE)
    # The words that share a group with some word of a lane are neighbours.
    begin = lo[::LANE]
    queries = hi[np.minimum(np.arange(1, lanes + 1) * LANE, n) - 1] - begin
    total = np.cumsum(queries)
    at = 0
    while at < lanes:
        end = int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, "right"))
        end = max(at + 1, min(end, at + INDEX_BYTES // (8 * alphabet * depth)))
        words = np.arange(at * LANE, min(end * LANE, n))
        position = ranges(np.zeros(len(words), np.int64), sizes[words])
        word = np.repeat(words, sizes[words])
        bit = np.uint64(1) << (words % LANE).astype(np.uint64)
        index = np.zeros((depth, alphabet, end - at), np.uint64)
        np.bitwise_or.at(index, (position, letters[first[word] + position], word // LANE - at), np.repeat(bit, sizes[words]))
        of_size = np.zeros((depth + 1, end - at), np.uint64)
        np.bitwise_or.at(of_size, (sizes[words], words // LANE - at), bit)
        query = ranges(begin[at:end], queries[at:end])
        lane = np.repeat(np.arange(end - at), queries[at:end])
        longest = np.argsort(-sizes[query], kind="stable")
        query, lane = query[longest], lane[longest]
        found = _within_one(index, of_size, letters, first[query], sizes[query], lane,
                            _group_bits(lo[query], hi[query], (lane + at) * LANE))
        some = np.flatnonzero(found)
        pair, place = np.nonzero(np.unpackbits(found[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield query[some[pair]], (lane[some[pair]] + at) * LANE + place
        at = end


def _group_bits(lo: np.ndarray, hi: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The bits of words ``lo`` to ``hi`` in the lane that begins at word ``start``."""
    low = np.clip(lo - start, 0, LANE - 1).astype(np.uint64)
    unused = np.clip(start + LANE - hi, 0, LANE - 1).astype(np.uint64)
    every = np.uint64(2 ** 64 - 1)
    return np.where((hi > start) & (lo < start + LANE), every << low & every >> unused, np.uint64(0))


def _within_one(index, of_size, letters, first, sizes, lane, group) -> np.ndarray:
    """For each query, longest first, the words of its lane at exactly one edit."""
    same = group.copy()
    replaced, missing, added = (np.zeros(len(first), np.uint64) for _ in range(3))
    for i in range(int(sizes.max(initial=0))):
        live = slice(0, int(np.searchsorted(-sizes, -i)))  # queries with a letter here
        letter, at = letters[first[live] + i], lane[live]
        here, later = index[i, letter, at], index[i + 1, letter, at]
        earlier = index[i - 1, letter, at] if i else np.uint64(0)
        added[live] = (added[live] | same[live]) & later
        missing[live] = missing[live] & earlier | same[live]
        replaced[live] = replaced[live] & here | same[live] & ~here
        same[live] &= here
    return replaced & of_size[sizes, lane] | missing & of_size[sizes - 1, lane] | (added | same) & of_size[sizes + 1, lane]
