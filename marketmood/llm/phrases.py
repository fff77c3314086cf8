"""Collocations: phrases whose words stand together more often than chance.

Each task indexes its documents in shards (``fm_index``) and reads phrase
counts from the index; counts are summed across shards. A phrase can only be
frequent if every two neighbouring words in it are. So one pass finds the
frequent words and pairs, and a second one counts, by their exact words, just
the phrases made of such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm.common import materialise
from marketmood.llm.fm_index import WordIndex
from marketmood.llm.passages import BASE, scramble
from marketmood.llm.wordbytes import Words, in_chunks, name_filter, string_names

LONGEST, LEAST = 4, 30
# A phrase goes when a longer one around it has at least so many percent of its count.
ABSORBED = 80
SHARD_BYTES = 12 << 20

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
INSIDE = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))


class Shard:
    """The indexed words of some texts in one language."""

    def __init__(self, texts: pa.ChunkedArray, language: str, depth: int):
        words = Words(texts, INSIDE)
        piece = np.searchsorted(np.flatnonzero(BREAKS[words.bytes]), words.starts)
        encoded = words.strings.dictionary_encode()
        self.vocabulary, self.n_words = encoded.dictionary, len(words)
        new = np.diff(piece, prepend=piece[:1]) != 0
        ids = np.zeros(len(words) + np.count_nonzero(new) + 1, np.int32)
        ids[np.arange(len(words)) + np.cumsum(new)] = encoded.indices.to_numpy() + 1
        self.index = WordIndex(ids, depth)
        # Equal words have different names in different languages.
        self.names = np.concatenate([[np.uint64(0)], string_names(self.vocabulary) ^ string_names(pa.array([language]))])

    def pairs(self, at: np.ndarray) -> np.ndarray:
        """The name of the two words from each place on."""
        return scramble(self.names[self.index.ids[at]] * BASE + self.names[self.index.ids[at + 1]])

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        """The words from each place on, joined by one blank."""
        ids = self.index.ids[at[:, None] + np.arange(length)].reshape(-1) - 1
        ends = pa.array(np.arange(len(at) + 1) * length, pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.vocabulary.take(pa.array(ids))), " ")


def shards(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[str, Shard]]:
    for table in in_chunks(batches, "text", SHARD_BYTES):
        for language in pc.unique(table["language"]).to_pylist():
            shard = Shard(table.filter(pc.equal(table["language"], language))["text"], language, depth)
            if shard.n_words:
                yield language, shard


def phrase_counts(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = LONGEST,
                  least: int = LEAST) -> DataFrame:
    """``language``, ``phrase`` and ``n`` of every phrase of 2 to ``longest`` words that occurs ``least`` times, and of their words.

    The row with a null phrase has the number of all words of the language.
    Counts are exact; occurrences may overlap.
    """
    rows = docs.select(F.coalesce(docs[language], F.lit("und")).alias("language"), docs[text].alias("text"))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in shards(batches, 2):
            one_lo, one_hi = shard.index.words()
            lo, hi = shard.index.right(one_lo, one_hi, 1)
            for name, n in ((shard.names[1:], one_hi - one_lo), (shard.pairs(shard.index.at(lo)), hi - lo)):
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(n)], ["name", "n"])

    names = rows.mapInArrow(count_pairs, "name bigint, n bigint").groupBy("name").agg(F.sum("n").alias("n"))
    frequent = name_filter(materialise(names.where(F.col("n") >= least)), "name")

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard in shards(batches, longest):
            index = shard.index
            one_lo, one_hi = index.words()
            known = frequent.may_hold(shard.names[1:])
            found = [(shard.vocabulary.filter(pa.array(known)), (one_hi - one_lo)[known])]
            lo, hi = index.right(one_lo, one_hi, 1)
            known = frequent.may_hold(shard.pairs(index.at(lo)))
            lo, hi = lo[known], hi[known]
            length = 2
            while len(lo):
                found.append((shard.phrases(index.at(lo), length), hi - lo))
                if length == longest:
                    break
                # Phrases grow to the left and to the right in turn; the new pair must be frequent.
                left = length % 2 == 0
                lo, hi = index.left(lo, hi) if left else index.right(lo, hi, length)
                known = frequent.may_hold(shard.pairs(index.at(lo) + (0 if left else length - 1)))
                lo, hi, length = lo[known], hi[known], length + 1
            found.append((pa.nulls(1, pa.string()), np.array([shard.n_words])))
            for phrase, n in found:
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(n)), phrase,
                                                  pa.array(n.astype(np.int64))], ["language", "phrase", "n"])

    return (rows.mapInArrow(count_phrases, "language string, phrase string, n bigint")
            .groupBy("language", "phrase").agg(F.sum("n").alias("n"))
            .where(F.col("phrase").isNull() | (F.col("n") >= least)))



def collocations(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = LONGEST,
                 least: int = LEAST, absorbed: int = ABSORBED) -> DataFrame:
    """Every phrase of 2 to ``longest`` words that occurs ``least`` times, with its association score.

    Returns ``language``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those
    of the two parts of the cut that holds worst, the earliest among equals),
    ``n`` (words of the language) and ``score`` (a against the mean of l and r,
    in millionths). Phrases that mostly occur inside one longer phrase are left
    out. A null language counts as ``und``, a null text as empty; repeated rows
    count each time. Words are runs without blanks and punctuation, A-Z
    lower-cased; no phrase spans punctuation or a line's end.
    """
    counts = materialise(phrase_counts(docs, text, language, longest, least))
    known = counts.where("phrase IS NOT NULL")
    candidates = known.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cuts = candidates.select("language", "phrase", F.col("n").alias("a"), "words",
                             F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    # Sums and products are decimals: a product of counts may pass 64 bits.
    scored = (cuts.select("language", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                          F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
              .join(known.select("language", F.col("phrase").alias("first"), F.col("n").alias("l")), ["language", "first"])
              .join(known.select("language", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["language", "rest"])
              .withColumn("score", F.expr("CAST(a AS DECIMAL(19,0)) * 2000000 div (CAST(l AS DECIMAL(19,0)) + r)"))
              .groupBy("language", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))))
    around = (candidates.where(F.size("words") > 2).select("language", "n", F.explode(inner).alias("phrase"))
              .groupBy("language", "phrase").agg(F.max("n").alias("longer")))
    total = counts.where("phrase IS NULL").select("language", "n")
    share = F.expr(f"CAST(longer AS DECIMAL(19,0)) * 100 >= CAST(a AS DECIMAL(19,0)) * {int(absorbed)}")
    return (scored.join(around, ["language", "phrase"], "left").where(~F.coalesce(share, F.lit(False)))
            .join(total, "language")
            .select("language", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
