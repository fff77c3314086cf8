"""Count the tokens of texts, encoding no text twice.

A cache table keeps one count per digest of a normalised text and tokenizer
version. Texts are joined to it by digest; only distinct texts it lacks are
encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.llm.common import carried
from marketmood.llm.words import by_word, load

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
# Characters encoded at once.
PORTION = 1 << 20
# Words whose counts a task remembers, and words encoded at once.
KNOWN_WORDS, ENCODED = 1 << 19, 4096


class WordCounter:
    """Token counts of texts as sums over their words, for tokenizers that encode word by word."""

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {}

    def __call__(self, texts: list[str]) -> list[int]:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        split = [text.encode().split() for text in texts]
        new = sorted(set().union(*split) - self.known.keys())
        for lo in range(0, len(new), ENCODED):
            part = new[lo:lo + ENCODED]
            encoded = self.tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
            self.known.update(zip(part, (len(e.ids) for e in encoded)))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def load_counter(file: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """A function giving token counts by the library for this ``kind`` of file (``.json`` or ``.model``)."""
    if kind == ".json":
        tokenizer = load(file)
        if by_word(tokenizer):
            return WordCounter(tokenizer)
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=file)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    raise ValueError(f"no library reads tokenizer files of kind {kind!r}")


def spaces_do_not_count(text: Column) -> Column:
    """Runs of ASCII white space as one blank, none at the ends: for tokenizers that drop white space."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, text: str = "text",
                 normalise: Callable[[Column], Column] = lambda text: text, carry: list[str] | None = None) -> DataFrame:
    """``row`` (struct of the carried columns), ``n_bytes`` (UTF-8) and ``n_tokens`` per document.

    ``cache_dir`` names the cache table; it is made when missing and only ever
    appended to, so runs can share it. ``normalise`` must not change a text's
    count. A null text counts as an empty one. Repeated rows keep one result each.
    """
    spark = docs.sparkSession
    file, kind = Path(tokenizer_file).read_bytes(), Path(tokenizer_file).suffix
    version = hashlib.sha256(file).hexdigest()
    texts = F.coalesce(docs[text], F.lit(""))
    digested = docs.select(carried(docs, carry).alias("row"), texts.alias("text"),
                           F.unhex(F.sha2(normalise(texts), 256)).alias("digest"))

    # An empty append makes the table if there is none.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    def cached() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(file, kind)
        for batch in batches:
            counts, held, size = [], [], 0
            for value in batch.column("text"):
                held.append(value.as_py())
                size += len(held[-1])
                if size >= PORTION:
                    counts += counter(held)
                    held, size = [], 0
            counts += counter(held) if held else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts)), batch.column("digest"), pa.array(counts, pa.int64())],
                ["tokenizer", "digest", "n_tokens"])

    missing = (digested.select("digest", "text").join(cached(), "digest", "left_anti")
               .groupBy("digest").agg(F.first("text").alias("text")))
    missing.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    return (digested.select("row", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
            .join(cached(), "digest").select("row", "n_bytes", "n_tokens"))
