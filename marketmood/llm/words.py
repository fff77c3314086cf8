"""Encode and decode texts by way of a table of distinct words.

For tokenizers that drop white space, a text's ids are the ids of its words,
one after the other. Documents are held in blocks. Each block lists its
distinct words; the lists of all blocks are brought together by word, every
distinct word is encoded once, and its ids go back to each block by the word's
position in the list. Texts themselves are shuffled once. Decoding joins ids
to the tokenizer's pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm.common import carried, in_blocks, nullable, unpack

# Bytes of text per list of distinct words.
LIST_BYTES = 8 << 20
# Words encoded and documents decoded at once.
ENCODED, DECODED = 4096, 64


def load(file: bytes):
    """The tokenizer in ``file``, encoding whole texts as they are, on one core as a task has no more."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(file.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def by_word(tokenizer) -> bool:
    """Whether a text's ids are those of its words, white space having none."""
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in (" a  b\n", "a", "b")]
    return ids[0] == ids[1] + ids[2]


def word_lists(texts: pa.ChunkedArray, lists: int) -> list[list[bytes]]:
    """The distinct words of ``texts`` in ``lists`` sorted lists; a word's list depends on the word alone."""
    found = set()
    for text in texts:
        found.update(text.as_py().encode().split())
    split = [[] for _ in range(lists)]
    for word in sorted(found):
        split[zlib.crc32(word) % lists].append(word)
    return split


def squeezed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), codec="zstd", asbytes=True)


def unsqueezed(data: bytes, kind: type, count: int) -> np.ndarray:
    size = int(count) * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True), kind)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text",
           carry: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """``row`` (struct of the carried columns) and ``ids`` (``array<int>``) per document.

    With ``decoded``, a column of that name has the text that the ids decode to.

    The ids are those of the whole text without added special tokens; special
    strings inside a text count as the tokenizer's defaults have it. Null,
    empty and blank texts have no ids. Repeated rows keep one result each.
    """
    file = Path(tokenizer_file).read_bytes()
    probe = load(file)
    if not by_word(probe):
        raise ValueError(f"{tokenizer_file} does not encode texts word by word")

    rows = docs.select(carried(docs, carry).alias("row"), F.coalesce(docs[text], F.lit("")).alias("text"))
    lists = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // LIST_BYTES))
    blocked = in_blocks(rows, "text")

    def distinct_words(group: pa.Table) -> pa.Table:
        split = word_lists(unpack(group["packed"])["text"], lists)
        full = [i for i, words in enumerate(split) if words]
        return pa.table({"block": pa.array([group["block"][0].as_py()] * len(full), pa.int64()),
                         "list": pa.array(full, pa.int32()),
                         "words": pa.array([b" ".join(split[i]).decode() for i in full], pa.string())})

    pieces = piece_table(probe) if decoded else None
    kind = np.min_scalar_type(probe.get_vocab_size(with_added_tokens=True))
    loaded = []  # filled once in each task

    def encode_words(group: pa.Table) -> pa.Table:
        if not loaded:
            loaded.append(load(file))
        tokenizer, ids = loaded[0], {}
        words = sorted(set().union(*(one.as_py().split(" ") for one in group["words"])))
        for lo in range(0, len(words), ENCODED):
            part = words[lo:lo + ENCODED]
            ids.update(zip(part, (np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        sizes, joined = [], []
        for one in group["words"]:
            found = [ids[word] for word in one.as_py().split(" ")]
            sizes.append(squeezed(np.array([len(i) for i in found], np.int32)))
            joined.append(squeezed(np.concatenate(found).astype(kind)))
        return pa.table({"block": group["block"], "list": group["list"], "sizes": pa.array(sizes, pa.binary()),
                         "ids": pa.array(joined, pa.binary())})

    def join_by_position(group: pa.Table, encoded: pa.Table) -> pa.Table:
        group, encoded = unpack(group["packed"]), encoded.sort_by("list")
        split = word_lists(group["text"], lists)
        place, sizes, ids = {}, [np.empty(0, np.int32)], [np.empty(0, np.int32)]
        for i, size, part in zip(*(encoded[c].to_pylist() for c in ("list", "sizes", "ids"))):
            place.update(zip(split[i], range(len(place), len(place) + len(split[i]))))
            sizes.append(unsqueezed(size, np.int32, len(split[i])))
            ids.append(unsqueezed(part, kind, sizes[-1].sum()).astype(np.int32))
        sizes, ids = np.concatenate(sizes), np.concatenate(ids)
        starts = np.cumsum(sizes) - sizes
        found = []
        for text in group["text"]:
            at = np.fromiter(map(place.__getitem__, text.as_py().encode().split()), np.int64)
            size = sizes[at]
            ends = np.cumsum(size)
            found.append(ids[np.repeat(starts[at] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)])
        out = {"row": nullable(group["row"]), "ids": pa.array(found, pa.list_(pa.int32()))}
        return pa.table(out if pieces is None else out | {"decoded": pa.concat_arrays(decoded_texts(out["ids"], pieces))})

    encoded = (blocked.groupBy("block").applyInArrow(distinct_words, "block bigint, list int, words string")
               .groupBy("list").applyInArrow(encode_words, "block bigint, list int, sizes binary, ids binary"))
    row = rows.schema["row"].dataType.simpleString()
    return (blocked.groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(join_by_position, f"row {row}, ids array<int>" + ", decoded string" * decoded))


def piece_table(tokenizer) -> pa.Array:
    """The piece of every id. It has one row per id of the tokenizer, so every task holds it whole."""
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer has a decoder of its own; only pieces joined by blanks are supported")
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))], pa.string())


def decoded_texts(ids: pa.Array, pieces: pa.Array) -> Iterator[pa.Array]:
    """The texts of lists of ids, joined to their pieces a few lists at a time."""
    for lo in range(0, len(ids), DECODED):
        part = ids.slice(lo, DECODED)
        ends = np.cumsum(pc.fill_null(part.value_lengths(), 0))
        joined = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pieces.take(part.flatten()))
        yield pc.if_else(part.is_valid(), pc.binary_join(joined, " "), None)


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids, special tokens included, in column ``decoded``; null for null ids."""
    pieces = piece_table(load(Path(tokenizer_file).read_bytes()))

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from decoded_texts(batch, pieces)

    return encoded.withColumn(decoded, text(F.col(ids)))
