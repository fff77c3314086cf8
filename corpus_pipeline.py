"""From landed documents to a mixed, encoded training corpus.

Five stages run one after the other: documents of unknown language go, lines
seen before go, one document of each group of near duplicates stays, sources
are mixed to target weights, and the texts are encoded. Each stage's result is
written as Parquet and read by the next, so a restart or a lost executor never
repeats a finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketmood.llm import language, lines, mixing, queries, simhash, words
from marketmood.session import checkpoint_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language.in_known_languages(docs)


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return lines.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.first_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def encoded_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, token ``ids`` and the text they decode to."""
    encoded = words.encode(docs, queries.tokenizer_file(queries.WORD_TOKENIZER), carry=["doc_id", "lang", "source"],
                           decoded=True)
    return encoded.select("row.*", "ids", "decoded")


STAGES = [
    ("language", known_languages),
    ("lines", new_lines),
    ("near_duplicates", distinct_documents),
    ("mix", mixed_sources),
    ("encode", encoded_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus made from ``<tables_dir>/documents.parquet``."""
    work = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
