"""The corpus operators applied to whole landed tables, each with its production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmood.llm import (contamination, language, lines, mixing, passages, phrases, quality, simhash, tokens, topk,
                            vectors, words)
from marketmood.session import checkpoint_dir

WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Phrases reported per language.
TOP_PHRASES = 2000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that a mix of sources weighted 1, 2, 3 takes."""
    mixed = mixing.copies_in_mix(documents(spark, tables_dir), carry=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without line runs that stood earlier in the corpus."""
    cleaned = lines.remove_repeated_lines(documents(spark, tables_dir))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    grouped = simhash.near_duplicates(documents(spark, tables_dir), carry=["doc_id"])
    return grouped.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          F.col("component").alias("component_id"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is divisible by 50."""
    candidates = embeddings(spark, tables_dir)
    return topk.top_k(candidates.where("vec_id % 50 = 0"), candidates)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's links at cosine 0.9 or more, its group, and whether it stands for the group."""
    linked = vectors.near_vectors(embeddings(spark, tables_dir))
    return linked.select("vec_id", "n_links", F.col("component").alias("component_id"),
                         F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def document_fold(folds: int) -> Column:
    """The fold of a document: its id, as text, hashed."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score; a third of the labels is held out of the training."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = quality.score_quality(docs, labels.where(document_fold(3) != 1), carry=["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", F.coalesce(document_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out of the training."""
    docs = documents(spark, tables_dir)
    labelled = docs.where((document_fold(4) != 2) & F.col("lang").isNotNull())
    named = language.identify(docs, labelled, carry=["doc_id"]).select("row.doc_id", "language", "score")
    return named.select("doc_id", F.coalesce(document_fold(4) == 2, F.lit(False)).alias("held_out"),
                        F.col("language").alias("lang_pred"), "score")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it exceeds a training context.

    Every folder of tables has a cache of its own, to be dropped with it.
    """
    folder = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    counted = tokens.count_tokens(
        documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER), f"{checkpoint_dir(spark)}/token-counts/{folder}",
        normalise=tokens.spaces_do_not_count, carry=["doc_id"])
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = words.encode(documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER), carry=["doc_id"], decoded=True)
    return encoded.select("row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def dedup_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, and a digest of those outside passages that repeat."""
    cleaned = passages.remove_passages(documents(spark, tables_dir), carry=["doc_id"])
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words inside passages of benchmark items, and a digest of the items found."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = contamination.find_items(documents(spark, tables_dir), items, carry=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def top_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of each language that hold together best."""
    found = phrases.collocations(documents(spark, tables_dir))
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_PHRASES)
            .select(F.col("language").alias("lang"), F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"))
