"""Corpus queries over a folder of landed tables.

Each function takes a session and the folder with ``documents``, ``labels`` or
``embeddings``, runs one operator over the whole table and returns its result.
Where an operator returns texts, ids or spans, the query returns digests, so
that results of different runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import (
    byte_pairs,
    copies,
    lines,
    mixing,
    neighbours,
    private_data,
    quality,
    repeats,
    shards,
    simhash,
    toxicity,
)
from railpulse.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in a tokenizer folder, ``TOKENIZER_DIR`` by default."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ids = F.array_join("ids", ",")
    return byte_pairs.encode_documents(_documents(spark, root), rank_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's figures and whether the quality rules keep it."""
    return quality.assess(_documents(spark, root))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(_documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of earlier documents."""
    return repeats.remove_repeats(_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _held_out(doc_id: Column) -> Column:
    """A third of all documents, by checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out labels."""
    documents = _documents(spark, root)
    model = toxicity.fit(documents, read_table(spark, root, "labels"), ~_held_out(F.col("doc_id")))
    return toxicity.score_documents(documents, model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources at fixed weights takes from every document."""
    return mixing.mix(_documents(spark, root))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    return shards.shard_documents(_documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document that repeat earlier lines, exactly or nearly."""
    return lines.repeated_lines(_documents(spark, root))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with counts by kind."""
    text = lambda c: F.array_join(F.transform(c, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("ruled", lambda x: x["kind"] == k)).cast("long").alias(f"n_{k}")
    return private_data.find_private_data(_documents(spark, root)).select(
        "doc_id", *map(count, private_data.KINDS), F.sha2(text("ruled"), 256).alias("base_sha256"),
        text("spans").alias("spans"))


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return copies.find_copies(_documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
