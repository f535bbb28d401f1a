"""Run one operator on a folder of tables.

Each function takes ``(spark, data_dir)`` and works on whole tables of ``data_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    byte_pairs, licenses, mixing, near_duplicates, packing, quality, ranked_search, similar_vectors, tokens, toxicity,
)

#: The mixture that training wants: mostly prose, and half of it English.
WEIGHTS = {"domain": {"prose": 9, "table": 1}, "lang": {"en": 3, "de": 1, "fr": 1, "es": 1}}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_documents(docs: DataFrame, epochs: int) -> DataFrame:
    """Mix documents by kind of text, language and source."""
    levels = {"domain": F.when(F.instr("text", " | ") > 0, "table").otherwise("prose"),
              "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, WEIGHTS, fraction=0.8, epochs=epochs)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mixture with target weights."""
    return mix_documents(_table(spark, data_dir, "documents"), epochs=4) \
        .select("doc_id", "lang", "source", "mix_tokens", "mix_copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar embeddings that each vector belongs to."""
    return similar_vectors.similar_vectors(_table(spark, data_dir, "embeddings"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents and pack them into training sequences.

    Each row is a piece of a document with its token ``ids`` and its place in a sequence.
    The vocabulary's folder defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(tokens.token_pieces(docs, path), ["doc_id", "start", F.crc32("ids")])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and quality verdict of each document."""
    return quality.quality_verdicts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fixed quarter of the labels is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = toxicity.fit(docs, labels, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(network, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document and decode it again: number and digest of its token ids, and
    digest of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    digests = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return byte_pairs.decode_ids(digests, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
