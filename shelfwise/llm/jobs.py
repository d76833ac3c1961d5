"""The corpus operators applied to a folder of source tables.

Each function takes a Spark session and the folder holding the tables as
``<name>.parquet`` and returns one row per document (or query vector).  Texts
and spans that would be bulky to compare are reduced to SHA-256 digests.
Tokenizer files are read from the folder in ``TOKENIZER_DIR``, which every
executor must see under the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    language_id,
    mixing,
    nearest,
    packing,
    pieces,
    quality,
    secret_scan,
    simhash,
    suffix_dedup,
    whitening,
    window_dedup,
)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    return simhash.simhash_groups(documents(spark, base_dir))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts of each known format, and all spans as kind:start:end."""
    found = secret_scan.scan_documents(documents(spark, base_dir), token_ranks())
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.PATTERN_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(_of_kinds(*secret_scan.PATTERN_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per document, with digests of its ids and of the text decoded from them."""
    encoded = pieces.encode_documents(documents(spark, base_dir), piece_model())
    decoded = pieces.decode_documents(encoded, piece_model())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length, repetition and divergence measures per document, and whether it is kept."""
    return quality.judge_documents(documents(spark, base_dir)).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        *[f"quality.{c}" for c in ("base_failed", "kept", "class_distance", "word_distance")],
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that the balanced mix takes, with its source's size and target."""
    mixed = mixing.mix_copies(documents(spark, base_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, predicted from its text by a model trained on the other folds."""
    docs = documents(spark, base_dir)
    model = language_id.train_on(docs.where(~language_id.in_fold("doc_id")))
    return language_id.identify(docs, model).select(
        "doc_id", language_id.in_fold("doc_id").alias("held_out"), "lang_pred", "score", "accepted"
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the passage, and a digest of the rest."""
    kept = window_dedup.drop_repeated_passages(documents(spark, base_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return nearest.top_products(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes removed from each document because the corpus has them twice, and a digest of the rest."""
    kept = suffix_dedup.drop_repeated_strings(documents(spark, base_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.encode_pieces(documents(spark, base_dir), token_ranks())
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first eight whitened components of every vector, and how well the whitening fits."""
    found = whitening.whitened_components(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
