"""The text operators applied to whole tables, with their production settings.

Every job is a function of (spark, data_dir), where ``data_dir`` holds one
``<table>.parquet`` file or folder per input table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import (class_model, exact_copies, mixing, near_copies, packing, phrases, private_data,
                           repeated_passages, similar_texts, spot_signatures, toxicity, whitening)

# Texts with at least this score count as toxic.
TOXIC_SCORE = 0.3


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file() -> str:
    """The ranks of the byte-level BPE that documents are packed with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at target weights takes."""
    return mixing.taken_words(_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents, with each document's number of links."""
    return similar_texts.similar_texts(_documents(spark, data_dir))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each group stays."""
    return exact_copies.mark_copies(_documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after passages that occurred earlier are removed."""
    kept = repeated_passages.strip_repeats(_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the training sequences."""
    return packing.pack_documents(_documents(spark, data_dir), tokenizer_file())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    found = spot_signatures.fingerprint_with_edits(_documents(spark, data_dir))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        F.array_join(F.col("fingerprint").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited_fingerprint").cast("array<string>"), " ").alias("edited_fingerprint"),
        "near_edited", "near_next")


def _fold(folds: int) -> Column:
    """A fixed split of documents by their doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based language model of nine tenths of them."""
    held_out = _fold(10) == 0
    return (class_model.score_texts(_documents(spark, data_dir), held_out)
            .withColumn("held_out", held_out))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labelled ones."""
    held_out = _fold(4) == 2
    return (score_toxicity(spark, _documents(spark, data_dir), data_dir)
            .withColumn("held_out", held_out)
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def score_toxicity(spark: SparkSession, documents: DataFrame, data_dir: str,
                   keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.score_toxicity(documents, labels, _fold(4) != 2, keep=keep)


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digest of the pattern spans of every document, and all its spans."""
    found = private_data.find_private_data(_documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s.startswith(kind + ":"))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in private_data.KINDS],
                        F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85% of their shingles, and which of each stays."""
    return near_copies.mark_near_copies(_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_documents(spark, data_dir))
