"""From raw documents to packed training sequences, in stages.

``STAGES`` lists (name, function). Each function takes (spark, docs, data_dir),
where docs has the columns of ``documents``, and works on everything that the
stage before it kept. ``run`` writes each result as Parquet under the session's
``spark.checkpoint.dir`` and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import exact_copies, jobs, mixing, packing, similar_texts
from gridtally.session import new_run_dir


def _one_row_each(docs: DataFrame, chosen: DataFrame, text_hash: Column) -> DataFrame:
    """One row of ``docs`` for each doc_id and text_hash in ``chosen``.

    A doc_id may be missing or repeated, so it doesn't name a row by itself. Rows that
    agree in both are reduced to one before they are moved.
    """
    key = F.concat_ws("-", "text_hash", "doc_id").alias("row_key")
    keyed = docs.withColumn("text_hash", text_hash).select(*docs.columns, key).dropDuplicates(["row_key"])
    return keyed.join(chosen.select(key), "row_key", "left_semi").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    scored = jobs.score_toxicity(spark, docs, data_dir, keep=docs.columns)
    return scored.where(F.col("score") < jobs.TOXIC_SCORE).drop("score")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    kept = exact_copies.mark_copies(docs).where("kept").select("doc_id", F.col("text_sha256").alias("text_hash"))
    return _one_row_each(docs, kept, F.sha2(F.coalesce("text", F.lit("")), 256))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of similar texts; those without a doc_id come last."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.lower(F.hex("text_key")).alias("text_hash"))
    kept = similar_texts.text_classes(docs).groupBy("component").agg(F.min(order).alias("first"))
    return _one_row_each(docs, kept.select("first.doc_id", "first.text_hash"), F.md5(F.coalesce("text", F.lit(""))))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or shorten documents so that every source has its share of words.

    A document that the mix passes through more than once comes out as often. Where
    a source's share ends inside a document, the text is cut after that word.
    """
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every token of the mix in a training sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
