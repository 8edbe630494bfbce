"""Whitened embeddings: uncorrelated components of equal variance.

Vectors are coded as integers, and equal ones are counted. Mean and covariance
are then taken over distinct vectors, weighted by their counts, with one matrix
product per batch. Each distinct vector is whitened once, and the rows get their
result by a join. Only sums whose size is set by the vectors' length reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.hot_keys import join_spread
from gridtally.session import new_run_dir

STEPS = 1024
OFFSET = 100_000
# Entries beyond this can't be coded and summed exactly.
LARGEST_ENTRY = 2.0 ** 40
MERGE_TASKS = 8
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def coded(vector: Column) -> Column:
    """Integer code of each entry: ``floor(1024 * entry) + 100000``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)


def _array(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, terms: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum ``terms`` of all batches: within tasks, then within a few more tasks, then here."""

    def within(batches, of):
        total = None
        for batch in batches:
            for part in of(batch):
                total = part.copy() if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])],
                                             ["total", "type"])

    def stored(batch):
        return (np.frombuffer(t.as_py(), k.as_py()) for t, k in zip(batch.column(0), batch.column(1)))

    schema = "total binary, type string"
    parts = (rows.mapInArrow(lambda batches: within(batches, lambda b: [terms(b)] if len(b) else []), schema)
             .repartition(MERGE_TASKS).mapInArrow(lambda batches: within(batches, stored), schema))
    return sum(np.frombuffer(r["total"], r["type"]).astype(object if r["type"].endswith("i8") else float)
               for r in parts.collect())


def whiten(rows: DataFrame, components: int = 8, count_copies: bool = True) -> DataFrame:
    """Whiten the column ``embedding``; one row per input row and component.

    Returns vec_id, component (from 1, by falling variance), n (vectors that mean and
    covariance are taken over), deviation (sum of the squares of n * x - S over the
    entries x of the coded vector, where S is their sum over the n vectors), whitened,
    explained (the component's share of the variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity).

    With ``count_copies``, equal vectors weigh as many as they are, otherwise as one.

    Left out are rows without a vector, with an entry that is null, not finite or at
    least 2 ** 40, and rows whose vector isn't as long as most are. Repeated rows and rows
    without a vec_id count like others; other columns are ignored. ``whitened`` is null
    for a component without variance, ``deviation`` where it doesn't fit 64 bits. A
    table without usable vectors gives no rows.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "whitening")
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False)))
    # NaN counts as larger than any number, so it isn't usable either.
    vectors = rows.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), coded(F.col("embedding")).alias("x"))
    (vectors.groupBy("x").agg(F.count("*").alias("copies"))
     .withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    usual = (distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"))
             .orderBy(F.desc("rows"), F.desc("length")).first())
    if usual is None:
        return spark.createDataFrame([], RESULT)
    distinct = distinct.where(F.size("x") == usual["length"])

    # Halves of 32 bits keep the sums of many large codes within 64 bits.
    def sums(batch):
        x, weight = _array(batch["x"]), batch["weight"].to_numpy()
        return np.concatenate([[weight.sum()], weight @ (x >> 32), weight @ (x & 0xFFFFFFFF)])

    found = _total(distinct, sums)
    length = usual["length"]
    n, total = int(found[0]), [int(h) * 2 ** 32 + int(low) for h, low in zip(found[1:length + 1], found[length + 1:])]
    mean = np.array([s // n + (s % n) / n for s in total])

    def products(batch):
        centred = _array(batch["x"]) - mean
        return ((centred * batch["weight"].to_numpy()[:, None]).T @ centred).ravel()

    covariance = _total(distinct, products).reshape(length, length) / n
    variance, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variance)[:components]
    variance, directions = variance[order], directions[:, order]
    varies = variance > length * np.finfo(float).eps * max(variance[0], 0)
    trace = float(np.trace(covariance))
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, variance, 1)), np.nan)
    wrapped = np.array([(s + 2 ** 63) % 2 ** 64 - 2 ** 63 for s in total], np.int64)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _array(batch["x"])
            centred = x - mean
            # 64-bit arithmetic wraps around, so a sum that fits 64 bits comes out exact.
            fits = ((n * centred) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = ((np.int64(n) * x - wrapped) ** 2).sum(1)
            values = ((centred @ directions) * scale).ravel()
            yield pa.RecordBatch.from_arrays([
                batch["x"], batch["copies"], batch["weight"], pa.array(deviation, mask=~fits),
                pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(scale), pa.int32()),
                                         pa.array(values, mask=np.isnan(values)))],
                ["x", "copies", "weight", "deviation", "whitened"])

    # Rows find their vector by 128 bits of hashes, so the vectors aren't moved again.
    names = [F.xxhash64("x").alias("name"), F.xxhash64(F.lit(1), "x").alias("name2")]
    (distinct.mapInArrow(whitened, "x array<long>, copies long, weight long, deviation long, whitened array<double>")
     .select(*names, "copies", "weight", "deviation", "whitened").write.parquet(f"{folder}/whitened"))
    table = spark.read.parquet(f"{folder}/whitened")

    def moments(batch):
        z, weight = np.nan_to_num(_array(batch["whitened"]).astype(float)), batch["weight"].to_numpy()
        return np.concatenate([weight @ z, ((z * weight[:, None]).T @ z).ravel()])

    found = _total(table, moments) / n
    centre, second = found[:len(scale)], found[len(scale):].reshape(len(scale), -1)
    error = np.abs(second - np.outer(centre, centre) - np.eye(len(scale)))[np.ix_(varies, varies)]
    identity_error = float(error.max()) if varies.any() else None
    explained = [float(v / trace) if trace > 0 else None for v in np.maximum(variance, 0)]

    return (join_spread(vectors.select("vec_id", *names), table.drop("weight"), ["name", "name2"], "copies")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.array(*map(F.lit, explained))[F.col("place")].cast("double").alias("explained"),
                    F.lit(identity_error).cast("double").alias("identity_error")))
