"""Tables whose readers never see a half-written state.

New partitions are written beside the old ones. A pointer of one small file then
names, for each partition, the version that counts. A run that stops before it has
written its pointer changes nothing for readers, and what it wrote is never read.
Replaced versions stay, so a DataFrame read earlier keeps its rows; delete them when
no job needs them any more.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridtally.sources.sinks import open_files
from gridtally.sources.upsert import PARTITIONS, table_exists, with_partitions

_POINTER = "number long, month date, site_bucket int, version string, progress timestamp, lists string"


@dataclass
class Pointer:
    """What a table consists of; ``partitions`` is bounded by months times site buckets."""

    number: int
    partitions: list[Row]
    progress: object        # how far the inputs were read
    lists: str              # the folder of the lists that the table was built from


def current(spark: SparkSession, path: str) -> Pointer | None:
    """The newest complete pointer of the table at ``path``, or None without one."""
    if not table_exists(spark, f"{path}/pointers"):
        return None
    pointers = spark.read.schema(_POINTER).parquet(f"{path}/pointers")
    newest = pointers.agg(F.max("number")).first()[0]
    rows = pointers.where(F.col("number") == newest).collect()
    return Pointer(newest, [r for r in rows if r["version"]], rows[0]["progress"], rows[0]["lists"])


def read_version(spark: SparkSession, path: str, pointer: Pointer) -> DataFrame:
    """The rows of the table's partitions that ``pointer`` names, at least one."""
    folders = [f"{path}/data/month={p['month']}/site_bucket={p['site_bucket']}/version={p['version']}"
               for p in pointer.partitions]
    return spark.read.option("basePath", f"{path}/data").parquet(*folders).drop("version")


def switch(spark: SparkSession, path: str, rows: DataFrame, replaced: list[Row], progress, lists: str) -> Pointer:
    """Write ``rows`` as the new content of the partitions ``replaced`` and of their own.

    All other partitions stay as they are. Partitions without rows are gone afterwards.
    Rows are written by the tasks that they come in, so those of a partition should come together.
    """
    before, version = current(spark, path), f"v{uuid.uuid4().hex}"
    with open_files(spark):
        (with_partitions(rows).withColumn("version", F.lit(version))
         .write.mode("append").partitionBy(*PARTITIONS, "version").parquet(f"{path}/data"))
    written = []
    if table_exists(spark, f"{path}/data"):
        written = (spark.read.parquet(f"{path}/data").where(F.col("version") == version)
                   .select(*PARTITIONS).distinct().collect())
    gone = {tuple(p[c] for c in PARTITIONS) for p in [*replaced, *written]}
    kept = [p for p in (before.partitions if before else []) if tuple(p[c] for c in PARTITIONS) not in gone]
    number = before.number + 1 if before else 1
    entries = [(number, p["month"], p["site_bucket"], p["version"], progress, lists) for p in kept]
    entries += [(number, p["month"], p["site_bucket"], version, progress, lists) for p in written]
    point_to(spark, path, entries or [(number, None, None, None, progress, lists)])
    return current(spark, path)


def point_to(spark: SparkSession, path: str, entries: list[tuple]) -> None:
    """Add a pointer. It is one file, so readers see all of it or nothing."""
    (spark.createDataFrame(entries, _POINTER).coalesce(1).write.mode("append").parquet(f"{path}/pointers"))
