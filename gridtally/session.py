"""Session defaults and the shared work folder.

Jobs never hard-code a scratch location. Stage tables, incremental state and
stream checkpoints live under the folder that the cluster names in
``spark.checkpoint.dir`` so that they survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Wall-clock labels assume a UTC session.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridtally",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, the same for every application.

    Without that setting, the folder given to ``SparkContext.setCheckpointDir``,
    to which Spark adds a folder of its own per application. Raises when neither
    is set: a machine-local fallback would not survive executor loss on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    own = spark.sparkContext.getCheckpointDir()
    if not path and own:
        path = os.path.dirname(own.rstrip("/"))
    if not path:
        raise RuntimeError(
            "No checkpoint directory configured: set spark.checkpoint.dir "
            "to a shared folder before running jobs that write stage tables")
    return path.rstrip("/")


def site_buckets(spark: SparkSession) -> int:
    """Groups of sites that merged tables are split into, besides months.

    Set ``spark.gridtally.siteBuckets`` so that one month of one group is about
    the size of a few files. Tables kept with another number start anew.
    """
    return int(spark.conf.get("spark.gridtally.siteBuckets", "8"))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/gridtally/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder that ``job`` keeps for ``data_dir``, the same in every run."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/gridtally/{job}/{source}-{site_buckets(spark)}"
