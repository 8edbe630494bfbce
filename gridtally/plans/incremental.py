"""The wide meter table, kept current as late and revised downloads arrive.

A progress marker next to the table lets a rerun or restart resume after the last
merged point. Merges are idempotent, key-based partition rewrites (see
:mod:`gridtally.sources.upsert`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.plans.inputs import Feeds
from gridtally.session import job_dir
from gridtally.sources.upsert import read_marker, write_marker
from gridtally.streaming import merges


def merge_meter_batches(spark: SparkSession, meter: DataFrame, sites: DataFrame,
                        target: str, marker: str, until: _dt.date | None = None) -> None:
    """Merge every pending fetch-day batch up to ``until`` (inclusive) into ``target``.

    Batches are the meter rows of one ``fetched_at`` date. Merging keeps the
    smallest value per slot and channel, so merging consecutive batches in one
    pass equals merging them one by one, and a batch merged twice changes
    nothing. The marker records the newest merged fetch time. Rows with that very
    time are merged again, for more of them may have arrived since.
    """
    last = read_marker(spark, marker)
    fetch_day = F.to_date("fetched_at")
    pending = meter
    if last is not None:
        pending = pending.where(F.col("fetched_at") >= F.lit(last))
    if until is not None:
        pending = pending.where(fetch_day <= F.lit(until))
    newest = pending.agg(F.max("fetched_at")).first()[0]
    if newest is None:
        return
    merges.merge_meter_slots(spark, pending, sites, target)
    write_marker(spark, marker, newest)


def upsert_late_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide slot table, brought up to date with the downloads since the last run."""
    feeds = Feeds(spark, data_dir)
    out = job_dir(spark, "upsert_late_meter_readings", data_dir)
    merge_meter_batches(spark, feeds.meter, feeds.sites, f"{out}/slots", f"{out}/last_fetched")
    return spark.read.parquet(f"{out}/slots").select(*merges.WIDE_COLUMNS)
