"""Per-batch merge steps shared by the streams and the batch upsert job.

Each function takes one batch of raw rows and merges it into a partitioned
table. All merges are idempotent, so a micro-batch replayed after a restart
leaves the tables as they were, and arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.energy import CHANNELS
from gridtally.functions.time import month_start
from gridtally.operators import metering, readings
from gridtally.operators.spreading import by_site_day, tasks_for
from gridtally.plans import stages
from gridtally.sources.schemas import QUANTITIES_COLUMNS
from gridtally.sources.sinks import staged
from gridtally.sources.upsert import (
    PARTITIONS,
    merge_into,
    partitions_of,
    table_exists,
    with_partitions,
)

SLOT_KEYS = ["site_id", "date", "start_time"]
WIDE_COLUMNS = ["site_id", "start_time", "date", *CHANNELS]


def merge_meter_slots(spark: SparkSession, batch: DataFrame, sites: DataFrame,
                      target: str) -> bool:
    """Merge raw meter rows into the wide slot table (smallest value per channel)."""
    wide = metering.normalize_meter(metering.label_meter_rows(batch, sites), tasks_for(batch))
    combine = {c: F.min(c) for c in CHANNELS}
    return merge_into(spark, target, wide.select(*WIDE_COLUMNS), SLOT_KEYS, combine)


def merge_solar_daily_totals(spark: SparkSession, batch: DataFrame, target: str) -> bool:
    """Merge raw inverter rows into per-day totals and first and last reading times."""
    valid = readings.valid_readings(batch)
    daily = (valid.groupBy("site_id", "date")
             .agg(F.max("eToday").alias("daily_kwh"),
                  F.min("reading_time").alias("first_reading"),
                  F.max("reading_time").alias("last_reading")))
    combine = {"daily_kwh": F.max("daily_kwh"), "first_reading": F.min("first_reading"),
               "last_reading": F.max("last_reading")}
    return merge_into(spark, target, daily, ["site_id", "date"], combine)


def merge_export_slots(spark: SparkSession, batch: DataFrame, sites: DataFrame,
                       slot_table: str, totals_table: str) -> None:
    """Merge export rows into a slot table, then refresh the touched site-months' totals."""
    exports = batch.where(F.col("type") == "electric_export")
    slots = (by_site_day(metering.label_meter_rows(exports, sites), tasks_for(exports))
             .groupBy("site_id", "date", "slot_label")
             .agg(F.min("value").alias("value"))
             .select("site_id", F.col("slot_label").alias("start_time"), "value",
                     month_start("date").alias("month")))
    slots = staged(slots, f"{slot_table}__arrived")
    if not merge_into(spark, slot_table, slots, ["site_id", "month", "start_time"],
                      {"value": F.min("value")}):
        return
    touched = slots.select("site_id", "month").distinct()
    totals = (spark.read.parquet(slot_table).where(partitions_of(with_partitions(touched)))
              .join(touched, ["site_id", "month"], "left_semi")
              .groupBy("site_id", "month")
              .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("export_kwh"),
                   F.count(F.lit(1)).cast("int").alias("slots")))
    # These totals count all slots of their month, so they replace the stored ones.
    merge_into(spark, totals_table, totals, ["site_id", "month"],
               {"export_kwh": F.max("export_kwh"), "slots": F.max("slots")},
               replace_keys=touched)


def append_raw(batch: DataFrame, path: str) -> None:
    """Append raw rows to an accumulating table, partitioned like the merged tables."""
    (with_partitions(batch).hint("rebalance", *PARTITIONS).write.mode("append")
     .partitionBy(*PARTITIONS).parquet(path))


def refresh_site_days(spark: SparkSession, solar_raw: str, meter_raw: str,
                      sites: DataFrame, site_days: DataFrame, target: str) -> None:
    """Recompute the quantities rows of ``site_days`` from all raw rows seen so far."""
    touched = partitions_of(with_partitions(site_days))
    if touched is None:
        return

    months = [spark.read.parquet(path).where(touched) for path in (solar_raw, meter_raw)
              if table_exists(spark, path)]

    def raw(path, schema):
        columns = [field.split()[0] for field in schema.split(", ")]
        if not table_exists(spark, path):
            return spark.createDataFrame([], schema)
        return (spark.read.parquet(path).where(touched)
                .join(site_days, ["site_id", "date"], "left_semi").select(*columns))

    q = stages.combine_quantities(
        raw(solar_raw, "site_id bigint, timeStr string, eToday double"),
        raw(meter_raw, "site_id bigint, start_time timestamp, type string, value double"), sites,
        tasks_for(*months))
    combine = {c: F.max(c) for c in QUANTITIES_COLUMNS if c not in [*SLOT_KEYS, "month"]}
    merge_into(spark, target, q, SLOT_KEYS, combine, replace_keys=site_days)
