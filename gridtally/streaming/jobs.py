"""Streaming jobs over the raw download folders.

Each job reads a feed with ``readStream`` and merges every micro-batch into
a partitioned table with ``foreachBatch``. Progress (processed files) lives
in the stream checkpoint under the shared checkpoint folder, so a stopped
job resumes where it left off; no watermark is used, so no row is ever
dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.time import slot_label
from gridtally.operators import readings
from gridtally.operators.metering import session_zone
from gridtally.session import job_dir
from gridtally.sources.schemas import QUANTITIES_COLUMNS
from gridtally.sources.sinks import staged
from gridtally.sources.tables import read_table, stream_table
from gridtally.streaming import merges


def run_stream(stream: DataFrame, handler, checkpoint: str, name: str,
               once: bool = True):
    """Start ``stream`` with ``handler(batch, batch_id)``; with ``once`` drain it and stop."""
    writer = (stream.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def meter_slot_stream(spark: SparkSession, source: DataFrame, sites: DataFrame,
                      target: str, checkpoint: str, once: bool = True):
    """Keep the wide slot table at ``target`` current from a meter row stream."""
    def handle(batch, _batch_id):
        merges.merge_meter_slots(spark, batch, sites, target)
    return run_stream(source, handle, checkpoint, "meter_slots", once)


def solar_daily_stream(spark: SparkSession, source: DataFrame, target: str,
                       checkpoint: str, once: bool = True):
    """Keep per-day inverter totals at ``target`` current."""
    def handle(batch, _batch_id):
        merges.merge_solar_daily_totals(spark, batch, target)
    return run_stream(source, handle, checkpoint, "solar_daily_totals", once)


def export_totals_stream(spark: SparkSession, source: DataFrame, sites: DataFrame,
                         slot_table: str, totals_table: str, checkpoint: str,
                         once: bool = True):
    """Keep monthly export totals current, counting each slot once."""
    def handle(batch, _batch_id):
        merges.merge_export_slots(spark, batch, sites, slot_table, totals_table)
    return run_stream(source, handle, checkpoint, "monthly_export_totals", once)


def quantities_stream(spark: SparkSession, solar: DataFrame, meter: DataFrame,
                      sites: DataFrame, out_dir: str, checkpoint: str, once: bool = True):
    """Keep the quantities table current from both feeds.

    Both feeds are unioned into one stream (tagged by feed) so one query owns
    the table. Each batch lands raw rows by day, then recomputes every
    site-day that received a row from all raw rows of that site-day.
    """
    zones = sites.select("site_id", "source_tz")
    tz = session_zone(solar)
    solar_rows = solar.select(
        F.lit("solar").alias("feed"), "site_id", "timeStr", "eToday",
        F.lit(None).cast("timestamp").alias("start_time"),
        F.lit(None).cast("string").alias("type"), F.lit(None).cast("double").alias("value"),
        F.to_date(readings.parse_reading_time("timeStr")).alias("date"))
    meter_rows = meter.join(zones, "site_id").select(
        F.lit("meter").alias("feed"), "site_id",
        F.lit(None).cast("string").alias("timeStr"), F.lit(None).cast("double").alias("eToday"),
        "start_time", "type", "value",
        F.to_date(slot_label("start_time", F.col("source_tz"), tz)).alias("date"))
    both = solar_rows.unionByName(meter_rows).where(F.col("date").isNotNull())
    solar_raw, meter_raw = f"{out_dir}/raw_solar", f"{out_dir}/raw_meter"
    target = f"{out_dir}/quantities"

    def handle(batch, _batch_id):
        batch = staged(batch, f"{out_dir}/batch")
        merges.append_raw(batch.where(F.col("feed") == "solar")
                          .select("site_id", "timeStr", "eToday", "date"), solar_raw)
        merges.append_raw(batch.where(F.col("feed") == "meter")
                          .select("site_id", "start_time", "type", "value", "date"), meter_raw)
        touched = staged(batch.select("site_id", "date").distinct(), f"{out_dir}/touched")
        merges.refresh_site_days(spark, solar_raw, meter_raw, sites, touched, target)

    return run_stream(both, handle, checkpoint, "quantities", once)


# Jobs over one data folder --------------------------------------------------
#
# Each keeps its table and its checkpoint in one folder per data folder. Called
# again, it reads only the files that have arrived since.

def stream_meter_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide half-hourly slots kept current from the meter stream."""
    out = job_dir(spark, "stream_meter_slots", data_dir)
    meter_slot_stream(spark, stream_table(spark, data_dir, "meter_readings"),
                      read_table(spark, data_dir, "sites"), f"{out}/slots",
                      f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/slots").select(*merges.WIDE_COLUMNS)


def stream_solar_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily generation totals kept current from the inverter stream."""
    out = job_dir(spark, "stream_solar_daily_totals", data_dir)
    solar_daily_stream(spark, stream_table(spark, data_dir, "solar_readings"),
                       f"{out}/daily", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/daily").select(
        "site_id", "date", "daily_kwh", "first_reading", "last_reading")


def stream_monthly_export_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly export totals kept current from the meter stream."""
    out = job_dir(spark, "stream_monthly_export_totals", data_dir)
    export_totals_stream(spark, stream_table(spark, data_dir, "meter_readings"),
                         read_table(spark, data_dir, "sites"), f"{out}/slots",
                         f"{out}/totals", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/totals").select("site_id", "month", "export_kwh",
                                                      "slots")


def stream_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quantities table kept current from both feeds."""
    out = job_dir(spark, "stream_quantities", data_dir)
    quantities_stream(spark, stream_table(spark, data_dir, "solar_readings"),
                      stream_table(spark, data_dir, "meter_readings"),
                      read_table(spark, data_dir, "sites"), out, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/quantities").select(*QUANTITIES_COLUMNS)
