"""Ingest jobs: validate raw downloads, quarantine bad rows, keep clean tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.time import slot_label
from gridtally.operators import quality
from gridtally.operators.metering import session_zone
from gridtally.plans.inputs import Feeds
from gridtally.session import job_dir
from gridtally.sources.schemas import EXPORT_STATEMENTS
from gridtally.sources.sinks import write_table
from gridtally.sources.tables import read_csv_text


def clean_solar(checked: DataFrame, tasks: int) -> DataFrame:
    """Good inverter rows, one per site and reading time (latest download wins)."""
    good = checked.where(F.col("reason").isNull()).repartition(tasks, "site_id", "reading_time")
    pick = F.max(F.struct("fetched_at", "eToday", "pac", "inverter_sn"))
    return (good.groupBy("site_id", "reading_time").agg(pick.alias("p"))
            .select("site_id", "reading_time", F.to_date("reading_time").alias("date"),
                    F.col("p.eToday").alias("eToday"), F.col("p.pac").alias("pac"),
                    F.col("p.inverter_sn").alias("inverter_sn"),
                    F.col("p.fetched_at").alias("fetched_at")))


def clean_meter(checked: DataFrame, sites: DataFrame, tasks: int) -> DataFrame:
    """Good meter rows, once per (site, slot, type, value, fetch), with local labels."""
    good = (checked.where(F.col("reason").isNull())
            .select("site_id", "start_time", "type", "value", "fetched_at")
            .repartition(tasks, "site_id", "start_time").distinct())
    zones = sites.select("site_id", "source_tz")
    labelled = good.join(zones, "site_id", "inner")
    label = slot_label("start_time", F.col("source_tz"), session_zone(good))
    return labelled.select("site_id", "start_time", "type", "value", "fetched_at",
                           label.alias("slot_label"), F.to_date(label).alias("date"))


def ingest_solar_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated inverter readings."""
    feeds = Feeds(spark, data_dir)
    return clean_solar(quality.check_solar(feeds.solar, feeds.sites), feeds.tasks)


def ingest_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated meter rows with wall-clock slot labels."""
    feeds = Feeds(spark, data_dir)
    return clean_meter(quality.check_meter(feeds.meter, feeds.sites), feeds.sites, feeds.tasks)


def write_ingested(spark: SparkSession, out: str, clean: DataFrame,
                   checked: DataFrame) -> DataFrame:
    """Write the clean table by date and, beside it, the bad rows with their reasons."""
    write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    write_table(clean, f"{out}/clean", ["date"])
    return spark.read.parquet(f"{out}/clean").select(*clean.columns)


def write_solar_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write validated inverter readings and quarantine the rest; returns the clean table."""
    feeds = Feeds(spark, data_dir)
    return write_ingested(spark, job_dir(spark, "solar_readings", data_dir),
                          ingest_solar_readings(spark, data_dir),
                          quality.check_solar(feeds.solar, feeds.sites))


def write_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write validated meter rows and quarantine the rest; returns the clean table."""
    feeds = Feeds(spark, data_dir)
    return write_ingested(spark, job_dir(spark, "meter_readings", data_dir),
                          ingest_meter_readings(spark, data_dir),
                          quality.check_meter(feeds.meter, feeds.sites))


def check_statements(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Statement lines with their fields converted and the first failing test as ``reason``.

    Empty fields become NULL and don't make a line bad. Repeated lines count once.
    """
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in EXPORT_STATEMENTS}
    text = {c: F.when(F.col(c) != "", F.col(c)) for c in lines.columns}
    misfit = reduce(or_, [F.col(c).isNotNull() & typed[c].isNull() for c in typed])
    known = sites.select("site_id", F.lit(True).alias("known")).distinct()
    reason = (F.when(F.col("misfit"), "value does not fit its type")
              .when(F.col("month") != F.trunc("month", "month"), "month not on its first day")
              .when((F.col("value") < 0) | F.isnan("value"), "negative value")
              .when(F.col("site_id").isNotNull() & F.col("known").isNull(), "unknown site"))
    return (lines.distinct().withColumns(text)
            .withColumn("line", F.struct(*lines.columns)).withColumn("misfit", misfit)
            .withColumns(typed).join(known, "site_id", "left")
            .select(*typed, "line", reason.alias("reason")))


def write_statements(spark: SparkSession, csv_path: str, sites: DataFrame, out: str) -> DataFrame:
    """Write clean, typed statements from CSV files and quarantine the bad lines."""
    checked = check_statements(read_csv_text(spark, csv_path, EXPORT_STATEMENTS), sites)
    write_table(checked.where(F.col("reason").isNotNull()).select("line.*", "reason"),
                f"{out}/quarantine")
    good = checked.where(F.col("reason").isNull()).select(*EXPORT_STATEMENTS.names)
    write_table(good, f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per feed, site and first failing reason."""
    feeds = Feeds(spark, data_dir)
    solar = (quality.check_solar(feeds.solar, feeds.sites)
             .where(F.col("reason").isNotNull())
             .select(F.lit("solar_readings").alias("feed"), "site_id", "reason"))
    meter = (quality.check_meter(feeds.meter, feeds.sites)
             .where(F.col("reason").isNotNull())
             .select(F.lit("meter_readings").alias("feed"), "site_id", "reason"))
    return (solar.unionByName(meter).groupBy("feed", "site_id", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def excluded_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excluded-day entries: repeats, unknown sites and days without meter data."""
    feeds = Feeds(spark, data_dir)
    entries = (feeds.excluded.groupBy("site_id", "date")
               .agg(F.count(F.lit(1)).alias("entries")))
    known = feeds.sites.select("site_id").distinct().withColumn("_known", F.lit(True))
    entries = entries.join(known, "site_id", "left")
    meter_days = feeds.labelled_meter.select("site_id", "date").distinct()
    any_site_days = (meter_days.select("date").distinct()
                     .withColumn("_fleet_data", F.lit(True)))
    site_days = meter_days.withColumn("_site_data", F.lit(True))
    out = (entries.join(site_days, ["site_id", "date"], "left")
           .join(any_site_days, "date", "left"))
    fleet = F.col("site_id").isNull()
    return out.select(
        "site_id", "date", "entries",
        (fleet | F.col("_known").isNotNull()).alias("known_site"),
        F.when(fleet, F.coalesce(F.col("_fleet_data"), F.lit(False)))
        .otherwise(F.coalesce(F.col("_site_data"), F.lit(False))).alias("has_meter_data"))
