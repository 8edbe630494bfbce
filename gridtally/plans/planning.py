"""Jobs that prepare decisions: forecasts, repaired meter data and what the panels save."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import forecast, repair
from gridtally.plans.billing import tariffed
from gridtally.plans.inputs import Feeds
from gridtally.plans.quantities import meter_wide, quantities
from gridtally.session import job_dir
from gridtally.sources.sinks import write_table

FORECAST_DAYS = 28


def panel_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly electricity bill without solar panels against the actual one.

    Without panels, a site would have bought all that it consumed. The saving is what its own
    use of solar power avoids buying, plus the credit for exports. Half-hours before the panels
    were commissioned, or without a quantity or rate that the sums need, count nowhere.
    """
    feeds = Feeds(spark, data_dir)
    needed = ["electric_import_fixed_charge", "electric_import_charge_per_kwh", "electric_export_credit_per_kwh",
              "electric_import", "electric_export", "electric_generation"]
    fixed, rate, credit, bought, sold, made = map(F.col, needed)
    in_use = F.coalesce(F.col("date") >= F.col("commissioned_on"), F.lit(True))
    slots = (tariffed(feeds).dropna(subset=needed)
             .join(feeds.sites.select("site_id", "commissioned_on"), "site_id", "left").where(in_use))
    sums = slots.groupBy("site_id", "month").agg(
        F.count("*").alias("slots"),
        F.sum(fixed + F.col("electric_consumption") * rate).alias("without_gbp"),
        F.sum(fixed + bought * rate - sold * credit).alias("actual_gbp"),
        F.sum((made - sold) * rate).alias("own_use_gbp"), F.sum(sold * credit).alias("export_gbp"))
    return sums.withColumn("saving_gbp", F.col("without_gbp") - F.col("actual_gbp"))


def repair_meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide meter slots with short gaps estimated, so that one lost half-hour doesn't cost a day."""
    feeds = Feeds(spark, data_dir)
    return repair.repair_gaps(repair.all_slots(meter_wide(feeds), feeds.sites))


def forecast_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each site's consumption forecast for the next four weeks, and prove the method.

    The forecast is written to ``next`` in the job's folder. Returned is what the same method
    says about the last four weeks known, from earlier data alone, beside what was used then.
    """
    known = (quantities(Feeds(spark, data_dir))
             .select("site_id", "date", "start_time", F.col("electric_consumption").alias("kwh"))
             .where("kwh IS NOT NULL").checkpoint())
    last = known.groupBy("site_id").agg(F.max("date").alias("last"))
    coming = last.select("site_id", F.date_add("last", 1).alias("first"))
    write_table(forecast.forecast_slots(known, coming, FORECAST_DAYS),
                f"{job_dir(spark, 'forecast_consumption', data_dir)}/next")
    proof = last.select("site_id", F.date_sub("last", FORECAST_DAYS - 1).alias("first"))
    actual = known.select("site_id", "start_time", F.col("kwh").alias("actual_kwh"))
    return (forecast.forecast_slots(known, proof, FORECAST_DAYS).join(actual, ["site_id", "start_time"], "left")
            .select("site_id", "start_time", "actual_kwh", "forecast_kwh", "low_kwh", "high_kwh"))
