"""Jobs over the quantities side: feeds, slots, days and monthly energy.

Every job takes the Spark session and the folder holding the raw tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import GAS_KWH_PER_M3, SLOTS_PER_DAY
from gridtally.functions.time import minute_of_day, month_start
from gridtally.operators import metering, readings
from gridtally.operators.spreading import by_site_day
from gridtally.plans import stages
from gridtally.plans.inputs import Feeds


def quantities(feeds: Feeds) -> DataFrame:
    return stages.combine_quantities(feeds.solar, feeds.meter, feeds.sites, feeds.tasks)


def meter_wide(feeds: Feeds) -> DataFrame:
    return metering.normalize_meter(feeds.labelled_meter, feeds.tasks)


# Raw feeds to slots -------------------------------------------------------

def combine_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hourly quantities per site: import, export, gas, generation, consumption."""
    return quantities(Feeds(spark, data_dir))


def resample_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """48 half-hourly generation amounts per site-day from the cumulative counter."""
    feeds = Feeds(spark, data_dir)
    return readings.resample_generation(feeds.valid_solar, tasks=feeds.tasks)


def normalize_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide kWh row per site and wall-clock slot from the long meter feed."""
    return meter_wide(Feeds(spark, data_dir))


def dedupe_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per site, slot label and channel (long form, feed units)."""
    feeds = Feeds(spark, data_dir)
    out = metering.dedupe_meter_readings(feeds.labelled_meter, feeds.tasks)
    return out.select("site_id", "start_time", "type", "value", "raw_rows")


def daily_counter_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's generation total: the largest counter reading, and the reading count."""
    return readings.daily_counter_max(Feeds(spark, data_dir).valid_solar)


def daily_slot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated slot labels per site-day, in total and per channel."""
    return metering.daily_slot_counts(meter_wide(Feeds(spark, data_dir)))


# Meter data quality -------------------------------------------------------

def incomplete_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-days without exactly 48 slots for every expected channel."""
    feeds = Feeds(spark, data_dir)
    return incomplete_days(meter_wide(feeds), feeds.sites)


def incomplete_days(slots: DataFrame, sites: DataFrame) -> DataFrame:
    """The site-days of wide meter ``slots`` without exactly 48 for every expected channel."""
    counts = metering.daily_slot_counts(slots)
    counts = counts.join(sites.select("site_id", "has_gas"), "site_id", "left")
    n = F.lit(SLOTS_PER_DAY)
    bad = ((F.col("slots") != n) | (F.col("import_slots") != n)
           | (F.col("export_slots") != n)
           | (F.coalesce(F.col("has_gas"), F.lit(False)) & (F.col("gas_slots") != n)))
    return counts.where(bad).select("site_id", "date", "slots", "import_slots",
                                    "export_slots", "gas_slots")


def duplicate_slot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots delivered more than once for one channel, with the spread of values."""
    feeds = Feeds(spark, data_dir)
    return (by_site_day(feeds.labelled_meter, feeds.tasks)
            .groupBy("site_id", "date", "slot_label", "type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("value").alias("distinct_values"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .where(F.col("rows") > 1)
            .select("site_id", F.col("slot_label").alias("start_time"), "type", "rows",
                    "distinct_values", "min_value", "max_value"))


def clock_change_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoned site-days where UTC slots and wall-clock labels disagree or are not 48."""
    feeds = Feeds(spark, data_dir)
    zoned = feeds.sites.where(F.col("source_tz") != "UTC").select("site_id")
    labelled = feeds.labelled_meter.join(zoned, "site_id", "left_semi")
    return (labelled.groupBy("site_id", "date")
            .agg(F.countDistinct("start_time").alias("utc_slots"),
                 F.countDistinct("slot_label").alias("labels"))
            .where((F.col("utc_slots") != F.col("labels"))
                   | (F.col("labels") != SLOTS_PER_DAY)))


def monthly_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw meter totals per site, month and channel, repeats included."""
    return metering.monthly_channel_totals(Feeds(spark, data_dir).labelled_meter)


def monthly_gas_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated monthly gas per site in cubic metres and kWh."""
    feeds = Feeds(spark, data_dir)
    deduped = metering.dedupe_meter_readings(
        feeds.labelled_meter.where(F.col("type") == "gas"), feeds.tasks)
    return (deduped.groupBy("site_id", month_start("date").alias("month"))
            .agg(F.count("value").alias("slots"), F.sum("value").alias("gas_m3"))
            .withColumn("gas_kwh", F.col("gas_m3") * F.lit(GAS_KWH_PER_M3)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late meter rows arrive, per site and month of the slot."""
    labelled = Feeds(spark, data_dir).labelled_meter
    delay = (F.unix_micros("fetched_at") - F.unix_micros("start_time")) / F.lit(3.6e9)
    return (labelled.withColumn("delay_hours", delay)
            .groupBy("site_id", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay_hours") > 72, 1)).alias("late_rows"),
                 F.max("delay_hours").alias("max_delay_hours")))


def revised_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter slots (UTC instant) whose value changed between downloads."""
    meter = Feeds(spark, data_dir).meter.where(F.col("value").isNotNull())
    first = F.min(F.struct("fetched_at", "value"))
    last = F.max(F.struct("fetched_at", "value"))
    return (meter.groupBy("site_id", "start_time", "type")
            .agg(F.countDistinct("value").alias("values"),
                 first.alias("first"), last.alias("last"))
            .where(F.col("values") > 1)
            .select("site_id", "start_time", "type", "values",
                    F.col("first.value").alias("first_value"),
                    F.col("last.value").alias("last_value"),
                    F.col("first.fetched_at").alias("first_fetched"),
                    F.col("last.fetched_at").alias("last_fetched")))


def peak_import_slots(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` half-hours with the highest import per site.

    Two-phase top-k: the best ``top`` slots of each site-day first (small
    groups), then the best of those per site, so no task sorts a whole
    site history.
    """
    slots = meter_wide(Feeds(spark, data_dir)).where(F.col("electric_import").isNotNull())
    order = [F.col("electric_import").desc(), F.col("start_time").asc()]
    day_rank = F.row_number().over(Window.partitionBy("site_id", "date").orderBy(*order))
    candidates = slots.withColumn("r", day_rank).where(F.col("r") <= top)
    site_rank = F.row_number().over(Window.partitionBy("site_id").orderBy(*order))
    return (candidates.withColumn("rank", site_rank.cast("int"))
            .where(F.col("rank") <= top)
            .select("site_id", "rank", "start_time", "electric_import"))


# Inverter data quality ----------------------------------------------------

def counter_dip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an inverter counter went backwards."""
    return readings.counter_dips(Feeds(spark, data_dir).valid_solar)


def reading_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverter days with more than 30 minutes between consecutive readings."""
    return readings.reading_gaps(Feeds(spark, data_dir).valid_solar)


def inverter_offline_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commissioned site-days with grid export but no usable inverter reading."""
    feeds = Feeds(spark, data_dir)
    wide = meter_wide(feeds)
    days = (wide.groupBy("site_id", "date")
            .agg(F.sum("electric_export").alias("export_kwh"),
                 F.count("electric_export").alias("n"))
            .where(F.col("n") > 0))
    days = days.join(feeds.sites.select("site_id", "commissioned_on"),
                          "site_id", "left")
    days = days.where(F.col("commissioned_on").isNull()
                      | (F.col("date") >= F.col("commissioned_on")))
    reading_days = feeds.valid_solar.select("site_id", "date").distinct()
    return (days.join(reading_days, ["site_id", "date"], "left_anti")
            .select("site_id", "date", "export_kwh"))


def active_sites_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sites sending meter and inverter data each month."""
    feeds = Feeds(spark, data_dir)
    meter = (feeds.labelled_meter.groupBy(month_start("date").alias("month"))
             .agg(F.approx_count_distinct("site_id", 0.005).alias("meter_sites")))
    solar_month = month_start(F.to_date(readings.parse_reading_time("timeStr")))
    solar = (feeds.solar.select("site_id", solar_month.alias("month"))
             .where(F.col("month").isNotNull())
             .groupBy("month")
             .agg(F.approx_count_distinct("site_id", 0.005).alias("solar_sites")))
    return (meter.join(solar, "month", "full")
            .select("month", F.coalesce("meter_sites", F.lit(0)).alias("meter_sites"),
                    F.coalesce("solar_sites", F.lit(0)).alias("solar_sites")))


# Quantities reports -------------------------------------------------------

def daily_energy_rollup(q: DataFrame) -> DataFrame:
    complete_row = (F.col("electric_import").isNotNull() & F.col("electric_export").isNotNull()
                    & F.col("electric_generation").isNotNull())
    return (q.groupBy("site_id", "date")
            .agg(F.sum("electric_import").alias("import_kwh"),
                 F.sum("electric_export").alias("export_kwh"),
                 F.sum("electric_generation").alias("generation_kwh"),
                 F.sum("electric_consumption").alias("consumption_kwh"),
                 F.sum("gas").alias("gas_kwh"),
                 F.count(F.lit(1)).alias("slots"),
                 F.count(F.when(complete_row, 1)).alias("_full"))
            .withColumn("complete", (F.col("slots") == SLOTS_PER_DAY)
                        & (F.col("_full") == F.col("slots")))
            .drop("_full"))


def daily_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily kWh per site: import, export, generation, consumption, gas, completeness."""
    return daily_energy_rollup(quantities(Feeds(spark, data_dir)))


def negative_consumption_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hours whose derived consumption is negative."""
    q = quantities(Feeds(spark, data_dir))
    return (q.where(F.col("electric_consumption") < 0)
            .select("site_id", "start_time", "electric_import", "electric_export",
                    "electric_generation", "electric_consumption",
                    "is_generation_data_available"))


def self_consumption_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of solar generation used on site rather than exported, per month."""
    feeds = Feeds(spark, data_dir)
    q = quantities(feeds).join(feeds.sites.select("site_id", "commissioned_on"),
                       "site_id", "left")
    rows = q.where((F.col("is_generation_data_available") == 1)
                   & (F.col("commissioned_on").isNull()
                      | (F.col("date") >= F.col("commissioned_on")))
                   & F.col("electric_generation").isNotNull()
                   & F.col("electric_export").isNotNull())
    out = (rows.groupBy("site_id", "month")
           .agg(F.sum("electric_generation").alias("generation_kwh"),
                F.sum("electric_export").alias("export_kwh")))
    out = out.withColumn("self_consumed_kwh", F.col("generation_kwh") - F.col("export_kwh"))
    return out.withColumn(
        "self_consumption_ratio",
        F.when(F.col("generation_kwh") > 0,
               F.col("self_consumed_kwh") / F.col("generation_kwh")))


def half_hour_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and peak consumption per half-hour of the day, per site and month."""
    q = quantities(Feeds(spark, data_dir)).where(F.col("electric_consumption").isNotNull())
    return (q.groupBy("site_id", "month", minute_of_day("start_time").alias("minute_of_day"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("electric_consumption").alias("avg_consumption_kwh"),
                 F.max("electric_consumption").alias("max_consumption_kwh")))


def consumption_quantiles_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide approximate 10th, 50th and 90th percentile consumption by month and slot."""
    q = quantities(Feeds(spark, data_dir)).where(F.col("electric_consumption").isNotNull())
    pct = F.percentile_approx("electric_consumption", [0.1, 0.5, 0.9], 10000)
    return (q.groupBy("month", minute_of_day("start_time").alias("minute_of_day"))
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
            .select("month", "minute_of_day", "n", F.col("p")[0].alias("p10"),
                    F.col("p")[1].alias("p50"), F.col("p")[2].alias("p90")))


def monthly_generation_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly generation per site and per installed kWp after commissioning."""
    feeds = Feeds(spark, data_dir)
    gen = readings.resample_generation(feeds.valid_solar, tasks=feeds.tasks)
    gen = gen.join(feeds.sites.select("site_id", "commissioned_on", "panel_kwp"),
                         "site_id", "left")
    gen = gen.where(F.col("commissioned_on").isNull()
                    | (F.col("date") >= F.col("commissioned_on")))
    out = (gen.groupBy("site_id", month_start("date").alias("month"))
           .agg(F.countDistinct("date").alias("days"),
                F.sum("electric_generation").alias("generation_kwh"),
                F.max("panel_kwp").alias("panel_kwp")))
    kwp = F.col("panel_kwp")
    return out.select("site_id", "month", "days", "generation_kwh",
                      F.when(kwp.isNotNull() & (kwp != 0),
                             F.col("generation_kwh") / kwp).alias("kwh_per_kwp"))
