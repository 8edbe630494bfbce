"""Smart-meter feed: wall-clock slot labels, de-duplication and the wide slot table.

The raw feed is long (one row per slot and channel) and dirty: repeated
downloads, revised values, NULLs and the clock-change days of zoned sites.
Every operator here groups by ``(site_id, date)`` or finer, so a site with a
huge share of the rows still spreads over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.energy import CHANNELS, gas_m3_to_kwh
from gridtally.functions.time import slot_label
from gridtally.operators.quality import duplicated_keys
from gridtally.operators.spreading import by_site_day


def session_zone(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def label_meter_rows(meter: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``slot_label`` (wall clock in the site's zone) and its ``date``.

    Rows of unknown sites are dropped (inner join to ``sites``).
    """
    zones = sites.select("site_id", "source_tz")
    labelled = meter.join(zones, "site_id", "inner")
    return (labelled
            .withColumn("slot_label", slot_label("start_time", F.col("source_tz"),
                                                 session_zone(meter)))
            .withColumn("date", F.to_date("slot_label"))
            .drop("source_tz"))


def dedupe_meter_readings(labelled: DataFrame, tasks: int | None = None) -> DataFrame:
    """One value per site, slot label and type, kept long.

    The smallest non-NULL value wins (NULL when all are NULL); ``raw_rows``
    counts the raw rows merged, repeats included. Gas stays in cubic metres.
    """
    return (by_site_day(labelled, tasks)
            .groupBy("site_id", "date", "slot_label", "type")
            .agg(F.min("value").alias("value"), F.count(F.lit(1)).alias("raw_rows"))
            .select("site_id", F.col("slot_label").alias("start_time"), "date",
                    "type", "value", "raw_rows"))


def normalize_meter(labelled: DataFrame, tasks: int | None = None, counted: bool = False) -> DataFrame:
    """Wide half-hourly slots in kWh: one row per site and slot label.

    Rows are clustered by ``(site_id, date)`` before the per-slot aggregate, so
    the output is partitioned by site-day and joins with the generation side
    without another shuffle. Each channel is the minimum of its non-NULL
    values; gas converts from cubic metres to kWh after the minimum. With
    ``counted``, ``<channel>_rows`` tells how many raw rows each channel came in.
    """
    rows = by_site_day(labelled.where(F.col("type").isin(*CHANNELS)), tasks)
    aggs = [F.min(F.when(F.col("type") == ch, F.col("value"))).alias(ch)
            for ch in CHANNELS]
    counts = [F.count_if(F.col("type") == ch).alias(f"{ch}_rows") for ch in CHANNELS] if counted else []
    wide = rows.groupBy("site_id", "date", "slot_label").agg(*aggs, *counts)
    return wide.select(
        "site_id", F.col("slot_label").alias("start_time"), "date",
        "electric_import", "electric_export",
        gas_m3_to_kwh("gas").alias("gas"), *[f"{ch}_rows" for ch in CHANNELS if counted])


def repeated_rows(labelled: DataFrame, counted: DataFrame) -> DataFrame:
    """Slots and types that came in several raw rows, with their number.

    Known channels are looked up in the ``counted`` slots of the same feed, and only
    rows of other types are put together here.
    """
    types = F.array(*[F.struct(F.lit(ch).alias("type"), F.col(f"{ch}_rows").alias("rows")) for ch in CHANNELS])
    known = counted.select("site_id", F.col("start_time").alias("slot_label"), F.inline(types)).where("rows > 1")
    other = labelled.where(~F.coalesce(F.col("type").isin(*CHANNELS), F.lit(False)))
    return known.unionByName(duplicated_keys(other, ["site_id", "slot_label", "type"]))


def daily_slot_counts(slots: DataFrame) -> DataFrame:
    """Slot labels per site and day, in total and with a value per channel."""
    return (slots.groupBy("site_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("slots"),
        F.count("electric_import").cast("int").alias("import_slots"),
        F.count("electric_export").cast("int").alias("export_slots"),
        F.count("gas").cast("int").alias("gas_slots")))


def monthly_channel_totals(labelled: DataFrame) -> DataFrame:
    """Raw totals per site, month and channel, as a statement shows them.

    No de-duplication: repeated and revised rows each count, NULL counts as 0.
    """
    return (labelled
            .groupBy("site_id", F.trunc("date", "month").alias("month"), "type")
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
                 F.count(F.lit(1)).alias("rows")))
