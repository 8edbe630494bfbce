"""Short gaps in the meter data, filled by straight lines between known values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import CHANNELS, SLOTS_PER_DAY
from gridtally.functions.time import minute_of_day, slot_start

# Two known values may lie this far apart for the slots between them to be estimated.
LONGEST_GAP_MINUTES = 150


def _exists_in(label: Column, zone: Column) -> Column:
    """False for wall-clock times that the zone skips when its clocks go forward."""
    utc = F.lit("UTC")
    return F.convert_timezone(utc, zone, F.convert_timezone(zone, utc, label)) == label


def all_slots(slots: DataFrame, sites: DataFrame) -> DataFrame:
    """The wide meter slots, with a row of NULLs for every half-hour that a day lacks.

    Days without any row stay absent, and so do labels that the site's clocks skip.
    """
    days = (slots.groupBy("site_id", "date")
            .agg(F.collect_list(F.struct("start_time", *CHANNELS)).alias("present"))
            .join(sites.select("site_id", "source_tz"), "site_id"))
    labels = F.transform(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1)), lambda n: slot_start("date", n * 30))
    absent = F.filter(F.array_except(labels, F.col("present.start_time")),
                      lambda label: _exists_in(label, F.col("source_tz")))
    empty = F.transform(absent, lambda label: F.struct(
        label.alias("start_time"), *[F.lit(None).cast("double").alias(c) for c in CHANNELS]))
    return days.select("site_id", "date", F.inline(F.concat("present", empty)))


def repair_gaps(slots: DataFrame, longest: int = LONGEST_GAP_MINUTES) -> DataFrame:
    """Estimate missing values between two known ones at most ``longest`` minutes apart.

    Each channel is repaired by itself, across midnight too. Known values never change and
    estimates never serve as neighbours. Adds ``import_estimated``, ``export_estimated`` and
    ``gas_estimated``. ``longest`` is at most a day.

    Every day borrows the edges of the days around it, so that a site's history is split by
    day and not held in one task.
    """
    edge = F.lit(longest)
    minute = minute_of_day("start_time")
    days = F.filter(F.array(
        F.col("date"),
        F.when(minute <= edge, F.date_sub("date", 1)),
        F.when(minute >= 24 * 60 - edge, F.date_add("date", 1))), lambda day: day.isNotNull())
    spread = slots.select("*", F.explode(days).alias("day"))
    order = Window.partitionBy("site_id", "day").orderBy("start_time")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    seconds = lambda later, earlier: F.timestamp_diff("SECOND", earlier, later)
    repaired, flags = [], []
    for channel in CHANNELS:
        known = F.when(F.col(channel).isNotNull(), F.struct("start_time", F.col(channel).alias("value")))
        earlier, later = F.last(known, True).over(before), F.first(known, True).over(after)
        gap = seconds(later["start_time"], earlier["start_time"])
        share = seconds(F.col("start_time"), earlier["start_time"]) / gap
        estimate = F.when(F.col(channel).isNull() & (gap <= longest * 60),
                          earlier["value"] + (later["value"] - earlier["value"]) * share)
        repaired.append(estimate.alias(f"{channel}_estimate"))
        flags.append(F.col(f"{channel}_estimate").isNotNull().alias(f"{channel.removeprefix('electric_')}_estimated"))
    return (spread.select("*", *repaired).where(F.col("day") == F.col("date"))
            .select("site_id", "start_time", "date",
                    *[F.coalesce(c, f"{c}_estimate").alias(c) for c in CHANNELS], *flags))
