"""Inverter feed: valid readings, daily counters and half-hourly resampling.

The inverter reports ``eToday``, a counter of kWh generated since local
midnight, every few minutes at irregular seconds. Resampling turns each day's
counter into 48 half-hour amounts by linear interpolation in minutes between
the readings around every half-hour boundary.

All per-day work is partitioned by ``(site_id, date)``; a day holds at most
1,441 distinct minute points, so no group grows with the length of the
history or the size of the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import SLOT_MINUTES
from gridtally.functions.time import minute_of_day, parse_reading_time, slot_start
from gridtally.operators.spreading import by_site_day

MINUTES_PER_DAY = 1440


def valid_readings(raw: DataFrame) -> DataFrame:
    """Readings with a parseable ``timeStr`` and a non-NULL counter.

    Adds ``reading_time`` (timestamp_ntz) and its ``date``.
    """
    return (raw.withColumn("reading_time", parse_reading_time("timeStr"))
            .where(F.col("reading_time").isNotNull() & F.col("eToday").isNotNull())
            .withColumn("date", F.to_date("reading_time")))


def daily_counter_max(valid: DataFrame) -> DataFrame:
    """The day's total is the counter's largest value, not its last one."""
    return (valid.groupBy("site_id", "date")
            .agg(F.max("eToday").alias("daily_max"),
                 F.count(F.lit(1)).alias("readings")))


def minute_points(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """One counter point per site, day and minute of day.

    Within a minute the reading with the latest time, then the largest
    counter, counts. Minute 0 is pinned to 0.0 (the day starts at zero).
    ``minute_max`` keeps the largest counter in the minute for the day total.
    Rows are clustered by ``(site_id, date)`` here, once, for all later
    per-day windows, in ``tasks`` tasks if given.
    """
    pts = (by_site_day(valid.select("site_id", "date", "reading_time", "eToday"), tasks)
           .withColumn("m", minute_of_day("reading_time"))
           .groupBy("site_id", "date", "m")
           .agg(F.max(F.struct("reading_time", "eToday")).alias("pick"),
                F.max("eToday").alias("minute_max")))
    return pts.select(
        "site_id", "date", "m",
        F.when(F.col("m") == 0, F.lit(0.0)).otherwise(F.col("pick.eToday")).alias("v"),
        "minute_max")


def counter_at_boundaries(points: DataFrame, step: int = SLOT_MINUTES) -> DataFrame:
    """Counter value at every boundary 0, step, ..., 1440 of each day.

    Each point owns the boundaries from its predecessor (or minute 0 at 0.0)
    up to but excluding itself; the day's last point also owns the boundaries
    from itself to 1440, where the counter equals the day's largest reading.
    A boundary that coincides with a point takes the point's value exactly.
    """
    day = Window.partitionBy("site_id", "date")
    ordered = day.orderBy("m")
    seg = points.select(
        "site_id", "date", "m", "v",
        F.max("minute_max").over(day).alias("day_max"),
        F.lag("m", 1, 0).over(ordered).alias("m0"),
        F.lag("v", 1, 0.0).over(ordered).alias("v0"),
        F.lead("m").over(ordered).isNull().alias("is_last"))
    first_b = (F.floor((F.col("m0") + (step - 1)) / step) * step).cast("int")
    last_b = F.when(F.col("is_last"), F.lit(MINUTES_PER_DAY)).otherwise(
        (F.floor((F.col("m") - 1) / step) * step).cast("int"))
    bounds = F.when(first_b <= last_b, F.sequence(first_b, last_b, F.lit(step))) \
        .otherwise(F.array().cast("array<int>"))
    b = F.col("b")
    before_point = F.when(b == F.col("m0"), F.col("v0")).otherwise(
        F.col("v0") + (F.col("v") - F.col("v0")) * (b - F.col("m0"))
        / (F.col("m") - F.col("m0")))
    after_point = (F.when(b == F.col("m"), F.col("v"))
                   .when(b == MINUTES_PER_DAY, F.col("day_max"))
                   .otherwise(F.col("v") + (F.col("day_max") - F.col("v"))
                              * (b - F.col("m")) / (MINUTES_PER_DAY - F.col("m"))))
    return (seg.select("site_id", "date", "m", "v", "m0", "v0", "day_max",
                       F.explode(bounds).alias("b"))
            .select("site_id", "date", "b",
                    F.when(b < F.col("m"), before_point).otherwise(after_point)
                    .alias("counter")))


def resample_generation(valid: DataFrame, step: int = SLOT_MINUTES,
                        tasks: int | None = None) -> DataFrame:
    """Half-hourly generation: the counter at the next boundary minus this one.

    Output: ``site_id, date, start_time, electric_generation``; 48 rows per
    site-day that has any valid reading, summing to the day's largest
    counter. Counter drops give negative amounts, which are kept.
    """
    counters = counter_at_boundaries(minute_points(valid, tasks), step)
    w = Window.partitionBy("site_id", "date").orderBy("b")
    return (counters
            .withColumn("electric_generation", F.lead("counter").over(w) - F.col("counter"))
            .where(F.col("b") < MINUTES_PER_DAY)
            .select("site_id", "date", slot_start("date", "b").alias("start_time"),
                    "electric_generation"))


def counter_dips(valid: DataFrame) -> DataFrame:
    """Days on which the counter fell below a value it had reached earlier that day.

    ``drop_kwh`` is the largest fall below the running maximum of strictly
    earlier readings, ``first_drop`` the earliest reading below it.
    """
    per_time = (valid.groupBy("site_id", "date", "reading_time")
                .agg(F.max("eToday").alias("hi"), F.min("eToday").alias("lo")))
    w = (Window.partitionBy("site_id", "date").orderBy("reading_time")
         .rowsBetween(Window.unboundedPreceding, -1))
    marked = per_time.withColumn("prior_max", F.max("hi").over(w))
    dipped = F.col("lo") < F.col("prior_max")
    return (marked.groupBy("site_id", "date")
            .agg(F.max(F.when(dipped, F.col("prior_max") - F.col("lo"))).alias("drop_kwh"),
                 F.min(F.when(dipped, F.col("reading_time"))).alias("first_drop"),
                 F.max("hi").alias("daily_max"))
            .where(F.col("drop_kwh").isNotNull()))


def reading_gaps(valid: DataFrame, max_gap_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Site-days whose largest gap between consecutive reading minutes exceeds the limit."""
    minutes = (valid.select("site_id", "date", minute_of_day("reading_time").alias("m"))
               .distinct())
    w = Window.partitionBy("site_id", "date").orderBy("m")
    gaps = minutes.withColumn("gap", F.col("m") - F.lag("m").over(w))
    return (gaps.groupBy("site_id", "date")
            .agg(F.count(F.lit(1)).alias("minutes"),
                 F.min("m").cast("int").alias("first_minute"),
                 F.max("m").cast("int").alias("last_minute"),
                 F.max("gap").cast("int").alias("largest_gap_minutes"))
            .where(F.col("largest_gap_minutes") > max_gap_minutes))
