"""Forecasts of half-hourly consumption from what each site used at the same time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.energy import SLOTS_PER_DAY
from gridtally.functions.time import minute_of_day, slot_start

# Twelve weeks follow the seasons and still hold enough days for quantiles.
LEARNED_DAYS = 84
# The range leaves out one day in fourteen on either side.
QUANTILES = [1 / 14, 0.5, 13 / 14]


def forecast_slots(consumption: DataFrame, starts: DataFrame, days: int,
                   learned_days: int = LEARNED_DAYS) -> DataFrame:
    """Forecast every half-hour of ``days`` dates per site.

    ``consumption`` has site_id, date, start_time and kwh; ``starts`` has each site's ``first``
    date to forecast. Only rows before that date count. The forecast is the median of the
    same half-hour over the last ``learned_days``, since the median has the least absolute
    error, and other quantiles give ``low_kwh`` and ``high_kwh``. A half-hour without recent
    values gets the quantiles of all earlier ones of the site. Sites without any are absent.
    """
    half_hour = F.floor(minute_of_day("start_time") / 30).cast("int")
    past = (consumption.where("kwh IS NOT NULL").join(starts, "site_id").where("date < first")
            .select("site_id", half_hour.alias("half_hour"), "kwh",
                    (F.col("date") >= F.date_sub("first", learned_days)).alias("recent")))
    quantiles = F.array(*[F.lit(q) for q in QUANTILES])
    usual = (past.where("recent").groupBy("site_id", "half_hour")
             .agg(F.percentile("kwh", quantiles).alias("usual")))
    ever = past.groupBy("site_id").agg(F.percentile_approx("kwh", quantiles).alias("ever"))
    slots = (starts.join(ever, "site_id")
             .select("*", F.explode(F.sequence("first", F.date_add("first", days - 1))).alias("date"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("half_hour")))
    found = F.coalesce("usual", "ever")
    return (slots.join(usual, ["site_id", "half_hour"], "left")
            .select("site_id", slot_start("date", F.col("half_hour") * 30).alias("start_time"),
                    found[1].alias("forecast_kwh"), found[0].alias("low_kwh"), found[2].alias("high_kwh")))
