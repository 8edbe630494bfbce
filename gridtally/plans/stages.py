"""The three stages of the battery study as DataFrame-to-DataFrame plans.

1. ``combine_quantities``: raw inverter and meter feeds to one checked
   half-hourly quantities table per site.
2. ``attach_tariffs``: add effective-dated, taxed rates by the site's region.
3. ``evaluate_scenarios``: actual and what-if battery costs per slot.

Plans are lazy; writers and checks in :mod:`gridtally.plans.study` decide what
to materialise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import TOPUP_PRICE_GBP_PER_KWH
from gridtally.functions.time import calendar_columns, month_start
from gridtally.operators import metering, readings, scenarios, tariffs
from gridtally.sources.schemas import QUANTITIES_COLUMNS, RATE_COLUMNS, TARIFFED_COLUMNS


def generation_slots(solar: DataFrame, tasks: int | None = None) -> DataFrame:
    """Half-hourly generation from the raw inverter feed."""
    return readings.resample_generation(readings.valid_readings(solar), tasks=tasks)


def meter_slots(meter: DataFrame, sites: DataFrame, tasks: int | None = None) -> DataFrame:
    """Wide half-hourly meter slots labelled by local wall clock, in kWh."""
    return metering.normalize_meter(metering.label_meter_rows(meter, sites), tasks)


def merge_generation_and_meter(generation: DataFrame, meter_wide: DataFrame) -> DataFrame:
    """Full outer merge on ``(site_id, date, start_time)``.

    Both sides arrive clustered by ``(site_id, date)``; the merge is a union
    followed by a per-slot aggregate (each side has one row per slot), which
    keeps that clustering, so the merge and the per-day availability flag
    need no further shuffle. ``is_generation_data_available`` is 1 when the
    site has generation rows on the date.
    """
    null = F.lit(None).cast("double")
    gen = generation.select("site_id", "date", "start_time",
                            null.alias("electric_import"), null.alias("electric_export"),
                            null.alias("gas"), "electric_generation",
                            F.lit(1).alias("has_gen"))
    met = meter_wide.select("site_id", "date", "start_time", "electric_import",
                            "electric_export", "gas", null.alias("electric_generation"),
                            F.lit(0).alias("has_gen"))
    merged = (gen.unionByName(met)
              .groupBy("site_id", "date", "start_time")
              .agg(F.max("electric_import").alias("electric_import"),
                   F.max("electric_export").alias("electric_export"),
                   F.max("gas").alias("gas"),
                   F.max("electric_generation").alias("electric_generation"),
                   F.max("has_gen").alias("has_gen")))
    day = Window.partitionBy("site_id", "date")
    return merged.withColumn("is_generation_data_available",
                             F.max("has_gen").over(day).cast("int")).drop("has_gen")


def combine_quantities(solar: DataFrame, meter: DataFrame, sites: DataFrame,
                       tasks: int | None = None, together: bool = False) -> DataFrame:
    """The quantities table: one row per site and slot present on either side.

    Before a site's ``commissioned_on`` date, generation and export are 0.0
    (NULL or not). Consumption is import + generation - export; NULL
    propagates and negative values are kept. The work on each day is dealt over
    ``tasks`` tasks if given.
    """
    return combine_slots(generation_slots(solar, tasks), meter_slots(meter, sites, tasks), sites, together)


def combine_slots(generation: DataFrame, meter_wide: DataFrame, sites: DataFrame,
                  together: bool = False) -> DataFrame:
    """The quantities table from half-hourly generation and wide meter slots.

    With ``together``, the rows of each month come in as few tasks as their size allows. They
    are shuffled before the columns that follow from others are added.
    """
    merged = merge_generation_and_meter(generation, meter_wide)
    if together:
        merged = merged.withColumn("month", month_start("date")).hint("rebalance", "month")
    commissioned = sites.select("site_id", "commissioned_on")
    merged = merged.join(commissioned, "site_id", "left")
    before = F.col("date") < F.col("commissioned_on")
    out = (merged
           .withColumn("electric_generation",
                       F.when(before, F.lit(0.0)).otherwise(F.col("electric_generation")))
           .withColumn("electric_export",
                       F.when(before, F.lit(0.0)).otherwise(F.col("electric_export")))
           .withColumn("electric_consumption",
                       F.col("electric_import") + F.col("electric_generation")
                       - F.col("electric_export"))
           .withColumns(calendar_columns("date")))
    return out.select(*QUANTITIES_COLUMNS)


def attach_rate_periods(rows: DataFrame, sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the site's region and the rate-period columns covering each row's date."""
    regions = sites.select("site_id", "region_code")
    with_region = rows.join(regions, "site_id", "left")
    periods = tariffs.rate_periods(tariffs.tariff_dimension(changes))
    return tariffs.join_rate_periods(with_region, periods)


def attach_tariffs(quantities: DataFrame, sites: DataFrame, changes: DataFrame) -> DataFrame:
    """The tariffed table: quantities plus seven taxed rate columns.

    A label without an entry in force leaves its columns NULL; such rows are
    listed by :func:`unpriced_rows`.
    """
    joined = attach_rate_periods(quantities, sites, changes)
    return joined.withColumns(tariffs.taxed_rate_columns()).select(*TARIFFED_COLUMNS)


def unpriced_rows(tariffed: DataFrame) -> DataFrame:
    """Tariffed rows missing any rate column."""
    cond = F.lit(False)
    for c in RATE_COLUMNS:
        cond = cond | F.col(c).isNull()
    return tariffed.where(cond)


def evaluate_scenarios(tariffed: DataFrame, battery_scenarios: DataFrame,
                       excluded_days: DataFrame, topup_price: float | None = None,
                       together: dict[str, Column] | None = None) -> DataFrame:
    """The final table for every site and valid scenario."""
    if topup_price is None:
        topup_price = TOPUP_PRICE_GBP_PER_KWH
    return scenarios.evaluate_scenarios(tariffed, battery_scenarios, excluded_days,
                                        topup_price, together)
