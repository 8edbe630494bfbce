"""Jobs that help a household choose: real batteries, other tariffs, and feed clocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import SLOTS_PER_DAY, TAX_MULTIPLIER, TOPUP_PRICE_GBP_PER_KWH
from gridtally.operators import scenarios, tariffs
from gridtally.plans import stages
from gridtally.plans.billing import tariffed
from gridtally.plans.inputs import Feeds
from gridtally.plans.quantities import meter_wide
from gridtally.session import job_dir
from gridtally.sources.sinks import write_table

SLOT_HOURS = 24 / SLOTS_PER_DAY
CLOCK_SHIFTS = (-60, 0, 60)
# Tariffs whose yearly cost differs by less than this count as equally cheap, GBP.
SAME_COST = 0.01


def model_problems(models: DataFrame) -> DataFrame:
    """Battery models that cannot exist, with the first failing test as ``reason``."""
    def below_zero(column):
        return F.col(column).isNull() | (F.col(column) < 0)

    efficiency = F.col("round_trip_efficiency")
    reason = (F.when(below_zero("capacity"), "no or negative capacity")
              .when(below_zero("charge_kw") | below_zero("discharge_kw"),
                    "no or negative power")
              .when(efficiency.isNull() | (efficiency <= 0) | (efficiency > 1),
                    "efficiency outside 0 to 1"))
    return models.withColumn("reason", reason).where(F.col("reason").isNotNull())


def day_with_limits(flows: Column) -> Column:
    """Run one day's flows through a full battery with power limits and losses.

    Returns the closing charge and the energy taken in, imported and exported.
    """
    start = F.struct(F.col("capacity").alias("charge"), F.lit(0.0).alias("taken"),
                     F.lit(0.0).alias("import_kwh"), F.lit(0.0).alias("export_kwh"))
    efficiency = F.col("round_trip_efficiency")

    def step(day, flow):
        surplus, need = F.greatest(flow, F.lit(0.0)), F.greatest(-flow, F.lit(0.0))
        taken = F.least(surplus, F.col("charge_kw") * SLOT_HOURS,
                        (F.col("capacity") - day["charge"]) / efficiency)
        given = F.least(need, F.col("discharge_kw") * SLOT_HOURS, day["charge"])
        # Rounding must not leave the battery a hair above full.
        charge = F.least(F.col("capacity"), day["charge"] + efficiency * taken - given)
        return F.struct(charge.alias("charge"), (day["taken"] + taken).alias("taken"),
                        (day["import_kwh"] + need - given).alias("import_kwh"),
                        (day["export_kwh"] + surplus - taken).alias("export_kwh"))

    return F.aggregate(flows, start, step)


def limited_battery_savings(rows: DataFrame, models: DataFrame, excluded: DataFrame) -> DataFrame:
    """Monthly savings per site and valid model from tariffed ``rows``."""
    actual = scenarios.actual_value_columns()["value_gbp_electric_import_less_export"]
    missing = (F.col("electric_import").isNull() | F.col("electric_export").isNull()
               | F.col("electric_generation").isNull())
    flow = F.struct("start_time", scenarios.net_supply(
        {c: F.col(c) for c in ("electric_generation", "electric_consumption")}).alias("flow"))
    days = rows.groupBy("site_id", "date").agg(
        F.sort_array(F.collect_list(flow)).alias("flows"), F.sum(actual).alias("actual_gbp"),
        F.sum("electric_import_fixed_charge").alias("fixed_gbp"),
        F.max("electric_import_charge_per_kwh").alias("import_rate"),
        F.max("electric_export_credit_per_kwh").alias("export_rate"),
        F.max("is_generation_data_available").alias("gen"), F.max(missing).alias("missing"))
    days = (scenarios.exclusion_flags(days, excluded)
            .where((F.col("gen") == 1) & ~F.col("excluded") & ~F.col("missing")))
    valid = models.join(model_problems(models).select("model_id"), "model_id", "left_anti")
    previous = F.lag("day.charge", 1, 0.0).over(
        Window.partitionBy("site_id", "model_id").orderBy("date"))
    efficiency = F.col("round_trip_efficiency")
    topup = (F.col("capacity") - previous) / efficiency
    hypo = (F.col("topup") * TOPUP_PRICE_GBP_PER_KWH + F.col("fixed_gbp")
            + F.col("day.import_kwh") * F.col("import_rate")
            - F.col("day.export_kwh") * F.col("export_rate"))
    return (days.crossJoin(valid).withColumn("day", day_with_limits(F.col("flows.flow")))
            .drop("flows").withColumn("topup", topup).withColumn("hypo", hypo)
            .where(F.col("hypo").isNotNull())
            .groupBy("site_id", "model_id", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("int").alias("days"), F.sum("topup").alias("topup_kwh"),
                 F.sum("day.import_kwh").alias("import_kwh"),
                 F.sum("day.export_kwh").alias("export_kwh"),
                 F.sum((1 - efficiency) * (F.col("day.taken") + F.col("topup"))).alias("loss_kwh"),
                 F.sum("actual_gbp").alias("actual_gbp"), F.sum("hypo").alias("hypo_gbp"))
            .withColumn("saving_gbp", F.col("actual_gbp") - F.col("hypo_gbp")))


def battery_power_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly savings with the batteries on the market; impossible models are set aside."""
    feeds = Feeds(spark, data_dir)
    models = feeds.table("battery_models")
    write_table(model_problems(models),
                f"{job_dir(spark, 'battery_power_limit', data_dir)}/rejected_models")
    return limited_battery_savings(tariffed(feeds), models, feeds.excluded)


def battery_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years until each battery on the market has paid for itself, per site."""
    prices = Feeds(spark, data_dir).table("battery_models").select("model_id", "price_gbp")
    yearly = F.col("saving_gbp") * 365 / F.col("days")
    return (battery_power_limit(spark, data_dir).groupBy("site_id", "model_id")
            .agg(F.sum("days").cast("int").alias("days"), F.sum("saving_gbp").alias("saving_gbp"))
            .withColumn("yearly_saving_gbp", yearly).join(prices, "model_id")
            .select("site_id", "model_id", "days", "saving_gbp", "yearly_saving_gbp", "price_gbp",
                    F.when(F.col("yearly_saving_gbp") > 0,
                           F.col("price_gbp") / F.col("yearly_saving_gbp")).alias("payback_years")))


def compare_tariffs(slots: DataFrame, sites: DataFrame, changes: DataFrame,
                    offers: DataFrame) -> DataFrame:
    """Yearly cost of the metered ``slots`` under each tariff offered in the site's region.

    Rates hold for whole days, so slots are summed by day before rates are joined.
    """
    days = (slots.join(sites.select("site_id", "commissioned_on"), "site_id", "left")
            .withColumn("electric_export", F.when(F.col("date") < F.col("commissioned_on"), 0.0)
                        .otherwise(F.col("electric_export")))
            .where("electric_import IS NOT NULL AND electric_export IS NOT NULL")
            .groupBy("site_id", "date")
            .agg(F.count(F.lit(1)).alias("slots"), F.sum("electric_import").alias("import_kwh"),
                 F.sum("electric_export").alias("export_kwh")))
    current = (F.col("slots") * F.col("electric_import_fixed_charge")
               + F.col("import_kwh") * F.col("electric_import_charge_per_kwh")
               - F.col("export_kwh") * F.col("electric_export_credit_per_kwh"))
    days = (stages.attach_rate_periods(days, sites, changes)
            .withColumns(tariffs.taxed_rate_columns())
            .select("site_id", "region_code", "date", "slots", "import_kwh", "export_kwh",
                    current.alias("current")))
    entry = F.max(F.struct("seq", "offer_id", "daily_charge", "charge_per_kwh",
                           "export_credit_per_kwh")).alias("entry")
    following = Window.partitionBy("region_code", "label").orderBy("effective_date")
    periods = (offers.groupBy("region_code", "label", "effective_date").agg(entry)
               .withColumn("until", F.lead("effective_date").over(following)))
    labels = offers.select("region_code", "label").distinct()
    in_force = ((F.col("d.region_code") == F.col("p.region_code"))
                & (F.col("d.label") == F.col("p.label"))
                & (F.col("date") >= F.col("effective_date"))
                & (F.col("until").isNull() | (F.col("date") < F.col("until"))))
    cost = (TAX_MULTIPLIER * (F.col("slots") * F.col("entry.daily_charge") / SLOTS_PER_DAY
                              + F.col("import_kwh") * F.col("entry.charge_per_kwh"))
            - F.col("export_kwh") * F.col("entry.export_credit_per_kwh"))
    priced = (days.join(labels, "region_code").alias("d").join(periods.alias("p"), in_force, "left")
              .select("site_id", F.year("date").alias("year"), "d.label", "slots", "current",
                      cost.alias("cost")))

    def complete_sum(column):
        return F.when(F.count(column) == F.count(F.lit(1)), F.sum(column))

    cheapest = F.min("cost_gbp").over(Window.partitionBy("site_id", "year"))
    return (priced.groupBy("site_id", "year", "label")
            .agg(F.sum("slots").alias("slots"), complete_sum("cost").alias("cost_gbp"),
                 complete_sum("current").alias("current_gbp"))
            .withColumn("saving_gbp", F.col("current_gbp") - F.col("cost_gbp"))
            .withColumn("is_cheapest", F.coalesce(F.col("cost_gbp") < cheapest + SAME_COST,
                                                  F.lit(False))))


def tariff_switch_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly electricity cost per site under each tariff it could switch to."""
    feeds = Feeds(spark, data_dir)
    return compare_tariffs(meter_wide(feeds), feeds.sites, feeds.tariff_changes,
                           feeds.table("tariff_offers"))


def feed_clock_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well inverter and meter agree if one clock is an hour off, per site and month.

    Export that neither panels nor grid supplied is impossible. The shift with the
    least of it per slot fits best.
    """
    feeds = Feeds(spark, data_dir)
    shifts = F.explode(F.array(*[F.lit(m) for m in CLOCK_SHIFTS]))
    generation = (stages.generation_slots(feeds.solar, feeds.tasks)
                  .select("site_id", "start_time", "electric_generation",
                          shifts.alias("shift_minutes"))
                  .withColumn("start_time", F.col("start_time") - F.make_dt_interval(
                      mins=F.col("shift_minutes"))))
    pairs = (meter_wide(feeds).join(generation, ["site_id", "start_time"])
             .join(feeds.sites.select("site_id", "commissioned_on"), "site_id")
             .where(F.col("commissioned_on").isNull() | (F.col("date") >= F.col("commissioned_on"))))
    surplus = F.col("electric_export") - F.col("electric_import") - F.col("electric_generation")
    return (pairs.where(surplus.isNotNull())
            .groupBy("site_id", F.trunc("date", "month").alias("month"), "shift_minutes")
            .agg(F.count(F.lit(1)).alias("slots"),
                 F.sum(F.greatest(surplus, F.lit(0.0))).alias("impossible_kwh"))
            .withColumn("impossible_per_slot", F.col("impossible_kwh") / F.col("slots")))
