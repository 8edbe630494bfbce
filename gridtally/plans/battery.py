"""Jobs over the what-if battery results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import TOPUP_PRICE_GBP_PER_KWH
from gridtally.operators import balance, scenarios
from gridtally.plans import stages
from gridtally.plans.billing import tariffed
from gridtally.plans.inputs import Feeds
from gridtally.plans.quantities import meter_wide, quantities

# Top-up prices compared by the sensitivity job, GBP per kWh.
TOPUP_PRICES = (0.0, 0.07, 0.15, 0.30)
# Storage used by the meter-only estimate and the balance job, kWh.
QUICK_CAPACITY = 5.0

HYPO_NET = "hypo_value_gbp_electric_import_less_export"
ACTUAL_NET = "value_gbp_electric_import_less_export"


def daily_rows(feeds: Feeds) -> DataFrame:
    """Energy and money per site, day and scenario, for reports that add up days."""
    return scenarios.daily_results(tariffed(feeds), feeds.scenarios, feeds.excluded)


def eligible_rows(final: DataFrame) -> DataFrame:
    """Slots or days of eligible days that have rates, for reports of money."""
    return final.where(F.col(HYPO_NET).isNotNull())


def eligible_energy_rows(final: DataFrame) -> DataFrame:
    """Slots or days of all eligible days: the battery's charge is known with or without rates."""
    return final.where(F.col("hypo_battery_charge_after").isNotNull())


def validate_battery_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios that cannot be simulated, with the first failing test."""
    return scenarios.scenario_problems(Feeds(spark, data_dir).scenarios)


def eligible_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-day: may battery what-ifs be computed, and if not, why."""
    feeds = Feeds(spark, data_dir)
    return scenarios.day_eligibility(quantities(feeds), feeds.excluded)


def bounded_running_balance(spark: SparkSession, data_dir: str,
                            capacity: float = QUICK_CAPACITY) -> DataFrame:
    """Net meter flow (export - import) through a storage that starts each day full."""
    slots = meter_wide(Feeds(spark, data_dir)).select(
        "site_id", "date", "start_time",
        (F.col("electric_export") - F.col("electric_import")).alias("flow"))
    has_null = F.max(F.col("flow").isNull()).over(Window.partitionBy("site_id", "date"))
    complete = slots.withColumn("_null", has_null).where(~F.col("_null")).drop("_null")
    out = balance.bounded_running_balance(complete, "flow", capacity, capacity,
                                          ["site_id", "date"], "start_time")
    return out.select("site_id", "start_time", "date", "flow", "balance_before",
                      "balance_after", "residual")


def evaluate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and what-if battery costs per slot and valid scenario."""
    feeds = Feeds(spark, data_dir)
    return stages.evaluate_scenarios(tariffed(feeds), feeds.scenarios, feeds.excluded)


def savings_by_month(final: DataFrame) -> DataFrame:
    return (eligible_rows(final)
            .groupBy("site_id", "scenario", "month")
            .agg(F.countDistinct("date").cast("int").alias("eligible_days"),
                 F.sum(ACTUAL_NET).alias("actual_gbp"), F.sum(HYPO_NET).alias("hypo_gbp"))
            .withColumn("saving_gbp", F.col("actual_gbp") - F.col("hypo_gbp")))


def battery_savings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly saving per site and scenario over eligible days."""
    return savings_by_month(daily_rows(Feeds(spark, data_dir)))


def monthly_savings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month change in saving per site and scenario.

    Each month with eligible days is compared with the site's previous month
    that had eligible days (``previous_month``), so a gap in the data shows
    as a longer step rather than a false zero. A sudden change points at a
    shift in how the household uses or exports energy.
    """
    monthly = savings_by_month(daily_rows(Feeds(spark, data_dir)))
    w = Window.partitionBy("site_id", "scenario").orderBy("month")
    prev_saving = F.lag("saving_gbp").over(w)
    return monthly.select(
        "site_id", "scenario", "month", "eligible_days", "saving_gbp",
        F.lag("month").over(w).alias("previous_month"),
        prev_saving.alias("previous_saving_gbp"),
        (F.col("saving_gbp") - prev_saving).alias("change_gbp"))


def savings_by_site(final: DataFrame) -> DataFrame:
    """Yearly figures per site and scenario over eligible rows."""
    return (eligible_rows(final)
            .groupBy("site_id", "scenario")
            .agg(F.countDistinct("date").cast("int").alias("eligible_days"),
                 F.sum(ACTUAL_NET).alias("actual_gbp"), F.sum(HYPO_NET).alias("hypo_gbp"),
                 F.sum("hypo_electric_import_battery_topup").alias("topup_kwh"))
            .select("site_id", "scenario", "eligible_days", "actual_gbp", "hypo_gbp",
                    (F.col("actual_gbp") - F.col("hypo_gbp")).alias("saving_gbp"),
                    "topup_kwh"))


def scenario_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily battery ledger per site and scenario."""
    return daily_rows(Feeds(spark, data_dir)).select(
        "site_id", "scenario", "date",
        F.col("hypo_battery_charge_after").isNotNull().alias("eligible"),
        F.col("hypo_electric_import_battery_topup").alias("topup_kwh"),
        F.col("hypo_battery_charge_after").alias("closing_kwh"),
        F.col("hypo_electric_import").alias("hypo_import_kwh"),
        F.col("hypo_electric_export").alias("hypo_export_kwh"),
        F.col(ACTUAL_NET).alias("actual_gbp"), F.col(HYPO_NET).alias("hypo_gbp"))


def scenario_capacities(feeds: Feeds) -> DataFrame:
    return (scenarios.valid_scenarios(feeds.scenarios)
                              .select("scenario", "capacity").distinct())


def battery_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy discharged, full cycles, days emptied and energy spilled per battery."""
    feeds = Feeds(spark, data_dir)
    rows = eligible_energy_rows(daily_rows(feeds)).join(scenario_capacities(feeds), "scenario")
    rows = rows.where(F.col("capacity") > 0)
    emptied = F.when(F.col("emptied"), F.col("date"))
    return (rows.groupBy("site_id", "scenario")
            .agg(F.countDistinct("date").alias("eligible_days"),
                 F.sum("discharged_kwh").alias("discharged_kwh"),
                 F.max("capacity").alias("_cap"),
                 F.countDistinct(emptied).alias("days_emptied"),
                 F.sum("hypo_electric_export").alias("spilled_kwh"))
            .select("site_id", "scenario", "eligible_days", "discharged_kwh",
                    (F.col("discharged_kwh") / F.col("_cap")).alias("equivalent_cycles"),
                    "days_emptied", "spilled_kwh"))


def best_battery(study: DataFrame, capacities: DataFrame) -> DataFrame:
    """Best scenario per site (largest saving, then smaller capacity) and its margin."""
    rows = study.join(capacities, "scenario")
    pick = F.max(F.struct(F.col("saving_gbp"), (-F.col("capacity")).alias("neg_cap"),
                          F.col("scenario"), F.col("capacity")))
    zero = F.max(F.when(F.col("capacity") == 0, F.col("saving_gbp")))
    return (rows.groupBy("site_id").agg(pick.alias("b"), zero.alias("zero_saving"))
            .select("site_id", F.col("b.scenario").alias("scenario"),
                    F.col("b.capacity").alias("capacity"),
                    F.col("b.saving_gbp").alias("saving_gbp"),
                    (F.col("b.saving_gbp") - F.col("zero_saving")).alias("margin_gbp")))


def best_battery_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site, the scenario with the largest yearly saving."""
    feeds = Feeds(spark, data_dir)
    return best_battery(savings_by_site(daily_rows(feeds)), scenario_capacities(feeds))


def fleet_savings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savings by region and month, by region, and fleet-wide, per scenario."""
    feeds = Feeds(spark, data_dir)
    summary = savings_by_month(daily_rows(feeds))
    summary = summary.join(feeds.sites.select("site_id", "region_code"),
                             "site_id", "left")
    rolled = (summary.rollup("scenario", "region_code", "month")
              .agg(F.grouping_id().alias("gid"),
                   F.countDistinct("site_id").alias("sites"),
                   F.sum("eligible_days").cast("bigint").alias("eligible_days"),
                   F.sum("saving_gbp").alias("saving_gbp")))
    level = (F.when(F.col("gid") == 0, "region_month").when(F.col("gid") == 1, "region")
             .when(F.col("gid") == 3, "fleet"))
    return (rolled.withColumn("level", level).where(F.col("level").isNotNull())
            .select("level", "region_code", "scenario", "month", "sites",
                    "eligible_days", "saving_gbp"))


def savings_percentiles_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of yearly savings across sites, per scenario."""
    study = savings_by_site(daily_rows(Feeds(spark, data_dir)))
    pct = F.percentile_approx("saving_gbp", [0.25, 0.5, 0.75], 10000)
    return (study.groupBy("scenario")
            .agg(F.count(F.lit(1)).alias("sites"), pct.alias("p"),
                 F.avg("saving_gbp").alias("mean_saving_gbp"))
            .select("scenario", "sites", F.col("p")[0].alias("p25"),
                    F.col("p")[1].alias("p50"), F.col("p")[2].alias("p75"),
                    "mean_saving_gbp"))


def topup_price_sensitivity(spark: SparkSession, data_dir: str,
                            prices=TOPUP_PRICES) -> DataFrame:
    """Yearly saving per site and scenario under several top-up prices."""
    rows = eligible_rows(daily_rows(Feeds(spark, data_dir)))
    dearer = F.col("topup_price") - F.lit(TOPUP_PRICE_GBP_PER_KWH)
    hypo_net = F.col(HYPO_NET) + F.col("hypo_electric_import_battery_topup") * dearer
    return (rows.select("*", F.explode(F.array(*[F.lit(float(p)) for p in prices]))
                        .alias("topup_price"))
            .groupBy("site_id", "scenario", "topup_price")
            .agg(F.sum(F.col(ACTUAL_NET) - hypo_net).alias("saving_gbp")))


def monthly_flow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against what-if grid import and export energy per month."""
    rows = eligible_energy_rows(daily_rows(Feeds(spark, data_dir)))
    return (rows.groupBy("site_id", "scenario", "month")
            .agg(F.countDistinct("date").alias("eligible_days"),
                 F.sum("electric_import").alias("actual_import_kwh"),
                 F.sum("electric_export").alias("actual_export_kwh"),
                 (F.sum("hypo_electric_import")
                  + F.sum("hypo_electric_import_battery_topup")).alias("hypo_import_kwh"),
                 F.sum("hypo_electric_export").alias("hypo_export_kwh")))


def meter_only_monthly_savings(spark: SparkSession, data_dir: str,
                               capacity: float = QUICK_CAPACITY,
                               topup_price: float = TOPUP_PRICE_GBP_PER_KWH) -> DataFrame:
    """Quick monthly saving of one battery from meter data alone.

    Without generation data the net supply is export - import; a meter slot
    table shaped like the tariffed table (generation 0.0, availability from
    the commissioning date) runs through the same battery days.
    """
    feeds = Feeds(spark, data_dir)
    slots = meter_wide(feeds)
    slots = slots.join(feeds.sites.select("site_id", "commissioned_on"),
                           "site_id", "left")
    commissioned = (F.col("commissioned_on").isNull()
                    | (F.col("date") >= F.col("commissioned_on")))
    shaped = slots.select(
        "site_id", "start_time", "electric_import", "electric_export", "gas", "date",
        F.lit(0.0).alias("electric_generation"),
        F.when(commissioned, 1).otherwise(0).alias("is_generation_data_available"),
        (F.col("electric_import") - F.col("electric_export")).alias("electric_consumption"),
        F.trunc("date", "month").alias("month"), F.month("date").alias("month_short"),
        F.year("date").alias("year"))
    priced = stages.attach_tariffs(shaped, feeds.sites, feeds.tariff_changes)
    one = spark.createDataFrame([(1, float(capacity), 0.0)],
                                "scenario_id int, capacity double, initial_charge double")
    days = scenarios.daily_results(priced, one, feeds.excluded, topup_price)
    return (eligible_energy_rows(days).groupBy("site_id", "month")
            .agg(F.sum(ACTUAL_NET).alias("actual_gbp"), F.sum(HYPO_NET).alias("hypo_gbp"))
            .withColumn("saving_gbp", F.col("actual_gbp") - F.col("hypo_gbp")))


def data_completeness_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly data-health calendar: meter, complete, generation and usable days."""
    feeds = Feeds(spark, data_dir)
    q = quantities(feeds)
    any_meter = (F.col("electric_import").isNotNull() | F.col("electric_export").isNotNull()
                 | F.col("gas").isNotNull())
    full_row = (F.col("electric_import").isNotNull() & F.col("electric_export").isNotNull()
                & F.col("electric_generation").isNotNull())
    days = q.groupBy("site_id", "date").agg(
        F.max(any_meter).alias("has_meter"),
        F.count(F.lit(1)).alias("slots"),
        F.count(F.when(full_row, 1)).alias("full"),
        F.max("is_generation_data_available").alias("gen"))
    days = scenarios.exclusion_flags(days, feeds.excluded)
    complete = (F.col("slots") == 48) & (F.col("full") == F.col("slots"))
    eligible = (F.col("gen") == 1) & ~F.col("excluded") & (F.col("full") == F.col("slots"))
    return (days.groupBy("site_id", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.when(F.col("has_meter"), 1)).alias("meter_days"),
                 F.count(F.when(complete, 1)).alias("complete_days"),
                 F.count(F.when(F.col("gen") == 1, 1)).alias("generation_days"),
                 F.count(F.when(eligible, 1)).alias("eligible_days")))
