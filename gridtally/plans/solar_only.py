"""A battery that only surplus solar charges, without cheap power overnight."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import balance, scenarios
from gridtally.plans.billing import tariffed
from gridtally.plans.inputs import Feeds
from gridtally.session import new_run_dir
from gridtally.sources.sinks import staged


def solar_only_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly savings per site with a battery that is never topped up from the grid.

    The battery starts with the scenario's charge and keeps what it holds over midnight,
    month ends and days that can't be used. Returns site_id, scenario_id, month, days,
    import_kwh, export_kwh, actual_gbp, hypo_gbp, saving_gbp and closing_kwh. A day with a
    slot that lacks a rate moves the charge, but isn't counted. Scenarios that can't be
    simulated are left out; ``validate_battery_scenarios`` lists them with a reason.
    """
    feeds = Feeds(spark, data_dir)
    fixed, rate, credit = (F.col(c) for c in (
        "electric_import_fixed_charge", "electric_import_charge_per_kwh", "electric_export_credit_per_kwh"))
    flow = F.struct("start_time", (F.col("electric_generation") - F.col("electric_consumption")).alias("flow"))
    days = tariffed(feeds).groupBy("site_id", "date").agg(
        F.sort_array(F.collect_list(flow)).alias("slots"), *scenarios.eligibility_facts(),
        F.sum(fixed + F.col("electric_import") * rate - F.col("electric_export") * credit).alias("actual_gbp"),
        F.sum(fixed).alias("fixed"), F.max(rate).alias("rate"), F.max(credit).alias("credit"),
        F.bool_and(fixed.isNotNull() & rate.isNotNull() & credit.isNotNull()).alias("counted"))
    days = staged(scenarios.exclusion_flags(days, feeds.excluded).where(scenarios.is_eligible())
                  .select("site_id", "date", F.col("slots.flow").alias("flows"), "actual_gbp", "fixed", "rate",
                          "credit", "counted"), f"{new_run_dir(spark, 'solar_only_battery')}/days")
    batteries = scenarios.valid_scenarios(feeds.scenarios).select("scenario_id", "capacity", "initial_charge")

    # A day's slots together act on the battery like one step with its own bounds.
    def after_day(opening: float):
        return F.aggregate("flows", F.lit(opening), lambda b, x: balance.step_after(b, x, F.col("capacity")))

    steps = days.crossJoin(batteries).select(
        "site_id", "scenario_id", "date", "capacity", "initial_charge",
        F.aggregate("flows", F.lit(0.0), lambda total, x: total + x).alias("flow"),
        after_day(-math.inf).alias("low"), after_day(math.inf).alias("high"))
    run = (balance.long_running_balance(steps, "flow", "high", "initial_charge", ["site_id", "scenario_id"], "date", "low")
           .select("site_id", "scenario_id", "date", "capacity", "balance_before").join(days, ["site_id", "date"])
           .withColumn("day", scenarios.battery_day(F.col("flows"), F.col("capacity"), F.col("balance_before"))))
    bought, sold = F.col("day.imported"), F.col("day.exported")
    days = run.select(
        "site_id", "scenario_id", F.trunc("date", "month").alias("month"), "date", "counted", "actual_gbp",
        bought.alias("import_kwh"), sold.alias("export_kwh"), F.col("day.charge").alias("closing_kwh"),
        (F.col("fixed") + bought * F.col("rate") - sold * F.col("credit")).alias("hypo_gbp"))
    totals = [F.sum(F.when(F.col("counted"), F.col(c))).alias(c)
              for c in ("import_kwh", "export_kwh", "actual_gbp", "hypo_gbp")]
    return (days.groupBy("site_id", "scenario_id", "month")
            .agg(F.count_if("counted").cast("int").alias("days"), *totals,
                 F.max_by("closing_kwh", "date").alias("closing_kwh"))
            .where("days > 0")
            .select("site_id", "scenario_id", "month", "days", "import_kwh", "export_kwh", "actual_gbp", "hypo_gbp",
                    (F.col("actual_gbp") - F.col("hypo_gbp")).alias("saving_gbp"), "closing_kwh"))
