"""What-if batteries: scenario checks, day eligibility and scenario pricing.

Each eligible day the battery starts full; the half-hourly net supply
(generation minus consumption) charges or drains it, and what the battery
cannot absorb is exported or imported. The overnight top-up that refilled it
is booked on the day's 00:00 slot at a fixed price.

Only the top-up links one day to another, and it only needs the previous
eligible day's closing charge. The plan therefore packs each site-day into one
row, finds its closing charges, and passes them on through a window over the
site's days. Slots are expanded into scenarios last, so what is shuffled does
not grow with the number of scenarios. A table partitioned on disk therefore has
its packed days brought together, not its finished rows.

Reports that add up whole days use ``daily_results``. It sends only each day's
totals through that window and never expands slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import TOPUP_PRICE_GBP_PER_KWH, scenario_label
from gridtally.operators.balance import charges_after_steps, step_after
from gridtally.sources.schemas import TARIFFED_COLUMNS

# Scenarios evaluated side by side on one packed site-day. More scenarios than this
# are spread over several rows, so no row grows with the scenario table.
SCENARIOS_PER_BLOCK = 64


def scenario_problems(scenarios: DataFrame) -> DataFrame:
    """Scenarios that cannot be simulated, with the first failing test as ``reason``."""
    reason = (F.when(F.col("capacity") < 0, F.lit("negative capacity"))
              .when(F.col("initial_charge") < 0, F.lit("negative charge"))
              .when(F.col("initial_charge") > F.col("capacity"),
                    F.lit("charge above capacity")))
    return (scenarios.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("scenario_id", "capacity", "initial_charge", "reason"))


def valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios with capacity >= 0 and 0 <= initial_charge <= capacity, labelled."""
    ok = ((F.col("capacity") >= 0) & (F.col("initial_charge") >= 0)
          & (F.col("initial_charge") <= F.col("capacity")))
    return (scenarios.where(ok)
            .select("scenario_id", scenario_label("capacity").alias("scenario"),
                    "capacity", "initial_charge"))


def scenario_blocks(scenarios: DataFrame) -> DataFrame:
    """The valid scenarios in short arrays, one row per range of ``scenario_id``."""
    item = F.struct("scenario_id", "scenario", "capacity", "initial_charge")
    block = F.floor(F.col("scenario_id") / SCENARIOS_PER_BLOCK)
    return (valid_scenarios(scenarios).groupBy(block.alias("block"))
            .agg(F.sort_array(F.collect_list(item)).alias("scenarios")))


def exclusion_flags(site_days: DataFrame, excluded: DataFrame) -> DataFrame:
    """Add ``excluded``: the day is listed for the site, or fleet-wide (NULL site)."""
    per_site = (excluded.where(F.col("site_id").isNotNull())
                .select("site_id", "date").distinct()
                .withColumn("_site_excl", F.lit(True)))
    fleet = (excluded.where(F.col("site_id").isNull())
             .select("date").distinct().withColumn("_fleet_excl", F.lit(True)))
    flagged = site_days.join(per_site, ["site_id", "date"], "left")
    flagged = flagged.join(fleet, "date", "left")
    return (flagged.withColumn("excluded", F.coalesce(F.col("_site_excl"), F.lit(False))
                               | F.coalesce(F.col("_fleet_excl"), F.lit(False)))
            .drop("_site_excl", "_fleet_excl"))


def day_eligibility(quantities: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per site-day: ``eligible`` and the first failing test as ``reason``."""
    days = quantities.groupBy("site_id", "date").agg(
        F.max("is_generation_data_available").alias("gen"),
        F.sum(F.when(F.col("electric_import").isNull() | F.col("electric_export").isNull()
                     | F.col("electric_generation").isNull(), 1).otherwise(0))
        .alias("missing"))
    days = exclusion_flags(days, excluded)
    reason = (F.when(F.col("gen") == 0, F.lit("no generation data"))
              .when(F.col("excluded"), F.lit("excluded"))
              .when(F.col("missing") > 0, F.lit("missing values")))
    return days.select("site_id", "date", reason.isNull().alias("eligible"),
                       reason.alias("reason"))


def actual_value_columns() -> dict[str, Column]:
    """Actual money per slot; any NULL operand (including the quantity) gives NULL."""
    gas = F.col("gas_fixed_charge") + F.col("gas") * F.col("gas_charge_per_kwh")
    imp = (F.col("electric_import_fixed_charge")
           + F.col("electric_import") * F.col("electric_import_charge_per_kwh"))
    exp = F.col("electric_export") * F.col("electric_export_credit_per_kwh")
    return {
        "value_gbp_gas": gas,
        "value_gbp_electric_import": imp,
        "value_gbp_electric_export": exp,
        "value_gbp_electric_import_less_export": imp - exp,
    }


def net_supply(r) -> Column:
    """Generation minus consumption of one slot; positive is surplus."""
    return r["electric_generation"] - r["electric_consumption"]


def eligibility_facts() -> list[Column]:
    """Aggregates over a site-day's slots that ``is_eligible`` needs."""
    missing = (F.col("electric_import").isNull() | F.col("electric_export").isNull()
               | F.col("electric_generation").isNull())
    return [F.max("is_generation_data_available").alias("gen"),
            F.count_if(missing).alias("missing")]


def is_eligible() -> Column:
    return (F.col("gen") == 1) & ~F.col("excluded") & (F.col("missing") == 0)


def before_day(closing: str) -> Column:
    """The closing charges of the site's previous eligible day, NULL on its first."""
    earlier = (Window.partitionBy("site_id", "block").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, -1))
    return F.last(closing, ignorenulls=True).over(earlier)


def at_midnight() -> Column:
    return (F.hour("start_time") == 0) & (F.minute("start_time") == 0)


def evaluate_scenarios(tariffed: DataFrame, scenarios: DataFrame, excluded: DataFrame,
                       topup_price: float = TOPUP_PRICE_GBP_PER_KWH,
                       together: dict[str, Column] | None = None) -> DataFrame:
    """Price every slot, actual and through each valid what-if battery.

    Returns the final table: the tariffed columns, ``scenario``, four actual
    money columns and ten ``hypo_*`` columns, one row per slot and scenario.
    ``hypo_*`` is NULL on days that are not eligible.

    A report can leave gas and calendar columns out of ``tariffed``. They are
    then missing from the result too, and nothing is read or shuffled for them.

    ``together`` names values of ``site_id`` and ``date``, such as the partitions of a
    table. Rows that agree on them come in as few tasks as their size allows.
    """
    carried = [c for c in TARIFFED_COLUMNS if c in tariffed.columns]
    payload = [c for c in carried if c not in ("site_id", "date", "start_time")]
    days = tariffed.groupBy("site_id", "date").agg(
        F.sort_array(F.collect_list(F.struct("start_time", *payload))).alias("rows"),
        *eligibility_facts())
    days = exclusion_flags(days, excluded).select(
        "site_id", "date", "rows", F.transform("rows", net_supply).alias("flows"),
        is_eligible().alias("eligible"))

    # Every eligible day starts full; its closing charge decides the next top-up.
    def closing(s):
        return F.aggregate("flows", s["capacity"],
                           lambda b, x: step_after(b, x, s["capacity"]))

    days = (days.crossJoin(scenario_blocks(scenarios))
            .withColumn("closing", F.when(F.col("eligible"), F.transform("scenarios", closing)))
            .withColumn("previous", before_day("closing")))
    if together:
        days = days.withColumns(together).hint("rebalance", *together)

    expanded = days.select("site_id", "date", "eligible", "rows", "flows", "previous",
                           F.posexplode("scenarios").alias("i", "s"))
    capacity = F.col("s.capacity")
    expanded = expanded.select(
        "site_id", "date", "eligible", "rows", F.col("s.scenario").alias("scenario"),
        (capacity - F.coalesce(F.col("previous")[F.col("i")], F.col("s.initial_charge")))
        .alias("day_topup"),
        charges_after_steps(F.col("flows"), capacity, capacity).alias("charges"))
    slots = (expanded.select("site_id", "date", "eligible", "scenario", "day_topup", "charges",
                             F.posexplode("rows").alias("k", "packed_slot"))
             .select("site_id", "date", "eligible", "scenario", "day_topup", "packed_slot.*",
                     F.col("charges")[F.col("k")].alias("charge_before"),
                     F.col("charges")[F.col("k") + 1].alias("charge_after")))

    topup = F.when(at_midnight(), F.col("day_topup")).otherwise(F.lit(0.0))
    supply = F.col("electric_generation") - F.col("electric_consumption")
    residual = F.col("charge_before") + supply - F.col("charge_after")
    hypo_export = F.when(residual > 0, residual).otherwise(F.lit(0.0))
    hypo_import = F.when(residual < 0, -residual).otherwise(F.lit(0.0))
    hypo_imp_value = (topup * F.lit(topup_price)
                      + (F.col("electric_import_fixed_charge")
                         + hypo_import * F.col("electric_import_charge_per_kwh")))
    hypo_exp_value = hypo_export * F.col("electric_export_credit_per_kwh")
    hypo = {
        "hypo_electric_import_battery_topup": topup,
        "hypo_electric_generation_less_consumption_before_battery": supply,
        "hypo_battery_charge_before": F.col("charge_before"),
        "hypo_electric_generation_less_consumption_after_battery": residual,
        "hypo_battery_charge_after": F.col("charge_after"),
        "hypo_electric_export": hypo_export,
        "hypo_electric_import": hypo_import,
        "hypo_value_gbp_electric_import": hypo_imp_value,
        "hypo_value_gbp_electric_export": hypo_exp_value,
        "hypo_value_gbp_electric_import_less_export": hypo_imp_value - hypo_exp_value,
    }
    actual = actual_value_columns()
    if "gas" not in carried:
        del actual["value_gbp_gas"]
    return slots.select(
        *carried, "scenario", *[e.alias(name) for name, e in actual.items()],
        *[F.when(F.col("eligible"), e).alias(name) for name, e in hypo.items()])


def battery_day(flows: Column, capacity: Column, opening: Column) -> Column:
    """Run one day's ordered flows through a battery that starts with ``opening``, and add them up."""
    zero = F.lit(0.0)
    start = F.struct(opening.alias("charge"), opening.alias("lowest"), zero.alias("given"),
                     zero.alias("imported"), zero.alias("exported"))

    def step(day, flow):
        after = step_after(day["charge"], flow, capacity)
        residual = day["charge"] + flow - after
        return F.struct(
            after.alias("charge"), F.least(day["lowest"], after).alias("lowest"),
            (day["given"] + F.greatest(zero, day["charge"] - after)).alias("given"),
            (day["imported"] + F.greatest(zero, -residual)).alias("imported"),
            (day["exported"] + F.greatest(zero, residual)).alias("exported"))

    return F.aggregate(flows, start, step)


def daily_results(tariffed: DataFrame, scenarios: DataFrame, excluded: DataFrame,
                  topup_price: float = TOPUP_PRICE_GBP_PER_KWH) -> DataFrame:
    """The slots of ``evaluate_scenarios`` added up by site, day and scenario.

    Columns that the final table has too keep their names. ``hypo_battery_charge_after``
    is the closing charge, ``discharged_kwh`` what the battery gave, and ``emptied`` tells
    whether it ran empty. ``hypo_*`` and these two are NULL on days that are not eligible,
    and money is NULL on days without rates, which hold for whole days.
    """
    net = "value_gbp_electric_import_less_export"
    actual = actual_value_columns()[net]
    flow = F.struct("start_time", (F.col("electric_generation")
                                   - F.col("electric_consumption")).alias("flow"))
    days = tariffed.groupBy("site_id", "date").agg(
        F.sort_array(F.collect_list(flow)).alias("slots"), *eligibility_facts(),
        F.count_if(at_midnight()).alias("topups"),
        F.when(F.count(actual) == F.count(F.lit(1)), F.sum(actual)).alias(net),
        F.sum("electric_import").alias("electric_import"),
        F.sum("electric_export").alias("electric_export"),
        F.sum("electric_import_fixed_charge").alias("fixed"),
        F.max("electric_import_charge_per_kwh").alias("rate"),
        F.max("electric_export_credit_per_kwh").alias("credit"))
    totals = F.transform("scenarios", lambda s: battery_day(F.col("slots.flow"), s["capacity"], s["capacity"]))
    days = (exclusion_flags(days, excluded).crossJoin(scenario_blocks(scenarios))
            .withColumn("totals", F.when(is_eligible(), totals))
            .drop("slots", "gen", "missing", "excluded")
            .withColumn("closing", F.col("totals.charge"))
            .withColumn("previous", before_day("closing")))
    rows = days.select("*", F.posexplode("scenarios").alias("i", "s")).withColumn(
        "day", F.col("totals")[F.col("i")])
    charged = F.col("s.capacity") - F.coalesce(F.col("previous")[F.col("i")], F.col("s.initial_charge"))
    topup = F.when(F.col("day").isNotNull(), charged * F.col("topups"))
    cost = (topup * F.lit(topup_price) + F.col("fixed") + F.col("day.imported") * F.col("rate")
            - F.col("day.exported") * F.col("credit"))
    return rows.select(
        "site_id", "date", F.trunc("date", "month").alias("month"), "s.scenario",
        "electric_import", "electric_export", net,
        topup.alias("hypo_electric_import_battery_topup"),
        F.col("day.charge").alias("hypo_battery_charge_after"),
        F.col("day.imported").alias("hypo_electric_import"),
        F.col("day.exported").alias("hypo_electric_export"),
        F.col("day.given").alias("discharged_kwh"), (F.col("day.lowest") == 0).alias("emptied"),
        cost.alias("hypo_value_gbp_electric_import_less_export"))
