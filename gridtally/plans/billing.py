"""Jobs over tariffs, priced slots and supplier statements."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import LABEL_IMPORT, TARIFF_LABELS, TAX_MULTIPLIER
from gridtally.functions.time import month_start
from gridtally.operators import scenarios, tariffs
from gridtally.plans import stages
from gridtally.plans.inputs import Feeds
from gridtally.plans.quantities import meter_wide, quantities

# Range over which tariff coverage is checked, inclusive.
COVERAGE_START = _dt.date(2020, 1, 1)
COVERAGE_END = _dt.date(2026, 12, 31)


def tariffed(feeds: Feeds) -> DataFrame:
    return stages.attach_tariffs(quantities(feeds), feeds.sites, feeds.tariff_changes)


def priced_slots(feeds: Feeds) -> DataFrame:
    """Tariffed rows with the four actual money columns."""
    return tariffed(feeds).withColumns(scenarios.actual_value_columns())


def build_tariff_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective-dated tariff entries with ``[valid_from, valid_to)`` ranges."""
    return tariffs.tariff_dimension(Feeds(spark, data_dir).tariff_changes)


def validate_tariff_coverage(spark: SparkSession, data_dir: str,
                             start: _dt.date = COVERAGE_START,
                             end: _dt.date = COVERAGE_END) -> DataFrame:
    """Days in the checked range on which a region has no rate for a label."""
    return tariffs.tariff_gaps(Feeds(spark, data_dir).tariff_changes, start, end)


def tariff_rates_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The untaxed entry in force per site, meter day and tariff label."""
    feeds = Feeds(spark, data_dir)
    days = meter_wide(feeds).select("site_id", "date").distinct()
    joined = stages.attach_rate_periods(days, feeds.sites, feeds.tariff_changes)
    per_label = F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(f"{key}_from").alias("effective_date"),
                 F.col(f"{key}_daily").alias("daily_charge"),
                 F.col(f"{key}_rate").alias("charge_per_kwh"))
        for label, key in tariffs.LABEL_KEYS.items()])
    return joined.select("site_id", "date", F.inline(per_label))


def attach_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities with taxed gas, import and export rates by the site's region."""
    return tariffed(Feeds(spark, data_dir))


def actual_slot_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual gas, import and export money of every half-hour."""
    return priced_slots(Feeds(spark, data_dir)).select(
        "site_id", "start_time", "date", "value_gbp_gas", "value_gbp_electric_import",
        "value_gbp_electric_export", "value_gbp_electric_import_less_export")


def monthly_actual_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual monthly money per site from priced half-hours."""
    slots = priced_slots(Feeds(spark, data_dir))
    return (slots.groupBy("site_id", "month")
            .agg(F.sum("value_gbp_gas").alias("gas_gbp"),
                 F.sum("value_gbp_electric_import").alias("import_gbp"),
                 F.sum("value_gbp_electric_export").alias("export_gbp"),
                 F.sum("value_gbp_electric_import_less_export").alias("net_gbp"),
                 F.count("value_gbp_electric_import_less_export").alias("priced_slots"),
                 F.count(F.lit(1)).alias("slots")))


def tariff_period_import_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import energy and money per site for each import tariff entry applied."""
    feeds = Feeds(spark, data_dir)
    joined = stages.attach_rate_periods(quantities(feeds), feeds.sites, feeds.tariff_changes)
    rates = tariffs.taxed_rate_columns()
    rows = (joined.where(F.col("imp_rate").isNotNull())
            .withColumn("electric_import_fixed_charge", rates["electric_import_fixed_charge"])
            .withColumn("electric_import_charge_per_kwh",
                        rates["electric_import_charge_per_kwh"]))
    value = (F.col("electric_import_fixed_charge")
             + F.col("electric_import") * F.col("electric_import_charge_per_kwh"))
    return (rows.groupBy("site_id", F.col("imp_from").alias("effective_date"))
            .agg(F.countDistinct("date").alias("days"),
                 F.sum("electric_import").alias("import_kwh"),
                 F.sum(value).alias("import_gbp"),
                 F.max(F.lit(TAX_MULTIPLIER) * F.col("imp_rate")).alias("unit_rate")))


def unpriced_slots_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-days and labels with no tariff entry in force."""
    feeds = Feeds(spark, data_dir)
    days = (quantities(feeds).groupBy("site_id", "date")
            .agg(F.count(F.lit(1)).alias("slots")))
    joined = stages.attach_rate_periods(days, feeds.sites, feeds.tariff_changes)
    per_label = F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(f"{key}_from").alias("entry"))
        for label, key in tariffs.LABEL_KEYS.items()])
    return (joined.select("site_id", "date", "region_code", "slots", F.inline(per_label))
            .where(F.col("entry").isNull())
            .select("site_id", "date", "label", "region_code", "slots"))


# Statements ---------------------------------------------------------------

def latest_statements(statements: DataFrame) -> DataFrame:
    """One stated value per site and month: latest ``issued_at``, then highest id."""
    return (statements.groupBy("site_id", "month")
            .agg(F.max(F.struct("issued_at", "statement_id", "value")).alias("s"))
            .select("site_id", "month", F.col("s.value").alias("value")))


def measured_monthly_exports(labelled_meter: DataFrame) -> DataFrame:
    """Raw export per site and month, every row counted, NULL as 0."""
    return (labelled_meter.where(F.col("type") == "electric_export")
            .groupBy("site_id", month_start("date").alias("month"))
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_api")))


def review_monthly_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated against measured monthly export per site; shortfall = stated - measured."""
    feeds = Feeds(spark, data_dir)
    stated = latest_statements(feeds.statements)
    measured = measured_monthly_exports(feeds.labelled_meter)
    return (stated.join(measured, ["site_id", "month"], "full")
            .select("site_id", "month", "value", "value_api",
                    (F.col("value") - F.col("value_api")).alias("value_api_shortfall")))


def statement_shortfall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: months compared, total shortfall and the worst month."""
    review = review_monthly_exports(spark, data_dir).where(
        F.col("value_api_shortfall").isNotNull())
    # Largest absolute shortfall; ties go to the earlier month.
    worst = F.max(F.struct(F.abs("value_api_shortfall").alias("a"),
                           (-F.unix_date("month")).alias("neg_day"),
                           F.col("month").alias("month"),
                           F.col("value_api_shortfall").alias("s")))
    return (review.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("months"),
                 F.sum("value_api_shortfall").alias("total_shortfall"), worst.alias("w"))
            .select("site_id", "months", "total_shortfall",
                    F.col("w.month").alias("worst_month"),
                    F.col("w.s").alias("worst_shortfall")))


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements restated for the same site and month, and how far the figure moved."""
    st = Feeds(spark, data_dir).statements
    first = F.min(F.struct("issued_at", "statement_id", "value"))
    last = F.max(F.struct("issued_at", "statement_id", "value"))
    return (st.groupBy("site_id", "month")
            .agg(F.count(F.lit(1)).alias("statements"), first.alias("f"), last.alias("l"))
            .where(F.col("statements") > 1)
            .select("site_id", "month", "statements",
                    F.col("f.value").alias("first_value"),
                    F.col("l.value").alias("last_value"),
                    (F.col("l.value") - F.col("f.value")).alias("change")))
