"""Declared schemas of the raw feeds and reference lists.

Reading with a declared schema keeps column order and types stable whatever
the files carry, and lets the Parquet reader prune and push filters.
"""

from pyspark.sql import types as T

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("mpan", T.StringType()),
    T.StructField("inverter_sn", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("source_tz", T.StringType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("panel_kwp", T.DoubleType()),
    T.StructField("has_gas", T.BooleanType()),
])

SOLAR_READINGS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("timeStr", T.StringType()),
    T.StructField("eToday", T.DoubleType()),
    T.StructField("pac", T.DoubleType()),
    T.StructField("inverter_sn", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

METER_READINGS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

EXPORT_STATEMENTS = T.StructType([
    T.StructField("statement_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

EXCLUDED_DAYS = T.StructType([
    T.StructField("exclusion_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("reason", T.StringType()),
])

TARIFF_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("daily_charge", T.DoubleType()),
    T.StructField("charge_per_kwh", T.DoubleType()),
    T.StructField("seq", T.IntegerType()),
])

BATTERY_SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("capacity", T.DoubleType()),
    T.StructField("initial_charge", T.DoubleType()),
])

TARIFF_OFFERS = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("daily_charge", T.DoubleType()),
    T.StructField("charge_per_kwh", T.DoubleType()),
    T.StructField("export_credit_per_kwh", T.DoubleType()),
    T.StructField("seq", T.IntegerType()),
])

BATTERY_MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("capacity", T.DoubleType()),
    T.StructField("charge_kw", T.DoubleType()),
    T.StructField("discharge_kw", T.DoubleType()),
    T.StructField("round_trip_efficiency", T.DoubleType()),
    T.StructField("price_gbp", T.DoubleType()),
])

INPUT_SCHEMAS = {
    "sites": SITES,
    "solar_readings": SOLAR_READINGS,
    "meter_readings": METER_READINGS,
    "export_statements": EXPORT_STATEMENTS,
    "excluded_days": EXCLUDED_DAYS,
    "tariff_changes": TARIFF_CHANGES,
    "battery_scenarios": BATTERY_SCENARIOS,
    "tariff_offers": TARIFF_OFFERS,
    "battery_models": BATTERY_MODELS,
}

# Column order of the stage tables.
QUANTITIES_COLUMNS = [
    "site_id", "start_time", "electric_import", "electric_export", "gas", "date",
    "electric_generation", "is_generation_data_available", "electric_consumption",
    "month", "month_short", "year",
]
RATE_COLUMNS = [
    "gas_daily_charge", "gas_fixed_charge", "gas_charge_per_kwh",
    "electric_import_daily_charge", "electric_import_fixed_charge",
    "electric_import_charge_per_kwh", "electric_export_credit_per_kwh",
]
TARIFFED_COLUMNS = QUANTITIES_COLUMNS + RATE_COLUMNS
ACTUAL_VALUE_COLUMNS = [
    "value_gbp_gas", "value_gbp_electric_import", "value_gbp_electric_export",
    "value_gbp_electric_import_less_export",
]
HYPO_COLUMNS = [
    "hypo_electric_import_battery_topup",
    "hypo_electric_generation_less_consumption_before_battery",
    "hypo_battery_charge_before",
    "hypo_electric_generation_less_consumption_after_battery",
    "hypo_battery_charge_after",
    "hypo_electric_export",
    "hypo_electric_import",
    "hypo_value_gbp_electric_import",
    "hypo_value_gbp_electric_export",
    "hypo_value_gbp_electric_import_less_export",
]
FINAL_COLUMNS = TARIFFED_COLUMNS + ["scenario"] + ACTUAL_VALUE_COLUMNS + HYPO_COLUMNS
