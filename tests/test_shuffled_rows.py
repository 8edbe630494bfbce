"""What is shuffled for the study's tables: packed days and plain amounts, not finished rows."""

import datetime as dt

from pyspark.sql import functions as F

from gridtally.operators import metering
from gridtally.plans import published, stages
from gridtally.sources.schemas import (
    BATTERY_SCENARIOS,
    EXCLUDED_DAYS,
    METER_READINGS,
    SITES,
    SOLAR_READINGS,
    TARIFFED_COLUMNS,
)

DAY = dt.date(2025, 3, 3)


def below_rebalance(rows):
    """The part of the optimised plan that runs before rows are brought together."""
    return rows._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")[1]


def test_scenarios_are_expanded_after_the_shuffle(spark):
    kinds = {"site_id": "long", "start_time": "timestamp_ntz", "date": "date", "month": "date",
             "is_generation_data_available": "int", "month_short": "int", "year": "int"}
    slots = spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'double')}" for c in TARIFFED_COLUMNS))
    final = stages.evaluate_scenarios(slots, spark.createDataFrame([], BATTERY_SCENARIOS),
                                      spark.createDataFrame([], EXCLUDED_DAYS), together={"month": F.trunc("date", "month")})
    assert final.count() == 0
    # A plan lists its last steps first.
    above, below = final._jdf.queryExecution().analyzed().toString().split("RebalancePartitions")
    assert "posexplode" in above and "posexplode" not in below


def test_quantities_are_shuffled_without_derived_columns(spark):
    # Made-up readings of one site for the test.
    noon = dt.datetime(2025, 4, 1, 12)
    solar = spark.createDataFrame([(1, f"{DAY} 12:00:00", 2.0, 1.0, "S", noon)], SOLAR_READINGS)
    meter = spark.createDataFrame([(1, dt.datetime(2025, 3, 3, 9), "electric_import", 1.0, noon)], METER_READINGS)
    sites = spark.createDataFrame([(1, "0", "S", "A", "UTC", None, 4.0, False)], SITES)
    rows = stages.combine_quantities(solar, meter, sites, together=True)
    assert "electric_consumption" not in below_rebalance(rows)
    assert sorted(rows.collect()) == sorted(stages.combine_quantities(solar, meter, sites).collect())


def test_repeated_meter_rows_are_found_from_counted_slots(spark):
    # Made-up readings of one site for the test, with a type that no channel has.
    at, later = dt.datetime(2025, 3, 3, 9), dt.datetime(2025, 3, 3, 10)
    meter = spark.createDataFrame([(1, at, "gas", 1.0, at), (1, at, "gas", None, at), (1, at, "electric_import", 1.0, at),
                                   (1, later, "water", 1.0, at), (1, later, "water", 1.0, at)], METER_READINGS)
    labelled = metering.label_meter_rows(meter, spark.createDataFrame([(1, "UTC")], "site_id long, source_tz string"))
    counted = metering.normalize_meter(labelled, counted=True)
    assert {tuple(r) for r in metering.repeated_rows(labelled, counted).collect()} == {(1, at, "gas", 2), (1, later, "water", 2)}


def test_rows_on_listed_days_are_found_without_shuffling_them(spark):
    days = [DAY + dt.timedelta(days=d) for d in range(60)]
    rows = spark.createDataFrame([(s, d) for s in (1, 2) for d in days], "site_id long, date date")
    listed = rows.where((F.col("site_id") == 1) & (F.dayofmonth("date") % 7 == 3))
    months = published.by_month(listed)
    on, off = (published.on_days(rows, months, listed=x) for x in (True, False))
    assert sorted(on.collect()) == sorted(listed.collect())
    assert sorted(off.collect()) == sorted(rows.exceptAll(listed).collect())
    assert months.count() == 2
