"""Work on the readings is dealt over more tasks as the tables grow."""

import datetime as dt

import pytest

from gridtally.operators import metering, readings, spreading
from gridtally.plans import ingest
from gridtally.sources.schemas import METER_READINGS


def test_tasks_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10)
    assert spreading.tasks_for(spark.range(95), spark.range(6)) == 11
    assert spreading.tasks_for(spark.range(0)) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("plan", [
    lambda meter, sites: metering.normalize_meter(metering.label_meter_rows(meter, sites), 7),
    lambda meter, sites: metering.dedupe_meter_readings(metering.label_meter_rows(meter, sites), 7),
    lambda meter, sites: ingest.clean_meter(meter.selectExpr("*", "string(null) AS reason"), sites, 7)])
def test_meter_rows_are_grouped_in_the_given_tasks(spark, plan):
    # Made-up readings of one site for the test.
    start = dt.datetime(2025, 1, 1)
    meter = spark.createDataFrame([(1, start + dt.timedelta(hours=i), "gas", 1.0, start) for i in range(500)] * 2,
                                  METER_READINGS)
    rows = plan(meter, spark.createDataFrame([(1, "UTC")], "site_id long, source_tz string"))
    assert rows.rdd.getNumPartitions() == 7 and rows.count() == 500


def test_inverter_rows_are_grouped_in_the_given_tasks(spark):
    # Made-up readings of one site for the test.
    solar = spark.createDataFrame([(1, f"2025-01-{d:02} 12:00:00", 2.0) for d in range(1, 31)],
                                  "site_id long, timeStr string, eToday double")
    slots = readings.resample_generation(readings.valid_readings(solar), tasks=7)
    assert slots.rdd.getNumPartitions() == 7 and slots.count() == 30 * 48
