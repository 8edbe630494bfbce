"""Streaming and incremental jobs over whole tables equal their batch rebuilds.

Each stream drains a folder's feed with ``availableNow`` and merges every
micro-batch; each incremental job replays downloads month by month of fetch.
Whatever the batching, the maintained table must equal the one built in a
single batch pass, and the daily and monthly totals must equal a brute-force
pandas computation over the raw rows.
"""

from __future__ import annotations

import pandas as pd
import pytest

from gridtally import streaming
from gridtally.plans import battery, incremental, published, quantities
from tests.compare import diff, rows_of_spark
from tests.conftest import data_root
from tests.test_reports import check, raw, wall_clock_meter

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request):
    return str(data_root() / request.param)


def same_rows(got, expected):
    columns = got.columns
    problems = diff(rows_of_spark(got), rows_of_spark(expected.select(*columns)), columns)
    assert not problems, problems


def test_stream_meter_slots_equal_batch(spark, data_dir):
    same_rows(streaming.stream_meter_slots(spark, data_dir),
              quantities.normalize_meter(spark, data_dir))


def test_upsert_late_meter_readings_equal_batch(spark, data_dir):
    same_rows(incremental.upsert_late_meter_readings(spark, data_dir),
              quantities.normalize_meter(spark, data_dir))


def test_stream_quantities_equal_batch(spark, data_dir):
    same_rows(streaming.stream_quantities(spark, data_dir),
              quantities.combine_quantities(spark, data_dir))


def test_refresh_late_site_days_equals_full_build(spark):
    data_dir = str(data_root() / "sf0.001")
    same_rows(published.refresh_late_site_days(spark, data_dir),
              battery.evaluate_scenarios(spark, data_dir))


def test_stream_solar_daily_totals(spark, data_dir):
    folder = data_dir.rsplit("/", 1)[-1]
    solar = raw(folder, "solar_readings")
    shaped = solar["timeStr"].str.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}").fillna(False)
    solar["reading_time"] = pd.to_datetime(solar["timeStr"].where(shaped),
                                           format="%Y-%m-%d %H:%M:%S", errors="coerce")
    valid = solar[solar["reading_time"].notna() & solar["eToday"].notna()].copy()
    valid["date"] = valid["reading_time"].dt.date
    expected = (valid.groupby(["site_id", "date"])
                .agg(daily_kwh=("eToday", "max"), first_reading=("reading_time", "min"),
                     last_reading=("reading_time", "max")).reset_index())
    check(streaming.stream_solar_daily_totals(spark, data_dir), expected)


def test_stream_monthly_export_totals(spark, data_dir):
    folder = data_dir.rsplit("/", 1)[-1]
    meter = wall_clock_meter(folder)
    exports = meter[meter["type"] == "electric_export"]
    slots = exports.groupby(["site_id", "slot_label"])["value"].min().reset_index()
    slots["month"] = slots["slot_label"].dt.to_period("M").dt.start_time.dt.date
    expected = (slots.groupby(["site_id", "month"])
                .agg(export_kwh=("value", "sum"), slots=("value", "size")).reset_index())
    check(streaming.stream_monthly_export_totals(spark, data_dir), expected)
