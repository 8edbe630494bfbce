"""Streams and incremental merges end equal to a full rebuild, across restarts."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridtally.operators import metering, readings
from gridtally.plans.incremental import merge_meter_batches, upsert_late_meter_readings
from gridtally.sources.schemas import METER_READINGS, SITES, SOLAR_READINGS
from gridtally.sources.tables import read_table, stream_table
from gridtally.streaming import jobs, merges
from tests.compare import diff, rows_of_spark


def site_rows():
    # Made-up sites for the test.
    return [(1, "0", "A", "R01", "Europe/London", None, 4.0, True),
            (2, "0", "B", "R02", "UTC", dt.date(2025, 1, 1), None, False)]


def meter_rows(seed=3):
    """Made-up meter downloads for the test: random values, some late or revised."""
    rnd = random.Random(seed)
    rows = []
    for site in (1, 2):
        for k in range(4 * 48):
            t = dt.datetime(2025, 10, 24) + dt.timedelta(minutes=30 * k)
            for ty in ("electric_import", "electric_export", "gas"):
                v = round(rnd.random(), 3) if rnd.random() > 0.02 else None
                fetched = t + dt.timedelta(days=rnd.choice([1, 1, 1, 20]))
                rows.append((site, t, ty, v, fetched))
                if rnd.random() < 0.1:  # a re-download with a revised value
                    rows.append((site, t, ty, round(rnd.random(), 3),
                                 fetched + dt.timedelta(days=3)))
    return rows


def write_feed(spark, folder, name, rows, schema, mode):
    spark.createDataFrame(rows, schema).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def expected_slots(spark, folder):
    labelled = metering.label_meter_rows(read_table(spark, folder, "meter_readings"),
                                         read_table(spark, folder, "sites"))
    return metering.normalize_meter(labelled).select(*merges.WIDE_COLUMNS)


def test_meter_stream_survives_restart(spark, scratch):
    feed = f"{scratch}/feed"
    rows = sorted(meter_rows(), key=lambda r: r[4])
    cut = len(rows) // 2
    write_feed(spark, feed, "sites", site_rows(), SITES, "overwrite")
    write_feed(spark, feed, "meter_readings", rows[:cut], METER_READINGS, "overwrite")
    sites = read_table(spark, feed, "sites")
    target, checkpoint = f"{scratch}/slots", f"{scratch}/checkpoint"
    jobs.meter_slot_stream(spark, stream_table(spark, feed, "meter_readings", 1), sites,
                           target, checkpoint)
    # Stop, more downloads arrive (including repeats of old rows), restart.
    write_feed(spark, feed, "meter_readings", rows[cut:] + rows[:10], METER_READINGS, "append")
    jobs.meter_slot_stream(spark, stream_table(spark, feed, "meter_readings", 1), sites,
                           target, checkpoint)
    got = spark.read.parquet(target).select(*merges.WIDE_COLUMNS)
    want = expected_slots(spark, feed)
    assert not diff(rows_of_spark(got), rows_of_spark(want), got.columns)


def test_batch_merges_are_idempotent_and_resume(spark, scratch):
    feed = f"{scratch}/feed"
    write_feed(spark, feed, "sites", site_rows(), SITES, "overwrite")
    write_feed(spark, feed, "meter_readings", meter_rows(5), METER_READINGS, "overwrite")
    meter, sites = read_table(spark, feed, "meter_readings"), read_table(spark, feed, "sites")
    target, marker = f"{scratch}/slots", f"{scratch}/marker"
    merge_meter_batches(spark, meter, sites, target, marker, dt.date(2025, 10, 26))
    merge_meter_batches(spark, meter, sites, target, marker, dt.date(2025, 10, 26))
    merge_meter_batches(spark, meter, sites, target, marker)
    # Merging everything again from scratch on top changes nothing.
    merges.merge_meter_slots(spark, meter, sites, target)
    got = spark.read.parquet(target).select(*merges.WIDE_COLUMNS)
    assert not diff(rows_of_spark(got), rows_of_spark(expected_slots(spark, feed)), got.columns)


def test_second_download_of_a_day_is_merged(spark, scratch):
    feed = f"{scratch}/feed"
    morning, evening = dt.datetime(2025, 11, 1, 8), dt.datetime(2025, 11, 1, 18)
    rows = meter_rows(6)
    cut = len(rows) // 2
    at = lambda part, time: [(*r[:4], time.replace(tzinfo=r[4].tzinfo), *r[5:]) for r in part]
    target, marker = f"{scratch}/slots", f"{scratch}/marker"
    write_feed(spark, feed, "sites", site_rows(), SITES, "overwrite")
    # The third download has the time of the second.
    for part, mode in ((at(rows[:cut], morning), "overwrite"), (at(rows[cut:-9], evening), "append"),
                       (at(rows[-9:], evening), "append")):
        write_feed(spark, feed, "meter_readings", part, METER_READINGS, mode)
        merge_meter_batches(spark, read_table(spark, feed, "meter_readings"), read_table(spark, feed, "sites"),
                            target, marker)
    got = spark.read.parquet(target).select(*merges.WIDE_COLUMNS)
    assert not diff(rows_of_spark(got), rows_of_spark(expected_slots(spark, feed)), got.columns)


def test_late_row_leaves_other_buckets_unwritten(spark, scratch):
    sites = spark.createDataFrame(
        [(n, "0", "A", "R01", "UTC", None, 4.0, True) for n in range(20)], SITES)
    start, target = dt.datetime(2025, 10, 1), f"{scratch}/slots"
    row = lambda site, value: (site, start, "gas", value, start)
    merges.merge_meter_slots(spark, spark.createDataFrame(
        [row(n, 2.0) for n in range(20)], METER_READINGS), sites, target)
    files = lambda: {f for f in Path(target).rglob("*.parquet")}
    before = files()
    merges.merge_meter_slots(
        spark, spark.createDataFrame([row(3, 1.0)], METER_READINGS), sites, target)
    assert len(before) > 1 and len(before - files()) == 1


@pytest.mark.parametrize("job, table", [
    (jobs.stream_meter_slots, "meter_readings"), (upsert_late_meter_readings, "meter_readings"),
    (jobs.stream_monthly_export_totals, "meter_readings"),
    (jobs.stream_quantities, "meter_readings")])
def test_called_again_a_job_adds_what_has_arrived(spark, scratch, job, table):
    feed = f"{scratch}/feed"
    rows = sorted(meter_rows(9), key=lambda r: r[4])
    cut = len(rows) // 2
    write_feed(spark, feed, "sites", site_rows(), SITES, "overwrite")
    write_feed(spark, feed, "solar_readings", [], SOLAR_READINGS, "overwrite")
    write_feed(spark, feed, table, rows[:cut], METER_READINGS, "overwrite")
    job(spark, feed).collect()
    write_feed(spark, feed, table, rows[cut:], METER_READINGS, "append")
    got = job(spark, feed)
    whole = f"{scratch}/whole"
    write_feed(spark, whole, "sites", site_rows(), SITES, "overwrite")
    write_feed(spark, whole, "solar_readings", [], SOLAR_READINGS, "overwrite")
    write_feed(spark, whole, table, rows, METER_READINGS, "overwrite")
    assert not diff(rows_of_spark(got), rows_of_spark(job(spark, whole)), got.columns)


def test_solar_daily_stream(spark, scratch):
    feed = f"{scratch}/feed"
    rnd = random.Random(11)
    rows = []
    for d in range(3):
        e = 0.0
        for k in range(60):
            e = round(e + rnd.random() * 0.2, 1)
            t = dt.datetime(2025, 6, 1 + d, 6) + dt.timedelta(minutes=5 * k, seconds=rnd.randint(0, 59))
            rows.append((1, t.strftime("%Y-%m-%d %H:%M:%S"), e, 100.0, "X",
                         dt.datetime(2025, 6, 2 + d + rnd.choice([0, 0, 9]))))
    rows.append((1, "N/A", 3.0, None, "X", dt.datetime(2025, 6, 5)))  # made-up bad row
    write_feed(spark, feed, "solar_readings", rows[:100], SOLAR_READINGS, "overwrite")
    target, checkpoint = f"{scratch}/daily", f"{scratch}/cp"
    jobs.solar_daily_stream(spark, stream_table(spark, feed, "solar_readings"), target, checkpoint)
    write_feed(spark, feed, "solar_readings", rows[100:], SOLAR_READINGS, "append")
    jobs.solar_daily_stream(spark, stream_table(spark, feed, "solar_readings"), target, checkpoint)
    got = spark.read.parquet(target).select("site_id", "date", "daily_kwh")
    want = (readings.daily_counter_max(readings.valid_readings(read_table(spark, feed,
                                                                          "solar_readings")))
            .select("site_id", "date", F.col("daily_max").alias("daily_kwh")))
    assert not diff(rows_of_spark(got), rows_of_spark(want), got.columns)
