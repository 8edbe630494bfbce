"""Resampling cumulative inverter counters into half-hour amounts."""

import pytest
from pyspark.sql import functions as F

from gridtally.operators.readings import resample_generation, valid_readings


def run(spark, readings):
    """Resample made-up inverter readings of one test site."""
    rows = [(1, t, e) for t, e in readings]
    raw = spark.createDataFrame(rows, "site_id bigint, timeStr string, eToday double")
    out = resample_generation(valid_readings(raw)).orderBy("start_time").collect()
    return {r["start_time"].strftime("%H:%M"): r["electric_generation"] for r in out}, out


def test_off_grid_readings(spark):
    gen, out = run(spark, [("2025-05-01 06:10:20", 0.0), ("2025-05-01 06:40:45", 0.6),
                           ("2025-05-01 07:10:05", 1.8), ("2025-05-01 07:30:00", 2.0)])
    assert len(out) == 48
    assert gen["06:00"] == pytest.approx(0.4)
    assert gen["06:30"] == pytest.approx(1.0)
    assert gen["07:00"] == pytest.approx(0.6)
    assert sum(gen.values()) == pytest.approx(2.0)
    assert all(v == pytest.approx(0.0) for k, v in gen.items()
               if k not in ("06:00", "06:30", "07:00"))


def test_single_reading_spreads_back_to_midnight(spark):
    gen, _ = run(spark, [("2025-05-01 12:00:00", 4.8)])
    assert all(gen[k] == pytest.approx(0.2) for k in gen if k < "12:00")
    assert all(gen[k] == pytest.approx(0.0) for k in gen if k >= "12:00")


def test_counter_dip_keeps_negative_amounts(spark):
    gen, _ = run(spark, [("2025-05-01 12:00:00", 4.8), ("2025-05-01 18:00:00", 0.0)])
    assert gen["11:30"] == pytest.approx(0.2)
    assert gen["12:00"] == pytest.approx(-0.4)
    assert gen["18:00"] == pytest.approx(0.4)
    assert sum(gen.values()) == pytest.approx(4.8)


def test_minute_zero_is_pinned_and_repeats_do_not_matter(spark):
    base = [("2025-05-01 00:00:30", 0.7), ("2025-05-01 09:00:00", 1.0),
            ("2025-05-01 09:00:40", 1.2), ("2025-05-01 15:00:00", 3.0)]
    gen, out = run(spark, base)
    gen2, _ = run(spark, base + base + [("N/A", 9.0), ("2025-05-01 10:00:00", None)])
    assert gen == gen2
    assert len(out) == 48
    # The 09:00 minute takes its latest reading (1.2); minute 0 is 0.0.
    assert sum(v for k, v in gen.items() if k < "09:00") == pytest.approx(1.2)
    assert sum(gen.values()) == pytest.approx(3.0)


def test_days_are_separate(spark):
    raw = spark.createDataFrame(
        [(1, "2025-05-01 12:00:00", 4.8), (1, "2025-05-02 06:00:00", 1.0),
         (2, "2025-05-01 12:00:00", 2.4)], "site_id bigint, timeStr string, eToday double")
    out = resample_generation(valid_readings(raw))
    totals = {(r["site_id"], str(r["date"])): r["t"] for r in
              out.groupBy("site_id", "date").agg(F.sum("electric_generation").alias("t"))
              .collect()}
    assert totals[(1, "2025-05-01")] == pytest.approx(4.8)
    assert totals[(1, "2025-05-02")] == pytest.approx(1.0)
    assert totals[(2, "2025-05-01")] == pytest.approx(2.4)
