"""Forecasts are held against the weeks they didn't see, and repaired gaps against a plain loop."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridtally.operators.forecast import forecast_slots
from gridtally.operators.repair import all_slots, repair_gaps
from gridtally.plans.planning import FORECAST_DAYS, forecast_consumption, panel_savings
from gridtally.plans.quantities import combine_quantities
from gridtally.session import job_dir
from gridtally.sources.schemas import SITES

SLOTS = "site_id long, start_time timestamp_ntz, date date, electric_import double, electric_export double, gas double"
HALF_HOUR = dt.timedelta(minutes=30)


def test_forecast_beats_repeating_the_last_weeks(spark, smoke_dir):
    rows = forecast_consumption(spark, smoke_dir).collect()
    assert rows and len({(r.site_id, r.start_time) for r in rows}) == len(rows)
    sites = {r.site_id for r in rows}
    assert len(rows) == len(sites) * FORECAST_DAYS * 48
    assert all(r.low_kwh <= r.forecast_kwh <= r.high_kwh for r in rows)
    known = [r for r in rows if r.actual_kwh is not None]
    assert 0.65 <= sum(r.low_kwh <= r.actual_kwh <= r.high_kwh for r in known) / len(known) <= 0.95

    used = {(r.site_id, r.start_time): r.electric_consumption for r in combine_quantities(spark, smoke_dir).collect()}
    pairs = [(r, used.get((r.site_id, r.start_time - dt.timedelta(days=28)))) for r in known]
    pairs = [(r, before) for r, before in pairs if before is not None]
    error = sum(abs(r.actual_kwh - r.forecast_kwh) for r, _ in pairs)
    assert error <= 0.8 * sum(abs(r.actual_kwh - before) for r, before in pairs)

    coming = spark.read.parquet(f"{job_dir(spark, 'forecast_consumption', smoke_dir)}/next")
    first = {r.site_id: r.first for r in coming.groupBy("site_id").agg(F.min("start_time").alias("first")).collect()}
    last = {}
    for (site, at), kwh in used.items():
        if kwh is not None:
            last[site] = max(last.get(site, at), at)
    assert {s: at.date() for s, at in first.items()} == {s: at.date() + dt.timedelta(days=1) for s, at in last.items()}


def test_forecast_uses_only_earlier_days_and_fills_half_hours_never_seen(spark):
    start = dt.date(2025, 3, 1)
    at = lambda days, hour: dt.datetime.combine(start + dt.timedelta(days=days), dt.time(hour))
    # Made-up consumption: site 1 at 8:00 only, site 2 long ago, site 3 only in the days to forecast.
    rows = [(1, at(-d, 8), float(d)) for d in range(1, 4)] + [(1, at(0, 8), 99.0), (2, at(-300, 5), 7.0),
                                                              (3, at(1, 5), 1.0), (1, at(-1, 9), None)]
    used = spark.createDataFrame(rows, "site_id long, start_time timestamp_ntz, kwh double").withColumn("date", F.to_date("start_time"))
    starts = spark.createDataFrame([(s, start) for s in (1, 2, 3)], "site_id long, first date")
    got = {(r.site_id, r.start_time): r for r in forecast_slots(used, starts, 2).collect()}
    assert len(got) == 2 * 2 * 48
    assert got[1, at(0, 8)].forecast_kwh == got[1, at(1, 20)].forecast_kwh == 2.0
    assert {r.forecast_kwh for (site, _), r in got.items() if site == 2} == {7.0}
    assert forecast_slots(used.limit(0), starts, 2).count() == 0


def repaired(values, labels):
    """Values by label with short gaps filled, by looking left and right from each gap."""
    out = {}
    known = sorted(at for at, v in values.items() if v is not None)
    for at in labels:
        before, after = [k for k in known if k < at], [k for k in known if k > at]
        out[at] = (values.get(at), False)
        if values.get(at) is None and before and after and after[0] - before[-1] <= 5 * HALF_HOUR:
            a, b = before[-1], after[0]
            out[at] = (values[a] + (values[b] - values[a]) * ((at - a) / (b - a)), True)
    return out


def test_gaps_match_a_plain_loop_across_midnight_and_clock_changes(spark):
    random.seed(5)
    # Made-up site in a zone whose clocks skip 01:00 to 02:00 on 30 March.
    sites = spark.createDataFrame([(1, "0", "A", "R01", "Europe/London", None, 4.0, True)], SITES)
    first = dt.datetime(2025, 3, 28)
    every = [first + HALF_HOUR * n for n in range(5 * 48)]
    skipped = {dt.datetime(2025, 3, 30, 1), dt.datetime(2025, 3, 30, 1, 30)}
    away = dt.date(2025, 3, 31)  # a whole day without rows stays absent
    rows = [(1, at, at.date(), *(random.random() if random.random() > 0.4 else None for _ in range(3)))
            for at in every if at not in skipped and at.date() != away and random.random() > 0.3]
    got = {r.start_time: r for r in repair_gaps(all_slots(spark.createDataFrame(rows, SLOTS), sites)).collect()}
    labels = [at for at in every if at not in skipped and at.date() != away]
    assert sorted(got) == labels
    for place, channel in enumerate(("electric_import", "electric_export", "gas"), 3):
        want = repaired({r[1]: r[place] for r in rows}, labels)
        assert any(estimated for _, estimated in want.values())
        for at in labels:
            value, estimated = want[at]
            assert got[at][channel] == (None if value is None else pytest.approx(value))
            assert got[at][f"{channel.removeprefix('electric_')}_estimated"] == estimated


def test_panels_save_by_own_use_and_exports(spark, smoke_dir):
    rows = panel_savings(spark, smoke_dir).collect()
    assert rows and all(r.saving_gbp == pytest.approx(r.own_use_gbp + r.export_gbp) for r in rows)
