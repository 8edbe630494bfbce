"""The published scenario table after corrections, against one built anew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtally.plans import published
from gridtally.plans.inputs import Feeds
from gridtally.sources import versions
from gridtally.sources.schemas import BATTERY_SCENARIOS, EXCLUDED_DAYS, FINAL_COLUMNS, METER_READINGS, SITES, SOLAR_READINGS, TARIFF_CHANGES
from tests.compare import diff, rows_of_spark

DAYS = [dt.date(2025, 3, 29) + dt.timedelta(days=d) for d in range(6)]


def inputs(spark):
    """Three invented sites over six days, two of them in the same region."""
    noon = dt.datetime(2025, 4, 10, 12)
    solar, meter = [], []
    for site in (1, 2, 3):
        for n, day in enumerate(DAYS):
            for hour in (7, 10, 13, 17):
                solar.append((site, f"{day} {hour:02d}:10:00", (hour - 6) * (0.4 + 0.3 * ((n + site) % 3)), 1.0, "S", noon))
            for slot in range(48):
                start = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=30 * slot)
                meter.append((site, start, "electric_import", 0.1 * ((slot + n + site) % 5), noon))
                meter.append((site, start, "electric_export", 0.2 * (slot % 2) if 14 < slot < 34 else 0.0, noon))
    first = dt.date(2025, 1, 1)
    rates = [(i, region, label, first, 0.5, 0.2 + 0.1 * i, 1) for i, (region, label) in enumerate(
        (r, lab) for r in ("A", "B") for lab in ("electricity import", "electricity export", "gas"))]
    tables = {
        "sites": ([(s, "0", "S", "AAB"[s - 1], "UTC", None, 4.0, False) for s in (1, 2, 3)], SITES),
        "solar_readings": (solar, SOLAR_READINGS), "meter_readings": (meter, METER_READINGS),
        "tariff_changes": (rates, TARIFF_CHANGES),
        "excluded_days": ([(1, None, DAYS[4], "fleet")], EXCLUDED_DAYS),
        "battery_scenarios": ([(1, 0.0, 0.0), (2, 5.0, 2.0), (3, -1.0, 0.0)], BATTERY_SCENARIOS),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}


def add(spark, tables, name, *rows):
    return {**tables, name: tables[name].unionByName(spark.createDataFrame(list(rows), tables[name].schema))}


CORRECTIONS = {
    "rate": lambda spark, t: add(spark, t, "tariff_changes", (90, "A", "electricity import", DAYS[2], 0.9, 0.7, 1)),
    "excluded day": lambda spark, t: add(spark, t, "excluded_days", (9, 2, DAYS[1], "one site")),
    "day no longer excluded": lambda spark, t: {**t, "excluded_days": t["excluded_days"].limit(0)},
    "new battery": lambda spark, t: add(spark, t, "battery_scenarios", (7, 2.5, 1.0)),
    "battery gone": lambda spark, t: {**t, "battery_scenarios": t["battery_scenarios"].where("scenario_id <> 1")},
    "site's clock": lambda spark, t: {**t, "sites": t["sites"].withColumn(
        "source_tz", F.when(F.col("site_id") == 2, "Europe/London").otherwise(F.col("source_tz")))},
    "site registered late": lambda spark, t: add(spark, t, "sites", (4, "0", "S", "A", "UTC", None, 4.0, False)),
    "late reading": lambda spark, t: add(spark, t, "meter_readings",
                                         (1, dt.datetime(2025, 3, 30, 9), "electric_import", 0.0, dt.datetime(2025, 5, 1))),
}


def same_as_built_anew(feeds, path):
    got = published.read_published(feeds, path)
    want = published.final_table(feeds, feeds.solar, feeds.meter).select(*FINAL_COLUMNS)
    return not diff(rows_of_spark(got), rows_of_spark(want), FINAL_COLUMNS)


@pytest.mark.parametrize("correction", CORRECTIONS)
def test_refreshed_table_equals_one_built_anew(spark, scratch, correction):
    tables = inputs(spark)
    if correction == "site registered late":  # its readings were there before
        mine = [t.where("site_id = 3").withColumn("site_id", F.lit(4).cast("long")) for t in (tables["solar_readings"], tables["meter_readings"])]
        tables["solar_readings"], tables["meter_readings"] = (
            tables[n].unionByName(m) for n, m in zip(("solar_readings", "meter_readings"), mine))
    published.publish(Feeds(spark, "", tables), scratch)
    feeds = Feeds(spark, "", CORRECTIONS[correction](spark, tables))
    published.refresh(feeds, scratch)
    assert same_as_built_anew(feeds, scratch)


def test_refresh_that_stops_while_writing_changes_nothing(spark, scratch, monkeypatch):
    tables = inputs(spark)
    feeds = Feeds(spark, "", tables)
    published.publish(feeds, scratch)
    new = Feeds(spark, "", CORRECTIONS["rate"](spark, tables))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(versions, "point_to", stop)  # all data is written, the pointer is not
        with pytest.raises(InterruptedError):
            published.refresh(new, scratch)
    assert same_as_built_anew(feeds, scratch)
    published.refresh(new, scratch)
    published.refresh(new, scratch)
    assert same_as_built_anew(new, scratch)
