"""Tariff lookup, the three-day bill and the monthly reconciliation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtally.operators.tariffs import rate_periods, tariff_dimension, tariff_gaps
from gridtally.plans import stages
from gridtally.operators.scenarios import daily_results
from gridtally.plans.battery import savings_by_site
from gridtally.plans.billing import latest_statements
from gridtally.sources.schemas import QUANTITIES_COLUMNS, TARIFF_CHANGES

# Made-up rates for the test (label, effective date, daily charge, charge per kWh), GBP before tax.
IMPORT_RATES = [
    ("electricity import", "2020-01-01", 0.40, 0.20),
    ("electricity import", "2025-04-01", 0.60, 0.30),
    ("electricity import", "2026-01-01", 0.62, 0.35),
]
TARIFFS = [*IMPORT_RATES, ("electricity export", "2020-01-01", 0.0, 0.10),
           ("gas", "2020-01-01", 0.20, 0.05)]


def changes(spark, rows=TARIFFS, region="R01"):
    data = [(i + 1, region, label, dt.date.fromisoformat(d), dc, r, 1)
            for i, (label, d, dc, r) in enumerate(rows)]
    return spark.createDataFrame(data, TARIFF_CHANGES)


def sites(spark):
    # A made-up site for the test.
    return spark.createDataFrame(
        [(1, "0", "X", "R01", "UTC", None, 4.0, True)],
        "site_id bigint, mpan string, inverter_sn string, region_code string, "
        "source_tz string, commissioned_on date, panel_kwp double, has_gas boolean")


def test_rates_in_force(spark):
    periods = rate_periods(tariff_dimension(changes(spark))).collect()

    def import_rate(day):
        for p in periods:
            if p["period_from"] <= day and (p["period_to"] is None or day < p["period_to"]):
                return p["imp_rate"]
        return None

    assert import_rate(dt.date(2025, 3, 31)) == 0.20
    assert import_rate(dt.date(2025, 4, 1)) == 0.30
    assert import_rate(dt.date(2030, 1, 1)) == 0.35
    assert import_rate(dt.date(2019, 12, 31)) is None


def test_corrected_entry_wins_and_order_does_not_matter(spark):
    rows = [(2, "R01", "gas", dt.date(2025, 1, 1), 0.5, 0.9, 2),
            (1, "R01", "gas", dt.date(2025, 1, 1), 0.3, 0.1, 1),
            (3, "R01", "gas", dt.date(2024, 1, 1), 0.2, 0.2, 1)]
    dim = tariff_dimension(spark.createDataFrame(rows, TARIFF_CHANGES)).orderBy("valid_from")
    got = [(r["valid_from"], r["valid_to"], r["charge_per_kwh"]) for r in dim.collect()]
    assert got == [(dt.date(2024, 1, 1), dt.date(2025, 1, 1), 0.2),
                   (dt.date(2025, 1, 1), None, 0.9)]


def test_tariff_gaps(spark):
    late_export = [("electricity export", "2025-02-15", 0.0, 0.1)]
    gaps = tariff_gaps(changes(spark, IMPORT_RATES + late_export),
                       dt.date(2025, 2, 10), dt.date(2025, 2, 20))
    by_label = {}
    for r in gaps.collect():
        by_label.setdefault(r["label"], []).append(r["date"])
    assert sorted(by_label["electricity export"]) == [dt.date(2025, 2, d) for d in range(10, 15)]
    assert len(by_label["gas"]) == 11
    assert "electricity import" not in by_label
    with pytest.raises(ValueError):
        tariff_gaps(changes(spark), dt.date(2025, 2, 2), dt.date(2025, 2, 1))


def three_day_quantities(spark):
    rows = []
    for day, evening in [("2025-03-29", 4.0), ("2025-03-30", 4.0), ("2025-04-01", 6.0)]:
        d = dt.date.fromisoformat(day)
        for k in range(48):
            t = dt.datetime.combine(d, dt.time()) + dt.timedelta(minutes=30 * k)
            imp = {14: 2.0, 24: 0.5, 36: evening}.get(k, 0.0)
            exp = 3.0 if k == 24 else 0.0
            rows.append((1, t, imp, exp, None, d, 0.0, 1, imp + 0.0 - exp,
                         d.replace(day=1), d.month, d.year))
    schema = ("site_id bigint, start_time timestamp_ntz, electric_import double, "
              "electric_export double, gas double, date date, electric_generation double, "
              "is_generation_data_available int, electric_consumption double, month date, "
              "month_short int, year int")
    return spark.createDataFrame(rows, schema).select(*QUANTITIES_COLUMNS)


def test_three_day_bill(spark):
    tariffed = stages.attach_tariffs(three_day_quantities(spark), sites(spark), changes(spark))
    scenarios = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 0.0), (3, 5.0, 6.0)],
                                      "scenario_id int, capacity double, initial_charge double")
    excluded = spark.createDataFrame([(1, None, dt.date(2025, 3, 30), "bad data")],
                                     "exclusion_id bigint, site_id bigint, date date, reason string")
    final = stages.evaluate_scenarios(tariffed, scenarios, excluded).cache()
    assert final.select("scenario").distinct().count() == 2
    daily = {(r["scenario"], str(r["date"])): r for r in final.groupBy("scenario", "date").agg(
        F.sum("value_gbp_electric_import_less_export").alias("actual"),
        F.sum("hypo_value_gbp_electric_import_less_export").alias("hypo"),
        F.sum("hypo_electric_import_battery_topup").alias("topup"),
        F.max_by("hypo_battery_charge_after", "start_time").alias("closing")).collect()}
    assert daily[("0 kWh battery", "2025-03-29")]["actual"] == pytest.approx(1.485)
    assert daily[("0 kWh battery", "2025-03-29")]["hypo"] == pytest.approx(1.43)
    assert daily[("5 kWh battery", "2025-03-29")]["hypo"] == pytest.approx(0.72)
    assert daily[("5 kWh battery", "2025-03-29")]["topup"] == pytest.approx(5.0)
    assert daily[("5 kWh battery", "2025-03-29")]["closing"] == pytest.approx(1.0)
    assert daily[("5 kWh battery", "2025-03-30")]["hypo"] is None
    assert daily[("5 kWh battery", "2025-03-30")]["actual"] == pytest.approx(1.485)
    assert daily[("5 kWh battery", "2025-04-01")]["topup"] == pytest.approx(4.0)
    assert daily[("5 kWh battery", "2025-04-01")]["actual"] == pytest.approx(3.0075)
    assert daily[("5 kWh battery", "2025-04-01")]["hypo"] == pytest.approx(1.175)
    assert daily[("0 kWh battery", "2025-04-01")]["hypo"] == pytest.approx(2.90)
    savings = {r["scenario"]: r["saving_gbp"] for r in savings_by_site(final).collect()}
    assert savings["0 kWh battery"] == pytest.approx(0.1625)
    assert savings["5 kWh battery"] == pytest.approx(2.5975)


def test_statement_restated_latest_wins(spark):
    rows = [(1, 1, dt.date(2025, 3, 1), 10.0, dt.datetime(2025, 4, 1), None),
            (2, 1, dt.date(2025, 3, 1), 12.0, dt.datetime(2025, 4, 9), "restated"),
            (3, 1, dt.date(2025, 4, 1), None, dt.datetime(2025, 5, 1), None)]
    st = spark.createDataFrame(rows, "statement_id bigint, site_id bigint, month date, "
                               "value double, issued_at timestamp, note string")
    got = {str(r["month"]): r["value"] for r in latest_statements(st).collect()}
    assert got == {"2025-03-01": 12.0, "2025-04-01": None}


def test_scenarios_beyond_one_block(spark):
    tariffed = stages.attach_tariffs(three_day_quantities(spark), sites(spark), changes(spark))
    count = 1001
    many = spark.range(count).selectExpr("cast(id as int) scenario_id", "id / 100.0D capacity",
                                         "0.0D initial_charge")
    none = spark.createDataFrame([], "exclusion_id bigint, site_id bigint, date date, reason string")
    savings = savings_by_site(stages.evaluate_scenarios(tariffed, many, none)).collect()
    assert len(savings) == count
    one = savings_by_site(stages.evaluate_scenarios(tariffed, many.where("capacity = 5"), none)).first()
    assert one["saving_gbp"] == pytest.approx(
        next(r["saving_gbp"] for r in savings if r["scenario"] == "5 kWh battery"))


def test_daily_results_add_up_the_slots(spark):
    """Days without a midnight slot, rates or all values, and a first charge."""
    slots = stages.attach_tariffs(three_day_quantities(spark), sites(spark), changes(spark))
    more = [slots.withColumn("site_id", F.lit(n).cast("bigint")) for n in (2, 3, 4)]
    slots = (slots.unionByName(more[0].where("hour(start_time) > 0"))
             .unionByName(more[1].withColumn("electric_export_credit_per_kwh", F.lit(None).cast("double")))
             .unionByName(more[2].withColumn("electric_import", F.when(F.dayofmonth("date") != 31, F.col("electric_import")))))
    scenarios = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 1.0), (70, 0.4, 0.4), (71, 5.0, 6.0)],
                                      "scenario_id int, capacity double, initial_charge double")
    none = spark.createDataFrame([], "site_id bigint, date date, reason string")
    same = ["value_gbp_electric_import_less_export", "hypo_electric_import_battery_topup", "hypo_electric_import",
            "hypo_electric_export", "hypo_value_gbp_electric_import_less_export"]
    given = F.greatest(F.lit(0.0), F.col("hypo_battery_charge_before") - F.col("hypo_battery_charge_after"))
    want = stages.evaluate_scenarios(slots, scenarios, none).groupBy("site_id", "date", "scenario").agg(
        *[F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).alias(c) for c in same],
        F.max_by("hypo_battery_charge_after", "start_time").alias("hypo_battery_charge_after"),
        F.sum(given).alias("discharged_kwh"), (F.min("hypo_battery_charge_after") == 0).alias("emptied"))
    got = daily_results(slots, scenarios, none).select(*want.columns)
    key = lambda r: tuple(map(str, r[:3]))
    pairs = list(zip(sorted(got.collect(), key=key), sorted(want.collect(), key=key), strict=True))
    assert len(pairs) == 4 * 3 * 3
    for day, slots_of_day in pairs:
        assert key(day) == key(slots_of_day)
        assert [x is None for x in day] == [x is None for x in slots_of_day]
        assert [x for x in day[3:] if x is not None] == pytest.approx([x for x in slots_of_day[3:] if x is not None])
