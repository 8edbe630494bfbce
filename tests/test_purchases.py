"""Real batteries against a loop over slots, and a tariff comparison worked by hand."""

import datetime as dt

import pytest

from gridtally.plans import purchases, stages
from gridtally.plans.battery import savings_by_month
from gridtally.sources.schemas import BATTERY_MODELS, TARIFF_OFFERS
from tests.test_billing import changes, sites, three_day_quantities

NOT_EXCLUDED = "exclusion_id bigint, site_id bigint, date date, reason string"


def tariffed(spark):
    return stages.attach_tariffs(three_day_quantities(spark), sites(spark), changes(spark))


def monthly(spark, *models):
    # Made-up batteries for the test.
    rows = spark.createDataFrame([(*m, None) for m in models], BATTERY_MODELS)
    found = purchases.limited_battery_savings(
        tariffed(spark), rows, spark.createDataFrame([], NOT_EXCLUDED)).collect()
    return {(r["model_id"], r["month"].month): r for r in found}


def test_limits_and_losses_match_a_loop(spark):
    capacity, charge_kw, discharge_kw, efficiency = 5.0, 3.0, 6.0, 0.8
    got = monthly(spark, (1, capacity, charge_kw, discharge_kw, efficiency),
                  (2, 5.0, -1.0, 3.0, 0.9), (3, 5.0, 3.0, 3.0, 0.0), (4, 5.0, 3.0, 3.0, 1.1))
    assert set(got) == {(1, 3), (1, 4)}
    days = {}
    for r in tariffed(spark).orderBy("start_time").collect():
        days.setdefault(r["date"], []).append(r)
    want, last = {}, 0.0
    for day, slots in days.items():
        sums = want.setdefault(day.month, dict.fromkeys(
            ["topup_kwh", "import_kwh", "export_kwh", "loss_kwh", "hypo_gbp"], 0.0))
        topup, b = (capacity - last) / efficiency, capacity
        sums["topup_kwh"] += topup
        sums["loss_kwh"] += (1 - efficiency) * topup
        sums["hypo_gbp"] += topup * 0.07
        for s in slots:
            x, bought, sold = s["electric_generation"] - s["electric_consumption"], 0.0, 0.0
            if x > 0:
                taken = min(x, charge_kw / 2, (capacity - b) / efficiency)
                b, sold = b + efficiency * taken, x - taken
                sums["loss_kwh"] += (1 - efficiency) * taken
            else:
                given = min(-x, discharge_kw / 2, b)
                b, bought = b - given, -x - given
            sums["import_kwh"] += bought
            sums["export_kwh"] += sold
            sums["hypo_gbp"] += (s["electric_import_fixed_charge"]
                                 + bought * s["electric_import_charge_per_kwh"]
                                 - sold * s["electric_export_credit_per_kwh"])
        last = b
    for month, sums in want.items():
        assert {k: got[1, month][k] for k in sums} == pytest.approx(sums)


def test_lossless_battery_without_limits_is_ideal(spark):
    got = monthly(spark, (1, 5.0, 1000.0, 1000.0, 1.0))
    ideal = spark.createDataFrame([(1, 5.0, 0.0)],
                                  "scenario_id int, capacity double, initial_charge double")
    final = stages.evaluate_scenarios(tariffed(spark), ideal, spark.createDataFrame([], NOT_EXCLUDED))
    for r in savings_by_month(final).collect():
        assert got[1, r["month"].month]["saving_gbp"] == pytest.approx(r["saving_gbp"])


def test_tariff_comparison(spark):
    # Made-up offers for the test. The late one has no rate for the first slots.
    start = dt.date(2020, 1, 1)
    offers = spark.createDataFrame([
        (1, "R01", "flat", start, 9.0, 9.0, 9.0, 1), (2, "R01", "flat", start, 0.0, 0.1, 0.0, 2),
        (3, "R01", "late", dt.date(2025, 4, 1), 0.0, 0.1, 0.0, 1),
        (4, "R09", "elsewhere", start, 0.0, 0.1, 0.0, 1)], TARIFF_OFFERS)
    got = {r["label"]: r for r in purchases.compare_tariffs(
        three_day_quantities(spark), sites(spark), changes(spark), offers).collect()}
    assert set(got) == {"flat", "late"}
    # 6.5 + 6.5 + 8.5 kWh at 10.5 pence; the current bills are those of test_three_day_bill.
    assert got["flat"]["cost_gbp"] == pytest.approx(21.5 * 0.105)
    assert got["flat"]["current_gbp"] == pytest.approx(1.485 + 1.485 + 3.0075)
    assert got["flat"]["slots"] == 144 and got["flat"]["is_cheapest"]
    assert got["late"]["cost_gbp"] is None and not got["late"]["is_cheapest"]
