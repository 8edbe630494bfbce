"""Report jobs checked against brute-force pandas versions of the same question.

The base tables (final scenario rows, wide meter slots, quantities, resampled
generation, daily counter maxima) are compared with independent SQL in
``test_reference_sql``. Here every report built on them is recomputed in
plain pandas, row by row where the rule is stateful, and compared in full.
The ``odd`` folder holds nulls, repeated rows and repeated keys; it has no day
fit for a what-if, so ``sf0.01`` carries the battery reports.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from gridtally.functions.energy import TARIFF_LABELS, TOPUP_PRICE_GBP_PER_KWH
from gridtally.plans import battery, billing, quantities
from tests.compare import diff, rows_of_spark
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]
HYPO_NET = "hypo_value_gbp_electric_import_less_export"
ACTUAL_NET = "value_gbp_electric_import_less_export"

_cache: dict = {}


def cached(spark, folder, job):
    key = (folder, job.__name__)
    if key not in _cache:
        _cache[key] = job(spark, str(data_root() / folder)).toPandas()
    return _cache[key]


def raw(folder, table):
    return pd.read_parquet(data_root() / folder / f"{table}.parquet")


def py(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, np.generic):
        return py(v.item())
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def rows_of_pandas(df, columns):
    return [tuple(py(v) for v in row) for row in df[columns].astype(object).itertuples(
        index=False, name=None)]


def check(spark_df, expected: pd.DataFrame):
    columns = spark_df.columns
    if expected.empty:
        expected = pd.DataFrame(columns=columns)
    problems = diff(rows_of_spark(spark_df), rows_of_pandas(expected, columns), columns)
    assert not problems, problems


def lower_percentile(values, p):
    """Smallest value with at least ``p`` of the values at or below it."""
    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]


def capacity_of(label: str) -> float:
    return float(label.split()[0])


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.param


def data_dir(folder):
    return str(data_root() / folder)


def eligible_final(spark, folder):
    final = cached(spark, folder, battery.evaluate_scenarios)
    return final[final[HYPO_NET].notna()].copy()


def yearly_savings(elig):
    out = (elig.groupby(["site_id", "scenario"])
           .agg(actual=(ACTUAL_NET, "sum"), hypo=(HYPO_NET, "sum")).reset_index())
    out["saving_gbp"] = out["actual"] - out["hypo"]
    return out


# Battery reports ------------------------------------------------------------

def test_best_battery_per_site(spark, folder):
    got = {r["site_id"]: r for r in
           battery.best_battery_per_site(spark, data_dir(folder)).collect()}
    study = yearly_savings(eligible_final(spark, folder))
    study["capacity"] = study["scenario"].map(capacity_of)
    assert set(got) == set(study["site_id"])
    for site, rows in study.groupby("site_id"):
        best = rows["saving_gbp"].max()
        near = rows[np.isclose(rows["saving_gbp"], best, rtol=1e-9, atol=1e-9)]
        pick = got[site]
        assert pick["capacity"] == near["capacity"].min()
        assert math.isclose(pick["saving_gbp"], best, rel_tol=1e-9, abs_tol=1e-9)
        zero = rows.loc[rows["capacity"] == 0, "saving_gbp"]
        if zero.empty:
            assert pick["margin_gbp"] is None
        else:
            assert math.isclose(pick["margin_gbp"], best - zero.iloc[0],
                                rel_tol=1e-9, abs_tol=1e-9)


def test_battery_utilisation(spark, folder):
    rows = eligible_final(spark, folder)
    rows["capacity"] = rows["scenario"].map(capacity_of)
    rows = rows[rows["capacity"] > 0].copy()
    rows["discharge"] = (rows["hypo_battery_charge_before"]
                         - rows["hypo_battery_charge_after"]).clip(lower=0.0)
    rows["emptied_day"] = rows["date"].where(rows["hypo_battery_charge_after"] == 0)
    out = (rows.groupby(["site_id", "scenario"])
           .agg(eligible_days=("date", "nunique"), discharged_kwh=("discharge", "sum"),
                cap=("capacity", "max"), days_emptied=("emptied_day", "nunique"),
                spilled_kwh=("hypo_electric_export", "sum")).reset_index())
    out["equivalent_cycles"] = out["discharged_kwh"] / out["cap"]
    check(battery.battery_utilisation(spark, data_dir(folder)), out)


def monthly_savings(elig):
    out = (elig.groupby(["site_id", "scenario", "month"])
           .agg(eligible_days=("date", "nunique"), actual=(ACTUAL_NET, "sum"),
                hypo=(HYPO_NET, "sum")).reset_index())
    out["saving_gbp"] = out["actual"] - out["hypo"]
    return out


def test_fleet_savings_rollup(spark, folder):
    monthly = monthly_savings(eligible_final(spark, folder))
    sites = raw(folder, "sites")[["site_id", "region_code"]]
    monthly = monthly.merge(sites, on="site_id", how="left")
    parts = []
    for level, keys in [("region_month", ["scenario", "region_code", "month"]),
                        ("region", ["scenario", "region_code"]), ("fleet", ["scenario"])]:
        g = (monthly.groupby(keys, dropna=False)
             .agg(sites=("site_id", "nunique"), eligible_days=("eligible_days", "sum"),
                  saving_gbp=("saving_gbp", "sum")).reset_index())
        g["level"] = level
        for col in ("region_code", "month"):
            if col not in g:
                g[col] = None
        parts.append(g)
    check(battery.fleet_savings_rollup(spark, data_dir(folder)), pd.concat(parts))


def test_monthly_savings_trend(spark, folder):
    monthly = monthly_savings(eligible_final(spark, folder))
    parts = []
    for _, g in monthly.groupby(["site_id", "scenario"]):
        g = g.sort_values("month").copy()
        g["previous_month"] = g["month"].shift(1)
        g["previous_saving_gbp"] = g["saving_gbp"].shift(1)
        g["change_gbp"] = g["saving_gbp"] - g["previous_saving_gbp"]
        parts.append(g)
    expected = pd.concat(parts) if parts else pd.DataFrame()
    check(battery.monthly_savings_trend(spark, data_dir(folder)), expected)


def test_topup_price_sensitivity(spark, folder):
    rows = eligible_final(spark, folder)
    parts = []
    for price in battery.TOPUP_PRICES:
        hypo_import = (rows["hypo_electric_import_battery_topup"] * price
                       + rows["electric_import_fixed_charge"]
                       + rows["hypo_electric_import"] * rows["electric_import_charge_per_kwh"])
        saving = rows[ACTUAL_NET] - (hypo_import - rows["hypo_value_gbp_electric_export"])
        g = (rows.assign(s=saving).groupby(["site_id", "scenario"])
             .agg(saving_gbp=("s", "sum")).reset_index())
        g["topup_price"] = price
        parts.append(g)
    expected = pd.concat(parts)
    check(battery.topup_price_sensitivity(spark, data_dir(folder)), expected)
    # At the standard price the sensitivity equals the plain yearly saving.
    plain = yearly_savings(rows).set_index(["site_id", "scenario"])["saving_gbp"]
    at_standard = expected[expected["topup_price"] == TOPUP_PRICE_GBP_PER_KWH]
    for r in at_standard.itertuples():
        assert math.isclose(r.saving_gbp, plain[(r.site_id, r.scenario)],
                            rel_tol=1e-9, abs_tol=1e-9)


def test_monthly_flow_comparison(spark, folder):
    rows = eligible_final(spark, folder)
    out = (rows.groupby(["site_id", "scenario", "month"])
           .agg(eligible_days=("date", "nunique"),
                actual_import_kwh=("electric_import", lambda s: s.sum(min_count=1)),
                actual_export_kwh=("electric_export", lambda s: s.sum(min_count=1)),
                hi=("hypo_electric_import", lambda s: s.sum(min_count=1)),
                topup=("hypo_electric_import_battery_topup", lambda s: s.sum(min_count=1)),
                hypo_export_kwh=("hypo_electric_export", lambda s: s.sum(min_count=1)))
           .reset_index())
    out["hypo_import_kwh"] = out["hi"] + out["topup"]
    check(battery.monthly_flow_comparison(spark, data_dir(folder)), out)


def test_scenario_daily_totals(spark, folder):
    final = cached(spark, folder, battery.evaluate_scenarios)
    records = []
    for (site, scen, day), g in final.groupby(["site_id", "scenario", "date"]):
        last = g.loc[g["start_time"].idxmax(), "hypo_battery_charge_after"]
        actual = g[ACTUAL_NET]
        records.append({
            "site_id": site, "scenario": scen, "date": day,
            "eligible": bool(g[HYPO_NET].notna().any()),
            "topup_kwh": g["hypo_electric_import_battery_topup"].sum(min_count=1),
            "closing_kwh": last,
            "hypo_import_kwh": g["hypo_electric_import"].sum(min_count=1),
            "hypo_export_kwh": g["hypo_electric_export"].sum(min_count=1),
            "actual_gbp": actual.sum() if actual.notna().all() else None,
            "hypo_gbp": g[HYPO_NET].sum(min_count=1)})
    check(battery.scenario_daily_totals(spark, data_dir(folder)), pd.DataFrame(records))


def test_savings_percentiles_fleet(spark, folder):
    study = yearly_savings(eligible_final(spark, folder))
    records = []
    for scen, g in study.groupby("scenario"):
        values = list(g["saving_gbp"])
        records.append({"scenario": scen, "sites": len(values),
                        "p25": lower_percentile(values, 0.25),
                        "p50": lower_percentile(values, 0.5),
                        "p75": lower_percentile(values, 0.75),
                        "mean_saving_gbp": float(np.mean(values))})
    check(battery.savings_percentiles_fleet(spark, data_dir(folder)), pd.DataFrame(records))


def python_battery_day(flows, capacity):
    """One day through an ideal storage that starts full: (closing, residuals)."""
    balance, residuals = capacity, []
    for x in flows:
        after = min(capacity, max(0.0, balance + x))
        residuals.append(balance + x - after)
        balance = after
    return balance, residuals


def test_meter_only_monthly_savings(spark, folder):
    """A row loop over meter days with one 5 kWh battery, priced by the day's tariffs."""
    wide = cached(spark, folder, quantities.normalize_meter)
    sites = raw(folder, "sites").set_index("site_id")
    excluded = raw(folder, "excluded_days")
    fleet_days = set(excluded.loc[excluded["site_id"].isna(), "date"])
    site_days = set(zip(excluded["site_id"].dropna().astype("int64"),
                        excluded.loc[excluded["site_id"].notna(), "date"]))
    rates = cached(spark, folder, billing.tariff_rates_by_day)
    rate = {(r.site_id, r.date, r.label): (r.daily_charge, r.charge_per_kwh)
            for r in rates.itertuples()}
    tax = 1.05
    cap = battery.QUICK_CAPACITY
    months: dict = {}
    previous_closing: dict = {}
    for (site, day), g in sorted(wide.groupby(["site_id", "date"]), key=lambda kv: kv[0]):
        g = g.sort_values("start_time")
        commissioned = sites.loc[site, "commissioned_on"]
        available = commissioned is None or pd.isna(commissioned) or day >= commissioned
        if (not available or day in fleet_days or (site, day) in site_days
                or g["electric_import"].isna().any() or g["electric_export"].isna().any()):
            continue
        imp_daily, imp_rate = rate[(site, day, "electricity import")]
        exp_rate = rate[(site, day, "electricity export")][1]
        fixed = tax * imp_daily / 48
        flows = list(g["electric_export"] - g["electric_import"])
        topup = cap - previous_closing.get(site, 0.0)
        closing, residuals = python_battery_day(flows, cap)
        previous_closing[site] = closing
        actual = hypo = 0.0
        for i, (imp, exp, r) in enumerate(zip(g["electric_import"], g["electric_export"],
                                              residuals)):
            actual += (fixed + imp * tax * imp_rate) - exp * exp_rate
            hypo_imp = max(-r, 0.0)
            hypo_exp = max(r, 0.0)
            top = topup if i == 0 and g["start_time"].iloc[0].hour == 0 \
                and g["start_time"].iloc[0].minute == 0 else 0.0
            hypo += (top * TOPUP_PRICE_GBP_PER_KWH + fixed + hypo_imp * tax * imp_rate) \
                - hypo_exp * exp_rate
        key = (site, day.replace(day=1))
        a, h = months.get(key, (0.0, 0.0))
        months[key] = (a + actual, h + hypo)
    expected = pd.DataFrame([{"site_id": s, "month": m, "actual_gbp": a, "hypo_gbp": h,
                              "saving_gbp": a - h} for (s, m), (a, h) in months.items()])
    got = battery.meter_only_monthly_savings(spark, data_dir(folder))
    if expected.empty:
        assert got.count() == 0
    else:
        check(got, expected)


# Meter and quantities reports -----------------------------------------------

def test_peak_import_slots(spark, folder):
    wide = cached(spark, folder, quantities.normalize_meter)
    wide = wide[wide["electric_import"].notna()]
    parts = []
    for _, g in wide.groupby("site_id"):
        top = g.sort_values(["electric_import", "start_time"],
                            ascending=[False, True]).head(10).copy()
        top["rank"] = range(1, len(top) + 1)
        parts.append(top)
    check(quantities.peak_import_slots(spark, data_dir(folder)), pd.concat(parts))


def test_consumption_quantiles_by_slot(spark, folder):
    q = cached(spark, folder, quantities.combine_quantities)
    q = q[q["electric_consumption"].notna()].copy()
    q["minute_of_day"] = q["start_time"].dt.hour * 60 + q["start_time"].dt.minute
    records = []
    for (month, minute), g in q.groupby(["month", "minute_of_day"]):
        v = list(g["electric_consumption"])
        records.append({"month": month, "minute_of_day": minute, "n": len(v),
                        "p10": lower_percentile(v, 0.1), "p50": lower_percentile(v, 0.5),
                        "p90": lower_percentile(v, 0.9)})
    check(quantities.consumption_quantiles_by_slot(spark, data_dir(folder)),
          pd.DataFrame(records))


def wall_clock_meter(folder):
    meter = raw(folder, "meter_readings")
    sites = raw(folder, "sites")[["site_id", "source_tz"]]
    meter = meter.merge(sites, on="site_id", how="inner")
    labels = []
    for tz, g in meter.groupby("source_tz"):
        labels.append(g["start_time"].dt.tz_convert(tz).dt.tz_localize(None))
    meter["slot_label"] = pd.concat(labels)
    return meter


def test_active_sites_by_month(spark, folder):
    meter = wall_clock_meter(folder)
    meter["month"] = meter["slot_label"].dt.to_period("M").dt.start_time.dt.date
    solar = raw(folder, "solar_readings")
    shaped = solar["timeStr"].str.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}").fillna(False)
    parsed = pd.to_datetime(solar["timeStr"].where(shaped), format="%Y-%m-%d %H:%M:%S",
                            errors="coerce")
    solar = solar.assign(month=parsed.dt.to_period("M").dt.start_time.dt.date)
    solar = solar[parsed.notna()]
    m = meter.groupby("month")["site_id"].nunique().rename("meter_sites")
    s = solar.groupby("month")["site_id"].nunique().rename("solar_sites")
    out = pd.concat([m, s], axis=1).fillna(0).astype("int64").reset_index()
    out = out.rename(columns={"index": "month"})
    check(quantities.active_sites_by_month(spark, data_dir(folder)), out)


def test_inverter_offline_days(spark, folder):
    wide = cached(spark, folder, quantities.normalize_meter)
    days = (wide.groupby(["site_id", "date"])
            .agg(export_kwh=("electric_export", lambda s: s.sum(min_count=1)),
                 n=("electric_export", "count")).reset_index())
    days = days[days["n"] > 0]
    sites = raw(folder, "sites").set_index("site_id")["commissioned_on"]
    on = days["site_id"].map(sites)
    days = days[on.isna() | (days["date"] >= on)]
    readings = cached(spark, folder, quantities.daily_counter_max)
    seen = set(zip(readings["site_id"], readings["date"]))
    days = days[[(s, d) not in seen for s, d in zip(days["site_id"], days["date"])]]
    check(quantities.inverter_offline_days(spark, data_dir(folder)), days)


def test_monthly_generation_yield(spark, folder):
    gen = cached(spark, folder, quantities.resample_generation)
    sites = raw(folder, "sites").set_index("site_id")
    on = gen["site_id"].map(sites["commissioned_on"])
    gen = gen[on.isna() | (gen["date"] >= on)].copy()
    gen["month"] = [d.replace(day=1) for d in gen["date"]]
    out = (gen.groupby(["site_id", "month"])
           .agg(days=("date", "nunique"),
                generation_kwh=("electric_generation", lambda s: s.sum(min_count=1)))
           .reset_index())
    kwp = out["site_id"].map(sites["panel_kwp"])
    out["kwh_per_kwp"] = (out["generation_kwh"] / kwp).where(kwp.notna() & (kwp != 0))
    check(quantities.monthly_generation_yield(spark, data_dir(folder)), out)


def test_data_completeness_calendar(spark, folder):
    q = cached(spark, folder, quantities.combine_quantities)
    excluded = raw(folder, "excluded_days")
    fleet_days = set(excluded.loc[excluded["site_id"].isna(), "date"])
    site_days = set(zip(excluded["site_id"].dropna().astype("int64"),
                        excluded.loc[excluded["site_id"].notna(), "date"]))
    records = {}
    for (site, day), g in q.groupby(["site_id", "date"]):
        has_meter = bool((g["electric_import"].notna() | g["electric_export"].notna()
                          | g["gas"].notna()).any())
        full = int((g["electric_import"].notna() & g["electric_export"].notna()
                    & g["electric_generation"].notna()).sum())
        gen = g["is_generation_data_available"].max() == 1
        excl = day in fleet_days or (site, day) in site_days
        key = (site, day.replace(day=1))
        rec = records.setdefault(key, [0, 0, 0, 0])
        rec[0] += has_meter
        rec[1] += len(g) == 48 and full == len(g)
        rec[2] += bool(gen)
        rec[3] += bool(gen) and not excl and full == len(g)
    expected = pd.DataFrame([{"site_id": s, "month": m, "meter_days": r[0],
                              "complete_days": r[1], "generation_days": r[2],
                              "eligible_days": r[3]} for (s, m), r in records.items()])
    check(battery.data_completeness_calendar(spark, data_dir(folder)), expected)


# Tariff lookups -------------------------------------------------------------

def entries_in_force(changes, region, label, day):
    """The kept entry (latest correction) with the latest effective date <= day."""
    c = changes[(changes["region_code"] == region) & (changes["label"] == label)
                & (changes["effective_date"] <= day)]
    if c.empty:
        return None
    latest = c[c["effective_date"] == c["effective_date"].max()]
    return latest.sort_values(["seq", "change_id"]).iloc[-1]


def test_tariff_rates_by_day(spark, folder):
    wide = cached(spark, folder, quantities.normalize_meter)
    sites = raw(folder, "sites").set_index("site_id")["region_code"]
    changes = raw(folder, "tariff_changes")
    records = []
    for site, day in wide[["site_id", "date"]].drop_duplicates().itertuples(index=False):
        for label in TARIFF_LABELS:
            e = entries_in_force(changes, sites[site], label, day)
            records.append({"site_id": site, "date": day, "label": label,
                            "effective_date": None if e is None else e["effective_date"],
                            "daily_charge": None if e is None else e["daily_charge"],
                            "charge_per_kwh": None if e is None else e["charge_per_kwh"]})
    check(billing.tariff_rates_by_day(spark, data_dir(folder)), pd.DataFrame(records))


def test_unpriced_slots_report(spark, folder):
    q = cached(spark, folder, quantities.combine_quantities)
    days = q.groupby(["site_id", "date"]).size().rename("slots").reset_index()
    sites = raw(folder, "sites").set_index("site_id")["region_code"]
    changes = raw(folder, "tariff_changes")
    records = []
    for r in days.itertuples():
        region = sites.get(r.site_id)
        for label in TARIFF_LABELS:
            if entries_in_force(changes, region, label, r.date) is None:
                records.append({"site_id": r.site_id, "date": r.date, "label": label,
                                "region_code": region, "slots": r.slots})
    got = billing.unpriced_slots_report(spark, data_dir(folder))
    expected = pd.DataFrame(records, columns=got.columns)
    check(got, expected)


def test_made_up_tariff_gap_is_reported(spark):
    """A region whose import entry starts late leaves the early days unpriced."""
    from gridtally.operators import tariffs
    # Made-up tariff history for the test.
    changes = spark.createDataFrame(
        [(1, "RX", "electricity import", dt.date(2025, 1, 3), 0.5, 0.2, 1),
         (2, "RX", "electricity export", dt.date(2025, 1, 1), 0.0, 0.1, 1),
         (3, "RX", "gas", dt.date(2025, 1, 1), 0.3, 0.05, 1)],
        "change_id long, region_code string, label string, effective_date date, "
        "daily_charge double, charge_per_kwh double, seq int")
    gaps = tariffs.tariff_gaps(changes, dt.date(2025, 1, 1), dt.date(2025, 1, 4))
    got = sorted((r["label"], r["date"]) for r in gaps.collect())
    assert got == [("electricity import", dt.date(2025, 1, 1)),
                   ("electricity import", dt.date(2025, 1, 2))]
