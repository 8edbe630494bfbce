"""The solar-only battery against a plain loop over the tariffed rows of a site."""

from collections import defaultdict

import pytest

from gridtally.operators.scenarios import day_eligibility
from gridtally.plans.billing import tariffed
from gridtally.plans.inputs import Feeds
from gridtally.plans.solar_only import solar_only_battery


def test_matches_a_loop_over_the_year(spark, smoke_dir):
    feeds = Feeds(spark, smoke_dir)
    priced = tariffed(feeds).checkpoint()
    usable = {tuple(r) for r in day_eligibility(priced, feeds.excluded).where("eligible").select("site_id", "date").collect()}
    rows = sorted((r for r in priced.collect() if (r.site_id, r.date) in usable), key=lambda r: (r.site_id, r.start_time))
    unpriced = {(r.site_id, r.date) for r in rows if None in (
        r.electric_import_fixed_charge, r.electric_import_charge_per_kwh, r.electric_export_credit_per_kwh)}
    want = {}
    for s in feeds.scenarios.collect():
        if not 0 <= s.initial_charge <= s.capacity:
            continue
        charge, days = {}, defaultdict(set)
        for r in rows:
            before = charge.get(r.site_id, s.initial_charge)
            flow = r.electric_generation - r.electric_consumption
            after = charge[r.site_id] = min(s.capacity, max(0.0, before + flow))
            rest = before + flow - after
            total = want.setdefault((r.site_id, s.scenario_id, r.month), [0, 0.0, 0.0, 0.0, 0.0, 0.0])
            total[5] = after
            if (r.site_id, r.date) in unpriced:
                continue
            days[r.site_id, r.month].add(r.date)
            total[0] = len(days[r.site_id, r.month])
            bought, sold = max(-rest, 0.0), max(rest, 0.0)
            cost = lambda i, e: (r.electric_import_fixed_charge + i * r.electric_import_charge_per_kwh
                                 - e * r.electric_export_credit_per_kwh)
            for place, value in enumerate((bought, sold, cost(r.electric_import, r.electric_export), cost(bought, sold)), 1):
                total[place] += value
    want = {k: v for k, v in want.items() if v[0]}
    got = {(r.site_id, r.scenario_id, r.month): [r.days, r.import_kwh, r.export_kwh, r.actual_gbp, r.hypo_gbp, r.closing_kwh]
           for r in solar_only_battery(spark, smoke_dir).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)
