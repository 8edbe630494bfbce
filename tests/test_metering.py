"""Wall-clock labelling, de-duplication and the wide slot table."""

import datetime as dt

import pytest

from gridtally.functions.energy import GAS_KWH_PER_M3
from gridtally.operators import metering
from gridtally.sources.schemas import METER_READINGS, SITES


def sites(spark):
    # Made-up sites for the test.
    return spark.createDataFrame(
        [(1, "0", "A", "R01", "Europe/London", None, 4.0, True),
         (2, "0", "B", "R01", "UTC", None, 4.0, False)], SITES)


def meter(spark, rows):
    fetched = dt.datetime(2025, 12, 31)
    return spark.createDataFrame([(s, t, ty, v, fetched) for s, t, ty, v in rows],
                                 METER_READINGS)


def test_dedupe_keeps_smallest_value_and_converts_gas(spark):
    t = dt.datetime(2025, 1, 5, 10, 0)
    rows = [(2, t, "electric_import", 0.4), (2, t, "electric_import", 0.3),
            (2, t, "electric_import", None), (2, t, "gas", 1.0),
            (2, t, "Electric_Export", 9.0)]
    wide = metering.normalize_meter(metering.label_meter_rows(meter(spark, rows),
                                                              sites(spark))).collect()
    assert len(wide) == 1
    assert wide[0]["electric_import"] == 0.3
    assert wide[0]["electric_export"] is None
    assert wide[0]["gas"] == pytest.approx(11.107006666666667)
    assert wide[0]["gas"] == GAS_KWH_PER_M3


def test_clock_changes_in_london(spark):
    def day_rows(start_utc, n):
        return [(1, start_utc + dt.timedelta(minutes=30 * k), "electric_import", 0.1)
                for k in range(n)]
    # 2025-03-30 local day is 23 hours long, 2025-10-26 is 25 hours long.
    rows = day_rows(dt.datetime(2025, 3, 30, 0, 0), 46) + day_rows(dt.datetime(2025, 10, 25, 23), 50)
    labelled = metering.label_meter_rows(meter(spark, rows), sites(spark))
    counts = {str(r["date"]): r["slots"] for r in
              metering.daily_slot_counts(metering.normalize_meter(labelled)).collect()}
    assert counts == {"2025-03-30": 46, "2025-10-26": 48}
    labels = {r["slot_label"] for r in labelled.where("date = '2025-03-30'").collect()}
    assert dt.datetime(2025, 3, 30, 1, 0) not in labels
    assert dt.datetime(2025, 3, 30, 2, 0) in labels
