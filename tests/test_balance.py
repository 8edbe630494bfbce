"""The clamped storage step and fold."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gridtally.functions.energy import scenario_label
from gridtally.operators.balance import bounded_running_balance, fold_balance, long_running_balance

def loop(flows, capacity, opening):
    """Balance before and after each flow, and what the storage couldn't take or give."""
    out, balance = [], opening
    for flow in flows:
        after = sorted((0.0, balance + flow, capacity))[1]
        out.append((balance, after, balance + flow - after))
        balance = after
    return out


def groups(count, longest, seed):
    rng = random.Random(seed)
    for g in range(count):
        capacity = rng.choice([0.0, round(rng.uniform(0.5, 12), 2)])
        flows = [rng.choice([0.0, round(rng.gauss(0, 4), 3)]) for _ in range(rng.randint(1, longest))]
        yield g, capacity, round(rng.random() * capacity, 3), flows


@pytest.mark.parametrize("tasks, function", [(1, "bounded"), (1, "long"), (7, "long")])
def test_random_storages_match_a_loop(spark, tasks, function):
    data = list(groups(12, 60, tasks)) + [(99, 6.5, 1.5, [0.7, -0.4, 2.0, -1.9, 0.3] * 800)]
    rows = [(g, k, x, c, o) for g, c, o, flows in data for k, x in enumerate(flows)]
    df = spark.createDataFrame(rows, "g int, k int, flow double, c double, o double").repartition(3)
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        if function == "long":
            found = long_running_balance(df, "flow", "c", "o", ["g"], "k").collect()
        else:
            found = [r for g, c, o, _ in data for r in
                     bounded_running_balance(df.where(F.col("g") == g), "flow", c, o, ["g"], "k").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    got = {(r["g"], r["k"]): (r["balance_before"], r["balance_after"], r["residual"]) for r in found}
    want = {(g, k): step for g, c, o, flows in data for k, step in enumerate(loop(flows, c, o))}
    assert len(found) == len(rows) and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


@pytest.mark.parametrize("capacity, label", [(0.0, "0"), (2.5, "2.5"), (1e7, "10000000"), (5e-4, "0.0005"), (13.5, "13.5")])
def test_label_is_the_shortest_decimal(spark, capacity, label):
    assert spark.range(1).select(scenario_label(F.lit(capacity))).first()[0] == f"{label} kWh battery"


def test_fold_matches_python_loop_and_keeps_laws(spark):
    flows = [1.5, -0.25, 3.0, -7.0, 0.0, 2.2, 2.2, 2.2, -1.1, None]
    flows = [f for f in flows if f is not None]
    cap = 4.0
    rows = [(7, k, f) for k, f in enumerate(flows)] + [(8, 0, -1.0)]
    df = spark.createDataFrame(rows, "g int, k int, flow double")
    out = (bounded_running_balance(df, "flow", cap, cap, ["g"], "k")
           .where("g = 7").orderBy("k").collect())
    b = cap
    for r, f in zip(out, flows):
        after = min(cap, max(0.0, b + f))
        assert r["balance_before"] == pytest.approx(b)
        assert r["balance_after"] == pytest.approx(after)
        assert 0 <= r["balance_after"] <= cap
        assert r["balance_after"] - r["balance_before"] + r["residual"] == pytest.approx(f)
        b = after


def test_clamped_sum_differs_from_window_sum(spark):
    # Overflow lost at each step: a clamp applied after a running sum is wrong.
    df = spark.createDataFrame([(1, 0, 3.0), (1, 1, -2.0)], "g int, k int, flow double")
    out = bounded_running_balance(df, "flow", 2.0, 2.0, ["g"], "k").orderBy("k").collect()
    assert [r["balance_after"] for r in out] == [2.0, 0.0]


def test_fold_column_directly(spark):
    df = spark.createDataFrame([([1.0, -3.0],)], "xs array<double>")
    steps = df.select(fold_balance(F.col("xs"), lambda x: x, F.lit(2.0), F.lit(1.0))
                      .alias("s")).first()["s"]
    assert [s["balance_after"] for s in steps] == [2.0, 0.0]
    assert [s["residual"] for s in steps] == [0.0, -1.0]


def test_rows_that_stand_for_several_steps(spark):
    flows = [[3.0, -1.0, 4.0], [-9.0, 2.0], [1.0, 1.0, -0.5], [-1.0, 8.0, -2.0]]

    def after(charge, steps, top=5.0):
        for x in steps:
            charge = min(top, max(0.0, charge + x))
        return charge

    rows = [(1, k, sum(day), after(-math.inf, day), after(math.inf, day), 2.0) for k, day in enumerate(flows)]
    df = spark.createDataFrame(rows, "g long, k long, flow double, low double, high double, o double")
    found = long_running_balance(df, "flow", "high", "o", ["g"], "k", "low").orderBy("k").collect()
    charge = 2.0
    for row, day in zip(found, flows, strict=True):
        assert row.balance_before == charge
        charge = after(charge, day)
        assert row.balance_after == charge
