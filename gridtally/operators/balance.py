"""Bounded running balance: a running sum clamped to ``[0, capacity]`` at every step.

A clamped sum is not a window sum: clamping after ``sum().over()`` loses the
overflow at each step. The balance is therefore folded over each group's
ordered flows with the built-in ``aggregate`` higher-order function, on
groups that are one storage-day long (48 half-hours), so the per-group array
stays small whatever the size of the fleet or the history. Longer groups go
through ``long_running_balance``.

Step rule, with balance ``b``, flow ``x`` and capacity ``C``::

    b' = min(C, max(0, b + x))
    r  = (b + x) - b'        # residual that the storage could not absorb
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = {"task": "int", "first": "string", "last": "string", "total": "double", "low": "double",
          "high": "double", "opening": "double"}


def step_after(balance: Column, flow: Column, capacity: Column) -> Column:
    """Balance after one step. Callers guarantee non-NULL inputs."""
    return F.least(capacity, F.greatest(F.lit(0.0), balance + flow))


def charges_after_steps(flows: Column, capacity: Column, opening: Column) -> Column:
    """``opening`` followed by the balance after each of the ordered ``flows``."""
    return F.aggregate(flows, F.array(opening).cast("array<double>"), lambda charges, flow: F.concat(
        charges, F.array(step_after(F.element_at(charges, -1), flow, capacity))))


def fold_balance(items: Column, flow_of, capacity: Column, opening: Column,
                 item_type: str | None = None) -> Column:
    """Fold an ordered array through the storage, one step per element.

    ``flow_of`` maps an element to its flow. Returns an array with one struct
    per element holding ``balance_before``, ``balance_after`` and
    ``residual``, plus the element itself as ``item`` when ``item_type`` (the
    element's SQL type) is given.
    """
    fields = "balance_before:double,balance_after:double,residual:double"
    if item_type:
        fields = f"item:{item_type}," + fields
    init = F.struct(opening.cast("double").alias("b"),
                    F.array().cast(f"array<struct<{fields}>>").alias("out"))

    def merge(acc, item):
        x = flow_of(item)
        after = step_after(acc["b"], x, capacity)
        parts = [acc["b"].alias("balance_before"), after.alias("balance_after"),
                 ((acc["b"] + x) - after).alias("residual")]
        if item_type:
            parts.insert(0, item.alias("item"))
        return F.struct(after.alias("b"),
                        F.concat(acc["out"], F.array(F.struct(*parts))).alias("out"))

    return F.aggregate(items, init, merge, lambda acc: acc["out"])


def bounded_running_balance(df: DataFrame, flow: str, capacity: float | Column,
                            opening: float | Column, partition_by: list[str],
                            order_by: str) -> DataFrame:
    """Run ``flow`` through a storage of ``capacity`` per group, in ``order_by`` order.

    Groups are ``partition_by`` (for example site and day); every group starts
    at ``opening``. Adds ``balance_before``, ``balance_after`` and ``residual``
    to every row. Groups must be short (such as one day of half-hours), since
    each is folded as one array.
    """
    cap = capacity if isinstance(capacity, Column) else F.lit(float(capacity))
    start = opening if isinstance(opening, Column) else F.lit(float(opening))
    payload = [c for c in df.columns if c not in partition_by and c != order_by]
    row = F.struct(F.col(order_by), *[F.col(c) for c in payload])
    grouped = (df.groupBy(*partition_by)
               .agg(F.sort_array(F.collect_list(row)).alias("_rows")))
    item_type = grouped.schema["_rows"].dataType.elementType.simpleString()
    steps = fold_balance(F.col("_rows"), lambda r: r[flow], cap, start, item_type)
    return (grouped.select(*partition_by, F.inline(steps))
            .select(*partition_by, "item.*", "balance_before", "balance_after",
                    "residual"))


def long_running_balance(df: DataFrame, flow: str, capacity: str, opening: str,
                         partition_by: list[str], order_by: str, floor: str | None = None) -> DataFrame:
    """``bounded_running_balance`` for groups of any length; no group is held in one place.

    ``capacity`` and ``opening`` are columns; ``opening`` is constant within a group. A row may
    stand for several steps in a row: then ``flow`` is their sum, and ``floor`` and ``capacity``
    are what they make of an endlessly low and an endlessly high balance. Adds
    ``balance_before``, ``balance_after`` and ``residual``. A NULL flow counts as 0.

    Rows are sorted over all tasks, so a long group spans several. One step turns a balance
    b into ``min(hi, max(lo, b + x))``, and so do several steps in a row, with other bounds.
    Each task first finds this form for the part of a group that it ends with. From these,
    one per task, follows the balance that every other task begins with.
    """
    key = F.to_json(F.struct(*partition_by), {"ignoreNullFields": "false"})
    rows = (df.withColumn("_key", key).repartitionByRange("_key", order_by)
            .sortWithinPartitions("_key", order_by).withColumn("_task", F.spark_partition_id()).checkpoint())
    steps = ["_task", "_key", F.coalesce(flow, F.lit(0.0)).cast("double").alias("x"),
             F.col(capacity).cast("double").alias("capacity"), F.col(opening).cast("double").alias("opening"),
             (F.col(floor) if floor else F.lit(0.0)).cast("double").alias("floor")]

    def last_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = now = None
        total, low, high, start = 0.0, -math.inf, math.inf, 0.0
        for batch in batches:
            for task, name, x, top, begin, bottom in batch.itertuples(index=False, name=None):
                if name != now:
                    first, now = first or name, name
                    total, low, high, start = 0.0, -math.inf, math.inf, begin
                total += x
                low, high = (min(top, max(bottom, bound + x)) for bound in (low, high))
        if now is not None:
            yield pd.DataFrame([(task, first, now, total, low, high, start)], columns=list(_PARTS))

    parts = rows.select(*steps).mapInPandas(last_parts, ", ".join(f"{n} {t}" for n, t in _PARTS.items()))
    begins, name, balance = {}, None, 0.0
    for part in sorted(parts.collect()):
        if part["first"] == name:
            begins[part["task"]] = balance
        # A task that holds nothing but the group goes on from where the one before ended.
        goes_on = part["first"] == name and part["last"] == name
        start = balance if goes_on else part["opening"]
        balance = min(part["high"], max(part["low"], start + part["total"]))
        name = part["last"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, balance = None, 0.0
        for batch in batches:
            before, after = [], []
            for task, name, x, top, begin, bottom in batch[own].itertuples(index=False, name=None):
                if name != now:
                    balance = begins.get(task, begin) if now is None else begin
                    now = name
                before.append(balance)
                balance = min(top, max(bottom, balance + x))
                after.append(balance)
            yield batch[names].assign(balance_before=before, balance_after=after,
                                      residual=[b + x - a for b, x, a in zip(before, batch["_x"], after)])

    names = df.columns
    own = ["_task", "_key", "_x", "_capacity", "_opening", "_floor"]
    result = df.withColumns({c: F.lit(0.0) for c in ("balance_before", "balance_after", "residual")}).schema
    return rows.select(*names, "_task", "_key", steps[2].alias("_x"), steps[3].alias("_capacity"),
                       steps[4].alias("_opening"), steps[5].alias("_floor")).mapInPandas(run, result)
