"""Effective-dated tariffs: the dimension, per-region rate periods and rate lookup.

A tariff entry applies from its effective date until the next entry of the
same region and label; entries never expire otherwise. A later correction for
the same region, label and date (higher ``seq``, then higher ``change_id``)
replaces the earlier entry.

Rows are priced by joining them to *rate periods*: for each region the dates
where any label changes split time into periods with one rate per label.
The periods table is tiny and bounded by the tariff history, so it is
broadcast after a size check and each row probes only its region's periods.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import (
    LABEL_EXPORT,
    LABEL_GAS,
    LABEL_IMPORT,
    SLOTS_PER_DAY,
    TARIFF_LABELS,
    TAX_MULTIPLIER,
)

# Column-name prefix for each label in the rate periods table.
LABEL_KEYS = {LABEL_IMPORT: "imp", LABEL_EXPORT: "exp", LABEL_GAS: "gas"}


def tariff_dimension(changes: DataFrame) -> DataFrame:
    """Kept entries with validity ranges ``[valid_from, valid_to)``."""
    kept = (changes.groupBy("region_code", "label", "effective_date")
            .agg(F.max(F.struct("seq", "change_id", "daily_charge", "charge_per_kwh"))
                 .alias("k")))
    w = Window.partitionBy("region_code", "label").orderBy("effective_date")
    return kept.select(
        "region_code", "label",
        F.col("effective_date").alias("valid_from"),
        F.lead("effective_date").over(w).alias("valid_to"),
        F.col("k.daily_charge").alias("daily_charge"),
        F.col("k.charge_per_kwh").alias("charge_per_kwh"),
        F.col("k.change_id").alias("change_id"))


def covers(dim_from, dim_to, day) -> F.Column:
    """Entry ``[dim_from, dim_to)`` covers ``day`` (open end when NULL)."""
    return (day >= dim_from) & (dim_to.isNull() | (day < dim_to))


def rate_periods(dim: DataFrame) -> DataFrame:
    """Per region: periods ``[period_from, period_to)`` with one entry per label.

    Columns per label key ``k`` in (imp, exp, gas): ``k_from`` (the entry's
    effective date), ``k_daily`` and ``k_rate`` (untaxed); NULL when the label
    has no entry yet in that period.
    """
    starts = dim.select("region_code", F.col("valid_from").alias("period_from")).distinct()
    d = dim.alias("d")
    s = starts.alias("s")
    matched = s.join(d, (F.col("s.region_code") == F.col("d.region_code"))
                     & covers(F.col("d.valid_from"), F.col("d.valid_to"), F.col("s.period_from")))
    aggs = []
    for label, key in LABEL_KEYS.items():
        entry = F.when(F.col("d.label") == label,
                       F.struct(F.col("d.valid_from").alias("f"),
                                F.col("d.daily_charge").alias("dc"),
                                F.col("d.charge_per_kwh").alias("r")))
        aggs.append(F.max(entry).alias(key))
    wide = matched.groupBy(F.col("s.region_code").alias("region_code"),
                           F.col("s.period_from").alias("period_from")).agg(*aggs)
    w = Window.partitionBy("region_code").orderBy("period_from")
    cols = ["region_code", "period_from",
            F.lead("period_from").over(w).alias("period_to")]
    for key in LABEL_KEYS.values():
        cols += [F.col(f"{key}.f").alias(f"{key}_from"),
                 F.col(f"{key}.dc").alias(f"{key}_daily"),
                 F.col(f"{key}.r").alias(f"{key}_rate")]
    return wide.select(*cols)


def join_rate_periods(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Left-join each row (``region_code``, ``date``) to the period covering its date."""
    p, r = periods.alias("p"), rows.alias("r")
    cond = ((F.col("r.region_code") == F.col("p.region_code"))
            & covers(F.col("p.period_from"), F.col("p.period_to"), F.col("r.date")))
    rate_cols = [F.col(f"p.{c}") for c in periods.columns
                 if c not in ("region_code", "period_from", "period_to")]
    return r.join(p, cond, "left").select("r.*", *rate_cols)


def taxed_rate_columns(multiplier: float = TAX_MULTIPLIER,
                       slots: int = SLOTS_PER_DAY) -> dict[str, F.Column]:
    """The seven tariff columns of a priced slot from the joined period columns."""
    m = F.lit(multiplier)
    return {
        "gas_daily_charge": m * F.col("gas_daily"),
        "gas_fixed_charge": m * F.col("gas_daily") / F.lit(slots),
        "gas_charge_per_kwh": m * F.col("gas_rate"),
        "electric_import_daily_charge": m * F.col("imp_daily"),
        "electric_import_fixed_charge": m * F.col("imp_daily") / F.lit(slots),
        "electric_import_charge_per_kwh": m * F.col("imp_rate"),
        "electric_export_credit_per_kwh": F.col("exp_rate"),
    }


def tariff_gaps(changes: DataFrame, start: _dt.date, end: _dt.date,
                labels=TARIFF_LABELS) -> DataFrame:
    """Days in ``[start, end]`` on which a region has no entry for a label.

    A day is covered once any entry of the region and label is effective on
    or before it. Regions are those present in ``changes``.
    """
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    first = (changes.groupBy("region_code", "label")
             .agg(F.min("effective_date").alias("first_effective")))
    regions = changes.select("region_code").distinct()
    grid = regions.select(
        "region_code",
        F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    firsts = grid.join(first, ["region_code", "label"], "left")
    # Uncovered days run from start to the day before the first entry (or to end).
    last_gap = F.least(F.lit(end), F.date_sub("first_effective", 1))
    stop = F.coalesce(last_gap, F.lit(end))
    return (firsts.where(stop >= F.lit(start))
            .select("region_code", "label",
                    F.explode(F.sequence(F.lit(start), stop)).alias("date")))
