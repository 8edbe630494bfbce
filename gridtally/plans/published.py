"""The scenario table, kept current as readings arrive and lists are corrected.

The table remembers up to when readings were read, and the lists (sites, rates,
batteries, excluded days) it was built from. A refresh finds the site-days with new
readings, and those about which the lists now say something else. Only these are
computed again, and after them the overnight top-ups that follow from them. A new
battery is run through the stored rows, without going back to the readings.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import TOPUP_PRICE_GBP_PER_KWH
from gridtally.operators import metering, readings
from gridtally.operators.scenarios import at_midnight, exclusion_flags, valid_scenarios
from gridtally.plans import battery, stages
from gridtally.plans.inputs import Feeds
from gridtally.session import job_dir, new_run_dir
from gridtally.sources import versions
from gridtally.sources.schemas import FINAL_COLUMNS, TARIFFED_COLUMNS
from gridtally.sources.tables import read_table, table_path
from gridtally.sources.upsert import PARTITIONS, partition_values, with_partitions

LISTS = ("sites", "tariff_changes", "battery_scenarios", "excluded_days")
DAY = ["site_id", "date"]
BATTERY_DAY = [*DAY, "scenario"]
# Fetch time that splits the first build from the refresh in the refresh job.
REFRESH_POINT = _dt.datetime(2025, 7, 1, 0, 0, 0)


def _with_saved_lists(feeds: Feeds, folder: str) -> Feeds:
    saved = {name: read_table(feeds.spark, folder, name) for name in LISTS}
    return Feeds(feeds.spark, feeds.data_dir, {**feeds.instead, **saved})


def _saved(feeds: Feeds, path: str) -> tuple[Feeds, str]:
    """The same feeds over a copy of their lists, and the folder of the copy."""
    folder = f"{path}/lists/{new_run_dir(feeds.spark, 'lists').rsplit('/', 1)[1]}"
    for name in LISTS:
        feeds.table(name).write.parquet(table_path(folder, name))
    return _with_saved_lists(feeds, folder), folder


def final_table(feeds: Feeds, solar: DataFrame, meter: DataFrame) -> DataFrame:
    """The scenario table of the given readings."""
    q = stages.combine_quantities(solar, meter, feeds.sites, feeds.tasks)
    t = stages.attach_tariffs(q, feeds.sites, feeds.tariff_changes)
    return stages.evaluate_scenarios(t, feeds.scenarios, feeds.excluded, together=partition_values(feeds.spark))


def _newest(feeds: Feeds):
    found = [table.agg(F.max("fetched_at")).first()[0] for table in (feeds.solar, feeds.meter)]
    return max((t for t in found if t is not None), default=None)


def publish(feeds: Feeds, path: str, before: _dt.datetime | None = None) -> versions.Pointer:
    """Build the table at ``path`` anew, from readings fetched before ``before`` if given."""
    old = versions.current(feeds.spark, path)
    feeds, lists = _saved(feeds, path)
    solar, meter = feeds.solar, feeds.meter
    if before is not None:
        solar, meter = (table.where(F.col("fetched_at") < F.lit(before)) for table in (solar, meter))
    progress = before if before is not None else _newest(feeds)
    return versions.switch(feeds.spark, path, final_table(feeds, solar, meter), old.partitions if old else [],
                           progress, lists)


def site_days(solar: DataFrame, meter: DataFrame, sites: DataFrame) -> DataFrame:
    """The site-days that these readings belong to."""
    return (readings.valid_readings(solar).select(*DAY)
            .unionByName(metering.label_meter_rows(meter, sites).select(*DAY)).distinct())


def terms(days: DataFrame, feeds: Feeds) -> DataFrame:
    """What the lists say about each site-day: the site's facts, its rates, and whether it is excluded."""
    priced = stages.attach_rate_periods(days, feeds.sites, feeds.tariff_changes)
    rates = [c for c in priced.columns if c.endswith(("_daily", "_rate"))]
    site = feeds.sites.select("site_id", F.struct("source_tz", "commissioned_on").alias("site"))
    return (exclusion_flags(priced, feeds.excluded).join(site, "site_id", "left")
            .select(*DAY, F.struct(*rates, "excluded", "site").alias("terms")))


def days_with_other_terms(days: DataFrame, old: Feeds, new: Feeds) -> DataFrame:
    """Those of ``days`` about which the two sets of lists disagree."""
    return (terms(days, old).withColumnRenamed("terms", "before").join(terms(days, new), DAY)
            .where(~F.col("before").eqNullSafe(F.col("terms"))).select(*DAY))


def _changed_sites(old: Feeds, new: Feeds) -> DataFrame:
    """Sites that are new or whose days may lie elsewhere now."""
    facts = lambda feeds: feeds.sites.select("site_id", "source_tz")
    return facts(new).exceptAll(facts(old)).select("site_id").distinct()


def by_month(days: DataFrame) -> DataFrame:
    """Site-days in one row per site and month, with a bit for each day."""
    return (days.groupBy("site_id", F.trunc("date", "month").alias("listed_month"))
            .agg(F.bit_or(F.expr("shiftleft(1L, day(date))")).alias("listed_days")))


def on_days(rows: DataFrame, months: DataFrame, listed: bool = True) -> DataFrame:
    """The ``rows`` on the site-days of ``by_month``, or all others.

    With so few rows to look up, ``rows`` needn't be shuffled.
    """
    site = months.withColumnRenamed("site_id", "listed_site")
    found = (F.col("site_id") == F.col("listed_site")) & (F.trunc("date", "month") == F.col("listed_month"))
    on_day = found & (F.expr("shiftright(listed_days, day(date)) & 1") == 1)
    return rows.join(site, on_day, "left_semi" if listed else "left_anti")


def recomputed_days(feeds: Feeds, months: DataFrame) -> DataFrame:
    """Final rows of the days in ``months`` from all their readings, each day as if it were the first."""
    solar = on_days(feeds.solar.withColumn("date", F.to_date(readings.parse_reading_time("timeStr"))), months)
    meter = on_days(metering.label_meter_rows(feeds.meter, feeds.sites), months).select(*feeds.meter.columns)
    return final_table(feeds, solar.drop("date"), meter)


def with_topups(rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per eligible day: ``day_topup``, what refilled the battery before it, and ``booked_topup``."""
    days = (rows.where(F.col("hypo_battery_charge_before").isNotNull())
            .groupBy("site_id", "scenario", "date")
            .agg(F.min_by("hypo_battery_charge_before", "start_time").alias("full"),
                 F.max_by("hypo_battery_charge_after", "start_time").alias("closing"),
                 F.max("hypo_electric_import_battery_topup").alias("booked_topup"),
                 F.max(at_midnight()).alias("has_midnight")))
    first = valid_scenarios(scenarios).select("scenario", "initial_charge").distinct()
    previous = F.lag("closing").over(Window.partitionBy("site_id", "scenario").orderBy("date"))
    return (days.withColumn("previous", previous).join(first, "scenario")
            .withColumn("day_topup", F.col("full") - F.coalesce("previous", "initial_charge")))


def _book(rows: DataFrame, topups: DataFrame) -> DataFrame:
    """``rows`` with the top-up of their day booked at midnight, and the costs that follow from it."""
    topup = F.when(at_midnight() & F.col("day_topup").isNotNull(), F.col("day_topup")).otherwise(
        F.col("hypo_electric_import_battery_topup"))
    import_value = (topup * F.lit(TOPUP_PRICE_GBP_PER_KWH)
                    + (F.col("electric_import_fixed_charge")
                       + F.col("hypo_electric_import") * F.col("electric_import_charge_per_kwh")))
    return (rows.join(topups.select(*BATTERY_DAY, "day_topup"), BATTERY_DAY, "left")
            .withColumns({"hypo_electric_import_battery_topup": topup,
                          "hypo_value_gbp_electric_import": import_value,
                          "hypo_value_gbp_electric_import_less_export":
                              import_value - F.col("hypo_value_gbp_electric_export")})
            .select(*FINAL_COLUMNS))


def refresh(feeds: Feeds, path: str) -> versions.Pointer:
    """Bring the table at ``path`` up to date with all readings and the lists of ``feeds``.

    It then equals a table built anew. A refresh that stops halfway changes nothing.
    """
    spark, pointer = feeds.spark, versions.current(feeds.spark, path)
    old = _with_saved_lists(feeds, pointer.lists)
    feeds, lists = _saved(feeds, path)
    stage = new_run_dir(spark, "refresh")

    def staged(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{stage}/{name}")
        return spark.read.parquet(f"{stage}/{name}")

    batteries = [valid_scenarios(f.scenarios).select("scenario_id", "scenario", "capacity", "initial_charge")
                 for f in (old, feeds)]
    same = ["scenario", "capacity", "initial_charge"]
    removed, added = (a.join(b, same, "left_anti") for a, b in (batteries, batteries[::-1]))
    some = batteries[0].select("scenario").first()
    if some is None or not pointer.partitions:
        return publish(feeds, path)
    stored = versions.read_version(spark, path, pointer).select(*FINAL_COLUMNS)

    # Every battery has a row for every slot, so one battery's rows show all days.
    one_battery = stored.where(F.col("scenario") == some["scenario"])
    late = F.col("fetched_at") >= F.lit(pointer.progress)
    found = [site_days(feeds.solar.where(late), feeds.meter.where(late), feeds.sites),
             days_with_other_terms(one_battery.select(*DAY).distinct(), old, feeds)]
    moved_sites = _changed_sites(old, feeds)
    if not moved_sites.isEmpty():
        found.append(site_days(*(t.join(moved_sites, "site_id", "left_semi") for t in (feeds.solar, feeds.meter)),
                               feeds.sites))
    touched = staged("touched", reduce(DataFrame.unionByName, found).distinct())

    months = staged("months", by_month(touched))

    computed = recomputed_days(feeds, months)
    untouched = on_days(stored, months, listed=False)
    new_battery = not added.isEmpty()
    if new_battery:
        flows = on_days(one_battery, months, listed=False).select(*TARIFFED_COLUMNS)
        computed = computed.unionByName(stages.evaluate_scenarios(flows, added, feeds.excluded,
                                                                  together=partition_values(spark)))
    computed = staged("computed", computed)

    # The first of the days computed and the days after them may need another top-up.
    kept = untouched.join(removed.select("scenario"), "scenario", "left_anti").select(*FINAL_COLUMNS)
    nearby = kept.join(touched.select("site_id").distinct(), "site_id", "left_semi")
    topups = staged("topups", with_topups(computed.unionByName(nearby), feeds.scenarios)
                    .where(F.col("has_midnight") & (F.col("day_topup") != F.col("booked_topup"))))
    follows = topups.select(*BATTERY_DAY)
    changed = _book(computed.unionByName(nearby.join(follows, BATTERY_DAY, "left_semi")), topups)

    if new_battery or not removed.isEmpty():
        affected = {tuple(p[c] for c in PARTITIONS) for p in pointer.partitions}
    else:
        days = touched.unionByName(follows.select(*DAY))
        affected = set(map(tuple, with_partitions(days).select(*PARTITIONS).distinct().collect()))
    replaced = [p for p in pointer.partitions if tuple(p[c] for c in PARTITIONS) in affected]
    rest = versions.Pointer(pointer.number, replaced, pointer.progress, pointer.lists)
    if replaced:
        changed = changed.unionByName(
            on_days(versions.read_version(spark, path, rest).select(*FINAL_COLUMNS), months, listed=False)
            .join(removed.select("scenario"), "scenario", "left_anti")
            .join(follows, BATTERY_DAY, "left_anti"))
    return versions.switch(spark, path, changed, replaced, _newest(feeds) or pointer.progress, lists)


def read_published(feeds: Feeds, path: str, pointer: versions.Pointer | None = None) -> DataFrame:
    """The table at ``path``, as of ``pointer`` or now."""
    pointer = pointer or versions.current(feeds.spark, path)
    if not pointer.partitions:
        return final_table(feeds, feeds.solar.limit(0), feeds.meter.limit(0)).select(*FINAL_COLUMNS)
    return versions.read_version(feeds.spark, path, pointer).select(*FINAL_COLUMNS)


def changed_savings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly savings in two states of the scenario table, side by side."""
    figures = ["eligible_days", "saving_gbp"]
    key = ["site_id", "scenario", "month"]
    old, new = (battery.savings_by_month(table).select(*key, *figures) for table in (before, after))
    return (old.withColumnsRenamed({f: f"old_{f}" for f in figures}).join(new, key, "full")
            .select(*key, "old_eligible_days", "eligible_days", "old_saving_gbp", "saving_gbp"))


def refresh_late_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scenario table, brought up to date with all that has changed since the last run.

    The first run builds the table from early downloads and then refreshes it.
    """
    feeds, path = Feeds(spark, data_dir), job_dir(spark, "published_scenarios", data_dir)
    if versions.current(spark, path) is None:
        publish(feeds, path, REFRESH_POINT)
    return read_published(feeds, path, refresh(feeds, path))
