"""Access to the raw tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import metering, readings
from gridtally.operators.spreading import tasks_for
from gridtally.sources.tables import read_table


class Feeds:
    """Lazily read raw tables and shared first steps for one data folder.

    ``instead`` maps names of tables to other rows for them, such as earlier lists.
    """

    def __init__(self, spark: SparkSession, data_dir: str, instead: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.instead = instead or {}

    def table(self, name: str) -> DataFrame:
        if name in self.instead:
            return self.instead[name]
        return read_table(self.spark, self.data_dir, name)

    @property
    def sites(self) -> DataFrame:
        return self.table("sites")

    @property
    def solar(self) -> DataFrame:
        return self.table("solar_readings")

    @property
    def meter(self) -> DataFrame:
        return self.table("meter_readings")

    @property
    def statements(self) -> DataFrame:
        return self.table("export_statements")

    @property
    def excluded(self) -> DataFrame:
        return self.table("excluded_days")

    @property
    def tariff_changes(self) -> DataFrame:
        return self.table("tariff_changes")

    @property
    def scenarios(self) -> DataFrame:
        return self.table("battery_scenarios")

    @cached_property
    def tasks(self) -> int:
        """Tasks for work on the readings, day by day."""
        return tasks_for(self.solar, self.meter)

    @cached_property
    def valid_solar(self) -> DataFrame:
        """Inverter readings with a valid time and counter."""
        return readings.valid_readings(self.solar)

    @cached_property
    def labelled_meter(self) -> DataFrame:
        """Raw meter rows with wall-clock ``slot_label`` and ``date``."""
        return metering.label_meter_rows(self.meter, self.sites)
