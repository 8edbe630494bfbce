"""Column expressions shared by the operators (all built-in, JVM-side)."""

from gridtally.functions.time import (
    calendar_columns,
    minute_of_day,
    month_start,
    parse_reading_time,
    slot_label,
    slot_start,
)
from gridtally.functions.energy import (
    GAS_KWH_PER_M3,
    gas_m3_to_kwh,
    scenario_label,
)

__all__ = [
    "calendar_columns", "minute_of_day", "month_start", "parse_reading_time",
    "slot_label", "slot_start", "GAS_KWH_PER_M3", "gas_m3_to_kwh",
    "scenario_label",
]
