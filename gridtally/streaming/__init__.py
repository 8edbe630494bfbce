"""Structured Streaming jobs that keep slot and daily tables current."""

from gridtally.streaming.jobs import (
    stream_meter_slots,
    stream_monthly_export_totals,
    stream_quantities,
    stream_solar_daily_totals,
)

__all__ = ["stream_meter_slots", "stream_monthly_export_totals", "stream_quantities",
           "stream_solar_daily_totals"]
