"""Time handling: reading times, wall-clock slot labels and calendar columns.

All times after ingest are naive wall-clock timestamps (``timestamp_ntz``).
The meter feed carries UTC instants; a slot is labelled by its wall clock in
the site's zone, so the repeated autumn hour collapses and the skipped spring
hour is absent, just as a household's bill shows them.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_USUAL_TIME = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def active_session_zone() -> str | None:
    session = SparkSession.getActiveSession()
    return session.conf.get("spark.sql.session.timeZone") if session else None


def parse_reading_time(c, fmt: str = READING_TIME_FORMAT) -> Column:
    """Parse an inverter ``timeStr`` to ``timestamp_ntz``; NULL when invalid.

    Text in exactly the usual shape is cast, which takes a fraction of the time
    that a parse by format takes and also rejects impossible dates.

    For all other text, ``try_to_timestamp`` is the strict validity test (wrong shape
    and trailing text give NULL). In a UTC session its result cast
    to ``timestamp_ntz`` is the wall clock itself (UTC has no gaps), so one
    parse suffices. In other session zones the value comes from
    ``to_timestamp_ntz``, which only runs on strings that passed the test.
    """
    s = _col(c)
    parsed = F.try_to_timestamp(s, F.lit(fmt))
    if active_session_zone() == "UTC":
        by_format = parsed.cast("timestamp_ntz")
    else:
        by_format = F.when(parsed.isNotNull(), F.to_timestamp_ntz(s, F.lit(fmt)))
    if fmt != READING_TIME_FORMAT:
        return by_format
    return F.when(s.rlike(_USUAL_TIME), s.try_cast("timestamp_ntz")).otherwise(by_format)


def slot_label(instant, zone, session_zone: str = "UTC") -> Column:
    """Wall clock of a UTC instant in ``zone`` (a column or zone name).

    ``session_zone`` must be the session's ``spark.sql.session.timeZone``; the
    cast to ``timestamp_ntz`` renders the instant in that zone first.
    """
    z = F.lit(zone) if isinstance(zone, str) and "/" in zone else _col(zone)
    if session_zone == "UTC":
        # Shifting the instant by the zone's offset at that instant, rendered in
        # UTC, is the local wall clock; cheaper than a general zone-to-zone conversion.
        return F.from_utc_timestamp(_col(instant), z).cast("timestamp_ntz")
    return F.convert_timezone(F.lit(session_zone), z,
                              _col(instant).cast("timestamp_ntz"))


def minute_of_day(ts) -> Column:
    """60 * hour + minute; seconds are dropped."""
    t = _col(ts)
    return (F.hour(t) * 60 + F.minute(t)).cast("int")


def slot_start(date, minutes) -> Column:
    """Midnight of ``date`` plus a whole number of minutes, as timestamp_ntz."""
    return F.timestamp_add("MINUTE", _col(minutes),
                           _col(date).cast("timestamp_ntz"))


def month_start(date) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def calendar_columns(date="date") -> dict[str, Column]:
    """``month`` (first day), ``month_short`` (1-12) and ``year``."""
    d = _col(date)
    return {
        "month": F.trunc(d, "month"),
        "month_short": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
    }
