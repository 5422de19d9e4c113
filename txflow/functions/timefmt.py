"""Time helpers that do not depend on the session time zone.

All instants are compared as epoch milliseconds or microseconds; hour
truncation is done arithmetically so that a session in any zone gives UTC
hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS = {"ms": 1, "millisecond": 1, "milliseconds": 1, "s": 1000, "second": 1000, "seconds": 1000,
      "min": 60_000, "minute": 60_000, "minutes": 60_000, "h": 3_600_000, "hour": 3_600_000,
      "hours": 3_600_000, "day": 86_400_000, "days": 86_400_000}


def duration_ms(spec) -> int:
    """'10 seconds', '1 minute', '5 minutes' or a number of milliseconds."""
    if isinstance(spec, (int, float)):
        return int(spec)
    amount, unit = str(spec).strip().split()
    return int(float(amount) * MS[unit.lower()])


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def window_start_ms(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window [start, start + size) holding ts."""
    ms = F.unix_millis(ts)
    return ms - F.pmod(ms, F.lit(size_ms))


def utc_hour(ts: Column) -> Column:
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def ntz_from_micros(us: Column) -> Column:
    """Epoch microseconds as a timestamp without zone (UTC wall clock)."""
    return F.timestamp_add("MICROSECOND", us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_text_to_instant(s: Column) -> Column:
    """ISO-8601 text, zone-less (read as UTC) or ending in 'Z', to a timestamp."""
    zoned = F.when(s.endswith("Z") | s.endswith("z"), s).otherwise(F.concat(s, F.lit("Z")))
    return zoned.try_cast("timestamp")
