"""Wall-clock arithmetic on TIMESTAMP_NTZ values that never consults a time zone.

Spark's ``timestamp_diff`` converts its arguments through the session time
zone, so a difference across a daylight-saving change is off by an hour
outside UTC. Field extraction from a TIMESTAMP_NTZ is zone-free, so a wall-clock
time is turned into microseconds from its date and time fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {"day": 86_400_000_000, "hour": 3_600_000_000, "minute": 60_000_000}


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock TIMESTAMP_NTZ."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return (
        days * _MICROS["day"]
        + F.hour(c).cast("long") * _MICROS["hour"]
        + F.minute(c).cast("long") * _MICROS["minute"]
        + seconds
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds, as wall-clock times."""
    return wall_clock_micros(end) - wall_clock_micros(start)
