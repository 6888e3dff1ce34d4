"""Station-local time.

Instants are epoch seconds or UTC timestamps. Each station reports in its own
IANA zone from the registry, defaulting to Brisbane when the zone is unknown.
The session clock is UTC, so a "local wall time" is a timestamp whose UTC
rendering shows the station's clock.
"""

from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Australia/Brisbane"


def zone_or_default(tz: Column) -> Column:
    return F.coalesce(tz, F.lit(DEFAULT_TZ))


def known_zone(tz: Column) -> Column:
    """The zone name if it is one, else null: Spark fails on names it doesn't know."""
    return F.when(tz.isin(sorted(z for z in available_timezones() if "/" in z or z == "UTC")), tz)


def local_wall_time(ts: Column, tz: Column) -> Column:
    """The station's wall clock for instant ``ts`` (a UTC-rendered timestamp)."""
    return F.from_utc_timestamp(ts, tz)


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of instant ``ts`` in zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def utc_offset_text(ts: Column, tz: Column) -> Column:
    """The zone's UTC offset at ``ts`` as ``+hh:mm``."""
    offset = F.unix_seconds(F.from_utc_timestamp(ts, tz)) - F.unix_seconds(ts)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(offset)
    return F.concat(sign, F.lpad((mag / 3600).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(((mag % 3600) / 60).cast("int").cast("string"), 2, "0"))


def week_start(d: Column) -> Column:
    """The Sunday starting the Sunday-to-Saturday week holding date ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)
