"""Sunrise and sunset from a place's latitude and longitude.

The sun's position comes from the low-precision formulas of the Astronomical
Almanac, good to about 0.01 degrees (a few seconds of time) from 1950 to 2050.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zenith angle of the sun's centre when its upper edge appears: half its width and refraction below the horizon.
ZENITH = 90.833
# Epoch second of 2000-01-01 12:00 UTC, from which the formulas count days.
J2000 = 946_728_000


def declination_and_equation(day: Column) -> tuple[Column, Column]:
    """The sun's declination in degrees, and how far its clock is ahead of mean time, in days."""
    anomaly, mean = 357.529 + 0.98560028 * day, 280.459 + 0.98564736 * day
    longitude = F.radians(mean + 1.915 * F.sin(F.radians(anomaly)) + 0.020 * F.sin(F.radians(2 * anomaly)))
    tilt = F.radians(23.439 - 0.00000036 * day)
    ascension = F.degrees(F.atan2(F.cos(tilt) * F.sin(longitude), F.cos(longitude)))
    ahead = F.pmod(mean - ascension + 180, F.lit(360.0)) - 180
    return F.degrees(F.asin(F.sin(tilt) * F.sin(longitude))), ahead / 360


def crossing(noon: Column, near: Column, lat: Column, side: int) -> Column:
    """When the sun crosses the horizon, before (-1) or after (1) the mean ``noon``, by its position at ``near``.

    All times are days since 2000-01-01 12:00 UTC. Null where it doesn't cross.
    """
    declination, ahead = declination_and_equation(near)
    d, p = F.radians(declination), F.radians(lat)
    cosine = (F.cos(F.radians(F.lit(ZENITH))) - F.sin(p) * F.sin(d)) / (F.cos(p) * F.cos(d))
    return noon - ahead + side * F.when(F.abs(cosine) <= 1, F.degrees(F.acos(cosine))) / 360


def sun_crossings(date: Column, lat: Column, lng: Column, side: int) -> Column:
    """Sunrises (``side`` -1) or sunsets (1) around a date, as timestamps: those of the day before, its own and the next.

    Which of them falls on the local date depends on the place's clock. Entries
    are null where the sun doesn't rise or set, and all are for an impossible place.
    """
    known = lat.between(-90, 90) & lng.between(-180, 180)  # NaN counts as larger than any number
    noons = F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda k: F.datediff(date, F.lit("2000-01-01")) + k - lng / 360)
    first = F.transform(noons, lambda n: F.struct(n.alias("noon"), crossing(n, n, lat, side).alias("at")))
    second = F.transform(first, lambda x: F.struct(x["noon"].alias("noon"), crossing(x["noon"], x["at"], lat, side).alias("at")))
    return F.transform(second, lambda x: F.when(known, F.timestamp_seconds(
        F.rint(crossing(x["noon"], x["at"], lat, side) * 86_400 + J2000).cast("long"))))
