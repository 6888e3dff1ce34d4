"""Compass labels for wind bearings (degrees the wind comes from)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen compass points, clockwise from north.
COMPASS_16 = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
              "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
# The eight compass points, clockwise from north.
COMPASS_8 = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def _pick(labels: list[str], index: Column) -> Column:
    picked = F.element_at(F.array(*[F.lit(x) for x in labels]), index.cast("int") + 1)
    return F.when(index.isNotNull(), picked)


def compass16(deg: Column) -> Column:
    """16-point label at index round(deg / 22.5) mod 16, halves to even."""
    return _pick(COMPASS_16, F.pmod(F.rint(deg / 22.5), F.lit(16.0)))


def compass16_up(deg: Column) -> Column:
    """16-point label at index floor(deg / 22.5 + 0.5) mod 16, halves rounded up."""
    return _pick(COMPASS_16, F.pmod(F.floor(deg / 22.5 + 0.5), F.lit(16)))


def compass8(deg: Column) -> Column:
    """8-point label by 45-degree sectors closed below; null outside [0, 360].

    North covers [337.5, 360] and [0, 22.5).
    """
    index = F.pmod(F.floor((deg + 22.5) / 45), F.lit(8))
    return F.when((deg >= 0) & (deg <= 360), _pick(COMPASS_8, index))
