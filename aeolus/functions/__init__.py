"""Column expressions shared by the operators."""

from aeolus.functions.units import (
    f_to_c, inhg_to_hpa, mph_to_kmh, miles_to_km, inches_to_mm, lux_to_klux, feet_to_m,
)
from aeolus.functions.rounding import round_even, truncate
from aeolus.functions.compass import compass16, compass16_up, compass8, COMPASS_16, COMPASS_8
from aeolus.functions.ratings import (
    band, uv_risk, particulate_rating, pm10_alt_rating, co2_rating, comfort_rating,
    area_comfort, dam_colour, wind_class, feels_like,
)
from aeolus.functions.timezones import DEFAULT_TZ, local_date, local_wall_time

__all__ = [
    "f_to_c", "inhg_to_hpa", "mph_to_kmh", "miles_to_km", "inches_to_mm", "lux_to_klux",
    "feet_to_m", "round_even", "truncate", "compass16", "compass16_up", "compass8",
    "COMPASS_16", "COMPASS_8", "band", "uv_risk", "particulate_rating", "pm10_alt_rating",
    "co2_rating", "comfort_rating", "area_comfort", "dam_colour", "wind_class", "feels_like",
    "DEFAULT_TZ", "local_date", "local_wall_time",
]
