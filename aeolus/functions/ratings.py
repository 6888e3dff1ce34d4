"""Rating scales, kept as data and compiled into ``when`` chains.

A scale is a list of ``(op, threshold, label)`` bands tried in order, plus the
label for values past the last band. A null input never falls through to the
top band: it gets ``null_label`` (null unless stated).
"""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}

# UV index to sun-burn risk.
UV_BANDS = [("<=", 2, "Low"), ("<=", 5, "Moderate"), ("<=", 7, "High"), ("<=", 10, "Very High")]
UV_TOP = "Extreme"
# UV risk to the least and most minutes in which unprotected skin burns; null: no bound.
BURN_MINUTES = {"Low": (60, None), "Moderate": (30, 45), "High": (15, 25), "Very High": (10, 15), "Extreme": (None, 10)}
# Particulate matter (PM2.5 and PM10), micrograms per cubic metre.
PM_BANDS = [("<=", 12, "Good"), ("<=", 35.4, "Moderate"), ("<=", 55.4, "Poor"),
            ("<=", 150.4, "Unhealthy"), ("<=", 250.4, "Severe")]
PM_TOP = "Hazardous"
# Alternative PM10 scale.
PM10_ALT_BANDS = [("<=", 20, "Good"), ("<=", 50, "Moderate"), ("<=", 100, "Poor"),
                  ("<=", 150, "Very Poor")]
PM10_ALT_TOP = "Hazardous"
# Carbon dioxide, parts per million.
CO2_BANDS = [("<", 350, "Good"), ("<", 1000, "Moderate"), ("<", 2000, "Poor"),
             ("<", 5000, "Unhealthy"), ("<", 40000, "Severe")]
CO2_TOP = "Hazardous"
# Feels-like temperature in degrees Celsius to comfort.
COMFORT_BANDS = [("<", 6, "Freezing"), ("<", 15, "Cold"), ("<", 20, "Chilly"),
                 ("<", 26, "Perfect"), ("<", 31, "Warm"), ("<", 36, "Hot")]
COMFORT_TOP = "Boiling"
# Dam percent full to display colour.
DAM_BANDS = [("<=", 19, "#FF0000"), ("<=", 49, "#FF8C00"), ("<=", 70, "#4169E1")]
DAM_TOP = "#006400"
# Mean wind speed (mph) to wind class.
WIND_BANDS = [("<=", 3, "Calm"), ("<=", 5, "Light Breeze"), ("<=", 10, "Stiff Breeze"),
              ("<=", 25, "Windy")]
WIND_TOP = "High Winds"
# Fire alert level (lower-cased) to severity rank.
ALERT_SEVERITY = {"emergency warning": 4, "watch and act": 3, "advice": 2, "information": 1}


def band(c: Column, bands: list[tuple[str, float, str]], top: str,
         null_label: str | None = None, negative_label: str | None = None) -> Column:
    """Compile a band list into a first-match ``when`` chain over ``c``."""
    expr = F.when(c.isNull(), F.lit(null_label))
    if negative_label is not None:
        expr = expr.when(c < 0, F.lit(negative_label))
    for op, threshold, label in bands:
        expr = expr.when(_OPS[op](c, F.lit(threshold)), F.lit(label))
    return expr.otherwise(F.lit(top))


def uv_risk(uv_index: Column) -> Column:
    """Risk for an already truncated or rounded UV index."""
    return band(uv_index, UV_BANDS, UV_TOP)


def burn_minutes(uv_index: Column) -> tuple[Column, Column]:
    """Least and most minutes to sunburn at a UV index."""
    risk = uv_risk(uv_index)
    bound = lambda i: F.coalesce(*(F.when(risk == name, F.lit(m[i])) for name, m in BURN_MINUTES.items())).cast("int")
    return bound(0), bound(1)


def particulate_rating(pm: Column) -> Column:
    """PM2.5 / PM10 rating; negative or null is Unknown."""
    return band(pm, PM_BANDS, PM_TOP, null_label="Unknown", negative_label="Unknown")


def pm10_alt_rating(pm: Column) -> Column:
    """The alternative PM10 scale; negative or null is Unknown."""
    return band(pm, PM10_ALT_BANDS, PM10_ALT_TOP, null_label="Unknown", negative_label="Unknown")


def co2_rating(ppm: Column) -> Column:
    """CO2 rating; negative or null is Unknown."""
    return band(ppm, CO2_BANDS, CO2_TOP, null_label="Unknown", negative_label="Unknown")


def comfort_rating(feels_like_c: Column) -> Column:
    """Comfort word for a feels-like temperature; null for null."""
    return band(feels_like_c, COMFORT_BANDS, COMFORT_TOP)


def dam_colour(percent_full: Column) -> Column:
    """Display colour for a dam's percent full."""
    return band(percent_full, DAM_BANDS, DAM_TOP)


def wind_class(wind_mph: Column) -> Column:
    """Wind class of a mean wind speed in mph; null for null."""
    return band(wind_mph, WIND_BANDS, WIND_TOP)


def area_comfort(temp_c: Column, humidity: Column) -> Column:
    """Indoor comfort from temperature and humidity; null if either is null."""
    return (F.when(temp_c.isNull() | humidity.isNull(), F.lit(None).cast("string"))
            .when(temp_c < 21, "Chilly")
            .when(temp_c <= 27, F.when(humidity < 50, "Perfect").otherwise("Good"))
            .when(temp_c <= 30, "Reasonable")
            .when(temp_c <= 33, "Toasty")
            .otherwise("Way too hot!"))


def feels_like(temp_c: Column, heat_index_c: Column, wind_chill_c: Column) -> Column:
    """Heat index if above the temperature, else wind chill if below, else the temperature."""
    return (F.when(temp_c.isNull(), F.lit(None).cast("double"))
            .when(heat_index_c > temp_c, heat_index_c)
            .when(wind_chill_c < temp_c, wind_chill_c)
            .otherwise(temp_c))


def alert_severity(level: Column) -> Column:
    """Severity rank 4..0 of a fire alert level, case-insensitive."""
    lookup = F.create_map(*[x for k, v in ALERT_SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, F.lower(level)), F.lit(0)).cast("int")
