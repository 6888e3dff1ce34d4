"""Chart series and raw exports for a trailing period.

A series packs a station's readings of a bounded period (at most 28 days)
into parallel, time-ordered arrays. Values are collected as structs so that a
null measure keeps its position (a bare ``collect_list`` would drop it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.functions.rounding import round_even
from aeolus.functions.timezones import utc_offset_text
from aeolus.functions.units import (
    f_to_c, feet_to_m, inches_to_mm, inhg_to_hpa, lux_to_klux, miles_to_km, mph_to_kmh,
)
from aeolus.sources.tables import MEASURES

# Trailing periods a chart may ask for, in seconds; anything else means 24h.
PERIODS = {"24h": 86400, "72h": 3 * 86400, "7d": 7 * 86400, "28d": 28 * 86400}
DEFAULT_PERIOD = "24h"
# Export periods, in seconds.
EXPORT_PERIODS = {"7d": 7 * 86400, "30d": 30 * 86400}

SERIES_FIELDS = [
    "in_temp", "out_temp", "heat_index", "wind_chill", "barometer", "lightning_distance", "uv",
    "cloudbase", "in_humidity", "out_humidity", "rain", "wind_speed", "wind_gust", "wind_dir",
    "lightning_strikes", "luminosity",
]
SERIES_INPUTS = ["inTemp", "outTemp", "heatindex", "windchill", "barometer", "lightning_distance",
                 "UV", "cloudbase", "inHumidity", "outHumidity", "rain", "windSpeed", "windGust",
                 "windDir", "lightning_strike_count", "luminosity"]


def chart_period(period: str | None) -> str:
    """The period actually used: one of the known periods, else 24h."""
    return period if period in PERIODS else DEFAULT_PERIOD


def metric_values() -> list:
    """The sixteen converted, rounded chart measures of a reading."""
    def r2(c):
        return round_even(c, 2)
    return [
        r2(f_to_c(F.col("inTemp"))).alias("in_temp"),
        r2(f_to_c(F.col("outTemp"))).alias("out_temp"),
        r2(f_to_c(F.col("heatindex"))).alias("heat_index"),
        r2(f_to_c(F.col("windchill"))).alias("wind_chill"),
        r2(inhg_to_hpa(F.col("barometer"))).alias("barometer"),
        r2(miles_to_km(F.col("lightning_distance"))).alias("lightning_distance"),
        round_even(F.col("UV"), 0).alias("uv"),
        round_even(feet_to_m(F.col("cloudbase")), 0).alias("cloudbase"),
        F.col("inHumidity").alias("in_humidity"),
        F.col("outHumidity").alias("out_humidity"),
        inches_to_mm(F.col("rain")).alias("rain"),
        mph_to_kmh(F.col("windSpeed")).alias("wind_speed"),
        mph_to_kmh(F.col("windGust")).alias("wind_gust"),
        F.col("windDir").alias("wind_dir"),
        F.col("lightning_strike_count").alias("lightning_strikes"),
        lux_to_klux(F.col("luminosity")).alias("luminosity"),
    ]


def series_arrays(obs: DataFrame, period: str) -> DataFrame:
    """Per station, local times and the sixteen measures as parallel arrays.

    The output is one row per station, so a station's points meet in one
    task. That is bounded by the chart period, not by the archive: at most 28
    days of distinct readings keyed by the second (2,419,200 points), and the
    lists are built by partial aggregation before the shuffle.
    """
    local = F.date_format(F.from_utc_timestamp(F.col("ts"), F.col("tz")), "yyyy-MM-dd HH:mm:ss")
    points = obs.select("station_id", F.struct(
        F.col("dateTime").alias("t"), local.alias("times"), *metric_values()).alias("p"))
    packed = points.groupBy("station_id").agg(F.array_sort(F.collect_list("p")).alias("ps"))
    return packed.select(
        "station_id", F.lit(period).alias("period"),
        *[F.transform("ps", _field(f)).alias(f) for f in ["times"] + SERIES_FIELDS])


def _field(name: str):
    return lambda p: p.getField(name)


EXPORT_COLUMNS = ["station_id", "dateTime"] + MEASURES + ["conditions"]


def export_rows(obs: DataFrame) -> DataFrame:
    """Raw rows in stored units, the time written as local time with its offset."""
    local = F.date_format(F.from_utc_timestamp(F.col("ts"), F.col("tz")), "yyyy-MM-dd HH:mm:ss")
    stamp = F.concat(local, utc_offset_text(F.col("ts"), F.col("tz")))
    return obs.select("station_id", F.col("dateTime").alias("t"), stamp.alias("dateTime"),
                      *MEASURES, "conditions")
