"""Weekly summaries over local Sunday-to-Saturday weeks, and their trends.

A week summary aggregates the distinct readings of a station-week, converts to
metric, then rounds (aggregate, convert, round). One ``groupBy`` computes all
eighteen aggregates in a single pass with partial (map-side) aggregation, so
the shuffle carries one small row per station-week and task, however many
readings a week holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.functions.aggregates import argmax, exact_avg, exact_sum
from aeolus.functions.compass import compass16
from aeolus.functions.rounding import round_even, truncate
from aeolus.functions.timezones import local_date, week_start, zone_or_default
from aeolus.functions.units import f_to_c, inches_to_mm, inhg_to_hpa, mph_to_kmh
from aeolus.operators.daylight import in_daylight, with_sun

WEEKLY_MEASURES = ["outTemp", "outHumidity", "barometer", "windGust", "windSpeed", "windDir",
                   "rain", "UV", "lightning_strike_count", "pm10_0"]

WEEKLY_COLUMNS = [
    "station_id", "week_start", "week_end", "min_temp", "max_temp", "avg_temp",
    "min_humidity", "max_humidity", "avg_humidity", "min_pressure", "max_pressure",
    "avg_pressure", "max_wind_gust", "avg_wind_speed", "max_wind_gust_direction",
    "total_rainfall", "max_uv", "avg_uv", "max_lightning_strikes", "total_lightning_strikes",
    "max_pm10", "avg_pm10",
]

# Trend metrics and their absolute "flat" thresholds.
TREND_THRESHOLDS = {
    "avg_temp": 0.5, "avg_pressure": 0.5, "avg_pm10": 0.5, "avg_humidity": 2.0,
    "avg_wind_speed": 0.1, "total_rainfall": 0.1, "avg_uv": 0.1, "total_lightning_strikes": 0.0,
}
TREND_METRICS = list(TREND_THRESHOLDS)
# Relative change below which a week counts as stable.
RELATIVE_STABLE = 0.1


def with_week(obs: DataFrame) -> DataFrame:
    """Add ``local_date`` and ``week_start`` (the local Sunday) to zoned rows."""
    return (obs.withColumn("local_date", local_date(F.col("ts"), F.col("tz")))
            .withColumn("week_start", week_start(F.col("local_date"))))


def with_daylight_flag(obs: DataFrame, sun: DataFrame) -> DataFrame:
    """Flag rows inside their day's [sunrise, sunset]; null when the day lacks times."""
    joined = with_sun(obs, sun)
    return (joined.withColumn("is_daylight", in_daylight(F.col("ts"), F.col("sunrise"), F.col("sunset")))
            .drop("sunrise", "sunset"))


def weekly_aggregates(obs: DataFrame) -> DataFrame:
    """Raw (stored-unit) aggregates per (station_id, week_start)."""
    uv = F.col("UV")
    return obs.groupBy("station_id", "week_start").agg(
        F.min("outTemp").alias("a_min_t"), F.max("outTemp").alias("a_max_t"),
        exact_avg(F.col("outTemp")).alias("a_avg_t"),
        F.min("outHumidity").alias("a_min_h"), F.max("outHumidity").alias("a_max_h"),
        exact_avg(F.col("outHumidity")).alias("a_avg_h"),
        F.min("barometer").alias("a_min_p"), F.max("barometer").alias("a_max_p"),
        exact_avg(F.col("barometer")).alias("a_avg_p"),
        F.max("windGust").alias("a_max_g"), exact_avg(F.col("windSpeed")).alias("a_avg_ws"),
        argmax(F.col("windDir"), F.col("windGust")).alias("a_gust_dir"),
        exact_sum(F.col("rain")).alias("a_rain"),
        F.max(uv).alias("a_max_uv"),
        exact_avg(F.when(F.col("is_daylight"), uv)).alias("a_day_uv"),
        exact_avg(uv).alias("a_all_uv"),
        F.max("lightning_strike_count").alias("a_max_ls"),
        F.sum("lightning_strike_count").alias("a_sum_ls"),
        F.max("pm10_0").alias("a_max_pm"), exact_avg(F.col("pm10_0")).alias("a_avg_pm"),
    )


def weekly_fields(agg: DataFrame) -> DataFrame:
    """Convert and round raw week aggregates into the reported fields.

    ``agg`` may hold weeks without readings (all aggregates null): totals and
    ``max_lightning_strikes`` then read 0 and every other field null.
    """
    def r1(c: Column) -> Column:
        return round_even(c, 1)

    return agg.select(
        "station_id", "week_start",
        F.date_add("week_start", 6).alias("week_end"),
        r1(f_to_c(F.col("a_min_t"))).alias("min_temp"),
        r1(f_to_c(F.col("a_max_t"))).alias("max_temp"),
        r1(f_to_c(F.col("a_avg_t"))).alias("avg_temp"),
        truncate(F.col("a_min_h")).alias("min_humidity"),
        truncate(F.col("a_max_h")).alias("max_humidity"),
        r1(F.col("a_avg_h")).alias("avg_humidity"),
        r1(inhg_to_hpa(F.col("a_min_p"))).alias("min_pressure"),
        r1(inhg_to_hpa(F.col("a_max_p"))).alias("max_pressure"),
        r1(inhg_to_hpa(F.col("a_avg_p"))).alias("avg_pressure"),
        r1(mph_to_kmh(F.col("a_max_g"))).alias("max_wind_gust"),
        r1(mph_to_kmh(F.col("a_avg_ws"))).alias("avg_wind_speed"),
        compass16(F.col("a_gust_dir")).alias("max_wind_gust_direction"),
        r1(inches_to_mm(F.coalesce(F.col("a_rain"), F.lit(0.0)))).alias("total_rainfall"),
        truncate(F.col("a_max_uv")).alias("max_uv"),
        truncate(round_even(F.coalesce(F.col("a_day_uv"), F.col("a_all_uv")))).alias("avg_uv"),
        truncate(F.coalesce(F.col("a_max_ls"), F.lit(0.0))).alias("max_lightning_strikes"),
        truncate(F.coalesce(F.col("a_sum_ls"), F.lit(0.0))).alias("total_lightning_strikes"),
        truncate(F.col("a_max_pm")).alias("max_pm10"),
        r1(F.col("a_avg_pm")).alias("avg_pm10"),
    )


def week_calendar(stations: DataFrame, as_of_epoch: int, weeks: int) -> DataFrame:
    """The last ``weeks`` completed local weeks per station, k = 0 newest.

    The anchor is the latest Saturday on or before the as-of local date; week
    k runs Sunday anchor - 6 - 7k to Saturday anchor - 7k.
    """
    today = local_date(F.timestamp_seconds(F.lit(as_of_epoch)), F.col("tz"))
    anchor = F.date_sub(today, F.dayofweek(today) % 7)
    return (stations.select("station_id", zone_or_default(F.col("tz")).alias("tz"))
            .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
            .withColumn("week_start", F.date_sub(anchor, F.col("k") * 7 + 6))
            .select("station_id", "k", "week_start"))


def with_empty_weeks(agg: DataFrame) -> DataFrame:
    """Week aggregates plus an all-null row for every week between a station's weeks.

    Each week row is followed by the weeks missing before the station's next
    week (``lead`` over the station's own weekly rows, a small window), so
    the whole span from first to last week is covered without a self-join.
    """
    w = Window.partitionBy("station_id").orderBy("week_start")
    gap = F.coalesce(F.datediff(F.lead("week_start").over(w), F.col("week_start")) / 7 - 1, F.lit(0))
    value_cols = [c for c in agg.columns if c not in ("station_id", "week_start")]
    spread = (agg.withColumn("_gap", gap.cast("int"))
              .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_gap")))))
    return spread.select(
        "station_id", F.date_add("week_start", F.col("_i") * 7).alias("week_start"),
        *[F.when(F.col("_i") == 0, F.col(c)).alias(c) for c in value_cols])


def summaries_for(calendar: DataFrame, agg: DataFrame) -> DataFrame:
    """Week summaries for exactly the calendar's station-weeks, empty weeks included."""
    return weekly_fields(calendar.join(agg, ["station_id", "week_start"], "left"))


def metric_rows(weekly: DataFrame) -> DataFrame:
    """One row per station, week and trend metric, value as double."""
    return weekly.select(
        "station_id", "week_start",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in TREND_METRICS
        ])).alias("m"),
    ).select("station_id", "week_start", "m.metric", "m.value")


def pair_with_previous(weekly: DataFrame) -> DataFrame:
    """Each week's metric beside the same metric of the week exactly 7 days earlier.

    Weeks without such a predecessor are dropped. The window runs over the
    small weekly table (one row per station, week and metric).
    """
    w = Window.partitionBy("station_id", "metric").orderBy("week_start")
    rows = metric_rows(weekly)
    return (rows.withColumn("prev_week", F.lag("week_start").over(w))
            .withColumn("previous", F.lag("value").over(w))
            .filter(F.col("prev_week") == F.date_sub("week_start", 7))
            .select("station_id", "week_start", "metric",
                    F.col("value").alias("current"), "previous"))


def absolute_trend(current: Column, previous: Column, metric: Column) -> Column:
    threshold = F.element_at(
        F.create_map(*[x for k, v in TREND_THRESHOLDS.items() for x in (F.lit(k), F.lit(float(v)))]),
        metric)
    diff = current - previous
    return (F.when(current.isNull() | previous.isNull() | (F.abs(diff) <= threshold), F.lit("flat"))
            .when(diff > 0, F.lit("up")).otherwise(F.lit("down")))


def relative_trend(current: Column, previous: Column) -> Column:
    diff = current - previous
    return (F.when(current.isNull() | previous.isNull() | (previous == 0), F.lit("stable"))
            .when(F.abs(diff) / F.abs(previous) < RELATIVE_STABLE, F.lit("stable"))
            .when(diff > 0, F.lit("up")).otherwise(F.lit("down")))
