"""Aggregates per station and local date that can be added up to weeks, years or whole histories.

Sums are kept as exact decimals with their counts, and extremes with their times, so
weeks and records made from days equal those made from readings. A stored table of
days needs only the days of a new delivery computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.functions.aggregates import argmax, argmin, exact_parts, exact_total
from aeolus.functions.timezones import week_start
from aeolus.operators.summaries import records_of_days

DAY_KEY = ["station_id", "local_date"]
MEANS = ["outTemp", "outHumidity", "barometer", "windSpeed", "UV", "pm10_0"]
RANGES = ["outTemp", "outHumidity", "barometer"]
DAY_MEASURES = [*MEANS, "windGust", "windDir", "rain", "lightning_strike_count"]
EXACT = "decimal(38,18)"


def day_aggregates(obs: DataFrame, sun: DataFrame) -> DataFrame:
    """One row per station and local date of distinct readings with ``local_date``.

    The day's times and UV values travel as a list, so that sun times are joined with
    days and not with readings.
    """
    def best(measure: Column, lowest: bool = False, **more: str) -> Column:
        value = F.struct(measure.alias("v"), *(F.col(c).alias(n) for n, c in more.items()), F.col("dateTime").alias("t"))
        return (argmin if lowest else argmax)(value, measure)

    def sums(name: str, value: Column) -> list[Column]:
        exact, rest = exact_parts(value)
        return [exact.alias(f"{name}_sum"), rest.alias(f"{name}_rest")]

    wet = F.when(F.col("rain") > 0, F.col("rain"))
    strikes = F.when(F.col("lightning_strike_count") > 0, F.col("lightning_strike_count"))
    days = obs.groupBy(*DAY_KEY).agg(
        *(c for m in MEANS for c in (*sums(m, F.col(m)), F.count(m).alias(f"{m}_n"))),
        *(f(m).alias(f"{m}_{n}") for m in RANGES for n, f in (("min", F.min), ("max", F.max))),
        *sums("rain", F.col("rain")), *sums("wet", wet),
        F.sum("lightning_strike_count").alias("strikes"), F.max("lightning_strike_count").alias("strikes_max"),
        best(F.col("outTemp")).alias("mx"), best(F.col("outTemp"), lowest=True).alias("mn"),
        best(F.col("outHumidity"), temp="outTemp").alias("hum"), best(F.col("windGust"), dir="windDir").alias("gust"),
        best(F.col("UV")).alias("uv"), best(F.col("pm10_0")).alias("pm"), best(strikes).alias("ls"),
        F.collect_list(F.when(F.col("UV").isNotNull(), F.struct("ts", "UV"))).alias("uvs"))
    lit_up = F.filter("uvs", lambda r: r["ts"].between(F.col("sunrise"), F.col("sunset")) & (F.abs(r["UV"]) < 1e9))
    added = F.aggregate("lit_up", F.lit(0).cast(EXACT), lambda total, r: (total + r["UV"].cast(EXACT)).cast(EXACT))
    return (days.join(sun.select(*DAY_KEY, "sunrise", "sunset"), DAY_KEY, "left").withColumn("lit_up", lit_up)
            .withColumns({"day_uv_sum": added, "day_uv_n": F.coalesce(F.size("lit_up"), F.lit(0))})
            .drop("uvs", "lit_up", "sunrise", "sunset"))


def all_time_of_days(days: DataFrame) -> DataFrame:
    """All-time records per station from ``day_aggregates``."""
    return records_of_days(days.withColumn("wet", exact_total(F.col("wet_sum"), F.col("wet_rest"))))


def weeks_of_days(days: DataFrame) -> DataFrame:
    """The aggregates of ``weekly_aggregates``, added up from ``day_aggregates``."""
    def total(name: str) -> Column:
        return exact_total(F.sum(f"{name}_sum"), F.sum(f"{name}_rest"))

    def mean(name: str) -> Column:
        return F.try_divide(total(name), F.sum(f"{name}_n"))

    gust = F.when(F.col("gust.v").isNotNull(), F.struct("gust.v", -F.col("gust.t")))
    return days.groupBy("station_id", week_start(F.col("local_date")).alias("week_start")).agg(
        F.min("outTemp_min").alias("a_min_t"), F.max("outTemp_max").alias("a_max_t"), mean("outTemp").alias("a_avg_t"),
        F.min("outHumidity_min").alias("a_min_h"), F.max("outHumidity_max").alias("a_max_h"), mean("outHumidity").alias("a_avg_h"),
        F.min("barometer_min").alias("a_min_p"), F.max("barometer_max").alias("a_max_p"), mean("barometer").alias("a_avg_p"),
        F.max("gust.v").alias("a_max_g"), mean("windSpeed").alias("a_avg_ws"), F.max_by("gust.dir", gust).alias("a_gust_dir"),
        total("rain").alias("a_rain"), F.max("uv.v").alias("a_max_uv"),
        F.try_divide(F.sum("day_uv_sum").cast("double"), F.sum("day_uv_n")).alias("a_day_uv"), mean("UV").alias("a_all_uv"),
        F.max("strikes_max").alias("a_max_ls"), F.sum("strikes").alias("a_sum_ls"),
        F.max("pm.v").alias("a_max_pm"), mean("pm10_0").alias("a_avg_pm"))
