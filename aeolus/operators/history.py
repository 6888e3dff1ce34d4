"""Stations' histories looked through for outages, lightning, sun and newest values.

A station that logs every few seconds holds a large share of all readings, so
nothing here sorts a station's whole history in one task: windows span a UTC day
of one station, and what links the days is one small row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.functions.aggregates import argmax, exact_avg, exact_sum, newest
from aeolus.functions.ratings import burn_minutes, uv_risk
from aeolus.functions.timezones import local_date
from aeolus.functions.units import f_to_c, inches_to_mm
from aeolus.operators.series import SERIES_FIELDS, metric_values

DAY = 86_400
# Seconds between readings of a station that logs as it should.
CADENCE = 300


def outages(readings: DataFrame, as_of: int, cadence: int = CADENCE) -> DataFrame:
    """Stretches of more than ``cadence`` seconds without a reading, up to ``as_of``.

    ``readings(station_id, dateTime)`` ends at ``as_of``; repeated rows don't matter.
    """
    days = readings.withColumn("day", F.floor(F.col("dateTime") / DAY))
    after = F.lead("dateTime").over(Window.partitionBy("station_id", "day").orderBy("dateTime"))
    inside = days.withColumn("next", after).select("station_id", F.col("dateTime").alias("last"), "next").where("next IS NOT NULL")
    edges = days.groupBy("station_id", "day").agg(F.min("dateTime").alias("first"), F.max("dateTime").alias("last"))
    between = edges.select("station_id", "last", F.lead("first").over(Window.partitionBy("station_id").orderBy("day")).alias("next"))
    silent = F.coalesce("next", F.lit(as_of)) - F.col("last")
    return (inside.unionByName(between).withColumn("silent_s", silent).where(F.col("silent_s") > cadence)
            .select("station_id", F.timestamp_seconds("last").alias("last_reading"),
                    F.timestamp_seconds("next").alias("resumed_at"), "silent_s",
                    F.floor((F.col("silent_s") - 1) / cadence).alias("missed_readings")))


def lightning_records(strikes: DataFrame) -> DataFrame:
    """Each station's most strikes within 24 hours, both ends included, the earliest such period on ties.

    ``strikes`` holds the distinct readings with strikes, with ``ts`` and ``tz``.
    A total only rises at such a reading, so no other can end the first greatest
    period. Each reading also stands in the day after its own, where periods
    that began before midnight need it.
    """
    day = F.floor(F.col("dateTime") / DAY)
    placed = strikes.select("station_id", "dateTime", "ts", "tz", "lightning_strike_count",
                            F.inline(F.array(F.struct(day.alias("day"), F.lit(True).alias("own")),
                                             F.struct((day + 1).alias("day"), F.lit(False).alias("own")))))
    period = Window.partitionBy("station_id", "day").orderBy("dateTime").rangeBetween(-DAY, 0)
    return (placed.withColumn("total", F.sum("lightning_strike_count").over(period)).where("own")
            .groupBy("station_id").agg(F.max("total").alias("total"), argmax(F.struct("ts", "tz"), F.col("total")).alias("end"))
            .select("station_id", F.col("total").cast("bigint").alias("strikes"), F.col("end.ts").alias("ended_at"),
                    local_date(F.col("end.ts"), F.col("end.tz")).alias("record_date")))


def sun_protection(obs: DataFrame) -> DataFrame:
    """Per station and local date: highest UV index, minutes to sunburn, and when the risk is above low."""
    index = F.floor(F.col("UV") + 0.5).cast("bigint")
    risky = F.when(F.col("uv_index") > 2, F.col("ts"))
    days = (obs.where(F.col("UV").isNotNull()).withColumn("uv_index", index).groupBy("station_id", "local_date")
            .agg(F.max("uv_index").alias("max_uv_index"), argmax(F.col("ts"), F.col("uv_index")).alias("max_uv_at"),
                 F.min(risky).alias("risk_from"), F.max(risky).alias("risk_until")))
    least, most = burn_minutes(F.col("max_uv_index"))
    return days.select("station_id", "local_date", "max_uv_index", "max_uv_at", uv_risk(F.col("max_uv_index")).alias("uv_risk"),
                       least.alias("burn_min_minutes"), most.alias("burn_max_minutes"), "risk_from", "risk_until")


def last_valid(obs: DataFrame) -> DataFrame:
    """Newest non-null value of every charted measure, one row per station and measure."""
    values = obs.select("station_id", "dateTime", "ts", *metric_values())
    newest = values.groupBy("station_id").agg(*(
        F.max_by(F.struct(F.col(m).cast("double").alias("value"), F.col("ts").alias("read_at")),
                 F.when(F.col(m).isNotNull(), F.col("dateTime"))).alias(m) for m in SERIES_FIELDS))
    return newest.select("station_id", F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(m)["value"].alias("value"), F.col(m)["read_at"].alias("read_at"))
        for m in SERIES_FIELDS))))


def five_minute_readings(obs: DataFrame, tasks: int) -> DataFrame:
    """Readings combined over five-minute intervals, named by their end; a reading at an end belongs to it.

    Means of pressure, temperature, humidity and wind, sums of rain and strikes, the
    least distance of lightning that struck, and the newest condition code. Values
    keep their units, and intervals without readings have no row. ``tasks`` tasks share the intervals.
    """
    end = F.ceil(F.col("dateTime") / CADENCE) * CADENCE
    means = [exact_avg(F.col(c)).alias(c) for c in ("barometer", "pressure", "outTemp", "outHumidity", "windSpeed")]
    sums = [exact_sum(F.col(c)).alias(c) for c in ("rain", "lightning_strike_count")]
    struck = F.when(F.col("lightning_strike_count") >= 1, F.col("lightning_distance"))
    return (obs.withColumn("end", end).repartition(tasks, "station_id", "end").groupBy("station_id", "end")
            .agg(F.count(F.lit(1)).alias("readings"), *means, *sums, F.min(struck).alias("lightning_distance"),
                 newest(F.col("conditions")).alias("conditions"))
            .withColumnRenamed("end", "dateTime"))


def rain_ahead(obs: DataFrame, tasks: int) -> DataFrame:
    """Millimetres of rain in the 24 hours after each reading; null without a rain value in that time.

    They are what falls after the reading on its own day, and on the next one up to
    the same time. Both are running sums within a day, so a station that logs every
    few seconds costs no more per reading. ``tasks`` tasks share the days.
    """
    at = F.col("dateTime")
    rows = obs.select("station_id", F.inline(F.array(
        F.struct(at.alias("reading"), at.alias("at"), F.col("rain").alias("rain"), F.lit(True).alias("own")),
        F.struct(at.alias("reading"), (at + DAY).alias("at"), F.lit(None).cast("double").alias("rain"), F.lit(False).alias("own")))))
    day = Window.partitionBy("station_id", "day")
    until = day.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    wet = F.greatest("rain", F.lit(0.0)).try_cast("decimal(28,18)")  # exact, so that differences are too

    def part(total: Column) -> Column:
        return F.when(F.col("own"), total.over(day) - total.over(until)).otherwise(total.over(until))

    return (rows.withColumn("day", F.floor(F.col("at") / DAY)).repartition(tasks, "station_id", "day")
            .withColumns({"inches": part(F.sum(wet)), "values": part(F.count("rain"))})
            .select("station_id", F.col("reading").alias("dateTime"), "inches", "values").repartition(tasks, "station_id", "dateTime")
            .groupBy("station_id", "dateTime").agg(F.sum("inches").alias("inches"), F.sum("values").alias("values"))
            .select("station_id", "dateTime", F.when(F.col("values") > 0, inches_to_mm(F.col("inches").cast("double"))).alias("rain_next")))


def monthly_normals(obs: DataFrame) -> DataFrame:
    """Each station's months, and beside each the mean of the same month in its other years.

    ``obs`` has ``local_date``. A month's temperature is the mean of its dates' means,
    and its rain that of a date with rain values, so months with gaps compare.
    """
    wet = F.when(F.col("rain") > 0, F.col("rain"))
    dates = obs.groupBy("station_id", "local_date").agg(
        f_to_c(exact_avg(F.col("outTemp"))).alias("temp"), exact_sum(wet).alias("wet"), F.count("rain").alias("rains"))
    months = dates.groupBy("station_id", F.trunc("local_date", "month").alias("month")).agg(
        F.count("temp").alias("temp_dates"), exact_avg(F.col("temp")).alias("mean_temp_c"),
        F.count_if(F.col("rains") > 0).alias("rain_dates"), F.coalesce(exact_sum(F.col("wet")), F.lit(0.0)).alias("wet"))
    months = months.where("temp_dates > 0 OR rain_dates > 0").withColumn(
        "rain_per_day_mm", F.when(F.col("rain_dates") > 0, inches_to_mm(F.col("wet")) / F.col("rain_dates")))
    # The other years of a month are the rows before and after it.
    years = Window.partitionBy("station_id", F.month("month")).orderBy("month")
    before, after = years.rowsBetween(Window.unboundedPreceding, -1), years.rowsBetween(1, Window.unboundedFollowing)

    def normal(name: str) -> Column:
        sums = [F.coalesce(F.sum(name).over(w), F.lit(0.0)) for w in (before, after)]
        return F.try_divide(sums[0] + sums[1], F.count(name).over(before) + F.count(name).over(after))

    return months.select("station_id", "month", "temp_dates", "mean_temp_c", normal("mean_temp_c").alias("normal_temp_c"),
                         "rain_dates", "rain_per_day_mm", normal("rain_per_day_mm").alias("normal_rain_per_day_mm"))
