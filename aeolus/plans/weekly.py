"""Weekly jobs: current weeks, trends, the weekly cache, and the full history."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.functions.aggregates import exact_avg
from aeolus.functions.rounding import round_even, truncate
from aeolus.operators import daylight
from aeolus.operators import weekly as W
from aeolus.operators.daylight import daylight_rows
from aeolus.operators.days import DAY_KEY, DAY_MEASURES, day_aggregates, weeks_of_days
from aeolus.plans.common import (DAY, DEFAULT_AS_OF, VERSION, epoch, newest_rows, newest_version, next_version_path,
                                 sun_table, zoned_stations)
from aeolus.session import new_version_path, use_utc, warehouse_path
from aeolus.sources.archive import observations
from aeolus.sources.tables import SCHEMAS, read_stations

TREND_COLUMNS = ["station_id", "week_start", "metric", "current", "previous", "trend"]


def station_days(spark: SparkSession, data_dir: str, since: int | None = None, until: int | None = None,
                 only: DataFrame | None = None) -> DataFrame:
    """Day aggregates of distinct readings; with ``only``, just of these stations' dates."""
    obs = W.with_week(observations(spark, data_dir, DAY_MEASURES, since=since, until=until, zone=True))
    if only is not None:
        obs = obs.join(only, DAY_KEY, "left_semi")
    return day_aggregates(obs, sun_table(spark, data_dir, since, until))


def day_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The day aggregates stored in ``table_dir``, each as last computed; None if there are none."""
    try:
        log = spark.read.option("basePath", table_dir).parquet(f"{table_dir}/{VERSION}=*")
    except AnalysisException:
        return None
    return newest_rows(log, DAY_KEY, VERSION)


def day_table_update(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                     delivery: str | None = None) -> DataFrame:
    """Store every station's day aggregates, or bring them up to date after a delivery.

    ``delivery`` is the path of readings that landed since the last run: only the
    days it has readings of are computed again, from all their readings, and written
    as a further version. Without it, or where nothing is stored yet, all days are.
    Weekly summaries and all-time records can be read from the table (``days_dir``).
    Returns the days written, with their number of temperature readings.
    """
    use_utc(spark)
    table_dir = table_dir or new_version_path(warehouse_path(spark, "station_days"))
    version = newest_version(spark, table_dir)[0]
    if delivery is None or version is None:
        days = station_days(spark, data_dir)
    else:
        landed = observations(spark, data_dir, [], zone=True, keep_copies=True,
                              raw=spark.read.schema(SCHEMAS["archive"]).parquet(delivery))
        changed = W.with_week(landed).groupBy(*DAY_KEY).agg(F.min("dateTime").alias("lo"), F.max("dateTime").alias("hi"))
        span = changed.agg(F.min("lo"), F.max("hi")).first()
        since, until = (0, 0) if span[0] is None else (span[0] - DAY, span[1] + DAY)
        days = station_days(spark, data_dir, since, until, changed.select(*DAY_KEY))
    target = next_version_path(table_dir, version)
    days.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*DAY_KEY, F.col("outTemp_n").alias("readings"))


def recent_weeks(spark: SparkSession, data_dir: str, as_of: str, weeks: int) -> DataFrame:
    """Summaries of the last ``weeks`` completed weeks of every registered station, with k."""
    t = epoch(as_of)
    calendar = W.week_calendar(zoned_stations(spark, data_dir), t, weeks)
    # Bound the scan: the oldest week starts at most 7*weeks+6 days (plus a zone
    # offset) before as_of; the newest may run to the end of as_of's local day.
    since = t - (7 * weeks + 8) * DAY
    until = t + 2 * DAY
    agg = weeks_of_days(station_days(spark, data_dir, since, until))
    return (W.summaries_for(calendar, agg)
            .join(calendar.select("station_id", "week_start", "k"), ["station_id", "week_start"]))


def weekly_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Summary of each registered station's newest and previous completed week.

    One row per station and week (k = 0, 1), even without readings.
    """
    use_utc(spark)
    return recent_weeks(spark, data_dir, as_of, 2).select(W.WEEKLY_COLUMNS)


def weekly_trends(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Week-over-week trend of eight metrics for the last two completed weeks.

    Week k (0, 1) is compared with week k + 1 using absolute thresholds.
    """
    use_utc(spark)
    weeks = recent_weeks(spark, data_dir, as_of, 3).select(W.WEEKLY_COLUMNS)
    pairs = W.pair_with_previous(weeks)
    return pairs.withColumn("trend", W.absolute_trend(F.col("current"), F.col("previous"),
                                                       F.col("metric"))).select(TREND_COLUMNS)


def weekly_summary_history(spark: SparkSession, data_dir: str, days_dir: str | None = None) -> DataFrame:
    """Weekly summary of every local week of every station's history, empty weeks included.

    With ``days_dir`` it is made from the day aggregates that ``day_table_update``
    stored there, and no reading is read.
    """
    use_utc(spark)
    agg = weeks_of_days(day_table(spark, days_dir) if days_dir else station_days(spark, data_dir))
    return W.weekly_fields(W.with_empty_weeks(agg)).select(W.WEEKLY_COLUMNS)


def weekly_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week trends across every station's whole weekly history."""
    history = weekly_summary_history(spark, data_dir)
    pairs = W.pair_with_previous(history)
    return pairs.withColumn("trend", W.absolute_trend(F.col("current"), F.col("previous"),
                                                       F.col("metric"))).select(TREND_COLUMNS)


def weekly_cache_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current weekly cache: the newest version written by ``weekly_cache_build``."""
    return newest_version(spark, table_dir)[1]


def weekly_cache_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       table_dir: str | None = None) -> DataFrame:
    """Store the last three weekly summaries and report relative trends.

    The cache is a table keyed by (station_id, week_start), partitioned by
    ``week_start``. Each run writes a new version of it (``version=<n>``
    beside the older ones, which are kept): the previous version's rows for
    other weeks plus weeks 0-2 of every registered station, so only those
    weeks are replaced and a rerun on the same input gives the same rows.
    Readers take the newest version (``weekly_cache_table``). The returned
    rows compare week 0 with week 1 as stored, by relative change.
    """
    use_utc(spark)
    table_dir = table_dir or warehouse_path(spark, "weekly_summary")
    weeks = recent_weeks(spark, data_dir, as_of, 3)
    newest = weeks.filter(F.col("k") == 0).select("station_id", "week_start")
    fresh = weeks.select(W.WEEKLY_COLUMNS)
    previous_version, previous = newest_version(spark, table_dir)
    # The rewritten weeks are the calendar's (every station-week of it has a row
    # in ``fresh``); taking them from the small calendar avoids a second
    # evaluation of the weekly aggregation.
    rewritten = W.week_calendar(zoned_stations(spark, data_dir), epoch(as_of), 3).select("week_start").distinct()
    rows = fresh if previous is None else (
        previous.join(rewritten, "week_start", "left_anti").select(W.WEEKLY_COLUMNS).unionByName(fresh))
    target = next_version_path(table_dir, previous_version)
    (rows.repartition("week_start")
     .write.mode("errorifexists").partitionBy("week_start").parquet(target))
    stored = spark.read.parquet(target)
    current = newest.join(stored, ["station_id", "week_start"])
    pairs = W.metric_rows(current).withColumnRenamed("value", "current").join(
        W.metric_rows(stored.join(newest.withColumn("week_start", F.date_sub("week_start", 7)),
                                  ["station_id", "week_start"]))
        .withColumn("week_start", F.date_add("week_start", 7))
        .withColumnRenamed("value", "previous"),
        ["station_id", "week_start", "metric"], "left")
    return (pairs.withColumn("trend", W.relative_trend(F.col("current"), F.col("previous")))
            .select(TREND_COLUMNS))


def daylight_readings(spark: SparkSession, data_dir: str, margin_minutes: int = 0,
                      keep_missing: bool = False) -> DataFrame:
    """Readings between local sunrise and sunset of their day, with optional margins."""
    use_utc(spark)
    obs = W.with_week(observations(spark, data_dir, [], zone=True))
    rows = daylight_rows(obs, sun_table(spark, data_dir), margin_minutes, keep_missing)
    return rows.select("station_id", "dateTime", "local_date")


DAYLIGHT_UV_COLUMNS = ["station_id", "local_date", "uv_readings", "daylight_uv_readings",
                       "all_avg_uv", "daylight_avg_uv", "avg_uv"]


def daylight_uv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local date, the mean UV of daylight readings and of all readings.

    These are the two inputs behind a week's ``avg_uv``, shown per day so a
    surprising weekly figure can be traced: the daylight mean (readings inside
    the day's [sunrise, sunset]) is used when the day has sun times and
    daylight UV readings, otherwise the mean of all the day's readings. Both
    means are exact (order-independent) and rounded half to even to two
    places; ``avg_uv`` applies the weekly choice and rounds to a whole number.
    One row per station-day holding readings, from a single partially
    aggregated ``groupBy`` over the distinct readings.
    """
    use_utc(spark)
    obs = observations(spark, data_dir, ["UV"], zone=True)
    flagged = W.with_daylight_flag(W.with_week(obs), sun_table(spark, data_dir))
    uv = F.col("UV")
    day_uv = F.when(F.col("is_daylight"), uv)
    agg = flagged.groupBy("station_id", "local_date").agg(
        F.count(uv).alias("uv_readings"), F.count(day_uv).alias("daylight_uv_readings"),
        exact_avg(uv).alias("_all"), exact_avg(day_uv).alias("_day"))
    return agg.select(
        "station_id", "local_date", "uv_readings", "daylight_uv_readings",
        round_even(F.col("_all"), 2).alias("all_avg_uv"),
        round_even(F.col("_day"), 2).alias("daylight_avg_uv"),
        truncate(round_even(F.coalesce(F.col("_day"), F.col("_all")))).alias("avg_uv"))


def sun_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunrise and sunset instants per station and requested local date."""
    use_utc(spark)
    return sun_table(spark, data_dir)


def sun_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunrise and sunset for every local date of every registered station's readings.

    Days without a usable sun-times document get computed instants, so daylight
    figures need not fall back to whole days.
    """
    use_utc(spark)
    days = (W.with_week(observations(spark, data_dir, [], zone=True, keep_copies=True))
            .select("station_id", "local_date").distinct())
    return daylight.sun_calendar(days, read_stations(spark, data_dir), sun_table(spark, data_dir))
