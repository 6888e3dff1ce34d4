"""Station reports: trailing summaries, records, daily rollups, series and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.operators import history as H
from aeolus.operators import series as S
from aeolus.operators import summaries as R
from aeolus.operators.days import all_time_of_days
from aeolus.operators.weekly import with_week
from aeolus.plans.common import DAY, DEFAULT_AS_OF, epoch
from aeolus.plans.weekly import day_table
from aeolus.session import new_version_path, use_utc, warehouse_path
from aeolus.sources.archive import mark_distinct, observations, read_archive_jdbc, task_count
from aeolus.sources.tables import MEASURES, read_stations, read_table

SUMMARY_MEASURES = ["outTemp", "windGust", "windDir", "rain"]
RECORD_MEASURES = ["outTemp", "outHumidity", "windGust", "windDir", "rain", "UV", "pm10_0",
                   "lightning_strike_count"]


def _ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.station_ids(read_stations(spark, data_dir), read_table(spark, data_dir, "archive"))


def rainfall_24h(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rain in mm over the closed trailing 24 hours, for every known station."""
    use_utc(spark)
    t = epoch(as_of)
    obs = observations(spark, data_dir, ["rain"], since=t - DAY, until=t)
    return R.rain_24h(obs, _ids(spark, data_dir))


def weather_24h(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Trailing 24-hour extremes, peak gust with direction, and rain, per known station."""
    use_utc(spark)
    t = epoch(as_of)
    obs = observations(spark, data_dir, SUMMARY_MEASURES, since=t - DAY, until=t)
    return R.summary_24h(obs, _ids(spark, data_dir))


def _dated(spark: SparkSession, data_dir: str, measures: list[str], where: Column | None = None) -> DataFrame:
    return with_week(observations(spark, data_dir, measures, zone=True, where=where))


def all_time_records(spark: SparkSession, data_dir: str, days_dir: str | None = None) -> DataFrame:
    """Dated all-time records per station with readings.

    With ``days_dir`` they are made from the day aggregates that ``day_table_update``
    stored there.
    """
    use_utc(spark)
    if days_dir:
        return all_time_of_days(day_table(spark, days_dir))
    return R.all_time_records(_dated(spark, data_dir, RECORD_MEASURES))


def records_board(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each station's all-time records beside its trailing 24-hour summary."""
    records = all_time_records(spark, data_dir)
    day = weather_24h(spark, data_dir, as_of).select(
        "station_id", F.col("max_temp_c").alias("day_max_temp_c"),
        F.col("min_temp_c").alias("day_min_temp_c"), F.col("max_gust_kmh").alias("day_max_gust_kmh"),
        F.col("gust_direction").alias("day_gust_direction"), F.col("rain_mm").alias("day_rain_mm"))
    return records.join(day, "station_id", "left")


def daily_rain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain total and last wet time per station and local date with rain."""
    use_utc(spark)
    return R.daily_rain(_dated(spark, data_dir, ["rain"], where=F.col("rain") > 0))


def wettest_days(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Top k wettest local dates per station."""
    use_utc(spark)
    return R.wettest_days(R.daily_rain(_dated(spark, data_dir, ["rain"], where=F.col("rain") > 0)), k)


def training_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days of history per station, first to last reading."""
    use_utc(spark)
    obs = read_table(spark, data_dir, "archive").select("station_id", "dateTime")
    return R.training_days(obs, _ids(spark, data_dir))


COMFORT_MEASURES = ["outTemp", "dewpoint", "heatindex", "windchill", "outHumidity", "windSpeed"]


def comfort_levels(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest comfort reading per station at or before as_of."""
    use_utc(spark)
    obs = observations(spark, data_dir, COMFORT_MEASURES, until=epoch(as_of), keep_copies=True)
    return R.latest_comfort(obs)


def comfort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feels-like temperature and comfort of every reading with the three inputs."""
    use_utc(spark)
    return R.comfort_history(observations(spark, data_dir, COMFORT_MEASURES[:4]))


def lightning_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with lightning strikes, with count and distance in km."""
    use_utc(spark)
    obs = observations(spark, data_dir, ["lightning_strike_count", "lightning_distance"],
                       where=F.col("lightning_strike_count") >= 1)
    return R.lightning_activity(obs)


def mean_wind_direction(spark: SparkSession, data_dir: str, toward: bool = False) -> DataFrame:
    """Circular mean wind direction per station and local date."""
    use_utc(spark)
    return R.mean_wind_direction(_dated(spark, data_dir, ["windDir"]), toward)


def wind_compass_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three compass labels for every wind direction reading."""
    use_utc(spark)
    return R.wind_compass_labels(observations(spark, data_dir, ["windDir"]))


def daily_means(spark: SparkSession, data_dir: str, since: str | int | None = None) -> DataFrame:
    """Mean °C and hPa per station and UTC day (optionally from ``since`` on)."""
    use_utc(spark)
    bound = None if since is None else epoch(since)
    return R.daily_means(observations(spark, data_dir, ["outTemp", "barometer"], since=bound))


def live_conditions_card(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current-conditions card per station from its newest reading of the last day."""
    use_utc(spark)
    t = epoch(as_of)
    measures = ["outTemp", "outHumidity", "windSpeed", "windDir", "UV", "lightning_strike_count",
                "lightning_distance", "rain"]
    obs = observations(spark, data_dir, measures, since=t - DAY, until=t)
    card = obs.filter(F.col("dateTime") <= t - 300)
    return R.live_card(card, obs)


def station_series(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                   period: str | None = S.DEFAULT_PERIOD) -> DataFrame:
    """Chart arrays per station for a trailing period ending 5 minutes before as_of."""
    use_utc(spark)
    used = S.chart_period(period)
    t = epoch(as_of)
    obs = observations(spark, data_dir, S.SERIES_INPUTS, since=t - S.PERIODS[used], until=t - 300,
                       zone=True)
    return S.series_arrays(obs, used)


def last_valid_values(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                      period: str | None = S.DEFAULT_PERIOD) -> DataFrame:
    """Newest valid value of every charted measure per station within a chart's period."""
    use_utc(spark)
    t = epoch(as_of)
    return H.last_valid(observations(spark, data_dir, S.SERIES_INPUTS, until=t - 300,
                                     since=t - S.PERIODS[S.chart_period(period)]))


def station_outages(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every stretch in which a station logged nothing for over five minutes, open ones included."""
    use_utc(spark)
    readings = observations(spark, data_dir, [], until=epoch(as_of)).select("station_id", "dateTime")
    return H.outages(readings, epoch(as_of))


def lightning_24h_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's most lightning strikes in any 24 hours, with the local date they ended on."""
    use_utc(spark)
    return H.lightning_records(observations(spark, data_dir, ["lightning_strike_count"], zone=True,
                                            where=F.col("lightning_strike_count") > 0)
                               .where("lightning_strike_count > 0"))


def sun_protection_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest UV index, time to sunburn and risky hours per station and local date."""
    use_utc(spark)
    return H.sun_protection(_dated(spark, data_dir, ["UV"], where=F.col("UV").isNotNull()))


def csv_export(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
               station_ids: list[int] | None = None, period: str = "7d",
               out_dir: str | None = None) -> DataFrame:
    """Write each station's raw rows of the last 7 or 30 days as CSV with a header.

    Rows are in stored units, oldest first, one CSV file per station (folder
    ``station_id=<id>``). Any period but ``7d``/``30d`` is an error, and so is
    a range without any rows or a requested station with none. Without ``station_ids`` every
    station with rows in range is exported. Returns the written rows.
    ``out_dir`` must not exist yet (by default a new folder under the
    warehouse); an existing folder is refused, never emptied.

    One file per station means one writing task per station. That task's
    load is bounded whatever the archive's size: distinct readings are keyed
    by (station, second), so a 30-day file holds at most 2,592,000 rows.
    """
    if period not in S.EXPORT_PERIODS:
        raise ValueError(f"period must be one of {sorted(S.EXPORT_PERIODS)}, got {period!r}")
    use_utc(spark)
    t = epoch(as_of)
    obs = observations(spark, data_dir, MEASURES + ["conditions"], since=t - S.EXPORT_PERIODS[period],
                       until=t, zone=True)
    if station_ids is not None:
        wanted = [int(s) for s in station_ids]
        obs = obs.filter(F.col("station_id").isin(wanted))
        found = {r.station_id for r in obs.select("station_id").distinct().collect()}
        missing = sorted(set(wanted) - found)
        if missing:
            raise ValueError(f"no rows in range for stations {missing}")
    if obs.isEmpty():
        raise ValueError(f"no rows in the {period} up to {as_of}")
    rows = S.export_rows(obs)
    target = out_dir or new_version_path(warehouse_path(spark, "csv_export"))
    (rows.repartition("station_id").sortWithinPartitions("station_id", "t").drop("t")
     .write.mode("errorifexists").partitionBy("station_id").option("header", True).csv(target))
    written = (spark.read.option("header", True).schema(_export_schema()).csv(target))
    return written.select(S.EXPORT_COLUMNS)


def _export_schema():
    from pyspark.sql import types as T
    fields = [T.StructField("dateTime", T.StringType())]
    fields += [T.StructField(m, T.DoubleType()) for m in MEASURES]
    fields += [T.StructField("conditions", T.IntegerType()), T.StructField("station_id", T.LongType())]
    return T.StructType(fields)


def archive_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   jdbc_url: str | None = None, jdbc_table: str = "archive",
                   jdbc_properties: dict | None = None) -> DataFrame:
    """Clean the landed archive into a table partitioned by station-local date.

    Reads under the declared schema, collapses re-delivered copies, turns NaN
    into null and writes Parquet partitioned by ``local_date`` into
    ``out_dir``, which must not exist yet (by default a new folder under the
    warehouse): every run writes the whole table afresh, so a rerun on the
    same input gives the same table, and an existing folder is refused rather
    than overwritten. The table is then marked distinct,
    so reports reading it skip their own de-duplicating shuffle (and prune
    whole dates when time-bounded). Returns the written table.

    With ``jdbc_url`` the archive is read in place from that database table
    (in parallel ``dateTime`` ranges) instead of ``data_dir``, which then only
    provides the station registry: the usual way to bring an archive kept in
    a database into a table the reports read.
    """
    use_utc(spark)
    target = out_dir or new_version_path(warehouse_path(spark, "observations"))
    raw = (read_archive_jdbc(spark, jdbc_url, jdbc_table, jdbc_properties)
           if jdbc_url is not None else None)
    tasks = task_count(read_table(spark, data_dir, "archive") if raw is None else raw)
    obs = with_week(observations(spark, data_dir, MEASURES + ["conditions"], zone=True, raw=raw, tasks=tasks))
    cols = ["station_id", "dateTime", "ts", "local_date"] + MEASURES + ["conditions"]
    # Range partitioning keeps each output file to a contiguous run of
    # (date, station, time): a busy date is split across tasks by its sampled
    # size rather than landing whole in one task.
    (obs.select(cols).repartitionByRange(tasks, "local_date", "station_id", "dateTime")
     .sortWithinPartitions("local_date", "station_id", "dateTime")
     .write.mode("errorifexists").partitionBy("local_date").parquet(target))
    mark_distinct(spark, target)
    return spark.read.schema(_ingested_schema()).parquet(target).select(cols)


def _ingested_schema():
    from pyspark.sql import types as T
    fields = [T.StructField("station_id", T.LongType()), T.StructField("dateTime", T.LongType()),
              T.StructField("ts", T.TimestampType())]
    fields += [T.StructField(m, T.DoubleType()) for m in MEASURES]
    fields += [T.StructField("conditions", T.IntegerType()), T.StructField("local_date", T.DateType())]
    return T.StructType(fields)


def five_minute_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every station's readings on five-minute intervals, written as a table of their own.

    The row-count features take 12 rows for an hour, which then holds for stations
    that log every few seconds too. ``out_dir`` must not exist yet (by default it is
    a new folder under the warehouse).
    """
    use_utc(spark)
    measures = ["barometer", "pressure", "outTemp", "outHumidity", "windSpeed", "rain", "lightning_strike_count", "lightning_distance", "conditions"]
    target = out_dir or new_version_path(warehouse_path(spark, "five_minute_readings"))
    tasks = task_count(read_table(spark, data_dir, "archive"))
    H.five_minute_readings(observations(spark, data_dir, measures, tasks=tasks), tasks).select("station_id", "dateTime", "readings", *measures).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and rain of every month of every station, beside what is normal for that month in other years."""
    use_utc(spark)
    return H.monthly_normals(_dated(spark, data_dir, ["outTemp", "rain"]))
