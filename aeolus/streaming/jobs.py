"""Structured Streaming jobs over arriving observations and feed documents.

Each job reads its table folder as a file stream (new Parquet files are new
data), runs the same column expressions as the batch reports, and writes
through ``foreachBatch`` into a result table:

* aggregations run in *update* mode: each micro-batch logs only the groups
  it changed, and the result is the newest logged row per key;
* row-level outputs run in *append* mode and each micro-batch writes its own
  ``batch=<id>`` folder, overwritten on replay.

Results are exact however late a row arrives: de-duplication and aggregation
state is kept for every key rather than expired by a watermark. The state is
one row per key of the output (station, window or week), plus one key per
reading for de-duplication, held in the RocksDB state store. Restarting with the same ``checkpoint`` and
``out_dir`` resumes where the previous run stopped.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.functions.aggregates import argmax, exact_parts, exact_total, newest
from aeolus.functions.ratings import comfort_rating, feels_like, uv_risk
from aeolus.functions.rounding import round_even
from aeolus.functions.compass import compass16
from aeolus.functions.units import f_to_c, inches_to_mm, inhg_to_hpa, mph_to_kmh
from aeolus.operators import feeds as FD
from aeolus.operators.series import metric_values
from aeolus.operators.summaries import record_exprs, record_fields
from aeolus.operators.weekly import WEEKLY_COLUMNS, weekly_aggregates, weekly_fields, with_daylight_flag, with_week
from aeolus.plans.common import newest_rows, sun_table
from aeolus.session import checkpoint_dir, use_utc, warehouse_path
from aeolus.sources.archive import KEY, nan_to_null, with_zone
from aeolus.sources.feeds import judge_documents
from aeolus.sources.tables import MEASURES, SCHEMAS, all_files, read_stations, read_table


def read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stream of the files of a table in ``data_dir``, later deliveries included."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 64)
            .parquet(all_files(data_dir, table)))


def _clean(stream: DataFrame) -> DataFrame:
    cols = [F.col(k) for k in KEY] + [nan_to_null(F.col(m)).alias(m) for m in MEASURES] + [F.col("conditions")]
    return stream.select(*cols).withColumn("ts", F.timestamp_seconds("dateTime"))


def _paths(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    run = uuid.uuid4().hex
    out = out_dir or warehouse_path(spark, "streams", f"{name}-{run}")
    cp = checkpoint or os.path.join(checkpoint_dir(spark), "streams", f"{name}-{run}")
    return out, cp


def run_update(spark: SparkSession, agg: DataFrame, finish, keys: list[str], name: str,
               out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run an aggregation to the end of the available input; return the finished result.

    The query runs in *update* mode: each micro-batch holds only the groups
    it changed, and they are written as that batch's ``batch=<id>`` folder of
    a change log (overwritten if the batch is replayed after a failure). The
    current result is the newest logged row of each key, so writes stay
    proportional to what changed rather than to the whole result.
    """
    out, cp = _paths(spark, name, out_dir, checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    q = (agg.writeStream.outputMode("update").option("checkpointLocation", cp)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return newest_rows(spark.read.parquet(out), keys, "batch")


def run_append(spark: SparkSession, rows: DataFrame, name: str,
               out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run a row-level stream to the end of the available input; return all rows written."""
    out, cp = _paths(spark, name, out_dir, checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    q = (rows.writeStream.outputMode("append").option("checkpointLocation", cp)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out).drop("batch")


# ------------------------------------------------------------------ series

SERIES_COLUMNS = ["station_id", "dateTime", "ts", "in_temp", "out_temp", "heat_index", "wind_chill",
                  "barometer", "lightning_distance", "uv", "cloudbase", "in_humidity", "out_humidity",
                  "rain", "wind_speed", "wind_gust", "wind_dir", "lightning_strikes", "luminosity",
                  "feels_like_c", "comfort", "uv_risk"]


def stream_series(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Arriving readings as metric series rows with feels-like, comfort and UV risk, de-duplicated."""
    use_utc(spark)
    rows = _clean(read_stream(spark, data_dir, "archive")).dropDuplicates(KEY)
    inputs = F.col("dewpoint").isNotNull() & F.col("heatindex").isNotNull() & F.col("windchill").isNotNull()
    fl = feels_like(round_even(f_to_c(F.col("outTemp")), 1), round_even(f_to_c(F.col("heatindex")), 1),
                    round_even(f_to_c(F.col("windchill")), 1))
    uv_index = F.floor(F.col("UV") + 0.5)
    out = rows.select(
        "station_id", "dateTime", "ts", *metric_values(),
        F.when(inputs, fl).alias("feels_like_c"),
        F.when(inputs, comfort_rating(fl)).alias("comfort"),
        F.when(F.col("UV").isNotNull(), uv_risk(uv_index)).alias("uv_risk"))
    return run_append(spark, out, "stream_series", out_dir, checkpoint).select(SERIES_COLUMNS)


# ---------------------------------------------------------- 24-hour windows

def windows_of_hours(hours: DataFrame) -> DataFrame:
    """24-hour summaries from hourly ones; an hour is part of the 24 windows that start in the day before its end."""
    starts = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda k: F.timestamp_seconds(F.unix_seconds("hour") - k * 3600))
    gust = F.when(F.col("max_g").isNotNull(), F.struct("max_g", -F.col("gust_at")))
    rain = exact_total(F.sum("rain_sum"), F.sum("rain_rest"))
    agg = hours.withColumn("window_start", F.explode(starts)).groupBy("station_id", "window_start").agg(
        F.max("max_t").alias("max_t"), F.min("min_t").alias("min_t"), F.max("max_g").alias("max_g"),
        F.max_by("gust_dir", gust).alias("gust_dir"), rain.alias("rain"))
    return agg.select(
        "station_id", "window_start",
        round_even(f_to_c(F.col("max_t")), 1).alias("max_temp_c"),
        round_even(f_to_c(F.col("min_t")), 1).alias("min_temp_c"),
        round_even(mph_to_kmh(F.col("max_g")), 1).alias("max_gust_kmh"),
        compass16(F.col("gust_dir")).alias("gust_direction"),
        round_even(inches_to_mm(F.coalesce(F.col("rain"), F.lit(0.0))), 1).alias("rain_mm"))


def stream_summary_24h(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Sliding 24-hour summaries per station, one window starting on every UTC hour.

    The stream keeps one row per station and hour, which is all that ``out_dir``
    holds; 24 of them make a window when the result is read.
    """
    use_utc(spark)
    rows = _clean(read_stream(spark, data_dir, "archive")).dropDuplicates(KEY)
    exact, rest = exact_parts(F.col("rain"))
    hours = rows.groupBy("station_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.max("outTemp").alias("max_t"), F.min("outTemp").alias("min_t"), F.max("windGust").alias("max_g"),
        argmax(F.struct(F.col("windDir").alias("dir"), F.col("dateTime").alias("at")), F.col("windGust")).alias("gust"),
        exact.alias("rain_sum"), rest.alias("rain_rest"))
    log = run_update(spark, hours, lambda batch: batch.select("*", F.col("gust.dir").alias("gust_dir"), F.col("gust.at").alias("gust_at")).drop("gust"),
                     ["station_id", "hour"], "stream_summary_24h", out_dir, checkpoint)
    return windows_of_hours(log)


# ------------------------------------------------------------------ weekly

def stream_weekly(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Weekly summaries over local Sunday-to-Saturday weeks, from arriving readings."""
    use_utc(spark)
    rows = _clean(read_stream(spark, data_dir, "archive")).dropDuplicates(KEY)
    zoned = with_week(with_zone(rows, read_stations(spark, data_dir)))
    flagged = with_daylight_flag(zoned, sun_table(spark, data_dir))
    agg = weekly_aggregates(flagged)
    return run_update(spark, agg, lambda b: weekly_fields(b).select(WEEKLY_COLUMNS),
                      ["station_id", "week_start"], "stream_weekly", out_dir, checkpoint)


# ----------------------------------------------------------- station state

STATE_RECORD_COLUMNS = [
    "station_id", "first_date", "max_temp", "max_temp_date", "min_temp", "min_temp_date",
    "max_humidity", "max_humidity_temp", "max_humidity_date", "max_gust", "max_gust_direction",
    "max_gust_date", "max_uv", "max_uv_risk", "max_uv_date", "max_pm10", "max_pm10_rating",
    "max_pm10_date", "max_strikes", "max_strikes_date",
]


def stream_station_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Running all-time records, newest values and latest comfort reading per station.

    Every figure is an extreme or a newest value, so repeats cannot change it
    and no de-duplication state is needed: the state is one row per station.
    """
    use_utc(spark)
    rows = with_week(with_zone(_clean(read_stream(spark, data_dir, "archive")),
                               read_stations(spark, data_dir)))
    inputs = F.col("dewpoint").isNotNull() & F.col("heatindex").isNotNull() & F.col("windchill").isNotNull()
    agg = rows.groupBy("station_id").agg(
        *record_exprs(),
        F.max("dateTime").alias("last_dt"),
        newest(F.col("outTemp")).alias("l_t"), newest(F.col("outHumidity")).alias("l_h"),
        newest(F.col("windSpeed")).alias("l_w"), newest(F.col("barometer")).alias("l_b"),
        F.max_by(F.struct("dateTime", "outTemp", "heatindex", "windchill"),
                 F.when(inputs, F.col("dateTime"))).alias("cm"))

    def finish(batch: DataFrame) -> DataFrame:
        t = round_even(f_to_c(F.col("cm.outTemp")), 1)
        hi = round_even(f_to_c(F.col("cm.heatindex")), 1)
        wc = round_even(f_to_c(F.col("cm.windchill")), 1)
        fl = feels_like(t, hi, wc)
        return batch.select(
            *record_fields(),
            F.timestamp_seconds("last_dt").alias("last_ts"),
            f_to_c(F.col("l_t")).alias("last_out_temp_c"), F.col("l_h").alias("last_humidity"),
            mph_to_kmh(F.col("l_w")).alias("last_wind_kmh"), inhg_to_hpa(F.col("l_b")).alias("last_barometer_hpa"),
            F.timestamp_seconds("cm.dateTime").alias("comfort_ts"), fl.alias("feels_like_c"),
            comfort_rating(fl).alias("comfort"),
        ).select(*STATE_RECORD_COLUMNS, "last_ts", "last_out_temp_c", "last_humidity", "last_wind_kmh",
                 "last_barometer_hpa", "comfort_ts", "feels_like_c", "comfort")

    return run_update(spark, agg, finish, ["station_id"], "stream_station_state", out_dir, checkpoint)


# ------------------------------------------------------------ conditions

def stream_conditions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Condition polls joined to the readings they follow within five minutes.

    Readings and accepted condition documents are joined as two streams on
    (station, 300-second bucket) with the exact time condition; each poll is
    offered to the bucket of its own time and the one before, which covers
    every reading it may follow. The newest poll per reading wins; readings
    without one keep their stored code.
    """
    use_utc(spark)
    rows = (read_stream(spark, data_dir, "archive").select("station_id", "dateTime")
            .dropDuplicates(KEY).withColumn("bucket", F.floor(F.col("dateTime") / 300)))
    docs = judge_documents(read_stream(spark, data_dir, "feed_docs").filter(F.col("feed") == "condition"))
    polls = (FD.condition_readings(docs.filter("accepted"))
             .filter(F.col("code").isNotNull() & F.col("station_id").isNotNull())
             .withColumn("f_s", F.unix_micros("fetched_at") / 1e6)
             .withColumn("b0", F.floor(F.col("f_s") / 300))
             .withColumn("bucket", F.explode(F.array(F.col("b0"), F.col("b0") - 1)))
             .select(F.col("station_id").alias("p_station"), F.col("bucket").alias("p_bucket"),
                     "f_s", "doc_id", "fetched_at", "code"))
    matched = rows.join(polls, (rows.station_id == polls.p_station) & (rows.bucket == polls.p_bucket)
                        & (rows.dateTime <= polls.f_s) & (polls.f_s < rows.dateTime + 300))
    stamps = run_append(spark, matched.select("station_id", "dateTime", "fetched_at", "doc_id", "code"),
                        "stream_conditions", out_dir, checkpoint)
    best = stamps.groupBy("station_id", "dateTime").agg(
        F.max_by("code", F.struct("fetched_at", "doc_id")).alias("stamp"))
    stored = read_table(spark, data_dir, "archive").select("station_id", "dateTime", "conditions").dropDuplicates(KEY)
    return (stored.join(best, KEY, "left")
            .select("station_id", "dateTime", F.coalesce("stamp", "conditions").cast("int").alias("conditions")))


# --------------------------------------------------------- feed snapshots

def stream_feed_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Newest accepted snapshot per feed source, as the dashboard would serve it."""
    use_utc(spark)
    docs = judge_documents(read_stream(spark, data_dir, "feed_docs")).filter("accepted")
    agg = docs.groupBy("feed", "source_key").agg(
        F.max_by(F.struct("doc_id", "fetched_at"), F.struct("fetched_at", "doc_id")).alias("s"))
    return run_update(spark, agg, lambda b: b.select("feed", "source_key", "s.doc_id", "s.fetched_at"),
                      ["feed", "source_key"], "stream_feed_snapshots", out_dir, checkpoint)
