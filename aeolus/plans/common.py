"""Parameters and inputs shared by the named jobs."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.functions.timezones import zone_or_default
from aeolus.operators.daylight import sun_times as sun_times_op
from aeolus.sources.feeds import accepted_documents
from aeolus.sources.tables import read_stations

DEFAULT_AS_OF = "2025-01-01T00:00:00Z"
DEFAULT_DAY = "2025-01-01"
DAY = 86400


def epoch(as_of: str | int | dt.datetime) -> int:
    """Epoch seconds of an ISO-8601 instant (``Z`` or offset), a datetime, or seconds."""
    if isinstance(as_of, int):
        return as_of
    if isinstance(as_of, dt.datetime):
        value = as_of
    else:
        value = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp())


def to_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def zoned_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry's station ids with their zone, Brisbane when unknown."""
    return read_stations(spark, data_dir).select("station_id", zone_or_default(F.col("tz")).alias("tz"))


def sun_table(spark: SparkSession, data_dir: str, since: int | None = None,
              until: int | None = None) -> DataFrame:
    """Sunrise and sunset per station-day from the landed sun documents.

    With ``since`` and ``until`` (epoch seconds) only documents for local dates
    that instants between them can fall on are read and parsed.
    """
    day = F.col("request_date")
    wanted = []
    if since is not None:
        wanted.append(day >= F.date_sub(F.to_date(F.timestamp_seconds(F.lit(since))), 1))
    if until is not None:
        wanted.append(day <= F.date_add(F.to_date(F.timestamp_seconds(F.lit(until))), 1))
    docs = accepted_documents(spark, data_dir, "sun", *wanted)
    return sun_times_op(docs, read_stations(spark, data_dir))


VERSION = "version"


def newest_version(spark: SparkSession, table_dir: str) -> tuple[int | None, DataFrame | None]:
    """(number, rows) of the newest ``version=<n>`` of a versioned table; (None, None) if there is none."""
    try:
        table = spark.read.option("basePath", table_dir).parquet(f"{table_dir}/{VERSION}=*")
    except AnalysisException:
        return None, None
    newest = table.agg(F.max(VERSION)).first()[0]
    return newest, table.filter(F.col(VERSION) == newest).drop(VERSION)


def newest_rows(log: DataFrame, keys: list[str], by: str) -> DataFrame:
    """The row of each key that was logged last, by the column ``by``, which is left out."""
    cols = [c for c in log.columns if c != by]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(by)).alias("_r")).select("_r.*")


def next_version_path(table_dir: str, previous: int | None = None) -> str:
    """The folder of a table's next version, numbered after ``previous``."""
    return f"{table_dir}/{VERSION}={max(time.time_ns(), (previous or 0) + 1)}"
