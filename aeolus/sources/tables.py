"""Declared schemas and readers for the stored tables.

Every table is read with a declared ``StructType``; nothing is inferred. A
data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files); later deliveries lie beside it as
``<table>-<anything>.parquet`` and belong to the table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The archive's measures in stored US units, all nullable doubles.
MEASURES = [
    "appTemp", "barometer", "cloudbase", "co2", "dewpoint", "heatindex", "humidex",
    "inDewpoint", "inHumidity", "inTemp", "lightning_distance", "lightning_strike_count",
    "luminosity", "maxSolarRad", "outHumidity", "outTemp", "pm10_0", "pressure", "rain",
    "rainRate", "UV", "windchill", "windDir", "windGust", "windGustDir", "windrun", "windSpeed",
]

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("dateTime", T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("conditions", T.IntegerType())]
)

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("tz", T.StringType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("installed_on", T.DateType()),
])

WATCH_AREAS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("suburb", T.StringType()),
])

FEED_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("source_key", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("payload", T.StringType()),
])

FORECAST_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

API_CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("called_at", T.TimestampType()),
])

SCHEMAS = {
    "archive": ARCHIVE_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "watch_areas": WATCH_AREAS_SCHEMA,
    "feed_docs": FEED_DOCS_SCHEMA,
    "forecast_docs": FORECAST_DOCS_SCHEMA,
    "api_calls": API_CALLS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def all_files(data_dir: str, name: str) -> str:
    """A path pattern for a stored table with its later deliveries."""
    return os.path.join(data_dir, f"{name}{{.parquet,-*.parquet}}")


def has_deliveries(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether later deliveries lie beside a stored table."""
    try:
        spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}-*.parquet"))
    except AnalysisException:
        return False
    return True


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, with its later deliveries, under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(all_files(data_dir, name))


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")
