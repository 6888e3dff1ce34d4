"""The observation archive: one wide row per station and logged interval.

Rows land out of order and some are delivered twice; repeats are exact copies
sharing ``(station_id, dateTime)``. Reports read *distinct* rows with NaN
turned into null (Spark orders NaN above every number, which would corrupt
maxima). ``observations`` applies both, after pushing any time bound to the
Parquet scan so the de-duplicating shuffle only sees rows in range.

The archive written by the ingest job is already distinct. That job leaves a
small marker table, ``_distinct_readings``, inside its output folder (Spark
readers skip ``_``-prefixed paths); when the marker is present, reports skip
the de-duplicating shuffle, so aggregations combine partially right after the
scan and no full copy of the readings crosses the network. Any other archive,
partitioned or not, is de-duplicated as usual.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.functions.timezones import zone_or_default
from aeolus.sources.tables import ARCHIVE_SCHEMA, MEASURES, has_deliveries, read_stations, read_table, table_path

KEY = ["station_id", "dateTime"]
DISTINCT_MARK = "_distinct_readings"
# Readings that one task holds at once where a job deals them out by ``task_count``.
TASK_ROWS = 100_000


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def mark_distinct(spark: SparkSession, folder: str) -> None:
    """Record in ``folder`` that its rows are distinct per (station_id, dateTime)."""
    (spark.createDataFrame([(",".join(KEY),)], "distinct_key string").coalesce(1)
     .write.mode("ignore").parquet(f"{folder}/{DISTINCT_MARK}"))


def is_marked_distinct(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` carries the marker written by ``mark_distinct``."""
    try:
        keys = spark.read.parquet(f"{folder}/{DISTINCT_MARK}").first()
    except AnalysisException:
        return False
    return keys is not None and keys["distinct_key"] == ",".join(KEY)


def task_count(readings: DataFrame) -> int:
    """How many tasks to deal ``readings`` out to, so that a task's memory doesn't grow with the archive.

    Readings compress so well that tasks sized by their shuffled bytes hold millions of rows.
    A stored table is counted from its files' footers.
    """
    return max(readings.sparkSession.sparkContext.defaultParallelism, math.ceil(readings.count() / TASK_ROWS))


def clean_observations(raw: DataFrame, measures: Iterable[str] | None = None,
                       distinct: bool = False, tasks: int | None = None) -> DataFrame:
    """Distinct rows per (station_id, dateTime) with NaN measures as null.

    ``distinct`` states that ``raw`` holds no repeated keys (an ingested
    archive), so the de-duplicating shuffle is left out. ``tasks`` is the number
    of tasks that drop the copies (see ``task_count``).
    """
    measures = list(MEASURES if measures is None else measures)
    cols = [F.col(k) for k in KEY]
    for m in measures:
        if m == "conditions":
            cols.append(F.col(m))
        else:
            cols.append(nan_to_null(F.col(m)).alias(m))
    rows = raw.select(*KEY, *measures)
    if tasks and not distinct:
        rows = rows.repartition(tasks, *KEY)
    return (rows if distinct else rows.dropDuplicates(KEY)).select(*cols)


def with_zone(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach each station's zone (``tz``), Brisbane when unknown or unregistered.

    The registry is a small dimension; the join is planned as a broadcast when
    its measured size is under the broadcast threshold and as a shuffle join
    otherwise.
    """
    zones = stations.select("station_id", "tz")
    return (obs.join(zones, "station_id", "left")
            .withColumn("tz", zone_or_default(F.col("tz"))))


def read_archive_jdbc(spark: SparkSession, url: str, table: str = "archive",
                      properties: dict | None = None, partitions: int = 64,
                      bounds: tuple[int, int] | None = None) -> DataFrame:
    """The archive read in place from a database table over JDBC.

    Spark issues one query per partition, each over an even slice of
    ``dateTime`` between ``bounds`` (first and last epoch second), so a long
    archive is fetched in parallel rather than through one connection. Without
    ``bounds`` they come from a MIN/MAX aggregate that Spark pushes down to the
    database (quoted in the database's own dialect). Columns are cast to the
    declared archive schema, whatever the database's column types.
    """
    def reader():
        r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for key, value in (properties or {}).items():
            r = r.option(key, value)
        return r

    if bounds is None:
        edge = (reader().option("pushDownAggregate", "true").load()
                .agg(F.min("dateTime"), F.max("dateTime")).first())
        bounds = (0, 0) if edge[0] is None else (int(edge[0]), int(edge[1]))
    raw = (reader().option("partitionColumn", "dateTime")
           .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1] + 1))
           .option("numPartitions", str(max(1, partitions))).load())
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ARCHIVE_SCHEMA.fields])


def observations(spark: SparkSession, data_dir: str, measures: Iterable[str] | None = None,
                 since: int | None = None, until: int | None = None,
                 since_exclusive: bool = False, zone: bool = False,
                 raw: DataFrame | None = None, where: Column | None = None,
                 keep_copies: bool = False, tasks: int | None = None) -> DataFrame:
    """Distinct, NaN-free observations, optionally bounded in time and zoned.

    ``since``/``until`` are epoch seconds; ``until`` is inclusive. With
    ``zone`` the rows carry ``tz`` and ``ts`` (the instant). ``raw`` replaces
    the stored archive table (for example one read by ``read_archive_jdbc``);
    the station registry still comes from ``data_dir``. ``where`` keeps only the
    stored rows it holds for, before copies are dropped (copies are equal, so the
    result is the same); NaN counts as larger than any number there. ``keep_copies``
    leaves re-delivered copies in, and the shuffle that drops them out: for the
    newest reading or an extreme, which copies can't change. ``tasks`` is the number of
    tasks that drop copies.
    """
    if raw is None:
        raw = read_table(spark, data_dir, "archive")
        ingested = ("local_date" in raw.columns and is_marked_distinct(spark, table_path(data_dir, "archive"))
                    and not has_deliveries(spark, data_dir, "archive"))
    else:
        ingested = False
    if "local_date" in raw.columns:
        # The archive is stored partitioned by station-local date (as the
        # ingest job writes it): bound the dates too, so whole partitions are
        # skipped. Local dates lie within a day of the UTC date of an instant.
        if since is not None:
            raw = raw.filter(F.col("local_date") >= F.date_sub(F.to_date(F.timestamp_seconds(F.lit(since))), 1))
        if until is not None:
            raw = raw.filter(F.col("local_date") <= F.date_add(F.to_date(F.timestamp_seconds(F.lit(until))), 1))
    if since is not None:
        raw = raw.filter(F.col("dateTime") > since if since_exclusive else F.col("dateTime") >= since)
    if until is not None:
        raw = raw.filter(F.col("dateTime") <= until)
    if where is not None:
        raw = raw.filter(where)
    obs = clean_observations(raw, measures, distinct=ingested or keep_copies, tasks=tasks)
    obs = obs.withColumn("ts", F.timestamp_seconds("dateTime"))
    if zone:
        obs = with_zone(obs, read_stations(spark, data_dir))
    return obs
