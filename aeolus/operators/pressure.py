"""Pressure tendency: five-minute mean pressure now and 36 hours earlier.

The windows are in time, not rows: ``recent`` is the mean over
``(t - 300, t]`` and ``previous`` over ``(t - 129900, t - 129600]``. Both are
range frames over ``dateTime``. Rather than one window over a station's whole
history (one task per station), rows are cut into day chunks; each chunk also
receives a halo of the previous chunk's last five minutes, and a copy of every
reading shifted 36 hours forward stands in for the earlier window. One shuffle
on ``(station_id, chunk)`` then evaluates both frames with bounded work per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeolus.functions.aggregates import exact_avg
from aeolus.functions.units import inhg_to_hpa

WINDOW_S = 300
LOOKBACK_S = 129600
CHUNK_S = 86400

# Outlook rules in order; the first match wins.
OUTLOOK_DEFAULT = "Mixed or stable weather"


def pressure_windows(obs: DataFrame, tasks: int | None = None) -> DataFrame:
    """recent, previous and delta for every distinct reading (``station_id``, ``dateTime``).

    ``tasks`` is the number of tasks that share the chunks, by default Spark's choice.
    """
    base = obs.select("station_id", "dateTime", inhg_to_hpa(F.col("barometer")).alias("b"))
    now = base.withColumn("kind", F.lit(0))
    shifted = base.withColumn("dateTime", F.col("dateTime") + LOOKBACK_S).withColumn("kind", F.lit(1))
    rows = now.unionByName(shifted).withColumn("chunk", F.floor(F.col("dateTime") / CHUNK_S))
    halo = (rows.filter(F.col("dateTime") - F.col("chunk") * CHUNK_S >= CHUNK_S - WINDOW_S)
            .withColumn("chunk", F.col("chunk") + 1).withColumn("halo", F.lit(True)))
    rows = rows.withColumn("halo", F.lit(False)).unionByName(halo)
    if tasks:
        rows = rows.repartition(tasks, "station_id", "chunk")
    w = (Window.partitionBy("station_id", "chunk").orderBy("dateTime")
         .rangeBetween(-(WINDOW_S - 1), 0))
    out = (rows.withColumn("recent", F.avg(F.when(F.col("kind") == 0, F.col("b"))).over(w))
           .withColumn("previous", F.avg(F.when(F.col("kind") == 1, F.col("b"))).over(w))
           .filter((F.col("kind") == 0) & ~F.col("halo")))
    return out.select("station_id", "dateTime", "recent", "previous",
                      (F.col("recent") - F.col("previous")).alias("delta"))


def pressure_at(obs: DataFrame, points: DataFrame) -> DataFrame:
    """recent, previous and delta at given (station_id, dateTime) points only.

    A point at T needs readings in (T - 300, T] and (T - 129900, T - 129600]:
    at most two 300-second buckets each. Points are expanded to those buckets
    and joined with the readings on (station_id, bucket), so only readings in
    the buckets meet their point, however long a station's history is.
    """
    rows = obs.select("station_id", F.col("dateTime").alias("u"), inhg_to_hpa(F.col("barometer")).alias("b"),
                      F.floor(F.col("dateTime") / WINDOW_S).alias("_bucket"))
    t = F.col("dateTime")
    edges = [t - (WINDOW_S - 1), t, t - LOOKBACK_S - (WINDOW_S - 1), t - LOOKBACK_S]
    wanted = points.select("station_id", "dateTime", F.explode(F.array_distinct(
        F.array(*[F.floor(e / WINDOW_S) for e in edges]))).alias("_bucket"))
    lag = F.col("dateTime") - F.col("u")
    agg = (rows.join(wanted, ["station_id", "_bucket"])
           .filter(((lag >= 0) & (lag < WINDOW_S))
                   | ((lag >= LOOKBACK_S) & (lag < LOOKBACK_S + WINDOW_S)))
           .groupBy("station_id", "dateTime")
           .agg(exact_avg(F.when(lag < WINDOW_S, F.col("b"))).alias("recent"),
                exact_avg(F.when(lag >= LOOKBACK_S, F.col("b"))).alias("previous")))
    return (points.join(agg, ["station_id", "dateTime"], "left")
            .withColumn("delta", F.col("recent") - F.col("previous")))


def outlook(recent, delta):
    """Outlook text of a pressure reading and its 36-hour change."""
    return (F.when((recent > 1020) & (delta > 0), F.lit("Sunny and dry"))
            .when((recent >= 1013) & (recent <= 1020) & (F.abs(delta) < 0.5), F.lit("Partly cloudy and stable"))
            .when((recent < 1010) & (delta < -1), F.lit("Rain or storms likely"))
            .when(delta > 1, F.lit("Improving conditions"))
            .when(delta < -1, F.lit("Worsening conditions, clouds or rain"))
            .otherwise(F.lit(OUTLOOK_DEFAULT)))
