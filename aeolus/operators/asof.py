"""As-of joins: for each query row, the newest event at or before its time.

Spark has no native as-of join. A single window over all events and queries
of a key would put a whole key (for instance every call to a regional feed)
in one task. Instead the timeline is cut into time buckets:

1. Events and queries are unioned and ordered inside each
   ``(keys, bucket)``; a running ``last(..., ignorenulls)`` gives the newest
   event of the same bucket at or before each query (events sort before
   queries at equal times, so "at or before" includes equality).
2. A small per-bucket table (the newest event of each bucket) is carried
   forward across buckets with a window over buckets only, supplying the
   answer when a query's own bucket has no earlier event.

Work per task is bounded by one bucket of one key, and the carried table has
one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_at_or_before(events: DataFrame, queries: DataFrame, keys: list[str],
                        event_time: Column, query_time: Column, tie: Column,
                        bucket: int, event_cols: list[str], query_cols: list[str]) -> DataFrame:
    """Attach to each query the newest event of its keys with time <= the query's.

    ``event_time``/``query_time`` are longs in one unit and ``bucket`` is the
    bucket width in that unit. Among events at the same time the greater
    ``tie`` wins. Returns ``query_cols`` plus struct ``ev`` holding
    ``event_cols`` (null when no event qualifies).
    """
    ev_struct = F.struct(*[F.col(c) for c in event_cols])
    q_struct = F.struct(*[F.col(c) for c in query_cols])
    ev = events.select(*keys, event_time.alias("_t"), F.lit(0).alias("_kind"), tie.cast("long").alias("_tie"),
                       ev_struct.alias("ev"), F.lit(None).cast(q_struct_type(queries, query_cols)).alias("q"))
    q = queries.select(*keys, query_time.alias("_t"), F.lit(1).alias("_kind"), F.lit(0).cast("long").alias("_tie"),
                       F.lit(None).cast(q_struct_type(events, event_cols)).alias("ev"), q_struct.alias("q"))
    both = ev.unionByName(q).withColumn("_b", F.floor(F.col("_t") / bucket))

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind", "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = both.withColumn("_near", F.last("ev", ignorenulls=True).over(in_bucket))

    per_bucket = both.groupBy(*keys, "_b").agg(
        F.max_by("ev", F.when(F.col("_kind") == 0, F.struct("_t", "_tie"))).alias("_newest"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_carry", F.last("_newest", ignorenulls=True).over(earlier)).select(
        *keys, "_b", "_carry")

    answered = (running.filter(F.col("_kind") == 1)
                .join(carried, [*keys, "_b"], "left")
                .select("q.*", F.coalesce("_near", "_carry").alias("ev")))
    return answered


def q_struct_type(df: DataFrame, cols: list[str]) -> str:
    """DDL of a struct holding ``cols`` of ``df`` (for typed null placeholders)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return "struct<" + ", ".join(f"`{c}`: {fields[c].simpleString()}" for c in cols) + ">"
