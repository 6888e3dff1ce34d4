"""Matching fire alerts to stations by the suburbs they watch.

A station cares about an alert when one of its watched suburbs (trimmed,
lower-cased, blanks ignored) is a substring of the alert's lower-cased
warning area, locality or warning text, with no word boundaries.

Testing every alert against every suburb would be a nested-loop join. Instead
every text emits its substrings of a few lengths, which are joined to one piece of
each suburb on equality and then checked in full, so no alert is ever paired with
every suburb. The piece is the one that fewest suburbs share: "mount" at the start
of many names makes no common key. Matches are then equi-joined back to the stations
watching each suburb.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.operators.feeds import strip_ws


def normalised_areas(watch_areas: DataFrame) -> DataFrame:
    """Distinct (station_id, suburb) with suburbs trimmed, lower-cased, blanks dropped."""
    s = F.lower(strip_ws(F.col("suburb")))
    return (watch_areas.select("station_id", s.alias("suburb"))
            .filter(F.col("suburb").isNotNull() & (F.col("suburb") != ""))
            .distinct())


def key_length() -> Column:
    """Length of a suburb's key: the greatest power of two that fits in the name."""
    return F.pow(F.lit(2), F.floor(F.log2(F.length("suburb")))).cast("int")


def suburb_keys(areas: DataFrame) -> DataFrame:
    """Each distinct ``suburb`` with its ``key``: of its pieces the one that fewest suburbs have."""
    size = key_length()
    starts = F.sequence(F.lit(1), F.length("suburb") - size + 1)
    pieces = areas.select("suburb").distinct().select(
        "suburb", F.explode(F.array_distinct(F.transform(starts, lambda i: F.substr("suburb", i, size)))).alias("key"))
    shared = pieces.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return pieces.join(shared, "key").groupBy("suburb").agg(F.min(F.struct("n", "key"))["key"].alias("key"))


def suburb_hits(alerts: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct (doc_id, position, suburb) where a watched suburb occurs in the alert.

    Only the few lengths of the suburbs' keys come to the driver.
    """
    suburbs = suburb_keys(areas)
    lengths = [r.n for r in areas.select(key_length().alias("n")).distinct().collect()]
    keys = F.flatten(F.array(F.array().cast("array<string>"),
                             *(F.regexp_extract_all("t", F.lit(f"(?s)(?=(.{{{n}}}))."), 1) for n in lengths)))
    found = (alerts.select("doc_id", "position", F.explode("match_text").alias("t")).where("t IS NOT NULL")
             .select("doc_id", "position", F.explode(F.array_distinct(keys)).alias("key"))
             .join(suburbs, "key").select("doc_id", "position", "suburb").distinct())
    return (found.join(alerts.select("doc_id", "position", "match_text"), ["doc_id", "position"])
            .where(F.exists("match_text", lambda t: t.contains(F.col("suburb")))).select("doc_id", "position", "suburb"))


def area_matches(alerts: DataFrame, watch_areas: DataFrame) -> DataFrame:
    """One row per (doc_id, position, station_id) with the smallest matching suburb."""
    areas = normalised_areas(watch_areas)
    hits = suburb_hits(alerts, areas)
    return (hits.join(areas, "suburb")
            .groupBy("doc_id", "position", "station_id")
            .agg(F.min("suburb").alias("matched_suburb")))
