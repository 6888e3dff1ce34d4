"""Feed jobs: landing, per-feed normalised histories, dashboard boards, freshness."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.functions.timezones import DEFAULT_TZ, known_zone, local_date, zone_or_default
from aeolus.operators import feeds as FD
from aeolus.operators.areas import area_matches
from aeolus.operators.asof import latest_at_or_before
from aeolus.operators.daylight import sun_readings
from aeolus.plans.common import DAY, DEFAULT_AS_OF, epoch, newest_version, next_version_path
from aeolus.session import materialise, new_version_path, use_utc, warehouse_path
from aeolus.sources.archive import KEY, clean_observations
from aeolus.sources.feeds import accepted_documents, document_verdicts, landed_documents
from aeolus.sources.tables import MEASURES, read_stations, read_table


def _as_of_ts(as_of: str) -> Column:
    return F.timestamp_seconds(F.lit(epoch(as_of)))


def newest_documents(docs: DataFrame, keys: list[str], as_of: str | None = None) -> DataFrame:
    """Per key, the newest document (greatest fetched_at, then doc_id) at or before as_of.

    Documents whose key is null belong to no station or source and are skipped.

    Only the winning ``doc_id`` travels through the aggregation; payloads are
    picked up afterwards by a semi join, so large documents are never shuffled
    for the choice.
    """
    cand = docs if as_of is None else docs.filter(F.col("fetched_at") <= _as_of_ts(as_of))
    for k in keys:
        cand = cand.filter(F.col(k).isNotNull())
    pick = cand.groupBy(*keys).agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id"))
    return cand.join(pick.select("doc_id"), "doc_id", "left_semi")


def newest_accepted(spark: SparkSession, data_dir: str, feed: str, keys: list[str],
                    as_of: str | None = None) -> DataFrame:
    """The newest accepted document of ``feed`` per key (as ``newest_documents``), payload included.

    The choice is made on payload-free verdicts (``document_verdicts``). Only
    the winners' payloads are then read: a semi join of the landed table with
    the list of winning ids (one per key, so usually broadcast), after which
    only the winners' re-delivered copies are de-duplicated.
    """
    verdicts = document_verdicts(spark, data_dir, [feed]).filter(F.col("accepted"))
    winners = newest_documents(verdicts, keys, as_of).select("doc_id")
    docs = read_table(spark, data_dir, "feed_docs").filter(F.col("feed") == feed)
    return docs.join(winners, "doc_id", "left_semi").dropDuplicates(["doc_id"])


# ------------------------------------------------------------------ landing

LANDING_COLUMNS = ["doc_id", "feed", "source_key", "station_id", "fetched_at", "accepted", "reason"]


def feed_landing_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every landed document its verdict, quarantine rejects, write per-feed tables.

    Documents are read under the declared schema and re-deliveries collapse
    by ``doc_id``. Rejected documents go to ``<out>/quarantine`` (partitioned
    by feed, with their reason); accepted ones are normalised into one table
    per feed under ``<out>/<feed>``. ``out_dir`` must not exist yet (by
    default a new folder under the warehouse); an existing one is refused,
    never emptied. Returns the verdict per document.
    """
    use_utc(spark)
    out = out_dir or new_version_path(warehouse_path(spark, "feeds"))
    docs = materialise(spark, landed_documents(spark, data_dir))  # judged once, read for every table
    (docs.filter(~F.col("accepted")).select(LANDING_COLUMNS + ["payload"])
     .write.mode("errorifexists").partitionBy("feed").parquet(f"{out}/quarantine"))
    stations = read_stations(spark, data_dir)
    accepted = docs.filter(F.col("accepted")).drop("accepted", "reason")

    def of(feed: str) -> DataFrame:
        return accepted.filter(F.col("feed") == feed)

    tables = {
        "sun": sun_readings(of("sun"), stations),
        "condition": FD.condition_readings(of("condition")),
        "gateway": FD.rate_air(FD.air_readings(of("gateway"))),
        "battery": FD.battery_devices(of("battery")),
        "fire": FD.fire_alerts(of("fire")).drop("match_text"),
        "warnings": FD.warning_items(of("warnings")),
        "tides": FD.tide_events(of("tides"), stations),
        "dams": FD.dam_levels(of("dams")),
        "cities": _city_history(of("cities")),
    }
    for feed, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{out}/{feed}")
    return docs.select(LANDING_COLUMNS)


REJECT_SUMMARY_COLUMNS = ["feed", "fetch_date", "documents", "accepted", "rejected",
                          "empty", "unparsable"]


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC fetch date, distinct documents accepted and rejected by reason.

    Shows which outside feed started sending empty or malformed documents,
    and when. The verdict is the landing rule; each ``doc_id`` counts once.
    Re-delivered copies of a document are identical, so every copy is judged
    where it is read and only the small verdict columns go through the
    de-duplicating shuffle, never the payloads. The per-day counts are then a
    partially aggregated ``groupBy`` over a handful of keys.
    """
    use_utc(spark)
    return (document_verdicts(spark, data_dir).groupBy("feed", F.to_date("fetched_at").alias("fetch_date"))
            .agg(F.count("*").alias("documents"),
                 F.count_if(F.col("accepted")).alias("accepted"),
                 F.count_if(~F.col("accepted")).alias("rejected"),
                 F.count_if(F.col("reason") == "empty").alias("empty"),
                 F.count_if(F.col("reason") == "unparsable").alias("unparsable"))
            .select(REJECT_SUMMARY_COLUMNS))


# -------------------------------------------------------------- conditions

CONDITION_COLUMNS = ["doc_id", "station_id", "fetched_at", "code", "text", "icon", "category"]


def condition_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed condition poll: station, poll time, code, text, icon, category."""
    use_utc(spark)
    return FD.condition_readings(accepted_documents(spark, data_dir, "condition")).select(CONDITION_COLUMNS)


def current_condition(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest provider condition per station at as_of."""
    use_utc(spark)
    docs = newest_accepted(spark, data_dir, "condition", ["station_id"], as_of)
    return FD.condition_readings(docs).select("station_id", "doc_id", "fetched_at", "code", "text", "icon")


# ------------------------------------------------------------------ gateway

AIR_COLUMNS = ["temp", "humidity", "co2", "pm25", "pm10", "area_comfort", "pm25_rating",
               "pm10_rating", "co2_rating"]


def air_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed gateway reading parsed and rated, with the alternative PM10 scale."""
    use_utc(spark)
    readings = FD.rate_air(FD.air_readings(accepted_documents(spark, data_dir, "gateway")))
    return readings.select("doc_id", "station_id", "fetched_at", *AIR_COLUMNS, "pm10_alt_rating")


def air_quality_panel(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest indoor air reading per station with its ratings."""
    use_utc(spark)
    docs = newest_accepted(spark, data_dir, "gateway", ["station_id"], as_of)
    return FD.rate_air(FD.air_readings(docs)).select("station_id", "doc_id", "fetched_at", *AIR_COLUMNS)


# ------------------------------------------------------------------ battery

def battery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of the three page-listed devices for every landed device page."""
    use_utc(spark)
    return FD.battery_devices(accepted_documents(spark, data_dir, "battery"))


def battery_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Battery status of four devices per station from its newest page and gateway document."""
    use_utc(spark)
    station_set = (read_table(spark, data_dir, "feed_docs")
                   .filter(F.col("feed").isin("battery", "gateway") & F.col("station_id").isNotNull())
                   .select("station_id").distinct())
    pages = newest_accepted(spark, data_dir, "battery", ["station_id"], as_of)
    gates = newest_accepted(spark, data_dir, "gateway", ["station_id"], as_of)
    page_rows = FD.battery_devices(pages).select("station_id", "device", "status")
    light = FD.air_readings(gates).select(
        "station_id", F.lit(FD.LIGHTNING_DEVICE).alias("device"),
        FD.lightning_status(F.col("lightning_battery")).alias("status"))
    devices = [*FD.PAGE_DEVICES, FD.LIGHTNING_DEVICE]
    grid = station_set.withColumn("device", F.explode(F.array(*[F.lit(d) for d in devices])))
    found = page_rows.unionByName(light)
    return (grid.join(found, ["station_id", "device"], "left")
            .select("station_id", "device", F.coalesce("status", F.lit("Unknown")).alias("status")))


# --------------------------------------------------------------------- fire

FIRE_BOARD_COLUMNS = ["station_id", "position", "rank", "warning_level", "warning_title", "header",
                      "publish_time", "locality", "warning_area", "current_status", "location", "severity"]


def fire_alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fire alert of every landed fire snapshot, normalised."""
    use_utc(spark)
    return FD.fire_alerts(accepted_documents(spark, data_dir, "fire")).select(FD.FIRE_ROW_COLUMNS)


def area_alert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fire alert matched to each station whose watched suburbs it mentions."""
    use_utc(spark)
    alerts = FD.fire_alerts(accepted_documents(spark, data_dir, "fire"))
    return area_matches(alerts, read_table(spark, data_dir, "watch_areas"))


def fire_alerts_board(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Alerts of the newest fire snapshot relevant to each station, newest first."""
    use_utc(spark)
    snap = newest_accepted(spark, data_dir, "fire", [], as_of)
    alerts = FD.fire_alerts(snap)
    matches = area_matches(alerts, read_table(spark, data_dir, "watch_areas"))
    rows = alerts.join(matches.select("doc_id", "position", "station_id"), ["doc_id", "position"])
    w = Window.partitionBy("station_id").orderBy(F.col("publish_time").desc(), F.col("position"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).select(FIRE_BOARD_COLUMNS)


def alert_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert and warning counts per landed fire or warnings snapshot, zeros kept."""
    use_utc(spark)
    fire_docs = accepted_documents(spark, data_dir, "fire")
    alerts = FD.fire_alerts(fire_docs)
    matched = (area_matches(alerts, read_table(spark, data_dir, "watch_areas"))
               .select("doc_id", "position").distinct()
               .groupBy("doc_id").agg(F.count("*").alias("relevant")))
    counts = alerts.groupBy("doc_id").agg(F.count("*").alias("features"))
    fire = (fire_docs.select("doc_id", "feed", "fetched_at")
            .join(counts, "doc_id", "left").join(matched, "doc_id", "left")
            .select("doc_id", "feed", "fetched_at",
                    F.coalesce("features", F.lit(0)).cast("bigint").alias("features"),
                    F.coalesce("relevant", F.lit(0)).cast("bigint").alias("relevant"),
                    F.lit(None).cast("bigint").alias("marine"), F.lit(None).cast("bigint").alias("land")))
    warn_docs = accepted_documents(spark, data_dir, "warnings")
    split = (FD.warning_items(warn_docs).groupBy("doc_id")
             .agg(F.count_if(F.col("category") == "marine").alias("marine"),
                  F.count_if(F.col("category") == "land").alias("land")))
    warn = (warn_docs.select("doc_id", "feed", "fetched_at").join(split, "doc_id", "left")
            .select("doc_id", "feed", "fetched_at",
                    F.lit(None).cast("bigint").alias("features"), F.lit(None).cast("bigint").alias("relevant"),
                    F.coalesce("marine", F.lit(0)).cast("bigint").alias("marine"),
                    F.coalesce("land", F.lit(0)).cast("bigint").alias("land")))
    return fire.unionByName(warn)


# ----------------------------------------------------------------- warnings

WARNING_COLUMNS = ["doc_id", "position", "title", "link", "pub_date", "category"]


def warning_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every landed warnings feed, trimmed, defaulted and categorised."""
    use_utc(spark)
    items = FD.warning_items(accepted_documents(spark, data_dir, "warnings"))
    return items.select("doc_id", "position", "fetched_at", "title", "link", "pub_date", "category")


def weather_warnings_board(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Warnings of the newest RSS snapshot, split into marine and land."""
    use_utc(spark)
    snap = newest_accepted(spark, data_dir, "warnings", [], as_of)
    return FD.warning_items(snap).select(WARNING_COLUMNS)


# -------------------------------------------------------------------- tides

TIDE_COLUMNS = ["station_id", "event_time", "time_local", "time_full", "height", "type", "is_future",
                "tide_station", "source", "distance_km"]


def tide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tide extremes of every landed tide document, flagged against its fetch time."""
    use_utc(spark)
    events = FD.tide_events(accepted_documents(spark, data_dir, "tides"), read_stations(spark, data_dir))
    return events.withColumn("is_future", F.col("event_time") > F.col("fetched_at")).select(
        "doc_id", *TIDE_COLUMNS)


def tide_board(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tide extremes per station from its newest tide snapshot, flagged past or future."""
    use_utc(spark)
    snap = newest_accepted(spark, data_dir, "tides", ["station_id"], as_of)
    events = FD.tide_events(snap, read_stations(spark, data_dir))
    return events.withColumn("is_future", F.col("event_time") > _as_of_ts(as_of)).select(TIDE_COLUMNS)


# --------------------------------------------------------------------- dams

def dam_level_history(spark: SparkSession, data_dir: str, targets: list[str] | None = None) -> DataFrame:
    """Watched dam levels in every landed bulk-water page."""
    use_utc(spark)
    levels = FD.dam_levels(accepted_documents(spark, data_dir, "dams"), targets)
    return levels.select("doc_id", "fetched_at", "name", "volume_ml", "percent_full", "colour")


def dam_levels_board(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                     targets: list[str] | None = None) -> DataFrame:
    """Watched dam levels from the newest bulk-water page."""
    use_utc(spark)
    snap = newest_accepted(spark, data_dir, "dams", [], as_of)
    return FD.dam_levels(snap, targets).select("name", "volume_ml", "percent_full", "colour")


# ------------------------------------------------------------------- cities

def _city_history(docs: DataFrame) -> DataFrame:
    fd = F.col("fd")
    return FD.city_forecasts(docs).select(
        "doc_id", "city", "fetched_at",
        F.try_to_date(fd.getField("date"), "yyyy-MM-dd").alias("forecast_date"),
        *FD.city_day_fields(fd),
        F.when(fd.isNotNull(), F.coalesce(F.size(fd.getField("hour")), F.lit(0))).cast("int").alias("hours"),
        "error")


def city_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast figures of every landed city forecast document."""
    use_utc(spark)
    return _city_history(accepted_documents(spark, data_dir, "cities"))


def capital_cities_board(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current-hour and daily forecast per city from its newest forecast document."""
    use_utc(spark)
    snap = newest_accepted(spark, data_dir, "cities", ["source_key"], as_of)
    parsed = FD.city_forecasts(snap)
    hour_now = F.hour(F.from_utc_timestamp(_as_of_ts(as_of), known_zone(F.col("tz_id"))))
    entry = FD.current_hour_entry(F.col("fd"), hour_now)
    return parsed.select(
        "city", "doc_id",
        entry.getField("time").alias("hour_time"), entry.getField("temp_c").alias("hour_temp_c"),
        entry.getField("condition").getField("text").alias("hour_condition"),
        *FD.city_day_fields(F.col("fd")), "error")


# ---------------------------------------------------------------- freshness

# Dashboard routes that serve a feed: route -> (feed, time-to-live in seconds).
ROUTE_FEEDS = {
    "/api/qfd_alerts": ("fire", 1800),
    "/api/capital_cities": ("cities", 3600),
    "/api/bom_warnings": ("warnings", 36000),
    "/api/battery": ("battery", 43200),
    "/api/tides": ("tides", 86400),
    "/api/dam-levels": ("dams", 86400),
}
PER_STATION_FEEDS = ["battery", "tides"]
SAME_DAY_FEEDS = ["tides", "dams"]
SERVED_STALE = ["fire", "cities"]  # shown after a failed fetch, however old


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged call to a feed route: the snapshot served, its age and freshness.

    All stations' calls to a regional feed share its snapshots, so the timeline is
    cut into ten minutes: no task sorts more than one feed's calls of that time.
    """
    use_utc(spark)
    routes = spark.createDataFrame([(r, f, t) for r, (f, t) in ROUTE_FEEDS.items()],
                                   "route string, feed string, ttl long")
    calls = read_table(spark, data_dir, "api_calls").join(F.broadcast(routes), "route")
    scope = F.when(F.col("feed").isin(PER_STATION_FEEDS), F.col("station_id")).otherwise(F.lit(-1)).cast("long")
    calls = calls.withColumn("scope", scope)
    docs = (document_verdicts(spark, data_dir, sorted({f for f, _ in ROUTE_FEEDS.values()}))
            .filter(F.col("accepted"))
            .withColumn("scope", scope)
            .select("feed", "scope", "doc_id", "fetched_at"))
    served = latest_at_or_before(
        docs, calls, ["feed", "scope"],
        event_time=F.unix_micros("fetched_at"), query_time=F.unix_micros("called_at"),
        tie=F.col("doc_id"), bucket=600 * 1_000_000,
        event_cols=["doc_id", "fetched_at"],
        query_cols=["call_id", "station_id", "feed", "ttl", "called_at"])
    zones = read_stations(spark, data_dir).select("station_id", "tz")
    served = served.join(zones, "station_id", "left").withColumn(
        "tz", F.when(F.col("feed") == "tides", zone_or_default(F.col("tz"))).otherwise(F.lit(DEFAULT_TZ)))
    age = (F.unix_micros("called_at") - F.unix_micros("ev.fetched_at")) / 1e6
    same_day = local_date(F.col("ev.fetched_at"), F.col("tz")) == local_date(F.col("called_at"), F.col("tz"))
    fresh = (age < F.col("ttl")) & (~F.col("feed").isin(SAME_DAY_FEEDS) | same_day)
    return served.select(
        "call_id", "feed", F.col("ev.doc_id").alias("doc_id"), age.alias("age_s"),
        F.coalesce(fresh, F.lit(False)).alias("is_fresh"))


def failed_fetch_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rejected document of a feed that the dashboard shows: what it can show instead.

    That is the newest accepted document of the same source at or before the failed
    fetch: ``fresh`` while the feed's time to live allows, after that ``stale`` for
    the feeds that are served however old, and otherwise ``nothing``.
    """
    use_utc(spark)
    ttl = {feed: seconds for feed, seconds in ROUTE_FEEDS.values()}
    verdicts = document_verdicts(spark, data_dir, sorted(ttl))
    found = latest_at_or_before(
        verdicts.filter(F.col("accepted")), verdicts.filter(~F.col("accepted")), ["feed", "source_key"],
        event_time=F.unix_micros("fetched_at"), query_time=F.unix_micros("fetched_at"), tie=F.col("doc_id"),
        bucket=DAY * 1_000_000, event_cols=["doc_id", "fetched_at"],
        query_cols=["doc_id", "feed", "source_key", "station_id", "fetched_at"])
    found = found.join(read_stations(spark, data_dir).select("station_id", "tz"), "station_id", "left")
    zone = F.when(F.col("feed") == "tides", zone_or_default(F.col("tz"))).otherwise(F.lit(DEFAULT_TZ))
    age = (F.unix_micros("fetched_at") - F.unix_micros("ev.fetched_at")) / 1e6
    limit = F.try_element_at(F.create_map(*[F.lit(x) for pair in ttl.items() for x in pair]), F.col("feed"))
    same_day = local_date(F.col("ev.fetched_at"), zone) == local_date(F.col("fetched_at"), zone)
    served = (F.when((age < limit) & (~F.col("feed").isin(SAME_DAY_FEEDS) | same_day), "fresh")
              .when(age.isNotNull() & F.col("feed").isin(SERVED_STALE), "stale").otherwise("nothing"))
    shown = F.col("served") != "nothing"
    return (found.withColumns({"served": served, "age": age})
            .select("doc_id", "feed", "source_key", "fetched_at", "served", F.when(shown, F.col("ev.doc_id")).alias("served_doc_id"),
                    F.when(shown, F.col("age")).alias("age_s")))


# --------------------------------------------------------- condition stamps

def _observations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return (clean_observations(read_table(spark, data_dir, "archive"), MEASURES + ["conditions"])
            .withColumn("day", F.floor(F.col("dateTime") / DAY)))


def stamped_archive(spark: SparkSession, data_dir: str, stamped_dir: str) -> DataFrame:
    """The archive's readings, each UTC day as the newest run that stamped it left it.

    ``stamped_dir`` is what ``condition_stamping`` wrote to; days that no run has
    changed come from the stored archive.
    """
    stored = _observations_by_day(spark, data_dir)
    days = newest_version(spark, f"{stamped_dir}/days")[1]
    if days is None:
        return stored.drop("day")
    written = spark.read.parquet(f"{stamped_dir}/readings").join(days, ["day", "run"], "left_semi")
    return stored.join(days, "day", "left_anti").unionByName(written.select(stored.columns)).drop("day")


def condition_stamping(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stamp each condition poll's code onto the newest reading at poll time.

    Each poll with an integer code targets its station's newest distinct row
    with ``dateTime`` at or before the poll (fractions dropped); a row takes
    the code of its latest targeting poll and otherwise keeps its own.

    Only UTC days that differ from ``stamped_archive`` are written, to
    ``out_dir/readings``; a new version of the small table ``out_dir/days`` then
    names the run that holds each day. The archive itself and earlier runs stay as
    they are, and a run that finds nothing new writes nothing.
    """
    use_utc(spark)
    target = out_dir or new_version_path(warehouse_path(spark, "archive_versions"))
    obs = _observations_by_day(spark, data_dir)
    polls = (FD.condition_readings(accepted_documents(spark, data_dir, "condition"))
             .filter(F.col("code").isNotNull() & F.col("station_id").isNotNull())
             .withColumn("poll_s", F.floor(F.unix_micros("fetched_at") / 1_000_000)))
    targets = latest_at_or_before(
        obs.select("station_id", "dateTime"), polls, ["station_id"],
        event_time=F.col("dateTime"), query_time=F.col("poll_s"), tie=F.lit(0), bucket=DAY,
        event_cols=["dateTime"], query_cols=["station_id", "doc_id", "fetched_at", "code"])
    stamps = materialise(spark, targets.filter(F.col("ev").isNotNull())
                         .groupBy("station_id", F.col("ev.dateTime").alias("dateTime"))
                         .agg(F.max_by("code", F.struct("fetched_at", "doc_id")).alias("stamp")))
    stamped = (obs.join(stamps, KEY, "left")
               .withColumn("conditions", F.coalesce(F.col("stamp"), F.col("conditions")).cast("int"))
               .drop("stamp"))
    current = stamped_archive(spark, data_dir, target).select(*KEY, F.struct("conditions").alias("now"))
    changed = materialise(spark, stamped.select(*KEY, "day", "conditions").join(current, KEY, "left")
                          .filter(F.col("now").isNull() | ~F.col("conditions").eqNullSafe(F.col("now.conditions")))
                          .select("day").distinct())
    if not changed.isEmpty():
        run = f"run-{uuid.uuid4().hex}"
        (stamped.join(changed, "day", "left_semi").repartitionByRange("day", *KEY)
         .write.mode("errorifexists").parquet(f"{target}/readings/run={run}"))
        version, days = newest_version(spark, f"{target}/days")
        renewed = changed.withColumn("run", F.lit(run))
        if days is not None:
            renewed = renewed.unionByName(days.select("day", "run").join(changed, "day", "left_anti"))
        renewed.write.mode("errorifexists").parquet(next_version_path(f"{target}/days", version))
    return stamped_archive(spark, data_dir, target).select(*KEY, "conditions")
