"""Jobs: splits, stores, feeds and streams, checked against brute force and batch."""

from __future__ import annotations

import math
import os

import pytest

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from aeolus.operators.areas import area_matches
from aeolus.plans import feeds, weekly
from aeolus.sources import feeds as feed_source
from aeolus.streaming import jobs as streams

from helpers import assert_same


def test_area_match_keeps_one_row_and_smallest_suburb(spark):
    # Alert and watch list made up for the test.
    alerts = spark.createDataFrame(
        [(1, 0, ["samford valley area", "samford valley", None])],
        "doc_id bigint, position int, match_text array<string>")
    areas = spark.createDataFrame([(7, " Samford "), (7, "samford valley"), (7, ""), (8, "nowhere")],
                                  "station_id bigint, suburb string")
    rows = area_matches(alerts, areas).collect()
    assert [(r.doc_id, r.position, r.station_id, r.matched_suburb) for r in rows] == [(1, 0, 7, "samford")]


def test_suburb_hits_equal_plain_search(spark):
    from aeolus.operators.areas import normalised_areas, suburb_hits
    # Alerts and suburbs made up for the test: repeats, overlaps, a suburb longer
    # than the text, a null text and non-ASCII letters.
    alerts = [(1, 0, ["ashgrove and the gap", "the gap"]), (1, 1, [None, "x"]), (2, 0, ["mt cotton–redland bay"]), (3, 0, ["aaaa"])]
    suburbs = ["The Gap", "gap", "ashgrove and the gap and more", "redland bay", "cotton–redland", "aa", "x"]
    areas = normalised_areas(spark.createDataFrame([(i, s) for i, s in enumerate(suburbs)], "station_id bigint, suburb string"))
    rows = spark.createDataFrame(alerts, "doc_id bigint, position int, match_text array<string>")
    wanted = {(d, p, s.lower()) for d, p, texts in alerts for s in suburbs if any(s.lower() in (t or "") for t in texts)}
    found = [tuple(r) for r in suburb_hits(rows, areas).collect()]
    assert set(found) == wanted and len(found) == len(wanted)
    assert suburb_hits(rows, areas.limit(0)).count() == 0


def test_snapshot_age_boundary(spark, tmp_path):
    # Two feed documents and calls made up for the test.
    folder = str(tmp_path)
    base = spark.createDataFrame(
        [(1, "fire", "fire:state", None, "2024-01-01 00:00:00", None, '{"features": []}')],
        "doc_id bigint, feed string, source_key string, station_id bigint, fetched_at string, "
        "request_date date, payload string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    base.write.parquet(os.path.join(folder, "feed_docs.parquet"))
    calls = spark.createDataFrame(
        [(1, 5, "/api/qfd_alerts", None, "2024-01-01 00:29:59"), (2, 5, "/api/qfd_alerts", None, "2024-01-01 00:30:00"),
         (3, 5, "/api/qfd_alerts", None, "2023-12-31 23:59:59"), (4, 5, "/api/data", "24h", "2024-01-01 01:00:00")],
        "call_id bigint, station_id bigint, route string, period string, called_at string"
    ).withColumn("called_at", F.to_timestamp("called_at"))
    calls.write.parquet(os.path.join(folder, "api_calls.parquet"))
    spark.createDataFrame([(5, "x", 0.0, 0.0, None, 0.0, None)],
                          "station_id bigint, name string, lat double, lng double, tz string, "
                          "elevation_m double, installed_on date").write.parquet(os.path.join(folder, "stations.parquet"))
    got = {r.call_id: (r.doc_id, r.age_s, r.is_fresh) for r in feeds.snapshot_freshness(spark, folder).collect()}
    assert got == {1: (1, 1799.0, True), 2: (1, 1800.0, False), 3: (None, None, False)}


def test_stream_weekly_equals_batch_history(spark, sf001):
    batch = weekly.weekly_summary_history(spark, sf001).filter(
        F.col("max_temp").isNotNull() | F.col("avg_uv").isNotNull() | (F.col("total_rainfall") != 0)
        | F.col("min_pressure").isNotNull() | F.col("max_humidity").isNotNull())
    streamed = streams.stream_weekly(spark, sf001)
    keys = ["station_id", "week_start"]
    a = streamed.toPandas()
    b = batch.join(streamed.select(*keys), keys, "left_semi").toPandas()
    assert len(a) == len(b)
    assert_same(a, b, keys)


def test_stream_snapshots_equal_batch_choice(spark, sf001):
    streamed = streams.stream_feed_snapshots(spark, sf001).toPandas()
    docs = feed_source.landed_documents(spark, sf001).filter("accepted")
    batch = (docs.groupBy("feed", "source_key")
             .agg(F.max_by(F.struct("doc_id", "fetched_at"), F.struct("fetched_at", "doc_id")).alias("s"))
             .select("feed", "source_key", "s.doc_id", "s.fetched_at").toPandas())
    assert_same(streamed, batch, ["feed", "source_key"])


def test_stream_restart_adds_late_rows_once(spark, sf001, tmp_path):
    import shutil
    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy(os.path.join(sf001, "archive.parquet"), folder / "archive.parquet")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    first = streams.stream_series(spark, str(folder), out_dir=out, checkpoint=cp)
    n_first = first.count()
    base = spark.read.parquet(str(folder / "archive.parquet"))
    # A late delivery: rows shifted a year back (new keys) plus exact repeats of old rows.
    late = base.limit(40).withColumn("dateTime", F.col("dateTime") - 365 * 86400).unionByName(base.limit(25))
    late.coalesce(1).write.parquet(str(tmp_path / "late"))
    part = [p for p in os.listdir(tmp_path / "late") if p.endswith(".parquet")][0]
    shutil.copy(tmp_path / "late" / part, folder / "archive-late.parquet")
    second = streams.stream_series(spark, str(folder), out_dir=out, checkpoint=cp)
    keys = second.select("station_id", "dateTime")
    assert keys.count() == keys.distinct().count()
    expected = spark.read.parquet(str(folder / "archive.parquet"), str(folder / "archive-late.parquet")) \
        .select("station_id", "dateTime").distinct().count()
    assert second.count() == expected and expected > n_first


def test_reports_prune_an_ingested_archive(spark, sf001, tmp_path):
    import shutil
    from aeolus.plans import summaries
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("stations", "feed_docs"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    table = summaries.archive_ingest(spark, sf001, out_dir=str(folder / "archive.parquet"))
    assert table.count() == spark.read.parquet(os.path.join(sf001, "archive.parquet")) \
        .dropDuplicates(["station_id", "dateTime"]).count()
    # A rerun gives the same table; into the same folder it is refused and changes nothing.
    again = summaries.archive_ingest(spark, sf001, out_dir=str(tmp_path / "again"))
    assert_same(again.toPandas(), table.toPandas(), ["station_id", "dateTime"])
    with pytest.raises(AnalysisException):
        summaries.archive_ingest(spark, sf001, out_dir=str(folder / "archive.parquet"))
    assert_same(table.toPandas(), again.toPandas(), ["station_id", "dateTime"])
    df = weekly.weekly_stats(spark, str(folder))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(local_date" in plan
    # The ingested table is marked distinct: no aggregation keyed by reading.
    assert not [line for line in plan.splitlines()
                if "Aggregate" in line and "keys=[station_id" in line and "dateTime" in line.split("]")[0]]
    assert_same(df.toPandas(), weekly.weekly_stats(spark, sf001).toPandas(), ["station_id", "week_start"])
    for query, key in ((summaries.all_time_records, ["station_id"]),
                       (summaries.daily_rain_history, ["station_id", "local_date"]),
                       (weekly.weekly_summary_history, ["station_id", "week_start"])):
        assert_same(query(spark, str(folder)).toPandas(), query(spark, sf001).toPandas(), key)


def test_unmarked_partitioned_archive_is_still_deduplicated(spark, sf001, tmp_path):
    import shutil
    from aeolus.plans import summaries
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("stations", "feed_docs"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    raw = spark.read.parquet(os.path.join(sf001, "archive.parquet"))
    # Every reading twice, in a date-partitioned folder that no ingest run marked.
    (raw.unionByName(raw).withColumn("local_date", F.to_date(F.timestamp_seconds("dateTime")))
     .write.partitionBy("local_date").parquet(str(folder / "archive.parquet")))
    assert_same(summaries.daily_rain_history(spark, str(folder)).toPandas(),
                summaries.daily_rain_history(spark, sf001).toPandas(), ["station_id", "local_date"])


def test_weekly_cache_replaces_only_its_weeks(spark, sf001, tmp_path):
    table = str(tmp_path / "weekly")
    weekly.weekly_cache_build(spark, sf001, table_dir=table)
    first = weekly.weekly_cache_table(spark, table).toPandas()
    weekly.weekly_cache_build(spark, sf001, table_dir=table)
    second = weekly.weekly_cache_table(spark, table).toPandas()
    key = ["station_id", "week_start"]
    assert len(first) == len(second)
    assert_same(second, first, key)
    weekly.weekly_cache_build(spark, sf001, as_of="2024-12-01T00:00:00Z", table_dir=table)
    third = weekly.weekly_cache_table(spark, table)
    weeks = {str(r.week_start) for r in third.select("week_start").distinct().collect()}
    assert {str(w)[:10] for w in first["week_start"]} <= weeks and len(weeks) == 6


def test_aggregation_stream_restart_equals_fresh_run(spark, sf001, tmp_path):
    import shutil
    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy(os.path.join(sf001, "archive.parquet"), folder / "archive.parquet")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    streams.stream_summary_24h(spark, str(folder), out_dir=out, checkpoint=cp)
    base = spark.read.parquet(str(folder / "archive.parquet"))
    # A late delivery: changed rain on shifted copies (new keys) and exact repeats of old rows.
    late = (base.limit(30).withColumn("dateTime", F.col("dateTime") - 3600).withColumn("rain", F.lit(0.5))
            .unionByName(base.limit(30)))
    late.coalesce(1).write.parquet(str(tmp_path / "late"))
    part = [p for p in os.listdir(tmp_path / "late") if p.endswith(".parquet")][0]
    shutil.copy(tmp_path / "late" / part, folder / "archive-late.parquet")
    resumed = streams.stream_summary_24h(spark, str(folder), out_dir=out, checkpoint=cp).toPandas()
    fresh = streams.stream_summary_24h(spark, str(folder)).toPandas()
    assert len(resumed) == len(fresh)
    assert_same(resumed, fresh, ["station_id", "window_start"])


def test_feed_reject_summary_counts_each_document_once(spark, tmp_path):
    # Feed documents made up for the test: a re-delivered copy, null, blank and
    # malformed payloads, an unknown feed and a second day.
    rows = [
        (1, "sun", "2024-03-01 01:00:00", '{"status": "OK"}'),
        (1, "sun", "2024-03-01 01:00:00", '{"status": "OK"}'),
        (2, "sun", "2024-03-01 23:59:59", None),
        (3, "sun", "2024-03-01 12:00:00", " \n "),
        (4, "sun", "2024-03-02 00:00:00", '{"status": '),
        (5, "dams", "2024-03-01 08:00:00", "<html><body>ok</body></html>"),
        (6, "dams", "2024-03-01 09:00:00", "Service unavailable"),
        (7, "radar", "2024-03-01 09:00:00", "{}"),
    ]
    docs = spark.createDataFrame(
        [(i, feed, f"{feed}:1", None, t, None, p) for i, feed, t, p in rows],
        "doc_id bigint, feed string, source_key string, station_id bigint, fetched_at string, "
        "request_date date, payload string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    docs.write.parquet(os.path.join(str(tmp_path), "feed_docs.parquet"))
    got = {(r.feed, str(r.fetch_date)): (r.documents, r.accepted, r.rejected, r.empty, r.unparsable)
           for r in feeds.feed_reject_summary(spark, str(tmp_path)).collect()}
    assert got == {
        ("sun", "2024-03-01"): (3, 1, 2, 2, 0),
        ("sun", "2024-03-02"): (1, 0, 1, 0, 1),
        ("dams", "2024-03-01"): (2, 1, 1, 0, 1),
        ("radar", "2024-03-01"): (1, 0, 1, 0, 1),
    }


def test_feed_reject_summary_equals_landing_verdicts(spark, odd):
    verdicts = feed_source.landed_documents(spark, odd).select(
        "feed", F.to_date("fetched_at").alias("fetch_date"), "accepted", "reason").toPandas()
    verdicts["fetch_date"] = verdicts["fetch_date"].astype(str)
    want = {}
    for rec in verdicts.itertuples(index=False):
        n = want.setdefault((rec.feed, rec.fetch_date), [0, 0, 0, 0, 0])
        n[0] += 1
        n[1 if rec.accepted else 2] += 1
        n[3] += rec.reason == "empty"
        n[4] += rec.reason == "unparsable"
    got = {(r.feed, str(r.fetch_date)): [r.documents, r.accepted, r.rejected, r.empty, r.unparsable]
           for r in feeds.feed_reject_summary(spark, odd).collect()}
    assert got == want


def test_ingest_reads_an_archive_kept_in_a_database(spark, sf001, tmp_path):
    from aeolus.plans import summaries
    from aeolus.sources.archive import read_archive_jdbc
    from aeolus.sources.tables import MEASURES
    # An embedded in-memory database inside this process stands in for the archive's database.
    url = "jdbc:derby:memory:aeolus_archive;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    raw = spark.read.parquet(os.path.join(sf001, "archive.parquet"))
    # Databases hold no NaN; it is stored as null, which the reports treat alike.
    stored = raw.select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in MEASURES else F.col(c)
                          for c in raw.columns])
    stored.write.jdbc(url, "archive", mode="overwrite", properties=props)
    read = read_archive_jdbc(spark, url, properties=props, partitions=4)
    assert read.rdd.getNumPartitions() == 4
    assert read.count() == raw.count()
    folder = tmp_path / "tables"
    folder.mkdir()
    import shutil
    for name in ("stations", "feed_docs"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    summaries.archive_ingest(spark, sf001, out_dir=str(folder / "archive.parquet"),
                             jdbc_url=url, jdbc_properties=props)
    for query, key in ((weekly.weekly_stats, ["station_id", "week_start"]),
                       (summaries.all_time_records, ["station_id"])):
        assert_same(query(spark, str(folder)).toPandas(), query(spark, sf001).toPandas(), key)


def test_pressure_at_points_equals_windows_over_every_reading(spark, sf01):
    from aeolus.operators.pressure import pressure_at, pressure_windows
    from aeolus.sources.archive import observations
    obs = observations(spark, sf01, ["barometer"])
    points = obs.select("station_id", "dateTime")
    got = pressure_at(obs, points).select("station_id", "dateTime", "recent", "previous", "delta").toPandas()
    want = pressure_windows(obs).toPandas()
    assert len(want) > 0 and want["previous"].notna().any()
    assert_same(got, want, ["station_id", "dateTime"])


def _newest_share_holds(pdf, fraction=0.2):
    for _, g in pdf.groupby("station_id"):
        k = math.ceil(len(g) * fraction)
        newest = set(g.sort_values("dateTime", ascending=False)["dateTime"].head(k))
        assert set(g.loc[g["split"] == "test", "dateTime"]) == newest
