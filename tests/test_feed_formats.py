"""Feed payloads at the edges of their formats. All payloads here are made up for the test."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from aeolus.operators import feeds as FD
from aeolus.plans import summaries
from aeolus.plans.feeds import feed_landing_ingest, warning_items
from aeolus.plans.weekly import weekly_stats
from aeolus.sources.feeds import acceptance

ITEM = "<channel><item><title>Gale</title></item></channel>"
PAYLOADS = [
    ("sun", '{"a": 1}', True), ("sun", ' {"a": {"b": [1]}} ', True), ("sun", "{}", True),
    ("sun", '{"a": 1} garbage', False), ("sun", '{"a": 1} {"b": 2}', False), ("sun", '{"a": 1}, {"b": 2}', False),
    ("sun", "{'a': 1}", False), ("sun", "null", False), ("sun", "[1]", False), ("sun", '{"a": ', False), ("sun", None, False),
    ("warnings", f"<rss>{ITEM}</rss>", True), ("warnings", f"﻿<?xml version='1.0'?>\n<rss>{ITEM}</rss>\n", True),
    ("warnings", f"<?xml version='1.0'?><?xml-stylesheet href='a.xsl'?><!DOCTYPE rss><!-- x --><rss>{ITEM}</rss>", True),
    ("warnings", f"<rss>{ITEM}</rss> text", False), ("warnings", f"<rss>{ITEM}</rss><rss></rss>", False),
    ("warnings", f"<rss>{ITEM}", False), ("warnings", "<feed></feed>", False), ("warnings", "<rss><a></b></rss>", False),
]


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_payloads_are_judged_strictly(spark):
    docs = spark.createDataFrame(PAYLOADS, "feed string, payload string, wanted boolean")
    accepted, _ = acceptance(F.col("feed"), F.col("payload"))
    wrong = docs.withColumn("accepted", accepted).where(~F.col("accepted").eqNullSafe(F.col("wanted")))
    assert wrong.collect() == []


@pytest.mark.parametrize("text", ["2024-12-31T10:00:00+1000", "2024-12-31T10:00:00+10", "20241231T000000Z", "2024-12-31 10:00",
                                  "2024-12-31T00:00:00.1234567Z", "2024-12-31 00:00:00+00:00", "2024-12-30T19:00-05:00"])
def test_publish_times(spark, text):
    found = one_column(spark, [text]).select(FD.brisbane_publish_time(F.col("v"))).first()[0]
    assert found == "2024-12-31 10:00:00"


def test_bad_publish_times_are_unknown(spark):
    bad = one_column(spark, [None, "", "soon", "2024-13-01T00:00:00Z", "2024-12-31T10:00:00+1", "2024-12-31T25:00"])
    assert {r[0] for r in bad.select(FD.brisbane_publish_time(F.col("v"))).collect()} == {"Unknown"}


def test_entities_are_decoded_once(spark):
    texts = {"&#78;ormal": "Normal", "T&amp;RH": "T&RH", "&amp;lt;": "&lt;", "&#x4E;&#8364;": "N€", "a & b &x; &#1114112;": "a & b &x; &#1114112;",
             "": "", "&lt;b&gt;": "<b>"}
    found = [r[0] for r in one_column(spark, texts).select(FD.decode_entities(F.col("v"))).collect()]
    assert found == [*texts.values()]


def test_condition_values_of_another_type_are_null(spark):
    docs = spark.createDataFrame([(1, 2, dt.datetime(2024, 1, 1), '{"current": {"condition": {"code": 1000, "text": 5, "icon": {"a": 1}}}}'),
                                  (2, 2, dt.datetime(2024, 1, 1), '{"current": {"condition": {"code": 1000, "text": "Sunny", "icon": "i"}}}')],
                                 "doc_id long, station_id long, fetched_at timestamp, payload string")
    assert [(r["text"], r["icon"]) for r in FD.condition_readings(docs).orderBy("doc_id").collect()] == [(None, None), ("Sunny", "i")]


def test_empty_export_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        summaries.csv_export(spark, sf001, as_of="1999-01-01T00:00:00Z")


def test_last_valid_values_end_the_series(spark, sf01):
    series = {r["station_id"]: r for r in summaries.station_series(spark, sf01).collect()}
    found = summaries.last_valid_values(spark, sf01).collect()
    assert len(found) == 16 * len(series) > 0
    for r in found:
        values = [v for v in series[r["station_id"]][r["measure"]] if v is not None]
        assert r["value"] == (values[-1] if values else None) and (r["read_at"] is None) == (not values)


def test_later_deliveries_belong_to_a_table(spark, sf001, tmp_path):
    from aeolus.sources.tables import read_table
    from aeolus.streaming.jobs import stream_conditions, stream_station_state
    for table in ("archive", "feed_docs", "stations"):  # folders of several files, as on a cluster
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    late = read_table(spark, sf001, "archive").limit(1).selectExpr("* EXCEPT (station_id)", "987L AS station_id")
    late.write.parquet(str(tmp_path / "archive-late.parquet"))
    folder = str(tmp_path)
    assert read_table(spark, folder, "archive").where("station_id = 987").count() == 1
    assert stream_conditions(spark, folder).where("station_id = 987").count() == 1
    assert stream_station_state(spark, folder).where("station_id = 987").count() == 1


def test_warning_items_are_read(spark, odd):
    rows = warning_items(spark, odd).collect()
    assert rows and len({(r["doc_id"], r["position"]) for r in rows}) == len(rows)


DOCUMENT = "doc_id long, station_id long, fetched_at timestamp, payload string"


def documents(spark, *payloads):
    return spark.createDataFrame([(i, 1, dt.datetime(2025, 1, 1), p) for i, p in enumerate(payloads)], DOCUMENT)


def test_tide_times_in_every_utc_form(spark):
    times = ["2025-01-01T00:00:00.1234567Z", "20250101T000000Z", "2025-01-01T00:00Z", "2025-01-01 00:00:00+00:00",
             "2025-01-01T00:00:00", "2025-01-01T10:00:00+10:00", "soon", None]
    payload = json.dumps({"data": [{"time": t, "height": 1.5, "type": "High"} for t in times]})
    stations = spark.createDataFrame([(1, "Australia/Brisbane")], "station_id long, tz string")
    found = FD.tide_events(documents(spark, payload), stations).collect()
    assert len(found) == 4 and {r["time_full"] for r in found} == {"2025-01-01 10:00"}
    assert sorted(r["event_time"].microsecond for r in found) == [0, 0, 0, 123456]


@pytest.mark.parametrize("value, wanted", [("12.5", 12.5), (" +1e1 ", 10.0), (".5", 0.5), ("12d", None), ("12f", None), ("NaN", None),
                                           ("Infinity", None), ("1e999", None), ("", None), (None, None)])
def test_gateway_numbers(spark, value, wanted):
    payload = json.dumps({"co2": [{"temp": value, "humidity": "50%"}]})
    found, = FD.air_readings(documents(spark, payload)).collect()
    assert (found["temp"], found["humidity"]) == (wanted, None if wanted is None else 50.0)


@pytest.mark.parametrize("name", ["Outdoor T&RH Sensor", "Outdoor T&amp;RH Sensor", "Outdoor T&#38;RH Sensor", "Outdoor T&#x26;RH Sensor"])
def test_device_names_with_any_entity(spark, name):
    page = f'<html><div class="device-name">{name}</div><div class="ivu-tooltip">Normal</div></html>'
    found = {r["device"]: r["status"] for r in FD.battery_devices(documents(spark, page)).collect()}
    assert found == {"Console": "Unknown", "Outdoor T&RH Sensor": "OK", "Sensor Array": "Unknown"}


def test_landing_writes_a_table_for_every_feed(spark, sf001, tmp_path):
    out = str(tmp_path / "landed")
    verdicts = feed_landing_ingest(spark, sf001, out).toPandas()
    assert verdicts["doc_id"].is_unique and set(verdicts["reason"].dropna()) == {"empty", "unparsable"}
    assert spark.read.parquet(f"{out}/quarantine").count() == (~verdicts["accepted"]).sum() > 0
    accepted = verdicts[verdicts["accepted"]].groupby("feed")["doc_id"].nunique()
    for feed in accepted.index:
        assert 0 < spark.read.parquet(f"{out}/{feed}").select("doc_id").distinct().count() <= accepted[feed]
    sun = spark.read.parquet(f"{out}/sun")
    assert sun.count() == accepted["sun"] and sun.where("sunrise < sunset").count() > 0


def test_a_week_without_readings_has_zero_totals(spark, sf01):
    empty = weekly_stats(spark, sf01, as_of="1999-01-01T00:00:00Z").toPandas()
    assert len(empty) and (empty[["total_rainfall", "max_lightning_strikes", "total_lightning_strikes"]] == 0).all(axis=None)
    assert empty[["min_temp", "max_uv", "avg_pm10"]].isna().all(axis=None)
