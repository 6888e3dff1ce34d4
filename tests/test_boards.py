"""Boards and lookups on small tables. All documents, suburbs and forecasts here are made up for the test."""

import datetime as dt
import json

import pytest

from aeolus.operators.areas import suburb_hits, suburb_keys
from aeolus.plans import feeds
from aeolus.sources.tables import SCHEMAS

NOON = dt.datetime(2024, 12, 31, 12)


@pytest.fixture()
def folder(spark, tmp_path):
    """A function that stores rows, given as dictionaries, as a table of a new data folder."""
    def store(table: str, *rows: dict) -> str:
        schema = SCHEMAS[table]
        frame = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
        frame.write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))
        return str(tmp_path)
    return store


def document(doc_id: int, feed: str, payload: str, hours: int = 0) -> dict:
    return {"doc_id": doc_id, "feed": feed, "source_key": f"{feed}:all", "fetched_at": NOON + dt.timedelta(hours=hours), "payload": payload}


def rss(*items: str) -> str:
    return f"<?xml version='1.0'?><rss><channel>{''.join(f'<item>{i}</item>' for i in items)}</channel></rss>"


WARNINGS = rss("<title> Gale Warning &amp; more </title><link> https://example.org/1 </link><pubDate> Tue 1 </pubDate>",
               "<title></title>", "<link>no title</link>", "<title>Severe Thunderstorm</title>", "<title>HURRICANE FORCE winds</title>")


def test_weather_warnings_board(spark, folder):
    data = folder("feed_docs", document(1, "warnings", rss("<title>old</title>"), -1), document(2, "warnings", WARNINGS),
                  document(3, "warnings", "<rss>", 1), document(4, "warnings", rss("<title>future</title>"), 48))
    found = {r["position"]: tuple(r)[2:] for r in feeds.weather_warnings_board(spark, data).collect()}
    assert found == {0: ("Gale Warning & more", "https://example.org/1", "Tue 1", "marine"), 1: ("No title", None, "Unknown date", "land"),
                     3: ("Severe Thunderstorm", None, "Unknown date", "land"), 4: ("HURRICANE FORCE winds", None, "Unknown date", "marine")}


def test_alert_count_history(spark, folder):
    fires = json.dumps({"features": [{"properties": {"Locality": "North Elmvale"}}, {"properties": {"Locality": "Elsewhere"}}, {"geometry": 1}]})
    folder("watch_areas", {"station_id": 1, "suburb": " ELMVALE "}, {"station_id": 2, "suburb": "elmvale"}, {"station_id": 2, "suburb": " "})
    data = folder("feed_docs", document(1, "fire", fires), document(2, "fire", "{}"), document(3, "warnings", WARNINGS),
                  document(4, "warnings", rss()), document(5, "fire", "[]"))
    found = {r["doc_id"]: tuple(r)[3:] for r in feeds.alert_count_history(spark, data).collect()}
    assert found == {1: (2, 1, None, None), 2: (0, 0, None, None), 3: (None, None, 2, 2), 4: (None, None, 0, 0)}


def daily(mean: float | None) -> dict:
    return {"predicted_mean_temp": mean, "predicted_min_temp": 10.25, "predicted_max_temp": 20, "pressure_forecast": "Fine"}


STORE = {"2024-12-30": {"ai_forecast": "Rain", "ai_wind_forecast": "High Winds"}, "2025-01-01": {"ai_forecast": "Clear", "ai_wind_forecast": "Calm"},
         "2025-01-05": {"ai_forecast": "Cloudy", "ai_wind_forecast": "other"}, "2025-01-02": daily(15.55), "2025-01-03": daily(None)}


def test_common_beginnings_are_no_keys(spark):
    names = [f"mount {n}" for n in ("elm", "fig", "oak", "ash tree")] + ["mount", "elm", "a"]
    areas = spark.createDataFrame([(1, n) for n in names], "station_id long, suburb string")
    keys = {r["suburb"]: r["key"] for r in suburb_keys(areas).collect()}
    assert set(keys) == set(names) and all(keys[n] in n for n in names)
    assert len({keys[n] for n in names if n.startswith("mount ")}) == 4
    texts = ["fire near mount elm road", "mount nothing", "b"]
    alerts = spark.createDataFrame([(i, 0, [t, None]) for i, t in enumerate(texts)], "doc_id long, position int, match_text array<string>")
    found = {(r["doc_id"], r["suburb"]) for r in suburb_hits(alerts, areas).collect()}
    assert found == {(i, n) for i, t in enumerate(texts) for n in names if n in t}
