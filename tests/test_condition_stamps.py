"""Condition codes stamped onto the archive, a day at a time. All rows are made up for the tests."""

import datetime as dt
import json

from aeolus.plans.feeds import condition_stamping, stamped_archive
from aeolus.sources.tables import SCHEMAS

DAY = 86400


def land(spark, path, table, rows):
    names = SCHEMAS[table].names
    spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS[table]).write.parquet(str(path))


def poll(doc_id, at, code):
    when = dt.datetime.fromtimestamp(at, dt.timezone.utc)
    return {"doc_id": doc_id, "feed": "condition", "source_key": "condition:1", "station_id": 1, "fetched_at": when,
            "payload": json.dumps({"current": {"condition": {"code": code, "text": "Sunny", "icon": "x"}}})}


def test_only_days_with_new_codes_are_written(spark, tmp_path):
    readings = [{"station_id": 1, "dateTime": day * DAY + s, "outTemp": 50.0 + day, "conditions": 7} for day in (1, 2, 3) for s in (0, 300)]
    land(spark, tmp_path / "archive.parquet", "archive", readings)
    land(spark, tmp_path / "feed_docs.parquet", "feed_docs", [poll(1, 2 * DAY + 10, 1000), poll(2, 3 * DAY + 10, 7)])
    out = str(tmp_path / "stamped")

    def run():
        found = {(r["dateTime"] // DAY, r["dateTime"] % DAY): r["conditions"] for r in condition_stamping(spark, str(tmp_path), out).collect()}
        written = spark.read.parquet(f"{out}/readings")
        return found, sorted((r["day"], r["n"]) for r in written.groupBy("run", "day").count().withColumnRenamed("count", "n").collect())

    wanted = {(day, s): 7 for day in (1, 2, 3) for s in (0, 300)} | {(2, 0): 1000}
    assert run() == (wanted, [(2, 2)])
    assert run() == (wanted, [(2, 2)])  # nothing new, nothing written
    # A late reading becomes the target of the second day's poll, and a new poll meets the third day.
    land(spark, tmp_path / "archive-2.parquet", "archive", [{"station_id": 1, "dateTime": 2 * DAY + 5, "conditions": None}])
    land(spark, tmp_path / "feed_docs-2.parquet", "feed_docs", [poll(3, 3 * DAY + 400, 1003)])
    wanted |= {(2, 0): 7, (2, 5): 1000, (3, 300): 1003}
    assert run() == (wanted, [(2, 2), (2, 3), (3, 2)])
    whole = stamped_archive(spark, str(tmp_path), out)
    assert whole.count() == 7 and {r["outTemp"] for r in whole.collect()} == {51.0, 52.0, 53.0, None}
