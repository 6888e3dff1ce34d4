"""Stored day aggregates: built once, brought up to date by deliveries, equal to full runs."""

import os

import pytest
from pyspark.sql import functions as F

from aeolus.plans import summaries, weekly
from aeolus.streaming import jobs as streams
from aeolus.streaming.jobs import windows_of_hours


def same(a, b):
    return a.count() == b.count() > 0 and a.exceptAll(b).count() == 0


@pytest.fixture()
def lake(spark, odd, tmp_path):
    """A folder without every ninth hour or so of readings, which land later, and the path of that delivery."""
    for table in ("stations", "feed_docs"):
        os.symlink(f"{odd}/{table}.parquet", tmp_path / f"{table}.parquet")
    archive = spark.read.parquet(f"{odd}/archive.parquet")
    late = (F.col("station_id") % 3 == 0) & (F.floor(F.col("dateTime") / 86400) % 9 == 0) & (F.floor(F.col("dateTime") / 3600) % 2 == 0)
    archive.where(~late).write.parquet(str(tmp_path / "archive.parquet"))
    return str(tmp_path), archive.where(late), str(tmp_path / "archive-late.parquet")


def test_a_delivery_changes_only_its_own_days(spark, odd, lake, tmp_path):
    folder, late, delivery = lake
    table = str(tmp_path / "days")
    first = weekly.day_table_update(spark, folder, table)
    assert same(weekly.weekly_summary_history(spark, folder, days_dir=table), weekly.weekly_summary_history(spark, folder))
    late.write.parquet(delivery)
    changed = weekly.day_table_update(spark, folder, table, delivery)
    assert 0 < changed.count() < first.count() / 3
    assert changed.join(first, ["station_id", "local_date"], "left_anti").count() < changed.count()
    for stored, full in ((weekly.weekly_summary_history(spark, folder, days_dir=table), weekly.weekly_summary_history(spark, odd)),
                         (summaries.all_time_records(spark, folder, days_dir=table), summaries.all_time_records(spark, odd))):
        assert same(stored, full)


def test_readings_are_not_copied_into_windows(spark, sf001, tmp_path):
    out = str(tmp_path / "hours")
    windows = streams.stream_summary_24h(spark, sf001, out, str(tmp_path / "checkpoint"))
    hours = spark.read.parquet(out)
    readings = spark.read.parquet(f"{sf001}/archive.parquet").select("station_id", F.floor(F.col("dateTime") / 3600)).distinct().count()
    assert hours.select("station_id", "hour").distinct().count() == readings
    assert windows.count() > readings and same(windows, windows_of_hours(hours.drop("batch")))
