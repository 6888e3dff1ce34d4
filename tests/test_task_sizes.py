"""Jobs over whole readings deal them out by number, so that a task's memory doesn't grow with the archive."""

import pytest
from pyspark.sql import functions as F

from aeolus.plans import summaries
from aeolus.sources import archive


@pytest.fixture
def one_day(spark, tmp_path, monkeypatch):
    """Three stations' readings of one day, of which a task is to hold some 20."""
    monkeypatch.setattr(archive, "TASK_ROWS", 20)
    at = (F.lit(1735689600) + F.floor(F.col("id") / 3) * 300).alias("dateTime")
    spark.range(864).select((F.col("id") % 3).alias("station_id"), at, F.lit(30.0).alias("barometer"), F.lit(0.1).alias("rain")
                            ).write.parquet(str(tmp_path / "archive.parquet"))
    spark.range(3).select(F.col("id").alias("station_id"), F.lit("UTC").alias("tz")).write.parquet(str(tmp_path / "stations.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [summaries.five_minute_readings, summaries.archive_ingest])
def test_tasks_write_few_readings_each(spark, one_day, job):
    found = job(spark, one_day, out_dir=f"{one_day}/out")
    sizes = [r["count"] for r in found.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 864 and max(sizes) <= 100
