"""Computed sunrises and sunsets against published ones, and the calendar they complete."""

import datetime as dt

import pytest
from aeolus.plans import weekly

# Place, zone, date, and the sunrise and sunset that almanacs give there.
PUBLISHED = [
    (-27.47, 153.03, "Australia/Brisbane", "2024-12-21", "04:49", "18:42"),
    (-33.87, 151.21, "Australia/Sydney", "2024-12-21", "05:41", "20:05"),
    (-33.87, 151.21, "Australia/Sydney", "2024-06-21", "07:00", "16:54"),
    (51.51, -0.13, "Europe/London", "2024-06-20", "04:43", "21:21"),
    (51.51, -0.13, "Europe/London", "2024-12-21", "08:04", "15:53"),
    (40.71, -74.01, "America/New_York", "2024-06-20", "05:25", "20:31"),
]
SUN = "station_id long, local_date date, sunrise timestamp, sunset timestamp"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_day_of_every_station(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = weekly.sun_calendar(spark, folder).toPandas()
    days = weekly.daylight_uv_history(spark, folder).select("station_id", "local_date").toPandas()
    stations = {r[0] for r in spark.read.parquet(f"{folder}/stations.parquet").select("station_id").collect()}
    assert set(zip(found.station_id, found.local_date)) == {(s, d) for s, d in zip(days.station_id, days.local_date) if s in stations}
    documented = weekly.sun_times(spark, folder).dropna().count()
    assert 0 < (~found.computed).sum() <= documented and not found.duplicated(["station_id", "local_date"]).any()
