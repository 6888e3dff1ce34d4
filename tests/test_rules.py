"""Boundary cases of the rating scales, rounding, compass labels and feed parsing.

Inputs are small rows built here; payloads are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aeolus.functions import ratings as RT
from aeolus.functions.compass import compass16, compass16_up, compass8
from aeolus.functions.rounding import round_even
from aeolus.operators import feeds as FD
from aeolus.operators.pressure import outlook
from aeolus.sources.feeds import judge_documents


def one_col(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_round_half_even_after_scaling(spark):
    df = one_col(spark, [0.545, 2.5, 3.5, None])
    assert col_values(df, round_even(F.col("x"), 2)) == [0.55, 2.5, 3.5, None]
    assert col_values(df, round_even(F.col("x"), 0)) == [1.0, 2.0, 4.0, None]


def test_compass_labels(spark):
    df = one_col(spark, [11.25, 33.75, 348.75, 22.5, 360.0, 361.0, None])
    assert col_values(df, compass16(F.col("x"))) == ["N", "NE", "N", "NNE", "N", "N", None]
    assert col_values(df, compass16_up(F.col("x"))) == ["NNE", "NE", "N", "NNE", "N", "N", None]
    assert col_values(df, compass8(F.col("x"))) == ["N", "NE", "N", "NE", "N", None, None]


def test_comfort_and_feels_like(spark):
    rows = spark.createDataFrame([(30.0, 33.0, 28.0), (10.0, 10.0, 7.0), (None, 1.0, 1.0)], "t double, h double, w double")
    assert col_values(rows, RT.feels_like(F.col("t"), F.col("h"), F.col("w"))) == [33.0, 7.0, None]
    df = one_col(spark, [5.9, 6.0, 26.0, 36.0, None])
    assert col_values(df, RT.comfort_rating(F.col("x"))) == ["Freezing", "Cold", "Warm", "Boiling", None]


def test_area_comfort(spark):
    rows = spark.createDataFrame([(27.0, 49.0), (27.0, 50.0), (27.1, 10.0), (None, 10.0)], "t double, h double")
    assert col_values(rows, RT.area_comfort(F.col("t"), F.col("h"))) == ["Perfect", "Good", "Reasonable", None]


def test_uv_pm_co2_scales(spark):
    uv = one_col(spark, [2, 3, 11, None], "bigint")
    assert col_values(uv, RT.uv_risk(F.col("x"))) == ["Low", "Moderate", "Extreme", None]
    pm = one_col(spark, [12.0, 12.1, 250.5, -1.0, None])
    assert col_values(pm, RT.particulate_rating(F.col("x"))) == ["Good", "Moderate", "Hazardous", "Unknown", "Unknown"]
    assert col_values(pm, RT.pm10_alt_rating(F.col("x"))) == ["Good", "Good", "Hazardous", "Unknown", "Unknown"]
    co2 = one_col(spark, [349.0, 350.0, 40000.0, None])
    assert col_values(co2, RT.co2_rating(F.col("x"))) == ["Good", "Moderate", "Hazardous", "Unknown"]


def test_wind_class_and_dam_colour(spark):
    wind = one_col(spark, [3.0, 3.01, 25.0, 25.01, None])
    assert col_values(wind, RT.wind_class(F.col("x"))) == ["Calm", "Light Breeze", "Windy", "High Winds", None]
    dams = one_col(spark, [19.0, 49.0, 70.0, 70.1])
    assert col_values(dams, RT.dam_colour(F.col("x"))) == ["#FF0000", "#FF8C00", "#4169E1", "#006400"]


def test_pressure_outlook_rules(spark):
    rows = spark.createDataFrame([(1020.0, 0.4), (1009.0, -1.0), (1025.0, None), (1025.0, 0.1)], "r double, d double")
    assert col_values(rows, outlook(F.col("r"), F.col("d"))) == [
        "Partly cloudy and stable", "Mixed or stable weather", "Mixed or stable weather", "Sunny and dry"]


def _docs(spark, rows):
    return spark.createDataFrame(
        [(i, feed, f"{feed}:1", 1, None, None, p) for i, (feed, p) in enumerate(rows)],
        "doc_id bigint, feed string, source_key string, station_id bigint, fetched_at timestamp, "
        "request_date date, payload string")


def test_acceptance_by_feed_format(spark):
    # Payloads made up for the test.
    docs = _docs(spark, [
        ("condition", '{"error": {"message": "quota"}}'),
        ("condition", '{"current": '),
        ("condition", "   "),
        ("warnings", "<?xml version='1.0'?><rss><channel><item><title>x</title></item></channel></rss>"),
        ("warnings", "<rss><channel><item><title>x</title>"),
        ("warnings", "<html><body>502 Bad Gateway</body></html>"),
        ("battery", "<HTML><body>ok</body></HTML>"),
        ("dams", "Unknown"),
    ])
    got = [(r.accepted, r.reason) for r in judge_documents(docs).orderBy("doc_id").collect()]
    assert got == [(True, None), (False, "unparsable"), (False, "empty"), (True, None),
                   (False, "unparsable"), (False, "unparsable"), (True, None), (False, "unparsable")]


def test_battery_page_statuses(spark):
    # A device page made up for the test.
    page = ('<html><div class="device-name">Console</div><div class="ivu-tooltip">3.99V</div>'
            '<div class="device-name">Outdoor T&amp;RH Sensor</div><div class="ivu-tooltip"> normal </div>'
            '<div class="device-name">Sensor Array</div><div class="ivu-tooltip"></div></html>')
    rows = FD.battery_devices(_docs(spark, [("battery", page)])).collect()
    assert {r.device: r.status for r in rows} == {
        "Console": "LOW", "Outdoor T&RH Sensor": "OK", "Sensor Array": "Unknown"}


def test_dam_row_takes_first_volume_cell(spark):
    # A bulk-water page made up for the test.
    page = ("<html><table><tr><td>Corrin Gorge <a>View historical dam levels</a></td>"
            "<td>1,200 ML</td><td>900 ML</td><td>75.0%</td></tr>"
            "<tr><td>Elsewhere <a>View historical dam levels</a></td><td>1 ML</td><td>1 ML</td><td>1%</td></tr>"
            "<tr><td>Lake Tamsell</td><td>5 ML</td><td>5%</td></tr></table></html>")
    rows = FD.dam_levels(_docs(spark, [("dams", page)])).collect()
    assert [(r.name, r.volume_ml, r.percent_full, r.colour) for r in rows] == [
        ("Corrin Gorge", 1200.0, 75.0, "#006400")]


@pytest.mark.parametrize("text,expected", [
    ("2024-12-09T00:04:22+10:00", "2024-12-09 00:04:22"),
    ("2024-12-08T14:04:22Z", "2024-12-09 00:04:22"),
    ("2024-12-09T00:04:22", "2024-12-09 00:04:22"),
    ("TBA", "Unknown"),
    ("31/02/2020 10:00", "Unknown"),
    ("", "Unknown"),
])
def test_fire_publish_time(spark, text, expected):
    df = one_col(spark, [text], "string")
    assert col_values(df, FD.brisbane_publish_time(F.col("x"))) == [expected]


def test_gateway_reading_rules(spark):
    # Gateway documents made up for the test.
    docs = _docs(spark, [
        ("gateway", '{"co2": [{"temp": " 26.2 ", "humidity": "48%", "CO2": "593", "PM25": "14.3"}]}'),
        ("gateway", '{"co2": [{"temp": "26.2", "humidity": "48%", "CO2": "--"}]}'),
        ("gateway", '{"co2": []}'),
    ])
    rows = FD.rate_air(FD.air_readings(docs)).orderBy("doc_id").collect()
    assert (rows[0].temp, rows[0].humidity, rows[0].co2, rows[0].pm25, rows[0].pm10) == (26.2, 48.0, 593, 14.3, 0.0)
    assert rows[0].area_comfort == "Perfect" and rows[0].co2_rating == "Moderate"
    assert rows[1].temp is None and rows[1].co2 is None
    assert rows[2].temp is None and rows[2].pm25_rating == "Unknown"


def test_exact_sum_is_order_free_and_survives_huge_values(spark):
    from aeolus.functions.aggregates import exact_avg, exact_sum
    # Readings made up for the test; 1e30 stands for a corrupt value.
    rows = [(1, 0.1), (1, 0.2), (1, 0.3), (2, 1e30), (2, 1.0), (3, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.s, r.a) for r in df.groupBy("g").agg(exact_sum(F.col("v")).alias("s"),
                                                        exact_avg(F.col("v")).alias("a")).collect()}
    assert got[1] == (0.6, 0.6 / 3)
    assert got[2] == (1e30, 5e29)
    assert got[3] == (None, None)
