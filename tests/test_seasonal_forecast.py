"""The seasonal forecast on planted trends, weekdays and seasons, and on short histories."""

import datetime as dt

import numpy as np
import pytest

from aeolus.operators.seasonal_model import seasonal_forecast

FIRST = dt.date(2019, 3, 1)


def planted(seed: int, n: int, noise: float):
    """``n + 1`` daily means with up to two bends, and the same without their noise."""
    rng = np.random.default_rng(seed)
    t = np.arange(n + 1)
    values = 15 + rng.normal(0, 2) * t / 365 + rng.normal(0, 1, 7)[t % 7]
    for _ in range(seed % 3):
        values += rng.normal(0, 4) * np.maximum(0, t - rng.uniform(0, 0.8) * n) / 365
    values += 9 * np.sin(2 * np.pi * t / 365.25 + seed) + 2 * np.sin(4 * np.pi * t / 365.25)
    return values + rng.normal(0, noise, n + 1), values


def forecast(spark, series):
    """``seasonal_forecast`` of each ``[(day number, value)]``, by station number."""
    rows = [(i, FIRST + dt.timedelta(days=int(d)), None if v is None else float(v)) for i, s in enumerate(series) for d, v in s]
    return {r["station_id"]: r for r in seasonal_forecast(spark.createDataFrame(rows, "station_id long, date date, y double")).collect()}


def test_planted_patterns_are_found(spark):
    series = [planted(i, 1100 + 50 * i, 0.0)[0] for i in range(12)]
    found = forecast(spark, [[*enumerate(s[:-1])] for s in series])
    for i, s in enumerate(series):
        assert abs(found[i]["forecast"] - s[-1]) < 0.5
        assert found[i]["date"] == FIRST + dt.timedelta(days=len(s) - 1)
        assert found[i]["forecast"] == pytest.approx(found[i]["trend"] + found[i]["weekly"] + found[i]["yearly"])


def test_four_fifths_of_next_values_lie_in_the_interval(spark):
    made = [planted(i, 1200, 2.0) for i in range(40)]
    found = forecast(spark, [[*enumerate(noisy[:-1])] for noisy, _ in made])
    noise = np.random.default_rng(0).normal(0, 2, 500)
    hits = [np.mean((true[-1] + noise >= found[i]["lower"]) & (true[-1] + noise <= found[i]["upper"])) for i, (_, true) in enumerate(made)]
    assert 0.7 < np.mean(hits) < 0.9


def test_short_and_patchy_histories(spark):
    found = forecast(spark, [[(0, 1)], [(0, 1), (1, 2)], [(i, i % 7) for i in range(13)], [(i, i % 7) for i in range(28)],
                             [(7 * i, i) for i in range(12)], [(0, 1), (900, 2)], [(0, None), (1, None), (2, 5)], [(i, 4) for i in range(40)]])
    assert set(found) == {1, 2, 3, 4, 5, 7}
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in found.values())
    assert [found[i]["weekly"] == 0 for i in (1, 2, 3, 4)] == [True, True, False, True]
    assert all(found[i]["yearly"] == 0 for i in (1, 2, 3, 4, 7)) and found[7]["forecast"] == pytest.approx(4)
