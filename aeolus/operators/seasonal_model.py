"""Next-day mean temperature from a station's whole history.

Temperature is a trend that can bend, an effect of the weekday and a yearly wave.
Bends are looked for one at a time among the first four fifths of the history: the
one that leaves least unexplained is kept for as long as it explains more than its
two more numbers would by chance. All fits solve small systems of summed products,
so a bend is tried without reading the days again.

One task holds one station's days: a row a day, some 36,000 for a century.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

YEAR, WEEK = 365.25, 7
WAVES = 6           # of the yearly wave: a year, half a year and so on
CANDIDATES = 80     # places at which the trend may bend
BENDS = 8
BEND_SPAN = 0.8     # share of the history in which it may
Z_80 = 1.2816       # 80% of a normal distribution lie within so many standard deviations
FORECAST = "station_id long, date date, forecast double, lower double, upper double, trend double, weekly double, yearly double"


def terms(days: np.ndarray, first: int, last: int, weekly: bool, yearly: bool) -> dict[str, np.ndarray]:
    """Columns of the model for ``days`` (since 1970), by part; times run from 0 at ``first`` to 1 at ``last``."""
    time = (days - first) / max(1, last - first)
    phase = 2 * np.pi * (days[:, None] / YEAR) * np.arange(1, WAVES + 1)
    return {
        "trend": np.column_stack([np.ones(len(days)), time]),
        "weekly": (days[:, None] % WEEK == np.arange(WEEK)).astype(float) if weekly else np.zeros((len(days), 0)),
        "yearly": np.hstack([np.sin(phase), np.cos(phase)]) if yearly else np.zeros((len(days), 0)),
        "bends": np.maximum(0, time[:, None] - np.linspace(0, BEND_SPAN, CANDIDATES + 1)[1:]),
    }


def forecast_next(days: np.ndarray, values: np.ndarray) -> tuple[float, ...]:
    """Forecast, bounds and parts for the day after the last of ``days``, which ascend."""
    first, last, n = int(days[0]), int(days[-1]), len(days)
    weekly = last - first >= 13 and np.diff(days).min() < WEEK
    yearly = last - first >= 729
    parts, then = (terms(d, first, last, weekly, yearly) for d in (days, np.array([last + 1])))
    x = np.hstack([*parts.values()])
    products, with_values, squares = x.T @ x, x.T @ values, values @ values
    fixed = x.shape[1] - CANDIDATES
    # Weekdays and waves are held near zero where the days leave them open.
    held = np.zeros(x.shape[1])
    held[2:fixed] = 1e-6 * n

    def solve(chosen: list[int]) -> tuple[np.ndarray, float]:
        found = np.linalg.lstsq(products[np.ix_(chosen, chosen)] + np.diag(held[chosen]), with_values[chosen], rcond=1e-12)[0]
        return found, max(squares - found @ (2 * with_values[chosen] - products[np.ix_(chosen, chosen)] @ found), 1e-9 * n)

    chosen = [*range(fixed)]
    weights, rest = solve(chosen)
    for _ in range(BENDS):
        if n < len(chosen) + 14:
            break
        tried = [(solve([*chosen, i])[1], i) for i in range(fixed, x.shape[1]) if i not in chosen]
        least, best = min(tried)
        if n * np.log(rest / least) <= 3 * np.log(n):
            break
        chosen.append(best)
        weights, rest = solve(chosen)
    row = np.hstack([*then.values()])[0]
    inverse = np.linalg.pinv(products[np.ix_(chosen, chosen)] + np.diag(held[chosen]))
    doubt = 1 + row[chosen] @ inverse @ row[chosen]
    width = float(Z_80 * np.sqrt(rest / max(1, n - len(chosen)) * max(1.0, doubt)))
    whole = np.zeros(x.shape[1])
    whole[chosen] = weights
    sizes = np.cumsum([p.shape[1] for p in parts.values()])[:-1]
    trend, week, year, bend = (float(a @ b) for a, b in zip(np.split(row, sizes), np.split(whole, sizes)))
    total = trend + bend + week + year
    return total, total - width, total + width, trend + bend, week, year


def seasonal_forecast(daily: DataFrame) -> DataFrame:
    """Forecast for the day after each station's last, from ``daily(station_id, date, y)``.

    One row per station with two or more days with a value: ``forecast`` is the sum
    of ``trend``, ``weekly`` and ``yearly``, and lies between ``lower`` and ``upper``.
    There is no weekly part under 14 days of history, nor a yearly one under two years.
    """
    def fit(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("date")
        days = pd.to_datetime(own["date"]).to_numpy().astype("datetime64[D]").astype(np.int64)
        if len(own) < 2:
            return pd.DataFrame(columns=[c.split()[0] for c in FORECAST.split(", ")])
        date = (np.datetime64(0, "D") + days[-1] + 1).item()
        return pd.DataFrame([(own["station_id"].iloc[0], date, *forecast_next(days, own["y"].to_numpy()))],
                            columns=[c.split()[0] for c in FORECAST.split(", ")])

    return daily.where("y IS NOT NULL").select("station_id", "date", "y").groupBy("station_id").applyInPandas(fit, FORECAST)
