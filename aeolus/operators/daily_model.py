"""Next-day mean temperature from a trend-plus-weekday least-squares fit.

For every station at once, days are grouped by weekday. Within each group the
sums of squared and cross deviations from the group's own means (``regr_sxx``,
``regr_sxy``, ``regr_syy``) are combined across groups into one shared slope
``b = sum Sxy / sum Sxx``; the forecast for the target day is the target
weekday's mean plus the slope times the day's distance from that weekday's
mean day. This is an additive trend plus weekly seasonality, fitted exactly
with two small aggregations. Short histories (fewer than 14 days) use a plain
straight line. The band is +/- 1.2816 residual standard deviations, an
approximate 80% interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SEASONAL_DAYS = 14
Z_80 = 1.2816


def next_day_forecast(daily: DataFrame, *series: str) -> DataFrame:
    """``daily`` holds (station_id, date, y); returns station_id, date, forecast, lower, upper.

    ``series`` names further columns that tell apart several series of days of one
    station, each with a forecast of its own; they are returned after station_id.
    """
    keys = ["station_id", *series]
    d = (daily.filter(F.col("y").isNotNull())
         .withColumn("t", F.datediff("date", F.lit("1970-01-01")).cast("double"))
         .withColumn("wd", F.dayofweek("date")))
    per_day = d.groupBy(*keys).agg(
        F.count("*").alias("n"), F.max("date").alias("last"),
        F.regr_sxx("y", "t").alias("sxx"), F.regr_sxy("y", "t").alias("sxy"),
        F.regr_syy("y", "t").alias("syy"), F.avg("t").alias("tm"), F.avg("y").alias("ym"))
    groups = d.groupBy(*keys, "wd").agg(
        F.count("*").alias("gn"), F.avg("t").alias("gt"), F.avg("y").alias("gy"),
        F.regr_sxx("y", "t").alias("gsxx"), F.regr_sxy("y", "t").alias("gsxy"),
        F.regr_syy("y", "t").alias("gsyy"))
    pooled = groups.groupBy(*keys).agg(
        F.sum("gsxx").alias("wsxx"), F.sum("gsxy").alias("wsxy"), F.sum("gsyy").alias("wsyy"),
        F.count("*").alias("k"))
    target = (per_day.join(pooled, keys)
              .withColumn("date", F.date_add("last", 1))
              .withColumn("t1", F.datediff("date", F.lit("1970-01-01")).cast("double"))
              .withColumn("wd", F.dayofweek("date")))
    fit = target.join(groups, [*keys, "wd"], "left")

    seasonal = F.col("n") >= MIN_SEASONAL_DAYS
    b_seasonal = F.col("wsxy") / F.col("wsxx")
    b_line = F.col("sxy") / F.col("sxx")
    line = F.col("ym") + b_line * (F.col("t1") - F.col("tm"))
    forecast = F.when(seasonal & F.col("gn").isNotNull(),
                      F.col("gy") + b_seasonal * (F.col("t1") - F.col("gt"))).otherwise(line)
    denom = F.when(seasonal, F.col("n") - F.col("k") - 1).otherwise(F.col("n") - 2)
    sse = F.when(seasonal, F.col("wsyy") - b_seasonal * F.col("wsxy")).otherwise(
        F.col("syy") - b_line * F.col("sxy"))
    sigma = F.when(denom > 0, F.sqrt(F.greatest(sse / denom, F.lit(0.0))))
    valid = (F.col("n") >= 2) & F.when(seasonal, F.col("wsxx") != 0).otherwise(F.col("sxx") != 0)
    return (fit.filter(valid)
            .withColumn("forecast", forecast)
            .withColumn("sigma", sigma)
            .select(*keys, "date", "forecast",
                    (F.col("forecast") - Z_80 * F.col("sigma")).alias("lower"),
                    (F.col("forecast") + Z_80 * F.col("sigma")).alias("upper")))
