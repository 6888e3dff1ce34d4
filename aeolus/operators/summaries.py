"""Trailing summaries, all-time records, daily rollups and per-reading ratings.

All of these are single-pass aggregates or row-wise projections over distinct
readings. Extremes use ``max_by``/``min_by`` with an explicit tie-break (the
earliest row wins), which Spark evaluates with partial aggregation, so a
station with a third of all rows still only sends one small partial per task
through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.functions.aggregates import argmax, argmin, exact_avg, exact_sum, newest
from aeolus.functions.compass import compass16, compass16_up, compass8
from aeolus.functions.ratings import comfort_rating, feels_like, particulate_rating, uv_risk
from aeolus.functions.rounding import round_even, truncate
from aeolus.functions.units import f_to_c, inches_to_mm, miles_to_km, mph_to_kmh


def station_ids(stations: DataFrame, obs: DataFrame) -> DataFrame:
    """Every station id found in the registry or the archive."""
    return stations.select("station_id").union(obs.select("station_id")).distinct()


def rain_24h(obs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rain in mm (half-even, 2 places) per station over the given rows; 0 when none."""
    sums = obs.groupBy("station_id").agg(exact_sum(F.col("rain")).alias("rain"))
    return ids.join(sums, "station_id", "left").select(
        "station_id",
        round_even(inches_to_mm(F.coalesce(F.col("rain"), F.lit(0.0))), 2).alias("rain_24h_mm"))


def summary_24h(obs: DataFrame, ids: DataFrame) -> DataFrame:
    """Temperature extremes, peak gust with its row's direction, and rain, at 1 place."""
    agg = obs.groupBy("station_id").agg(
        F.max("outTemp").alias("max_t"), F.min("outTemp").alias("min_t"),
        F.max("windGust").alias("max_g"),
        argmax(F.col("windDir"), F.col("windGust")).alias("gust_dir"),
        exact_sum(F.col("rain")).alias("rain"))
    return ids.join(agg, "station_id", "left").select(
        "station_id",
        round_even(f_to_c(F.col("max_t")), 1).alias("max_temp_c"),
        round_even(f_to_c(F.col("min_t")), 1).alias("min_temp_c"),
        round_even(mph_to_kmh(F.col("max_g")), 1).alias("max_gust_kmh"),
        compass16(F.col("gust_dir")).alias("gust_direction"),
        round_even(inches_to_mm(F.coalesce(F.col("rain"), F.lit(0.0))), 1).alias("rain_mm"))


def daily_rain(obs: DataFrame) -> DataFrame:
    """Positive rain per station and local date, with the last wet instant; dry days absent."""
    return (obs.filter(F.col("rain") > 0)
            .groupBy("station_id", "local_date")
            .agg(inches_to_mm(exact_sum(F.col("rain"))).alias("rain_mm"), F.max("ts").alias("last_wet")))


def wettest_days(daily: DataFrame, k: int = 1) -> DataFrame:
    """Top ``k`` wettest dates per station, larger first, earlier date on ties."""
    w = Window.partitionBy("station_id").orderBy(F.col("rain_mm").desc(), F.col("local_date"))
    return (daily.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("station_id", F.col("rank").cast("int"), "local_date",
                    round_even(F.col("rain_mm"), 1).alias("rain_mm")))


RECORD_COLUMNS = [
    "station_id", "first_date", "max_temp", "max_temp_date", "min_temp", "min_temp_date",
    "max_humidity", "max_humidity_temp", "max_humidity_date", "max_gust", "max_gust_direction",
    "max_gust_date", "wettest_day_rain", "wettest_day", "max_uv", "max_uv_risk", "max_uv_date",
    "max_pm10", "max_pm10_rating", "max_pm10_date", "max_strikes", "max_strikes_date",
]


def record_aggregates(obs: DataFrame) -> DataFrame:
    """One pass of dated extremes per station (all but the wettest day)."""
    return obs.groupBy("station_id").agg(*record_exprs())


def record_exprs() -> list[Column]:
    """Dated extremes as aggregate expressions over rows carrying ``local_date``."""
    d = F.col("local_date")
    strikes = F.when(F.col("lightning_strike_count") > 0, F.col("lightning_strike_count"))
    return [
        argmin(d, F.col("dateTime")).alias("first_date"),
        argmax(F.struct(F.col("outTemp").alias("v"), d.alias("d")), F.col("outTemp")).alias("r_max_t"),
        argmin(F.struct(F.col("outTemp").alias("v"), d.alias("d")), F.col("outTemp")).alias("r_min_t"),
        argmax(F.struct(F.col("outHumidity").alias("v"), F.col("outTemp").alias("t"), d.alias("d")),
               F.col("outHumidity")).alias("r_hum"),
        argmax(F.struct(F.col("windGust").alias("v"), F.col("windDir").alias("dir"), d.alias("d")),
               F.col("windGust")).alias("r_gust"),
        argmax(F.struct(F.col("UV").alias("v"), d.alias("d")), F.col("UV")).alias("r_uv"),
        argmax(F.struct(F.col("pm10_0").alias("v"), d.alias("d")), F.col("pm10_0")).alias("r_pm"),
        argmax(F.struct(strikes.alias("v"), d.alias("d")), strikes).alias("r_ls"),
    ]


def record_fields() -> list[Column]:
    uv = truncate(F.col("r_uv.v"))
    pm = truncate(F.col("r_pm.v"))
    return [
        "station_id", "first_date",
        round_even(f_to_c(F.col("r_max_t.v")), 1).alias("max_temp"), F.col("r_max_t.d").alias("max_temp_date"),
        round_even(f_to_c(F.col("r_min_t.v")), 1).alias("min_temp"), F.col("r_min_t.d").alias("min_temp_date"),
        truncate(F.col("r_hum.v")).alias("max_humidity"),
        round_even(f_to_c(F.col("r_hum.t")), 1).alias("max_humidity_temp"),
        F.col("r_hum.d").alias("max_humidity_date"),
        round_even(mph_to_kmh(F.col("r_gust.v")), 1).alias("max_gust"),
        compass16(F.col("r_gust.dir")).alias("max_gust_direction"),
        F.col("r_gust.d").alias("max_gust_date"),
        uv.alias("max_uv"), uv_risk(uv).alias("max_uv_risk"), F.col("r_uv.d").alias("max_uv_date"),
        pm.alias("max_pm10"),
        F.when(pm.isNotNull(), particulate_rating(pm)).alias("max_pm10_rating"),
        F.col("r_pm.d").alias("max_pm10_date"),
        truncate(F.col("r_ls.v")).alias("max_strikes"), F.col("r_ls.d").alias("max_strikes_date"),
    ]


def all_time_records(obs: DataFrame) -> DataFrame:
    """Dated all-time records per station, including the wettest local day.

    One scan, two aggregation levels: each (station, local date) first keeps
    its own extremes (with the reading time for tie-breaks) and its rain
    total; the per-station level then picks across days. The first level is
    keyed finely, so a station with a third of all readings is spread over
    its days, and the second level sees one small row per station-day.
    """
    d = F.col("local_date")
    strikes = F.when(F.col("lightning_strike_count") > 0, F.col("lightning_strike_count"))

    def best(fields: dict, measure: Column, lowest: bool = False) -> Column:
        payload = F.struct(*[c.alias(n) for n, c in fields.items()], F.col("dateTime").alias("t"))
        return (argmin if lowest else argmax)(payload, measure)

    daily = obs.groupBy("station_id", "local_date").agg(
        exact_sum(F.when(F.col("rain") > 0, F.col("rain"))).alias("wet"),
        best({"v": F.col("outTemp")}, F.col("outTemp")).alias("mx"),
        best({"v": F.col("outTemp")}, F.col("outTemp"), lowest=True).alias("mn"),
        best({"v": F.col("outHumidity"), "temp": F.col("outTemp")}, F.col("outHumidity")).alias("hum"),
        best({"v": F.col("windGust"), "dir": F.col("windDir")}, F.col("windGust")).alias("gust"),
        best({"v": F.col("UV")}, F.col("UV")).alias("uv"),
        best({"v": F.col("pm10_0")}, F.col("pm10_0")).alias("pm"),
        best({"v": strikes}, strikes).alias("ls"),
    )

    return records_of_days(daily)


def records_of_days(daily: DataFrame) -> DataFrame:
    """All-time records from each day's own extremes and its rain ``wet``."""
    d = F.col("local_date")

    def across_days(name: str, lowest: bool = False) -> Column:
        v, t = F.col(f"{name}.v"), F.col(f"{name}.t")
        payload = F.struct(F.col(name).alias("r"), d.alias("d"))
        if lowest:
            return F.min_by(payload, F.when(v.isNotNull(), F.struct(v, t)))
        return F.max_by(payload, F.when(v.isNotNull(), F.struct(v, -t)))

    day_num = F.datediff(d, F.lit("1970-01-01"))
    per_station = daily.groupBy("station_id").agg(
        F.min(d).alias("first_date"),
        across_days("mx").alias("r_max_t"), across_days("mn", lowest=True).alias("r_min_t"),
        across_days("hum").alias("r_hum"), across_days("gust").alias("r_gust"),
        across_days("uv").alias("r_uv"), across_days("pm").alias("r_pm"), across_days("ls").alias("r_ls"),
        F.max_by(F.struct(F.col("wet").alias("v"), d.alias("d")),
                 F.when(F.col("wet").isNotNull(), F.struct(F.col("wet"), -day_num))).alias("r_wet"),
    )
    uv = truncate(F.col("r_uv.r.v"))
    pm = truncate(F.col("r_pm.r.v"))
    return per_station.select(
        "station_id", "first_date",
        round_even(f_to_c(F.col("r_max_t.r.v")), 1).alias("max_temp"), F.col("r_max_t.d").alias("max_temp_date"),
        round_even(f_to_c(F.col("r_min_t.r.v")), 1).alias("min_temp"), F.col("r_min_t.d").alias("min_temp_date"),
        truncate(F.col("r_hum.r.v")).alias("max_humidity"),
        round_even(f_to_c(F.col("r_hum.r.temp")), 1).alias("max_humidity_temp"),
        F.col("r_hum.d").alias("max_humidity_date"),
        round_even(mph_to_kmh(F.col("r_gust.r.v")), 1).alias("max_gust"),
        compass16(F.col("r_gust.r.dir")).alias("max_gust_direction"),
        F.col("r_gust.d").alias("max_gust_date"),
        round_even(inches_to_mm(F.col("r_wet.v")), 1).alias("wettest_day_rain"),
        F.col("r_wet.d").alias("wettest_day"),
        uv.alias("max_uv"), uv_risk(uv).alias("max_uv_risk"), F.col("r_uv.d").alias("max_uv_date"),
        pm.alias("max_pm10"),
        F.when(pm.isNotNull(), particulate_rating(pm)).alias("max_pm10_rating"),
        F.col("r_pm.d").alias("max_pm10_date"),
        truncate(F.col("r_ls.r.v")).alias("max_strikes"), F.col("r_ls.d").alias("max_strikes_date"),
    )


def training_days(obs: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole elapsed days between each station's first and last reading; 0 when none."""
    span = obs.groupBy("station_id").agg(F.min("dateTime").alias("lo"), F.max("dateTime").alias("hi"))
    return ids.join(span, "station_id", "left").select(
        "station_id",
        F.coalesce(F.floor((F.col("hi") - F.col("lo")) / 86400), F.lit(0)).cast("bigint").alias("training_days"))


def has_comfort_inputs(obs: DataFrame) -> Column:
    return F.col("dewpoint").isNotNull() & F.col("heatindex").isNotNull() & F.col("windchill").isNotNull()


def comfort_columns() -> list[Column]:
    """Rounded °C inputs, feels-like temperature and comfort word of a reading."""
    t = round_even(f_to_c(F.col("outTemp")), 1)
    hi = round_even(f_to_c(F.col("heatindex")), 1)
    wc = round_even(f_to_c(F.col("windchill")), 1)
    fl = feels_like(t, hi, wc)
    return [t.alias("temp_c"), round_even(f_to_c(F.col("dewpoint")), 1).alias("dewpoint_c"),
            hi.alias("heat_index_c"), wc.alias("wind_chill_c"), fl.alias("feels_like_c"),
            comfort_rating(fl).alias("comfort")]


def latest_comfort(obs: DataFrame) -> DataFrame:
    """Per station, the newest reading carrying dew point, heat index and wind chill."""
    fields = ["dateTime", "outTemp", "dewpoint", "heatindex", "windchill", "outHumidity", "windSpeed"]
    pick = (obs.filter(has_comfort_inputs(obs))
            .groupBy("station_id")
            .agg(F.max_by(F.struct(*fields), F.col("dateTime")).alias("r"))
            .select("station_id", "r.*"))
    return pick.select(
        "station_id", F.timestamp_seconds("dateTime").alias("reading_time"),
        *[c for c in comfort_columns() if c is not None],
        F.col("outHumidity").alias("humidity"),
        round_even(mph_to_kmh(F.col("windSpeed")), 1).alias("wind_kmh"),
    ).select("station_id", "reading_time", "temp_c", "dewpoint_c", "heat_index_c", "wind_chill_c",
             "humidity", "wind_kmh", "feels_like_c", "comfort")


def comfort_history(obs: DataFrame) -> DataFrame:
    """Feels-like temperature and comfort of every reading carrying the three inputs."""
    return (obs.filter(has_comfort_inputs(obs))
            .select("station_id", "dateTime", *comfort_columns())
            .select("station_id", "dateTime", "feels_like_c", "comfort"))


def lightning_activity(obs: DataFrame) -> DataFrame:
    """Readings with at least one strike: count and distance in km."""
    return (obs.filter(F.col("lightning_strike_count") >= 1)
            .select("station_id", "dateTime",
                    truncate(F.col("lightning_strike_count")).alias("strikes"),
                    round_even(miles_to_km(F.col("lightning_distance")), 2).alias("distance_km")))


def mean_wind_direction(obs: DataFrame, toward: bool = False) -> DataFrame:
    """Circular mean bearing per station and local date, with its 16-point label.

    Each direction is a unit vector (sin, cos); the mean vector's bearing is
    ``atan2(mean sin, mean cos)`` taken into [0, 360). With ``toward`` the
    bearing is turned 180 degrees. Null when both means are exactly zero.
    """
    rad = F.radians(F.col("windDir"))
    agg = (obs.filter(F.col("windDir").isNotNull())
           .groupBy("station_id", "local_date")
           .agg(exact_avg(F.sin(rad)).alias("s"), exact_avg(F.cos(rad)).alias("c")))
    bearing = F.pmod(F.degrees(F.atan2(F.col("s"), F.col("c"))), F.lit(360.0))
    if toward:
        bearing = F.pmod(bearing + 180, F.lit(360.0))
    bearing = F.when((F.col("s") == 0) & (F.col("c") == 0), F.lit(None).cast("double")).otherwise(bearing)
    return agg.select("station_id", "local_date", bearing.alias("mean_dir"),
                      compass16(bearing).alias("label"))


def wind_compass_labels(obs: DataFrame) -> DataFrame:
    """Three compass labels of every reading with a wind direction."""
    d = F.col("windDir")
    return (obs.filter(d.isNotNull())
            .select("station_id", "dateTime", compass16(d).alias("compass16"),
                    compass16_up(d).alias("compass16_up"), compass8(d).alias("compass8")))


def live_card(card_rows: DataFrame, rain_rows: DataFrame) -> DataFrame:
    """Current-conditions card from the newest reading, with 24-hour rain."""
    fields = ["dateTime", "outTemp", "outHumidity", "windSpeed", "windDir", "UV",
              "lightning_strike_count", "lightning_distance"]
    latest = card_rows.groupBy("station_id").agg(
        F.max_by(F.struct(*fields), F.col("dateTime")).alias("r"),
        newest(F.col("outTemp")).alias("last_t"))
    rain = rain_rows.groupBy("station_id").agg(exact_sum(F.col("rain")).alias("rain"))
    strikes = F.coalesce(F.col("r.lightning_strike_count"), F.lit(0.0)).cast("bigint")
    uv_index = F.coalesce(F.floor(F.col("r.UV") + 0.5), F.lit(0)).cast("bigint")
    return latest.join(rain, "station_id", "left").select(
        "station_id",
        F.timestamp_seconds("r.dateTime").alias("newest_time"),
        F.coalesce(f_to_c(F.col("r.outTemp")), F.lit(0.0)).alias("out_temp_c"),
        F.coalesce(F.col("r.outHumidity"), F.lit(0.0)).alias("humidity"),
        F.coalesce(mph_to_kmh(F.col("r.windSpeed")), F.lit(0.0)).alias("wind_kmh"),
        compass16_up(F.col("r.windDir")).alias("wind_label"),
        uv_index.alias("uv_index"), uv_risk(uv_index).alias("uv_risk"),
        strikes.alias("strikes"),
        F.when(strikes >= 1, miles_to_km(F.col("r.lightning_distance"))).alias("lightning_km"),
        f_to_c(F.col("last_t")).alias("last_out_temp_c"),
        round_even(inches_to_mm(F.coalesce(F.col("rain"), F.lit(0.0))), 2).alias("rain_24h_mm"),
    )


def daily_means(obs: DataFrame) -> DataFrame:
    """Mean °C and mean hPa per station and UTC date; days missing either are dropped."""
    return (obs.groupBy("station_id", F.to_date("ts").alias("date"))
            .agg(f_to_c(exact_avg(F.col("outTemp"))).alias("y"),
                 (exact_avg(F.col("barometer")) * 33.8639).alias("barometer_hpa"))
            .dropna(subset=["y", "barometer_hpa"]))
