"""Normalisers for landed feed documents.

Each function takes accepted documents of one feed (``doc_id``, ``feed``,
``source_key``, ``station_id``, ``fetched_at``, ``request_date``, ``payload``)
and returns typed rows. Payloads are decoded with Spark's own ``from_json`` /
``from_xml`` under declared schemas and HTML pages with regular expressions,
all inside the JVM; malformed content yields nulls or defaults, never a
failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.functions.ratings import (
    alert_severity, area_comfort, co2_rating, dam_colour, particulate_rating, pm10_alt_rating,
)
from aeolus.functions.timezones import zone_or_default
from aeolus.sources.feeds import parse_rss

BRISBANE = "Australia/Brisbane"


NAMED_ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": " ", "amp": "&"}


def decode_entities(c: Column) -> Column:
    """Decode the named and numeric character entities a page may carry, each once."""
    named = F.create_map(*[F.lit(x) for pair in NAMED_ENTITIES.items() for x in pair])
    pieces = F.split(c, "&")

    def decoded(piece: Column) -> Column:
        entity = F.regexp_extract(piece, r"^([a-z]+|#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6});", 1)
        code = (F.when(entity.rlike("^#[xX]"), F.conv(F.substring(entity, 3, 6), 16, 10))
                .when(entity.startswith("#"), F.substring(entity, 2, 7)).cast("long"))
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        char = F.coalesce(F.try_element_at(named, entity),
                          F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")))
        rest = F.substr(piece, F.length(entity) + 2)
        return F.when(char.isNull(), F.concat(F.lit("&"), piece)).otherwise(F.concat(char, rest))

    return F.concat(pieces[0], F.array_join(F.transform(F.slice(pieces, 2, F.size(pieces)), decoded), ""))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# ---------------------------------------------------------------- conditions

CONDITION_SCHEMA = "current struct<condition: struct<code: int, text: string, icon: string>>"

# Provider condition codes by weather category.
CONDITION_CODES = {
    "Clear": [1000],
    "Cloudy": [1003, 1006, 1009, 1030, 1135, 1147],
    "Storm": [1066, 1087, 1114, 1117, 1273, 1276, 1279],
    "Rain": [1063, 1069, 1072, 1150, 1153, 1168, 1171]
            + list(range(1180, 1226, 3)) + list(range(1237, 1265, 3)) + [1282],
}


def condition_category(code: Column) -> Column:
    """Weather category of a provider code; null for null or unlisted codes."""
    expr = F.when(code.isNull(), F.lit(None).cast("string"))
    for name, codes in CONDITION_CODES.items():
        expr = expr.when(code.isin(codes), F.lit(name))
    return expr


def condition_readings(docs: DataFrame) -> DataFrame:
    """Code, text and icon of every condition poll; nulls for error objects and values of another type."""
    p = F.from_json("payload", CONDITION_SCHEMA)
    found = F.try_parse_json("payload")

    def text(name: str) -> Column:
        value = F.try_variant_get(found, f"$.current.condition.{name}", "variant")
        return F.when(F.coalesce(F.schema_of_variant(value), F.lit("STRING")) == "STRING", F.col(f"c.{name}")).alias(name)

    return (docs.withColumn("c", p.getField("current").getField("condition"))
            .select("doc_id", "station_id", "fetched_at", F.col("c.code").alias("code"), text("text"), text("icon"))
            .withColumn("category", condition_category(F.col("code"))))


# ------------------------------------------------------------------- gateway

GATEWAY_SCHEMA = "co2 array<map<string, string>>, lightning array<map<string, string>>"
_INT = r"^\s*[+-]?\d+\s*$"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def number(text: Column) -> Column:
    """A decimal number as double; null for anything else, such as ``12d`` or ``NaN``, which a cast would take."""
    value = F.when(text.rlike(_NUMBER), strip_ws(text).try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def air_readings(docs: DataFrame) -> DataFrame:
    """First ``co2`` element of each gateway document as a typed reading.

    A missing CO2, PM25 or PM10 key reads 0. A missing or empty ``co2``,
    missing temp or humidity, or any present value that fails to parse (null
    included) nulls the whole reading.
    """
    g = F.from_json("payload", GATEWAY_SCHEMA)
    first = F.try_element_at(g.getField("co2"), F.lit(1))

    def field(key: str) -> tuple[Column, Column]:
        return F.map_contains_key(first, key), F.try_element_at(first, F.lit(key))

    t_present, t_raw = field("temp")
    h_present, h_raw = field("humidity")
    temp, humidity = number(t_raw), number(F.replace(h_raw, F.lit("%"), F.lit("")))

    def optional_number(key: str, as_int: bool) -> tuple[Column, Column]:
        present = F.map_contains_key(first, key)
        raw = F.try_element_at(first, F.lit(key))
        if as_int:
            value = F.when(raw.rlike(_INT), strip_ws(raw).try_cast("bigint"))
        else:
            value = number(raw)
        ok = ~present | value.isNotNull()
        return F.when(present, value).otherwise(F.lit(0).cast("bigint" if as_int else "double")), ok

    co2, co2_ok = optional_number("CO2", True)
    pm25, pm25_ok = optional_number("PM25", False)
    pm10, pm10_ok = optional_number("PM10", False)
    valid = (first.isNotNull() & t_present & h_present & temp.isNotNull() & humidity.isNotNull()
             & co2_ok & pm25_ok & pm10_ok)
    lightning = F.try_element_at(F.try_element_at(g.getField("lightning"), F.lit(1)), F.lit("battery"))
    return docs.select(
        "doc_id", "station_id", "fetched_at",
        F.when(valid, temp).alias("temp"), F.when(valid, humidity).alias("humidity"),
        F.when(valid, co2).alias("co2"), F.when(valid, pm25).alias("pm25"),
        F.when(valid, pm10).alias("pm10"),
        lightning.alias("lightning_battery"))


def rate_air(readings: DataFrame) -> DataFrame:
    return (readings
            .withColumn("area_comfort", area_comfort(F.col("temp"), F.col("humidity")))
            .withColumn("pm25_rating", particulate_rating(F.col("pm25")))
            .withColumn("pm10_rating", particulate_rating(F.col("pm10")))
            .withColumn("co2_rating", co2_rating(F.col("co2")))
            .withColumn("pm10_alt_rating", pm10_alt_rating(F.col("pm10"))))


# ------------------------------------------------------------------- battery

# Devices listed on the device page.
PAGE_DEVICES = ["Console", "Outdoor T&RH Sensor", "Sensor Array"]
LIGHTNING_DEVICE = "Lightning"
CONSOLE_LOW_VOLTS = 4.0


def _tooltip_after(device: str) -> Column:
    """Text of the tooltip that follows a device's name, in which ``&`` may be written as any entity for it."""
    name = device.replace("&", "&(?:amp;|#0*38;|#[xX]0*26;)?")
    pattern = (r"(?s)class=\"device-name\"[^>]*>\s*" + name
               + r"\s*</div>.*?class=\"ivu-tooltip\"[^>]*>(.*?)</div>")
    return F.regexp_extract(F.col("payload"), pattern, 1)


def page_status(device: str, text: Column) -> Column:
    """Battery status of a page device from its tooltip text."""
    t = strip_ws(text)
    unknown = F.lit("Unknown")
    if device == "Console":
        volts = number(F.substring_index(t, "V", 1))
        return (F.when(t.isNull() | (t == "") | volts.isNull(), unknown)
                .when(volts < CONSOLE_LOW_VOLTS, F.lit("LOW")).otherwise(F.lit("OK")))
    up = F.upper(t)
    return (F.when(t.isNull() | (t == ""), unknown)
            .when(up.isin("OK", "NORMAL"), F.lit("OK")).otherwise(F.lit("LOW")))


def lightning_status(battery: Column) -> Column:
    level = F.when(battery.rlike(_INT), strip_ws(battery).try_cast("bigint"))
    return F.when(level.isNull(), F.lit("Unknown")).when(level >= 2, F.lit("OK")).otherwise(F.lit("LOW"))


def battery_devices(docs: DataFrame) -> DataFrame:
    """One row per battery page and listed device, with its status."""
    rows = F.array(*[
        F.struct(F.lit(label).alias("device"),
                 page_status(label, decode_entities(F.nullif(_tooltip_after(label), F.lit("")))).alias("status"))
        for label in PAGE_DEVICES])
    return docs.select("doc_id", "station_id", "fetched_at", F.explode(rows).alias("d")).select(
        "doc_id", "station_id", "fetched_at", "d.device", "d.status")


# ---------------------------------------------------------------------- fire

FIRE_SCHEMA = "features array<struct<properties: map<string, string>>>"
FIRE_FIELDS = [  # (output column, payload key, default when the key is absent)
    ("warning_level", "WarningLevel", "Unknown"),
    ("warning_title", "WarningTitle", "No Title"),
    ("header", "Header", "No Header"),
    ("locality", "Locality", "Unknown"),
    ("warning_area", "WarningArea", "Unknown"),
    ("current_status", "CurrentStatus", "Unknown"),
    ("location", "Location", "Unknown"),
]
# Date, then optionally hour, minute, second and UTC offset, with or without separators.
ISO_TIME = (r"^(\d{4})-?(\d\d)-?(\d\d)"
            r"(?:[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,]\d+)?)?(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?$")


def iso_time(text: Column) -> tuple[Column, Column, Column]:
    """ISO-8601 text as (wall time as stated, UTC offset in seconds or null without one, fraction in microseconds)."""
    t = strip_ws(text)
    part = lambda i: F.lpad(F.regexp_extract(t, ISO_TIME, i), 2, "0")
    day = F.concat_ws("-", F.regexp_extract(t, ISO_TIME, 1), part(2), part(3))
    stated = F.try_to_timestamp(F.concat(day, F.lit(" "), F.concat_ws(":", part(4), part(5), part(6))),
                                F.lit("yyyy-MM-dd HH:mm:ss"))
    offset = F.regexp_extract(t, ISO_TIME, 7)
    digits = F.rpad(F.regexp_replace(offset, r"\D", ""), 4, "0")
    ahead = (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")) * 60
    fraction = F.rpad(F.substring(F.regexp_extract(t, r"[.,](\d+)", 1), 1, 6), 6, "0").cast("long")
    return stated, F.when(offset != "", F.when(offset.startswith("-"), -ahead).otherwise(ahead)), fraction


def brisbane_publish_time(text: Column) -> Column:
    """ISO-8601 text as Brisbane wall time 'yyyy-MM-dd HH:mm:ss', or 'Unknown'.

    Text with an offset is converted to Brisbane; text without one is taken
    as Brisbane time already. Absent, empty or unparsable text is 'Unknown'.
    """
    stated, offset, _ = iso_time(text)
    instant = F.timestamp_seconds(F.unix_seconds(stated) - offset)
    wall = F.when(offset.isNull(), stated).otherwise(F.from_utc_timestamp(instant, BRISBANE))
    return F.coalesce(F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), F.lit("Unknown"))


def fire_alerts(docs: DataFrame) -> DataFrame:
    """One row per feature with a properties object, at its 0-based position."""
    f = F.from_json("payload", FIRE_SCHEMA)
    exploded = docs.select("doc_id", "fetched_at",
                           F.posexplode(f.getField("features")).alias("position", "feature"))
    props = F.col("feature.properties")
    cols = []
    for out, key, default in FIRE_FIELDS:
        cols.append(F.when(F.map_contains_key(props, key), F.try_element_at(props, F.lit(key)))
                    .otherwise(F.lit(default)).alias(out))
    publish = F.when(F.map_contains_key(props, "PublishDateLocal_ISO"),
                     brisbane_publish_time(F.try_element_at(props, F.lit("PublishDateLocal_ISO"))))
    return (exploded.filter(props.isNotNull())
            .select("doc_id", F.col("position").cast("int").alias("position"), "fetched_at", *cols,
                    F.coalesce(publish, F.lit("Unknown")).alias("publish_time"),
                    F.try_element_at(props, F.lit("WarningText")).alias("warning_text"),
                    F.array(*[F.lower(F.try_element_at(props, F.lit(k)))
                              for k in ("WarningArea", "Locality", "WarningText")]).alias("match_text"))
            .withColumn("severity", alert_severity(F.col("warning_level"))))


FIRE_ROW_COLUMNS = ["doc_id", "position", "fetched_at", "warning_level", "warning_title", "header",
                    "publish_time", "locality", "warning_area", "current_status", "location",
                    "warning_text", "severity"]


# ------------------------------------------------------------------ warnings

# Lower-case title fragments marking a marine warning.
MARINE_KEYWORDS = ["marine", "wind warning", "gale", "storm force", "hurricane force"]


def warning_category(title: Column) -> Column:
    low = F.lower(title)
    hit = F.lit(False)
    for k in MARINE_KEYWORDS:
        hit = hit | low.contains(k)
    return F.when(hit, F.lit("marine")).otherwise(F.lit("land"))


def warning_items(docs: DataFrame) -> DataFrame:
    """One row per RSS item with a title element, at its 0-based item position."""
    items = parse_rss(F.col("payload")).getField("channel").getField("item")
    exploded = docs.select("doc_id", "fetched_at", F.posexplode(items).alias("position", "item"))
    title = strip_ws(F.col("item.title"))
    return (exploded.filter(F.col("item.title").isNotNull())
            .select("doc_id", F.col("position").cast("int").alias("position"), "fetched_at",
                    F.when(title == "", F.lit("No title")).otherwise(title).alias("title"),
                    strip_ws(F.col("item.link")).alias("link"),
                    F.coalesce(strip_ws(F.col("item.pubDate")), F.lit("Unknown date")).alias("pub_date"))
            .withColumn("category", warning_category(F.col("title"))))


# --------------------------------------------------------------------- tides

TIDE_SCHEMA = ("meta struct<station: struct<name: string, source: string, distance: double>>, "
               "data array<struct<time: string, height: double, type: string>>")


def tide_events(docs: DataFrame, stations: DataFrame) -> DataFrame:
    """Tide extremes whose time is ISO-8601 UTC, in the station's local time."""
    p = F.from_json("payload", TIDE_SCHEMA)
    zones = stations.select("station_id", "tz")
    rows = (docs.join(zones, "station_id", "left")
            .withColumn("tz", zone_or_default(F.col("tz")))
            .select("doc_id", "station_id", "fetched_at", "tz", p.getField("meta").alias("meta"),
                    F.explode(p.getField("data")).alias("e")))
    stated, offset, fraction = iso_time(F.col("e.time"))
    event = F.when(offset == 0, F.timestamp_micros(F.unix_seconds(stated) * 1_000_000 + fraction))
    wall = F.from_utc_timestamp(F.col("event_time"), F.col("tz"))
    return (rows.withColumn("event_time", event).filter(F.col("event_time").isNotNull())
            .select("doc_id", "station_id", "fetched_at", "event_time",
                    F.date_format(wall, "HH:mm").alias("time_local"),
                    F.date_format(wall, "yyyy-MM-dd HH:mm").alias("time_full"),
                    F.col("e.height").alias("height"), F.col("e.type").alias("type"),
                    F.col("meta.station.name").alias("tide_station"),
                    F.col("meta.station.source").alias("source"),
                    F.col("meta.station.distance").alias("distance_km")))


# ---------------------------------------------------------------------- dams

# Dams watched by default (case-sensitive names).
DEFAULT_DAM_TARGETS = ["Corrin Gorge", "Lake Tamsell", "Brennock Weir"]
DAM_MARKER = "View historical dam levels"


def _cell_text(c: Column) -> Column:
    return decode_entities(F.regexp_replace(c, r"<[^>]*>", ""))


def dam_levels(docs: DataFrame, targets: list[str] | None = None) -> DataFrame:
    """Watched dams' volume and percent full from each bulk-water page."""
    targets = DEFAULT_DAM_TARGETS if targets is None else targets
    rows = docs.select("doc_id", "fetched_at",
                       F.explode(F.regexp_extract_all("payload", F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1))
                       .alias("tr"))
    cells = F.transform(F.regexp_extract_all("tr", F.lit(r"(?is)<t[dh][^>]*>(.*?)</t[dh]>"), 1), _cell_text)
    rows = rows.withColumn("cells", cells).filter(F.size("cells") >= 4)
    first = F.col("cells")[0]
    target_hit = F.lit(False)
    for t in targets:
        target_hit = target_hit | first.contains(t)
    rest = F.filter(F.slice("cells", 2, F.size("cells")), lambda x: ~x.contains(DAM_MARKER))
    volumes = F.transform(F.filter(rest, lambda x: x.contains("ML")),
                          lambda x: F.regexp_replace(x, r"[\s,]|ML", "").try_cast("double"))
    percents = F.transform(F.filter(rest, lambda x: x.contains("%")),
                           lambda x: strip_ws(F.replace(x, F.lit("%"), F.lit(""))).try_cast("double"))
    out = (rows.filter(target_hit & first.contains(DAM_MARKER))
           .select("doc_id", "fetched_at",
                   strip_ws(F.replace(first, F.lit(DAM_MARKER), F.lit(""))).alias("name"),
                   F.try_element_at(F.filter(volumes, lambda v: v.isNotNull()), F.lit(1)).alias("volume_ml"),
                   F.try_element_at(F.filter(percents, lambda v: v.isNotNull()), F.lit(1)).alias("percent_full"))
           .filter(F.col("volume_ml").isNotNull() & F.col("percent_full").isNotNull()))
    return out.withColumn("colour", dam_colour(F.col("percent_full")))


# -------------------------------------------------------------------- cities

CITY_SCHEMA = (
    "location struct<name: string, tz_id: string>, "
    "forecast struct<forecastday: array<struct<date: string, "
    "day: struct<maxtemp_c: double, mintemp_c: double, condition: struct<text: string>>, "
    "hour: array<struct<time: string, temp_c: double, condition: struct<text: string>>>>>>, "
    "error struct<message: string>"
)


def city_forecasts(docs: DataFrame) -> DataFrame:
    """Parsed first forecast day of each city document (``fd``), with city and zone."""
    p = F.from_json("payload", CITY_SCHEMA)
    fd = F.try_element_at(p.getField("forecast").getField("forecastday"), F.lit(1))
    return docs.select(
        "doc_id", "fetched_at",
        F.regexp_replace("source_key", r"^city:", "").alias("city"),
        p.getField("location").getField("tz_id").alias("tz_id"),
        fd.alias("fd"),
        F.when(fd.isNull(), F.coalesce(p.getField("error").getField("message"), F.lit("No forecast")))
        .alias("error"))


def city_day_fields(fd: Column) -> list[Column]:
    return [
        fd.getField("day").getField("mintemp_c").alias("min_temp_c"),
        fd.getField("day").getField("maxtemp_c").alias("max_temp_c"),
        fd.getField("day").getField("condition").getField("text").alias("day_condition"),
    ]


def current_hour_entry(fd: Column, hour: Column) -> Column:
    """The first hourly entry at ``hour``, else the first entry."""
    hours = fd.getField("hour")
    match = F.filter(hours, lambda h: F.hour(F.try_to_timestamp(h.getField("time"), F.lit("yyyy-MM-dd HH:mm"))) == hour)
    return F.coalesce(F.try_element_at(match, F.lit(1)), F.try_element_at(hours, F.lit(1)))
