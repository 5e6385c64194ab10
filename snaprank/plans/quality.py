"""Data-quality jobs: payload checks, envelope checks, names and coordinates.

Payload checks parse each raw row natively (``from_json`` with the feed's
schema, plus the block's key set), so the reasons are found in one pass per
log without exploding the series. Joins against the location list are
equi-joins on exact (city, lat, lon); the list is a small dimension, which
adaptive execution broadcasts once it has measured it.
"""

from __future__ import annotations


import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.feeds import AIR, WEATHER, Feed
from snaprank.functions.geo import haversine_km
from snaprank.functions.payload import JSON_OPTIONS, json_object, parse_time
from snaprank.session import warehouse_root
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import (LOCATION_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, read_feeds,
                                     read_locations, read_raw)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload_json", T.StringType()),
])
LOG_SCHEMA = T.StructType([T.StructField("feed", T.StringType())] + RAW_SCHEMA.fields)


def described_feed(row) -> Feed:
    """The feed that a row of a feeds table describes."""
    kind = "date" if row["block"] == "daily" else "hour"
    return Feed(row["feed"], row["block"], tuple(row["metrics"]), kind, row["forecast_days"], row["zone"], row["base_url"])


def feeds_from_table(spark: SparkSession, root: str) -> list[Feed]:
    """Feed descriptions from the feeds table (a fixed dimension of one row per feed)."""
    return [described_feed(row) for row in read_feeds(spark, root).collect()]


def payload_parts(feed: Feed, payload: Column | str = "payload_json") -> dict[str, Column]:
    """The two parses a payload check reads: the typed block and the block's keys.

    The first is NULL unless the payload is one JSON object.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    typed_schema = T.StructType([T.StructField("error", T.BooleanType())] + feed.payload_schema.fields)
    keys_schema = T.StructType([T.StructField(feed.block, T.MapType(T.StringType(), T.StringType()))])
    return {"_typed": json_object(p, typed_schema, JSON_OPTIONS),
            "_block_keys": F.from_json(p, keys_schema).getField(feed.block)}


def reason_from_parts(feed: Feed, typed: Column, keys: Column) -> Column:
    """The first reason a parsed payload cannot give a complete, well-formed series; NULL if none."""
    block = typed.getField(feed.block)
    time = block.getField("time")
    missing = F.lit(False)
    malformed = F.lit(False)
    mismatch = F.lit(False)
    for m in feed.metrics:
        arr = block.getField(m)
        missing = missing | ~F.coalesce(F.map_contains_key(keys, m), F.lit(False))
        malformed = malformed | arr.isNull()
        mismatch = mismatch | (F.size(arr) != F.size(time))
    bad_time = F.exists(time, lambda t: t.isNotNull() & parse_time(t, feed).isNull())
    return (F.when(typed.isNull(), "not_json")
            .when(F.coalesce(typed.getField("error"), F.lit(False)), "error_body")
            .when(time.isNull(), "no_series")
            .when(missing, "metric_missing")
            .when(malformed, "metric_malformed")
            .when(mismatch, "length_mismatch")
            .when(bad_time, "bad_time"))


def payload_reason(feed: Feed, payload: Column | str = "payload_json") -> Column:
    """The first reason a payload cannot give a complete, well-formed series; NULL if none."""
    parts = payload_parts(feed, payload)
    return reason_from_parts(feed, *parts.values())


def quarantine_frame(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rows whose payload fails a check, with the reason.

    Each payload is parsed once per parse kind in its own projection, and
    the reason chain reads the parsed columns. The reason comes out of a
    one-element generator: a filter on a generated column stays above the
    generator, whereas a filter on a projected column would be pushed below
    the projection and rewritten to parse every payload again per branch.
    """
    parts = payload_parts(feed)
    parsed = raw.select(F.lit(feed.name).alias("feed"), "run_ts", "city", "request_url",
                        "payload_json", *[c.alias(n) for n, c in parts.items()])
    reason = reason_from_parts(feed, *[F.col(n) for n in parts])
    return (parsed.select("feed", "run_ts", "city", "request_url",
                          F.explode_outer(F.array(reason)).alias("reason"), "payload_json")
            .where(F.col("reason").isNotNull()))


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of both logs whose payload cannot give a complete series, with the reason.

    The rows, with their payload, are stored as the payload quarantine table.
    """
    parts = [quarantine_frame(read_raw(spark, root, f.name), f) for f in feeds_from_table(spark, root)]
    listed = parts[0].unionByName(parts[1])
    store = TableStore(spark, warehouse_root(spark, root))
    store.replace("payload_quarantine", listed)
    return store.read("payload_quarantine", QUARANTINE_SCHEMA).drop("payload_json")


def _numeric(v: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    ok = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(ok, F.try_variant_get(v, path, "double"))


def header_frame(raw: DataFrame, feed: Feed) -> DataFrame:
    """Typed header fields of each payload; NULL when absent or of another JSON type.

    The payload is read as an array's first element, with an end mark after
    it, so that text after the object shows.
    """
    v = F.col("_payload")
    parsed = raw.select("run_ts", "city", "lat", "lon", F.try_parse_json(
        F.concat(F.lit("["), "payload_json", F.lit(',{"_end":1}]'))).alias("_payload"))
    alone = (F.try_variant_get(v, "$[1]._end", "int") == 1) & F.try_variant_get(v, "$[2]", "variant").isNull()
    off_kind = F.schema_of_variant(F.try_variant_get(v, "$[0].utc_offset_seconds", "variant"))
    tz_kind = F.schema_of_variant(F.try_variant_get(v, "$[0].timezone", "variant"))
    fields = {
        "grid_lat": _numeric(v, "$[0].latitude"), "grid_lon": _numeric(v, "$[0].longitude"),
        "utc_offset_seconds": F.when(off_kind == "BIGINT", F.try_variant_get(v, "$[0].utc_offset_seconds", "int")),
        "timezone": F.when(tz_kind == "STRING", F.try_variant_get(v, "$[0].timezone", "string")),
        "elevation": _numeric(v, "$[0].elevation")}
    out = parsed.select(F.lit(feed.name).alias("feed"), "run_ts", "city", "lat", "lon",
                        *(F.when(alone, value).alias(name) for name, value in fields.items()))
    return out.withColumn("offset_km", haversine_km(F.col("lat"), F.col("lon"),
                                                    F.col("grid_lat"), F.col("grid_lon")))


def payload_header_extract(spark: SparkSession, root: str) -> DataFrame:
    """Header fields of every raw payload, with the distance of the grid cell from the request."""
    return header_frame(read_raw(spark, root, "weather"), WEATHER).unionByName(
        header_frame(read_raw(spark, root, "air_quality"), AIR))


def name_normalizer():
    """A pandas UDF giving NFC text, trimmed, inner white space runs made one space, in lower case.

    Built as a closure so it ships to Python workers by value and needs
    no installed copy of this package there.
    """
    def normalize(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(name):
            if name is None:
                return None
            return " ".join(ud.normalize("NFC", name).split()).lower()
        return names.map(one)
    return F.pandas_udf(normalize, T.StringType())


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stored names that differ only in case, white space or Unicode form.

    Names are counted first (a partial-aggregated count per exact text), so
    the Python normalisation runs once per distinct name, not per row.
    """
    cities = (read_locations(spark, root).select("city")
              .unionByName(read_raw(spark, root, "weather").select("city"))
              .unionByName(read_raw(spark, root, "air_quality").select("city"))
              .where(F.col("city").isNotNull()))
    counts = cities.groupBy("city").agg(F.count(F.lit(1)).alias("occurrences"))
    named = counts.withColumn("normalized_city", name_normalizer()("city"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_city"))
    return (named.withColumn("_n", spellings).where(F.col("_n") > 1)
            .select("normalized_city", "city", "occurrences"))


def orphan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose (city, lat, lon) matches no row of the location list."""
    listed = read_locations(spark, root).select("city", "lat", "lon").distinct()

    def one(feed: str) -> DataFrame:
        raw = read_raw(spark, root, feed).select("run_ts", "city", "lat", "lon")
        orphans = raw.join(listed, ["city", "lat", "lon"], "left_anti")
        return orphans.groupBy("city", "lat", "lon").agg(
            F.count(F.lit(1)).alias("rows"), F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts")).select(F.lit(feed).alias("feed"), "*")
    return one("weather").unionByName(one("air_quality"))


def url_coordinate(url: Column, key: str) -> Column:
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(key)).try_cast("double")


def request_url_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose stored coordinates differ from those in their own request URL."""
    def one(feed: str) -> DataFrame:
        raw = read_raw(spark, root, feed)
        rows = raw.select(F.lit(feed).alias("feed"), "run_ts", "city", "lat", "lon",
                          url_coordinate(F.col("request_url"), "latitude").alias("url_lat"),
                          url_coordinate(F.col("request_url"), "longitude").alias("url_lon"))
        bad = (F.col("url_lat").isNull() | F.col("url_lon").isNull()
               | (F.col("url_lat") != F.col("lat")) | (F.col("url_lon") != F.col("lon")))
        return rows.where(bad)
    return one("weather").unionByName(one("air_quality"))


def decimal_text(number: Column) -> Column:
    """The shortest text of a double, without an exponent."""
    text = number.cast("string")
    plain = F.regexp_replace(text.cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), plain).otherwise(text)


def request_url(feed: Feed, lat: Column, lon: Column) -> Column:
    """The request URL of a location for a feed.

    Coordinates are written as the shortest decimal text that reads back as
    the same double; metrics are joined with an encoded comma and the zone's
    slash is encoded.
    """
    return F.concat(F.lit(f"{feed.base_url}?latitude="), decimal_text(lat),
                    F.lit("&longitude="), decimal_text(lon),
                    F.lit(f"&{feed.block}={'%2C'.join(feed.metrics)}"
                          f"&forecast_days={feed.horizon_days}"
                          f"&timezone={feed.zone.replace('/', '%2F')}"))


def request_url_build(spark: SparkSession, root: str) -> DataFrame:
    """Request URL for every location with coordinates and every feed."""
    locs = read_locations(spark, root).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    parts = [locs.select(F.lit(f.name).alias("feed"), "city", "lat", "lon",
                         request_url(f, F.col("lat"), F.col("lon")).alias("request_url"))
             for f in feeds_from_table(spark, root)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def location_reason() -> Column:
    lat, lon = F.col("lat"), F.col("lon")
    return (F.when(F.col("city").isNull(), "null_city")
            .when(lat.isNull() | lon.isNull(), "null_coordinate")
            .when(~lat.between(-90, 90) | ~lon.between(-180, 180), "coordinate_out_of_range"))


def load_locations(spark: SparkSession, locations: DataFrame, store: TableStore) -> DataFrame:
    """Validate a location list, quarantine bad rows, store the valid list; returns it."""
    checked = locations.select("city", "lat", "lon", location_reason().alias("reason"))
    store.replace("locations_quarantine", checked.where(F.col("reason").isNotNull()))
    store.replace("ref_locations", checked.where(F.col("reason").isNull()).drop("reason"))
    return store.read("ref_locations", LOCATION_SCHEMA)


def locations_load(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows of the location list, stored as the reference location table."""
    return load_locations(spark, read_locations(spark, root), TableStore(spark, warehouse_root(spark, root)))


def envelope_reason(base_url: Column) -> Column:
    nulls = F.lit(False)
    for c in RAW_COLUMNS:
        nulls = nulls | F.col(c).isNull()
    return (F.when(nulls, "null_field")
            .when(F.col("city").rlike(r"^\s*$"), "blank_city")
            .when(~F.col("request_url").startswith(base_url), "foreign_url"))


def import_raw_logs(spark: SparkSession, logs: DataFrame, feeds: list[Feed],
                    store: TableStore) -> DataFrame:
    """Validate delivered raw rows (with a ``feed`` column); write invalid ones to the
    quarantine and valid ones to the log partitioned by feed and run."""
    base = F.lit(None).cast("string")
    for f in feeds:
        base = F.when(F.col("feed") == f.name, F.lit(f.base_url)).otherwise(base)
    checked = logs.withColumn("reason", envelope_reason(base))
    store.replace("raw_import_quarantine", checked.where(F.col("reason").isNotNull()))
    valid = checked.where(F.col("reason").isNull()).drop("reason").withColumn(
        "run_epoch", F.unix_seconds("run_ts"))
    store.replace("raw_log", valid, ["feed", "run_epoch"])
    part = T.StructType([T.StructField("run_epoch", T.LongType())])
    return store.read("raw_log", LOG_SCHEMA, part)


def raw_log_import(spark: SparkSession, root: str) -> DataFrame:
    """Both raw tables validated and written as one log partitioned by feed and run."""
    logs = read_raw(spark, root, "weather").select(F.lit("weather").alias("feed"), "*").unionByName(
        read_raw(spark, root, "air_quality").select(F.lit("air_quality").alias("feed"), "*"))
    return import_raw_logs(spark, logs, feeds_from_table(spark, root),
                           TableStore(spark, warehouse_root(spark, root)))


# -- reference SQL -------------------------------------------------------------
def reason_sql(feed: Feed, table: str) -> str:
    b = feed.block
    numeric = "('BIGINT','UBIGINT','DOUBLE','HUGEINT','NULL')"
    missing = " OR ".join(f"NOT list_contains(coalesce(json_keys(p, '$.{b}'), []), '{m}')" for m in feed.metrics)
    malformed = " OR ".join(
        f"json_type(p, '$.{b}.{m}') IS DISTINCT FROM 'ARRAY' OR NOT coalesce(list_bool_and(list_transform("
        f"json_extract(p, '$.{b}.{m}[*]'), lambda x: json_type(x) IN {numeric})), true)" for m in feed.metrics)
    mismatch = " OR ".join(
        f"json_array_length(p, '$.{b}.{m}') <> json_array_length(p, '$.{b}.time')" for m in feed.metrics)
    if feed.time_kind == "date":
        ok_time = ("regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(t AS DATE) IS NOT NULL")
    else:
        ok_time = ("regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') "
                   "AND TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) IS NOT NULL")
    bad_time = (f"coalesce(list_bool_or(list_transform(json_extract_string(p, '$.{b}.time[*]'), "
                f"lambda t: t IS NOT NULL AND NOT coalesce({ok_time}, false))), false)")
    return f"""SELECT '{feed.name}' AS feed, run_ts, city, request_url, CASE
  WHEN p IS NULL OR json_type(p) <> 'OBJECT' THEN 'not_json'
  WHEN json_type(p, '$.error') = 'BOOLEAN' AND json_extract_string(p, '$.error') = 'true' THEN 'error_body'
  WHEN json_type(p, '$.{b}.time') IS DISTINCT FROM 'ARRAY' THEN 'no_series'
  WHEN {missing} THEN 'metric_missing'
  WHEN {malformed} THEN 'metric_malformed'
  WHEN {mismatch} THEN 'length_mismatch'
  WHEN {bad_time} THEN 'bad_time' END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload_json) THEN payload_json END AS p FROM {table}) r"""


PAYLOAD_QUARANTINE_SQL = f"""SELECT * FROM ({reason_sql(WEATHER, 'weather_raw')}
UNION ALL {reason_sql(AIR, 'air_raw')}) q WHERE reason IS NOT NULL"""


def _header_sql(feed: str, table: str) -> str:
    def num(k: str) -> str:
        return (f"CASE WHEN json_type(p, '$.{k}') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') "
                f"THEN CAST(json_extract(p, '$.{k}') AS DOUBLE) END")
    return f"""SELECT '{feed}' AS feed, run_ts, city, lat, lon, {num('latitude')} AS grid_lat, {num('longitude')} AS grid_lon,
  CASE WHEN json_type(p, '$.utc_offset_seconds') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(p, '$.utc_offset_seconds') AS INTEGER) END AS utc_offset_seconds,
  CASE WHEN json_type(p, '$.timezone') = 'VARCHAR' THEN json_extract_string(p, '$.timezone') END AS timezone,
  {num('elevation')} AS elevation
FROM (SELECT *, CASE WHEN json_valid(payload_json) AND json_type(payload_json) = 'OBJECT' THEN payload_json END AS p FROM {table}) r"""


PAYLOAD_HEADER_EXTRACT_SQL = f"""SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0,
    pow(sin(radians(grid_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(grid_lat)) * pow(sin(radians(grid_lon - lon) / 2), 2)))) AS offset_km
FROM ({_header_sql('weather', 'weather_raw')} UNION ALL {_header_sql('air_quality', 'air_raw')}) h"""
CITY_NAME_VARIANTS_SQL = """WITH c AS (SELECT city FROM locations UNION ALL SELECT city FROM weather_raw
  UNION ALL SELECT city FROM air_raw),
n AS (SELECT city, count(*) AS occurrences,
             lower(regexp_replace(trim(nfc_normalize(city)), '\\s+', ' ', 'g')) AS normalized_city
      FROM c WHERE city IS NOT NULL GROUP BY city)
SELECT normalized_city, city, occurrences FROM n
WHERE normalized_city IN (SELECT normalized_city FROM n GROUP BY 1 HAVING count(*) > 1)"""
ORPHAN_SNAPSHOTS_SQL = """SELECT feed, city, lat, lon, count(*) AS "rows", min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts
FROM (SELECT 'weather' AS feed, * FROM weather_raw UNION ALL SELECT 'air_quality', * FROM air_raw) r
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.city = r.city AND l.lat = r.lat AND l.lon = r.lon)
GROUP BY ALL"""
REQUEST_URL_MISMATCH_SQL = """SELECT * FROM (
  SELECT feed, run_ts, city, lat, lon,
    TRY_CAST(nullif(regexp_extract(request_url, '[?&]latitude=([^&#]*)', 1), '') AS DOUBLE) AS url_lat,
    TRY_CAST(nullif(regexp_extract(request_url, '[?&]longitude=([^&#]*)', 1), '') AS DOUBLE) AS url_lon
  FROM (SELECT 'weather' AS feed, * FROM weather_raw UNION ALL SELECT 'air_quality', * FROM air_raw) r) u
WHERE url_lat IS NULL OR url_lon IS NULL OR url_lat <> lat OR url_lon <> lon"""
REQUEST_URL_BUILD_SQL = """SELECT f.feed, l.city, l.lat, l.lon,
  f.base_url || '?latitude=' || CAST(l.lat AS VARCHAR) || '&longitude=' || CAST(l.lon AS VARCHAR)
  || '&' || f.block || '=' || array_to_string(f.metrics, '%2C') || '&forecast_days=' || CAST(f.forecast_days AS VARCHAR)
  || '&timezone=' || replace(f.zone, '/', '%2F') AS request_url
FROM locations l, feeds f WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL"""
LOCATIONS_LOAD_SQL = """SELECT city, lat, lon FROM locations
WHERE city IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"""
RAW_LOG_IMPORT_SQL = """SELECT r.* FROM (SELECT 'weather' AS feed, * FROM weather_raw UNION ALL SELECT 'air_quality', * FROM air_raw) r
JOIN feeds f ON f.feed = r.feed
WHERE r.run_ts IS NOT NULL AND r.city IS NOT NULL AND r.lat IS NOT NULL AND r.lon IS NOT NULL
  AND r.request_url IS NOT NULL AND r.payload_json IS NOT NULL AND NOT regexp_full_match(r.city, '\\s*')
  AND starts_with(r.request_url, f.base_url)"""
