"""The building blocks of the jobs, each runnable on its own over the whole tables.

The series, ranking and audit jobs are compositions of a few small steps:
scan a table, keep the newest run, parse a payload, follow a struct path,
emit array elements with their positions, cast time text, sum or average
per group, rank within a run, round for display, stack two inputs. Each
step is exposed here as a job of (spark, data_root), so a user can run and
check one step alone on real logs. Every one is a thin plan over the
library's own operators; nothing here reimplements them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.feeds import AIR, WEATHER
from snaprank.functions.payload import expand_series, parse_payload
from snaprank.plans.ingest import run_requests, run_time
from snaprank.plans.quality import feeds_from_table
from snaprank.operators.ranking import rank_within
from snaprank.operators.snapshots import latest_snapshot
from snaprank.operators.totals import exact_sum
from snaprank.plans.rankings import (AQI_RANK, PM25_RANK, SUNSHINE_RANK, air_scores,
                                     sunshine_scores)
from snaprank.plans.series import WEATHER_DAILY_SCHEMA, newest_series_rows
from snaprank.plans.sql import AIR_SERIES_ALL, WEATHER_SERIES_ALL, WEATHER_SERIES_NEWEST, round_sql
from snaprank.session import warehouse_root
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import RAW_COLUMNS, read_air_raw, read_locations, read_weather_raw


def _both_logs(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Both raw logs stacked by position, each row tagged with its feed."""
    weather = read_weather_raw(spark, root).select(F.lit(WEATHER.name).alias("feed"), *columns)
    air = read_air_raw(spark, root).select(F.lit(AIR.name).alias("feed"), *columns)
    return weather.union(air)


# -- scans and sinks ---------------------------------------------------------
def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole weather log, read with its declared schema in declared column order."""
    return read_weather_raw(spark, root).select(*RAW_COLUMNS)


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the newest weather run's daily rows under a name, replacing any earlier
    content in one commit, and read the stored table back."""
    store = TableStore(spark, warehouse_root(spark, root))
    store.replace("materialized_weather_daily", newest_series_rows(read_weather_raw(spark, root), WEATHER))
    return store.read("materialized_weather_daily", WEATHER_DAILY_SCHEMA)


def run_stamp(spark: SparkSession, root: str) -> DataFrame:
    """The request rows of a new run of both feeds, all stamped with one run time.

    The time is read once from the clock, cut to whole seconds, and shared
    by both feeds, so their rows of one run always carry the same run_ts.
    """
    locations = read_locations(spark, root)
    t = run_time()
    feeds = feeds_from_table(spark, root)
    stamped = [run_requests(locations, f, t).select(F.lit(f.name).alias("feed"), "*") for f in feeds]
    return reduce(DataFrame.union, stamped)


# -- row operators -----------------------------------------------------------
def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Keep, rename and derive columns of the weather log."""
    return read_weather_raw(spark, root).select(
        "run_ts", F.col("city").alias("location"),
        (F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("has_coordinates"),
        F.length("payload_json").alias("payload_chars"))


def latest_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every weather log row of the newest run (a location missing from it drops out)."""
    return latest_snapshot(read_weather_raw(spark, root)).select(*RAW_COLUMNS)


def literal_tag(spark: SparkSession, root: str) -> DataFrame:
    """Air log rows labelled with the feed they came from."""
    return read_air_raw(spark, root).select(F.lit(AIR.name).alias("feed"), "run_ts", "city")


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Both raw logs stacked by position, repeats kept, each row tagged with its feed."""
    return _both_logs(spark, root, ["run_ts", "city", "request_url"])


# -- aggregates --------------------------------------------------------------
def weather_history_rows(spark: SparkSession, root: str) -> DataFrame:
    return expand_series(read_weather_raw(spark, root), WEATHER)


def air_history_rows(spark: SparkSession, root: str) -> DataFrame:
    return expand_series(read_air_raw(spark, root), AIR)


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sunshine seconds per run and location over every run; an all-NULL group gives NULL."""
    return (weather_history_rows(spark, root).groupBy("run_ts", "city")
            .agg(exact_sum(F.col("sunshine_duration_seconds")).alias("sunshine_seconds")))


def unit_convert(spark: SparkSession, root: str) -> DataFrame:
    """Sunshine hours per run and location: seconds are summed first, then divided by 3600."""
    return sunshine_scores(weather_history_rows(spark, root))


def group_avg_multi(spark: SparkSession, root: str) -> DataFrame:
    """Mean PM2.5 and mean AQI per run and location in one pass, each over its own values."""
    return air_scores(air_history_rows(spark, root))


def global_max(spark: SparkSession, root: str) -> DataFrame:
    """The newest run of each raw log, one row; NULL for an empty log."""
    both = _both_logs(spark, root, ["run_ts"])
    return both.agg(F.max(F.when(F.col("feed") == WEATHER.name, F.col("run_ts"))).alias("newest_weather_run"),
                    F.max(F.when(F.col("feed") == AIR.name, F.col("run_ts"))).alias("newest_air_run"))


def group_count_max(spark: SparkSession, root: str) -> DataFrame:
    """Rows and newest run per feed over both raw logs."""
    return (_both_logs(spark, root, ["run_ts"]).groupBy("feed")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("run_ts").alias("newest_run")))


def count_and_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Rows and exact distinct locations of the whole weather log; always one row."""
    return read_weather_raw(spark, root).agg(F.count(F.lit(1)).alias("rows"),
                                             F.count_distinct("city").alias("cities"))


# -- windows and ordering ----------------------------------------------------
def rank_desc(spark: SparkSession, root: str) -> DataFrame:
    """Sunshine rank within every weather run, sunniest first, ties with gaps, NULL last."""
    return rank_within(unit_convert(spark, root), ["run_ts"], [SUNSHINE_RANK])


def rank_asc_multi(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 and AQI ranks within every air run, lowest first, NULL means first."""
    return rank_within(group_avg_multi(spark, root), ["run_ts"], [PM25_RANK, AQI_RANK])


def order_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """Sunshine ranks of every run, sorted by run, rank and location (a range-partitioned sort)."""
    return rank_desc(spark, root).orderBy("run_ts", F.col("rank").asc_nulls_last(), "city")


def round_metric(spark: SparkSession, root: str) -> DataFrame:
    """Clean-air means of every run rounded half-up for display: PM2.5 to 2, AQI to 1 decimal."""
    return group_avg_multi(spark, root).select(
        "run_ts", "city", F.round("avg_pm2_5_horizon", 2).alias("avg_pm25_ug_m3"),
        F.round("avg_european_aqi_horizon", 1).alias("avg_european_aqi"))


# -- payload functions -------------------------------------------------------
def json_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each weather payload parsed against the feed's declared schema (NULL when not JSON)."""
    return read_weather_raw(spark, root).select("run_ts", "city", parse_payload(WEATHER).alias("payload"))


def struct_field(spark: SparkSession, root: str) -> DataFrame:
    """The time and sunshine arrays followed by path from each parsed weather payload."""
    block = parse_payload(WEATHER).getField(WEATHER.block)
    return read_weather_raw(spark, root).select(
        "run_ts", "city", block.getField("time").alias("time"),
        block.getField("sunshine_duration").alias("sunshine_duration"))


def array_posexplode(spark: SparkSession, root: str) -> DataFrame:
    """One row per time element of every weather payload, with its 0-based position."""
    return expand_series(read_weather_raw(spark, root), WEATHER, position=True, time_text=True).select(
        "run_ts", "city", "pos", "time_text")


def array_item_at(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 and AQI read at each time element's position; NULL past an array's end."""
    return expand_series(read_air_raw(spark, root), AIR, position=True).select(
        "run_ts", "city", "pos", "pm2_5", "european_aqi")


def date_cast(spark: SparkSession, root: str) -> DataFrame:
    """Weather time text cast to DATE; text of another form gives NULL."""
    return expand_series(read_weather_raw(spark, root), WEATHER, time_text=True).select(
        "run_ts", "city", "time_text", "date")


def timestamp_parse(spark: SparkSession, root: str) -> DataFrame:
    """Air time text parsed as wall-clock TIMESTAMP_NTZ; text of another form gives NULL."""
    return expand_series(read_air_raw(spark, root), AIR, time_text=True).select(
        "run_ts", "city", "time_text", "ts")


TABLE_SCAN_SQL = "SELECT run_ts, city, lat, lon, request_url, payload_json FROM weather_raw"
MATERIALIZE_TABLE_SQL = (f"SELECT run_ts, city, date, sunshine_duration_seconds "
                         f"FROM {WEATHER_SERIES_NEWEST} s")
PROJECT_COLUMNS_SQL = """SELECT run_ts, city AS location, lat IS NOT NULL AND lon IS NOT NULL AS has_coordinates,
       CAST(length(payload_json) AS INTEGER) AS payload_chars FROM weather_raw"""
LATEST_SNAPSHOT_SQL = (f"{TABLE_SCAN_SQL} WHERE run_ts = (SELECT max(run_ts) FROM weather_raw)")
LITERAL_TAG_SQL = "SELECT 'air_quality' AS feed, run_ts, city FROM air_raw"
UNION_ALL_SQL = """SELECT 'weather' AS feed, run_ts, city, request_url FROM weather_raw
UNION ALL SELECT 'air_quality', run_ts, city, request_url FROM air_raw"""
GROUP_SUM_SQL = f"""SELECT run_ts, city, sum(sunshine_duration_seconds) AS sunshine_seconds
FROM {WEATHER_SERIES_ALL} s GROUP BY run_ts, city"""
UNIT_CONVERT_SQL = f"""SELECT run_ts, city, sum(sunshine_duration_seconds) / 3600.0 AS sunshine_hours_14d
FROM {WEATHER_SERIES_ALL} s GROUP BY run_ts, city"""
GROUP_AVG_MULTI_SQL = f"""SELECT run_ts, city, favg(pm2_5) AS avg_pm2_5_horizon,
       favg(european_aqi) AS avg_european_aqi_horizon
FROM {AIR_SERIES_ALL} s GROUP BY run_ts, city"""
GLOBAL_MAX_SQL = """SELECT (SELECT max(run_ts) FROM weather_raw) AS newest_weather_run,
       (SELECT max(run_ts) FROM air_raw) AS newest_air_run"""
GROUP_COUNT_MAX_SQL = """SELECT feed, count(*) AS rows, max(run_ts) AS newest_run FROM (
  SELECT 'weather' AS feed, run_ts FROM weather_raw UNION ALL SELECT 'air_quality', run_ts FROM air_raw
) t GROUP BY feed"""
COUNT_AND_DISTINCT_SQL = "SELECT count(*) AS rows, count(DISTINCT city) AS cities FROM weather_raw"
RANK_DESC_SQL = f"""SELECT run_ts, city, sunshine_hours_14d,
       CAST(rank() OVER (PARTITION BY run_ts ORDER BY sunshine_hours_14d DESC NULLS LAST) AS INTEGER) AS rank
FROM ({UNIT_CONVERT_SQL}) t"""
RANK_ASC_MULTI_SQL = f"""SELECT run_ts, city, avg_pm2_5_horizon, avg_european_aqi_horizon,
       CAST(rank() OVER (PARTITION BY run_ts ORDER BY avg_pm2_5_horizon ASC NULLS FIRST) AS INTEGER) AS rank_pm25,
       CAST(rank() OVER (PARTITION BY run_ts ORDER BY avg_european_aqi_horizon ASC NULLS FIRST) AS INTEGER)
         AS rank_aqi
FROM ({GROUP_AVG_MULTI_SQL}) t"""
ORDER_BY_RANK_SQL = f"SELECT * FROM ({RANK_DESC_SQL}) r ORDER BY run_ts, rank NULLS LAST, city"
ROUND_METRIC_SQL = f"""SELECT run_ts, city, {round_sql('avg_pm2_5_horizon', 2)} AS avg_pm25_ug_m3,
       {round_sql('avg_european_aqi_horizon', 1)} AS avg_european_aqi
FROM ({GROUP_AVG_MULTI_SQL}) t"""
ARRAY_POSEXPLODE_SQL = f"SELECT run_ts, city, pos, time_text FROM {WEATHER_SERIES_ALL} s"
ARRAY_ITEM_AT_SQL = f"SELECT run_ts, city, pos, pm2_5, european_aqi FROM {AIR_SERIES_ALL} s"
DATE_CAST_SQL = f"SELECT run_ts, city, time_text, date FROM {WEATHER_SERIES_ALL} s"
TIMESTAMP_PARSE_SQL = f"SELECT run_ts, city, time_text, ts FROM {AIR_SERIES_ALL} s"

