"""Series jobs: expand raw payloads into typed daily and hourly rows.

``weather_daily`` and ``air_hourly`` expand the newest run of their log and
store the result as the series table, replacing the previous content. The
``*_history`` jobs expand every run (late rows and the frequent polls of
single locations included) and store the result partitioned by run, so a
reader of one run prunes to its folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.feeds import AIR, WEATHER, Feed
from snaprank.functions.payload import expand_series, metric_columns
from snaprank.operators.snapshots import latest_snapshot
from snaprank.plans.sql import (AIR_SERIES_ALL, AIR_SERIES_NEWEST, WEATHER_SERIES_ALL,
                                WEATHER_SERIES_NEWEST)
from snaprank.session import warehouse_root
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import read_air_raw, read_weather_raw

WEATHER_DAILY_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("sunshine_duration_seconds", T.DoubleType()),
])
AIR_HOURLY_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("pm2_5", T.DoubleType()),
    T.StructField("european_aqi", T.DoubleType()),
])
SERIES_SCHEMAS = {WEATHER.name: WEATHER_DAILY_SCHEMA, AIR.name: AIR_HOURLY_SCHEMA}


def series_rows(raw: DataFrame, feed: Feed, **kwargs) -> DataFrame:
    """All runs of a raw log, one typed row per slot (run_ts, city, time, metrics)."""
    return expand_series(raw, feed, **kwargs)


def evenly_dealt_series_rows(raw: DataFrame, feed: Feed, **kwargs) -> DataFrame:
    """``series_rows`` from payloads dealt to tasks in bounded shares first.

    A payload gives up to 168 rows. An aggregate over them sorts all those of
    one task, so its memory follows the size of a stored file otherwise.
    """
    return series_rows(raw.hint("rebalance"), feed, **kwargs)


def newest_series_rows(raw: DataFrame, feed: Feed, **kwargs) -> DataFrame:
    """The newest run of a raw log, filtered before parsing."""
    return expand_series(latest_snapshot(raw), feed, **kwargs)


def run_partition(df: DataFrame) -> DataFrame:
    """Add ``run_epoch`` (UTC seconds of run_ts), the zone-free partition key of a run."""
    return df.withColumn("run_epoch", F.unix_seconds("run_ts"))


def run_date(run_ts: Column | str = "run_ts") -> Column:
    """The UTC calendar date of a run time."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(run_ts) / 86400).cast("int"))


def run_date_partition(df: DataFrame) -> DataFrame:
    """Add ``run_date``, the UTC calendar date of run_ts, as a partition key."""
    return df.withColumn("run_date", run_date())


def _store_and_read(spark: SparkSession, root: str, name: str, df: DataFrame, schema: T.StructType,
                    partition: str | None = None) -> DataFrame:
    store = TableStore(spark, warehouse_root(spark, root))
    if partition == "run_epoch":
        store.replace(name, run_partition(df), ["run_epoch"])
        return store.read(name, schema, T.StructType([T.StructField("run_epoch", T.LongType())]))
    if partition == "run_date":
        store.replace(name, run_date_partition(df), ["run_date"])
        return store.read(name, schema, T.StructType([T.StructField("run_date", T.DateType())]))
    store.replace(name, df)
    return store.read(name, schema)


def weather_daily_frame(raw: DataFrame) -> DataFrame:
    return newest_series_rows(raw, WEATHER)


def air_hourly_frame(raw: DataFrame) -> DataFrame:
    return newest_series_rows(raw, AIR)


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Newest weather run as daily rows; stored as the daily series table."""
    df = weather_daily_frame(read_weather_raw(spark, root))
    return _store_and_read(spark, root, "weather_daily", df, WEATHER_DAILY_SCHEMA)


def air_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Newest air run as hourly rows; stored as the hourly series table."""
    df = air_hourly_frame(read_air_raw(spark, root))
    return _store_and_read(spark, root, "air_hourly", df, AIR_HOURLY_SCHEMA)


def weather_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """Every weather run as daily rows; stored partitioned by run."""
    df = series_rows(read_weather_raw(spark, root), WEATHER)
    return _store_and_read(spark, root, "weather_daily_history", df, WEATHER_DAILY_SCHEMA, "run_epoch")


def air_hourly_history(spark: SparkSession, root: str) -> DataFrame:
    """Every air run as hourly rows; stored partitioned by run date."""
    df = series_rows(read_air_raw(spark, root), AIR)
    return _store_and_read(spark, root, "air_hourly_history", df, AIR_HOURLY_SCHEMA, "run_date")


_W_COLS = "run_ts, city, date, sunshine_duration_seconds"
_A_COLS = "run_ts, city, ts, pm2_5, european_aqi"
WEATHER_DAILY_SQL = f"SELECT {_W_COLS} FROM {WEATHER_SERIES_NEWEST} s"
AIR_HOURLY_SQL = f"SELECT {_A_COLS} FROM {AIR_SERIES_NEWEST} s"
WEATHER_DAILY_HISTORY_SQL = f"SELECT {_W_COLS} FROM {WEATHER_SERIES_ALL} s"
AIR_HOURLY_HISTORY_SQL = f"SELECT {_A_COLS} FROM {AIR_SERIES_ALL} s"
