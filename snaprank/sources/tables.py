"""Declared schemas and readers for the input tables.

Every table is read with its declared schema, never inferred: inference
fails on an emptied partitioned table and would let a stray file change
column types. Column pruning and filters are left to Catalyst, so a
projection of two columns reads two columns from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("payload_json", T.StringType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

LOCATION_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("metrics", T.ArrayType(T.StringType())),
    T.StructField("forecast_days", T.IntegerType()),
    T.StructField("zone", T.StringType()),
])

# Raw log table names per feed label.
RAW_TABLES = {"weather": "weather_raw", "air_quality": "air_raw"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The raw log of one feed ('weather' or 'air_quality')."""
    return read_table(spark, root, RAW_TABLES[feed], RAW_SCHEMA)


def read_weather_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "weather")


def read_air_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "air_quality")


def read_locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations", LOCATION_SCHEMA)


def read_feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feeds", FEED_SCHEMA)


def read_locations_json(spark: SparkSession, path: str) -> DataFrame:
    """Locations from JSON files that each hold one array of objects over many lines.

    ``multiLine`` parses each file as one document, so an array spread over
    lines yields one row per element instead of one broken row per line.
    Each file is read by one task; a large list is split over many files.
    """
    return spark.read.schema(LOCATION_SCHEMA).option("multiLine", True).json(path)
