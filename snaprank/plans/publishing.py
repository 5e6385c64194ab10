"""Derived tables under names of the session's catalog, so users can query them in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.plans import rankings, series
from snaprank.plans.maintenance import refresh_derived
from snaprank.session import warehouse_root
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import read_air_raw, read_weather_raw

PUBLISHED = {
    "silver.weather_daily": (series.WEATHER_DAILY_SCHEMA,
                             "Sunshine per location and forecast day of the newest weather run"),
    "silver.air_hourly": (series.AIR_HOURLY_SCHEMA,
                          "PM2.5 and European AQI per location and forecast hour of the newest air run"),
    "gold.sunshine_14d_rank": (rankings.SUNSHINE_RANK_SCHEMA,
                               "Sunshine total and rank per location, sunniest first, of the newest weather run"),
    "gold.clean_air_rank": (rankings.CLEAN_AIR_RANK_SCHEMA,
                            "Mean PM2.5 and AQI with ranks per location, cleanest first, of the newest air run"),
}


def publish(spark: SparkSession, store: TableStore) -> None:
    """Point each name at the current version of its stored table.

    A name that exists already moves to the new version in one step. The
    catalog must be a lasting one for names to outlive the session.
    """
    for name, (schema, description) in PUBLISHED.items():
        database, table = name.split(".")
        path = store.current_path(table)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path, "parquet", schema, description)


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish the four derived tables; describe each as its name now answers."""
    store = TableStore(spark, warehouse_root(spark, root))
    refresh_derived(spark, read_weather_raw(spark, root), read_air_raw(spark, root), store)
    publish(spark, store)
    listed = None
    for name in PUBLISHED:
        table = spark.table(name)
        row = table.agg(F.count(F.lit(1)).alias("row_count"), F.max("run_ts").alias("run_ts")).select(
            F.lit(name).alias("table_name"), F.lit(spark.catalog.getTable(name).description).alias("description"),
            F.lit(",".join(table.columns)).alias("column_names"), "row_count", "run_ts")
        listed = row if listed is None else listed.unionByName(row)
    return listed
