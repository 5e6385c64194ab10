"""PM2.5 for the week after the provider's forecasts end.

Pollution follows the day: traffic and heating give each location its own
pattern of hours. A location's forecast for an hour is therefore the median of
its known values at that hour of the day, and where it has few of those, its
median over all hours. Medians shrug off single episodes that means would
carry into every following week.

``pm25_week_ahead`` proves the method before it is used: it forecasts the last
known week from the values before it, so forecast and truth stand side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.feeds import AIR
from snaprank.plans.revisions import newest_per_target
from snaprank.plans.series import evenly_dealt_series_rows
from snaprank.session import materialize, warehouse_root
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import read_air_raw

WEEK_HOURS = 168
LEAST_VALUES = 3  # of one hour of the day, for a median of its own
FORECAST_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("forecast_pm25", T.DoubleType()),
])


def known_series(raw: DataFrame) -> DataFrame:
    """(city, ts, pm2_5): the newest forecast of every hour that has one."""
    newest = newest_per_target(evenly_dealt_series_rows(raw, AIR), "ts", ["pm2_5"])
    return newest.where("pm2_5 is not null").select("city", "ts", "pm2_5")


def week_after(series: DataFrame, end: Column) -> DataFrame:
    """Forecast the 168 hours after ``end`` for each city, from its values up to then."""
    known = series.where(F.col("ts") <= end).withColumn("hour", F.hour("ts"))
    of_day = known.groupBy("city", "hour").agg(F.median("pm2_5").alias("of_hour"), F.count("*").alias("values"))
    overall = known.groupBy("city").agg(F.median("pm2_5").alias("of_city"))
    hours = F.sequence(end + F.expr("INTERVAL 1 HOUR"), end + F.expr(f"INTERVAL {WEEK_HOURS} HOURS"), F.expr("INTERVAL 1 HOUR"))
    slots = overall.select("city", "of_city", F.explode(hours).alias("ts")).withColumn("hour", F.hour("ts"))
    own = F.when(F.col("values") >= LEAST_VALUES, F.col("of_hour"))
    return slots.join(of_day, ["city", "hour"], "left").select(
        "city", "ts", F.greatest(F.coalesce(own, "of_city"), F.lit(0.0)).alias("forecast_pm25"))


def pm25_week_ahead(spark: SparkSession, root: str) -> DataFrame:
    """Store the forecast for the coming week; return the trial on the last known one."""
    series = materialize(known_series(read_air_raw(spark, root)))
    last = series.select(F.max("ts")).scalar()
    store = TableStore(spark, warehouse_root(spark, root))
    store.replace("pm25_week_ahead", week_after(series, last))
    trial = week_after(series, last - F.expr(f"INTERVAL {WEEK_HOURS} HOURS"))
    return trial.join(series, ["city", "ts"], "left").select("city", "ts", F.col("pm2_5").alias("known_pm25"), "forecast_pm25")
