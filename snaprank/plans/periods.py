"""Locations and PM2.5 levels over periods of any length, from daily summaries.

Each day of runs is reduced to one small row: a sketch of the distinct
locations, a sketch of the PM2.5 readings, and their number. Sketches merge,
so any period is answered from its days' rows without reading the log again,
and a new run changes the row of its own day only. The size of a row is
bounded however many rows its day has. Distinct counts are off by less than
1 % as a rule, and quantiles by less than half a per cent of the ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.feeds import AIR
from snaprank.plans.series import run_date_partition, series_rows
from snaprank.session import warehouse_root
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import read_air_raw

CITY_SKETCH = 14       # 2^14 registers
READING_SKETCH = 1000  # items kept at the top level
SPANS = (1, 7, 28)
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SUMMARY_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("cities", T.BinaryType()),
    T.StructField("readings", T.LongType()),
    T.StructField("pm25", T.BinaryType()),
])


def daily_summaries(raw: DataFrame) -> DataFrame:
    """One row per UTC day of runs: sketches of locations and PM2.5, number of readings."""
    cities = run_date_partition(raw.select("run_ts", "city")).groupBy("run_date").agg(
        F.hll_sketch_agg("city", F.lit(CITY_SKETCH)).alias("cities"))
    pm25 = run_date_partition(series_rows(raw, AIR).where("pm2_5 is not null")).groupBy("run_date").agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("pm2_5", F.lit(READING_SKETCH)).alias("pm25"))
    return cities.join(pm25, "run_date", "left").select("run_date", "cities", F.coalesce("readings", F.lit(0)).alias("readings"), "pm25")


def period_summaries(days: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For each day and span, what the days of the span that end with it add up to."""
    ends = days.select(F.col("run_date").alias("last_day"))
    covered = (days.select("*", F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
               .select("*", F.explode(F.sequence(F.lit(0), F.col("span_days") - 1)).alias("later"))
               .withColumn("last_day", F.date_add("run_date", F.col("later"))))
    merged = (covered.join(ends, "last_day", "left_semi").groupBy("last_day", "span_days")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("cities"), F.sum("readings").alias("readings"),
                   F.kll_merge_agg_double("pm25").alias("pm25")))
    quantiles = (F.when(F.col("readings") > 0, F.kll_sketch_get_quantile_double("pm25", F.lit(share))).alias(name)
                 for name, share in SHARES.items())
    return merged.select("last_day", "span_days", "cities", "readings", *quantiles)


def air_period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries; answer one day, one week and four weeks up to each day."""
    store = TableStore(spark, warehouse_root(spark, root))
    store.replace("air_daily_summaries", daily_summaries(read_air_raw(spark, root)))
    return period_summaries(store.read("air_daily_summaries", SUMMARY_SCHEMA))
