"""Spells in the newest forecasts: sunny streaks and changes of air-quality band.

Both jobs first bring a location's rows to one value per day or hour, so
repeated rows collapse in a partial aggregate. The windows that follow hold
one location's forecast horizon each, however often it was polled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.feeds import AIR, WEATHER
from snaprank.plans.air import AQI_BANDS, aqi_band
from snaprank.plans.series import newest_series_rows
from snaprank.plans.sql import AIR_SERIES_NEWEST, WEATHER_SERIES_NEWEST
from snaprank.sources.tables import read_air_raw, read_weather_raw

SUNNY_SECONDS = 3 * 3600


def streaks_frame(daily: DataFrame, threshold: float = SUNNY_SECONDS) -> DataFrame:
    """Longest run of consecutive dates per location with sunshine above ``threshold``.

    The earliest one wins a tie. A location without a sunny date has 0 days.
    """
    days = (daily.where("date is not null").groupBy("city", "date")
            .agg(F.coalesce(F.max("sunshine_duration_seconds") > threshold, F.lit(False)).alias("sunny")))
    # Consecutive dates of one kind keep the same distance to their row number.
    number = F.row_number().over(Window.partitionBy("city", "sunny").orderBy("date"))
    streaks = (days.withColumn("streak", F.date_sub("date", number)).groupBy("city", "sunny", "streak")
               .agg(F.count(F.lit(1)).alias("days"), F.min("date").alias("first"), F.max("date").alias("last")))
    order = F.struct("days", -F.unix_date("first"), "first", "last")
    best = streaks.groupBy("city").agg(F.max(F.when(F.col("sunny"), order)).alias("best"))
    return best.select("city", F.coalesce("best.days", F.lit(0)).cast("int").alias("streak_days"),
                       F.col("best.first").alias("start_date"), F.col("best.last").alias("end_date"))


def sunshine_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest sunny streak of each location in the newest weather run."""
    return streaks_frame(newest_series_rows(read_weather_raw(spark, root), WEATHER))


def transitions_frame(hourly: DataFrame) -> DataFrame:
    """Hours whose AQI band differs from that of the location's last hour with a value."""
    hours = (hourly.where("ts is not null and european_aqi is not null").groupBy("city", "ts")
             .agg(aqi_band(F.max("european_aqi")).alias("band_after")))
    before = F.lag("band_after").over(Window.partitionBy("city").orderBy("ts"))
    return (hours.withColumn("band_before", before).where("band_before != band_after")
            .select("city", "ts", "band_before", "band_after"))


def aqi_band_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the forecast air-quality band per location in the newest air run."""
    return transitions_frame(newest_series_rows(read_air_raw(spark, root), AIR))


# -- reference SQL -------------------------------------------------------------
SUNSHINE_STREAKS_SQL = f"""WITH d AS (SELECT city, date, max(sunshine_duration_seconds) > {SUNNY_SECONDS} AS sunny
  FROM {WEATHER_SERIES_NEWEST} s WHERE date IS NOT NULL GROUP BY city, date),
i AS (SELECT city, date, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS streak
  FROM d WHERE sunny),
s AS (SELECT city, count(*) AS days, min(date) AS a, max(date) AS b FROM i GROUP BY city, streak),
k AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY days DESC, a) AS place FROM s)
SELECT c.city, CAST(coalesce(k.days, 0) AS INTEGER) AS streak_days, k.a AS start_date, k.b AS end_date
FROM (SELECT DISTINCT city FROM d) c LEFT JOIN k ON c.city IS NOT DISTINCT FROM k.city AND k.place = 1"""
_BAND_CASE = " ".join(f"WHEN v >= {low} THEN '{name}'" for low, name in reversed(AQI_BANDS[1:]))
AQI_BAND_TRANSITIONS_SQL = f"""WITH h AS (SELECT city, ts, max(european_aqi) AS v FROM {AIR_SERIES_NEWEST} s
  WHERE ts IS NOT NULL AND european_aqi IS NOT NULL GROUP BY city, ts),
b AS (SELECT city, ts, CASE {_BAND_CASE} ELSE 'good' END AS band_after FROM h),
l AS (SELECT city, ts, lag(band_after) OVER (PARTITION BY city ORDER BY ts) AS band_before, band_after FROM b)
SELECT * FROM l WHERE band_before <> band_after"""
