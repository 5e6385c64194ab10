"""Air-quality analytics over the hourly series, and sunshine beside PM2.5.

Daily summaries, AQI bands, threshold exceedance, trailing means, peaks,
hour-of-day profiles, quantiles, grid cells with roll-ups, and the true UTC
instant of each wall-clock hour. Grouping keys always include the location
and a time bucket, and aggregates are algebraic (count, sum, min, max of
structs) or mergeable sketches, so partial aggregation absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.feeds import AIR, WEATHER
from snaprank.functions.zones import (instant_from_utc_wall_clock, local_to_utc_candidates,
                                      ntz_seconds, shows)
from snaprank.operators.snapshots import latest_snapshot
from snaprank.plans.series import newest_series_rows, series_rows
from snaprank.functions.payload import expand_series
from snaprank.plans.sql import AIR_SERIES_ALL, AIR_SERIES_NEWEST, WEATHER_SERIES_NEWEST, series_cte
from snaprank.sources.tables import read_air_raw, read_weather_raw

# European AQI bands: lower bounds, in increasing order.
AQI_BANDS = [(0, "good"), (20, "fair"), (40, "moderate"), (60, "poor"),
             (80, "very_poor"), (100, "extremely_poor")]


def _newest_hourly(spark: SparkSession, root: str) -> DataFrame:
    return newest_series_rows(read_air_raw(spark, root), AIR)


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))


def daily_summary_frame(hourly: DataFrame) -> DataFrame:
    return _timed(hourly).groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("pm2_5").alias("pm25_mean"),
        F.max("pm2_5").alias("pm25_max"), F.max("european_aqi").alias("aqi_max"))


def air_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily PM2.5 mean and maximum and AQI maximum per location, newest air run."""
    return daily_summary_frame(_newest_hourly(spark, root))


def aqi_band(v) -> F.Column:
    expr = F.when(v.isNull(), F.lit("unknown"))
    for lower, name in reversed(AQI_BANDS[1:]):
        expr = expr.when(v >= lower, F.lit(name))
    return expr.otherwise(F.lit(AQI_BANDS[0][1]))


def aqi_band_hours(spark: SparkSession, root: str) -> DataFrame:
    """Forecast hours per European AQI band and location, newest air run."""
    rows = _newest_hourly(spark, root).withColumn("band", aqi_band(F.col("european_aqi")))
    return rows.groupBy("city", "band").agg(F.count(F.lit(1)).alias("hours"))


def pm25_exceedance_hours(spark: SparkSession, root: str, threshold: float = 15.0) -> DataFrame:
    """Hours above a PM2.5 threshold and their share of hours with a value."""
    rows = _newest_hourly(spark, root)
    agg = rows.groupBy("city").agg(
        F.count("pm2_5").alias("valid_hours"),
        F.count(F.when(F.col("pm2_5") > threshold, 1)).alias("exceed_hours"))
    share = F.when(F.col("valid_hours") > 0, F.col("exceed_hours") / F.col("valid_hours"))
    return agg.withColumn("share", share)


def rolling_pm25_24h(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-hour mean of PM2.5 per location (frame (ts - 24 h, ts], peers included)."""
    rows = _newest_hourly(spark, root).where(F.col("ts").isNotNull()).withColumn(
        "_sec", ntz_seconds(F.col("ts")))
    w = Window.partitionBy("run_ts", "city").orderBy("_sec").rangeBetween(-86399, 0)
    return rows.select("run_ts", "city", "ts", "pm2_5", F.avg("pm2_5").over(w).alias("pm25_24h"))


def daily_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hour of highest PM2.5 per location and day (earliest on ties)."""
    rows = _timed(_newest_hourly(spark, root)).where(F.col("pm2_5").isNotNull())
    best = F.min(F.struct((-F.col("pm2_5")).alias("neg"), F.col("ts").alias("ts")))
    agg = rows.groupBy("city", "day").agg(best.alias("_b"))
    return agg.select("city", "day", F.col("_b.ts").alias("peak_ts"),
                      (-F.col("_b.neg")).alias("peak_pm25"))


def cleanest_day_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Day with the lowest mean PM2.5 per location (earliest on ties)."""
    days = daily_summary_frame(_newest_hourly(spark, root)).where(F.col("pm25_mean").isNotNull())
    agg = days.groupBy("city").agg(F.min(F.struct("pm25_mean", "day")).alias("_b"))
    return agg.select("city", F.col("_b.day").alias("day"), F.col("_b.pm25_mean").alias("pm25_mean"))


def pm25_hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean PM2.5 per location and wall-clock hour of day over every air run."""
    rows = series_rows(read_air_raw(spark, root), AIR).where(F.col("ts").isNotNull())
    return rows.groupBy("city", F.hour("ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("pm2_5").alias("pm25_mean"))


def approx_pm25_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate PM2.5 median, p90 and p99 per location over every air run.

    ``percentile_approx`` merges per-partition sketches, so a hot location is
    summarised in parallel; with ``accuracy`` 10000 the rank error is at most
    n / 10000.
    """
    rows = series_rows(read_air_raw(spark, root), AIR).where(F.col("pm2_5").isNotNull())
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pm2_5", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("city", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def air_hourly_utc(spark: SparkSession, root: str) -> DataFrame:
    """Each hourly row of the newest air run with its true UTC instant.

    A wall-clock hour that occurs twice (autumn) takes the summer offset at
    its first position in the payload and the winter offset after; an hour
    that never occurs (spring) gets NULL.
    """
    zone = AIR.zone

    def first_pos(time, t, i):
        return F.array_position(time, t) - 1

    raw = latest_snapshot(read_air_raw(spark, root))
    rows = expand_series(raw, AIR, slot_extras={"first_pos": first_pos}, position=True)
    rows = rows.where(F.col("ts").isNotNull())
    early, late = local_to_utc_candidates(F.col("ts"), zone)
    early_ok, late_ok = shows(early, zone, F.col("ts")), shows(late, zone, F.col("ts"))
    repeat = F.col("pos") > F.col("first_pos")
    utc = (F.when(early_ok & late_ok & (early != late),
                  F.when(repeat, late).otherwise(early))
           .when(early_ok, early).when(late_ok, late))
    return rows.select("run_ts", "city", "ts", instant_from_utc_wall_clock(utc).alias("ts_utc"),
                       "pm2_5", "european_aqi")


def _sunshine_air_days(spark: SparkSession, root: str) -> DataFrame:
    daily = newest_series_rows(read_weather_raw(spark, root), WEATHER).where(F.col("date").isNotNull())
    s = daily.groupBy("city", "date").agg(
        (F.sum("sunshine_duration_seconds") / F.lit(3600.0)).alias("sunshine_hours"))
    a = _timed(_newest_hourly(spark, root)).groupBy("city", F.col("day").alias("date")).agg(
        F.avg("pm2_5").alias("pm25_mean"))
    return s.join(a, ["city", "date"])


def sunshine_air_daily_join(spark: SparkSession, root: str) -> DataFrame:
    """Sunshine hours and mean PM2.5 side by side per location and day, newest runs."""
    return _sunshine_air_days(spark, root).select("city", "date", "sunshine_hours", "pm25_mean")


def sunshine_pm25_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of daily sunshine and daily mean PM2.5 per location."""
    pairs = _sunshine_air_days(spark, root).where(
        F.col("sunshine_hours").isNotNull() & F.col("pm25_mean").isNotNull())
    agg = pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("pairs"), F.corr("sunshine_hours", "pm25_mean").alias("_c"),
        F.stddev_pop("sunshine_hours").alias("_sx"), F.stddev_pop("pm25_mean").alias("_sy"))
    corr = F.when((F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_c"))
    return agg.select("city", "pairs", corr.alias("corr"))


def sunshine_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Running total of sunshine hours per location through the days of the newest run."""
    daily = newest_series_rows(read_weather_raw(spark, root), WEATHER).where(F.col("date").isNotNull())
    w = Window.partitionBy("run_ts", "city").orderBy("date").rangeBetween(Window.unboundedPreceding, 0)
    return daily.select("run_ts", "city", "date", "sunshine_duration_seconds",
                        (F.sum("sunshine_duration_seconds").over(w) / F.lit(3600.0)).alias("cumulative_hours"))


def _grid_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = latest_snapshot(read_air_raw(spark, root))
    rows = expand_series(raw, AIR, keep=("run_ts", "city", "lat", "lon"))
    return rows.withColumn("cell_lat", F.floor("lat").cast("int")).withColumn(
        "cell_lon", F.floor("lon").cast("int"))


def geo_grid_air(spark: SparkSession, root: str) -> DataFrame:
    """Mean PM2.5, locations and hours per one-degree cell in the newest air run."""
    return _grid_rows(spark, root).groupBy("cell_lat", "cell_lon").agg(
        F.count_distinct("city").alias("cities"), F.count(F.lit(1)).alias("hours"),
        F.avg("pm2_5").alias("pm25_mean"))


def air_rollup_grid_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean PM2.5 by cell and day with subtotals per cell and a grand total."""
    rows = _timed(_grid_rows(spark, root))
    agg = rows.groupingSets([["cell_lat", "cell_lon", "day"], ["cell_lat", "cell_lon"], []],
                            "cell_lat", "cell_lon", "day").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("pm2_5").alias("pm25_mean"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "cell_day").when(F.col("_g") == 1, "cell").otherwise("all")
    return agg.select(level.alias("level"), "cell_lat", "cell_lon", "day", "hours", "pm25_mean")


# -- reference SQL -------------------------------------------------------------
_NEWEST_TIMED = f"(SELECT *, CAST(ts AS DATE) AS day FROM {AIR_SERIES_NEWEST} s WHERE ts IS NOT NULL)"
AIR_DAILY_SUMMARY_SQL = f"""SELECT city, day, count(*) AS hours, avg(pm2_5) AS pm25_mean,
       max(pm2_5) AS pm25_max, max(european_aqi) AS aqi_max
FROM {_NEWEST_TIMED} t GROUP BY city, day"""
AQI_BAND_HOURS_SQL = f"""SELECT city, CASE WHEN european_aqi IS NULL THEN 'unknown'
  WHEN european_aqi >= 100 THEN 'extremely_poor' WHEN european_aqi >= 80 THEN 'very_poor'
  WHEN european_aqi >= 60 THEN 'poor' WHEN european_aqi >= 40 THEN 'moderate'
  WHEN european_aqi >= 20 THEN 'fair' ELSE 'good' END AS band, count(*) AS hours
FROM {AIR_SERIES_NEWEST} s GROUP BY ALL"""
PM25_EXCEEDANCE_HOURS_SQL = f"""SELECT city, count(pm2_5) AS valid_hours,
       count(*) FILTER (WHERE pm2_5 > 15.0) AS exceed_hours,
       CASE WHEN count(pm2_5) > 0 THEN (count(*) FILTER (WHERE pm2_5 > 15.0)) / count(pm2_5) END AS share
FROM {AIR_SERIES_NEWEST} s GROUP BY city"""
ROLLING_PM25_24H_SQL = f"""SELECT run_ts, city, ts, pm2_5,
       avg(pm2_5) OVER (PARTITION BY city ORDER BY ts
                        RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW) AS pm25_24h
FROM {AIR_SERIES_NEWEST} s WHERE ts IS NOT NULL"""
DAILY_PEAK_HOUR_SQL = f"""SELECT city, day, min(ts) FILTER (WHERE pm2_5 = mx) AS peak_ts, any_value(mx) AS peak_pm25
FROM (SELECT *, max(pm2_5) OVER (PARTITION BY city, day) AS mx FROM {_NEWEST_TIMED} t WHERE pm2_5 IS NOT NULL) x
GROUP BY city, day"""
CLEANEST_DAY_PER_CITY_SQL = f"""SELECT city, min(day) FILTER (WHERE pm25_mean = mn) AS day, any_value(mn) AS pm25_mean
FROM (SELECT *, min(pm25_mean) OVER (PARTITION BY city) AS mn
      FROM ({AIR_DAILY_SUMMARY_SQL}) d WHERE pm25_mean IS NOT NULL) x GROUP BY city"""
PM25_HOUR_OF_DAY_PROFILE_SQL = f"""SELECT city, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS "rows",
       avg(pm2_5) AS pm25_mean
FROM {AIR_SERIES_ALL} s WHERE ts IS NOT NULL GROUP BY ALL"""
SUNSHINE_AIR_DAILY_JOIN_SQL = f"""WITH s AS (SELECT city, date, sum(sunshine_duration_seconds) / 3600.0 AS sunshine_hours
  FROM {WEATHER_SERIES_NEWEST} w WHERE date IS NOT NULL GROUP BY ALL),
a AS (SELECT city, day AS date, avg(pm2_5) AS pm25_mean FROM {_NEWEST_TIMED} t GROUP BY ALL)
SELECT s.city, s.date, sunshine_hours, pm25_mean FROM s JOIN a ON s.city = a.city AND s.date = a.date"""
SUNSHINE_PM25_CORRELATION_SQL = f"""SELECT city, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND stddev_pop(sunshine_hours) > 0 AND stddev_pop(pm25_mean) > 0
       THEN corr(sunshine_hours, pm25_mean) END AS corr
FROM ({SUNSHINE_AIR_DAILY_JOIN_SQL}) j WHERE sunshine_hours IS NOT NULL AND pm25_mean IS NOT NULL GROUP BY city"""
SUNSHINE_CUMULATIVE_SQL = f"""SELECT run_ts, city, date, sunshine_duration_seconds,
  sum(sunshine_duration_seconds) OVER (PARTITION BY city ORDER BY date
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 3600.0 AS cumulative_hours
FROM {WEATHER_SERIES_NEWEST} w WHERE date IS NOT NULL"""
_GRID = f"""(SELECT *, CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon
   FROM {series_cte(AIR, 'air_raw', "WHERE run_ts = (SELECT max(run_ts) FROM air_raw)", ', lat, lon')} s)"""
GEO_GRID_AIR_SQL = f"""SELECT cell_lat, cell_lon, count(DISTINCT city) AS cities, count(*) AS hours,
       avg(pm2_5) AS pm25_mean FROM {_GRID} g GROUP BY ALL"""
AIR_ROLLUP_GRID_DAY_SQL = f"""WITH g AS (SELECT *, CAST(ts AS DATE) AS day FROM {_GRID} x WHERE ts IS NOT NULL)
SELECT 'cell_day' AS level, cell_lat, cell_lon, day, count(*) AS hours, avg(pm2_5) AS pm25_mean FROM g GROUP BY ALL
UNION ALL SELECT 'cell', cell_lat, cell_lon, NULL, count(*), avg(pm2_5) FROM g GROUP BY cell_lat, cell_lon
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), avg(pm2_5) FROM g"""


def _oslo_utc_sql(ts: str) -> str:
    """EU rule: summer time from the last Sunday of March to the last Sunday of October, 01:00 UTC."""
    y = f"year({ts})"
    mar = f"(make_date({y}, 3, 31) - CAST(dayofweek(make_date({y}, 3, 31)) AS INTEGER))"
    oct_ = f"(make_date({y}, 10, 31) - CAST(dayofweek(make_date({y}, 10, 31)) AS INTEGER))"
    start = f"(CAST({mar} AS TIMESTAMP) + INTERVAL 1 HOUR)"
    end = f"(CAST({oct_} AS TIMESTAMP) + INTERVAL 1 HOUR)"
    s_utc = f"({ts} - INTERVAL 2 HOUR)"
    w_utc = f"({ts} - INTERVAL 1 HOUR)"
    s_ok = f"({s_utc} >= {start} AND {s_utc} < {end})"
    w_ok = f"NOT ({w_utc} >= {start} AND {w_utc} < {end})"
    return (f"CASE WHEN {s_ok} AND {w_ok} THEN (CASE WHEN pos > first_pos THEN {w_utc} ELSE {s_utc} END) "
            f"WHEN {s_ok} THEN {s_utc} WHEN {w_ok} THEN {w_utc} END")


AIR_HOURLY_UTC_SQL = f"""WITH s AS (SELECT *, min(pos) OVER (PARTITION BY rid, ts) AS first_pos
  FROM {series_cte(AIR, "(SELECT *, row_number() OVER () AS rid FROM air_raw WHERE run_ts = (SELECT max(run_ts) FROM air_raw))", extra=', rid')} x
  WHERE ts IS NOT NULL)
SELECT run_ts, city, ts, timezone('UTC', {_oslo_utc_sql('ts')}) AS ts_utc, pm2_5, european_aqi FROM s"""
