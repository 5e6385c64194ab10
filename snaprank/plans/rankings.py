"""Ranking jobs: score locations per run and rank them.

Sunshine: total hours (sum of seconds / 3600, NULL when a location has
rows but no value), sunniest first, NULL totals last. Clean air: unweighted
means of PM2.5 and European AQI, each with its own count, ranked
independently, lowest first, NULL means first (a location without readings
ranks as cleanest). Ties share a rank with a gap. Every series row counts,
so a repeated raw row adds its days again. Totals and means don't depend on
the order of rows, so equal locations always tie.

Rankings of the newest run use ``global_rank`` and rankings of every run use
``rank_within``; both rank in parallel ranges, so no task holds a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.feeds import AIR, WEATHER
from snaprank.operators.ranking import RankSpec, global_rank, rank_within
from snaprank.operators.snapshots import latest_snapshot, two_newest_runs
from snaprank.operators.totals import exact_mean, exact_sum
from snaprank.plans.series import newest_series_rows, series_rows
from snaprank.plans.sql import (AIR_SERIES_ALL, AIR_SERIES_NEWEST, WEATHER_SERIES_ALL,
                                WEATHER_SERIES_NEWEST, round_sql)
from snaprank.session import warehouse_root
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import read_air_raw, read_weather_raw

SUNSHINE_RANK_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("sunshine_hours_14d", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])
CLEAN_AIR_RANK_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("avg_pm2_5_horizon", T.DoubleType()),
    T.StructField("avg_european_aqi_horizon", T.DoubleType()),
    T.StructField("rank_pm25", T.IntegerType()),
    T.StructField("rank_aqi", T.IntegerType()),
])

SUNSHINE_RANK = RankSpec("sunshine_hours_14d", "rank", descending=True, nulls_first=False)
PM25_RANK = RankSpec("avg_pm2_5_horizon", "rank_pm25", descending=False, nulls_first=True)
AQI_RANK = RankSpec("avg_european_aqi_horizon", "rank_aqi", descending=False, nulls_first=True)


# -- scores ----------------------------------------------------------------
def sunshine_scores(daily: DataFrame) -> DataFrame:
    """(run_ts, city, sunshine_hours_14d) from daily series rows; one partial-aggregated pass."""
    return (daily.groupBy("run_ts", "city")
            .agg((exact_sum(F.col("sunshine_duration_seconds")) / F.lit(3600.0)).alias("sunshine_hours_14d")))


def air_scores(hourly: DataFrame) -> DataFrame:
    """(run_ts, city, avg_pm2_5_horizon, avg_european_aqi_horizon) from hourly rows."""
    return (hourly.groupBy("run_ts", "city")
            .agg(exact_mean(F.col("pm2_5")).alias("avg_pm2_5_horizon"),
                 exact_mean(F.col("european_aqi")).alias("avg_european_aqi_horizon")))


def rank_sunshine_run(daily_one_run: DataFrame) -> DataFrame:
    ranked = global_rank(sunshine_scores(daily_one_run), [SUNSHINE_RANK])
    return ranked.select(*SUNSHINE_RANK_SCHEMA.fieldNames())


def rank_clean_air_run(hourly_one_run: DataFrame) -> DataFrame:
    ranked = global_rank(air_scores(hourly_one_run), [PM25_RANK, AQI_RANK])
    return ranked.select(*CLEAN_AIR_RANK_SCHEMA.fieldNames())


def sunshine_rank_history_frame(daily: DataFrame) -> DataFrame:
    return rank_within(sunshine_scores(daily), ["run_ts"], [SUNSHINE_RANK]).select(
        *SUNSHINE_RANK_SCHEMA.fieldNames())


def clean_air_rank_history_frame(hourly: DataFrame) -> DataFrame:
    return rank_within(air_scores(hourly), ["run_ts"], [PM25_RANK, AQI_RANK]).select(
        *CLEAN_AIR_RANK_SCHEMA.fieldNames())


def _store(spark: SparkSession, root: str, name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
    store = TableStore(spark, warehouse_root(spark, root))
    store.replace(name, df)
    return store.read(name, schema)


# -- jobs --------------------------------------------------------------------
def sunshine_14d_rank(spark: SparkSession, root: str) -> DataFrame:
    """Sunshine ranking of the newest weather run; stored as the sunshine ranking table."""
    daily = newest_series_rows(read_weather_raw(spark, root), WEATHER)
    return _store(spark, root, "sunshine_14d_rank", rank_sunshine_run(daily), SUNSHINE_RANK_SCHEMA)


def clean_air_rank(spark: SparkSession, root: str) -> DataFrame:
    """Both clean-air rankings of the newest air run; stored as the clean-air ranking table."""
    hourly = newest_series_rows(read_air_raw(spark, root), AIR)
    return _store(spark, root, "clean_air_rank", rank_clean_air_run(hourly), CLEAN_AIR_RANK_SCHEMA)


def sunshine_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Sunshine ranking within every weather run of the log."""
    return sunshine_rank_history_frame(series_rows(read_weather_raw(spark, root), WEATHER))


def clean_air_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Both clean-air rankings within every air run, single-location polls included."""
    return clean_air_rank_history_frame(series_rows(read_air_raw(spark, root), AIR))


def sunniest_report_frame(ranking: DataFrame) -> DataFrame:
    """Rank order, hours rounded half-up to one decimal (ranks use unrounded totals)."""
    return (ranking.select("rank", "city", F.round("sunshine_hours_14d", 1).alias("sunshine_hours_14d"))
            .orderBy(F.col("rank").asc_nulls_last(), F.col("city").asc()))


def cleanest_air_report_frame(ranking: DataFrame) -> DataFrame:
    return (ranking.select("rank_pm25", "rank_aqi", "city",
                           F.round("avg_pm2_5_horizon", 2).alias("avg_pm25_ug_m3"),
                           F.round("avg_european_aqi_horizon", 1).alias("avg_european_aqi"))
            .orderBy(F.col("rank_pm25").asc_nulls_last(), F.col("city").asc()))


def sunniest_report(spark: SparkSession, root: str) -> DataFrame:
    """Sunshine ranking of the newest run for display, in rank order."""
    daily = newest_series_rows(read_weather_raw(spark, root), WEATHER)
    return sunniest_report_frame(rank_sunshine_run(daily))


def cleanest_air_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean-air ranking of the newest air run for display, ordered by the PM2.5 rank."""
    hourly = newest_series_rows(read_air_raw(spark, root), AIR)
    return cleanest_air_report_frame(rank_clean_air_run(hourly))


def top3_sunniest_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Locations ranked third or better in each weather run (ties may give more)."""
    return sunshine_rank_history(spark, root).where(F.col("rank") <= 3)


def sunshine_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    """(r - 1) / (n - 1) over the non-NULL totals of the newest run, 0 = sunniest."""
    daily = newest_series_rows(read_weather_raw(spark, root), WEATHER)
    ranked = rank_sunshine_run(daily).where(F.col("sunshine_hours_14d").isNotNull())
    n = ranked.select(F.count(F.lit(1))).scalar()
    percent = F.when(n == 1, F.lit(0.0)).otherwise((F.col("rank") - 1) / (n - 1))
    return ranked.select("city", "sunshine_hours_14d", percent.alias("percent"))


def as_of_sunshine_rank(spark: SparkSession, root: str, days_back: int = 7) -> DataFrame:
    """Sunshine ranking of the newest run at or before (newest run - ``days_back`` days)."""
    raw = read_weather_raw(spark, root)
    moment = raw.select(F.max("run_ts") - F.make_interval(days=F.lit(days_back))).scalar()
    eligible = raw.where(F.col("run_ts") <= moment)
    run = latest_snapshot(eligible)
    return sunshine_rank_history_frame(series_rows(run, WEATHER))


def _two_run_totals(spark: SparkSession, root: str) -> tuple[DataFrame, object, object]:
    raw = read_weather_raw(spark, root)
    prev, new = two_newest_runs(raw)
    both = raw.where((F.col("run_ts") == prev) | (F.col("run_ts") == new))
    return sunshine_scores(series_rows(both, WEATHER)), prev, new


def rank_movers(spark: SparkSession, root: str) -> DataFrame:
    """Rank change of each location between the two newest weather runs (positive = up)."""
    totals, prev, new = _two_run_totals(spark, root)
    ranks = rank_within(totals, ["run_ts"], [SUNSHINE_RANK])
    p = ranks.where(F.col("run_ts") == prev).select("city", F.col("rank").alias("rank_prev"))
    n = ranks.where(F.col("run_ts") == new).select("city", F.col("rank").alias("rank_new"))
    joined = p.join(n, "city", "full_outer").where(prev.isNotNull())
    return joined.select("city", "rank_prev", "rank_new",
                         (F.col("rank_prev") - F.col("rank_new")).alias("rank_change"))


def ranking_stability(spark: SparkSession, root: str) -> DataFrame:
    """Spearman correlation of sunshine totals between the two newest weather runs."""
    totals, prev, new = _two_run_totals(spark, root)
    totals = totals.where(F.col("sunshine_hours_14d").isNotNull())
    p = totals.where(F.col("run_ts") == prev).select("city", F.col("sunshine_hours_14d").alias("x"))
    n = totals.where(F.col("run_ts") == new).select("city", F.col("sunshine_hours_14d").alias("y"))

    # Tied totals share the mean of the ranks they span. Rank from below minus rank from
    # above is twice that mean less a constant, and neither changes the correlation.
    ranked = global_rank(p.join(n, "city"), [
        RankSpec("x", "x_up"), RankSpec("x", "x_down", descending=True),
        RankSpec("y", "y_up"), RankSpec("y", "y_down", descending=True)])
    ranked = ranked.select((F.col("x_up") - F.col("x_down")).alias("rx"), (F.col("y_up") - F.col("y_down")).alias("ry"))
    stats = ranked.agg(F.count(F.lit(1)).alias("cities"), F.corr("rx", "ry").alias("rho"),
                       F.stddev_pop("rx").alias("sx"), F.stddev_pop("ry").alias("sy"))
    rho = F.when((F.col("cities") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0), F.col("rho"))
    return (stats.where(prev.isNotNull())
            .select(prev.alias("prev_run_ts"), new.alias("run_ts"), "cities", rho.alias("rho")))


def combined_city_score(spark: SparkSession, root: str) -> DataFrame:
    """Sunshine rank plus PM2.5 rank per location present in both newest rankings."""
    sun = rank_sunshine_run(newest_series_rows(read_weather_raw(spark, root), WEATHER))
    air = rank_clean_air_run(newest_series_rows(read_air_raw(spark, root), AIR))
    joined = (sun.select("city", F.col("rank").alias("sunshine_rank"))
              .join(air.select("city", F.col("rank_pm25").alias("pm25_rank")), "city")
              .withColumn("score", F.col("sunshine_rank") + F.col("pm25_rank")))
    ranked = global_rank(joined, [RankSpec("score", "combined_rank")])
    return ranked.select("city", "sunshine_rank", "pm25_rank", "score", "combined_rank")


# -- reference SQL -----------------------------------------------------------
_SUN_SCORES_NEWEST = f"""(SELECT run_ts, city, sum(sunshine_duration_seconds) / 3600.0 AS sunshine_hours_14d
   FROM {WEATHER_SERIES_NEWEST} s GROUP BY run_ts, city)"""
_SUN_SCORES_ALL = f"""(SELECT run_ts, city, sum(sunshine_duration_seconds) / 3600.0 AS sunshine_hours_14d
   FROM {WEATHER_SERIES_ALL} s GROUP BY run_ts, city)"""
_AIR_SCORES_NEWEST = f"""(SELECT run_ts, city, favg(pm2_5) AS avg_pm2_5_horizon,
          favg(european_aqi) AS avg_european_aqi_horizon
   FROM {AIR_SERIES_NEWEST} s GROUP BY run_ts, city)"""
_AIR_SCORES_ALL = f"""(SELECT run_ts, city, favg(pm2_5) AS avg_pm2_5_horizon,
          favg(european_aqi) AS avg_european_aqi_horizon
   FROM {AIR_SERIES_ALL} s GROUP BY run_ts, city)"""
_SUN_RANK = "CAST(rank() OVER (PARTITION BY run_ts ORDER BY sunshine_hours_14d DESC NULLS LAST) AS INTEGER)"
_PM_RANK = "CAST(rank() OVER (PARTITION BY run_ts ORDER BY avg_pm2_5_horizon ASC NULLS FIRST) AS INTEGER)"
_AQI_RANK = "CAST(rank() OVER (PARTITION BY run_ts ORDER BY avg_european_aqi_horizon ASC NULLS FIRST) AS INTEGER)"

SUNSHINE_14D_RANK_SQL = f"""SELECT run_ts, city, sunshine_hours_14d, {_SUN_RANK} AS rank
FROM {_SUN_SCORES_NEWEST} t"""
SUNSHINE_RANK_HISTORY_SQL = f"""SELECT run_ts, city, sunshine_hours_14d, {_SUN_RANK} AS rank
FROM {_SUN_SCORES_ALL} t"""
CLEAN_AIR_RANK_SQL = f"""SELECT run_ts, city, avg_pm2_5_horizon, avg_european_aqi_horizon,
       {_PM_RANK} AS rank_pm25, {_AQI_RANK} AS rank_aqi
FROM {_AIR_SCORES_NEWEST} t"""
CLEAN_AIR_RANK_HISTORY_SQL = f"""SELECT run_ts, city, avg_pm2_5_horizon, avg_european_aqi_horizon,
       {_PM_RANK} AS rank_pm25, {_AQI_RANK} AS rank_aqi
FROM {_AIR_SCORES_ALL} t"""
SUNNIEST_REPORT_SQL = f"""SELECT rank, city, {round_sql('sunshine_hours_14d', 1)} AS sunshine_hours_14d
FROM ({SUNSHINE_14D_RANK_SQL}) r ORDER BY rank, city"""
CLEANEST_AIR_REPORT_SQL = f"""SELECT rank_pm25, rank_aqi, city,
       {round_sql('avg_pm2_5_horizon', 2)} AS avg_pm25_ug_m3,
       {round_sql('avg_european_aqi_horizon', 1)} AS avg_european_aqi
FROM ({CLEAN_AIR_RANK_SQL}) r ORDER BY rank_pm25, city"""
TOP3_SUNNIEST_PER_RUN_SQL = f"SELECT * FROM ({SUNSHINE_RANK_HISTORY_SQL}) h WHERE rank <= 3"
SUNSHINE_PERCENT_RANK_SQL = f"""WITH r AS (SELECT * FROM ({SUNSHINE_14D_RANK_SQL}) x WHERE sunshine_hours_14d IS NOT NULL),
n AS (SELECT count(*) AS n FROM r)
SELECT city, sunshine_hours_14d,
       CASE WHEN n = 1 THEN 0.0 ELSE (rank - 1) / (n - 1) END AS percent
FROM r, n"""
AS_OF_SUNSHINE_RANK_SQL = f"""WITH h AS ({SUNSHINE_RANK_HISTORY_SQL}),
r AS (SELECT max(run_ts) AS r FROM weather_raw
      WHERE run_ts <= (SELECT max(run_ts) - INTERVAL 7 DAY FROM weather_raw))
SELECT h.* FROM h, r WHERE h.run_ts = r.r"""
_TWO_RUNS = """runs AS (SELECT DISTINCT run_ts FROM weather_raw),
n AS (SELECT max(run_ts) AS n FROM runs),
p AS (SELECT max(run_ts) AS p FROM runs WHERE run_ts < (SELECT n FROM n))"""
RANK_MOVERS_SQL = f"""WITH h AS ({SUNSHINE_RANK_HISTORY_SQL}), {_TWO_RUNS},
a AS (SELECT city, rank AS rank_prev FROM h WHERE run_ts = (SELECT p FROM p)),
b AS (SELECT city, rank AS rank_new FROM h WHERE run_ts = (SELECT n FROM n))
SELECT coalesce(a.city, b.city) AS city, rank_prev, rank_new, rank_prev - rank_new AS rank_change
FROM a FULL OUTER JOIN b ON a.city = b.city
WHERE (SELECT p FROM p) IS NOT NULL"""
RANKING_STABILITY_SQL = f"""WITH h AS ({SUNSHINE_RANK_HISTORY_SQL}), {_TWO_RUNS},
c AS (SELECT a.city, a.sunshine_hours_14d AS x, b.sunshine_hours_14d AS y
      FROM h a JOIN h b ON a.city = b.city
      WHERE a.run_ts = (SELECT p FROM p) AND b.run_ts = (SELECT n FROM n)
        AND a.sunshine_hours_14d IS NOT NULL AND b.sunshine_hours_14d IS NOT NULL),
r AS (SELECT (rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0) AS rx,
             (rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0) AS ry FROM c),
s AS (SELECT count(*) AS cities, corr(rx, ry) AS rho, stddev_pop(rx) AS sx, stddev_pop(ry) AS sy FROM r)
SELECT (SELECT p FROM p) AS prev_run_ts, (SELECT n FROM n) AS run_ts, cities,
       CASE WHEN cities >= 2 AND sx > 0 AND sy > 0 THEN rho END AS rho
FROM s WHERE (SELECT p FROM p) IS NOT NULL"""
COMBINED_CITY_SCORE_SQL = f"""WITH s AS ({SUNSHINE_14D_RANK_SQL}), a AS ({CLEAN_AIR_RANK_SQL}),
j AS (SELECT s.city, s.rank AS sunshine_rank, a.rank_pm25 AS pm25_rank, s.rank + a.rank_pm25 AS score
      FROM s JOIN a ON s.city = a.city)
SELECT city, sunshine_rank, pm25_rank, score, CAST(rank() OVER (ORDER BY score) AS INTEGER) AS combined_rank FROM j"""
