"""Audits of the raw logs and the series.

They count what arrived per feed and run, spot repeated and conflicting
copies, partial runs, gaps in the schedule and locations that come and go.
All work is grouping with map-side partial aggregation, so a location
polled far more often than the rest (a hot key) only adds rows to a
partial aggregate, never to a single task. Window functions run only over
the distinct runs or days of a log, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.feeds import AIR, WEATHER, Feed
from snaprank.functions.payload import parse_payload, parse_time
from snaprank.operators.ranking import RankSpec, global_rank
from snaprank.operators.snapshots import latest_snapshot
from snaprank.plans.series import newest_series_rows
from snaprank.plans.sql import AIR_SERIES_NEWEST, WEATHER_SERIES_NEWEST, series_cte
from snaprank.sources.tables import RAW_COLUMNS, read_air_raw, read_raw, read_weather_raw

FEED_LIST = (WEATHER, AIR)
ROW_KEYS = [c for c in RAW_COLUMNS if c != "payload_json"]


def both_logs(spark: SparkSession, root: str, columns=RAW_COLUMNS) -> DataFrame:
    """Both raw logs stacked, with ``feed`` = 'weather' or 'air_quality' first."""
    parts = [read_raw(spark, root, f.name).select(F.lit(f.name).alias("feed"), *columns)
             for f in FEED_LIST]
    return parts[0].unionByName(parts[1])


def with_block(raw: DataFrame, feed: Feed, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``_block``, the parsed series block, in its own projection.

    Parsing in a projection of its own makes every payload parse once;
    expressions over ``_block`` (including per-element lambdas) then read the
    parsed struct instead of parsing again.
    """
    return raw.select(*keep, parse_payload(feed).getField(feed.block).alias("_block"))


def slot_counts(feed: Feed, block: Column | str = "_block") -> tuple[Column, Column]:
    """(slots, filled) of one parsed block without exploding it.

    slots = elements of the time array (0 when the payload gives no series);
    filled = slots whose time parsed and whose every metric is non-NULL.
    """
    block = F.col(block) if isinstance(block, str) else block
    time = block.getField("time")
    slots = F.coalesce(F.size(time), F.lit(0))

    def full(t: Column, i: Column) -> Column:
        ok = parse_time(t, feed).isNotNull()
        for m in feed.metrics:
            ok = ok & F.get(block.getField(m), i).isNotNull()
        return F.when(ok, 1).otherwise(0)

    filled = F.coalesce(F.aggregate(F.transform(time, full), F.lit(0), lambda a, x: a + x), F.lit(0))
    return slots, filled


def per_feed(spark: SparkSession, root: str, build) -> DataFrame:
    """Apply ``build(raw, feed)`` to each feed's log and stack the results."""
    parts = [build(read_raw(spark, root, f.name), f) for f in FEED_LIST]
    return parts[0].unionByName(parts[1])


# -- jobs ------------------------------------------------------------------
def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and newest run of each raw log over all runs; an empty log gives no row."""
    runs = both_logs(spark, root, ["run_ts"]).withColumnRenamed("feed", "source")
    return runs.groupBy("source").agg(F.count(F.lit(1)).alias("row_count"),
                                      F.max("run_ts").alias("latest_run_ts"))


def coverage_frame(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    def one(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.lit(label).alias("tbl"), F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("city").alias("cities"))
    return one(daily, "weather_daily").unionByName(one(hourly, "air_hourly"))


def coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Series rows and distinct locations of the newest run; always two rows."""
    daily = newest_series_rows(read_weather_raw(spark, root), WEATHER)
    hourly = newest_series_rows(read_air_raw(spark, root), AIR)
    return coverage_frame(daily, hourly)


def _payload_digest() -> Column:
    """SHA-256 of the payload: tells payloads apart without shuffling their text."""
    return F.sha2("payload_json", 256).alias("payload_digest")


def _distinct_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Distinct rows with their number of copies."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "feed", F.lit(feed.name))


def run_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows, locations, repeated rows and usable rows per feed and run."""
    def build(raw: DataFrame, feed: Feed) -> DataFrame:
        slots, _ = slot_counts(feed)
        rows = (with_block(raw, feed, [*ROW_KEYS, _payload_digest()])
                .withColumn("usable", slots > 0).drop("_block"))
        return _distinct_rows(rows, feed).groupBy("feed", "run_ts").agg(
            F.sum("copies").alias("raw_rows"),
            F.count_distinct("city").alias("cities"),
            (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
            F.sum(F.when(F.col("usable"), F.col("copies")).otherwise(0)).alias("usable_rows"))
    return per_feed(spark, root, build)


def duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """(run, location) pairs stored more than once: exact repeats or conflicting copies."""
    def build(raw: DataFrame, feed: Feed) -> DataFrame:
        rows = raw.select(*ROW_KEYS, _payload_digest())
        pairs = _distinct_rows(rows, feed).groupBy("feed", "run_ts", "city").agg(
            F.sum("copies").alias("copies"),
            F.count_distinct("payload_digest").alias("distinct_payloads"),
            F.count(F.lit(1)).alias("distinct_rows"))
        kind = F.when(F.col("distinct_rows") == 1, "exact").otherwise("conflicting")
        return pairs.where(F.col("copies") > 1).select(
            "feed", "run_ts", "city", "copies", "distinct_payloads", kind.alias("kind"))
    return per_feed(spark, root, build)


def series_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, series slots and fully filled slots per feed, run and location."""
    def build(raw: DataFrame, feed: Feed) -> DataFrame:
        slots, filled = slot_counts(feed)
        per_row = with_block(raw, feed, ["run_ts", "city"]).select(
            "run_ts", "city", slots.alias("slots"), filled.alias("filled"))
        agg = per_row.groupBy("run_ts", "city").agg(
            F.count(F.lit(1)).alias("raw_rows"), F.sum("slots").alias("slots"),
            F.sum("filled").alias("filled"))
        return agg.select(F.lit(feed.name).alias("feed"), "run_ts", "city", "raw_rows",
                          "slots", "filled",
                          ((F.col("slots") > 0) & (F.col("filled") == F.col("slots"))).alias("complete"))
    return per_feed(spark, root, build)


def feed_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Locations in the newest run of one feed but not of the other."""
    w = latest_snapshot(read_weather_raw(spark, root)).select("city").distinct().withColumn("w", F.lit(True))
    a = latest_snapshot(read_air_raw(spark, root)).select("city").distinct().withColumn("a", F.lit(True))
    j = w.join(a, "city", "full_outer")
    return (j.select("city", F.coalesce("w", F.lit(False)).alias("in_weather"),
                     F.coalesce("a", F.lit(False)).alias("in_air"))
            .where(F.col("in_weather") != F.col("in_air")))


def _runs_with_previous(raw: DataFrame) -> DataFrame:
    """Distinct runs of one log with the run before each.

    Runs are put in order day by day. Only the last run of each day takes part
    in the one window over all days, which gives a day's first run the one before it.
    """
    runs = raw.where("run_ts is not null").select("run_ts", F.to_date("run_ts").alias("day")).distinct()
    days = runs.groupBy("day").agg(F.max("run_ts").alias("last")).select(
        "day", F.lag("last").over(Window.orderBy("day")).alias("day_before"))
    same_day = F.lag("run_ts").over(Window.partitionBy("day").orderBy("run_ts"))
    return runs.withColumn("same_day", same_day).join(days, "day").select(
        "run_ts", F.coalesce("same_day", "day_before").alias("prev_run_ts"))


def run_cadence_gaps(spark: SparkSession, root: str, max_gap_seconds: int = 23400) -> DataFrame:
    """Consecutive runs of a log more than ``max_gap_seconds`` apart."""
    def build(raw: DataFrame, feed: Feed) -> DataFrame:
        runs = _runs_with_previous(raw)
        gap = F.unix_seconds("run_ts") - F.unix_seconds("prev_run_ts")
        return runs.select(F.lit(feed.name).alias("feed"), "prev_run_ts", "run_ts",
                           gap.alias("gap_seconds")).where(F.col("gap_seconds") > max_gap_seconds)
    return per_feed(spark, root, build)


def run_city_churn(spark: SparkSession, root: str) -> DataFrame:
    """Locations added to or dropped from each weather run against the run before it."""
    raw = read_weather_raw(spark, root)
    present = raw.select("run_ts", "city").distinct()
    runs = _runs_with_previous(raw).where(F.col("prev_run_ts").isNotNull())
    cur = present.join(runs, "run_ts")
    before = present.select(F.col("run_ts").alias("prev_run_ts"), "city")
    added = cur.join(before, ["prev_run_ts", "city"], "left_anti").withColumn("change", F.lit("added"))
    prev = present.withColumnRenamed("run_ts", "prev_run_ts").join(runs, "prev_run_ts")
    dropped = prev.join(present, ["run_ts", "city"], "left_anti").withColumn("change", F.lit("dropped"))
    cols = ["run_ts", "prev_run_ts", "city", "change"]
    return added.select(*cols).unionByName(dropped.select(*cols))


def city_run_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weather runs missing a location between its first and last appearance."""
    raw = read_weather_raw(spark, root)
    runs = global_rank(raw.select("run_ts", F.unix_micros("run_ts").alias("at")).distinct(), [RankSpec("at", "idx")]).drop("at")
    seen = raw.select("city", "run_ts").distinct().join(runs, "run_ts")
    prev_idx = F.lag("idx").over(Window.partitionBy("city").orderBy("idx"))
    gaps = (seen.select("city", "idx", prev_idx.alias("prev_idx"))
            .where(F.col("idx") - F.col("prev_idx") > 1)
            .select("city", F.explode(F.sequence(F.col("prev_idx") + 1, F.col("idx") - 1)).alias("idx")))
    return gaps.join(runs, "idx").select("city", "run_ts")


def approx_distinct_cities_per_run(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct locations per feed and run.

    A relative standard deviation of 1% keeps every estimate well within 5%
    of the exact count (small runs are counted exactly by the sketch).
    """
    logs = both_logs(spark, root, ["run_ts", "city"])
    return logs.groupBy("feed", "run_ts").agg(F.approx_count_distinct("city", rsd).alias("approx_cities"))


def approx_heavy_cities(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of all air log rows.

    Row counts per location are exact: a grouped count is combined on the
    map side, so the hot location costs no more than any other key, and the
    result meets any error bound an approximate sketch would.
    """
    raw = read_air_raw(spark, root).select("city")
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.groupBy("city").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(share))


# -- reference SQL -------------------------------------------------------------
_BOTH = """(SELECT 'weather' AS feed, * FROM weather_raw
   UNION ALL SELECT 'air_quality' AS feed, * FROM air_raw)"""
INGEST_AUDIT_SQL = """SELECT source, count(*) AS row_count, max(run_ts) AS latest_run_ts FROM (
  SELECT 'weather' AS source, run_ts FROM weather_raw
  UNION ALL SELECT 'air_quality' AS source, run_ts FROM air_raw) u GROUP BY source"""
COVERAGE_AUDIT_SQL = f"""SELECT 'weather_daily' AS tbl, count(*) AS "rows", count(DISTINCT city) AS cities
FROM {WEATHER_SERIES_NEWEST} w
UNION ALL
SELECT 'air_hourly', count(*), count(DISTINCT city) FROM {AIR_SERIES_NEWEST} a"""


def _usable_sql(feed: Feed, table: str) -> str:
    ided = f"(SELECT *, row_number() OVER () AS rid FROM {table})"
    return f"""(SELECT run_ts, count(DISTINCT rid) AS usable_rows
   FROM {series_cte(feed, ided, extra=', rid')} s GROUP BY run_ts)"""


def _inventory_sql(feed: Feed, table: str) -> str:
    return f"""SELECT '{feed.name}' AS feed, r.run_ts, r.raw_rows, r.cities, r.raw_rows - r.distinct_rows AS repeated_rows,
       coalesce(u.usable_rows, 0) AS usable_rows
FROM (SELECT run_ts, count(*) AS raw_rows, count(DISTINCT city) AS cities,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} d WHERE d.run_ts = t.run_ts)) AS distinct_rows
      FROM {table} t GROUP BY run_ts) r
LEFT JOIN {_usable_sql(feed, table)} u ON r.run_ts = u.run_ts"""


RUN_INVENTORY_SQL = f"""{_inventory_sql(WEATHER, 'weather_raw')}
UNION ALL
{_inventory_sql(AIR, 'air_raw')}"""
DUPLICATE_SNAPSHOTS_SQL = f"""WITH b AS {_BOTH},
d AS (SELECT feed, run_ts, city, count(*) AS n FROM (SELECT DISTINCT * FROM b) x GROUP BY ALL)
SELECT b.feed, b.run_ts, b.city, count(*) AS copies, count(DISTINCT payload_json) AS distinct_payloads,
       CASE WHEN any_value(d.n) = 1 THEN 'exact' ELSE 'conflicting' END AS kind
FROM b JOIN d ON b.feed = d.feed AND b.run_ts = d.run_ts AND b.city = d.city
GROUP BY b.feed, b.run_ts, b.city HAVING count(*) > 1"""


def _completeness_sql(feed: Feed, table: str) -> str:
    metrics_ok = " AND ".join(f"s.{c} IS NOT NULL" for c in
                              ("sunshine_duration_seconds",) if feed is WEATHER) if feed is WEATHER \
        else "s.pm2_5 IS NOT NULL AND s.european_aqi IS NOT NULL"
    return f"""SELECT '{feed.name}' AS feed, r.run_ts, r.city, r.raw_rows,
       coalesce(s.slots, 0) AS slots, coalesce(s.filled, 0) AS filled,
       coalesce(s.slots, 0) > 0 AND coalesce(s.filled, 0) = coalesce(s.slots, 0) AS complete
FROM (SELECT run_ts, city, count(*) AS raw_rows FROM {table} GROUP BY ALL) r
LEFT JOIN (SELECT run_ts, city, count(*) AS slots,
                  count(*) FILTER (WHERE s.{feed.time_column} IS NOT NULL AND {metrics_ok}) AS filled
           FROM {series_cte(feed, table)} s GROUP BY ALL) s
  ON r.run_ts = s.run_ts AND r.city = s.city"""


SERIES_COMPLETENESS_SQL = f"""{_completeness_sql(WEATHER, 'weather_raw')}
UNION ALL
{_completeness_sql(AIR, 'air_raw')}"""
FEED_ALIGNMENT_SQL = """WITH w AS (SELECT DISTINCT city FROM weather_raw WHERE run_ts = (SELECT max(run_ts) FROM weather_raw)),
a AS (SELECT DISTINCT city FROM air_raw WHERE run_ts = (SELECT max(run_ts) FROM air_raw))
SELECT coalesce(w.city, a.city) AS city, w.city IS NOT NULL AS in_weather, a.city IS NOT NULL AS in_air
FROM w FULL OUTER JOIN a ON w.city = a.city WHERE w.city IS NULL OR a.city IS NULL"""
RUN_CADENCE_GAPS_SQL = """WITH r AS (
  SELECT 'weather' AS feed, run_ts FROM (SELECT DISTINCT run_ts FROM weather_raw)
  UNION ALL SELECT 'air_quality', run_ts FROM (SELECT DISTINCT run_ts FROM air_raw)),
l AS (SELECT feed, lag(run_ts) OVER (PARTITION BY feed ORDER BY run_ts) AS prev_run_ts, run_ts FROM r)
SELECT feed, prev_run_ts, run_ts, CAST(epoch(run_ts) - epoch(prev_run_ts) AS BIGINT) AS gap_seconds
FROM l WHERE epoch(run_ts) - epoch(prev_run_ts) > 23400"""
RUN_CITY_CHURN_SQL = """WITH p AS (SELECT DISTINCT run_ts, city FROM weather_raw),
r AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS prev_run_ts FROM (SELECT DISTINCT run_ts FROM weather_raw))
SELECT r.run_ts, r.prev_run_ts, p.city, 'added' AS change FROM r JOIN p ON p.run_ts = r.run_ts
WHERE r.prev_run_ts IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p q WHERE q.run_ts = r.prev_run_ts AND q.city = p.city)
UNION ALL
SELECT r.run_ts, r.prev_run_ts, p.city, 'dropped' FROM r JOIN p ON p.run_ts = r.prev_run_ts
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.run_ts = r.run_ts AND q.city = p.city)"""
CITY_RUN_GAPS_SQL = """WITH runs AS (SELECT DISTINCT run_ts FROM weather_raw),
span AS (SELECT city, min(run_ts) AS lo, max(run_ts) AS hi FROM weather_raw GROUP BY city)
SELECT s.city, r.run_ts FROM span s JOIN runs r ON r.run_ts BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM weather_raw w WHERE w.city = s.city AND w.run_ts = r.run_ts)"""
APPROX_HEAVY_CITIES_SQL = """SELECT city, count(*) AS est_rows FROM air_raw GROUP BY city
HAVING count(*) >= 0.01 * (SELECT count(*) FROM air_raw)"""
