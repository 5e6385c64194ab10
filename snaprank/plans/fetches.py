"""Health of the fetches: slow runs, requests to repeat, and endpoint figures.

The fetch log holds one line per request. The list of requests to repeat
compares the location list with what the newest run of each feed stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.feeds import AIR, WEATHER, Feed
from snaprank.operators.snapshots import latest_snapshot
from snaprank.plans.quality import (REQUEST_URL_BUILD_SQL, feeds_from_table, location_reason, payload_parts,
                                    reason_from_parts, reason_sql, request_url)
from snaprank.session import warehouse_root
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import RAW_TABLES, read_locations, read_raw, read_table, table_path

FETCH_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
])
HEALTH_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("requests", T.LongType()),
    T.StructField("no_response", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("slowest_seconds", T.DoubleType()),
])


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def run_latency(spark: SparkSession, root: str) -> DataFrame:
    """First and last fetch time of each run and the seconds between them.

    Only requests made during the run count; a location fetched again later
    for an old run does not make that run slow.
    """
    fetched = F.when(F.col("attempt") == 1, F.col("fetched_at"))
    runs = read_table(spark, root, "fetch_log", FETCH_SCHEMA).groupBy("feed", "run_ts").agg(
        F.min(fetched).alias("first_fetch"), F.max(fetched).alias("last_fetch"))
    return runs.withColumn("spread_seconds", seconds_between("first_fetch", "last_fetch"))


def request_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose answers and stored rows don't match, with what is wrong.

    'unanswered': neither an answer nor a row; 'lost': fewer rows than
    answers; 'repeated': more; 'unlogged': rows that no answered request
    explains. A log line written twice counts once. Both sides are counted
    before they meet, so only one row per request is joined.
    """
    key = ["feed", "run_ts", "city", "request_url"]
    none = F.lit(0).cast("long")
    logged = read_table(spark, root, "fetch_log", FETCH_SCHEMA).distinct().select(
        *key, F.col("fetched_at").isNotNull().cast("long").alias("answers"), none.alias("stored_rows"))
    stored = [read_raw(spark, root, feed).groupBy("run_ts", "city", "request_url").agg(F.count("*").alias("stored_rows"))
              .select(F.lit(feed).alias("feed"), *key[1:], none.alias("answers"), "stored_rows") for feed in RAW_TABLES]
    counts = logged.unionByName(stored[0]).unionByName(stored[1]).groupBy(*key).agg(
        F.sum("answers").alias("answers"), F.sum("stored_rows").alias("stored_rows"))
    answers, rows = F.col("answers"), F.col("stored_rows")
    finding = (F.when((answers == 0) & (rows == 0), "unanswered").when(answers == 0, "unlogged")
               .when(answers > rows, "lost").when(answers < rows, "repeated"))
    return counts.withColumn("finding", finding).where("finding is not null")


def requests_to_repeat(locations: DataFrame, raw: DataFrame, feed: Feed) -> DataFrame:
    """Locations for which the newest run in ``raw`` holds no sound response.

    ``reason`` is 'missing' without any response and 'unusable' otherwise.
    """
    parts = payload_parts(feed)
    parsed = latest_snapshot(raw).select("request_url", *(c.alias(n) for n, c in parts.items()))
    answers = (parsed.select("request_url", reason_from_parts(feed, *map(F.col, parts)).isNull().alias("sound"))
               .groupBy("request_url").agg(F.max("sound").alias("sound")))
    wanted = locations.where(location_reason().isNull()).select("city", "lat", "lon").distinct().select(
        F.lit(feed.name).alias("feed"), "city", "lat", "lon",
        raw.select(F.max("run_ts")).scalar().alias("run_ts"),
        request_url(feed, F.col("lat"), F.col("lon")).alias("request_url"))
    return (wanted.where("run_ts is not null").join(answers, "request_url", "left")
            .where(~F.coalesce("sound", F.lit(False)))
            .select("feed", "city", "lat", "lon", "run_ts", "request_url",
                    F.when(F.col("sound").isNull(), "missing").otherwise("unusable").alias("reason")))


def refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Requests that would make the newest run of each feed complete."""
    locations = read_locations(spark, root)
    parts = [requests_to_repeat(locations, read_raw(spark, root, f.name), f) for f in feeds_from_table(spark, root)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def health_figures(lines: DataFrame) -> DataFrame:
    """Requests, missing responses, error statuses and slowest response per feed and hour."""
    answered = F.col("fetched_at").isNotNull()
    return lines.groupBy("feed", F.date_trunc("hour", "requested_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~answered).alias("no_response"),
        F.count_if(answered & (F.col("status") >= 400)).alias("errors"),
        F.max(seconds_between("requested_at", "fetched_at")).alias("slowest_seconds"))


def watch_fetches(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Read the lines under ``path`` that are new since the last call and update the stored figures.

    Equal lines count once, however late the second one comes, so the state
    keeps every distinct line. Progress and state lie beside the table: after
    a restart the stream goes on where it stopped, and a repeated batch
    replaces the figures with the same ones.
    """
    lines = spark.readStream.schema(FETCH_SCHEMA).parquet(path).dropDuplicates()
    query = (health_figures(lines).writeStream.outputMode("complete").trigger(availableNow=True)
             .option("checkpointLocation", f"{store.root}/fetch_health_progress")
             .foreachBatch(lambda figures, _: store.replace("fetch_health", figures) and None).start())
    query.awaitTermination()
    return store.read("fetch_health", HEALTH_SCHEMA)


def stream_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Endpoint figures per feed and hour, kept current while requests are logged."""
    # A pattern, since a stream takes a folder or a pattern but not the path of a single file.
    return watch_fetches(spark, table_path(root, "fetch_log*"), TableStore(spark, warehouse_root(spark, root)))


# -- reference SQL -------------------------------------------------------------
RUN_LATENCY_SQL = """SELECT *, (epoch_us(last_fetch) - epoch_us(first_fetch)) / 1e6 AS spread_seconds FROM (
  SELECT feed, run_ts, min(fetched_at) FILTER (WHERE attempt = 1) AS first_fetch,
         max(fetched_at) FILTER (WHERE attempt = 1) AS last_fetch
  FROM fetch_log GROUP BY feed, run_ts) r"""
REFETCH_LIST_SQL = f"""WITH c AS (SELECT DISTINCT * FROM ({REQUEST_URL_BUILD_SQL}) u
  WHERE city IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
r AS ({reason_sql(WEATHER, 'weather_raw')} UNION ALL {reason_sql(AIR, 'air_raw')}),
n AS (SELECT r.feed, r.run_ts, request_url, bool_or(reason IS NULL) AS sound FROM r
  JOIN (SELECT feed, max(run_ts) AS run_ts FROM r GROUP BY feed) m ON r.feed = m.feed AND r.run_ts = m.run_ts
  GROUP BY r.feed, r.run_ts, request_url)
SELECT c.feed, city, lat, lon, t.run_ts, c.request_url,
       CASE WHEN n.sound IS NULL THEN 'missing' ELSE 'unusable' END AS reason
FROM c JOIN (SELECT DISTINCT feed, run_ts FROM n) t ON c.feed = t.feed
LEFT JOIN n ON n.feed = c.feed AND n.request_url = c.request_url WHERE NOT coalesce(n.sound, false)"""
STREAM_FETCH_HEALTH_SQL = """SELECT feed, date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
  count(*) FILTER (WHERE fetched_at IS NULL) AS no_response,
  count(*) FILTER (WHERE fetched_at IS NOT NULL AND status >= 400) AS errors,
  max((epoch_us(fetched_at) - epoch_us(requested_at)) / 1e6) AS slowest_seconds
FROM (SELECT DISTINCT * FROM fetch_log) l GROUP BY ALL"""

REQUEST_RECONCILIATION_SQL = """
WITH l AS (SELECT feed, run_ts, city, request_url, count(fetched_at) AS answers
           FROM (SELECT DISTINCT * FROM fetch_log) d GROUP BY ALL),
r AS (SELECT feed, run_ts, city, request_url, count(*) AS stored_rows
      FROM (SELECT 'weather' AS feed, * FROM weather_raw UNION ALL SELECT 'air_quality', * FROM air_raw) b GROUP BY ALL),
j AS (SELECT feed, run_ts, city, request_url, coalesce(answers, 0) AS a, coalesce(stored_rows, 0) AS s
      FROM l FULL OUTER JOIN r USING (feed, run_ts, city, request_url))
SELECT *, CASE WHEN a = 0 AND s = 0 THEN 'unanswered' WHEN a = 0 THEN 'unlogged'
               WHEN a > s THEN 'lost' ELSE 'repeated' END AS finding
FROM j WHERE a <> s OR a = 0
"""
