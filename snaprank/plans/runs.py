"""A whole scheduled run: fetch every feed, refresh what is derived, rank.

``full_run`` coordinates the two standard feeds. ``custom_feed_rank`` does the
same for feeds that only a table describes: the payload's schema, the request
and the direction of each ranking come from its rows, so a new row is fetched,
stored and ranked without a change here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.feeds import Feed
from snaprank.functions.payload import parse_payload
from snaprank.operators.ranking import RankSpec, rank_within, tie_values
from snaprank.plans import rankings
from snaprank.plans.ingest import Fetcher, ingest_both
from snaprank.plans.maintenance import refresh_derived
from snaprank.plans.quality import described_feed
from snaprank.sources.fetch import http_fetch
from snaprank.sources.logs import RawLogs
from snaprank.sources.storage import TableStore

TIE = 1e-9  # means closer than this share a rank
FEED_RANK_COLUMNS = "feed string, metric string, run_ts timestamp, city string, avg_horizon double, rank int"


def full_run(spark: SparkSession, locations: DataFrame, feeds: list[Feed], logs: RawLogs, store: TableStore,
             run_ts: dt.datetime | None = None, fetch: Fetcher = http_fetch) -> DataFrame:
    """Fetch and append one run of each feed, refresh the derived tables, return both rankings.

    A feed with an unanswered request appends nothing, and its ranking stays
    that of its newest stored run. One row per location in either ranking;
    the columns of a ranking without the location are NULL.
    """
    ingest_both(spark, locations, feeds, logs, run_ts, fetch)
    refresh_derived(spark, logs.read_newest("weather"), logs.read_newest("air_quality"), store)
    sunshine = store.read("sunshine_14d_rank", rankings.SUNSHINE_RANK_SCHEMA)
    air = store.read("clean_air_rank", rankings.CLEAN_AIR_RANK_SCHEMA)
    sunshine = sunshine.withColumnsRenamed({"run_ts": "weather_run_ts", "rank": "sunshine_rank"})
    return sunshine.join(air.withColumnRenamed("run_ts", "air_run_ts"), "city", "full_outer").select(
        "city", "weather_run_ts", "sunshine_hours_14d", "sunshine_rank", "air_run_ts",
        "avg_pm2_5_horizon", "avg_european_aqi_horizon", "rank_pm25", "rank_aqi")


def metric_means(raw: DataFrame, feed: Feed) -> DataFrame:
    """(feed, metric, run_ts, city, avg_horizon): the mean of each metric over the horizon.

    Payloads count as in the series tables. A location whose payloads have no
    time slot gives no row, one without a value a NULL mean.
    """
    block = F.col("_block")
    values = F.array(*(F.struct(F.lit(m).alias("metric"), F.slice(block[m], 1, F.size(block["time"])).alias("values"))
                       for m in dict.fromkeys(feed.metrics)))
    parsed = raw.select("run_ts", "city", parse_payload(feed).getField(feed.block).alias("_block"))
    return (parsed.where(F.size(block["time"]) > 0).select("run_ts", "city", F.inline(values))
            .select("run_ts", "city", "metric", F.explode_outer("values").alias("value"))
            .groupBy(F.lit(feed.name).alias("feed"), "metric", "run_ts", "city").agg(F.avg("value").alias("avg_horizon")))


def rank_metrics(means: DataFrame, high: list[tuple[str, str]]) -> DataFrame:
    """Rank locations per feed and metric; ``high`` lists those where the highest mean comes first.

    NULL means come last there, and first where the lowest mean is best.
    """
    is_high = F.lit(False)
    for feed, metric in high:
        is_high |= (F.col("feed") == feed) & (F.col("metric") == metric)
    group = ["feed", "metric"]
    tied = tie_values(means, group, "avg_horizon", TIE)
    best_high, best_low = RankSpec("tie", "rank", descending=True), RankSpec("tie", "rank", nulls_first=True)
    ranked = rank_within(tied.where(is_high), group, [best_high]).unionByName(rank_within(tied.where(~is_high), group, [best_low]))
    return ranked.select("feed", "metric", "run_ts", "city", "avg_horizon", "rank")


def custom_feed_rank(spark: SparkSession, locations: DataFrame, descriptions: DataFrame, logs: RawLogs,
                     run_ts: dt.datetime | None = None, fetch: Fetcher = http_fetch) -> DataFrame:
    """Fetch and append one run of every described feed, and rank locations on each metric.

    ``descriptions`` has the columns of the feeds table and ``best``, an array
    that gives 'high' or 'low' for each metric. A feed with an unanswered
    request appends nothing and gives no rows.
    """
    rows = descriptions.collect()  # one short row per feed
    feeds = {row["feed"]: described_feed(row) for row in rows}
    appended = ingest_both(spark, locations, list(feeds.values()), logs, run_ts, fetch)
    means = spark.createDataFrame([], FEED_RANK_COLUMNS).drop("rank")
    for name, feed in feeds.items():
        if appended[name]:
            means = means.unionByName(metric_means(logs.read_newest(name), feed))
    return rank_metrics(means, [(row["feed"], metric) for row in rows
                                for metric, best in zip(row["metrics"], row["best"]) if best == "high"])
