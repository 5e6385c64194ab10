"""Ingest: fetch one run of a feed for every location and append it to the raw log.

One run has one run time T (UTC, whole seconds) shared by both feeds. The
valid locations (rows with both coordinates; a repeated location is fetched
again) get their request URL from the feed description; the responses are
fetched once, and the fetched rows are written to the checkpoint folder in
the fetching job itself, so that checking them and appending them do not
fetch again. If any request got no response the
run fails and nothing is appended; otherwise all rows of the run are
appended to the feed's log in one job commit, in the run's own folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.feeds import Feed
from snaprank.plans.quality import request_url
from snaprank.session import RoundStore
from snaprank.sources.fetch import http_fetch
from snaprank.sources.logs import RawLogs
from snaprank.sources.tables import RAW_COLUMNS

Fetcher = Callable[[DataFrame], DataFrame]


class RunFailed(RuntimeError):
    """A request of the run got no response; nothing was appended."""


def run_time(now: dt.datetime | None = None) -> dt.datetime:
    """The run time: the given or current UTC instant cut to whole seconds."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).replace(microsecond=0)


def run_requests(locations: DataFrame, feed: Feed, run_ts: dt.datetime) -> DataFrame:
    """(run_ts, city, lat, lon, request_url) for every location row with coordinates."""
    valid = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return valid.select(F.lit(run_ts).cast("timestamp").alias("run_ts"), "city", "lat", "lon",
                        request_url(feed, F.col("lat"), F.col("lon")).alias("request_url"))


def ingest_run(spark: SparkSession, locations: DataFrame, feed: Feed, run_ts: dt.datetime,
               logs: RawLogs, fetch: Fetcher = http_fetch) -> DataFrame:
    """Fetch and append one run of ``feed``; returns the appended rows as read back."""
    fetched = RoundStore(spark, f"fetch-{feed.name}").write(fetch(run_requests(locations, feed, run_ts)))
    missing = fetched.where(~F.col("responded")).count()
    if missing:
        raise RunFailed(f"{feed.name} run {run_ts.isoformat()}: {missing} requests got no response")
    logs.append(feed.name, fetched.select(*RAW_COLUMNS))
    return logs.read_run(feed.name, int(run_ts.timestamp()))


def ingest_both(spark: SparkSession, locations: DataFrame, feeds: list[Feed], logs: RawLogs,
                run_ts: dt.datetime | None = None, fetch: Fetcher = http_fetch) -> dict[str, int]:
    """One run of every feed with one shared run time; a failed feed leaves the others alone.

    Returns rows appended per feed (0 for a failed feed).
    """
    t = run_time(run_ts)
    appended = {}
    for feed in feeds:
        try:
            appended[feed.name] = ingest_run(spark, locations, feed, t, logs, fetch).count()
        except RunFailed:
            appended[feed.name] = 0
    return appended
