"""Whole runs and rankings of described feeds, with answers made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snaprank.feeds import AIR, WEATHER
from snaprank.operators.ranking import tie_values
from snaprank.plans import runs
from snaprank.sources.logs import RawLogs
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import LOCATION_SCHEMA

T = dt.datetime(2026, 11, 9, 0, 2, tzinfo=dt.timezone.utc)
FEEDS = "feed string, base_url string, block string, metrics array<string>, forecast_days int, zone string, best array<string>"
TIDES = ("tides", "https://example.test/t", "hourly", ["height", "city"], 2, "Europe/Oslo", ["high", "low"])
SNOW = ("snow/depth", "https://example.test/s", "daily", ["depth"], 3, "Europe/Oslo", ["high"])


@pytest.fixture
def locations(spark):
    return spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 1.0), ("c", 3.0, 1.0), ("d", None, 1.0)], LOCATION_SCHEMA)


def answering(bodies, silent=()):
    """Requests answered by location and URL part; those in ``silent`` get no response."""
    def fetch(requests):
        body = F.lit(None).cast("string")
        for (city, part), text in bodies.items():
            body = F.when((F.col("city") == city) & F.contains("request_url", F.lit(part)), text).otherwise(body)
        quiet = F.lit(False)
        for part in silent:
            quiet |= F.contains("request_url", F.lit(part))
        return requests.withColumn("payload_json", F.coalesce(body, F.lit("{}"))).withColumn("responded", ~quiet)
    return fetch


def payload(block, **arrays):
    return json.dumps({block: {"time": ["2026-11-09T00:00", "2026-11-09T01:00"], **arrays}})


TIDE_BODIES = {("a", "/t?"): payload("hourly", height=[0.1, 0.2], city=[3, None]),
               ("b", "/t?"): payload("hourly", height=[0.15, 0.15, 99], city=[2, 2]),
               ("c", "/t?"): payload("hourly", height=["x", 1])}


def test_a_new_row_is_fetched_and_ranked_without_touching_others(spark, locations, scratch_dir):
    fetch = answering(TIDE_BODIES | {("c", "/s?"): payload("daily", depth=[5, 7])})
    one, two = (runs.custom_feed_rank(spark, locations, spark.createDataFrame(rows, FEEDS),
                                      RawLogs(spark, f"{scratch_dir}/{len(rows)}"), T, fetch).collect()
                for rows in ([TIDES], [TIDES, SNOW]))
    want = {("tides", "height", "a"): 1, ("tides", "height", "b"): 1, ("tides", "height", "c"): 3,
            ("tides", "city", "c"): 1, ("tides", "city", "b"): 2, ("tides", "city", "a"): 3}
    assert {(r.feed, r.metric, r.city): r["rank"] for r in one} == want
    assert {tuple(r) for r in two} - {tuple(r) for r in one} == {("snow/depth", "depth", T.replace(tzinfo=None), "c", 6.0, 1)}
    assert RawLogs(spark, f"{scratch_dir}/2").count("snow/depth") == 3


def test_an_unanswered_request_stops_its_own_feed(spark, locations, scratch_dir):
    logs = RawLogs(spark, scratch_dir)
    got = runs.custom_feed_rank(spark, locations, spark.createDataFrame([TIDES, SNOW], FEEDS), logs, T,
                                answering(TIDE_BODIES, silent=["/s?latitude=2.0"])).collect()
    assert {r.feed for r in got} == {"tides"} and logs.count("snow/depth") == 0


def test_run_returns_the_ranking_of_whatever_arrived(spark, locations, scratch_dir):
    feeds = [WEATHER.with_base_url("https://example.test/w"), AIR.with_base_url("https://example.test/q")]
    weather = json.dumps({"daily": {"time": ["2026-11-09"], "sunshine_duration": [7200]}})
    air = payload("hourly", pm2_5=[4, 6], european_aqi=[20, 30])
    logs, store = RawLogs(spark, f"{scratch_dir}/logs"), TableStore(spark, f"{scratch_dir}/tables")
    bodies = {("a", "/w?"): weather, ("b", "/q?"): air}
    first = runs.full_run(spark, locations, feeds, logs, store, T, answering(bodies)).collect()
    t = T.replace(tzinfo=None)
    assert sorted(tuple(r) for r in first) == [("a", t, 2.0, 1, None, None, None, None, None),
                                               ("b", None, None, None, t, 5.0, 25.0, 1, 1)]
    later = runs.full_run(spark, locations, feeds, logs, store, T + dt.timedelta(hours=6),
                          answering(bodies, silent=["/w?latitude=1.0"])).collect()
    assert sorted(tuple(r) for r in later) == [("a", t, 2.0, 1, None, None, None, None, None),
                                               ("b", None, None, None, t + dt.timedelta(hours=6), 5.0, 25.0, 1, 1)]


def test_close_scores_share_a_tie_value(spark):
    scores = [1.0, 1.0 + 4e-10, 1.0 + 3e-9, 1e-6 - 2e-10, 1e-6 + 2e-10, -5e-10, 0.0, 0.0, None]
    df = spark.createDataFrame([("g", i, s) for i, s in enumerate(scores)], "g string, i int, s double")
    got = {r.i: r.tie for r in tie_values(df, ["g"], "s", 1e-9).collect()}
    assert got == {0: 1.0, 1: 1.0, 2: scores[2], 3: scores[3], 4: scores[3], 5: -5e-10, 6: -5e-10, 7: -5e-10, 8: None}
