"""Ingest runs with stand-in fetchers built here (no network is used).

The bodies below are made up for the test. A run appends one row per
location row with coordinates (a repeated location is fetched again), with
the body unchanged whatever it holds; a run in which a request got no
response appends nothing.
"""

import datetime as dt
import http.client
import io
import time
import urllib.error

import pandas as pd
import pytest
from pyspark.sql import functions as F

from snaprank.feeds import AIR, WEATHER
from snaprank.plans.ingest import RunFailed, ingest_both, ingest_run, run_time
from snaprank.sources import fetch as fetching
from snaprank.sources.fetch import fetch_batches, fetch_once, http_fetch, in_lanes
from snaprank.sources.logs import RawLogs
from snaprank.sources.tables import LOCATION_SCHEMA

LOCATIONS = [("Bergen", 60.3913, 5.0), ("Bergen", 60.3913, 5.0), ("Oslo", 59.9139, 10.7522),
             ("Nowhere", None, 5.0), ("Quoted \"name\"", -33.9, 18.4)]
BODY = '{"note": "quote \\" backslash \\\\ and non-ASCII æøå"}'
T = dt.datetime(2024, 3, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def answering(requests):
    return requests.withColumn("payload_json", F.concat(F.lit(BODY), F.col("city"))).withColumn(
        "responded", F.lit(True))


def silent_for_oslo(requests):
    return answering(requests).withColumn("responded", F.col("city") != "Oslo")


@pytest.fixture
def locations(spark):
    return spark.createDataFrame(LOCATIONS, LOCATION_SCHEMA)


def test_run_appends_one_row_per_location_row(spark, locations, scratch_dir):
    logs = RawLogs(spark, scratch_dir)
    feed = WEATHER.with_base_url("https://example.test/v1/forecast")
    got = ingest_run(spark, locations, feed, T, logs, answering).collect()
    assert len(got) == 4
    assert {r.run_ts for r in got} == {T.replace(tzinfo=None)}
    assert sorted(r.payload_json for r in got) == sorted(BODY + c for c, lat, _ in LOCATIONS if lat is not None)
    bergen = [r for r in got if r.city == "Bergen"]
    assert len(bergen) == 2
    assert bergen[0].request_url == ("https://example.test/v1/forecast?latitude=60.3913&longitude=5.0"
                                     "&daily=sunshine_duration&forecast_days=14&timezone=Europe%2FOslo")


def test_reading_a_run_opens_its_folder_only(spark, locations, scratch_dir, capsys):
    logs = RawLogs(spark, scratch_dir)
    feed = WEATHER.with_base_url("https://example.test/v1/forecast")
    ingest_run(spark, locations, feed, T - dt.timedelta(hours=6), logs, answering)
    got = ingest_run(spark, locations, feed, T, logs, answering)
    got.explain()
    assert "run_epoch#" in capsys.readouterr().out.split("PartitionFilters: [")[1].split("]")[0]
    assert got.count() == 4 and logs.count("weather") == 8


def test_a_run_without_every_response_appends_nothing(spark, locations, scratch_dir):
    logs = RawLogs(spark, scratch_dir)
    air = AIR.with_base_url("https://example.test/v1/air")
    with pytest.raises(RunFailed):
        ingest_run(spark, locations, air, T, logs, silent_for_oslo)
    assert logs.count("air_quality") == 0


def test_feeds_fail_independently(spark, locations, scratch_dir):
    logs = RawLogs(spark, scratch_dir)
    calls = []

    def fetch(requests):
        calls.append(1)
        return silent_for_oslo(requests) if len(calls) == 2 else answering(requests)

    appended = ingest_both(spark, locations, [WEATHER, AIR], logs, T, fetch)
    assert appended == {"weather": 4, "air_quality": 0}


def test_run_time_is_cut_to_seconds():
    assert run_time(dt.datetime(2024, 3, 1, 6, 0, 0, 999999, tzinfo=dt.timezone.utc)) == T


def test_no_response_is_reported_as_none():
    assert fetch_once("http://host.invalid./forecast", timeout=2) is None


def test_http_fetch_keeps_every_request_and_marks_missing_responses(spark):
    requests = spark.createDataFrame([(i, f"http://host{i}.invalid./forecast") for i in range(5)],
                                     "id int, request_url string")
    got = http_fetch(requests, timeout=2).collect()
    assert sorted(r.id for r in got) == list(range(5))
    assert not any(r.responded for r in got) and all(r.payload_json is None for r in got)


def test_a_host_is_asked_by_few_tasks(spark):
    urls = [f"https://{host}/v1?n={i}" for host in ("One.test", "one.test", "user@two.test:8080") for i in range(200)]
    urls += [f"data:,{i}" for i in range(200)] + [None]
    requests = spark.createDataFrame([(u,) for u in urls], "request_url string")
    dealt = in_lanes(requests, 40, 3).withColumn("task", F.spark_partition_id()).collect()
    assert len(dealt) == len(urls)
    for host in ("one.test", "two.test"):
        assert 1 < len({r.task for r in dealt if host in (r.request_url or "").lower()}) <= 3
    assert len({r.task for r in dealt if (r.request_url or "").startswith("data:")}) > 20


def test_a_task_keeps_to_its_connections_and_pace(monkeypatch):
    begun, open_now, most = [], [], []

    def slow(url, timeout):
        begun.append(time.monotonic())
        open_now.append(url)
        most.append(len(open_now))
        time.sleep(0.05)
        open_now.remove(url)
        return url

    monkeypatch.setattr(fetching, "fetch_once", slow)
    batch = pd.DataFrame({"request_url": [str(i) for i in range(12)]})
    got = pd.concat(fetch_batches(1, 3, "request_url", interval=0.02)([batch]))
    assert list(got.payload_json) == list(batch.request_url) and got.responded.all()
    assert max(most) <= 3 and max(begun) - min(begun) >= 11 * 0.02 - 0.01


def test_response_that_breaks_off_counts_as_none(monkeypatch):
    class Broken:
        def __enter__(self):
            return self

        def __exit__(self, *args):
            return False

        def read(self):
            raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr("urllib.request.urlopen", lambda url, timeout: Broken())
    assert fetch_once("http://example.invalid/") is None


def test_recorded_answers_pass_through_the_fetch(spark):
    bodies = [BODY, "", "<html>made up: no JSON</html>", "line\nbreak # and + and %41"]
    requests = spark.createDataFrame([(f"https://example.test/{i}", b) for i, b in enumerate(bodies)],
                                     "request_url string, body string")
    recorded = requests.withColumn("mirror", F.concat(F.lit("data:application/json;base64,"),
                                                      F.base64(F.col("body").cast("binary"))))
    got = http_fetch(recorded, address="mirror").collect()
    assert len(got) == len(bodies) and all(r.responded and r.payload_json == r.body for r in got)


def test_an_error_status_is_a_response(monkeypatch):
    def refuse(url, timeout):
        raise urllib.error.HTTPError(url, 400, "Bad Request", None, io.BytesIO(b'{"error":true}'))

    monkeypatch.setattr("urllib.request.urlopen", refuse)
    assert fetch_once("http://example.invalid/") == '{"error":true}'
