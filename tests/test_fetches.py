"""The figures of a growing fetch log, and the list of requests to repeat, on lines made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from snaprank.feeds import WEATHER
from snaprank.plans import fetches
from snaprank.plans.quality import request_url
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import LOCATION_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

NOON = dt.datetime(2026, 1, 5, 12, 0)


def line(minute, seconds, status):
    sent = NOON + dt.timedelta(minutes=minute)
    return NOON, "weather", "Oslo", "u", 1, sent, seconds and sent + dt.timedelta(seconds=seconds), status


def test_lines_count_once_over_restarts_and_late_arrival(spark, scratch_dir):
    waves = [[line(61, 2, 200), line(61, 2, 200), line(62, None, None)],
             [line(61, 2, 200), line(1, 0.5, 503), line(63, 4, 200)]]
    store = TableStore(spark, f"{scratch_dir}/tables")
    for wave in waves:
        spark.createDataFrame(wave, fetches.FETCH_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/arrivals")
        found = fetches.watch_fetches(spark, f"{scratch_dir}/arrivals", store)
    later = NOON + dt.timedelta(hours=1)
    assert sorted(map(tuple, found.collect())) == [("weather", NOON, 1, 0, 1, 0.5), ("weather", later, 3, 1, 0, 4.0)]


def test_repeating_the_listed_requests_empties_the_list(spark):
    places = spark.createDataFrame([("Oslo", 59.9, 10.7), ("Oslo", 59.9, 10.7), ("Bergen", 60.4, 5.3), (None, 1.0, 1.0)],
                                   LOCATION_SCHEMA)
    feed = WEATHER.with_base_url("https://forecast.example/v1")
    answers = places.where("city is not null").select(
        F.lit(NOON).alias("run_ts"), "city", "lat", "lon", request_url(feed, F.col("lat"), F.col("lon")).alias("request_url"),
        F.lit('{"daily": {"time": ["2026-01-05"], "sunshine_duration": [1.0]}}').alias("payload_json")).select(RAW_COLUMNS)
    broken = answers.where("city = 'Oslo'").withColumn("payload_json", F.lit("<html>"))
    listed = fetches.requests_to_repeat(places, broken, feed).collect()
    assert sorted((r.city, r.reason) for r in listed) == [("Bergen", "missing"), ("Oslo", "unusable")]
    assert fetches.requests_to_repeat(places, broken.unionByName(answers), feed).isEmpty()
    assert fetches.requests_to_repeat(places, spark.createDataFrame([], RAW_SCHEMA), feed).isEmpty()
