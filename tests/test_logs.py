"""The raw logs: whole runs for every reader, an index of runs, and storage that is freed."""

import datetime as dt
import os

import pytest

from snaprank.plans import maintenance
from snaprank.sources.logs import DAY, RawLogs, file_layout, with_run_partition
from snaprank.sources.tables import RAW_SCHEMA


def rows(spark, *cells):
    """Made-up raw rows: (day of the run, location, payload)."""
    return spark.createDataFrame([(dt.datetime(2026, 10, day, 6, tzinfo=dt.timezone.utc), city, 1.0, 2.0, "u", text)
                                  for day, city, text in cells], RAW_SCHEMA)


def content(df):
    return sorted((r.run_ts.day, r.city, r.payload_json) for r in df.collect())


def data_files(root):
    return {os.path.join(d, f) for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


@pytest.fixture
def logs(spark, scratch_dir):
    logs = RawLogs(spark, scratch_dir)
    logs.append("weather", rows(spark, (1, "a", "1"), (1, "b", "1"), (5, "a", "5"), (9, "a", "9")))
    return logs


def test_late_rows_join_their_run(spark, logs):
    logs.append("weather", rows(spark, (1, "c", "late"), (10, "a", "10")))
    assert content(logs.read("weather")) == [(1, "a", "1"), (1, "b", "1"), (1, "c", "late"), (5, "a", "5"), (9, "a", "9"), (10, "a", "10")]
    assert content(logs.read_newest("weather")) == [(10, "a", "10")]


def test_replacing_a_run_keeps_old_rows_for_readers_until_cleared(spark, logs, scratch_dir):
    old_files = logs.read("weather").inputFiles()
    other = {f for f in data_files(scratch_dir) if "run_epoch" in f}
    batch = rows(spark, (1, "a", "new"))
    for _ in range(2):
        log = maintenance.replace_run(logs, "weather", batch)
        assert content(log) == [(1, "a", "new"), (5, "a", "5"), (9, "a", "9")]
    # Files of the replaced run are still there for a reader that has opened the log before.
    assert content(spark.read.schema(RAW_SCHEMA).parquet(*old_files)) == [(1, "a", "1"), (1, "b", "1"), (5, "a", "5"), (9, "a", "9")]
    assert other <= data_files(scratch_dir)
    assert logs.clear_unused() == 2
    assert content(logs.read("weather")) == [(1, "a", "new"), (5, "a", "5"), (9, "a", "9")]
    assert len(data_files(scratch_dir)) == 3


def test_retention_drops_runs_and_writes_nothing(spark, logs, scratch_dir):
    before = data_files(scratch_dir)
    kept = maintenance.apply_retention(logs, days=4)
    assert content(kept) == [(5, "a", "5"), (9, "a", "9")]
    assert data_files(scratch_dir) == before
    assert logs.clear_unused() == 1 and len(data_files(scratch_dir)) == 2
    assert content(maintenance.apply_retention(logs, days=4)) == content(kept)


def test_newest_run_comes_from_the_catalog(logs, capsys):
    assert [r // DAY for r in logs.runs("weather")] == sorted(r // DAY for r in logs.runs("weather"))
    logs.read_newest("weather").explain()
    assert "InMemoryFileIndex(1 paths)" in capsys.readouterr().out


def test_emptied_log_takes_new_rows(spark, logs):
    assert {r.table_name: r.row_count for r in maintenance.reset_logs(logs).collect()} == {"weather_raw": 0, "air_raw": 0}
    assert logs.read("weather").schema.simpleString() == RAW_SCHEMA.simpleString()
    assert logs.read_newest("weather").count() == 0
    logs.append("weather", rows(spark, (2, "z", "2")))
    assert content(logs.read("weather")) == [(2, "z", "2")]


def test_failed_rewrite_leaves_the_log_as_it_was(spark, logs):
    from pyspark.sql import functions as F

    with pytest.raises(Exception):
        logs.rewrite("weather", logs.read("weather").withColumn("city", F.raise_error(F.lit("made to fail")).cast("string")))
    assert logs.count("weather") == 4
    logs.rewrite("weather", logs.read("weather").where("city = 'a'"))
    assert logs.count("weather") == 3
    # A second object finds the same version.
    assert RawLogs(spark, logs.root).count("weather") == 3


def test_rows_of_a_large_run_are_dealt_to_many_tasks(spark):
    from pyspark.sql import functions as F

    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    made_up = rows(spark, *((1, f"city {i}", "{}") for i in range(800)), (2, "a", "{}"))
    spark.conf.set(coalesce, "false")
    try:
        dealt = file_layout(with_run_partition(made_up)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(coalesce)
    assert sum(r["count"] for r in dealt) == 801 and max(r["count"] for r in dealt) < 400


def polls(spark, *cells):
    """Made-up polls of one location: (day, hour, payload)."""
    return spark.createDataFrame([(dt.datetime(2026, 10, day, hour, tzinfo=dt.timezone.utc), "a", 1.0, 2.0, "u", text)
                                  for day, hour, text in cells], RAW_SCHEMA)


def hours(df):
    return sorted((r.run_ts.day, r.run_ts.hour, r.payload_json) for r in df.collect())


@pytest.fixture
def daily(spark, scratch_dir):
    RawLogs(spark, scratch_dir, period=DAY).append(
        "weather", polls(spark, *((day, hour, "old") for day in (1, 5, 9) for hour in (3, 6, 9))))
    return RawLogs(spark, scratch_dir)  # opened again, the log keeps its layout


def test_polls_of_a_day_share_a_file_after_deduplication(spark, daily):
    daily.append("weather", polls(spark, (9, 6, "old"), (9, 6, "late")))
    maintenance.dedup_logs(daily)
    assert len(daily.runs("weather")) == 3 and daily.files("weather") < 9
    assert hours(daily.read("weather")) == sorted([(9, 6, "late"), *((day, hour, "old") for day in (1, 5, 9) for hour in (3, 6, 9))])


def test_replacing_a_run_keeps_the_other_runs_of_its_day(spark, daily):
    for _ in range(2):
        assert hours(maintenance.replace_run(daily, "weather", polls(spark, (9, 6, "new")))) == [
            *((day, hour, "old") for day in (1, 5) for hour in (3, 6, 9)), (9, 3, "old"), (9, 6, "new"), (9, 9, "old")]


def test_emptying_a_log_kept_by_day_drops_a_partition_per_day(spark, daily):
    assert len(daily.runs("weather")) == 3
    assert {r.row_count for r in maintenance.reset_logs(daily).collect()} == {0}
    daily.append("weather", polls(spark, (2, 3, "new"), (2, 6, "new")))
    assert hours(daily.read("weather")) == [(2, 3, "new"), (2, 6, "new")] and len(daily.runs("weather")) == 1


def test_appended_polls_join_the_partition_of_their_day(spark, daily):
    daily.append("weather", polls(spark, (1, 6, "late"), (9, 12, "new"), (10, 3, "new")))
    assert len(daily.runs("weather")) == 4
    assert hours(daily.read("weather")) == sorted([(1, 6, "late"), (9, 12, "new"), (10, 3, "new"),
                                                   *((day, hour, "old") for day in (1, 5, 9) for hour in (3, 6, 9))])


def test_retention_cuts_through_a_day(daily):
    untouched = {f for f in daily.read("weather").inputFiles() if "run_epoch=1791504000" in f}
    for _ in range(2):
        kept = maintenance.apply_retention(daily, days=4)
        assert hours(kept) == [(5, 9, "old"), *((9, hour, "old") for hour in (3, 6, 9))]
    assert untouched and untouched <= set(kept.inputFiles())
    daily.clear_unused()
    assert daily.count("weather") == 4


def test_newest_run_is_one_run_of_its_day(daily):
    assert hours(daily.read_newest("weather")) == [(9, 9, "old")]
    assert hours(daily.read_run("weather", 1791504000 + 6 * 3600)) == [(9, 6, "old")]
