"""The merged forecast tables, fed run by run."""

from pyspark.sql import functions as F

from snaprank.feeds import AIR
from snaprank.plans.outlook import known_series
from snaprank.plans.series import evenly_dealt_series_rows, series_rows
from snaprank.sources.tables import read_air_raw
from tests.conftest import data_root


def test_payloads_of_one_file_are_expanded_by_many_tasks(spark):
    raw = read_air_raw(spark, data_root("sf0.001")).coalesce(1)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # the table is too small to be worth several tasks
    try:
        tasks = evenly_dealt_series_rows(raw, AIR).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(coalesce)
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == series_rows(raw, AIR).count()


def test_payloads_are_dealt_evenly_for_the_week_ahead(spark, capsys):
    known_series(read_air_raw(spark, data_root("sf0.001"))).explain()
    assert "REBALANCE_PARTITIONS" in capsys.readouterr().out
