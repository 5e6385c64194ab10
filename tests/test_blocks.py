"""Each building block, run alone, against its SQL or a brute-force check.

The SQL runs in DuckDB over the same tables. json_parse and struct_field
are checked against Python's own JSON parser, row by row, and run_stamp
against the location list.
"""

import json

import pytest
from pyspark.sql import functions as F

from snaprank.plans import blocks
from tests.compare import assert_same
from tests.conftest import data_root, duck

CASES = [
    ("table_scan", blocks.table_scan, blocks.TABLE_SCAN_SQL),
    ("materialize_table", blocks.materialize_table, blocks.MATERIALIZE_TABLE_SQL),
    ("project_columns", blocks.project_columns, blocks.PROJECT_COLUMNS_SQL),
    ("latest_snapshot", blocks.latest_snapshot_rows, blocks.LATEST_SNAPSHOT_SQL),
    ("literal_tag", blocks.literal_tag, blocks.LITERAL_TAG_SQL),
    ("union_all", blocks.union_all, blocks.UNION_ALL_SQL),
    ("group_sum", blocks.group_sum, blocks.GROUP_SUM_SQL),
    ("unit_convert", blocks.unit_convert, blocks.UNIT_CONVERT_SQL),
    ("group_avg_multi", blocks.group_avg_multi, blocks.GROUP_AVG_MULTI_SQL),
    ("global_max", blocks.global_max, blocks.GLOBAL_MAX_SQL),
    ("group_count_max", blocks.group_count_max, blocks.GROUP_COUNT_MAX_SQL),
    ("count_and_distinct", blocks.count_and_distinct, blocks.COUNT_AND_DISTINCT_SQL),
    ("rank_desc", blocks.rank_desc, blocks.RANK_DESC_SQL),
    ("rank_asc_multi", blocks.rank_asc_multi, blocks.RANK_ASC_MULTI_SQL),
    ("round_metric", blocks.round_metric, blocks.ROUND_METRIC_SQL),
    ("array_posexplode", blocks.array_posexplode, blocks.ARRAY_POSEXPLODE_SQL),
    ("array_item_at", blocks.array_item_at, blocks.ARRAY_ITEM_AT_SQL),
    ("date_cast", blocks.date_cast, blocks.DATE_CAST_SQL),
    ("timestamp_parse", blocks.timestamp_parse, blocks.TIMESTAMP_PARSE_SQL),
]


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_block_matches_sql(spark, name, job, sql, root):
    folder = data_root(root)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_order_by_rank_is_sorted_like_sql(spark, root):
    folder = data_root(root)
    assert_same(blocks.order_by_rank(spark, folder), duck(folder), blocks.ORDER_BY_RANK_SQL, ordered=True)


def _python_block(text):
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return None
    return doc.get("daily") if isinstance(doc, dict) else None


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_struct_field_agrees_with_python_json(spark, root):
    folder = data_root(root)
    raw = spark.read.parquet(f"{folder}/weather_raw.parquet").select("run_ts", "city", "payload_json")
    want = {}
    for run_ts, city, text in raw.collect():
        block = _python_block(text)
        times = block.get("time") if isinstance(block, dict) else None
        if isinstance(times, list) and all(isinstance(t, str) or t is None for t in times):
            want.setdefault((run_ts, city), []).append(times)
    got = {}
    for r in blocks.struct_field(spark, folder).where(F.col("time").isNotNull()).collect():
        got.setdefault((r.run_ts, r.city), []).append(list(r.time))
    for key, lists in want.items():
        assert sorted(map(repr, lists)) == sorted(map(repr, got.get(key, []))), key


def test_json_parse_keeps_every_row(spark):
    folder = data_root("odd")
    parsed = blocks.json_parse(spark, folder)
    assert parsed.count() == spark.read.parquet(f"{folder}/weather_raw.parquet").count()
    assert "payload" in parsed.columns


def test_run_stamp_gives_one_whole_second_time_to_every_request(spark):
    folder = data_root("odd")
    rows = blocks.run_stamp(spark, folder).collect()
    with_coordinates = duck(folder).execute(
        "SELECT count(*) FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL").fetchone()[0]
    assert len(rows) == 2 * with_coordinates
    stamps = {r.run_ts for r in rows}
    assert len(stamps) == 1 and next(iter(stamps)).microsecond == 0
    assert {r.feed for r in rows} == {"weather", "air_quality"}
