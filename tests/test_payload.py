"""Edge cases of payload parsing, request URLs and report files, on made-up rows."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from snaprank.feeds import WEATHER
from snaprank.functions.payload import expand_series
from snaprank.plans.maintenance import export_csv
from snaprank.plans.quality import decimal_text, header_frame, payload_reason

GOOD = '{"daily":{"time":["2026-10-05"],"sunshine_duration":[3600.0]}}'


def test_only_a_single_object_gives_rows(spark):
    after = [" <html>", GOOD, "," + GOOD, "]", "] <html>", ',{"_end":1}', ',{"_end":2}] x', ",", "}"]
    texts = [GOOD, *(GOOD + a for a in after), "[1]", "[" + GOOD + "]", "null", "7", "", None]
    raw = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "run_ts int, payload_json string")
    assert [r.run_ts for r in expand_series(raw, WEATHER, keep=("run_ts",)).collect()] == [0]
    reasons = {r.run_ts: r.reason for r in raw.select("run_ts", payload_reason(WEATHER).alias("reason")).collect()}
    assert reasons == {i: "not_json" if i else None for i in range(len(texts))}
    header = raw.select(F.lit(dt.datetime(2026, 10, 5)).alias("run_ts"), F.col("run_ts").cast("string").alias("city"),
                        F.lit(1.0).alias("lat"), F.lit(1.0).alias("lon"),
                        F.replace("payload_json", F.lit('{"daily"'), F.lit('{"elevation":5,"daily"')).alias("payload_json"))
    assert [r.city for r in header_frame(header, WEATHER).where("elevation is not null").collect()] == ["0"]


def test_bad_metric_array_is_void_and_line_break_spoils_a_date(spark):
    # Deliberately malformed: a quoted number, and a date with a line break.
    text = '{"daily":{"time":["2026-10-05","2026-10-06\\n"],"sunshine_duration":["1",2.0]}}'
    raw = spark.createDataFrame([(1, text)], "run_ts int, payload_json string")
    rows = expand_series(raw, WEATHER, keep=("run_ts",)).collect()
    assert [tuple(r) for r in rows] == [(1, dt.date(2026, 10, 5), None), (1, None, None)]


def test_coordinates_have_no_exponent(spark):
    df = spark.createDataFrame([(0.0005,), (5.0,), (-0.00012,), (59.9139,), (12345678.0,)], "x double")
    assert [r[0] for r in df.select(decimal_text(F.col("x"))).collect()] == [
        "0.0005", "5.0", "-0.00012", "59.9139", "12345678.0"]


def test_exported_names_keep_outer_spaces(spark, scratch_dir):
    export_csv(spark.createDataFrame([(" Oslo ", 1)], "city string, rank int").orderBy("rank"), f"{scratch_dir}/report")
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/report").collect()]
    assert lines == ["city,rank", " Oslo ,1"]


def test_exported_files_follow_the_report_order(spark, scratch_dir):
    ranks = spark.range(5000).select((5000 - F.col("id")).alias("rank"))
    export_csv(ranks.repartitionByRange(4, "rank").sortWithinPartitions("rank"), f"{scratch_dir}/report")
    files = sorted(glob.glob(f"{scratch_dir}/report/part-*.csv"))
    lines = [line for name in files for line in open(name).read().splitlines()]
    assert len(files) == 4 and [int(x) for x in lines if x != "rank"] == list(range(1, 5001))
