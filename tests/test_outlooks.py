"""Jobs whose result SQL can't state briefly, against brute-force versions."""

import datetime as dt
import math
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snaprank.plans import drift, outlook, periods
from snaprank.plans.series import AIR_HOURLY_HISTORY_SQL, AIR_HOURLY_SQL
from tests.conftest import data_root, duck

ROOTS = ["sf0.001", "odd"]


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def groups(items, linked):
    """Connected groups, by comparing all items."""
    left, out = list(items), []
    while left:
        group, border = [], [left.pop()]
        while border:
            x = border.pop()
            group.append(x)
            near = [y for y in left if linked(x, y)]
            left = [y for y in left if y not in near]
            border += near
        out.append(group)
    return out


def episodes_by_hour(points, places):
    """points: (city, ts) to greatest index; every pair of points is compared."""
    hour = dt.timedelta(hours=1)

    def linked(a, b):
        if a[0] == b[0]:
            return abs(a[1] - b[1]) == hour
        return a[1] == b[1] and min(km(x, y) for x in places[a[0]] for y in places[b[0]]) <= 50

    return sorted((min(t for _, t in g), min((t, c) for c, t in g)[1], max(t for _, t in g),
                   len({c for c, _ in g}), len(g), max(points[p] for p in g)) for g in groups(points, linked))


@pytest.mark.parametrize("root", ROOTS)
def test_week_ahead_beats_each_locations_mean(spark, root):
    rows = outlook.pm25_week_ahead(spark, data_root(root)).collect()
    last = max(r.ts for r in rows)
    assert all(n == 168 for n in Counter(r.city for r in rows).values()) and len({(r.city, r.ts) for r in rows}) == len(rows)
    series = outlook.known_series(spark.read.parquet(f"{data_root(root)}/air_raw.parquet")).collect()
    assert max(r.ts for r in series) == last
    before = defaultdict(list)
    for r in series:
        if r.ts <= last - dt.timedelta(hours=168):
            before[r.city].append(r.pm2_5)
    assert before.keys() == {r.city for r in rows} and all(r.forecast_pm25 >= 0 for r in rows)
    known = [r for r in rows if r.known_pm25 is not None]
    assert sum(abs(r.forecast_pm25 - r.known_pm25) for r in known) < sum(
        abs(sum(before[r.city]) / len(before[r.city]) - r.known_pm25) for r in known)


def test_later_values_leave_the_forecast_as_it_is(spark):
    start = dt.datetime(2026, 10, 1)
    rows = [("a", start + dt.timedelta(hours=h), float(h % 24)) for h in range(400)] + [("b", start, -1.0)]
    series = spark.createDataFrame(rows, "city string, ts timestamp_ntz, pm2_5 double")
    end = F.lit(start + dt.timedelta(hours=200)).cast("timestamp_ntz")
    first = outlook.week_after(series, end).collect()
    changed = series.withColumn("pm2_5", F.when(F.col("ts") > end, 999.0).otherwise(F.col("pm2_5")))
    assert sorted(first) == sorted(outlook.week_after(changed, end).collect())
    assert {(r.city, r.ts.hour): r.forecast_pm25 for r in first} == {("a", h): float(h) for h in range(24)} | {("b", h): 0.0 for h in range(24)}


@pytest.mark.parametrize("root", ROOTS)
def test_periods_are_answered_within_their_error(spark, root):
    con = duck(data_root(root))
    cities, readings = defaultdict(set), defaultdict(list)
    for day, city in con.execute("SELECT DISTINCT CAST(run_ts AS DATE), city FROM air_raw").fetchall():
        cities[day].add(city)
    for day, value in con.execute(f"SELECT CAST(run_ts AS DATE), pm2_5 FROM ({AIR_HOURLY_HISTORY_SQL}) s WHERE pm2_5 IS NOT NULL").fetchall():
        readings[day].append(value)
    got = {(r.last_day, r.span_days): r for r in periods.air_period_summary(spark, data_root(root)).collect()}
    assert got.keys() == {(day, n) for day in cities for n in (1, 7, 28)}
    for (last, n), row in got.items():
        days = [last - dt.timedelta(days=i) for i in range(n)]
        exact = len(set().union(*(cities.get(d, set()) for d in days)))
        values = sorted(v for d in days for v in readings.get(d, []))
        assert abs(row.cities - exact) <= math.ceil(0.05 * exact) and row.readings == len(values)
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if not values:
                assert value is None
                continue
            places = [i for i, v in enumerate(values, 1) if v == value]
            slack = max(1, 0.01 * len(values))
            assert places and places[0] <= share * len(values) + slack and places[-1] >= share * len(values) - slack


def test_every_field_and_type_is_listed(spark):
    # Made-up payloads: nested, repeated keys, escapes, and texts that are no JSON object.
    texts = ['{"a":[1,null,"x",[true]],"b":{"c":{}},"a":2.5}', '{"a":[1],"B":1e9,"k\\u00e9.y":null}', '{"a":1}]', "[1]", "", "{'a':1}",
             '{"a":NaN}', "{}", None, '{"a":[1]}']
    t = [dt.datetime(2026, 10, i + 1) for i in range(len(texts))]
    raw = spark.createDataFrame(list(zip(t, texts)), "run_ts timestamp, payload_json string").repartition(3)
    got = {(r.path, r.type): (r.payloads, r.first_run_ts, r.last_run_ts) for r in drift.payload_types(raw, "f").collect()}
    assert got == {
        ("$", "object"): (4, t[0], t[9]), ("$", "invalid"): (6, t[2], t[8]),
        ("$.a", "array"): (3, t[0], t[9]), ("$.a", "number"): (1, t[0], t[0]),
        ("$.a[]", "number"): (3, t[0], t[9]), ("$.a[]", "null"): (1, t[0], t[0]), ("$.a[]", "string"): (1, t[0], t[0]),
        ("$.a[]", "array"): (1, t[0], t[0]), ("$.a[][]", "boolean"): (1, t[0], t[0]),
        ("$.b", "object"): (1, t[0], t[0]), ("$.b.c", "object"): (1, t[0], t[0]),
        ("$.B", "number"): (1, t[1], t[1]), ("$.ké.y", "null"): (1, t[1], t[1])}


@pytest.mark.parametrize("root", ROOTS)
def test_every_payload_has_one_type_of_its_own(spark, root):
    totals = drift.payload_schema_drift(spark, data_root(root)).where("path = '$'").groupBy("feed").agg(F.sum("payloads")).collect()
    con = duck(data_root(root))
    assert dict(totals) == {"weather": con.execute("SELECT count(*) FROM weather_raw").fetchone()[0],
                            "air_quality": con.execute("SELECT count(*) FROM air_raw").fetchone()[0]}
