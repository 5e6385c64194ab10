"""Blended sunshine forecasts and the odds of being sunniest, against brute-force versions."""

import datetime as dt
import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from snaprank.operators.totals import exact_mean, exact_sum, running_total
from snaprank.plans.series import WEATHER_DAILY_HISTORY_SQL
from tests.conftest import data_root, duck

VALUES = "run_ts timestamp, city string, date date, value double"


def forecasts(root):
    """(run, city, date) to seconds, and all runs of the log in order."""
    con = duck(data_root(root))
    rows = con.execute(f"SELECT run_ts::TIMESTAMP, city, date, max(sunshine_duration_seconds) FROM ({WEATHER_DAILY_HISTORY_SQL}) s "
                       "WHERE date IS NOT NULL AND sunshine_duration_seconds IS NOT NULL GROUP BY ALL").fetchall()
    runs = con.execute("SELECT DISTINCT run_ts::TIMESTAMP FROM weather_raw WHERE run_ts IS NOT NULL ORDER BY 1").fetchall()
    return {row[:3]: row[3] for row in rows}, [r for r, in runs]


def odds(outcomes):
    """City to chance, from every combination of outcomes."""
    chance = dict.fromkeys(outcomes, 0.0)
    for drawn in product(*outcomes.values()):
        for city, hours in zip(outcomes, drawn):
            if max(drawn) - hours <= 1e-9:
                chance[city] += 1 / math.prod(map(len, outcomes.values()))
    return chance


def test_sums_do_not_depend_on_order(spark):
    rng = random.Random(3)
    numbers = [rng.uniform(-900, 900) for _ in range(3000)] + [0.1] * 500 + [2.0 ** 30, 1e-9]
    results = set()
    for parts in (1, 3, 7):
        rng.shuffle(numbers)
        df = spark.createDataFrame([(x,) for x in [*numbers, None]], "x double").repartition(parts)
        results.add(tuple(df.agg(exact_sum(F.col("x")), exact_mean(F.col("x"))).first()))
    (total, mean), = results
    assert total == pytest.approx(math.fsum(numbers), rel=1e-15) and mean == total / len(numbers)


def test_sums_of_odd_values(spark):
    df = spark.createDataFrame([("none", None), ("huge", 1e300), ("huge", 1.0), ("nan", math.nan), ("nan", 1.0)], "k string, x double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum(F.col("x")).alias("s")).collect()}
    assert got["none"] is None and got["huge"] == 1e300 and math.isnan(got["nan"])
    assert df.where("false").agg(exact_mean(F.col("x"))).first()[0] is None


def test_running_totals(spark):
    rows = [(float(x), float(x % 7)) for x in range(200)]
    got = running_total(spark.createDataFrame(rows, "at double, n double"), "at", "n", "total", ranges=5).collect()
    assert {r.at: r.total for r in got} == {at: sum(n for a, n in rows if a <= at) for at, _ in rows}
