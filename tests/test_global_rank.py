"""global_rank equals one window's rank() over all rows, whatever the ties.

The scores are made up for the test: a value shared by a third of the
rows, NULLs, NaN, negative zero next to zero, and a spread of other values.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snaprank.operators.ranking import RankSpec, global_rank, rank_within

HOT = 7.5


def _scores():
    rows = [(f"hot{i}", HOT) for i in range(300)]
    rows += [(f"n{i}", None) for i in range(40)]
    rows += [("nan1", float("nan")), ("nan2", float("nan")), ("negzero", -0.0), ("zero", 0.0)]
    rows += [(f"v{i}", float((i * 37) % 101) - 50.0) for i in range(560)]
    return rows


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("nulls_first", [True, False])
@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_global_rank_equals_single_window_rank(spark, descending, nulls_first, ranges):
    df = spark.createDataFrame(_scores(), "city string, score double")
    spec = RankSpec("score", "r", descending, nulls_first)
    want = {r.city: r.r for r in df.withColumn("r", F.rank().over(Window.orderBy(spec.order))).collect()}
    got = {r.city: r.r for r in global_rank(df, [spec], ranges).collect()}
    assert got == want


def test_two_specs_rank_independently(spark):
    df = spark.createDataFrame([(c, s, -s if s is not None else None) for c, s in _scores()],
                               "city string, a double, b double")
    specs = [RankSpec("a", "ra", True, False), RankSpec("b", "rb", False, True)]
    got = global_rank(df, specs, 4)
    want = (df.withColumn("ra", F.rank().over(Window.orderBy(specs[0].order)))
            .withColumn("rb", F.rank().over(Window.orderBy(specs[1].order))))
    assert sorted(got.select("city", "ra", "rb").collect()) == sorted(want.select("city", "ra", "rb").collect())


@pytest.mark.parametrize("ranges", [1, 5])
def test_rank_within_equals_one_window_per_group(spark, ranges):
    # Groups share scores; one has no key, one holds most rows, one is a single row.
    rows = [(None if i % 7 == 0 else "large" if i % 7 < 6 else "small", c, s) for i, (c, s) in enumerate(_scores())]
    df = spark.createDataFrame([*rows, ("single", "s", None)], "run string, city string, a double")
    specs = [RankSpec("a", "down", True, False), RankSpec("a", "up", False, True)]
    want = df
    for s in specs:
        want = want.withColumn(s.out, F.rank().over(Window.partitionBy("run").orderBy(s.order)))
    got = rank_within(df, ["run"], specs, ranges)
    assert {(r.city, r.down, r.up) for r in got.collect()} == {(r.city, r.down, r.up) for r in want.collect()}
    assert got.count() == df.count()
