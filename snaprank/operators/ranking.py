"""Ranking operators.

``rank`` semantics throughout: ties share a rank and leave a gap
(1, 1, 3); the position of NULL scores is chosen per ranking.

``rank_within`` ranks inside groups (e.g. the runs of a history) and
``global_rank`` ranks one large set. Neither moves a group into a single
task or sorts its rows: rows are counted per distinct score, the distinct
scores are ranked in ranges cut at approximate quantiles (each range of a
group in its own task, shifted by the rows of the ranges before it), and
the ranks are joined back. The result equals ``rank()`` over one window per
group exactly; only the balance of the ranges is approximate. NULL scores
get a range of their own, first or last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaprank.session import materialize


def order_by(score: str, descending: bool = False, nulls_first: bool = False) -> Column:
    c = F.col(score)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


@dataclass(frozen=True)
class RankSpec:
    score: str
    out: str
    descending: bool = False
    nulls_first: bool = False

    @property
    def order(self) -> Column:
        return order_by(self.score, self.descending, self.nulls_first)


def _range_index(score: Column, cuts: list, spec: RankSpec) -> Column:
    """Index of the range holding ``score``; NULL gets its own first or last range."""
    arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    if spec.descending:
        idx = F.size(F.filter(arr, lambda c: c > score))
    else:
        idx = F.size(F.filter(arr, lambda c: c < score))
    null_range = -1 if spec.nulls_first else len(cuts) + 1
    return F.when(score.isNull(), F.lit(null_range)).otherwise(idx)


def _same(left: Sequence[str], right: Sequence[str]) -> Column:
    """Whether the columns agree pair by pair, NULL with NULL."""
    return reduce(Column.__and__, (F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)))


def rank_within(df: DataFrame, within: Sequence[str], specs: Sequence[RankSpec],
                ranges: int | None = None) -> DataFrame:
    """Add one ``rank()`` column per spec, computed inside each ``within`` group.

    A row's rank is one plus the number of its group's rows with a strictly
    better score, so only the distinct scores need ordering. Rows are counted
    per group and distinct score (partial aggregation collapses a score
    shared by millions of rows to one row before the shuffle). One pass takes
    the quantile cuts of all scores over all groups, so a range of any group
    holds about one part in ``ranges`` of all rows at most, besides a score
    that they share. The ranks are joined back on group and score; a hot score
    is a hot join key on the row side only, which adaptive execution splits.
    The input is stored once, since the quantile pass and the ranking both
    read it.
    """
    n = ranges or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    base = materialize(df)
    probs = [i / n for i in range(1, n)]
    groups = [f"_group{i}" for i in range(len(within))]
    quantiles = base.agg(*(F.percentile_approx(F.col(s.score).cast("double"), probs, 10000).alias(f"_{i}")
                           for i, s in enumerate(specs))).first()
    out = base
    for i, s in enumerate(specs):
        key = f"_score{i}"
        counts = base.groupBy(*(F.col(c).alias(g) for c, g in zip(within, groups)),
                              F.col(s.score).alias(key)).agg(F.count(F.lit(1)).alias("_n"))
        cuts = sorted({float(c) for c in (quantiles[i] or []) if c is not None})
        by_key = RankSpec(key, s.out, s.descending, s.nulls_first)
        tagged = counts.withColumn("_range", _range_index(F.col(key), cuts, by_key))

        # One row per group and range; a group has at most ``ranges`` + 2 of them.
        sizes = tagged.groupBy(*groups, "_range").agg(F.sum("_n").alias("_rows"))
        before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ranged = [*groups, "_range"]
        offsets = sizes.select(*(F.col(c).alias(f"_of{c}") for c in ranged),
                               F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
        if not within:
            offsets = F.broadcast(offsets)
        earlier = Window.partitionBy(*ranged).orderBy(by_key.order).rowsBetween(Window.unboundedPreceding, -1)
        ranks = (tagged.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                 .join(offsets, _same(ranged, [f"_of{c}" for c in ranged]))
                 .select(*groups, key, (F.col("_before") + F.col("_offset") + 1).cast("int").alias(s.out)))
        out = out.join(ranks, _same([*within, s.score], [*groups, key])).drop(*groups, key)
    return out


def tie_values(df: DataFrame, within: Sequence[str], score: str, tolerance: float) -> DataFrame:
    """Add ``tie``: the smallest score of the group that is less than ``tolerance`` below the row's own.

    Ranking by it treats nearly equal scores as ties. Distinct scores are
    compared within narrow bands of values; one close to the band above also
    counts there, so no task needs to sort a whole group.
    """
    distinct = df.groupBy(*within, F.col(score).alias("_score")).agg(F.lit(True).alias("_known")).where("_score is not null")
    band = F.floor(F.col("_score") / (1000 * tolerance))
    above = F.floor((F.col("_score") + tolerance) / (1000 * tolerance))
    banded = distinct.select(*within, "_score", band.alias("_own"), F.explode(F.array_distinct(F.array(band, above))).alias("_band"))
    near = Window.partitionBy(*within, "_band").orderBy(F.col("_score") / tolerance).rangeBetween(-1, Window.currentRow)
    ties = (banded.withColumn("tie", F.min("_score").over(near)).where("_band = _own")
            .select(*(F.col(c).alias(f"_of_{c}") for c in within), "_score", "tie"))
    return df.join(ties, _same([*within, score], [*(f"_of_{c}" for c in within), "_score"]), "left").select(*df.columns, "tie")


def global_rank(df: DataFrame, specs: Sequence[RankSpec], ranges: int | None = None) -> DataFrame:
    """Add one ``rank()`` column per spec, computed over all rows."""
    return rank_within(df, [], specs, ranges)
