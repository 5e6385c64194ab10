"""Sums that don't depend on how rows are spread, and running totals without a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaprank.session import materialize

PART = float(1 << 32)


def exact_sum(value: Column) -> Column:
    """Sum of doubles, the same bit for bit in any order and partitioning.

    Adding doubles rounds after each step, so equal groups can differ in their
    last bits and lose a tie. Here each value is cut into its whole part and
    two 32-bit parts of its fraction. These are summed as integers and put
    together once. Groups with a value of 2^31 or more, or one that isn't
    finite, get the plain sum. NULLs are passed over; without values the sum
    is NULL.
    """
    small = F.abs(value) < 2.0 ** 31
    fits = F.when(small, value)
    whole = fits.cast("long")
    fraction = (fits - whole) * PART
    upper = fraction.cast("long")
    lower = ((fraction - upper) * PART).cast("long")
    total = F.sum(whole) + (F.sum(upper) + F.sum(lower) / PART) / PART
    return F.when(F.bool_and(small), total).otherwise(F.sum(value))


def exact_mean(value: Column) -> Column:
    """Mean of doubles by ``exact_sum``; NULL without values."""
    return exact_sum(value) / F.nullif(F.count(value), F.lit(0))


def running_total(df: DataFrame, order: str, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows whose ``order`` is no greater than the row's own.

    ``order`` is a double without NULLs. Ranges of it, cut at approximate
    quantiles, are summed in tasks of their own and shifted by the ranges
    before them, so the result doesn't depend on the cuts.
    """
    n = ranges or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    base = materialize(df)
    found = base.agg(F.percentile_approx(order, [i / n for i in range(1, n)], 10000)).first()[0]
    cuts = F.array(*(F.lit(c) for c in sorted(set(found or [])))).cast("array<double>")
    ranged = base.withColumn("_range", F.size(F.filter(cuts, lambda c: c < F.col(order))))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``ranges`` rows.
    offsets = ranged.groupBy("_range").agg(F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_offset"))
    within = F.sum(value).over(Window.partitionBy("_range").orderBy(order))
    return (ranged.withColumn("_within", within).join(F.broadcast(offsets), "_range")
            .select(*df.columns, (F.col("_within") + F.col("_offset")).alias(out)))
