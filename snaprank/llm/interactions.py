"""What each of several text filters removes, alone, together and in every order.

Filters overlap, so what one removes depends on those applied before it. Each
document is reduced to the set of filters it fails. From these sets the number
of documents removed by every coalition of filters is tabulated, 32 numbers
for five filters. Differences between coalitions are the counts of every step
of every order. A filter's Shapley value, its mean removal over all orders, is
the exact solution of a least-squares problem: weights that add up to the
removals of all filters together and fit those of each coalition best, under
the Shapley kernel. It is solved in rational numbers, so nothing is rounded.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.llm.common import documents, stored

FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> list[Column]:
    """Failures of filters A to D: few words, repeated words, capitals, symbols."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return [F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 3 * F.length(text),
            text.rlike(r"[#$%&*|]")]


def failure_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) per row; bit i of ``failed`` is set if filter i fails.

    Filter E fails if a row with a smaller doc_id has the same text. So of
    equal texts the one with the smallest doc_id passes, with all rows that
    repeat this id. Rows without an id neither fail it nor make others fail.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = sum(F.when(failure, 1 << i).otherwise(0) for i, failure in enumerate(text_failures(text)))
    rows = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), bits.alias("failed"),
                              F.unhex(F.sha2(text, 256)).alias("digest")), "filter-failures")
    # Joined on digest and id, so the copies of one text spread over all tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 1 << len(text_failures(text))).otherwise(0)).alias("failed"))


def removals(sets: list[dict], count: str) -> list[int]:
    """For each coalition of filters, how many documents fail at least one of them."""
    return [sum(s[count] for s in sets if s["failed"] & coalition) for coalition in range(1 << len(FILTERS))]


def solved(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of a square system of equations, by elimination in rationals."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: Sequence[int]) -> list[Fraction]:
    """Each filter's Shapley value; ``removed[s]`` belongs to the coalition of the bits in ``s``.

    These are the normal equations of the kernel-weighted least-squares
    problem, with a multiplier that holds the sum to ``removed[-1]``.
    """
    n = len(removed).bit_length() - 1
    matrix = [[Fraction(i == n and j < n or j == n and i < n) for j in range(n + 1)] for i in range(n + 1)]
    right = [Fraction(0)] * n + [Fraction(removed[-1])]
    for coalition in range(1, len(removed) - 1):
        size = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            right[i] += weight * removed[coalition]
            for j in members:
                matrix[i][j] += weight
    return solved(matrix, right)[:n]


def order_steps(total: int, removed: Sequence[int], good: Sequence[int], toxic: Sequence[int]) -> Iterator[tuple]:
    """(filter_order, step, counts...) for every order; all but ``total`` are counts per coalition."""
    n = len(removed).bit_length() - 1
    everything = len(removed) - 1
    shares = [int(value * factorial(n)) for value in shapley_values(removed)]
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield ("".join(FILTERS[f] for f in order), step, total - removed[after], here, removed[1 << i] - here,
                   removed[-1] - removed[everything ^ 1 << i], good[after] - good[before],
                   toxic[after] - toxic[before], shares[i])
            before = after


def interactions(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part, order of the filters and step.

    ``failures`` has one row per document as from ``failure_sets``. Labels
    that are missing or null count as 0; of repeated ones the greatest counts.
    An empty table has no parts and gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    sets = (failures.join(marks, "doc_id", "left").groupBy("part", "failed")
            .agg(F.count("*").alias("total"), F.count_if(F.col("quality") == 1).alias("good"),
                 F.count_if(F.col("toxic") == 1).alias("toxic")))
    # At most one entry per set of filters, so 32 per part.
    tables = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "total", "good", "toxic")).alias("sets"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(*(batch.column(c).to_pylist() for c in ("part", "sets"))):
                removed, good, toxic = (removals(sets, count) for count in ("total", "good", "toxic"))
                steps = list(zip(*order_steps(sum(s["total"] for s in sets), removed, good, toxic)))
                yield pa.record_batch(
                    {"part": pa.array([part] * len(steps[0])), "filter_order": pa.array(steps[0]),
                     "step": pa.array(steps[1], pa.int32())}
                    | {name: pa.array(values, pa.int64()) for name, values in zip(COUNTS, steps[2:])})

    return tables.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How five text filters overlap, per language, in all 120 orders."""
    return interactions(failure_sets(documents(spark, root)), spark.read.parquet(f"{root}/labels.parquet"))
