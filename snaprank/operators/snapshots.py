"""Selecting runs from an append-only snapshot log.

"Latest" is per table, not per location: the newest run is the greatest
``run_ts`` of the whole log, so a location missing from that run drops
out, and an empty log gives an empty result. The run is an uncorrelated
scalar subquery, which Spark evaluates once and pushes into the scan as
a filter (a partition filter when the log is partitioned by run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_run(df: DataFrame, run_col: str = "run_ts") -> Column:
    """The greatest run of ``df`` as a lazy scalar subquery."""
    return df.select(F.max(run_col)).scalar()


def latest_snapshot(df: DataFrame, run_col: str = "run_ts", at=None) -> DataFrame:
    """Rows of the newest run, or of run ``at`` when given (skips the max scan)."""
    if at is not None:
        return df.where(F.col(run_col) == F.lit(at))
    return df.where(F.col(run_col) == newest_run(df, run_col))


def run_at_or_before(df: DataFrame, moment: Column, run_col: str = "run_ts") -> DataFrame:
    """Rows of the newest run at or before ``moment`` (a Column, may be a subquery)."""
    eligible = df.where(F.col(run_col) <= moment)
    return df.where(F.col(run_col) == eligible.select(F.max(run_col)).scalar())


def two_newest_runs(df: DataFrame, run_col: str = "run_ts") -> tuple[Column, Column]:
    """(previous, newest) distinct runs as scalar subqueries; NULL when absent."""
    newest = newest_run(df, run_col)
    previous = df.where(F.col(run_col) < newest).select(F.max(run_col)).scalar()
    return previous, newest
