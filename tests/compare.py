"""Order-insensitive comparison of Spark results with reference SQL results."""

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return rows_of(df.collect())


def sql_rows(con, sql):
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql, ordered=False):
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    want = [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
