"""Every field and value type that payloads ever held, to notice changes at the provider."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.sources.tables import RAW_TABLES, read_raw

NAMES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


class Members(dict):
    """A JSON object with all its members, also those whose key is repeated."""

    def __init__(self, pairs: list):
        super().__init__()
        self.pairs = pairs


def _refused(text: str):
    raise ValueError(f"{text} is not JSON")


DECODER = json.JSONDecoder(object_pairs_hook=Members, parse_constant=_refused)


def value_types(payload: str | None) -> set[tuple[str, str]]:
    """(path, type) of every value in a JSON object; ('$', 'invalid') for any other text."""
    try:
        found = DECODER.decode(payload or "")
    except (ValueError, RecursionError):
        found = None
    if not isinstance(found, dict):
        return {("$", "invalid")}
    types, waiting = set(), [("$", found)]
    while waiting:
        path, value = waiting.pop()
        kind = "object" if isinstance(value, dict) else NAMES[type(value)]
        types.add((path, kind))
        if kind == "object":
            waiting += [(f"{path}.{key}", member) for key, member in value.pairs]
        elif kind == "array":
            waiting += [(f"{path}[]", element) for element in value]
    return types


def payload_types(raw: DataFrame, feed: str) -> DataFrame:
    """(feed, path, type, payloads, first_run_ts, last_run_ts) over all rows of a raw log.

    Tasks count within each batch, so only a row per field, type and batch is
    shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list[int]] = {}
            for second, text in zip(batch.column("run").to_pylist(), batch.column("payload_json")):
                for key in value_types(text.as_py()):
                    count = seen.setdefault(key, [0, second, second])
                    count[:] = count[0] + 1, min(count[1], second), max(count[2], second)
            names = [[name.encode(errors="replace").decode() for name in column] for column in zip(*seen)] or [[], []]
            numbers = list(zip(*seen.values())) or [[], [], []]
            yield pa.record_batch(dict(zip(("path", "type"), (pa.array(n, pa.string()) for n in names)))
                                  | dict(zip(("payloads", "first", "last"), (pa.array(n, pa.int64()) for n in numbers))))

    counted = raw.select(F.unix_micros("run_ts").alias("run"), "payload_json").mapInArrow(
        run, "path string, type string, payloads long, first long, last long")
    return counted.groupBy(F.lit(feed).alias("feed"), "path", "type").agg(
        F.sum("payloads").alias("payloads"), F.timestamp_micros(F.min("first")).alias("first_run_ts"),
        F.timestamp_micros(F.max("last")).alias("last_run_ts"))


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields and value types of both feeds' payloads, with the runs that had them."""
    weather, air = (payload_types(read_raw(spark, root, feed), feed) for feed in RAW_TABLES)
    return weather.unionByName(air)
