"""Parsing raw forecast payloads into typed series rows.

A payload packs a series as parallel JSON arrays inside one block:
element i of every metric array belongs to element i of ``time``. The
rules, applied per raw row:

* A payload that is not a JSON object, or whose block has no ``time``
  array, gives no rows.
* A metric array that is missing, sits under another key (keys are
  case-sensitive) or holds any element that is neither a number nor null
  counts as absent: all its values are NULL. Positions past its end give
  NULL and surplus elements are ignored.
* A time element of another form than the feed's pattern gives a NULL
  date or hour; the row stays.

All of this is native Spark: one ``from_json`` with the feed's pruned
schema, a ``transform`` that aligns the arrays by position, and
``inline`` to emit scalar rows. Non-numeric strings such as "NaN" are
refused inside metric arrays so that a quoted value always voids its array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.feeds import SERIES_COLUMNS, Feed

# Parser options: only genuine JSON numbers and nulls count as metric values.
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}

# Accepted forms of a time element: a calendar date, or a wall-clock hour
# with minutes and no seconds or zone.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def json_object(text: Column, schema: T.StructType, options: dict | None = None) -> Column:
    """The text as a struct; NULL unless it is exactly one JSON object.

    A parser given a struct stops at the object's end. So the text is parsed
    as the first element of an array whose second and last element is an end
    mark: more text after the object displaces the mark or hides it.
    """
    marked = T.StructType([*schema.fields, T.StructField("_end", T.IntegerType())])
    found = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":1}]')), T.ArrayType(marked), options or {})

    def first_alone(elements: Column) -> Column:
        first = F.get(elements, F.lit(0))
        alone = (F.size(elements) == 2) & (F.get(elements, F.lit(1)).getField("_end") == 1)
        return F.when(alone & first.isNotNull(), F.struct(*(first.getField(c).alias(c) for c in schema.fieldNames())))

    # As an array's element, the parsed value has a name and is not parsed again for each use.
    return F.get(F.transform(F.array(found), first_alone), F.lit(0))


def parse_payload(feed: Feed, payload: Column | str = "payload_json") -> Column:
    """The payload as a struct holding only the feed's block."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return json_object(col, feed.payload_schema, JSON_OPTIONS)


def parse_time(text: Column, feed: Feed) -> Column:
    """A time element as DATE or TIMESTAMP_NTZ; NULL when of another form."""
    if feed.time_kind == "date":
        return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    return F.when(text.rlike(HOUR_PATTERN), text.try_cast("timestamp_ntz"))


def metric_columns(feed: Feed) -> list[str]:
    return [SERIES_COLUMNS.get(m, m) for m in feed.metrics]


def expand_series(raw: DataFrame, feed: Feed, keep: Sequence[str] = ("run_ts", "city"),
                  position: bool = False, time_text: bool = False,
                  slot_extras: dict | None = None) -> DataFrame:
    """One row per element of each payload's time array.

    ``keep`` columns are copied from the raw row. ``position`` adds the
    0-based array position ``pos`` and ``time_text`` the unparsed element
    ``time_text``; both serve audits and the clock-change resolution.
    ``slot_extras`` maps a column name to ``fn(time_array, element, index)``,
    evaluated per slot before the rows are emitted.
    """
    extras = slot_extras or {}
    parsed = raw.select(*keep, parse_payload(feed).getField(feed.block).alias("_block"))
    block = F.col("_block")

    def slot(t: Column, i: Column) -> Column:
        values = [F.get(block.getField(m), i).alias(SERIES_COLUMNS.get(m, m)) for m in feed.metrics]
        more = [fn(block.getField("time"), t, i).alias(name) for name, fn in extras.items()]
        return F.struct(t.alias("time_text"), i.alias("pos"), *values, *more)

    slots = parsed.select(*keep, F.inline(F.transform(block.getField("time"), slot)))
    out = [*keep, parse_time(F.col("time_text"), feed).alias(feed.time_column)]
    if position:
        out.append("pos")
    if time_text:
        out.append("time_text")
    return slots.select(*out, *metric_columns(feed), *extras.keys())
