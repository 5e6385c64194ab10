"""SQL fragments shared by the reference queries of the jobs (DuckDB dialect).

They restate the payload rules directly over the raw tables: a payload
counts when it is a JSON object whose block holds a ``time`` array; a
metric array counts when every element is a number or null; element i of
each array forms slot i.
"""

from __future__ import annotations

from snaprank.feeds import AIR, SERIES_COLUMNS, WEATHER, Feed

_NUMERIC = "('BIGINT','UBIGINT','DOUBLE','HUGEINT','NULL')"


def _time_sql(feed: Feed, text: str) -> str:
    if feed.time_kind == "date":
        return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({text} AS DATE) END")
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST(replace({text}, 'T', ' ') AS TIMESTAMP) END")


def series_cte(feed: Feed, table: str, where: str = "", extra: str = "") -> str:
    """CTE body: one row per slot with run_ts, city, pos, time_text, time, metrics.

    ``extra`` lists more raw columns to carry (with a leading comma).
    """
    b = feed.block
    metric_raw = ",\n           ".join(
        f"json_extract(p, '$.{b}.{m}') AS m_{m}" for m in feed.metrics)
    metric_ok = ",\n           ".join(
        f"CASE WHEN json_type(m_{m}) = 'ARRAY' AND coalesce(list_bool_and(list_transform("
        f"json_extract(m_{m}, '$[*]'), lambda x: json_type(x) IN {_NUMERIC})), true) THEN m_{m} END AS m_{m}"
        for m in feed.metrics)
    metric_val = ",\n       ".join(
        f"TRY_CAST(json_extract_string(m_{m}, '$[' || pos || ']') AS DOUBLE) AS {SERIES_COLUMNS.get(m, m)}"
        for m in feed.metrics)
    keep = f"run_ts, city{extra}"
    return f"""(
SELECT {keep}, pos, time_text, {_time_sql(feed, 'time_text')} AS {feed.time_column},
       {metric_val}
FROM (
  SELECT {keep}, pos, json_extract_string(t, '$[' || pos || ']') AS time_text, {', '.join('m_' + m for m in feed.metrics)}
  FROM (
    SELECT {keep}, t, {', '.join('m_' + m for m in feed.metrics)},
           unnest(range(CAST(json_array_length(t) AS BIGINT))) AS pos
    FROM (
      SELECT {keep}, t,
           {metric_ok}
      FROM (
        SELECT {keep}, json_extract(p, '$.{b}.time') AS t,
           {metric_raw}
        FROM (
          SELECT {keep}, CASE WHEN json_valid(payload_json) THEN payload_json END AS p
          FROM {table} {where}
        ) src
        WHERE json_type(p) = 'OBJECT'
      ) obj
      WHERE json_type(t) = 'ARRAY'
    ) typed
  ) slots
) texts
)"""


NEWEST_WEATHER = "WHERE run_ts = (SELECT max(run_ts) FROM weather_raw)"
NEWEST_AIR = "WHERE run_ts = (SELECT max(run_ts) FROM air_raw)"

WEATHER_SERIES_ALL = series_cte(WEATHER, "weather_raw")
WEATHER_SERIES_NEWEST = series_cte(WEATHER, "weather_raw", NEWEST_WEATHER)
AIR_SERIES_ALL = series_cte(AIR, "air_raw")
AIR_SERIES_NEWEST = series_cte(AIR, "air_raw", NEWEST_AIR)


def round_sql(x: str, digits: int) -> str:
    """Half away from zero on the shortest decimal text of the double."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE)"
