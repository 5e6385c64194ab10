"""Maintenance of the raw logs and the derived tables.

Each operation takes the stored logs (``RawLogs``) or the warehouse
(``TableStore``) it works on. New content is written beside the old and takes
its place in one step, so readers never see half a change and an interrupted
job leaves the old content in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.feeds import AIR, WEATHER
from snaprank.plans import rankings, series
from snaprank.session import warehouse_root
from snaprank.sources.logs import DAY, TARGET_ROWS_PER_FILE, RawLogs
from snaprank.sources.storage import TableStore
from snaprank.sources.tables import RAW_COLUMNS, read_air_raw, read_weather_raw

FEED_NAMES = ("weather", "air_quality")
COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])


def _labelled(logs: RawLogs) -> DataFrame:
    parts = [logs.read(f).select(F.lit(f).alias("feed"), *RAW_COLUMNS) for f in FEED_NAMES]
    return parts[0].unionByName(parts[1])


def reset_logs(logs: RawLogs) -> DataFrame:
    """Empty both logs, keeping their schemas; returns the row counts read back."""
    for f in FEED_NAMES:
        logs.drop_runs(f, logs.runs(f))
    return logs.spark.createDataFrame([(logs.name(f), logs.count(f)) for f in FEED_NAMES], COUNT_SCHEMA)


def replace_run(logs: RawLogs, feed: str, batch: DataFrame) -> DataFrame:
    """Replace every stored row of the batch's run(s) by the batch; returns the whole log."""
    logs.replace_runs(feed, batch)
    return logs.read(feed)


def dedup_logs(logs: RawLogs) -> DataFrame:
    """Rewrite both logs without exact repeated rows; conflicting copies stay."""
    for f in FEED_NAMES:
        logs.rewrite(f, logs.read(f).distinct())
    return _labelled(logs)


def apply_retention(logs: RawLogs, days: int = 7) -> DataFrame:
    """Drop runs older than ``days`` before each log's newest run."""
    for f in FEED_NAMES:
        logs.drop_before(f, logs.newest(f) - days * DAY)
    return _labelled(logs)


def compact_logs(logs: RawLogs, rows_per_file: int = TARGET_ROWS_PER_FILE) -> DataFrame:
    """Rewrite each run folder into files of about ``rows_per_file`` rows."""
    for f in FEED_NAMES:
        logs.rewrite(f, logs.read(f), rows_per_file=rows_per_file)
    return _labelled(logs)


def refresh_derived(spark: SparkSession, weather_raw: DataFrame, air_raw: DataFrame,
                    store: TableStore) -> DataFrame:
    """Rebuild the two series and the two rankings, in dependency order.

    Each ranking reads the stored series, not the raw log, so the payloads
    are parsed once per refresh. Returns the row counts read back.
    """
    store.replace("weather_daily", series.weather_daily_frame(weather_raw))
    store.replace("air_hourly", series.air_hourly_frame(air_raw))
    daily = store.read("weather_daily", series.WEATHER_DAILY_SCHEMA)
    hourly = store.read("air_hourly", series.AIR_HOURLY_SCHEMA)
    store.replace("sunshine_14d_rank", rankings.rank_sunshine_run(daily))
    store.replace("clean_air_rank", rankings.rank_clean_air_run(hourly))
    schemas = {"weather_daily": series.WEATHER_DAILY_SCHEMA, "air_hourly": series.AIR_HOURLY_SCHEMA,
               "sunshine_14d_rank": rankings.SUNSHINE_RANK_SCHEMA,
               "clean_air_rank": rankings.CLEAN_AIR_RANK_SCHEMA}
    rows = [(name, store.read(name, schema).count()) for name, schema in schemas.items()]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def derived_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the four derived tables from the raw logs and report their row counts."""
    store = TableStore(spark, warehouse_root(spark, root))
    return refresh_derived(spark, read_weather_raw(spark, root), read_air_raw(spark, root), store)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header line each; NULL as an empty field, RFC 4180 quoting.

    The rows of a sorted ``df`` keep their order within the files and from one
    file name to the next.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
       .option("emptyValue", '""').option("quoteAll", False).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("encoding", "UTF-8").csv(path))


def report_export(spark: SparkSession, root: str) -> DataFrame:
    """Write both reports as CSV folders in report order; return the data lines read back.

    Reports are sorted in ranges, one file each, so no task holds a whole
    report. Small ones end up in one file.
    """
    base = warehouse_root(spark, root) + "/reports"
    daily = series.weather_daily_frame(read_weather_raw(spark, root))
    hourly = series.air_hourly_frame(read_air_raw(spark, root))
    reports = {"sunniest": rankings.sunniest_report_frame(rankings.rank_sunshine_run(daily)),
               "cleanest_air": rankings.cleanest_air_report_frame(rankings.rank_clean_air_run(hourly))}
    rows = []
    for name, df in reports.items():
        path = f"{base}/{name}"
        export_csv(df, path)
        lines = spark.read.option("header", True).option("multiLine", True).csv(path).count()
        rows.append((name, lines))
    return spark.createDataFrame(rows, T.StructType([T.StructField("report", T.StringType()),
                                                     T.StructField("rows", T.LongType())]))




# -- reference SQL -------------------------------------------------------------
DERIVED_REFRESH_SQL = f"""
SELECT 'weather_daily' AS table_name, count(*)::BIGINT AS row_count FROM ({series.WEATHER_DAILY_SQL}) a
UNION ALL SELECT 'air_hourly', count(*)::BIGINT FROM ({series.AIR_HOURLY_SQL}) b
UNION ALL SELECT 'sunshine_14d_rank', count(*)::BIGINT FROM ({rankings.SUNSHINE_14D_RANK_SQL}) c
UNION ALL SELECT 'clean_air_rank', count(*)::BIGINT FROM ({rankings.CLEAN_AIR_RANK_SQL}) d
"""

REPORT_EXPORT_SQL = f"""
SELECT 'sunniest' AS report, count(*)::BIGINT AS rows FROM ({rankings.SUNNIEST_REPORT_SQL}) a
UNION ALL SELECT 'cleanest_air', count(*)::BIGINT FROM ({rankings.CLEANEST_AIR_REPORT_SQL}) b
"""
