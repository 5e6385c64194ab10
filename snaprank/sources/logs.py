"""The append-only raw logs, as catalog tables partitioned by run time.

A partition points at a folder that was written in full before and never
changes afterwards. So every change of a log is one change in the catalog:

* an append adds its runs as new partitions; for a run that is stored already,
  old and new rows are written to a new folder and its partition moves there;
* replacing a run points its partition at the new folder;
* retention drops partitions and rewrites nothing but a period it cuts through;
* a rewrite of the whole log (deduplication, compaction) fills a new table
  under another name, which becomes the log's newest version when renamed.

Readers therefore find a run whole, old or new. The catalog also serves as the
index of runs: the newest run is found without listing any folder. For logs to
outlive a session, its catalog must be a lasting one.

A partition holds one run, or all runs of a longer period. Polls of single
locations make many runs of one row, and a folder for each takes far longer to
write and list than its row. Such logs are best kept by day (``period=DAY``).
Late rows and replaced runs then rewrite their day.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.sources.tables import RAW_COLUMNS, RAW_SCHEMA, RAW_TABLES

# Rows per written file when a log is rewritten. A raw row carries one
# forecast payload (a few kB), so this gives files of a few hundred MB.
TARGET_ROWS_PER_FILE = 100_000
DAY = 86_400


def run_second() -> Column:
    """The run time as UTC seconds."""
    return F.unix_seconds("run_ts")


def with_run_partition(df: DataFrame, period: int = 1) -> DataFrame:
    """The raw columns and ``run_epoch``, the UTC second at which the period of ``run_ts`` starts."""
    return df.select(*RAW_COLUMNS).withColumn("run_epoch", run_second() - F.pmod(run_second(), F.lit(period)))


def file_layout(df: DataFrame) -> DataFrame:
    """Deal rows to write tasks in ranges of run and content.

    The ranges hold about as many rows each. So a run of any size is written
    by as many tasks as it needs, while small runs next to each other share
    one and have a file each, or two where a range ends.
    """
    return df.repartitionByRange("run_epoch", F.xxhash64(*RAW_COLUMNS))


class RawLogs:
    """The raw logs under one folder, one per feed ('weather', 'air_quality' or any other name).

    ``period`` is the length in seconds of the run times that share a
    partition. Logs that exist already keep the one they were made with.
    """

    def __init__(self, spark: SparkSession, root: str, period: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = "logs_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self.unused: list[str] = []
        self._used: dict[tuple[str, int], str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} WITH DBPROPERTIES ('run_period'='{period}')")
        about = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED {self.database}").collect()}
        kept = re.search(r"run_period,\s*(\d+)", about.get("Properties", ""))
        self.period = int(kept[1]) if kept else 1

    def name(self, feed: str) -> str:
        """The log's name: fixed for the two standard feeds, else made of the feed's."""
        plain = re.sub(r"[^0-9a-z]+", "_", feed.lower())
        return RAW_TABLES.get(feed) or f"{plain}_{hashlib.sha1(feed.encode()).hexdigest()[:8]}_raw"

    # -- catalog ------------------------------------------------------------
    def _versions(self, feed: str) -> list[int]:
        tables = self.spark.sql(f"SHOW TABLES IN {self.database} LIKE '{self.name(feed)}_v*'").collect()
        return sorted(int(t.tableName.rpartition("_v")[2]) for t in tables)

    def _table(self, feed: str) -> str:
        """The log's newest version; an empty one is made for a new log."""
        versions = self._versions(feed)
        if not versions:
            self._create(f"{self.name(feed)}_v1")
        return f"{self.database}.{self.name(feed)}_v{versions[-1] if versions else 1}"

    def _create(self, table: str) -> str:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA)
        self.spark.sql(f"CREATE TABLE {self.database}.{table} ({columns}, run_epoch BIGINT) USING parquet "
                       f"PARTITIONED BY (run_epoch) LOCATION '{self.root}/{table}'")
        return f"{self.database}.{table}"

    def _write(self, rows: DataFrame, options: dict | None = None) -> dict[int, str]:
        """Write rows to a new folder; returns the folder of each partition."""
        path = f"{self.root}/batches/{uuid.uuid4().hex}"
        rows.write.options(**(options or {})).partitionBy("run_epoch").parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path).select("run_epoch").distinct().collect()
        return {r.run_epoch: f"{path}/run_epoch={r.run_epoch}" for r in written}

    def _add(self, table: str, folders: dict[int, str]) -> None:
        if folders:
            self.spark.sql(f"ALTER TABLE {table} ADD " + " ".join(
                f"PARTITION (run_epoch={run}) LOCATION '{path}'" for run, path in folders.items()))

    def _publish(self, feed: str, folders: dict[int, str]) -> None:
        """Make ``folders`` the log's partitions, as a new version that appears in one step."""
        new = self._create(f"{self.name(feed)}_{uuid.uuid4().hex}")
        self._add(new, folders)
        self.spark.sql(f"ALTER TABLE {new} RENAME TO {self.database}.{self.name(feed)}_v{self._versions(feed)[-1] + 1}")

    def _folder(self, feed: str, run: int) -> str:
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._table(feed)} PARTITION (run_epoch={run})").collect()
        return next(r.data_type for r in about if r.col_name == "Location")

    def _left(self, feed: str, runs: Iterable[int], folders: dict[int, str]) -> None:
        """Note that ``runs`` have left the folders that this object wrote for them, and where they are now."""
        self.unused += [self._used.pop((feed, run)) for run in runs if (feed, run) in self._used]
        self._used |= {(feed, run): path for run, path in folders.items()}

    # -- reads ----------------------------------------------------------------
    def runs(self, feed: str) -> list[int]:
        """The log's partitions in order, as the UTC seconds at which they start; one catalog query."""
        return sorted(int(p.partition.partition("=")[2]) for p in
                      self.spark.sql(f"SHOW PARTITIONS {self._table(feed)}").collect())

    def read(self, feed: str, runs: Column | None = None) -> DataFrame:
        """The log, or only the partitions whose ``run_epoch`` meets the condition ``runs``."""
        log = self.spark.table(self._table(feed))
        return (log if runs is None else log.where(runs)).select(*RAW_COLUMNS)

    def read_run(self, feed: str, second: int) -> DataFrame:
        """The rows of the run at this UTC second; opens its partition only."""
        rows = self.read(feed, F.col("run_epoch") == second - second % self.period)
        return rows if self.period == 1 else rows.where(run_second() == second)

    def newest(self, feed: str) -> int:
        """The newest run time as UTC seconds; 0 for an empty log."""
        runs = self.runs(feed)
        if not runs or self.period == 1:
            return runs[-1] if runs else 0
        return self.read(feed, F.col("run_epoch") == runs[-1]).agg(F.max(run_second())).first()[0]

    def read_newest(self, feed: str) -> DataFrame:
        """The rows of the newest run; opens no other partition."""
        return self.read_run(feed, self.newest(feed))

    def files(self, feed: str) -> int:
        """Number of data files of the log."""
        return len(self.read(feed).inputFiles())

    def count(self, feed: str) -> int:
        return self.read(feed).count()

    # -- changes --------------------------------------------------------------
    def append(self, feed: str, rows: DataFrame) -> None:
        """All rows become visible at once, those for stored runs after the new runs.

        A failed job publishes nothing.
        """
        table, stored = self._table(feed), set(self.runs(feed))
        folders = self._write(with_run_partition(rows, self.period))
        late = [folders.pop(run) for run in stored & folders.keys()]
        self._add(table, folders)
        self._left(feed, (), folders)
        if late:
            runs = [int(path.rpartition("=")[2]) for path in late]
            added = self.spark.read.schema(RAW_SCHEMA).parquet(*late)
            self._replace(feed, self.read(feed, F.col("run_epoch").isin(runs)).unionByName(added))
            self.unused += late

    def replace_runs(self, feed: str, rows: DataFrame) -> None:
        """Replace the runs present in ``rows``, each in one step; other runs keep their rows."""
        if self.period > 1:
            new = with_run_partition(rows, self.period).select("run_epoch", run_second().alias("run")).distinct()
            periods = [r.run_epoch for r in new.select("run_epoch").distinct().collect()]
            others = self.read(feed, F.col("run_epoch").isin(periods)).join(new.select("run"), run_second() == F.col("run"), "left_anti")
            rows = rows.select(*RAW_COLUMNS).unionByName(others)
        self._replace(feed, rows)

    def _replace(self, feed: str, rows: DataFrame) -> None:
        """Replace the partitions present in ``rows``, each in one step."""
        table, stored = self._table(feed), set(self.runs(feed))
        folders = self._write(with_run_partition(rows, self.period))
        self._add(table, {run: path for run, path in folders.items() if run not in stored})
        for run in stored & folders.keys():
            self.spark.sql(f"ALTER TABLE {table} PARTITION (run_epoch={run}) SET LOCATION '{folders[run]}'")
        self._left(feed, folders, folders)

    def drop_runs(self, feed: str, runs: Iterable[int]) -> None:
        """Take whole partitions out of the log in one step; no other file is touched."""
        runs, table = list(runs), self._table(feed)
        if runs:
            self.spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(f"PARTITION (run_epoch={run})" for run in runs))
            self._left(feed, runs, {})

    def drop_before(self, feed: str, second: int) -> None:
        """Take the runs before this UTC second out of the log in one step.

        Only the period that the second cuts through is written again.
        """
        runs = self.runs(feed)
        old = [run for run in runs if run < second]
        if not old or old[-1] + self.period <= second:
            return self.drop_runs(feed, old)
        cut = self._write(with_run_partition(self.read(feed, F.col("run_epoch") == old[-1]).where(run_second() >= second), self.period))
        self._publish(feed, {run: self._folder(feed, run) for run in runs if run >= second} | cut)
        self._left(feed, old, cut)

    def rewrite(self, feed: str, rows: DataFrame, rows_per_file: int = TARGET_ROWS_PER_FILE) -> None:
        """Make ``rows`` the whole new content of the log; readers see the old or the new one.

        The new version is laid out in files of at most ``rows_per_file`` rows
        per partition, so every rewrite also compacts.
        """
        replaced = self.runs(feed)
        folders = self._write(file_layout(with_run_partition(rows, self.period)), {"maxRecordsPerFile": str(rows_per_file)})
        self._publish(feed, folders)
        self._left(feed, replaced, folders)

    def clear_unused(self) -> int:
        """Delete the folders that this object wrote and the logs no longer use; returns their number.

        Call it once no reader that started before the last change is left.
        """
        jvm, cleared = self.spark._jvm, len(self.unused)
        while self.unused:
            path = jvm.org.apache.hadoop.fs.Path(self.unused.pop())
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return cleared
