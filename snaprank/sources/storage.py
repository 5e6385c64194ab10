"""Stored tables with whole-table commits.

A table is a folder of numbered versions (``v00000001``, ...). A version
counts once Spark's job commit has written its ``_SUCCESS`` marker, and
readers always take the greatest committed version. So a rewrite of the
whole table (replace, deduplicate, retention, compaction, reset) writes a
new version and becomes visible in one step: readers see the old or the
new content, never a mix. Appends and per-run replacements work inside
the current version through Spark's own committer (one job commit per
batch; dynamic partition overwrite for a run). Earlier versions are left
in place for readers still using them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v"
_WIDTH = 8


class TableStore:
    """Named tables under one root folder (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system ------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _versions(self, name: str) -> list[int]:
        fs, p = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        found = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith(_PREFIX) and n[1:].isdigit():
                marker = self._fs(f"{self.root}/{name}/{n}/_SUCCESS")
                if marker[0].exists(marker[1]):
                    found.append(int(n[1:]))
        return sorted(found)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{_PREFIX}{version:0{_WIDTH}d}"

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return self._version_path(name, versions[-1]) if versions else None

    def _next_path(self, name: str) -> str:
        fs, p = self._fs(f"{self.root}/{name}")
        top = 0
        if fs.exists(p):
            for st in fs.listStatus(p):
                n = st.getPath().getName()
                if n.startswith(_PREFIX) and n[1:].isdigit():
                    top = max(top, int(n[1:]))
        return self._version_path(name, top + 1)

    # -- writes -----------------------------------------------------------
    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
                options: dict | None = None) -> str:
        """Write ``df`` as a new version; it becomes current when committed."""
        path = self._next_path(name)
        writer = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Append ``df`` to the current version in one job commit."""
        path = self.current_path(name)
        if path is None:
            return self.replace(name, df, partition_by)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        """Overwrite only the partitions present in ``df``; others stay untouched."""
        path = self.current_path(name)
        if path is None:
            return self.replace(name, df, partition_by)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).parquet(path))
        return path

    # -- reads ------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: T.StructType,
             partition_schema: T.StructType | None = None, where: Column | None = None) -> DataFrame:
        """The current version with its declared columns, in declared order.

        ``where`` may name partition columns, which the result leaves out; a
        condition on them alone keeps all other folders from being read.
        """
        path = self.current_path(name)
        columns = [f.name for f in schema.fields]
        full = T.StructType(schema.fields + (partition_schema.fields if partition_schema else []))
        if path is None:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(full).option("basePath", path).parquet(path)
        return (stored if where is None else stored.where(where)).select(*columns)
