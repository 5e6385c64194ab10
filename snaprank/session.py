"""Session settings the jobs rely on.

``build_session`` is what a user runs locally; on a cluster the session
comes from the platform and only the settings below are read from it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution re-plans shuffles at run
# time (coalescing small partitions, splitting skewed ones, switching a
# join to broadcast only when the measured side is small).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "snaprank", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="snaprank-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession, source_root: str | None = None) -> str:
    """Where the jobs store their tables: a folder under the SQL warehouse.

    Tables derived from one set of raw logs live together, in a folder named
    after the logs' root, so derived tables of different sources never mix.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/snaprank"
    if source_root is None:
        return base
    digest = hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/{digest}"


def materialize(df):
    """``df`` computed once: written to the shared checkpoint folder and read back."""
    return RoundStore(df.sparkSession, "materialized").write(df)


class RoundStore:
    """Per-round tables of an iterative job, written to the checkpoint folder.

    Each round is written as Parquet and read back, which cuts the lineage
    and also resets the plan's size estimate to the files' size (a
    checkpointed plan keeps the estimate of its origin, which multiplies
    through joins round after round). A round's folder is removed once the
    next round has been written; all folders are made by this object.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.base = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self.count = 0
        self.live: list[str] = []

    def write(self, df):
        path = f"{self.base}/r{self.count:05d}"
        self.count += 1
        df.write.mode("errorifexists").parquet(path)
        self.live.append(path)
        return self.spark.read.parquet(path)

    def release(self, keep: int = 1) -> None:
        """Remove all but the newest ``keep`` round folders."""
        jvm = self.spark._jvm
        while len(self.live) > keep:
            p = jvm.org.apache.hadoop.fs.Path(self.live.pop(0))
            p.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(p, True)
