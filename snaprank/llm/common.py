"""Helpers shared by the training-data operators.

Texts travel to Python as Arrow batches. A batch may hold thousands of long
documents, so code that makes word lists works through it in slices of a few
megabytes (``slices``), which keeps a task's memory flat.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snaprank.session import RoundStore

SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: later jobs survive lost executors without repeating
    the work behind ``df``.
    """
    return RoundStore(df.sparkSession, label).write(df)


def as_bytes(column) -> list[bytes]:
    """An Arrow string column as UTF-8 byte strings; null becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column=None, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch with their texts, each about ``most`` bytes (a few megabytes) or one document.

    ``column`` is the Arrow array of texts if it is not the column ``text``.
    """
    texts = as_bytes(batch.column("text") if column is None else column)
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield batch.slice(start, i + 1 - start), texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield batch.slice(start), texts[start:]
