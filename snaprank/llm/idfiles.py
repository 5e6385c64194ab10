"""Token ids in compact binary files: patched frame-of-reference blocks.

A file is a series of frames, each followed by a line break (the text writer
that commits the files ends every row with one). A frame holds whole
documents::

    header    magic "PFOR", shard, frame, documents, values, blocks, bytes (uint32 each)
    documents id (int64), id present (uint8), number of values (uint32)
    blocks    start of each block, in bytes from the first (uint32)
    data      the blocks

A block holds 4,096 values, the last one fewer. It keeps the smallest value
and the others' differences to it in ``width`` bits, the width that fits
``PACKED_SHARE`` of them. Greater ones are exceptions, kept in full in a list
of positions and values::

    minimum (uint32), width (uint8), exceptions (uint16), packed differences,
    exceptions' positions (uint16), their differences (uint32)

Numbers are little-endian. Since the frame lists its block starts, a reader
can go straight to the block that holds a wanted value.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.llm.common import documents, slices, stored
from snaprank.llm.tokens import TextEncoder, tokenizer_file
from snaprank.session import checkpoint_dir

MAGIC = b"PFOR"
HEADER = struct.Struct("<4s6I")
BLOCK_HEADER = struct.Struct("<IBH")
DOCUMENT = np.dtype([("id", "<i8"), ("known", "u1"), ("count", "<u4")])
BLOCK = 4096
PACKED_SHARE = 0.95
FRAME_VALUES = 1 << 20
FRAMES_PER_FILE = 16
END = 2


def pack_block(values: np.ndarray) -> bytes:
    low = int(values.min())
    over = (values - np.uint32(low)).astype("<u4")
    limit = int(np.partition(over, rank := int(PACKED_SHARE * (len(over) - 1)))[rank])
    width = limit.bit_length()
    patched = np.flatnonzero(over >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(over.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return b"".join([BLOCK_HEADER.pack(low, width, len(patched)), np.packbits(bits, bitorder="little").tobytes(),
                     patched.astype("<u2").tobytes(), over[patched].tobytes()])


def unpack_block(data: memoryview, count: int) -> np.ndarray:
    low, width, exceptions = BLOCK_HEADER.unpack_from(data)
    start = BLOCK_HEADER.size
    size = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=count * width, bitorder="little")
    full = np.zeros((count, 32), np.uint8)
    full[:, :width] = bits.reshape(count, width)
    over = np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(data, "<u2", exceptions, start + size)
    over[places] = np.frombuffer(data, "<u4", exceptions, start + size + 2 * exceptions)
    return over + np.uint32(low)


def pack_frame(shard: int, frame: int, ids: list[int | None], values: list[bytes]) -> bytes:
    """A frame of documents, each with its values as little-endian uint32."""
    table = np.array([(i or 0, i is not None, len(v) // 4) for i, v in zip(ids, values)], DOCUMENT)
    every = np.frombuffer(b"".join(values), "<u4")
    blocks = [pack_block(every[i:i + BLOCK]) for i in range(0, len(every), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1].astype("<u4")
    body = b"".join([table.tobytes(), starts.tobytes(), *blocks])
    return HEADER.pack(MAGIC, shard, frame, len(ids), len(every), len(blocks), len(body)) + body


def frames(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(shard, frame, documents, values) of each frame of a file."""
    view, at = memoryview(content), 0
    while at < len(view):
        magic, shard, frame, n_docs, n_values, n_blocks, size = HEADER.unpack_from(view, at)
        if magic != MAGIC:
            raise ValueError("not a frame of token ids")
        at += HEADER.size
        table = np.frombuffer(view, DOCUMENT, n_docs, at)
        index = at + table.nbytes
        starts = np.frombuffer(view, "<u4", n_blocks, index)
        first = index + starts.nbytes
        values = [unpack_block(view[first + int(s):at + size], min(BLOCK, n_values - i * BLOCK))
                  for i, s in enumerate(starts)]
        yield shard, frame, table, np.concatenate(values or [np.empty(0, np.uint32)])
        at += size + 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = END,
                      frames_per_file: int = FRAMES_PER_FILE) -> None:
    """Write the ids of every text, in ascending doc_id order, as files under ``path``.

    Each text is followed by the id ``end``. Null texts count as empty, rows
    without doc_id come first, and rows that share one follow each other. File
    names sort in the order of the documents. A file is read as one value, so
    it holds a bounded number of frames.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, frame = TextEncoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, values, size = [], [], 0
        last = struct.pack("<I", end)
        for batch in batches:
            for part, texts in slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    ids.append(doc_id)
                    values.append(encoder.encode(text) + last)
                    size += len(values[-1])
                    if size >= 4 * FRAME_VALUES:
                        yield pa.record_batch({"frame": pa.array([pack_frame(shard, frame, ids, values)], pa.binary())})
                        ids, values, size, frame = [], [], 0, frame + 1
        if ids:
            yield pa.record_batch({"frame": pa.array([pack_frame(shard, frame, ids, values)], pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = ["doc_id", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "frame binary")
     .select(F.col("frame").cast("string").alias("value")).write.options(lineSep="\n", maxRecordsPerFile=frames_per_file).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files under ``path``, with their ids' place, number and checksum.

    ``shard``, ``frame`` and ``place`` give the order; ``ids`` has the ids as
    little-endian uint32.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for shard, frame, table, values in frames(content.as_py()):
                    ends = np.cumsum(table["count"], dtype=np.int64)
                    data, begin = values.astype("<u4").tobytes(), ends - table["count"]
                    yield pa.record_batch({
                        "shard": np.full(len(table), shard, np.int32), "frame": np.full(len(table), frame, np.int32),
                        "doc_id": pa.array(np.ascontiguousarray(table["id"]), mask=table["known"] == 0),
                        "place": begin, "n_tokens": ends - begin,
                        "ids": pa.array([data[4 * a:4 * b] for a, b in zip(begin.tolist(), ends.tolist())], pa.binary())})

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(run, "shard int, frame int, doc_id long, place long, n_tokens long, ids binary"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and list what is in them."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, root), path, tokenizer_file("word_bpe_49k.json"))
    read = stored(read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-index")
    # One row per frame of a million ids, so their running total is a small window.
    totals = read.groupBy("shard", "frame").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard", "frame").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("shard", "frame", F.coalesce(before, F.lit(0)).alias("before"))
    return (read.join(offsets, ["shard", "frame"])
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))
