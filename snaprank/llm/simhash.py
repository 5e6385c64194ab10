"""Near-duplicate documents by SimHash, found with the pigeonring principle.

Each document gets a 64-bit fingerprint from the hashes of its word shingles.
Two fingerprints are linked when they differ in at most ``max_bits`` bits, and
documents are grouped by the connected components of these links.

Candidates come from pigeonring filtering. The bits are laid out on a ring of
``max_bits + 1`` segments. If two fingerprints differ in at most ``max_bits``
bits, some segment starts a chain whose first ``n`` segments differ in at most
``n * max_bits / (max_bits + 1)`` bits, for every ``n``. So the first segment
agrees exactly and the second differs in one bit at most, which leaves one of
its halves intact: segment plus half is the bucket key. Longer chains are
tested before the full distance.

Equal fingerprints collapse before the search. Inside a bucket the links form
a forest, not all pairs, so a large group of near copies costs output in
proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.llm.common import documents, slices, stored
from snaprank.llm.components import connected_roots

SEED = 42
SMALL_BUCKET = 48


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the lower-cased words' shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, digest, fingerprint) per row of ``docs``; ``digest`` tells texts with one id apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "digest": part.column("digest"),
                    "fingerprint": pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())})

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("digest"), text.alias("text")).mapInArrow(
        run, "doc_id long, digest long, fingerprint long")


class Ring:
    """Segments of a 64-bit ring and the masks of chains that start at each."""

    def __init__(self, max_bits: int):
        self.max_bits = max_bits
        self.count = max_bits + 1
        edges = [round(i * 64 / self.count) for i in range(self.count + 1)]
        self.spans = list(zip(edges[:-1], edges[1:]))
        segment = [((1 << (hi - lo)) - 1) << lo for lo, hi in self.spans]
        self.chains = np.array([[sum(segment[(start + j) % self.count] for j in range(n))
                                 for start in range(self.count)] for n in range(1, self.count + 1)], np.uint64)

    def buckets(self) -> list:
        """Column expressions for a fingerprint's bucket keys: start, half and their bits."""
        def bits(lo, hi):
            return F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))

        keys = []
        for start, (lo, hi) in enumerate(self.spans):
            lo2, hi2 = self.spans[(start + 1) % self.count]
            middle = (lo2 + hi2) // 2
            for half, (a, b) in enumerate(((lo2, middle), (middle, hi2))):
                key = F.shiftleft(bits(lo, hi), b - a).bitwiseOR(bits(a, b))
                keys.append(F.shiftleft(key, 8).bitwiseOR(F.lit(start * 2 + half)))
        return keys

    def linked(self, left: np.ndarray, right: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which pairs keep every chain's budget and the full distance."""
        keep = np.arange(len(left))
        differing = left ^ right
        for n in range(1, self.count + 1):
            within = np.bitwise_count(differing[keep] & self.chains[n - 1][start[keep]]) <= n * self.max_bits // self.count
            keep = keep[within]
        return keep


def forest(values: np.ndarray, ring: Ring, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span each group of values linked from ``start`` on: one link per value at most."""
    left, right = [], []
    rest = values
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            value = frontier.pop()
            near = ring.linked(np.full(len(rest), value), rest, np.full(len(rest), start))
            if len(near):
                found = rest[near]
                left.append(np.full(len(found), value))
                right.append(found)
                frontier.extend(found)
                rest = np.delete(rest, near)
    none = values[:0]
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def bucket_links(keys: np.ndarray, values: np.ndarray, ring: Ring) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal keys; ``keys`` is sorted."""
    bounds = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(bounds)
    run = np.repeat(np.arange(len(sizes)), sizes)
    small = np.flatnonzero((sizes[run] > 1) & (sizes[run] <= SMALL_BUCKET))
    left, right = [], []
    step = 1
    while len(small):
        small = small[small + step < len(keys)]
        small = small[run[small + step] == run[small]]
        a, b = values[small], values[small + step]
        keep = ring.linked(a, b, (keys[small] & 255) >> 1)
        left.append(a[keep])
        right.append(b[keep])
        step += 1
    for i in np.flatnonzero(sizes > SMALL_BUCKET):
        a, b = forest(values[bounds[i]:bounds[i + 1]], ring, int(keys[bounds[i]] & 255) >> 1)
        left.append(a)
        right.append(b)
    none = values[:0]
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def close_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within ``max_bits`` bits.

    Every pair within the distance is connected by a path of returned links.
    """
    ring = Ring(max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(keys, values):
            a, b = bucket_links(keys, values, ring)
            return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            keys = np.r_[keys, batch.column("bucket").to_numpy()]
            values = np.r_[values, batch.column("fingerprint").to_numpy().view(np.uint64)]
            if len(keys) and keys[0] != keys[-1]:
                cut = np.searchsorted(keys, keys[-1])  # the last bucket may go on in the next batch
                yield found(keys[:cut], values[:cut])
                keys, values = keys[cut:], values[cut:]
        if len(keys):
            yield found(keys, values)

    return (prints.select("fingerprint", F.explode(F.array(*ring.buckets())).alias("bucket"))
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "a long, b long"))


def fingerprint_groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(fingerprint, first, root) per distinct fingerprint.

    ``first`` is its smallest doc_id, and linked fingerprints share ``root``.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    if not max_bits:
        return distinct.withColumn("root", F.col("fingerprint"))
    roots = connected_roots(close_pairs(distinct, max_bits), "simhash-links")
    return (distinct.join(roots, distinct.fingerprint == roots.node, "left")
            .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest doc_id in the document's group. Rows
    without an id are grouped too, and a group in which no row has an id gets
    a null ``component_id``. Texts without words have fingerprint 0. Repeated
    rows stay repeated; other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    groups = fingerprint_groups(prints, max_bits)
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(groups.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates.

    The row with the smallest doc_id stays, rows without one coming last, and
    among equal ids the one whose text hashes lowest.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    # Chosen on narrow rows, first among equal fingerprints and then within each group.
    row = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "digest")
    kept = (prints.groupBy("fingerprint").agg(F.min(row).alias("best"))
            .join(fingerprint_groups(prints, max_bits), "fingerprint").groupBy("root").agg(F.min("best").alias("best"))
            .select(F.col("best.doc_id").alias("kept_id"), F.col("best.digest").alias("kept_digest")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.xxhash64(F.col("text").cast("string")).alias("digest"))
    same = (F.col("digest") == F.col("kept_digest")) & F.col("id").eqNullSafe(F.col("kept_id"))
    # Only rows with the same id and text still meet here.
    return rows.join(kept, same, "left_semi").groupBy("digest", "id").agg(F.any_value("row").alias("row")).select("row.*")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hex and its group of near copies."""
    found = near_duplicate_groups(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
