"""Removal of long passages that occur more than once, by suffix arrays.

A byte is removed if it lies in a string of ``length`` bytes that also starts
somewhere else, in the same document or another. Only suffixes that share
their first ``length`` bytes matter for this, so a suffix array here keeps its
suffixes in the order of a 64-bit fingerprint of those bytes. Equal strings
are neighbours in it, as in alphabetical order, and comparing costs the same
for any length.

Passages can be measured in words too (``Measure``). A text is then the row of
its words' fingerprints, and all of this holds with words in place of bytes.

The arrays form a logarithmic index family: every new batch gets a suffix
array, which is merge-scanned against the existing levels for long matches, and
levels of equal size merge into one of twice the size. ``PassageIndex`` keeps
such levels as stored tables, so documents that come later are matched against
all earlier ones. ``SuffixLevels`` does the same within a task.

Two passes keep the index small. The first cuts each document into stretches
of windows that share their smallest 32-byte fingerprint. Equal windows have
equal smallest fingerprints, so a stretch whose smallest fingerprint occurs
nowhere else holds no repeat, and a stretch whose whole text occurs elsewhere
is repeated in full. Only the rest, mostly stretches at the edge of a repeated
passage, goes through the second pass, which indexes each of its windows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.llm.common import documents, slices
from snaprank.session import checkpoint_dir

SEED_BYTES, SEED_WORDS = 32, 4
# Odd 64-bit multipliers that spread the bits of a product.
SPREAD = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
LENGTH = 400
WORDS = 51
# Text whose windows are indexed at once. Sorting takes some 80 bytes for each window.
WINDOW_BYTES = 1 << 19
SPACES = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


class Measure(NamedTuple):
    """The least length of a repeated passage, in bytes or in words."""

    length: int
    in_words: bool = False

    @property
    def seed(self) -> int:
        return SEED_WORDS if self.in_words else SEED_BYTES

    def units(self, text: bytes) -> bytes | np.ndarray:
        """The text itself, or the fingerprint of each word."""
        if not self.in_words:
            return text
        words = text.split()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def loaded(self, piece: bytes) -> bytes | np.ndarray:
        """Units that travelled as bytes."""
        return np.frombuffer(piece, np.uint64) if self.in_words else piece


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last."""
    space = np.r_[True, SPACES[np.frombuffer(text, np.uint8)], True]
    return np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])


def _mixed(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    values = values * factor
    values ^= values >> np.uint64(32)
    return values


def window_prints(data: bytes | np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``length`` bytes (8 or more) or words at each position."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    size = 8 if isinstance(data, bytes) else 1
    prints = _mixed(np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)) if size == 8 else data, SPREAD[0])
    while size < length:
        shift = min(size, length - size)
        prints = _mixed(prints[:-shift] * SPREAD[1] + prints[shift:], SPREAD[2])
        size += shift
    return prints


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


class SuffixLevels:
    """Suffix arrays of earlier batches, in levels of growing size.

    An entry is a suffix's fingerprint, the place where it was first seen and
    whether that place has been reported. Repeats of a known suffix add no
    entry, so a passage that a third of all documents share stays one entry.
    """

    def __init__(self):
        self.levels: list[list[np.ndarray]] = []

    def add(self, prints: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Index a batch; returns the places now known to be repeated."""
        order = np.argsort(prints, kind="stable")
        prints, places = prints[order], places[order]
        first = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]][:len(prints)])
        counts = np.diff(np.r_[first, len(prints)])
        repeated = np.repeat(counts > 1, counts)
        keys, known = prints[first], np.zeros(len(first), bool)
        earlier = []
        for level_keys, level_places, reported in self.levels:
            at = np.searchsorted(level_keys, keys)
            at[at == len(level_keys)] = 0
            hit = level_keys[at] == keys
            fresh = at[hit]
            earlier.append(level_places[fresh[~reported[fresh]]])
            reported[fresh] = True
            known |= hit
        repeated |= np.repeat(known, counts)
        new = ~known
        if new.any():
            self._insert([keys[new], places[first[new]], counts[new] > 1])
        return np.concatenate([places[repeated], *earlier])

    def _insert(self, level: list[np.ndarray]) -> None:
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            older = self.levels.pop()
            keys = np.concatenate([older[0], level[0]])
            order = np.argsort(keys, kind="stable")
            level = [np.concatenate([a, b])[order] for a, b in zip(older, level)]
        self.levels.append(level)


KEY = ["k1", "k2"]
OWNER = np.dtype([("k1", "i8"), ("k2", "i8"), ("begin", "i4"), ("measure", "i4")])


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows as one struct, with a 128-bit key that only repeated rows share."""
    return docs.select(F.struct("*").alias("row"),
                       F.xxhash64("doc_id", "text").alias("k1"),
                       F.xxhash64("text", F.lit("text"), "doc_id").alias("k2"))


def _stretches(keyed: DataFrame, measures: list[Measure]) -> DataFrame:
    """Per document and measure, its stretches of windows with the same smallest fingerprint.

    ``seed`` is that fingerprint, ``whole`` a fingerprint of the stretch's
    text, and ``again`` tells whether the seed occurs twice within it.
    ``begin`` and ``stop`` count in the units of the measure.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                for number, measure in enumerate(measures):
                    length, width = measure.length, measure.length - measure.seed + 1
                    owner, begin, stop, seed, whole, again = [], [], [], [], [], []
                    for i, text in enumerate(texts):
                        units = measure.units(text)
                        if len(units) < length:
                            continue
                        prints = window_prints(units, measure.seed)
                        least = sliding_minimum(prints, width)
                        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
                        last = np.r_[first[1:], len(least)]
                        view = memoryview(units)
                        for a, b, value in zip(first.tolist(), last.tolist(), least[first]):
                            whole.append(xxhash.xxh3_64_intdigest(view[a:b + length - 1]))
                            again.append(np.count_nonzero(prints[a:b + width - 1] == value) > 1)
                        owner.append(np.full(len(first), i))
                        begin.append(first)
                        stop.append(last)
                        seed.append(least[first])
                    if owner:
                        owner = pa.array(np.concatenate(owner))
                        yield pa.record_batch({
                            "k1": part.column("k1").take(owner), "k2": part.column("k2").take(owner),
                            "begin": np.concatenate(begin).astype(np.int32), "stop": np.concatenate(stop).astype(np.int32),
                            "seed": np.concatenate(seed).view(np.int64), "whole": np.array(whole, np.uint64).view(np.int64),
                            "measure": np.full(len(owner), number, np.int32), "again": pa.array(again, pa.bool_())})

    return keyed.select(*KEY, F.col("row.text").cast("string").alias("text")).mapInArrow(
        run, "k1 long, k2 long, begin int, stop int, seed long, whole long, measure int, again boolean")


def _shared_stretches(stretches: DataFrame) -> DataFrame:
    """Stretches repeated in full (``full``) and those that share only their seed.

    Copies are counted before they meet, so a passage that a third of all
    documents share is one row per task and stretch until the verdict on it
    is joined to its places.
    """
    texts = stretches.groupBy("seed", "whole").agg((F.count("*") > 1).alias("full"), F.max("again").alias("again"))
    seeds = (texts.groupBy("seed").agg(F.count("*").alias("texts"), F.max("again").alias("again"))
             .where("texts > 1 or again").select("seed", F.lit(True).alias("shared")))
    verdict = texts.join(seeds, "seed", "left").where("full or shared").select("seed", "whole", "full")
    return stretches.drop("again").join(verdict, ["seed", "whole"])


class PassageIndex:
    """Stored suffix arrays of all documents so far, for batches that arrive over time.

    ``add`` takes each batch once. ``cleaned`` then gives the same result as
    one run over all of them. ``levels`` and ``found`` name the tables written
    under ``folder`` (by default in the checkpoint folder). Whoever keeps
    these two lists can go on with the index in another session. They change
    only when a batch has been added whole, so a batch that failed is simply
    added again. Tables that were merged into larger ones stay on disk.
    """

    def __init__(self, spark: SparkSession, length: int = LENGTH, words: int | None = None, folder: str | None = None,
                 levels: list[str] = (), found: list[str] = ()):
        self.spark = spark
        self.measures = [Measure(length)] + ([Measure(words, in_words=True)] if words else [])
        self.folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/passages-{uuid.uuid4().hex}"
        self.levels, self.found = list(levels), list(found)

    def _write(self, table: DataFrame) -> str:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        table.write.parquet(path)
        return path

    def add(self, docs: DataFrame) -> None:
        """Index a batch and match it against the levels."""
        read = self.spark.read.parquet
        levels, path = list(self.levels), self._write(_stretches(_keyed(docs), self.measures))
        batch = near = read(path)
        for level in levels:
            # Only rows whose seed the batch holds can change their verdict.
            near = near.unionByName(read(level).join(batch.select("seed").distinct(), "seed", "left_semi"))
        found = self._write(_shared_stretches(near))
        size, merged = batch.count(), [path]
        while levels and (older := read(levels[-1]).count()) <= 2 * size:
            merged.append(levels.pop())
            size += older
        if len(merged) > 1:
            path = self._write(read(*merged).repartition("seed", "whole").sortWithinPartitions("seed"))
        self.levels, self.found = [*levels, path], [*self.found, found]

    def shared(self) -> DataFrame:
        """Every stretch found to be repeated, in full or in part, by the latest verdict on it."""
        found = self.spark.read.parquet(*self.found)
        return found.groupBy(*KEY, "begin", "stop", "seed", "whole", "measure").agg(F.max("full").alias("full"))

    def cleaned(self, docs: DataFrame, crowd: int = 50_000, as_text: bool = False, apart: bool = False) -> DataFrame:
        """All documents added so far without what occurs more than once, as ``without_repeats`` returns them."""
        return _cleaned(_keyed(docs), self.shared(), self.measures, crowd, as_text, apart)


def _unsettled(shared: DataFrame) -> DataFrame:
    """Stretches to compare window by window.

    These are the partly shared ones and, since part of a fully repeated
    stretch may be what they share, one copy of each of those with their seed.
    """
    partial = shared.where("not full").drop("full")
    copies = (shared.where("full").groupBy("seed", "whole", "measure")
              .agg(F.min(F.struct(*KEY, "begin", "stop")).alias("copy")).select("copy.*", "seed", "whole", "measure"))
    return partial.unionByName(copies.join(partial.select("seed").distinct(), "seed", "left_semi"))


def _edge_windows(keyed: DataFrame, partial: DataFrame, measures: list[Measure], crowd: int) -> DataFrame:
    """The text of each unsettled stretch, routed by its seed.

    A seed that more than ``crowd`` such stretches share would fill one task,
    so its stretches are sent window by window, each routed by its own text.
    """
    crowded = (partial.groupBy("seed").count().where(F.col("count") > crowd)
               .select("seed", F.lit(True).alias("crowded")))
    lists = (partial.join(crowded, "seed", "left").groupBy(*KEY)
             .agg(F.collect_list(F.struct("begin", "stop", "seed", "measure", "crowded")).alias("stretches")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(owner, route, begin, number, data, part):
            owner = pa.array(owner, pa.int64())
            return pa.record_batch({
                "k1": part.column("k1").take(owner), "k2": part.column("k2").take(owner),
                "route": pa.array(route, pa.int64()), "begin": pa.array(begin, pa.int32()),
                "measure": pa.array(number, pa.int32()), "data": pa.array(data, pa.binary())})

        for batch in batches:
            for part, texts in slices(batch, batch.column("row").field("text").cast(pa.string())):
                owner, route, begin, number, data = [], [], [], [], []
                for i, (text, stretches) in enumerate(zip(texts, part.column("stretches").to_pylist())):
                    units = {n: measures[n].units(text) for n in {s["measure"] for s in stretches}}
                    for s in stretches:
                        length = measures[s["measure"]].length
                        piece = units[s["measure"]][s["begin"]:s["stop"] + length - 1]
                        if s["crowded"]:
                            prints = window_prints(piece, length).view(np.int64)
                            yield rows([i] * len(prints), prints, np.arange(len(prints)) + s["begin"],
                                       [s["measure"]] * len(prints), [None] * len(prints), part)
                        else:
                            owner.append(i)
                            route.append(s["seed"])
                            begin.append(s["begin"])
                            number.append(s["measure"])
                            data.append(bytes(piece))
                yield rows(owner, route, begin, number, data, part)

    # Whole rows, as the last join takes them, so that the texts are shuffled once for both.
    return (keyed.join(lists, KEY)
            .mapInArrow(run, "k1 long, k2 long, route long, begin int, measure int, data binary"))


def _repeated_windows(edges: DataFrame, measures: list[Measure]) -> DataFrame:
    """Spans of bytes or words covered by windows that occur more than once."""
    lengths = np.array([m.length for m in measures])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, count, owners = SuffixLevels(), 0, np.empty(1024, OWNER)
        parts = (part for batch in batches for part, _ in slices(batch, batch.column("data"), WINDOW_BYTES))
        for batch in parts:
            pieces = batch.column("data").to_pylist()
            routes = batch.column("route").to_numpy().view(np.uint64)
            kinds = [measures[n] for n in batch.column("measure").to_pylist()]
            prints = [routes[i:i + 1] if piece is None else window_prints(kind.loaded(piece), kind.length)
                      for i, (piece, kind) in enumerate(zip(pieces, kinds))]
            sizes = np.fromiter(map(len, prints), np.int64, len(prints))
            # A place is the number of its row in this task and its offset there.
            offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            places = (np.repeat(np.arange(count, count + len(prints)), sizes) << 32) | offset
            if count + len(prints) > len(owners):
                owners = np.concatenate([owners, np.empty(len(owners) + len(prints), OWNER)])
            for name in OWNER.names:
                owners[name][count:count + len(prints)] = batch.column(name).to_numpy()
            count += len(prints)
            found = np.sort(levels.add(np.concatenate(prints), places))
            if len(found):
                first = np.flatnonzero(np.r_[True, np.diff(found) != 1])
                last = np.r_[first[1:], len(found)] - 1
                owner = owners[found[first] >> 32]
                begin = owner["begin"] + (found[first] & 0xFFFFFFFF)
                end = begin + last - first + lengths[owner["measure"]]
                yield pa.record_batch({"begin": begin.astype(np.int32), "end": end.astype(np.int32)} | {
                    c: np.ascontiguousarray(owner[c]) for c in ("k1", "k2", "measure")})

    return edges.repartition("route").mapInArrow(run, "begin int, end int, k1 long, k2 long, measure int")


def _joined(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _byte_ranges(text: bytes, spans: list[dict], measures: list[Measure]) -> list[tuple[int, int]]:
    """The spans of all measures as ranges of bytes, in order and apart."""
    ranges = []
    for number, measure in enumerate(measures):
        found = _joined([s for s in spans if s["measure"] == number])
        if found and measure.in_words:
            first, end = word_bounds(text)
            found = [(int(first[a]), int(end[b - 1])) for a, b in found]
        ranges += found
    return _joined([{"begin": a, "end": b} for a, b in ranges])


def _without(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(x for r in ranges for x in r), len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def _cleaned(keyed: DataFrame, shared: DataFrame, measures: list[Measure], crowd: int, as_text: bool, apart: bool) -> DataFrame:
    edges = _edge_windows(keyed, _unsettled(shared), measures, crowd)
    reach = F.get(F.array(*(F.lit(m.length - 1) for m in measures)), F.col("measure"))
    spans = (shared.where("full").select(*KEY, "begin", (F.col("stop") + reach).alias("end"), "measure")
             .unionByName(_repeated_windows(edges, measures))
             .groupBy(*KEY).agg(F.collect_set(F.struct("begin", "end", "measure")).alias("found")))

    kept_type = pa.string() if as_text else pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, batch.column("row").field("text").cast(pa.string())):
                kept, removed, rest = [], [], []
                for text, found in zip(texts, part.column("found").to_pylist()):
                    found = found or []
                    if apart:
                        rest.append(_without(text, _byte_ranges(text, found, measures)).decode(errors="ignore"))
                        found = [s for s in found if s["measure"] == 0]
                    ranges = _byte_ranges(text, found, measures)
                    kept.append(_without(text, ranges))
                    removed.append([{"begin": a, "end": b} for a, b in ranges])
                yield pa.record_batch({
                    "row": part.column("row"), "kept": pa.array([k.decode(errors="ignore") for k in kept] if as_text else kept, kept_type),
                    "spans": pa.array(removed, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))}
                    | ({"text": pa.array(rest, pa.string())} if apart else {}))

    schema = T.StructType(keyed.select("row").schema.fields
                          + T.StructType.fromDDL(f"kept {'string' if as_text else 'binary'}, spans array<struct<begin:int,end:int>>{', text string' if apart else ''}").fields)
    return keyed.join(spans, KEY, "left").select("row", "found").mapInArrow(run, schema)


def without_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = 50_000, as_text: bool = False,
                    words: int | None = None, apart: bool = False) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with ``kept`` and ``spans``.

    ``kept`` is the UTF-8 text without the bytes that lie in a repeated string
    of ``length`` bytes, ``spans`` the removed byte ranges, in order. All
    copies are removed, the first included. Texts are judged as given, not on
    what is left. Null texts count as empty, texts shorter than ``length``
    stay as they are, and a repeated row is a repeat of its text. With
    ``as_text``, ``kept`` is a string, without the remains of characters that
    the removal cut through. With ``words`` (4 or more), runs of so many words
    that occur more than once are removed too, however short they are and
    whatever white space parts their words. With ``apart``, these runs stay in
    ``kept`` and ``spans``, and a column ``text`` has the text without either.
    """
    index = PassageIndex(docs.sparkSession, length, words)
    index.add(docs)
    return index.cleaned(docs, crowd, as_text, apart)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what the removal of repeated 400-byte strings takes.

    ``text`` is what is left to read: repeated passages of over 50 words are
    missing there as well, since many of them have fewer than 400 bytes.
    """
    found = without_repeats(documents(spark, root).select("doc_id", "text"), words=WORDS, apart=True)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "row.doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "text")
