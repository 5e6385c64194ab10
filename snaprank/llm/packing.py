"""Best-fit packing of documents into sequences by a grouping genetic algorithm.

Documents become pieces of at most ``capacity`` tokens. Full pieces are
sequences of their own; the others are dealt at random into blocks of a few
thousand, and each block is packed on several islands. An island breeds whole
packings: a child takes well-filled sequences of one parent as they are, drops
the other parent's sequences that share a document with them, and puts the
displaced documents where they fit best. Between epochs each island's best
packing moves on to the next island of its block.

Random blocks hold the same mix of lengths, so packing them apart costs at
most about one part-filled sequence per block.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.llm.common import documents, slices, stored
from snaprank.llm.tokens import TextEncoder, tokenizer_file

CAPACITY = 2048
BLOCK = 4096
ISLANDS = 2
EPOCHS = 2
CHILDREN = 12
PARENTS = 4


class Bins:
    """Open sequences by free room, for placing items where they fit best."""

    def __init__(self, capacity: int, bins: list[list[int]], rooms: list[int]):
        self.capacity, self.bins, self.rooms = capacity, bins, rooms
        self.by_room: dict[int, list[int]] = {}
        self.open = 0  # bit r is set if a sequence has r tokens of room
        for i, room in enumerate(rooms):
            self._offer(i, room)

    def _offer(self, i: int, room: int) -> None:
        self.rooms[i] = room
        if room:
            self.by_room.setdefault(room, []).append(i)
            self.open |= 1 << room

    def place(self, item: int, length: int) -> None:
        fitting = self.open >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            holders = self.by_room[room]
            i = holders.pop()
            if not holders:
                self.open ^= 1 << room
            self.bins[i].append(item)
        else:
            room, i = self.capacity, len(self.bins)
            self.bins.append([item])
            self.rooms.append(room)
        self._offer(i, room - length)


def fitness(packing: Bins) -> tuple[int, int]:
    """Fewer sequences first; then room gathered in few of them."""
    return -len(packing.bins), sum(r * r for r in packing.rooms)


def crossed(giver: Bins, taker: Bins, lengths: list[int], random: np.random.Generator) -> Bins:
    """A child with some of the giver's fullest sequences and what is left of the taker's."""
    order = np.argsort(np.array(giver.rooms) + random.random(len(giver.rooms)), kind="stable")
    chosen = order[:max(1, int(len(order) * random.uniform(0.2, 0.7)))].tolist()
    given = {item for i in chosen for item in giver.bins[i]}
    bins, rooms, displaced = [list(giver.bins[i]) for i in chosen], [giver.rooms[i] for i in chosen], []
    for items, room in zip(taker.bins, taker.rooms):
        if given.isdisjoint(items):
            bins.append(list(items))
            rooms.append(room)
        else:
            displaced += [i for i in items if i not in given]
    # Emptiest sequences are opened again too: their documents may fit elsewhere now.
    for i in sorted(np.argsort(rooms)[-max(1, len(rooms) // 100):].tolist(), reverse=True):
        displaced += bins.pop(i)
        rooms.pop(i)
    child = Bins(taker.capacity, bins, rooms)
    for item in sorted(displaced, key=lengths.__getitem__, reverse=True):
        child.place(item, lengths[item])
    return child


def from_labels(labels: np.ndarray, lengths: list[int], capacity: int) -> Bins:
    bins: list[list[int]] = [[] for _ in range(int(labels.max()) + 1)]
    for item, i in enumerate(labels.tolist()):
        bins[i].append(item)
    return Bins(capacity, bins, [capacity - sum(lengths[i] for i in items) for items in bins])


def best_fit(lengths: list[int], capacity: int, order: np.ndarray) -> Bins:
    packing = Bins(capacity, [], [])
    for item in order.tolist():
        packing.place(item, lengths[item])
    return packing


def evolved(lengths: list[int], capacity: int, elites: list[np.ndarray], seed: int, children: int = CHILDREN) -> np.ndarray:
    """The best packing found, as each item's sequence number; starts from ``elites`` if there are any."""
    random, sizes = np.random.default_rng(seed), np.array(lengths)
    people = [from_labels(e, lengths, capacity) for e in elites]
    people += [best_fit(lengths, capacity, np.argsort(-sizes * random.uniform(1 - 0.05 * i, 1, len(sizes)), kind="stable"))
               for i in range(PARENTS - len(people))]
    least = math.ceil(sizes.sum() / capacity)
    for _ in range(children):
        people.sort(key=fitness, reverse=True)
        if len(people[0].bins) == least:
            break
        a, b = random.choice(len(people), 2, replace=False)
        people[PARENTS - 1:] = [crossed(people[a], people[b], lengths, random)]
    best = max(people, key=fitness)
    labels = np.empty(len(lengths), np.int32)
    for i, items in enumerate(best.bins):
        labels[items] = i
    return labels


def packed(items: DataFrame, capacity: int = CAPACITY, block: int = BLOCK, islands: int = ISLANDS,
           epochs: int = EPOCHS) -> DataFrame:
    """(item, sequence_id, offset) for ``items`` with unique ``item`` (long) and ``length``.

    Lengths are from 1 to ``capacity``. Each sequence is filled without gaps.
    """
    blocks = max(1, math.ceil(items.count() / block))
    state = (items.groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"))
             .agg(F.array_sort(F.collect_list(F.struct("item", F.col("length").cast("int").alias("length")))).alias("items"))
             .select("block", "items", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
             .withColumn("elites", F.array().cast("array<binary>")).repartition("block", "island"))
    for epoch in range(epochs):
        def evolve(batches: Iterator[pa.RecordBatch], epoch=epoch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1)
                    lengths = row.column("items").flatten().field("length").to_pylist()
                    elites = [np.frombuffer(e, np.int32) for e in row.column("elites")[0].as_py()]
                    seed = (row.column("block")[0].as_py() * islands + row.column("island")[0].as_py()) * epochs + epoch
                    labels = evolved(lengths, capacity, elites, seed)
                    yield pa.record_batch({
                        "block": row.column("block"), "island": row.column("island"), "items": row.column("items"),
                        "elite": pa.array([labels.tobytes()], pa.binary()), "used": pa.array([int(labels.max()) + 1], pa.int32())})

        found = state.select("block", "island", "items", "elites").mapInArrow(
            evolve, "block long, island int, items array<struct<item:long,length:int>>, elite binary, used int")
        if epoch < epochs - 1:
            homes = F.array_distinct(F.array("island", ((F.col("island") + 1) % islands).cast("int")))
            state = (found.select("block", "items", "elite", F.explode(homes).alias("island"))
                     .groupBy("block", "island").agg(F.first("items").alias("items"), F.collect_list("elite").alias("elites")))
    best = found.groupBy("block").agg(F.min_by(F.struct("items", "elite"), F.struct("used", "island")).alias("best"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, best in zip(batch.column("block").to_pylist(), batch.column("best")):
                labels = np.frombuffer(best["elite"].as_py(), np.int32)
                items = best["items"].values
                order = np.argsort(labels, kind="stable")
                lengths = items.field("length").to_numpy()[order].astype(np.int64)
                begin = np.cumsum(lengths) - lengths
                first = np.flatnonzero(np.r_[True, np.diff(labels[order]) > 0])
                offset = begin - np.repeat(begin[first], np.diff(np.r_[first, len(order)]))
                yield pa.record_batch({"item": items.field("item").to_numpy()[order],
                                       "sequence_id": (np.int64(block_id) << 32) | labels[order], "offset": offset})

    return best.mapInArrow(spread, "item long, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """(row, doc_id, piece, start, length, ids_crc32) of every document's tokens, ``end`` included.

    Documents over ``capacity`` are cut into full pieces, with a shorter one
    first if need be. Null texts are the end alone. ``row`` numbers the rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last, unit = TextEncoder(tokenizer), struct.pack("<I", end), 4 * capacity
        for batch in batches:
            for part, texts in slices(batch):
                owner, pieces = [], []
                for i, text in enumerate(texts):
                    ids = encoder.encode(text) + last
                    cuts = [0, *range(len(ids) % unit or unit, len(ids) + 1, unit)]
                    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        owner.append(i)
                        pieces.append((n, a // 4, (b - a) // 4, zlib.crc32(ids[a:b])))
                owner = pa.array(owner)
                names = ("piece", "start", "length", "ids_crc32")
                yield pa.record_batch({c: part.column(c).take(owner) for c in ("row", "doc_id")} | {
                    n: pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*pieces))})

    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "row long, doc_id long, piece int, start long, length long, ids_crc32 long"))


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    pieces = stored(token_pieces(docs, tokenizer, capacity), "token-pieces")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    short = pieces.where(F.col("length") < capacity)  # at most one of a document, so its row names it
    places = packed(short.select(F.col("row").alias("item"), "length"), capacity)
    return (short.join(places, F.col("row") == F.col("item")).select(*columns, "sequence_id", "offset")
            .unionByName(pieces.where(F.col("length") == capacity).select(
                *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packed_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.json"))
