"""Language identification by cross-parsing entropy.

A text is cut into phrases, each as long as the labelled text of a language
allows: the longest string from here on that occurs anywhere in it. In the
text's own language the phrases are long and few. The number of phrases, times
the bits it takes to name a place in the labelled text, estimates the text's
entropy under that language, and the language with the lowest one wins.

A suffix automaton of the labelled text finds the phrases: it accepts exactly
the strings that occur in the text, so a phrase ends where no transition
leads on. All texts of a batch walk through it side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.llm.classifier import in_fold
from snaprank.llm.common import documents, slices

ROWS = 256             # labelled documents to learn a language from
PASSAGE = 256          # bytes taken from the middle of each
ALL_PASSAGES = 1 << 20  # bytes over all languages; with many languages each gets less
STRETCH = 1024         # texts are parsed in stretches of so many bytes
# ASCII characters other than letters count as spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def letters_only(text: bytes) -> bytes:
    """The text in lower case, with one space for everything between words; empty if it has no letter."""
    lower = text.decode(errors="replace").lower()
    words = lower.encode(errors="replace").translate(LETTERS).split()
    plain = b" ".join(words)
    if not plain or plain.isascii() or any(map(str.isalpha, lower)):
        return plain
    return b""


def suffix_automaton(text: bytes) -> np.ndarray:
    """The automaton of all strings in ``text``: rows of state, byte and next state. State 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        last = new
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at < 0:
            continue
        old = moves[at][byte]
        if length[old] == length[at] + 1:
            link[new] = old
            continue
        # Longer strings share the state, so the shorter ones move to a copy of it.
        copy = len(moves)
        moves.append(dict(moves[old]))
        length.append(length[at] + 1)
        link.append(link[old])
        link[old] = link[new] = copy
        while at >= 0 and moves[at].get(byte) == old:
            moves[at][byte] = copy
            at = link[at]
    return np.array([(state, byte, to) for state, steps in enumerate(moves) for byte, to in steps.items()],
                    np.int32).reshape(-1, 3)


class Parser:
    """Counts the phrases of texts under one language."""

    def __init__(self, moves: np.ndarray, size: int):
        used = np.unique(moves[:, 1])
        self.width = len(used) + 1
        self.kinds = np.zeros(256, np.uint8)  # 0: a byte that the labelled text lacks
        self.kinds[used] = np.arange(1, self.width)
        # A state is known by the start of its row, so that one addition finds the transition.
        self.table = np.zeros((int(moves[:, [0, 2]].max(initial=0)) + 1) * self.width, np.int32)
        self.table[moves[:, 0] * self.width + self.kinds[moves[:, 1]]] = moves[:, 2] * self.width
        self.bits = np.log2(size + 2)

    def phrases(self, data: np.ndarray, starts: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Phrases per stretch; ``reach[i]`` of them, the first ones, have a byte i."""
        kinds = self.kinds[data]
        state, count = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
        for step, n in enumerate(reach.tolist()):
            kind = kinds[starts[:n] + step]
            now = state[:n]
            after = self.table[now + kind]
            stopped = after == 0
            fresh = self.table[kind]
            # The phrase before ends here, and a byte without transition is one by itself.
            count[:n] += (stopped & (now > 0)) + (fresh == 0).astype(np.int32)
            state[:n] = np.where(stopped, fresh, after)
        return count + (state > 0)


def entropies(texts: list[bytes], parsers: list[Parser]) -> np.ndarray:
    """Bits per byte of each text (row) under each language (column)."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    pieces = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(texts)), pieces)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
    lengths = np.minimum(sizes[owner] - offset, STRETCH)
    order = np.argsort(-lengths, kind="stable")
    starts = ((np.cumsum(sizes) - sizes)[owner] + offset)[order]
    reach = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    data = np.frombuffer(b"".join(texts), np.uint8)
    bits = [np.bincount(owner[order], p.phrases(data, starts, reach), len(texts)) * p.bits for p in parsers]
    return np.stack(bits, axis=1) / np.maximum(sizes, 1)[:, None]


def learned(labelled: DataFrame, rows: int = ROWS, passage: int = PASSAGE) -> list[tuple[str, int, np.ndarray]]:
    """(language, size, automaton) for every ``lang`` of the labelled documents.

    A language is learned from a bounded sample: the middle of ``rows`` of its
    documents, chosen by a hash of the id. Repeated passages are used once.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").where("lang is not null")
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows).select("doc_id", "lang").distinct())
    languages = chosen.select("lang").distinct().count()
    share = max(passage, min(rows * passage, ALL_PASSAGES // max(languages, 1)))

    def middles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                plain = [letters_only(t) for t in texts]
                middle = [t[max(len(t) - passage, 0) // 2:][:passage] for t in plain]
                yield pa.record_batch({"lang": part.column("lang"), "passage": pa.array(middle, pa.binary())})

    def build(table: pa.Table) -> pa.Table:
        passages = sorted(set(table.column("passage").to_pylist()), key=xxhash.xxh3_64_digest)
        text = b"\0".join(passages)[:share]  # no text has this byte, so no phrase goes across passages
        return pa.table({"lang": table.column("lang")[:1], "size": pa.array([len(text)], pa.int64()),
                         "moves": pa.array([suffix_automaton(text).tobytes()], pa.binary())})

    # Far smaller than the automata that come out: up to ``rows`` ids per language.
    texts = labelled.select("doc_id", "lang", F.col("text").cast("string")).join(F.broadcast(chosen), ["doc_id", "lang"])
    models = (texts.select("lang", "text").mapInArrow(middles, "lang string, passage binary").where("length(passage) > 0")
              .groupBy("lang").applyInArrow(build, "lang string, size long, moves binary"))
    return sorted((m.lang, m.size, np.frombuffer(m.moves, np.int32).reshape(-1, 3)) for m in models.collect())


def identified(docs: DataFrame, models: list[tuple[str, int, np.ndarray]]) -> DataFrame:
    """Each row as struct ``row``, with ``lang_pred`` and ``score``.

    ``score`` tells how clearly the language won: 0 if another one has the same
    entropy, near 1 if all others have a far higher one. Texts that are null
    or without a letter, and all texts if no language is known, give ``und``
    and 0. Ties go to the name that comes first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _, _ in shared.value]
        parsers = [Parser(moves, size) for _, size, moves in shared.value]
        for batch in batches:
            for part, texts in slices(batch, batch.column("row").field("text").cast(pa.string())):
                plain = [letters_only(t) for t in texts]
                found, score = ["und"] * len(plain), np.zeros(len(plain))
                if parsers:
                    bits = entropies(plain, parsers)
                    best = bits.argmin(axis=1)
                    found = [names[b] if t else "und" for b, t in zip(best, plain)]
                    low = np.sort(np.c_[bits, np.full(len(bits), np.inf)], axis=1)[:, :2]
                    score = np.where([bool(t) for t in plain], 1 - low[:, 0] / np.maximum(low[:, 1], 1e-9), 0.0)
                yield pa.record_batch({"row": part.column("row"), "lang_pred": pa.array(found, pa.string()), "score": score})

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()),
                                              T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    docs = documents(spark, root)
    models = learned(docs.where(~in_fold("doc_id", 4, 2)))
    return identified(docs.select("doc_id", "text"), models).select(
        "row.doc_id", in_fold("row.doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
