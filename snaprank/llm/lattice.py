"""Document likelihood under a subword unigram model, over all segmentations.

The pieces come from a public SentencePiece vocabulary, together with their
scores. Since no piece spans two words, a text's probability is the product of
its words' probabilities and that of its end. A word's probability sums over
every way to cut it into pieces; a forward recursion in log space computes it
without listing them. Bytes without a piece of their own have a fallback
piece, so any text has a probability.

A vocabulary's scores say which piece came first when it was made, not how
often each occurs here. They are therefore the starting point only: the
expected number of uses in the training words re-weights them (expectation
maximisation; the pieces themselves stay as they are).

A word of the training texts is also one arc of its own from start to end of
its lattice, weighted by its count less a discount. The discounts add up to
the weight of all other paths, which is what a new word gets.

Corpus counts are kept per distinct word in a distributed table. Only tables
of bounded size reach the tasks whole: the pieces' weights and the most
frequent words. All other words meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.llm.classifier import in_fold
from snaprank.llm.common import documents, slices, stored
from snaprank.llm.tokens import tokenizer_file

FREQUENT = 200_000
CELLS = 1 << 17
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """Pieces of a vocabulary as byte strings, found by length in word matrices.

    A space marks a word's start. Pieces with capital letters are left out, as
    texts are lower-cased first.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        found: dict[bytes, float] = {}
        for i in range(model.get_piece_size()):
            text = model.id_to_piece(i).replace("▁", " ")
            special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
            if not special and text == text.translate(_LOWER) and " " not in text[1:]:
                found[text.encode()] = model.get_score(i)
        for b in range(256):
            found.setdefault(bytes([b]), min(found.values()))
        self.texts = list(found)
        scores = np.array(list(found.values()))
        # Ranks, as merge vocabularies have them, are read by Zipf's law.
        logs = -np.log(10 - scores) if scores.min() < -1000 else scores
        self.start = _normalized(logs)
        self.tables = []
        for length in sorted({len(t) for t in self.texts}):
            ids = np.array([i for i, t in enumerate(self.texts) if len(t) == length], np.int32)
            padded = np.frombuffer(b"".join(self.texts[i] + bytes(8) for i in ids), np.uint8).reshape(len(ids), -1)
            keys = _keys(padded, length)[:, 0]
            order = np.argsort(keys)
            self.tables.append((length, keys[order], ids[order]))

    def edges(self, words: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """(length, piece index or -1 at each position) for words of one length, eight zeros after each."""
        width, out = words.shape[1] - 8, []
        for length, keys, ids in self.tables:
            if length > width:
                break
            wanted = _keys(words, length)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            out.append((length, np.where(keys[at] == wanted, ids[at], -1)))
        return out


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _normalized(logs: np.ndarray) -> np.ndarray:
    top = logs.max()
    return logs - top - np.log(np.exp(logs - top).sum())


def _keys(padded: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key of the ``length`` bytes at each position; the bytes themselves up to 8."""
    rows, width = padded.shape
    padded = np.ascontiguousarray(padded)

    def eight(offset):
        return np.ndarray((rows, width - 7 - length), "<u8", padded, offset, (width, 1))

    if length <= 8:
        return eight(0) & np.uint64((1 << 8 * length) - 1)
    key = eight(0)
    for offset in [*range(8, length - 8, 8), length - 8]:
        key = key * _SPREAD
        key = (key ^ key >> np.uint64(32)) + eight(offset)
    return key


def _log_sum(terms: list[np.ndarray]) -> np.ndarray:
    stack = np.stack(terms)
    top = stack.max(axis=0)
    safe = np.where(np.isfinite(top), top, 0.0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(stack - safe).sum(axis=0)) + safe


def _forward(edges, logs: np.ndarray, width: int, rows: int):
    """Log probability of every prefix, and each edge's weight."""
    weights = [(n, np.r_[logs, -np.inf][ids]) for n, ids in edges]  # index -1 is no piece
    prefix = np.full((width + 1, rows), -np.inf)
    prefix[0] = 0.0
    for end in range(1, width + 1):
        prefix[end] = _log_sum([prefix[end - n] + w[:, end - n] for n, w in weights if n <= end])
    return prefix, weights


def _same_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of words of one length: their places in the list and their padded bytes."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    bounds = np.flatnonzero(np.r_[True, np.diff(sizes[order]) > 0, True]) if len(words) else []
    for a, b in zip(bounds[:-1], bounds[1:]):
        width = int(sizes[order[a]]) + 1
        step = max(1, CELLS // width)
        for i in range(a, b, step):
            places = order[i:min(i + step, b)]
            data = b"".join(b" " + words[p] + bytes(8) for p in places.tolist())
            yield places, np.frombuffer(data, np.uint8).reshape(len(places), width + 8)


def word_log_probs(words: list[bytes], pieces: Pieces, logs: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability, summed over all its segmentations."""
    out = np.empty(len(words))
    for places, matrix in _same_length(words):
        width = matrix.shape[1] - 8
        out[places] = _forward(pieces.edges(matrix), logs, width, len(places))[0][width]
    return out


def expected_uses(words: list[bytes], pieces: Pieces, logs: np.ndarray) -> np.ndarray:
    """How often each piece is used on average, over all segmentations of the words."""
    uses = np.zeros(len(logs))
    for places, matrix in _same_length(words):
        width, rows = matrix.shape[1] - 8, len(places)
        edges = pieces.edges(matrix)
        prefix, weights = _forward(edges, logs, width, rows)
        suffix = np.full((width + 1, rows), -np.inf)
        suffix[width] = -prefix[width]
        for begin in range(width - 1, -1, -1):
            suffix[begin] = _log_sum([suffix[begin + n] + w[:, begin] for n, w in weights if begin + n <= width])
        for (n, ids), (_, w) in zip(edges, weights):
            total = np.exp(prefix[:width + 1 - n].T + w + suffix[n:].T)
            used = ids >= 0
            uses += np.bincount(ids[used], total[used], minlength=len(uses))
    return uses


def word_table(docs: DataFrame) -> DataFrame:
    """(word, count) of the lower-cased words; ``count`` covers rows that are not ``held_out``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, others = Counter(), set()

        def table():
            words = [*counts, *(others - counts.keys())]
            return pa.record_batch({"word": pa.array(words, pa.binary()),
                                    "count": pa.array([counts[w] for w in words], pa.int64())})

        for batch in batches:
            for part, texts in slices(batch):
                for text, held_out in zip(texts, part.column("held_out").to_pylist()):
                    (others if held_out else counts).update(text.lower().split())
                if len(counts) + len(others) > 400_000:
                    yield table()
                    counts, others = Counter(), set()
        yield table()

    return (docs.select("text", "held_out").mapInArrow(run, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def trained_weights(words: DataFrame, vocabulary: str, passes: int = 3) -> np.ndarray:
    """Log probabilities of the pieces, fitted to the distinct words with a count.

    Each word weighs the same, as the pieces are for new words first of all. Each piece keeps some weight from the vocabulary's own scores, so pieces
    that the training texts lack stay possible.
    """
    start = Pieces(vocabulary).start
    logs = start
    for _ in range(passes):
        def run(batches: Iterator[pa.RecordBatch], logs=logs) -> Iterator[pa.RecordBatch]:
            pieces, uses = Pieces(vocabulary), np.zeros(len(logs))
            for batch in batches:
                uses += expected_uses(batch.column("word").to_pylist(), pieces, logs)
            used = np.flatnonzero(uses)
            yield pa.record_batch({"piece": used.astype(np.int32), "uses": uses[used]})

        found = words.where("count > 0").mapInArrow(run, "piece int, uses double").groupBy("piece").agg(F.sum("uses")).collect()
        uses = np.exp(start) * len(start) * 0.1
        for piece, n in found:
            uses[piece] += n
        logs = _normalized(np.log(uses))
    return logs


def text_scores(docs: DataFrame, vocabulary: str, frequent: int = FREQUENT) -> DataFrame:
    """Likelihoods of every row of ``docs``, which has doc_id, text and ``held_out``.

    Learns from the rows that are not held out. Null texts are empty: their
    score is the end's alone. Repeated rows and ids are scored row by row.
    ``base_score`` is the add-one estimate by whole words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "held_out")
    words = stored(word_table(docs), "words")
    texts = docs.where("not held_out").count()
    logs = trained_weights(words, vocabulary)
    total, distinct, once, twice = words.agg(F.sum("count"), *(F.count(F.when(c, 1)) for c in (
        F.col("count") > 0, F.col("count") == 1, F.col("count") == 2))).first()
    total, distinct = (total or 0) + texts, distinct + (texts > 0)
    discount = (once + 0.5) / (once + 2 * twice + 1)  # the usual estimate from counts of counts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(vocabulary)
        for batch in batches:
            others = word_log_probs(batch.column("word").to_pylist(), pieces, logs) + np.log(discount * distinct + 1)
            with np.errstate(divide="ignore"):
                own = np.log(np.maximum(batch.column("count").to_numpy() - discount, 0))
            logp = (np.logaddexp(own, others) - np.log(total + 1)) / np.log(10)
            yield pa.record_batch({"word": batch.column("word"), "count": batch.column("count"), "logp": logp})

    table = stored(words.mapInArrow(score, "word binary, count long, logp double"), "word-scores")
    common = table.orderBy(F.desc("count"), "word").limit(frequent).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((
        {w: i for i, w in enumerate(common.column("word").to_pylist())},
        np.r_[common.column("count").to_numpy(), 0], np.r_[common.column("logp").to_numpy(), 0.0]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, counts, logps = shared.value
        gains = np.log10(counts + 1)
        for batch in batches:
            for part, texts in slices(batch):
                owner, rest, times, sums = [], [], [], []
                for i, (row, text) in enumerate(zip(part.column("row").to_pylist(), texts)):
                    split = text.lower().split()
                    at = np.fromiter(map(places.get, split, repeat(-1)), np.int64, len(split))
                    # The text's own sums travel under a key that no word can have.
                    owner.append(i)
                    rest.append(b" %d" % row)
                    times.append(0)
                    sums.append((len(split), int(np.count_nonzero(counts[at])), gains[at].sum(), logps[at].sum()))
                    for word, n in Counter([split[j] for j in np.flatnonzero(at < 0)]).items():
                        owner.append(i)
                        rest.append(word)
                        times.append(n)
                        sums.append((0, 0, 0.0, 0.0))
                owner = pa.array(owner)
                columns = zip(*sums)
                yield pa.record_batch(
                    {c: part.column(c).take(owner) for c in ("row", "doc_id", "held_out")}
                    | {"word": pa.array(rest, pa.binary()), "times": pa.array(times, pa.int64())}
                    | {n: pa.array(c, t) for n, c, t in zip(
                        ("n", "seen", "gain", "logp_sum"), columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))})

    parts = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        look_up, "row long, doc_id long, held_out boolean, word binary, times long, "
                 "n long, seen long, gain double, logp_sum double")
    times = F.col("times")
    sums = (parts.join(table, "word", "left").groupBy("row", "doc_id", "held_out").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("seen") + F.when(F.col("count") > 0, times).otherwise(0)).alias("seen"),
        F.sum(F.col("gain") + F.coalesce(times * F.log10(F.col("count") + 1), F.lit(0.0))).alias("gain"),
        F.sum(F.col("logp_sum") + F.coalesce(times * F.col("logp"), F.lit(0.0))).alias("logp")))
    smallest = float(np.log10(total + distinct + 1))
    n_tokens = F.col("n") + 1
    return sums.select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), (F.col("seen") + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("gain") + float(np.log10(texts + 1)) - n_tokens * smallest).alias("base_score"),
        (F.col("logp") + float(np.log10(max(texts, 1) / (total + 1)))).alias("score"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likelihood under a model of the six sevenths that are not held out."""
    docs = documents(spark, root).select("doc_id", "text").withColumn("held_out", in_fold("doc_id", 7, 2))
    return text_scores(docs, tokenizer_file("piece_bpe_32k.model"))
