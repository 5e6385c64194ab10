"""Quality classifier: naive Bayes features under a linear support vector machine.

A text becomes a set of n-gram indicators: byte n-grams of one to three bytes,
and n-grams of word shapes (case, digits, marks, and whether a word repeats
the one before), hashed into a fixed number of places. Each indicator is
scaled by the log ratio of its share in the two classes, and dual coordinate
descent fits a linear hinge-loss model to them. A logistic curve fitted to
margins from held-back folds turns a margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.llm.common import documents, slices

PLACES = 1 << 18
SAMPLE = 4_000
FOLDS = 4


def _shape(word: bytes) -> int:
    text = word.decode()
    stem = text.strip("#*$%&|<>!.,;:?()\"'-")
    case = 1 if stem.islower() else 2 if stem.istitle() else 3 if stem.isupper() else 4 if stem.isdigit() else 5 if stem else 0
    mark = 0 if text[-1] == stem[-1:] else ord(text[-1]) & 1023
    return case | mark << 3


class Features(dict):
    """Places of a text's n-gram indicators; keeps the shapes of words it has seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = shape = _shape(word)
        return shape

    def places(self, text: bytes) -> np.ndarray:
        if len(self) > 150_000:
            self.clear()
        present = np.zeros(PLACES, bool)
        grams = np.frombuffer(text, np.uint8).astype(np.uint64)
        self._mark(present, grams, np.uint64(257))
        words = text.split()
        if words:
            shapes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
            again = np.fromiter((a == b for a, b in zip(words[1:], words)), np.uint64, len(words) - 1)
            shapes[1:] |= again << np.uint64(14)
            self._mark(present, shapes + np.uint64(1 << 16), np.uint64(1 << 17))
        return np.flatnonzero(present).astype(np.int32)

    @staticmethod
    def _mark(present: np.ndarray, units: np.ndarray, base: np.uint64) -> None:
        """Mark the n-grams of one to three units."""
        grams = units + np.uint64(1)
        for n in range(3):
            if n:
                grams = grams[:-1] * base + units[n:] + np.uint64(1)
            if not len(grams):
                return
            present[(grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)] = True


def class_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each indicator's smoothed share in the good and the bad class."""
    counts = np.ones((2, PLACES))
    for row, is_good in zip(rows, good):
        counts[0 if is_good else 1, row] += 1
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def hinge_fit(rows: list[np.ndarray], good: np.ndarray, penalty: float = 1.0, passes: int = 12,
              seed: int = 7) -> np.ndarray:
    """Weights of the indicators, with the intercept last, by dual coordinate descent.

    Rows are scaled to unit length, and each class weighs the same in total.
    """
    ratios = class_ratios(rows, good)
    values = [ratios[r] for r in rows]
    norms = [np.sqrt((v * v).sum()) or 1.0 for v in values]
    values = [(v / n).astype(np.float32) for v, n in zip(values, norms)]
    share = good.mean()
    bound = penalty * np.where(good, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    sign = np.where(good, 1.0, -1.0)
    weights, intercept, duals = np.zeros(PLACES), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + intercept) - 1
            dual = min(max(duals[i] - slack / 2, 0.0), bound[i])  # each row's squared length is 1, plus 1
            if dual != duals[i]:
                change = (dual - duals[i]) * sign[i]
                weights[rows[i]] += change * values[i]
                intercept += change
                duals[i] = dual
    return np.r_[weights, intercept, ratios]


def margin(model: np.ndarray, places: np.ndarray) -> float:
    scaled = model[PLACES + 1:][places]
    length = np.sqrt((scaled * scaled).sum()) or 1.0
    return float(model[places] @ scaled / length + model[PLACES])


def logistic_fit(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of a good text given its margin (Newton's method)."""
    x = np.c_[margins, np.ones(len(margins))]
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (target - p) - 1e-3 * fit
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fit = fit + step
        if np.abs(step).max() < 1e-8:
            break
    return float(fit[0]), float(fit[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Model, slope and offset. The curve is fitted to margins of rows that their model has not seen."""
    margins = np.zeros(len(rows))
    fold = np.arange(len(rows)) % FOLDS
    for f in range(FOLDS):
        part = hinge_fit([r for r, k in zip(rows, fold) if k != f], good[fold != f])
        for i in np.flatnonzero(fold == f):
            margins[i] = margin(part, rows[i])
    return hinge_fit(rows, good), *logistic_fit(margins, good)


def trained(examples: DataFrame, sample: int = SAMPLE) -> bytes:
    """Fit on at most ``sample`` rows of (text, good), chosen by a hash of the text.

    One task fits the model. It keeps the places of each text's indicators, not
    the text, so the sample's size bounds its memory; the model, of fixed
    size, is all that comes back. With one class only or no
    rows at all there is nothing to learn: every score is then 1, 0 or 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, good, features = [], [], Features()
        for batch in batches:
            for part, texts in slices(batch):
                rows += [features.places(t) for t in texts]
                good += part.column("good").to_pylist()
        good = np.array(good, bool)
        if len(set(good.tolist())) == 2:
            model, slope, offset = fit(rows, good)
        else:
            model, slope = np.zeros(2 * PLACES + 1), 0.0
            offset = 0.0 if not len(good) else 30.0 if good[0] else -30.0
        yield pa.record_batch({"model": pa.array([np.r_[model, slope, offset].astype("<f4").tobytes()], pa.binary())})

    chosen = (examples.select(F.col("text").cast("string"), F.col("good").cast("boolean")).where("good is not null")
              .orderBy(F.xxhash64("text"), "text").limit(sample))
    rows = chosen.repartition(1).mapInArrow(run, "model binary").collect()
    return bytes(rows[0].model) if rows else np.zeros(2 * PLACES + 3, "<f4").tobytes()


def scored(docs: DataFrame, model: bytes) -> DataFrame:
    """Each row as struct ``row``, with ``score``: how likely its text is good.

    Only the text counts; null texts are scored as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.frombuffer(shared.value, "<f4").astype(np.float64)
        weights, (slope, offset) = values[:-2], values[-2:]
        features = Features()
        for batch in batches:
            for part, texts in slices(batch, batch.column("row").field("text").cast(pa.string())):
                margins = np.array([margin(weights, features.places(t)) for t in texts])
                scores = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
                yield pa.record_batch({"row": part.column("row"), "score": scores})

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())]))


def in_fold(column, folds: int, fold: int):
    """Whether the checksum of an id's text leaves ``fold``; false for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_examples(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(text, good) of ``sample`` labelled documents outside the held-out fifth.

    They are chosen by a hash of the id before any text is read.
    """
    marks = (labels.where(~in_fold("doc_id", 5, 0)).groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    marks = F.broadcast(marks)  # two short columns, at most ``sample`` rows
    return docs.select("doc_id", "text").join(marks, "doc_id").select("text", "good")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and the class it gives."""
    docs = documents(spark, root).select("doc_id", "text")
    model = trained(quality_examples(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored(docs, model).select(
        "row.doc_id", in_fold("row.doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
