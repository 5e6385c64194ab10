"""Quality rules from tokenizer fertility, next to plain counts.

How a public subword vocabulary cuts a text tells much about it: natural text
has a steady number of characters per token, few bytes outside the vocabulary,
and tokens whose variety follows from their number. For each language, or
script where the language is unknown, the rules take the middle and the spread
of these measures over all documents and reject those far outside.

- ``chars_per_token``: characters of the words per token.
- ``byte_share``: share of tokens that are single bytes of characters that
  the vocabulary lacks.
- ``entropy``: bits per token of the text's own token frequencies, divided by
  the most possible for its length.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.llm.common import documents, slices, stored
from snaprank.llm.tokens import tokenizer_file

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
REMEMBERED = 200_000
LEAST_TEXTS = 20  # quartiles of fewer texts follow the outliers among them
FEW_BANDS = 10_000  # up to so many rows the bands go to every task, a few hundred bytes each
# Bytes of unknown characters that any text may have: a share of its tokens, or a flag emoji's eight.
BYTE_SHARE, BYTE_TOKENS = 0.05, 8
BANDED = ("chars_per_token", "byte_share", "entropy")


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of five that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), np.int64, len(windows))
    covered = np.convolve(again, np.ones(WINDOW, np.int64))
    return int(np.count_nonzero(covered))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


class Fertility(dict):
    """Token ids of words by a SentencePiece file, each distinct word encoded once."""

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.pieces.encode(word.decode()), np.int32).tobytes()
        self[word] = ids
        return ids

    def measure(self, words: list[bytes], chars: int) -> tuple[int, float | None, float | None, float | None]:
        """Tokens, characters per token, byte share and relative entropy; nulls but for the first without tokens."""
        if len(self) > REMEMBERED:
            self.clear()
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)
        if not len(ids):
            return 0, None, None, None
        counts = np.bincount(ids)
        used = np.flatnonzero(counts)
        n, counts = len(ids), counts[used]
        bits = math.log2(n) - float((counts * np.log2(counts)).sum()) / n
        byte_share = float(counts[self.is_byte[used]].sum()) / n
        return n, chars / n, byte_share, bits / math.log2(n) if n > 1 else 1.0


def script_of(text: str) -> str:
    """The script most letters belong to, by their Unicode names; "none" without letters."""
    counts = Counter()
    for char, n in Counter(text).items():
        if char.isalpha():
            counts[unicodedata.name(char, "none").split()[0].lower()] += n
    return max(counts, key=lambda s: (counts[s], s), default="none")


MEASURES = ("language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, entropy double")


def measured(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each row as struct ``row``, with the counts and measures of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = Fertility(vocabulary)
        for batch in batches:
            for part, texts in slices(batch, batch.column("row").field("text").cast(pa.string())):
                out = []
                rows = part.column("row")
                known = rows.type.get_field_index("lang") >= 0
                languages = rows.field("lang").to_pylist() if known else [None] * len(texts)
                for text, language in zip(texts, languages):
                    words = text.split()
                    chars = len(b"".join(words).decode())
                    symbols = len(text) - len(text.translate(None, SYMBOLS))
                    tokens = fertility.measure(words, chars)
                    out.append((language or script_of(text.decode()), len(words), chars, symbols, repeated_lines(text), repeated_words(words), *tokens))
                columns = list(zip(*out))
                names = [f.split()[0] for f in MEASURES.split(", ")]
                kinds = [pa.string()] + [pa.int64()] * 6 + [pa.float64()] * 3
                yield pa.record_batch({"row": part.column("row")} | {
                    n: pa.array(c, t) for n, c, t in zip(names, columns, kinds)})

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, T.StructType(rows.schema.fields + T.StructType.fromDDL(MEASURES).fields))


def fertility_bands(rows: DataFrame) -> DataFrame:
    """Quartiles of the measures for each language and size class, and ``size_ratio``.

    A class of under ``LEAST_TEXTS`` texts takes the quartiles of the nearest
    class of its language that has enough, or those of the whole language if no
    class has. ``size_ratio`` compares the most possible entropy there and here.
    """
    found = stored(
        rows.where("n_tokens > 0").select("language", "size_class", *BANDED)
        .groupingSets([["language", "size_class"], ["language"]], "language", "size_class")
        .agg(F.count(F.lit(1)).alias("n_texts"), *(
            F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_band") for m in BANDED)), "fertility-bands")
    away = F.abs(F.col("source") - F.col("size_class"))
    sources = found.where((F.col("n_texts") >= LEAST_TEXTS) | F.col("size_class").isNull()).select(
        "language", F.col("size_class").alias("source"), *(f"{m}_band" for m in BANDED))
    ratio = (F.col("source") + 0.5) / (F.col("size_class") + 0.5)
    band = F.struct(*(f"{m}_band" for m in BANDED), F.coalesce(ratio, F.lit(1.0)).alias("size_ratio"))
    return (found.where("size_class is not null").select("language", "size_class").join(sources, "language")
            .groupBy("language", "size_class")
            .agg(F.min_by(band, F.struct(away.isNull(), away, "source")).alias("band"))
            .select("language", "size_class", "band.*"))


def judged(docs: DataFrame, vocabulary: str, spread: float = 4.0) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ten words, null and empty ones among
    them, and those with over a fifth of their words in repeated windows. The
    bands come from all documents of a language whose number of tokens has
    the same power of two: from the lower quartile to the upper one, widened
    by ``spread`` times their distance (counted as 1 % of the median at
    least) on both sides. A class with too few texts is judged by the nearest one
    (``fertility_bands``); its limits of entropy then reach from equal shares of
    the most possible to equal bits per token, as either may hold. Since most texts have no bytes of unknown characters,
    the band of ``byte_share`` is widened by 5 % of the tokens or by eight tokens
    at least, so a few such characters reject no text. Rows without ``lang`` are banded by script.
    """
    rows = stored(measured(docs, vocabulary), "fertility").withColumn(
        "size_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))))
    bands = stored(fertility_bands(rows), "fertility-sources")
    if bands.limit(FEW_BANDS + 1).count() <= FEW_BANDS:
        bands = F.broadcast(bands)

    def within(measure, least=F.lit(0.0), ratio=F.lit(1.0)):
        band = F.col(f"{measure}_band")
        margin = F.greatest(spread * F.greatest(band[2] - band[0], band[1] / 100), least)
        return F.col(measure).between((band[0] - margin) * F.least(ratio, F.lit(1.0)),
                                      (band[2] + margin) * F.greatest(ratio, F.lit(1.0)))

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    few_bytes = F.greatest(F.lit(BYTE_SHARE), BYTE_TOKENS / F.nullif(F.col("n_tokens"), F.lit(0)))
    inside = F.coalesce(within("chars_per_token") & within("byte_share", few_bytes)
                        & within("entropy", ratio=F.col("size_ratio")), F.lit(False))
    return (rows.join(bands, ["language", "size_class"], "left")
            .withColumns({"base_failed": failed, "kept": ~failed & inside})
            .drop("size_ratio", *(f"{m}_band" for m in BANDED)))


def fertility_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts, measures and verdict."""
    found = judged(documents(spark, root).select("doc_id", "text", "lang"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "n_tokens", "chars_per_token", "byte_share", "entropy")
