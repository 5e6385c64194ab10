"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled from a vocabulary file. Its normaliser writes a
space as the word mark and puts one in front of the text; its piece arcs read
a piece's characters and write its id at the cost of the negated score; and a
character without a piece is read by a fallback that writes its UTF-8 bytes.
Composed with a text, it accepts every segmentation, and the shortest path in
the tropical semiring (costs add along a path, the least wins) is the encoding.

As no piece goes on from a character to a word mark, the best path passes each
such place, and the stretches between are solved, and remembered, one by one.
Most vocabularies do not mix letters with other characters in a piece either;
then the path passes these borders too, and stretches are shorter.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.llm.common import documents, slices
from snaprank.llm.tokens import tokenizer_file

MARK = "▁"
REMEMBERED = 500_000
UNKNOWN_COST = 10.0
_WORDS = re.compile(" +[^ ]*|[^ ]+")
_RUNS = re.compile(r" *[^\W\d_²]+| *(?:[^\w ]|[\d_²])+| +")


class Transducer(dict):
    """Encodes and decodes texts; as a dictionary, holds the ids of stretches seen so far.

    Equally short paths are told apart by their last pieces: the longer one wins.
    """

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only vocabularies that keep characters and white space as they are can be compiled")
        self.prefix = " " if rules.add_dummy_prefix else ""
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.start: dict = {}
        self.stretches = _RUNS
        self.byte_ids, self.spelled, least = {}, [], 0.0
        for i, piece in enumerate(model.pieces):
            if piece.type == kinds.BYTE:
                value = int(piece.piece[1:-1], 16)
                self.byte_ids[value] = i
                self.spelled.append(bytes([value]))
                continue
            self.spelled.append(b"" if piece.type == kinds.CONTROL else piece.piece.replace(MARK, " ").encode())
            if piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                text = piece.piece.replace(MARK, " ")
                if re.search("[^ ] ", text):
                    raise ValueError(f"piece {piece.piece!r} spans two words")
                if len(_RUNS.findall(text)) > 1:
                    self.stretches = _WORDS
                state = self.start
                for char in text:
                    state = state.setdefault(char, {})
                state[""] = (-piece.score, i)
                least = min(least, piece.score)
        self.fallback_cost = UNKNOWN_COST - least

    def __missing__(self, stretch: str) -> bytes:
        path = self.shortest_path(stretch)
        self[stretch] = ids = struct.pack(f"<{len(path)}I", *path)
        return ids

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the cheapest path through the transducer composed with ``text``."""
        size = len(text)
        cost, begins, arcs = [0.0] + [float("inf")] * size, [0] * (size + 1), [0] * (size + 1)
        for begin in range(size):
            sofar, end = cost[begin], begin + 1
            first = state = self.start.get(text[begin])
            while state:
                if "" in state:
                    price, piece = state[""]
                    if sofar + price < cost[end]:
                        cost[end], begins[end], arcs[end] = sofar + price, begin, piece
                if end == size:
                    break
                state = state.get(text[end])
                end += 1
            if (not first or "" not in first) and sofar + self.fallback_cost < cost[begin + 1]:
                cost[begin + 1], begins[begin + 1], arcs[begin + 1] = sofar + self.fallback_cost, begin, None
        ids = []
        while size:
            begin, piece = begins[size], arcs[size]
            ids += [piece] if piece is not None else [self.byte_ids[b] for b in reversed(text[begin].encode())]
            size = begin
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian uint32; an empty text has none."""
        if len(self) > REMEMBERED:
            self.clear()
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.stretches.findall(self.prefix + text)))

    def decode(self, ids: np.ndarray) -> str:
        """The text whose encoding is ``ids``."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(self.prefix)


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each row as struct ``row``, with its text's ``ids`` (little-endian uint32).

    Null and empty texts have no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(vocabulary)
        for batch in batches:
            for part, texts in slices(batch, batch.column("row").field("text").cast(pa.string())):
                yield pa.record_batch({"row": part.column("row"),
                                       "ids": pa.array([transducer.encode(t.decode()) for t in texts], pa.binary())})

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("ids", T.BinaryType())]))


def decoded(rows: DataFrame, vocabulary: str) -> DataFrame:
    """``rows`` of ``encoded`` with ``decoded``, the text that the ids spell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(vocabulary)
        for batch in batches:
            for part, ids in slices(batch, batch.column("ids")):
                texts = [transducer.decode(np.frombuffer(i, "<u4")) for i in ids]
                yield pa.record_batch({c: part.column(c) for c in ("row", "ids")} | {"decoded": pa.array(texts, pa.string())})

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of pieces, their checksum, and whether they spell its text again."""
    path = tokenizer_file("piece_bpe_32k.model")
    rows = decoded(encoded(documents(spark, root).select("doc_id", "text"), path), path)
    return rows.select("row.doc_id", (F.length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                       (F.col("decoded") == F.coalesce("row.text", F.lit(""))).alias("round_trip"))
