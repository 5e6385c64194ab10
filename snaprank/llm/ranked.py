"""Ranked lexical search with the Best Position Algorithm.

Each term of a query has an impact list: the documents that hold the term, in
order of what it adds to their score. The lists are read from the top, side by
side. A document met for the first time is looked up directly in all other
lists, which gives its whole score and also marks its places there as seen. A
list's best position is the end of its unbroken run of seen places, often far
beyond the last place read. No document still unseen can score more than the
impacts that follow the best positions add up to, so the search stops once
this bound is strictly below the k-th score.

A task builds the lists for one block of documents after the other and keeps
the best documents found so far, whose k-th score also stops the next block's
search. The tasks' results are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.llm.common import documents, slices, stored
from snaprank.llm.search import best_of

# Lower-cases A-Z and puts a space for every ASCII character that is neither letter nor digit.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
QUERY_TERMS = 50_000   # terms of the queries searched in one pass
BLOCK_CELLS = 1 << 24  # terms times documents of one block
STRIDE = 32            # places read at first; doubles with each reading
NO_ID = (1 << 63) - 1


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def query_blocks(queries: DataFrame, most: int) -> Iterator[list[tuple[int, set[bytes]]]]:
    """(id, terms) of each query, in blocks with at most ``most`` terms or one query."""
    block, size = [], 0
    for query_id, text in queries.toLocalIterator():
        terms = set(terms_of((text or "").encode()))
        size += len(terms) + 1
        if block and size > most:
            yield block
            block, size = [], len(terms) + 1
        block.append((query_id, terms))
    yield block


def counted_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per row its id, its number of terms, and the terms in ``numbers`` with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            for part, texts in slices(batch):
                sizes, bounds, terms, counts = [], [0], [], []
                for text in texts:
                    words = terms_of(text)
                    found = Counter(words)
                    known = numbers.keys() & found.keys() if len(numbers) < len(found) else [t for t in found if t in numbers]
                    terms += [numbers[t] for t in known]
                    counts += [found[t] for t in known]
                    sizes.append(len(words))
                    bounds.append(len(terms))
                bounds = pa.array(bounds, pa.int32())
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "size": pa.array(sizes, pa.int64()),
                    "terms": pa.ListArray.from_arrays(bounds, pa.array(terms, pa.int32())),
                    "counts": pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))})

    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, size long, terms array<int>, counts array<int>"))


class ImpactLists:
    """The impact lists of one block of documents, with direct access by document.

    ``impacts`` and ``docs`` hold all lists, one after the other, from place 1
    on. ``place`` tells where a term's list has a document; 0 stands for none.
    """

    def __init__(self, ids: np.ndarray, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((-impacts, terms))
        terms = terms[order]
        self.ids = ids
        self.docs = np.r_[0, docs[order]]
        self.impacts = np.r_[0, impacts[order]]
        self.place = np.zeros((n_terms, len(ids)), np.int32)
        self.place[terms, self.docs[1:]] = np.arange(1, len(self.docs))
        self.bounds = np.searchsorted(terms, np.arange(n_terms + 1)) + 1

    def search(self, terms: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best among ``best`` and this block's documents."""
        begin, end = self.bounds[terms], self.bounds[terms + 1]
        position, seen = begin.copy(), np.zeros(len(self.ids), bool)
        read, stride = 0, STRIDE
        while True:
            following = np.where(position < end, self.impacts[np.minimum(position, len(self.impacts) - 1)], 0)
            bound = following.sum()
            if not bound or len(best[0]) == k and bound < best[0][-1]:
                return best
            met = np.concatenate([self.docs[a:b] for a, b in zip(begin + read, np.minimum(begin + read + stride, end)) if a < b]
                                 or [self.docs[:0]])
            read, stride = read + stride, stride * 2
            new = np.unique(met[~seen[met]])
            if not len(new):
                continue
            seen[new] = True
            scores = self.impacts[self.place[terms[:, None], new]].sum(axis=0)
            scores, ids = np.r_[best[0], scores], np.r_[best[1], self.ids[new]]
            top = best_of(scores, ids, k)
            best = scores[top], ids[top]
            for i in np.flatnonzero(position < end):
                position[i] = self._first_unseen(seen, position[i], end[i])

    def _first_unseen(self, seen: np.ndarray, position: int, end: int) -> int:
        while position < end:
            window = seen[self.docs[position:min(position + 4 * STRIDE, end)]]
            if not window.all():
                return position + window.argmin()
            position += len(window)
        return position


def searched(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(query, doc_id, score): each task's k best documents for each query."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        rows = max(1, BLOCK_CELLS // len(weights))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                terms, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                docs = np.repeat(np.arange(part.num_rows), np.asarray(part.column("terms").value_lengths()))
                length = 100 - 90 + 90 * part.column("size").to_numpy() * n_docs // n_terms
                impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
                lists = ImpactLists(part.column("doc_id").to_numpy(), terms, docs, impacts, len(weights))
                best = [lists.search(query, found, k) for query, found in zip(queries, best)]
        for query, (scores, ids) in enumerate(best):
            yield pa.record_batch({"query": np.full(len(ids), query), "doc_id": ids, "score": scores})

    return counted.mapInArrow(run, "query long, doc_id long, score long").where("score > 0")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, most: int = QUERY_TERMS) -> DataFrame:
    """(query_id, rank, doc_id, score): the k documents that score highest for each query.

    ``queries`` has a long id and a text. Terms are runs of ASCII letters and
    digits and of all other characters beyond ASCII. Rare terms weigh more,
    and repeats and long documents count with falling returns. Only scores
    above 0 are returned; ties go to the smaller doc_id, rows without an id
    come last among them. Null texts have no terms. Repeated documents are
    ranked each, and a repeated query is answered each time.
    """
    found = None
    for block in query_blocks(queries, most):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        part = _ranked_block(docs, block, numbers, k)
        found = part if found is None else found.unionByName(part)
    return found


def _ranked_block(docs: DataFrame, block: list[tuple[int, set[bytes]]], numbers: dict[bytes, int], k: int) -> DataFrame:
    counted = stored(counted_terms(docs, numbers), "term-counts")
    n_docs, n_terms = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(max(len(numbers), 1), np.int64)
    for term, count in held:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1)))
    asked = [np.array(sorted(numbers[t] for t in terms), np.int64) for _, terms in block]
    best = searched(counted, asked, weights, n_docs, max(n_terms, 1), k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ids = F.array(*(F.lit(query_id).cast("long") for query_id, _ in block)) if block else F.array().cast("array<long>")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.get(ids, F.col("query").cast("int")).alias("query_id"), "rank",
                    F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text")
    return ranked_documents(documents(spark, root), items).withColumnRenamed("query_id", "item_id")
