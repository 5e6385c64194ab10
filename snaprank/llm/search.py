"""Exact top-k search by inner product, term at a time.

Vectors are sparse: parallel arrays ``terms`` and ``weights``. A task holds
one block of candidates as postings (for each term, the vectors that have it
and their weights) and one block of queries. Each query adds its weighted
postings into a dense array of scores, one term after the other; partition
selection takes the block's best, and a merge over the blocks gives the top k.

Blocks are dealt round-robin and hold a fixed number of entries, so neither
repeated vectors nor repeated ids make a task larger.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ENTRIES = 500_000


def _flat(batch: pa.Table, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row bounds, terms and weights of the chosen rows."""
    rows = batch.select(["terms", "weights"]).take(pa.array(keep)).combine_chunks()
    terms, weights = (rows.column(c).combine_chunks() for c in ("terms", "weights"))
    sizes = np.asarray(terms.value_lengths())
    return np.r_[0, np.cumsum(sizes)], terms.flatten().to_numpy(), weights.flatten().to_numpy()


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; ties go to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= edge)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def search_block(block: pa.Table, k: int) -> pa.Table:
    """The top k of one block of candidates for each query sent to it."""
    asks = block.column("asks").to_numpy()
    queries, candidates = np.flatnonzero(asks), np.flatnonzero(~asks)
    rows, ids = block.column("row").to_numpy(), block.column("id").to_numpy()
    bounds, terms, weights = _flat(block, candidates)
    order = np.argsort(terms, kind="stable")
    owner = np.repeat(np.arange(len(candidates)), np.diff(bounds))[order]
    weights = weights[order]
    names, first = np.unique(terms[order], return_index=True)
    postings = dict(zip(names.tolist(), zip(first.tolist(), np.r_[first[1:], len(terms)].tolist())))
    candidate_rows, candidate_ids = rows[candidates], ids[candidates]
    q_bounds, q_terms, q_weights = _flat(block, queries)
    found = []
    for n, query in enumerate(queries):
        scores = np.zeros(len(candidates), np.int64)
        part = slice(q_bounds[n], q_bounds[n + 1])
        for term, weight in zip(q_terms[part].tolist(), q_weights[part].tolist()):
            a, b = postings.get(term, (0, 0))
            scores[owner[a:b]] += weight * weights[a:b]
        other = np.flatnonzero(candidate_rows != rows[query])
        best = other[best_of(scores[other], candidate_ids[other], k)]
        found.append((np.full(len(best), rows[query]), np.full(len(best), ids[query]), candidate_ids[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 4
    return pa.table(dict(zip(("query_row", "query_id", "id", "score"), columns)))


def top_k(vectors: DataFrame, is_query, k: int = 10, entries: int = ENTRIES) -> DataFrame:
    """(query_id, rank, id, score) for the rows of ``vectors`` that ``is_query`` marks.

    ``vectors`` has ``id`` (long), ``terms`` (array of int, each at most once)
    and ``weights`` (array of long). All other rows are candidates, also those
    without a common term (score 0). Repeated rows are candidates for each
    other, and a repeated query is answered each time. Rows with a null in any
    of the three columns take no part. Scores must fit in 64 bits.
    """
    vectors = vectors.select("id", "terms", "weights").dropna()
    size = F.sum(F.size("terms") + 1)
    total, asked = vectors.agg(size, size.alias("asked")).first()[0], \
        vectors.where(is_query).agg(size).first()[0]
    n_candidates, n_queries = max(1, -(-(total or 0) // entries)), max(1, -(-(asked or 0) // entries))
    row = F.monotonically_increasing_id()

    def every(n):
        return F.sequence(F.lit(0), F.lit(n - 1))

    # A cell is a pair of blocks. Both kinds of copies come from one scan, so a row keeps its number.
    candidate = F.transform(every(n_queries), lambda q: F.struct(
        (F.col("row") % n_candidates).cast("int").alias("block"), q.alias("queries"), F.lit(False).alias("asks")))
    query = F.transform(every(n_candidates), lambda c: F.struct(
        c.alias("block"), (F.col("row") % n_queries).cast("int").alias("queries"), F.lit(True).alias("asks")))
    copies = F.when(F.col("query"), F.concat(candidate, query)).otherwise(candidate)
    cells = (vectors.withColumns({"row": row, "query": F.coalesce(is_query, F.lit(False))})
             .select("row", "id", "terms", "weights", F.explode(copies).alias("cell"))
             .select("row", "id", "terms", "weights", "cell.*"))
    found = cells.groupBy("block", "queries").applyInArrow(
        lambda block: search_block(block, k), "query_row long, query_id long, id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def scaled_terms(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Dense vectors as sparse rows of whole numbers; null for those with unusable components."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    entries = F.filter(F.transform(whole, lambda w, i: F.struct(i.alias("term"), w.alias("weight"))),
                       lambda e: e["weight"] != 0)
    return (vectors.select(F.col("vec_id").cast("long").alias("id"), F.when(usable, entries).alias("entries"))
            .select("id", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = scaled_terms(spark.read.parquet(f"{root}/embeddings.parquet"))
    return top_k(vectors, F.col("id") % 100 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
