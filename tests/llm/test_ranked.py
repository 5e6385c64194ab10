"""Ranked lexical search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from snaprank.llm import ranked

QUERIES = [(1, "ab bad ÜNÏ e"), (2, "the missing"), (3, None), (4, "don't STOP 日本語 a a b"), (5, ""), (1, "ab bad ÜNÏ e")]


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in found]


def best_by_brute_force(rows, queries, k):
    docs = [(r[0], Counter(terms(r[1]))) for r in rows]
    count = sum(bool(d) for _, d in docs)
    total = sum(d.total() for _, d in docs)
    out = []
    for query_id, text in queries:
        scores = []
        for doc_id, tfs in docs:
            m = 100 - 90 + 90 * tfs.total() * count // max(total, 1)
            score = 0
            for t in set(terms(text)):
                df = sum(t in d for _, d in docs)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * tfs[t] // (1000 * tfs[t] + 8 * m))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        out += [(query_id, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("k, most, stride", [(10, 50_000, 32), (3, 5, 1)])
def test_best_documents_match_scoring_them_all(spark, docs, rows, monkeypatch, k, most, stride):
    monkeypatch.setattr(ranked, "STRIDE", stride)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    got = [tuple(r) for r in ranked.ranked_documents(docs, queries, k, most).collect()]
    assert sorted(got, key=repr) == best_by_brute_force(rows, QUERIES, k)


def test_search_stops_before_the_lists_end():
    rng = np.random.default_rng(3)
    n = 5000
    impacts = np.r_[rng.integers(1, 100, n), rng.integers(1, 100, n)]
    impacts[[7, n + 7]] = 1000
    lists = ranked.ImpactLists(np.arange(n), np.repeat([0, 1], n), np.tile(np.arange(n), 2), impacts, 2)
    looked_up = []
    place = lists.place

    class Counting:
        def __getitem__(self, key):
            looked_up.append(len(key[1]))
            return place[key]

    lists.place = Counting()
    none = np.empty(0, np.int64)
    scores, ids = lists.search(np.array([0, 1]), (none, none), 1)
    assert (scores.tolist(), ids.tolist()) == ([2000], [7])
    assert sum(looked_up) < n / 10


def test_no_documents_or_no_queries(spark, docs, no_docs):
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert ranked.ranked_documents(no_docs, queries).count() == 0
    assert ranked.ranked_documents(docs, queries.limit(0)).count() == 0
