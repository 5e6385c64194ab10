"""Overlaps of text filters against applying them in every order."""

import re
from itertools import permutations

import pytest

from snaprank.llm import interactions


def failed_filters(rows):
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = {name for name, failed in zip("ABCD", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text)]) if failed}
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows):
            fails.add("E")
        out.append(fails)
    return out


def by_removal(rows, labels):
    """Every order applied for real, step by step."""
    fails = failed_filters(rows)
    out = {}
    for part in {r[2] or "" for r in rows}:
        mine = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                left -= gone
                shapley[f] += len(gone)
                marks = [labels.get(rows[i][0], (0, 0)) for i in gone]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in fails[i] for i in mine) - len(gone),
                    sum(fails[i] == {f} for i in mine), sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def mixed(rows):
    """The shared rows, and some long clean, loud and repeated ones."""
    clean = " ".join(f"w{i}" for i in range(250))
    more = [clean, clean, clean.replace("w7", "$"), clean.upper(), "A" + clean, clean + "\v", ("ab cd " * 150), None, ""]
    return rows + [(100 + i, t, ("en", "de", None)[i % 3], "a", "b") for i, t in enumerate(more)]


def test_counts_match_removing_in_every_order(spark, mixed, docs):
    labels = {r[0]: (i % 3 == 0, i % 4 == 0) for i, r in enumerate(mixed) if r[0] is not None and i % 5}
    marked = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(9999, None, None)],
                                   "doc_id long, quality int, toxic int")
    table = spark.createDataFrame(mixed, docs.schema).repartition(3)
    got = interactions.interactions(interactions.failure_sets(table), marked).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == by_removal(mixed, labels)
    assert len(got) == 600 * len({r[2] or "" for r in mixed})


def test_shapley_values_are_exact_shares():
    removed = [0 if not s else 3 + 7 * s.bit_count() + s % 5 for s in range(32)]
    want = [0] * 5
    for order in permutations(range(5)):
        before = 0
        for i in order:
            want[i] += removed[before | 1 << i] - removed[before]
            before |= 1 << i
    assert [value * 120 for value in interactions.shapley_values(removed)] == want


def test_no_documents(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interactions.interactions(interactions.failure_sets(no_docs), labels).count() == 0
