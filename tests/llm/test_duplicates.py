"""Near duplicates and repeated passages against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

import corpus_pipeline
from snaprank.llm import common, simhash, substrings


@pytest.mark.parametrize("crowd", [50_000, 2])
def test_repeated_strings_are_removed_everywhere(docs, rows, crowd):
    length = 400
    seen = Counter(b[i:i + length] for _, t, *_ in rows for b in [(t or "").encode()] for i in range(len(b) - length + 1))
    want = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        want.append((doc_id, bytes(b for b, g in zip(data, gone) if not g)))
    got = [(r.row.doc_id, bytes(r.kept)) for r in substrings.without_repeats(docs, length, crowd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("crowd", [50_000, 2])
def test_repeated_runs_of_words_are_removed_everywhere(docs, rows, crowd):
    length, least = 400, 20
    texts = [(t or "").encode() for _, t, *_ in rows]
    words = [[(m[0], *m.span()) for m in re.finditer(rb"[^ \t\n\r\v\f]+", t)] for t in texts]
    runs = [[tuple(w for w, *_ in ws[i:i + least]) for i in range(len(ws) - least + 1)] for ws in words]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    often = Counter(run for rs in runs for run in rs)
    want = []
    for (doc_id, *_), text, ws, rs in zip(rows, texts, words, runs):
        spans = [(i, i + length) for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1]
        spans += [(ws[i][1], ws[i + least - 1][2]) for i, run in enumerate(rs) if often[run] > 1]
        gone = {i for a, b in spans for i in range(a, b)}
        want.append((doc_id, bytes(b for i, b in enumerate(text) if i not in gone)))
    got = [(r.row.doc_id, bytes(r.kept)) for r in substrings.without_repeats(docs, length, crowd, words=least).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_batches_over_time_equal_one_run(spark, docs, rows):
    batches = [spark.createDataFrame(rows[i::3], docs.schema) for i in range(3)]
    index = substrings.PassageIndex(spark, words=20)
    for batch in batches[:2]:
        index.add(batch)
    # Another session would go on from the names of the stored tables.
    later = substrings.PassageIndex(spark, words=20, folder=index.folder, levels=index.levels, found=index.found)
    later.add(batches[2])
    assert len(later.levels) < 3
    got, want = ([(r.row.doc_id, bytes(r.kept), r.spans) for r in found.collect()]
                 for found in (later.cleaned(docs), substrings.without_repeats(docs, words=20)))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_short_passages_leave_the_text_only(spark, tmp_path):
    """Passages of over 50 words but under 400 bytes stay in the counts of repeated bytes."""
    passage, long = " ".join(f"a{i}" for i in range(51)), "b" * 400
    texts = [f"one {passage} two {long}", f"three {long} four {passage}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in substrings.repeated_passages(spark, str(tmp_path)).collect()}
    # The space before the long string is repeated with it.
    assert [got[i].text for i in (0, 1)] == ["one  two", "three four "]
    assert [(got[i].n_bytes, got[i].n_removed, got[i].n_spans) for i in (0, 1)] == [(len(t), 401, 1) for t in texts]


def test_windows_indexed_in_small_parts_give_the_same(docs, monkeypatch):
    def found():
        return sorted(((r.row.doc_id, bytes(r.kept), r.spans) for r in substrings.without_repeats(docs).collect()), key=repr)

    whole = found()
    monkeypatch.setattr(substrings, "WINDOW_BYTES", 1000)
    assert found() == whole and any(spans for *_, spans in whole)


def test_long_batches_are_cut_into_parts():
    batch = pa.record_batch({"text": pa.array([None, *["made up text"] * 99])})
    parts = [(part.num_rows, len(texts)) for part, texts in common.slices(batch, most=120)]
    assert parts == [(11, 11), *[(10, 10)] * 8, (9, 9)]


def test_pipeline_removes_short_passages_of_over_50_words(spark):
    passage, shorter = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 50)))
    chinese = "".join(chr(0x4E00 + i) for i in range(140))
    texts = [f"one {passage} two {shorter} three {chinese}", f"four {shorter} five {passage} six {chinese}"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.no_repeated_passages(spark, docs, "").collect()}
    assert got == {0: f"one  two {shorter} three", 1: f"four {shorter} five  six"}


def groups_of(rows):
    """Fingerprint and smallest reachable id of every row."""
    prints = [simhash.fingerprint((r[1] or "").encode(), 4) & (2**64 - 1) for r in rows]
    parent = list(range(len(rows)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                parent[top(i)] = top(j)
    members = defaultdict(list)
    for i, r in enumerate(rows):
        members[top(i)].append(r[0])
    return [(r[0], prints[i], min((m for m in members[top(i)] if m is not None), default=None))
            for i, r in enumerate(rows)], len(members)


def test_near_duplicates_match_all_pairs(docs, rows):
    want, count = groups_of(rows)
    got = [(r.doc_id, r.fingerprint & (2**64 - 1), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == count


@pytest.mark.parametrize("small", [0, 3, 48])
def test_buckets_of_any_size_keep_groups_together(spark, monkeypatch, small):
    """Fingerprints scattered around a few centres, in few buckets, against all pairs."""
    rng = random.Random(1)
    monkeypatch.setattr(simhash, "SMALL_BUCKET", small)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(120)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    root = {r.first: r.root for r in simhash.fingerprint_groups(prints).collect()}
    for i, a in enumerate(values):
        for j in range(i):
            assert (a ^ values[j]).bit_count() > 4 or root[i] == root[j]
    found = simhash.close_pairs(prints).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 4 for r in found)


def test_one_row_stays_of_each_group(spark):
    text = "made up words that stand in both of the texts here and there"
    rows = [(9, text, "x"), (4, text.upper(), "y"), (4, text.upper(), "y"), (None, text, "z"), (None, None, "n"), (7, None, "e"), (8, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(tuple(r) for r in kept.collect()) == [(4, text.upper(), "y"), (7, None, "e")]


def test_no_rows(no_docs):
    assert substrings.without_repeats(no_docs).count() == 0
    assert simhash.near_duplicate_groups(no_docs).count() == 0
