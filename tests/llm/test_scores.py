"""Search, likelihood, rules, classifier and licenses against plain versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaprank.llm import classifier, fertility, lattice, licenses, search
from snaprank.llm.tokens import tokenizer_file

VOCABULARY = "piece_bpe_32k.model"


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in rng.integers(-3, 4, 6) / 1024] for _ in range(300)]
    rows = list(enumerate(vectors)) + [(100, vectors[100]), (7, None), (200, [1.0, None]), (300, [float("nan")]), (None, [1.0])]
    found = search.top_k(search.scaled_terms(spark.createDataFrame(rows, "vec_id long, embedding array<float>")),
                         F.col("id") % 100 == 0, k=10, entries=400).collect()
    usable = [(i, np.rint(np.array(v) * 1024).astype(int)) for i, v in rows[:301]]
    want = []
    for n, (i, v) in enumerate(usable):
        if i % 100 == 0:
            best = sorted((-int(v @ w), j) for m, (j, w) in enumerate(usable) if m != n)[:10]
            want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_word_probability_sums_over_all_segmentations():
    pieces = lattice.Pieces(tokenizer_file(VOCABULARY))
    known = {t: math.exp(p) for t, p in zip(pieces.texts, pieces.start)}
    words = [b"the", b"internationalization", "straße,".encode(), b"x" * 40, "日本語".encode()]

    def total(text):
        sums = [1.0] + [0.0] * len(text)
        for end in range(1, len(text) + 1):
            sums[end] = sum(sums[a] * known.get(text[a:end], 0) for a in range(end))
        return math.log(sums[-1])

    assert lattice.word_log_probs(words, pieces, pieces.start) == pytest.approx([total(b" " + w) for w in words])
    uses = lattice.expected_uses(words[:2], pieces, pieces.start)
    assert sum(n * len(t) for n, t in zip(uses, pieces.texts)) == pytest.approx(sum(len(w) + 1 for w in words[:2]))


def test_likelihood_counts(docs, rows):
    marked = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))
    got = lattice.text_scores(marked, tokenizer_file(VOCABULARY), frequent=20).collect()
    split = [(i, (t or "").encode().lower().split() + [None]) for i, t, *_ in rows]
    counts = Counter(w for i, ws in split if i is None or i % 5 for w in ws)
    size = sum(counts.values()) + len(counts) + 1
    want = sorted((repr(i), len(ws), sum(counts[w] > 0 for w in ws),
                   round(sum(math.log10((counts[w] + 1) / size) for w in ws), 6)) for i, ws in split)
    assert sorted((repr(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and r.train_tokens == sum(counts.values()) for r in got)


def test_rules_count_as_stated(docs, rows):
    got = fertility.judged(docs, tokenizer_file(VOCABULARY)).collect()
    want = []
    for doc_id, text, *_ in rows:
        words, lines = (text or "").encode().split(), [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        again = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        want.append((repr(doc_id), len(words), len(lines) - len(set(lines)), len(again),
                     len(words) < 10 or 100 * len(again) > 20 * len(words)))
    assert sorted((repr(r.row.doc_id), r.n_words, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == sorted(want)
    assert not any(r.kept and r.base_failed for r in got)


def plain_texts(count, length, seed=4):
    rng = np.random.default_rng(seed)
    words = "the river runs past old houses and a quiet mill where people buy fresh bread every morning before work starts".split()
    return [" ".join(rng.choice(words, length + int(rng.integers(0, length // 8)))) for _ in range(count)]


@pytest.mark.parametrize("length", [24, 300])
def test_one_unknown_character_rejects_no_text(spark, length):
    texts = plain_texts(60, length)
    texts += [texts[0] + " \U0001F1F3\U0001F1F4", texts[1] + " \U0002070E", texts[2] + " \U0002070E" * length]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.row.doc_id: r for r in fertility.judged(docs, tokenizer_file(VOCABULARY)).collect()}
    assert got[60].byte_share > 0 and got[60].kept and got[61].byte_share > 0 and got[61].kept
    assert not got[62].kept


def test_outliers_in_small_groups_are_rejected(spark):
    usual = plain_texts(60, 300)
    # The only long texts: a usual one, and one of letters that stand apart.
    rows = [(i, t, "en") for i, t in enumerate(usual)]
    rows += [(60, plain_texts(1, 1200)[0], "en"), (61, " ".join("qxzjkvwbpfgmhdtlnrs"[i % 19] for i in np.random.default_rng(1).integers(0, 19, 1200)), "en")]
    # A language with few texts of each size.
    rows += [(100 + i, plain_texts(1, 30 << i % 5, i)[0], "xx") for i in range(12)]
    got = {r.row.doc_id: r for r in fertility.judged(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file(VOCABULARY)).collect()}
    assert not got[61].base_failed and not got[61].kept
    assert [i for i, r in got.items() if not r.kept] == [61]


def test_classifier_learns_a_style(spark):
    # Made-up examples: bad texts shout, good ones don't.
    rng = np.random.default_rng(2)
    texts = [" ".join("".join(rng.choice(list("abcdef"), 4)) for _ in range(30)) for _ in range(300)]
    rows = [(i, t.upper() + "!!" if i % 4 == 0 else t) for i, t in enumerate(texts)]
    examples = spark.createDataFrame([(t, i % 4 != 0) for i, t in rows[:200]] + [(None, None)], "text string, good boolean")
    model = classifier.trained(examples)
    held_out = spark.createDataFrame(rows[200:] + [(-1, None), (-2, "")], "doc_id long, text string")
    scores = {r.row.doc_id: r.score for r in classifier.scored(held_out, model).collect()}
    assert scores[-1] == scores[-2]
    assert all((scores[i] >= 0.3) == (i % 4 != 0) for i, _ in rows[200:])
    assert len(classifier.trained(examples.limit(0))) == len(model)


def test_license_places(spark):
    texts = ["Released Under the MIT-License. under the mit license under the mit license", "CC BY-NC 4.0", None, "",
             "the apache license, version 2", "This work is licensed under the GNU General Public License, version 3.",
             "mit license apart", "é under the mit licenses", "Text is CC BY-SA, pictures too.", "by cc and sa"]
    rows = list(enumerate(texts))
    got = {r.row.doc_id: r for r in licenses.scanned(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(n, label) for phrase, label in licenses.PHRASES.items()
                  for n in range(len(words)) if words[n:n + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted({p[1] for p in places})))
        assert (r.first_word, r.last_word) == (min(places)[0], max(places)[0]) if places else r.first_word is None
    assert got[5].labels == "gpl-3" and got[5].score == 1.0 and got[7].labels == ""
    assert got[8].labels == "cc-by-sa" and got[9].labels == ""


def test_no_rows(no_docs):
    assert fertility.judged(no_docs, tokenizer_file(VOCABULARY)).count() == 0
    assert licenses.scanned(no_docs).count() == 0
    assert lattice.text_scores(no_docs.withColumn("held_out", F.lit(False)), tokenizer_file(VOCABULARY)).count() == 0
