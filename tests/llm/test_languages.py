"""Language identification: phrases against a search of the text, and held-out accuracy."""

import random

import numpy as np
import pytest

from snaprank.llm import languages


def text_in(letters, rng, words):
    """Made-up words of one alphabet and habit."""
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(11)
    syllables = {"aa": ["th", "en", "ing", "or"], "bb": ["sch", "ung", "en", "ß"], "cc": ["日本", "語", "の"]}
    return [(n, text_in(syllables[lang], rng, rng.randint(15, 400)), lang)
            for n, lang in enumerate(rng.choice(["aa", "aa", "bb", "cc"]) for _ in range(150))]


def test_automaton_finds_the_longest_phrases():
    rng = random.Random(2)
    known = b"\0".join(bytes(rng.choice(b"ab cd") for _ in range(40)) for _ in range(6))
    parser = languages.Parser(languages.suffix_automaton(known), len(known))
    texts = [bytes(rng.choice(b"ab cdx") for _ in range(n)) for n in (0, 1, 7, 300, languages.STRETCH + 90)]

    def phrases(text):
        count = at = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at:at + size + 1] in known:
                size += 1
            at, count = at + size, count + 1
        return count

    cut = languages.STRETCH
    want = [sum(phrases(t[a:a + cut]) for a in range(0, len(t), cut)) for t in texts]
    got = languages.entropies(texts, [parser])[:, 0] * [max(len(t), 1) for t in texts] / parser.bits
    assert np.allclose(got, want)


def test_held_out_texts_get_their_language(spark, labelled):
    schema = "doc_id long, text string, lang string"
    models = languages.learned(spark.createDataFrame(labelled[:100], schema))
    assert [name for name, *_ in models] == ["aa", "bb", "cc"]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 -- ،", "bb"), (903, "THING", None), (None, labelled[0][1], None)]
    found = languages.identified(spark.createDataFrame(labelled[100:] + odd, schema), models).collect()
    got = {r.row.doc_id: r.lang_pred for r in found}
    assert all(got[i] == lang for i, _, lang in labelled[100:])
    assert [got[i] for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "aa", labelled[0][2]]
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(docs, no_docs):
    assert languages.learned(no_docs) == []
    assert {r.lang_pred for r in languages.identified(docs, []).collect()} == {"und"}
    assert languages.identified(no_docs, []).count() == 0


def test_one_language_and_clashing_columns(docs):
    models = languages.learned(docs)
    assert [name for name, *_ in models] == ["en"]
    found = languages.identified(docs, models).collect()
    assert {r.lang_pred for r in found} == {"en", "und"} and len(found) == docs.count()
