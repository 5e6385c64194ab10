"""Documents made up for the tests: random words, with copies, shared passages and odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, k1 string, row string"


def word(rng):
    return "".join(rng.choice("abcde") for _ in range(rng.randint(1, 6)))


@pytest.fixture(scope="session")
def rows():
    rng = random.Random(5)
    shared = [" ".join(word(rng) for _ in range(250)) for _ in range(8)]
    texts = []
    for _ in range(50):
        text = " ".join(word(rng) for _ in range(rng.randint(0, 120)))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(shared)
            start = rng.randint(0, len(passage) - 50)
            text += passage[start:start + rng.randint(50, 800)] + " " + word(rng)
        texts.append(text)
    edited = shared[0].split()
    edited[3] = "zz"
    texts += [shared[0], " ".join(edited), None, "", " \n ", "ga " * 500, "Ünï çödé ß 日本語 don't  stop\r\nx", "x" * 3000]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(None, texts[3]), (None, None), (5, texts[5]), (5, texts[5])]
    # The last two columns clash with names that the operators use.
    return [(i, t, None if n % 7 == 0 else "en", "a", "b") for n, (i, t) in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
