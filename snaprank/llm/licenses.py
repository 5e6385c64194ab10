"""License notices in documents, found with a positional index of rare words.

Each notice template is indexed by its rarest words, as counted over all
documents, with their positions. A document looks up its occurrences of those
words; those that agree on where the template would start are candidates, and
a candidate counts if the template's mandatory key phrase stands in its place.
All of this is column expressions, so documents never leave the JVM and
nothing but the word counts is shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.llm.common import documents

# Short phrases that name a license wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# License label, notice, and the phrase in it that must be there.
TEMPLATES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc0", "cc0 1 0 universal", "cc0 1 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3",
     "gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
     "gnu general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "permission to use copy modify and or distribute this software"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
     "in no event will the authors be held liable"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]
RAREST = 4
AGREEING = 3
START = 1 << 31


def words_of(text):
    """The words of a text column: ASCII letters, lower-cased, digits and all other characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def rare_word_index(docs: DataFrame, templates=None) -> dict[str, list[tuple[int, int]]]:
    """(template number, position) postings of each template's rarest words.

    Rarity is the number of documents that hold a word. The result is bounded
    by the templates, whatever the number of documents.
    """
    templates = TEMPLATES if templates is None else templates
    vocabulary = sorted({w for _, notice, _ in templates for w in notice.split()})
    held = docs.select(F.explode(F.array_intersect(words_of(F.col("text").cast("string")), F.array(*map(F.lit, vocabulary)))).alias("word"))
    count = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    index: dict[str, list[tuple[int, int]]] = {}
    for number, (_, notice, _) in enumerate(templates):
        words = notice.split()
        for word in sorted(set(words), key=lambda w: (count.get(w, 0), w))[:RAREST]:
            index.setdefault(word, []).extend((number, i) for i, w in enumerate(words) if w == word)
    return index


def _phrase_places(spaced, n_words, phrase: str):
    """Number of places, first and last word of a phrase; ``spaced`` has a space on each side of every word."""
    needle = "".join(f" {w} " for w in phrase.split())
    places = ((F.length(spaced) - F.length(F.replace(spaced, F.lit(needle), F.lit("")))) / len(needle)).cast("long")
    before, after = F.substring_index(spaced, needle, 1), F.substring_index(spaced, needle, -1)

    def words(part):
        return ((F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2).cast("long")

    found = places > 0
    return places, F.when(found, words(before)), F.when(found, n_words - words(after) - len(phrase.split()))


def scanned(docs: DataFrame, templates=None) -> DataFrame:
    """Each row as struct ``row``, with the licenses found in its text.

    ``labels`` joins the labels of phrases and of notices; ``score`` is the
    greatest share of a notice's words found in place, and 1 where a phrase
    stands. Null and empty texts have no words and no labels.
    """
    templates = TEMPLATES if templates is None else templates
    index = rare_word_index(docs, templates)
    notices = F.array(*(F.array(*map(F.lit, notice.split())) for _, notice, _ in templates))
    keys = [notice.split() for _, notice, _ in templates]
    key_starts = F.array(*(F.lit(f" {notice} "[:f" {notice} ".index(f" {key} ")].count(" ")) for _, notice, key in templates))
    key_words = F.array(*(F.array(*map(F.lit, key.split())) for _, _, key in templates))
    labels = F.array(*(F.lit(label) for label, _, _ in templates))
    postings = F.create_map(*(x for word, places in index.items() for x in (
        F.lit(word), F.array(*(F.lit((number << 32) + START - at) for number, at in places)))))
    agreeing = F.array(*(F.lit(min(AGREEING, len(set(words)))) for words in keys))

    rows = (docs.select(F.struct("*").alias("row"), words_of(F.col("text").cast("string")).alias("words"))
            .withColumn("n_words", F.size("words").cast("long")))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: h["word"].isin(list(index)))
    # A start is the template's number and the place of its first word, in one number.
    starts = F.array_sort(F.flatten(F.transform(hits, lambda h: F.transform(postings[h["word"]], lambda p: p + h["at"]))))
    rows = rows.withColumn("starts", starts)

    def number(start):
        return F.shiftright(start, 32).cast("int")

    def enough(start, i):
        need = F.get(agreeing, number(start))
        return (F.get("starts", i + need - 1) == start) & ((i == 0) | (F.get("starts", i - 1) != start))

    def checked(start):
        first = (start.bitwiseAND(F.lit((1 << 32) - 1)) - START).cast("int")
        notice, key = F.get(notices, number(start)), F.get(key_words, number(start))
        key_first = first + F.get(key_starts, number(start))
        there = F.forall(F.transform(key, lambda w, i: F.get("words", key_first + i).eqNullSafe(w)), lambda x: x)
        same = F.size(F.filter(F.transform(notice, lambda w, i: F.get("words", first + i) == w), lambda x: x))
        return F.struct(F.get(labels, number(start)).alias("label"), there.alias("there"),
                        (same / F.size(notice)).alias("share"))

    rows = rows.withColumn("notices", F.filter(F.transform(F.filter("starts", enough), checked), lambda n: n["there"]))
    needed = [F.array_contains("words", phrase.split()[-2]) for phrase in PHRASES]
    possible = needed[0] | needed[1] | needed[2]
    spaced = F.when(possible, F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" "))).otherwise("")
    rows = rows.withColumn("spaced", spaced)
    places = {label: _phrase_places(F.col("spaced"), F.col("n_words"), phrase) for phrase, label in PHRASES.items()}
    base = F.array_compact(F.array(*(F.when(n > 0, F.lit(label)) for label, (n, _, _) in places.items())))
    rows = rows.select(
        "row", "n_words", "notices", base.alias("base"),
        sum((n for n, _, _ in places.values()), F.lit(0).cast("long")).alias("n_base"),
        F.least(*(first for _, first, _ in places.values())).alias("first_word"),
        F.greatest(*(last for _, _, last in places.values())).alias("last_word"))
    return rows.select(
        "row", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every document's license phrases, with their places, and license labels."""
    return scanned(documents(spark, root).select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
