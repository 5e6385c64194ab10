"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept. Its result is written
to the shared checkpoint folder and read again, so a lost executor costs part
of one stage at most. All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.llm import classifier, fertility, packing, simhash, substrings
from snaprank.llm.common import documents, stored
from snaprank.llm.tokens import tokenizer_file


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, holds for bad."""
    examples = classifier.quality_examples(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return classifier.scored(docs, classifier.trained(examples)).where("score >= 0.3").select("row.*")


def natural_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break the counting rules or a band of tokenizer fertility."""
    return fertility.judged(docs, tokenizer_file("piece_bpe_32k.model")).where("kept").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages of over 50 words, or of 400 bytes, out of the texts that occur more than once.

    The bytes count for texts that put few spaces between their words, as Chinese.
    """
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return substrings.without_repeats(docs, as_text=True, words=51).select(
        *(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences of equal capacity."""
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", natural_text),
    ("near duplicates", one_of_each),
    ("repeated passages", no_repeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
