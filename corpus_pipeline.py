"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, and its decisions take effect:
texts in no known language, exact copies, near copies and texts with benchmark passages
go; the last stage lays out what remains in training sequences. Stages are written to
the session's shared folder one by one, so a lost executor never costs more than the
stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraglens.llm.decontamination import remove_benchmark_text
from fraglens.llm.exact_duplicates import drop_exact_duplicates
from fraglens.llm.language import drop_unidentified, train
from fraglens.llm.near_duplicates import drop_near_duplicates
from fraglens.llm.packing import pack_sequences
from fraglens.llm.tables import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts whose language is recognised by a model trained on the labelled ones."""
    return drop_unidentified(docs, train(docs))


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the last copy of every text."""
    return drop_exact_duplicates(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one text of each group of near duplicates."""
    return drop_near_duplicates(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that repeat no passage of a benchmark item."""
    return remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), coverage=0)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out all remaining words in training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("language", known_languages),
    ("exact duplicates", unique_texts),
    ("near duplicates", distinct_texts),
    ("decontamination", unseen_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
