"""The text operators applied to a folder of exported tables, each over whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.decontamination import benchmark_report
from fraglens.llm.exact_duplicates import exact_duplicates
from fraglens.llm.fill_in_middle import arranged, restored
from fraglens.llm.language import identify_language, train
from fraglens.llm.language_model import score_texts
from fraglens.llm.licenses import find_licenses, known_licenses
from fraglens.llm.near_duplicates import near_duplicates
from fraglens.llm.packing import pack_sequences
from fraglens.llm.simhash import similar_fingerprints
from fraglens.llm.source_divergence import source_divergence
from fraglens.llm.substrings import remove_substrings
from fraglens.llm.suffixes import remove_passages
from fraglens.llm.token_files import tokenize_corpus


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: one row per document with the group it belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of identical texts in ``documents``: one row per document with the copy that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten or more consecutive words of a ``benchmark`` item."""
    return benchmark_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a third of them is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(3) == 1
    found = identify_language(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Layout of all documents in training sequences, without two pieces of a source or duplicate cluster in one."""
    return pack_sequences(_table(spark, folder, "documents"))


def _kept_digest(found: DataFrame) -> DataFrame:
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more from earlier ones."""
    return _kept_digest(remove_passages(_table(spark, folder, "documents")))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without runs of 13 words or more from earlier ones."""
    return _kept_digest(remove_substrings(_table(spark, folder, "documents")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document carries as a line, or is as a whole."""
    return find_licenses(_table(spark, folder, "documents"), known_licenses(spark))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus's token files, read back from them.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return tokenize_corpus(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a model learnt from four fifths of them."""
    held_out = _fold(5) == 1
    scored = score_texts(_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training")))
    columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scored.select("doc_id", held_out.alias("held_out"), *columns)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and the terms that set each one apart."""
    return source_divergence(_table(spark, folder, "documents"))


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training and rebuilt from that, as digests."""
    return restored(arranged(_table(spark, folder, "documents")))


def similar_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of those at most three bits apart."""
    return similar_fingerprints(_table(spark, folder, "documents"))
