"""Cleaning a corpus for training: each stage works on all documents that the one before it kept.

Every stage is a function of ``(spark, docs, base)``, where ``base`` is the
folder of the landed tables, and returns a DataFrame. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import decontamination, language_id, line_dedup, near_dedup, sentence_pieces
from tidemark.llm.common import read_documents, saved
from tidemark.llm.jobs import tokenizer_file
from tidemark.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents with a recognisable language; null texts and texts without letters go.

    Without a labelled document to learn from, every text with a letter stays.
    """
    network = language_id.learn(docs)
    if network is None:
        return language_id.with_letters(docs)
    found = language_id.identify(docs, network)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop lines shared by three or more documents from all but the last; documents keep their other lines.

    Documents that this leaves without a word go. Rows that share a ``doc_id`` count as one holder of a line.
    """
    left = line_dedup.dedup_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each group that shares at least 80 % of its five-word shingles, directly or over others.

    Rows that share a ``doc_id`` go or stay by their own text; of rows with the same id and text, one stays.
    """
    return near_dedup.drop_near_duplicates(docs, size=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(base, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add each document's token ids, their number and the text they decode to."""
    return sentence_pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``base``, writing what each one keeps."""
    docs = read_documents(spark, base)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base), f"corpus/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, base)
