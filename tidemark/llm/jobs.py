"""Ready-made text jobs: functions of ``(spark, base)`` over the ``documents`` table below ``base``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import (decontamination, fingerprints, language_id, lexical_search, licenses, line_dedup, near_dedup, quality,
                          sentence_pieces, sharding, span_dedup, token_files, vector_codes)
from tidemark.llm.common import read_documents, saved
from tidemark.session import new_run_dir
from tidemark.tables import table_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Rate every document from weak labels: ``quality`` (0 to 1) and whether it is ``good``."""
    return quality.rate_quality(read_documents(spark, base, "doc_id", "text"), keep=["doc_id"])


def repeated_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """Drop lines that three or more documents share from all but the last; count them and hash what stays."""
    kept = line_dedup.dedup_lines(read_documents(spark, base, "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def language_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predict every document's language with a network that has not seen the held-out fifth."""
    docs = read_documents(spark, base, "doc_id", "text", "lang")
    network = language_id.learn(docs.where(~language_id.held_out(F.col("doc_id"))))
    return (language_id.identify(docs.select("doc_id", "text"), network, keep=["doc_id"])
            .select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def sentence_piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document with a 32,000-piece vocabulary; hash the ids and the decoded text."""
    docs = read_documents(spark, base, "doc_id", "text")
    done = sentence_pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])
    return done.select("doc_id", "n_tokens",
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to entropy-coded token files, read these back and report each document's place and checksum."""
    docs = read_documents(spark, base, "doc_id", "text")
    tokens = saved(token_files.tokenize(docs, tokenizer_file("byte_bpe_50k.json")), "tokens")
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(tokens, path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles, directly or over others."""
    return near_dedup.near_duplicates(read_documents(spark, base, "doc_id", "text"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in passages of the ``benchmark`` table, and the items they come from."""
    found = decontamination.overlap(read_documents(spark, base, "doc_id", "text"), spark.read.parquet(table_path(base, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every document, an edited copy of it and its successor, and say how alike they are."""
    docs = fingerprints.with_edited_text(fingerprints.with_next_text(read_documents(spark, base, "doc_id", "text")))
    marked = docs.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                         *(fingerprints.fingerprint(F.col(c)).alias(n) for c, n in
                           (("text", "own"), ("edited_text", "edited"), ("next_text", "next"))))
    digest = {c: F.lower(F.hex(F.xxhash64(c))) for c in ("own", "edited")}
    hashed = marked.select("doc_id", "n_chars", "edited_sha256", digest["own"].alias("fingerprint"), digest["edited"].alias("edited_fingerprint"),
                           *(fingerprints.hashes(F.col(c)).alias(c) for c in ("own", "edited", "next")))
    return hashed.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                         fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Find license notices in all documents, verbatim or slightly changed."""
    return licenses.find_licenses(read_documents(spark, base, "doc_id", "text"))


def repeated_span_removal(spark: SparkSession, base: str) -> DataFrame:
    """Remove bytes that lie in a string of 100 bytes seen earlier; count them and hash what stays."""
    kept = span_dedup.remove_repeated_spans(read_documents(spark, base, "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """Find the ten documents that match each item of the ``benchmark`` table best."""
    return lexical_search.search(read_documents(spark, base, "doc_id", "text"), spark.read.parquet(table_path(base, "benchmark")))


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Compress the ``embeddings`` table to four bytes a vector and report what each vector and label loses."""
    coded, books = vector_codes.compress(spark.read.parquet(table_path(base, "embeddings")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_error(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Deal all documents out to 16 shards with about the same bytes, equal texts together."""
    rows = saved(read_documents(spark, base, "doc_id", "text").select(
        "doc_id", sharding.text_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        sharding.text_group("text").alias("text_group")), "document_sizes")
    return sharding.assign_shards(rows, "text_group", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
