"""Benchmark passages in documents, found by winnowing.

A passage is ``SPAN`` words in a row that also stand in a benchmark item; an
item with fewer words is one passage as a whole. Documents and items select
k-grams by :mod:`tidemark.llm.winnowing`. Documents keep those that items
select too, and each is extended to the passages it lies in, which are looked up
as a whole. A passage selects the same k-gram wherever it stands, so it is found
once for each place in a document, however often items repeat it. All steps are
DataFrame expressions.

Rows with equal ``doc_id`` and text have equal results. Null texts and items
have no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.common import saved
from tidemark.llm.winnowing import mark_hash, mark_position, marks, window_marks

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1
#: Benchmarks with up to this many marks are sent to every task; larger ones are joined by shuffling.
MOST_SENT = 100_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of a-z, 0-9 and characters beyond ASCII, A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _sent(items: DataFrame) -> DataFrame:
    return F.broadcast(items) if items.count() <= MOST_SENT else items


def benchmark_spans(benchmark: DataFrame) -> DataFrame:
    """The different passages of each item: ``item_id``, ``length`` in words, ``span`` (a hash of them), and the ``mark``
    that a passage of ``SPAN`` words selects, ``back`` words after its start."""
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0)
    long = items.where(F.size("words") >= SPAN).select("item_id", "words", F.posexplode(window_marks(F.col("words"), GRAM, WINDOW)).alias("start", "mark"))
    short = items.where(F.size("words") < SPAN).select("item_id", F.size("words").alias("length"), F.xxhash64("words").alias("span"))
    return (long.select("item_id", F.lit(SPAN).alias("length"), F.xxhash64(F.slice("words", F.col("start") + 1, SPAN)).alias("span"),
                        mark_hash(F.col("mark")).alias("mark"), (mark_position(F.col("mark")) - F.col("start")).alias("back"))
            .distinct().unionByName(short.distinct(), allowMissingColumns=True))


def passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``start`` and ``length`` (in words) and ``span`` of every passage in every document.

    ``spans`` (:func:`benchmark_spans`) is read several times, so it should be a written table.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_hashes(F.col("text")).alias("words"))
    long = spans.where("mark is not null")
    at = (texts.select("*", F.explode(marks(F.col("words"), GRAM, WINDOW)).alias("selected"))
          .withColumns({"mark": mark_hash(F.col("selected")), "at": mark_position(F.col("selected"))}))
    first = F.greatest(F.col("at") - (WINDOW - 1), F.lit(0))
    near = at.select("doc_id", "text_key", "mark", "at", first.alias("first"), F.slice("words", first + 1, F.lit(SPAN + WINDOW - 1)).alias("near"))
    around = (near.join(_sent(long.select("mark").distinct()), "mark", "left_semi")
              .select("*", F.explode(F.sequence("first", "at")).alias("start"))
              .withColumn("own", F.slice("near", F.col("start") - F.col("first") + 1, F.lit(SPAN))).where(F.size("own") == SPAN)
              .select("doc_id", "text_key", "start", (F.col("at") - F.col("start")).alias("back"), F.xxhash64("own").alias("span")))
    found = around.join(_sent(long.select("span", "back", "length").distinct()), ["span", "back"])

    whole = spans.where("mark is null").select("span", "length").distinct()
    lengths = [r[0] for r in whole.select("length").distinct().collect()]  # fewer than SPAN values
    if lengths:
        starts = F.when(F.size("words") >= F.col("length"), F.sequence(F.lit(0), F.size("words") - F.col("length")))
        own = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i + 1, F.col("length"))))
        there = (texts.select("*", F.explode(F.lit(lengths)).alias("length"))
                 .select("doc_id", "text_key", "length", F.posexplode(own).alias("start", "span")))
        found = found.unionByName(there.join(_sent(whole), ["span", "length"]), allowMissingColumns=True)
    return found.select("doc_id", "text_key", "start", "length", "span")


def overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside a passage) and ``items`` (the benchmark items hit, sorted as strings)."""
    spans = saved(benchmark_spans(benchmark), "benchmark_spans")
    inside = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    hits = (passages(docs, spans).groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("start", "length")).alias("places"), F.collect_set("span").alias("spans"))
            .select("doc_id", "text_key", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), F.explode("spans").alias("span"))
            .join(_sent(spans.select("span", F.col("item_id").cast("string").alias("item")).distinct()), "span")
            .groupBy(F.col("doc_id").alias("hit_doc"), F.col("text_key").alias("hit_key"), "n_hit")
            .agg(F.sort_array(F.collect_set("item")).alias("items")))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(word_hashes(F.col("text"))).cast("long").alias("n_words"))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_key") == F.col("hit_key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    spans = saved(benchmark_spans(benchmark), "benchmark_spans")
    hit = passages(docs, spans).select(F.col("doc_id").alias("hit_doc"), F.col("text_key").alias("hit_key")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_doc"]) & (F.xxhash64(docs["text"]) == hit["hit_key"]), "left_anti")
