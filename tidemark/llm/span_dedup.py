"""Removing repeated byte spans, by ranking positions at growing lengths.

A byte goes if a string of ``SPAN`` bytes over it also starts earlier: in a
document with a smaller ``doc_id``, or before it in the same one.

As in prefix doubling, positions get the rank of the string that follows them,
sorting brings equal ranks together, longer strings are ranked where shorter
ones are equal, and unique positions are done. Ranks are 64-bit hashes. Three
lengths are enough:

1. ``GRAM`` bytes. Of every ``SPAN`` bytes only the start of the smallest-
   ranked ``GRAM`` bytes takes part, which equal strings choose alike.
2. All bytes that the strings of ``SPAN`` bytes around such a start reach.
   Where that context stood before, it is repeated as a whole.
3. ``SPAN`` bytes, for contexts that are new but share their ``GRAM`` bytes.
   Such contexts travel once, as bytes; their strings are ranked on arrival.

Null texts are empty. Rows that share ``doc_id`` and text are one document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from tidemark.llm.common import SpanHashes, mix, saved, slices, text_bytes, whole_groups

SPAN = 100
GRAM = 32
REACH = SPAN - GRAM
#: Contexts of starts found more often than this are cut into parts, ranked by the bytes that all strings of a part share.
MOST_CONTEXTS = 50_000
PART = 18

# A place packs a start, 18 bits of its text's hash, and how far its context goes to the left and right.
_KEY_MASK = (1 << 18) - 1


def _text_key() -> Column:
    return F.xxhash64("text").bitwiseAND(F.lit(_KEY_MASK))


def _sliding(values: np.ndarray, width: int, choose: Callable) -> np.ndarray:
    """``choose`` (minimum or maximum) over every window of ``width`` values."""
    step = 1
    while 2 * step <= width:
        values = choose(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return choose(values[:len(values) - rest], values[rest:]) if rest else values


def _starts(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Chosen starts in texts of at least ``SPAN`` bytes: text, start, rank, context's rank, bytes to its left and right."""
    if len(data) < SPAN:
        return (np.zeros(0, np.int64),) * 6
    hashes, every = SpanHashes(data), np.arange(len(data) - GRAM + 1)
    rank = hashes.of(every, every + GRAM)
    first, last = np.repeat(ends[:-1], np.diff(ends)), np.repeat(ends[1:], np.diff(ends))
    least = _sliding(rank, REACH + 1, np.minimum)
    least = np.where(np.arange(len(least)) + SPAN <= last[:len(least)], least, 0)  # strings stay in their text
    edge = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate((edge, least, edge)), REACH + 1, np.maximum) == rank)
    at = at[at + GRAM <= last[at]]
    left, right = np.minimum(REACH, at - first[at]), np.minimum(SPAN, last[at] - at)
    context = mix(hashes.of(at - left, at + right) + left.astype(np.uint64))
    return np.searchsorted(ends, at, "right") - 1, at - first[at], rank[at], context, left, right


def ranked_starts(docs: DataFrame) -> DataFrame:
    """``rank``, ``context``, ``doc_id`` and ``place`` of all chosen starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, at, rank, context, left, right = _starts(*text_bytes(part.column("text")))
                key = part.column("text_key").to_numpy()[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rank.view(np.int64)), pa.array(context.view(np.int64)), part.column("doc_id").take(pa.array(text)),
                     pa.array(at << 32 | key << 14 | left << 7 | right)], names=["rank", "context", "doc_id", "place"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _text_key().alias("text_key"))
            .mapInArrow(run, f"rank long, context long, doc_id {kind}, place long"))


def _unpacked(found: DataFrame) -> DataFrame:
    at = F.shiftright("place", 32)
    return found.select("doc_id", F.shiftright("place", 14).bitwiseAND(F.lit(_KEY_MASK)).alias("text_key"), "repeated",
                        *(F.when(~F.col("repeated"), c).alias(n) for c, n in ((F.col("rank"), "rank"), (F.col("contexts"), "contexts"), (at.cast("int"), "at"))),
                        (at - F.shiftright("place", 7).bitwiseAND(F.lit(127))).cast("int").alias("start"),
                        (at + F.col("place").bitwiseAND(F.lit(127))).cast("int").alias("stop"))


def _texts_with(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Texts as bytes beside what was found in them; all calls deal the texts out alike, so Spark moves them once."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), _text_key().alias("text_key"))
    found = found.withColumnsRenamed({"doc_id": "of", "text_key": "of_key"})
    return texts.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")), how).drop("of", "of_key")


def _parts(text: bytes, rank: int, at: int, start: int, stop: int) -> Iterator[tuple[int, int, bytes]]:
    """Rank, start and bytes of each part of a context: the strings that begin ``near`` to ``far`` bytes before ``at``."""
    for near in range(0, REACH + 1, PART):
        far = min(near + PART - 1, REACH)
        first, last = max(start, at - far), min(stop, at - near + SPAN)
        if last - first >= SPAN:
            yield rank ^ zlib.crc32(text[at - near:at - far + SPAN]), first, text[first:last]


def _new_contexts(docs: DataFrame, new: DataFrame, most_contexts: int) -> DataFrame:
    """The bytes of new contexts, under their rank: ``rank``, ``doc_id``, ``text_key``, ``start``, ``bytes``."""
    wanted = new.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("rank", "contexts", "at", "start", "stop")).alias("wanted"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                places = part.column("wanted")
                owner = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy()))
                places, texts, rows = places.flatten(), part.column("text").to_pylist(), []
                for k, rank, contexts, at, start, stop in zip(owner.tolist(), *(f.to_pylist() for f in places.flatten())):
                    if contexts <= most_contexts:
                        rows.append((k, rank, start, texts[k][start:stop]))
                    else:
                        rows += [(k, *p) for p in _parts(texts[k], rank, at, start, stop)]
                owner, rank, start, cut = zip(*rows) if rows else ((),) * 4
                owner = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rank, pa.int64()), part.column("doc_id").take(owner), part.column("text_key").take(owner),
                     pa.array(start, pa.int32()), pa.array(cut, pa.binary())], names=["rank", "doc_id", "text_key", "start", "bytes"])

    return _texts_with(docs, wanted, "inner").mapInArrow(run, f"rank long, doc_id {kind}, text_key long, start int, bytes binary")


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank all strings of ``SPAN`` bytes; report those that start earlier under the same rank, joined where they overlap.

    Rows come sorted by rank, document and start, so the first row with a string holds its first place. ``owner`` tells
    the documents of a rank apart. A rank can go on over many batches; only hashes of its strings are kept for the next.
    """
    last, seen = None, np.zeros(0, np.uint64)
    for batch in whole_groups(batches, "owner"):
        data, ends = text_bytes(batch.column("bytes"))
        count = np.diff(ends) - SPAN + 1
        row = np.repeat(np.arange(batch.num_rows), count)
        within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        ranks = batch.column("rank").to_numpy()
        string = SpanHashes(data).of(ends[:-1][row] + within, ends[:-1][row] + within + SPAN)
        string = mix(string ^ ranks.view(np.uint64)[row])  # other ranks hold the same string in another order
        start = batch.column("start").to_numpy()[row] + within
        owner = batch.column("owner").to_numpy()
        # Within a document, contexts of one rank can overlap: order its strings by their start.
        groups = np.cumsum(np.concatenate(([0], owner[1:] != owner[:-1])))[row]
        order = np.lexsort((start, groups, string))
        fresh = np.ones(len(order), bool)
        fresh[1:] = string[order][1:] != string[order][:-1]
        first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        repeated = np.zeros(len(order), bool)
        repeated[order] = (groups[order] != groups[first]) | (start[order] != start[first])
        if ranks[0] == last:
            going_on = np.flatnonzero(ranks[row] == last)
            repeated[going_on] |= np.isin(string[going_on], seen)
        new = string[order][fresh & (ranks[row[order]] == ranks[-1])]
        last, seen = ranks[-1], np.union1d(seen, new) if ranks[-1] == last else new
        again = np.flatnonzero(repeated)
        breaks = np.ones(len(again) + 1, bool)
        breaks[1:-1] = (row[again][1:] != row[again][:-1]) | (start[again][1:] != start[again][:-1] + 1)
        heads, tails = again[breaks[:-1]], again[breaks[1:]]
        at = pa.array(row[heads])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(start[heads].astype(np.int32)),
             pa.array((start[tails] + SPAN).astype(np.int32))], names=["doc_id", "text_key", "start", "stop"])


def repeated_spans(docs: DataFrame, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """``doc_id``, ``text_key``, ``start`` and ``stop`` of repeated bytes; spans of a document can overlap."""
    by_rank = Window.partitionBy("rank")
    in_order = by_rank.orderBy("context", "doc_id", "place")
    ranked = ranked_starts(docs).select(
        "*", F.lag(F.struct("context")).over(in_order).alias("previous"),
        F.min("context").over(by_rank).alias("low"), F.max("context").over(by_rank).alias("high"), F.count("*").over(by_rank).alias("contexts"))
    again = F.coalesce(F.col("previous.context") == F.col("context"), F.lit(False))
    found = saved(_unpacked(ranked.withColumn("repeated", again).where(F.col("repeated") | (F.col("low") != F.col("high")))), "ranked_starts")
    spans = found.where("repeated").select("doc_id", "text_key", "start", "stop")
    contexts = _new_contexts(docs, found.where("not repeated"), most_contexts)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return spans.unionByName(contexts.repartition("rank").sortWithinPartitions("rank", "doc_id", "text_key", "start")
                             .withColumn("owner", F.xxhash64("rank", "doc_id", "text_key"))
                             .mapInArrow(_repeated_strings, f"doc_id {kind}, text_key long, start int, stop int"))


def remove_repeated_spans(docs: DataFrame, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes that stay."""
    spans = repeated_spans(docs, most_contexts).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")])

    def cut(text: bytes, found: list[dict] | None) -> tuple[int, int, int, bytes]:
        kept, at, runs = [], 0, 0
        for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
            if start > at or not runs:
                kept.append(text[at:start])
                runs += 1
            at = max(at, stop)
        kept = b"".join((*kept, text[at:]))
        return len(text), len(text) - len(kept), runs, kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = zip(*map(cut, part.column("text").to_pylist(), part.column("spans").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(r, t) for r, t in zip(
                    rows, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], names=schema.names)

    return _texts_with(docs, spans, "left").select("doc_id", "text", "spans").mapInArrow(run, schema)
