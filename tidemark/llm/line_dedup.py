"""Reversible line de-duplication with exact reference tables and sharded cuckoo filters.

A line's key is the line without white space at both ends and with A-Z in
lower case. The reference table has a row for each key and document holding
it; counts derived from it say in how many documents a key occurs and which
has the largest ``doc_id``. Keys in at least ``min_docs`` documents are
repeated: they stay only in that document.

Filters of the repeated keys, one cuckoo filter per shard of the key space,
tell most references apart from repeated ones before anything is shuffled;
the exact counts settle the rest. New documents add references, deleted ones
take theirs away, and :func:`update_filters` inserts and deletes just the keys
whose state has changed, so lines come back when their copies go.

Null texts have one empty line. Rows sharing a ``doc_id`` count as one
document, and lose the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from tidemark.llm.common import saved, slices

MIN_LENGTH = 20
MIN_DOCS = 3
SLOTS = 4
SHARD_KEYS = 1 << 16
#: Filters above this many bytes stay in their table; every reference then meets the exact counts.
MOST_FILTER_BYTES = 32 << 20

_SPACE = b" \t\n\v\f\r"
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def line_key(line: bytes, min_length: int = MIN_LENGTH) -> bytes | None:
    """16-byte hash of a line's key, or None if the key is shorter than ``min_length`` characters."""
    key = line.strip(_SPACE).translate(_LOWER)
    if len(key) < min_length or len(key) < 4 * min_length and len(key.decode()) < min_length:
        return None
    return xxhash.xxh3_128_digest(key)


def references(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` and ``shard_hash``: a row for each distinct long key of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [list({k for line in (t or b"").split(b"\n") if (k := line_key(line))})
                         for t in part.column("text").to_pylist()]
                keys = [k for ks in found for k in ks]
                owner = np.repeat(np.arange(len(found)), [len(ks) for ks in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owner)), pa.array(keys, pa.binary()),
                     pa.array(np.frombuffer(b"".join(keys), "<i8")[::2], pa.int64())],
                    names=["doc_id", "key", "shard_hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, key binary, shard_hash long"))


def repeated_keys(refs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Exact counts of the keys in at least ``min_docs`` documents: ``key``, ``shard_hash``, ``n_docs``, ``last_doc``."""
    per_doc = refs.groupBy("key", "shard_hash", "doc_id").agg(F.lit(1).alias("one"))
    return (per_doc.groupBy("key", "shard_hash").agg(F.count("one").alias("n_docs"), F.max("doc_id").alias("last_doc"))
            .where(F.col("n_docs") >= min_docs))


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each key has two buckets, and can be deleted again."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, n) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = hashes.astype(np.uint64)
        mark = ((h >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        one = ((h >> np.uint64(16)) & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return mark, one, one ^ self._step(mark)

    def _step(self, mark):
        return (np.asarray(mark).astype(np.int64) * 0x5BD1) & (len(self.slots) - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, one, two = self._places(hashes)
        return ((self.slots[one] == mark[:, None]) | (self.slots[two] == mark[:, None])).any(1)

    def insert(self, hashes: np.ndarray) -> bool:
        """False if a key found no place: the caller then builds a larger filter."""
        for mark, one, two in zip(*(a.tolist() for a in self._places(hashes))):
            for at in (one, two):
                free = np.flatnonzero(self.slots[at] == 0)
                if len(free):
                    self.slots[at, free[0]] = mark
                    break
            else:
                at = two
                for turn in range(500):
                    k = turn % SLOTS
                    mark, self.slots[at, k] = int(self.slots[at, k]), mark
                    at ^= int(self._step(mark))
                    free = np.flatnonzero(self.slots[at] == 0)
                    if len(free):
                        self.slots[at, free[0]] = mark
                        break
                else:
                    return False
        return True

    def delete(self, hashes: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for mark, one, two in zip(*(a.tolist() for a in self._places(hashes))):
            for at in (one, two):
                held = np.flatnonzero(self.slots[at] == mark)
                if len(held):
                    self.slots[at, held[0]] = 0
                    break


def build_filters(repeated: DataFrame, shards: int) -> DataFrame:
    """One filter per shard of the key space: ``shard``, ``shards`` and ``slots`` (the filter's table)."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        hashes, room = keys["shard_hash"].to_numpy(), len(keys)
        while not (made := CuckooFilter.for_keys(room)).insert(hashes):
            room *= 2
        return pd.DataFrame({"shard": [int(keys["shard"].iloc[0])], "shards": [shards], "slots": [made.slots.tobytes()]})

    return (repeated.select("shard_hash", F.pmod("shard_hash", F.lit(shards)).alias("shard"))
            .groupBy("shard").applyInPandas(build, "shard long, shards int, slots binary"))


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Bring filters from the repeated keys ``before`` a change of documents to those ``after`` it."""
    shards = filters.agg(F.max("shards")).first()[0]
    if shards is None:
        return build_filters(after, 1)
    old, new = (t.select("key", "shard_hash") for t in (before, after))
    changes = (new.join(old, "key", "left_anti").withColumn("added", F.lit(True))
               .unionByName(old.join(new, "key", "left_anti").withColumn("added", F.lit(False)))
               .withColumn("shard", F.pmod("shard_hash", F.lit(shards))))

    def change(held: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        added = keys.loc[keys["added"].astype(bool), "shard_hash"].to_numpy()
        slots = (np.frombuffer(held["slots"].iloc[0], np.uint16).reshape(-1, SLOTS).copy() if len(held)
                 else CuckooFilter.for_keys(len(added)).slots)
        made = CuckooFilter(slots)
        made.delete(keys.loc[~keys["added"].astype(bool), "shard_hash"].to_numpy())
        if not made.insert(added):
            raise ValueError("a shard's filter is full: build the filters anew with more shards")
        shard = held["shard"].iloc[0] if len(held) else keys["shard"].iloc[0]
        return pd.DataFrame({"shard": [int(shard)], "shards": [shards], "slots": [made.slots.tobytes()]})

    return (filters.groupBy("shard").cogroup(changes.groupBy("shard"))
            .applyInPandas(change, "shard long, shards int, slots binary"))


def maybe_repeated(refs: DataFrame, filters: DataFrame) -> DataFrame:
    """References whose key the filters may hold; all of them if the filters are too large to send to every task."""
    size = filters.agg(F.sum(F.length("slots"))).first()[0] or 0
    if size > MOST_FILTER_BYTES:
        return refs
    held = {r.shard: (r.shards, r.slots) for r in filters.collect()}
    shards = next(iter(held.values()))[0] if held else 1
    sent = refs.sparkSession.sparkContext.broadcast({k: v[1] for k, v in held.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {k: CuckooFilter(np.frombuffer(v, np.uint16).reshape(-1, SLOTS)) for k, v in sent.value.items()}
        for batch in batches:
            hashes = batch.column("shard_hash").to_numpy()
            shard, hit = hashes % shards, np.zeros(len(hashes), bool)
            for k in np.unique(shard):
                if k in tables:
                    of = np.flatnonzero(shard == k)
                    hit[of] = tables[k].contains(hashes[of])
            yield batch.filter(pa.array(hit))

    return refs.mapInArrow(run, refs.schema)


def dropped_lines(refs: DataFrame, repeated: DataFrame, filters: DataFrame) -> DataFrame:
    """``doc_id`` and ``dropped_keys``: the repeated keys each document gives up."""
    exact = repeated.select("key", "last_doc")
    return (maybe_repeated(refs, filters).join(exact, "key").where(F.col("doc_id") != F.col("last_doc"))
            .groupBy("doc_id").agg(F.collect_set("key").alias("dropped_keys")))


def drop_repeated_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Replace ``text`` by its lines that stay; add ``n_lines`` (before) and ``n_dropped``."""
    keys = dropped.select(F.col("doc_id").alias("dropped_doc"), "dropped_keys")
    docs = docs.drop("n_lines", "n_dropped", "dropped_doc", "dropped_keys")
    schema = StructType([*docs.schema, *StructType.fromDDL("n_lines long, n_dropped long")])
    columns = docs.columns

    def keep(text: str | None, gone: list[bytes] | None) -> tuple[str | None, int, int]:
        if not gone:
            return text, (text or "").count("\n") + 1, 0
        lines, gone = text.encode().split(b"\n"), set(gone)
        kept = [line for line in lines if line_key(line) not in gone]
        return b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                kept = [keep(*row) for row in zip(*(part.column(c).to_pylist() for c in ("text", "dropped_keys")))]
                text, *counts = (list(c) for c in zip(*kept))
                kept = [pa.array(text, part.column(c).type) if c == "text" else part.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, pa.int64()) for c in counts)],
                                                 names=schema.names)

    return docs.join(keys, F.col("doc_id") == F.col("dropped_doc"), "left").drop("dropped_doc").mapInArrow(run, schema)


def dedup_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Index all lines of ``docs`` and drop the repeated ones."""
    refs = saved(references(docs), "line_references")
    repeated = saved(repeated_keys(refs, min_docs), "repeated_lines")
    filters = saved(build_filters(repeated, repeated.count() // SHARD_KEYS + 1), "line_filters")
    return drop_repeated_lines(docs, dropped_lines(refs, repeated, filters))
