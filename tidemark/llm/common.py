"""Shared steps of the text operators: Arrow passes over texts and lineage cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import new_run_dir
from tidemark.tables import table_path

#: Slices that fit the processor cache are fastest.
SLICE_BYTES = 1 << 19


def read_documents(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The ``documents`` table below ``base``, with only ``columns`` when given."""
    docs = spark.read.parquet(table_path(base, "documents"))
    return docs.select(*columns) if columns else docs


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder all executors share and read it back: a lineage cut."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of ``column`` (one long value may exceed it)."""
    if not batch.num_rows:
        return
    sizes = np.diff(offsets(batch.column(column)))
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def offsets(column: pa.Array) -> np.ndarray:
    """Start and end offsets of a string or binary column's values in its data buffer."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all values in one array, and the values' offsets in it. Nulls are empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    at = offsets(column)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def with_text_columns(docs: DataFrame, fields: str, setup: Callable[[], Callable[[pa.Array], Iterable]],
                      keep: Iterable[str] | None = None, text: str = "text", most: int = SLICE_BYTES) -> DataFrame:
    """Append columns computed from the text column, one Arrow slice at a time.

    ``setup`` runs once per task and returns the function of a text column that
    yields one array per field of the DDL string ``fields``. An input column
    with the name of an added one is replaced. ``keep`` names the input
    columns to return (all by default). Slices hold about ``most`` bytes of text.
    """
    added = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    schema = StructType(kept + list(added))
    names, arrow = [f.name for f in kept], to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            for part in slices(batch, text, most):
                compute = compute or setup()
                new = [pa.array(a, t) if not isinstance(a, pa.Array) else a.cast(t)
                       for a, t in zip(compute(part.column(text)), arrow.types)]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *new],
                                                 names=[*names, *arrow.names])

    return docs.mapInArrow(run, schema)


_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(202).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2 ** 64, and of its inverse."""
    made = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        power = np.full(n, base, np.uint64)
        power[0] = 1
        made.append(np.cumprod(power, dtype=np.uint64))
    return made[0], made[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from running sums over the whole array."""

    def __init__(self, data: np.ndarray):
        room = 1 << max(16, int(len(data) + 1).bit_length())
        power, self.inverse = _powers(room)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power[:len(data)], dtype=np.uint64)))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.inverse[starts])


def runs_between(data: np.ndarray, ends: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, stops and owning text of all runs of bytes for which the table ``breaks`` is false."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    begins, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = ends[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(ends, starts, "right") - 1


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 4096) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that all rows of a key come in one batch; a key's rows must fit in memory."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < least or batch.column(key)[0] == batch.column(key)[-1]:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(values != values[-1])[-1]) + 1
        yield pa.concat_batches([*held[:-1], batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.concat_batches(held)
