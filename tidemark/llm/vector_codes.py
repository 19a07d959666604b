"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Vectors turn into whole numbers and are cut into ``PARTS`` equal parts, each
with a codebook of its own. Codebooks start from the first vectors and improve
in rounds: every part goes to its nearest entry, then each entry moves to the
rounded mean of its parts.

A round goes down two trees at once. One holds a block's parts, the other the
codebook; a node knows the box around its members. Pairs of nodes whose boxes
are too far apart are dropped. Where one entry is left for a node of parts,
all of them are assigned together by their sum. Only leaves that stay open
compare single parts with the entries left, in whole numbers, so results are
exact and don't depend on how vectors are spread over tasks. Blocks are
written once, sorted by their trees, and read in each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.common import saved

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Vectors in a block, which one pair of trees takes.
BLOCK = 4096
#: Parts in a leaf.
LEAF = 32
#: Components beyond this would let squared distances leave 64 bits.
LARGEST = 1 << 27


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """Add ``whole``, the vector's components times ``SCALE``, rounded down; vectors with missing parts go.

    That is: null or empty vectors and those with a null, infinite or NaN component.
    """
    x = F.col("embedding")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).withColumn(
        "whole", F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long")))


class Tree:
    """Rows in an order in which every half, quarter and so on is a node; node ``k`` has the halves ``2k`` and ``2k + 1``."""

    def __init__(self, rows: np.ndarray, levels: int):
        """``rows`` are in the order of :func:`tree_order`, at least ``2 ** levels`` of them."""
        self.rows, self.first_leaf = rows, 1 << levels
        starts = [np.array([0, len(rows)])]
        for _ in range(levels):
            a, b = starts[-1][:-1], starts[-1][1:]
            starts.append(np.append(np.stack((a, a + (b - a) // 2), 1).ravel(), len(rows)))
        self.start = np.concatenate([[0], *(s[:-1] for s in starts)])
        self.stop = np.concatenate([[0], *(s[1:] for s in starts)])
        self.low, self.high = (np.concatenate([rows[:1], *(f.reduceat(rows, s[:-1]) for s in starts)]) for f in (np.minimum, np.maximum))


def tree_order(x: np.ndarray, levels: int) -> np.ndarray:
    """An order for :class:`Tree` that cuts each node in the middle of its widest side."""
    order = np.arange(len(x))

    def cut(a: int, b: int, left: int) -> None:
        if left:
            part, middle = x[order[a:b]], (b - a) // 2
            side = part[:, np.argmax(part.max(0) - part.min(0))]
            order[a:b] = order[a:b][np.argpartition(side, middle)]
            cut(a, a + middle, left - 1)
            cut(a + middle, b, left - 1)

    cut(0, len(x), levels)
    return order


def part_levels(n: int) -> int:
    return max(n // LEAF, 1).bit_length() - 1


def squared(x: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", x, x)


class Codebook:
    """Entries of one part position under a tree with one entry in each leaf."""

    def __init__(self, entries: np.ndarray):
        levels = (len(entries) - 1).bit_length()
        # Leaves beyond the entries repeat the first one, which changes no result.
        numbers = np.append(np.arange(len(entries)), np.zeros((1 << levels) - len(entries), np.int64))
        self.entries = entries
        self.numbers = numbers[tree_order(entries[numbers], levels)]
        self.tree = Tree(entries[self.numbers], levels)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of each row (ties: the lowest), and each entry's number and sum of rows. ``x`` is in tree order."""
        parts, tree = Tree(x, part_levels(len(x))), self.tree
        running = np.concatenate((np.zeros((1, x.shape[1]), np.int64), np.cumsum(x, 0)))
        code = np.empty(len(x), np.int64)
        counts, sums = np.zeros(len(self.entries), np.int64), np.zeros(self.entries.shape, np.int64)
        p, e = np.ones(1, np.int64), np.ones(1, np.int64)  # pairs of nodes that may match
        while len(p):
            over, under = tree.low[e] - parts.high[p], parts.low[p] - tree.high[e]
            least = squared(np.maximum(np.maximum(over, under), 0))
            most = np.full(len(parts.start), np.iinfo(np.int64).max)
            np.minimum.at(most, p, squared(np.minimum(over, under)))  # the far sides of both boxes
            p, e = p[least <= most[p]], e[least <= most[p]]
            inner = e < tree.first_leaf
            waits = np.zeros(len(parts.start), bool)
            waits[p[inner]] = True  # for its entries to be told apart
            ready, left = ~waits[p], np.bincount(p, minlength=len(parts.start))
            one = ready & (left[p] == 1)
            for node, entry in zip(p[one], self.numbers[e[one] - tree.first_leaf]):
                a, b = parts.start[node], parts.stop[node]
                code[a:b] = entry
                counts[entry] += b - a
                sums[entry] += running[b] - running[a]
            last = ready & ~one & (p >= parts.first_leaf)
            for node in np.unique(p[last]):
                a, b = parts.start[node], parts.stop[node]
                near = np.unique(self.numbers[e[last & (p == node)] - tree.first_leaf])
                code[a:b] = near[squared(x[a:b, None] - self.entries[near]).argmin(1)]
                np.add.at(counts, code[a:b], 1)
                np.add.at(sums, code[a:b], x[a:b])
            split = ready & ~one & ~last
            stay = ~ready & ~inner
            deeper = ~ready & inner
            p, e = (np.concatenate(x) for x in (
                (2 * p[split], 2 * p[split] + 1, p[stay], p[deeper], p[deeper]),
                (e[split], e[split], e[stay], 2 * e[deeper], 2 * e[deeper] + 1)))
        return code, counts, sums


def _blocks(whole: DataFrame, width: int) -> DataFrame:
    """Write the vectors in blocks, with the order of each part's tree."""
    label = whole.schema["label"].dataType
    schema = StructType.fromDDL(f"vec_ids array<{whole.schema['vec_id'].dataType.simpleString()}>, labels array<{label.simpleString()}>, rows binary, orders binary")
    arrow, size = to_arrow_schema(schema), width // PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(a, BLOCK) for a in range(0, batch.num_rows, BLOCK)):
                rows = part.column("whole").flatten().to_numpy()
                if len(rows) != width * part.num_rows or np.abs(rows).max() >= LARGEST:
                    raise ValueError(f"vectors must have {width} components each, below {LARGEST // SCALE} in size")
                rows = rows.reshape(-1, width)
                orders = np.stack([tree_order(rows[:, k * size:(k + 1) * size], part_levels(len(rows))) for k in range(PARTS)])
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
                    (part.column("vec_id").to_pylist(), part.column("label").to_pylist(), rows.astype(np.int32).tobytes(),
                     orders.astype(np.int32).tobytes()), arrow.types)], schema=arrow)

    return saved(whole.select("vec_id", "label", "whole").mapInArrow(run, schema), "vector_blocks")


def _read(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch.column(c)[k] for c in batch.schema.names}
            yield (row, np.frombuffer(row["rows"].as_buffer(), np.int32).reshape(-1, width).astype(np.int64),
                   np.frombuffer(row["orders"].as_buffer(), np.int32).reshape(PARTS, -1))


def _improved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after each entry has moved to the mean of its parts; entries without parts stay."""
    _, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Codebook(b) for b in books]
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for _, rows, orders in _read(batches, PARTS * size):
            for k, book in enumerate(trees):
                _, n, s = book.nearest(rows[orders[k], k * size:(k + 1) * size])
                counts[k] += n
                sums[k] += s
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

    moved = books.copy()
    summed = blocks.mapInArrow(run, "part int, entry int, n long, sums array<long>").groupBy("part", "entry").agg(
        F.sum("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(size))))
    for part, entry, n, total in summed.collect():  # one row for each entry
        moved[part, entry] = np.array(total) // n
    return moved


def _coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    size = books.shape[2]
    kinds = [blocks.schema[c].dataType.elementType.simpleString() for c in ("vec_ids", "labels")]
    schema = StructType.fromDDL(f"vec_id {kinds[0]}, label {kinds[1]}, code binary, error long")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Codebook(b) for b in books]
        for row, rows, orders in _read(batches, PARTS * size):
            codes, error = np.empty((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
            for k, book in enumerate(trees):
                x = rows[orders[k], k * size:(k + 1) * size]
                code, _, _ = book.nearest(x)
                codes[orders[k], k] = code
                error[orders[k]] += squared(x - book.entries[code])
            yield pa.RecordBatch.from_arrays(
                [row["vec_ids"].values.cast(arrow.types[0]), row["labels"].values.cast(arrow.types[1]),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], schema=arrow)

    return blocks.mapInArrow(run, schema)


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component) that they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. The result has ``vec_id``, ``label``, ``code`` (a byte for each
    part) and ``error``, the squared distance to what the code stands for.
    Rows whose vector is null, empty or has a null, infinite or NaN component
    are left out. Repeated rows are coded each; null ids and labels stay. The
    codebooks start from the vectors with the lowest ids (null last, equal ids
    by their components), fewer if there are fewer. Without any vector, the
    result and the codebooks are empty. Vectors must have one length, a
    multiple of ``PARTS``.
    """
    whole = whole_numbers(vectors)
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "whole").select("whole").limit(ENTRIES).collect()
    if not first:
        empty = whole.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((PARTS, 0, 0), np.int64)
    start = np.array([r.whole for r in first], np.int64)
    if start.shape[1] % PARTS:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {PARTS} equal parts")
    books = np.stack(np.split(start, PARTS, 1))
    blocks = _blocks(whole, start.shape[1])
    for _ in range(ROUNDS):
        books = _improved(blocks, books)
    return saved(_coded(blocks, books), "vector_codes"), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all vectors with the same label, null being one of them."""
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
