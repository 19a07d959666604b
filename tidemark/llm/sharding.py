"""Dealing documents out to a fixed number of shards with about the same bytes, equal texts together.

Groups of equal texts cannot be divided. They are packed by size, the largest
first: each enters the shard whose remaining room is the tightest that still
holds it, found in a balanced tree of the shards. The smallest capacity at
which the groups fit into the shards makes these nearly equal. A group larger
than an equal share gets a shard of its own.

So that the packing stays small however many texts there are, groups are
first gathered into ``BUNDLES`` by a hash of their text, and bundles are packed.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Bundles of groups that are packed; equal texts always share one.
BUNDLES = 4096


@dataclass(slots=True)
class _Node:
    """A shard in the tree of shards, sorted by ``key``: its remaining room and its number."""

    key: tuple[int, int]
    weight: float
    left: _Node | None = None
    right: _Node | None = None


def _cut(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The nodes below ``key`` and the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _cut(node.right, key)
        return node, rest
    rest, node.left = _cut(node.left, key)
    return rest, node


def _joined(a: _Node | None, b: _Node | None) -> _Node | None:
    """One tree of two, all keys of ``a`` being lower. Random weights, falling from the root, keep it balanced."""
    if a is None or b is None:
        return a or b
    if a.weight > b.weight:
        a.right = _joined(a.right, b)
        return a
    b.left = _joined(a, b.left)
    return b


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard, from 0, of each of ``sizes``; every shard holds ``capacity``, which none of them exceeds."""
    draw, tree, used = random.Random(0), None, 0
    shards = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tighter, fitting = _cut(tree, (sizes[i], -1))
        if fitting is None:
            room, shard, used = capacity, used, used + 1
        else:
            first = fitting
            while first.left:
                first = first.left
            room, shard = first.key
            _, fitting = _cut(fitting, (room, shard + 1))
        shards[i] = shard
        key = (room - sizes[i], shard)
        below, above = _cut(_joined(tighter, fitting), key)
        tree = _joined(_joined(below, _Node(key, draw.random())), above)
    return shards


def pack(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of ``sizes`` so that ``shards`` of them are filled as evenly as this packing can."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    left, alone = sum(sizes), 0
    while alone < len(order) and shards - alone > 1 and sizes[order[alone]] * (shards - alone) > left:
        left -= sizes[order[alone]]  # more than an equal share
        alone += 1
    found = {i: k for k, i in enumerate(order[:alone])}
    rest = [sizes[i] for i in order[alone:]]
    if rest:
        low = max(-(-left // (shards - alone)), rest[0])
        high = low + rest[0]  # always enough: a shard without room for one more holds over an equal share
        while low < high:
            middle = (low + high) // 2
            if max(best_fit_decreasing(rest, middle)) < shards - alone:
                high = middle
            else:
                low = middle + 1
        found |= {i: alone + k for i, k in zip(order[alone:], best_fit_decreasing(rest, high))}
    return [found[i] for i in range(len(sizes))]


def text_size(text: str) -> Column:
    """UTF-8 bytes of a text and one more for its end; null counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_group(text: str) -> Column:
    """A number that equal texts share; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def assign_shards(rows: DataFrame, group: str, size: str, shards: int = 16, order: str = "doc_id") -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard, from 0 without gaps.

    Rows with the same number in ``group`` share a shard; ``size`` is what a
    row takes. Columns named ``shard`` or ``slot`` are replaced. Repeated rows
    get a slot each; null sizes count as 0. With fewer groups than shards,
    some shards stay empty.

    Slots are counted in lanes, which split a shard's rows by ``order``, a
    column with many values, so that no task has to sort a whole shard.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot").withColumn("_bundle", F.pmod(F.col(group), F.lit(BUNDLES)).cast("int"))
    bundles = rows.groupBy("_bundle").agg(F.coalesce(F.sum(size), F.lit(0)), F.count("*")).collect()  # at most BUNDLES
    shard_of = pack([b[1] for b in bundles], shards)
    held = [0] * shards
    for bundle, shard in zip(bundles, shard_of):
        held[shard] += bundle[2]
    lane_rows = max(1, sum(held) // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    dealt = spark.createDataFrame([(b[0], s, held[s] // lane_rows + 1) for b, s in zip(bundles, shard_of)],
                                  "_bundle int, shard int, _lanes int")
    laned = (rows.join(F.broadcast(dealt), "_bundle")
             .withColumn("_lane", F.pmod(F.xxhash64(order), F.col("_lanes"))).drop("_bundle", "_lanes"))
    before = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = (laned.groupBy("shard", "_lane").count()
              .select("shard", "_lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_lane").orderBy(order)) - 1
    return (laned.withColumn("_place", place).join(starts, ["shard", "_lane"])
            .withColumn("slot", F.col("_start") + F.col("_place")).drop("_lane", "_place", "_start"))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``docs`` (``doc_id``, ``text`` and more) to a folder for each shard, ``shard=0`` and so on, with their slots."""
    sized = docs.withColumns({"_group": text_group("text"), "_size": text_size("text")})
    assign_shards(sized, "_group", "_size", shards).drop("_group", "_size").write.partitionBy("shard").parquet(path)
