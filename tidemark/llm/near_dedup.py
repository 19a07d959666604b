"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles. Documents with equal sets are one
class from the start, and one of each class goes on. Its minwise tokens (for
each of ``TOKENS`` random orders of all shingles, the first one in its set)
steer it through ``TREES`` independent trees: at every node a token position
is drawn, and documents that agree on that token go on together. Now and then
a node draws a second position, so that a pair at the threshold is expected to
share one child of each node it shares, however deep the tree. Its paths can
still part before they reach a small node, so documents of large nodes walk
through ``MORE_TREES``.

Nodes of up to ``LEAF`` documents are compared exhaustively: first the tokens,
then the full sets of the documents that have a likely partner. A larger node
ends where most of its documents are likely partners of one of them, since
dividing near duplicates further only repeats them, or at ``MOST_DEPTH``. It is cut
into blocks that all share one document, the pivot. Nearly all documents turn
out to be connected to it within their block; only the others still have to
meet every block. So the work grows with the node, not with its square.

A comparison reports each document with the smallest one it is connected to,
never all pairs. Documents without words are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.common import SpanHashes, mix, runs_between, saved, text_bytes, whole_groups, with_text_columns
from tidemark.llm.components import connected_components

SHINGLE = 3
PERCENT = 85
TOKENS = 64
TREES = 8
#: Documents in nodes that are still large at ``LATE`` take ``MORE_TREES`` as well. Together the trees miss less than
#: 1 % of the pairs at a threshold of 80 % or more, down to ``MOST_DEPTH``.
LATE = 6
MORE_TREES = 16
LEAF = 1024
#: From this depth on, large nodes of near duplicates end.
ALIKE = 2
#: Tokens that are compared first; few unrelated pairs agree on enough of them.
GLANCE = 16
#: With more documents than this left in a node, all their sets are compared at once, so many shingles at a time.
MANY = 48
COLUMNS = 4096
MOST_DEPTH = 12

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ORDERS = np.random.default_rng(11).integers(0, 1 << 31, TOKENS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingle hashes of all texts, and where each text's hashes start and end."""
    data, ends = text_bytes(texts)
    data = _LOWER[data]
    starts, stops, owner = runs_between(data, ends, _SPACE)
    word = SpanHashes(data).of(starts, stops)
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    hashes = np.zeros(len(word), np.uint64)
    place = np.arange(len(word)) - first[owner] if len(word) else np.zeros(0, np.int64)
    left = count[owner] - place if len(word) else place
    for k in range(size):  # a text with fewer words is one shingle of all its words
        reach = left > k
        hashes[reach] = mix(hashes[reach] + word[np.flatnonzero(reach) + k])
    whole = (left >= size) | (place == 0)
    pairs = np.unique(np.rec.fromarrays([owner[whole], hashes[whole]], names="t,h"))
    return pairs.h, np.searchsorted(pairs.t, np.arange(len(texts) + 1))


def features(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """All columns but ``text``, ``n_shingles``, ``set_id`` (equal for equal sets), ``tokens`` and ``shingles`` (4 bytes each)."""

    def setup():
        def run(texts: pa.Array):
            hashes, ends = shingles(texts, size)
            counts, some = np.diff(ends), np.flatnonzero(np.diff(ends))
            tokens = np.zeros((len(texts), TOKENS), np.uint32)
            keys = np.zeros(len(texts), np.uint64)
            if len(some):
                short, at = hashes.astype(np.uint32), ends[:-1][some]
                for k, order in enumerate(_ORDERS):
                    tokens[some, k] = np.minimum.reduceat(short * order, at)
                keys[some] = mix(np.add.reduceat(mix(hashes), at))
            short = hashes.astype("<u4")
            return (counts, keys.view(np.int64), [t.tobytes() for t in tokens],
                    [short[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])])

        return run

    return with_text_columns(docs, "n_shingles long, set_id long, tokens binary, shingles binary", setup, [c for c in docs.columns if c != "text"])


def _children(rows: DataFrame, percent: int, trees: range | None = None) -> DataFrame:
    """``node`` and ``doc`` one level further down, from ``doc``, ``tokens`` and ``node``, or from the roots of ``trees``."""
    second = int((100 / percent - 1) * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
            row = np.arange(len(docs))
            if trees:
                nodes = np.repeat(mix(np.array(trees, np.uint64) + np.uint64(1)), len(docs))
                row = np.tile(row, len(trees))
            else:
                nodes = batch.column("node").to_numpy().view(np.uint64)
            out = []
            for turn in range(2):
                draw = mix(nodes + np.uint64(turn + 1))
                goes = np.ones(len(draw), bool) if not turn else (draw >> np.uint64(40)) % np.uint64(1 << 20) < second
                at = (draw % np.uint64(TOKENS)).astype(np.int64)
                child = mix(mix(draw) ^ tokens[row, at].astype(np.uint64))
                out.append((child[goes].view(np.int64), docs[row[goes]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["node", "doc"])

    return rows.mapInArrow(run, "node long, doc long")


def leaves(classes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The nodes that the trees end in: ``node``, ``doc`` and whether it is ``crowded``, with more than ``LEAF`` documents.

    ``classes`` has ``doc`` (a set's id) and ``tokens``.
    """
    found, late = _walk(classes, percent, range(TREES))
    if late is None:
        return found
    late = saved(late.join(classes, "doc"), "late_tokens")
    return found.unionByName(_walk(late, percent, range(TREES, TREES + MORE_TREES))[0])


def _walk(classes: DataFrame, percent: int, trees: range) -> tuple[DataFrame, DataFrame | None]:
    """Nodes that ``trees`` end in, and ``doc`` of those in large nodes at depth ``LATE``, if there are any."""
    found, late, level = None, None, _children(classes, percent, trees)
    for depth in range(1, MOST_DEPTH + 1):
        level = saved(level.distinct() if depth > 1 else level, "path_level")
        sizes = saved(level.groupBy("node").count().where("count > 1"), "path_sizes")
        large = sizes.where(F.col("count") > LEAF)
        last = depth == MOST_DEPTH or large.isEmpty()
        ended = level.join(sizes if last else sizes.where(F.col("count") <= LEAF), "node").select(
            "node", "doc", (F.col("count") > LEAF).alias("crowded"))
        found = ended if found is None else found.unionByName(ended)
        if last:
            return found, late
        rest = level.join(large, "node").select("node", "doc")
        if depth >= ALIKE:
            alike = saved(_alike(rest, classes, percent), "alike_nodes")
            found = found.unionByName(rest.join(alike, "node").withColumn("crowded", F.lit(True)))
            rest = saved(rest.join(alike, "node", "left_anti"), "path_rest")
            if rest.isEmpty():
                return found, late
        if depth == LATE:
            late = rest.select("doc").distinct()
        level = _children(rest.join(classes, "doc"), percent)


def _alike(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``node`` of those in which at least half of the documents share enough tokens with one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, TOKENS) for c in ("tokens", "others"))
            near = np.count_nonzero(own == other, 1) >= _least_likely(percent) * TOKENS
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(near)], names=["node", "near"])

    pivots = members.groupBy("node").agg(F.min_by("doc", F.xxhash64("node", "doc")).alias("doc")).join(classes, "doc")
    beside = members.join(classes, "doc").join(pivots.select("node", F.col("tokens").alias("others")), "node")
    return (beside.select("node", "tokens", "others").mapInArrow(run, "node long, near boolean")
            .groupBy("node").agg(F.avg(F.col("near").cast("int")).alias("share")).where("share >= 0.5").select("node"))


def _blocks(crowded: DataFrame) -> DataFrame:
    """Cut large nodes into blocks (``block``, out of ``blocks``) and name a ``pivot`` for each node."""
    nodes = crowded.groupBy("node").agg(F.ceil(F.count("*") / (LEAF // 2)).alias("blocks"), F.min_by("doc", F.xxhash64("node", "doc")).alias("pivot"))
    return crowded.join(nodes, "node").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")))


def _with_pivots(blocks: DataFrame) -> DataFrame:
    """Groups of each block and its node's pivot."""
    group = F.xxhash64("node", "block").alias("node")
    return blocks.select(group, "doc").unionByName(blocks.select(group, F.col("pivot").alias("doc")).distinct()).distinct()


def _strangers(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """Groups in which documents that were not connected to the pivot within their block meet all blocks of their node."""
    named = blocks.withColumn("group", F.xxhash64("node", "block"))

    def top(doc: str, name: str) -> DataFrame:
        return tops.select(F.col("node").alias("group"), F.col("doc").alias(doc), F.col("top").alias(name))

    apart = (named.join(top("doc", "own"), ["group", "doc"], "left").join(top("pivot", "main"), ["group", "pivot"], "left")
             .where(F.coalesce("own", "doc") != F.coalesce("main", "pivot")))
    apart = saved(apart.select("node", "doc", "blocks"), "strangers")
    parts = apart.groupBy("node").agg(F.ceil(F.count("*") / (LEAF // 2)).alias("parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    met = blocks.join(parts, "node").select("node", "doc", "block", every)
    own = F.pmod(F.xxhash64("doc"), F.col("parts")).alias("part")
    meeting = apart.join(parts, "node").select("node", "doc", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), own)
    return met.unionByName(meeting).select(F.xxhash64("node", "block", "part").alias("node"), "doc").distinct()


def _pairs(node: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with the same value in a sorted column, by their distance."""
    for d in range(1, len(node)):
        left = np.flatnonzero(node[:-d] == node[d:])
        if not len(left):
            return
        yield left, left + d


def _least_likely(percent: int, tokens: int = TOKENS) -> float:
    """Share of equal tokens from which a pair is compared further: four standard deviations below the threshold."""
    return percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / tokens) ** 0.5


def _likely(tokens: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that share enough tokens, and the share."""
    near = np.count_nonzero(tokens[left, :GLANCE] == tokens[right, :GLANCE], 1) >= _least_likely(percent, GLANCE) * GLANCE
    left, right = left[near], right[near]
    share = np.count_nonzero(tokens[left] == tokens[right], 1) / TOKENS
    near = share >= _least_likely(percent)
    return left[near], right[near], share[near]


def _with_partner(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the documents that share enough tokens with another one in their node."""
    for batch in whole_groups(batches, "node"):
        node = batch.column("node").to_numpy()
        tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
        partner = np.zeros(len(node), bool)
        for left, right in _pairs(node):
            left, right, _ = _likely(tokens, left, right, percent)
            partner[left] = partner[right] = True
        yield batch.select(["node", "doc"]).filter(pa.array(partner))


def _linked_at_once(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of many sets, the first one that it is connected to, from the sizes of all intersections."""
    sizes = np.array([len(s) for s in sets])
    values, number, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held_by[number] > 1
    number, owner = (np.cumsum(held_by > 1) - 1)[number[shared]], np.repeat(np.arange(len(sets)), sizes)[shared]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        a, b = np.searchsorted(number, (start, start + COLUMNS))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[a:b], number[a:b] - start] = 1
        common += holds @ holds.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)  # shingles that no other set holds were left out above
    top = np.arange(len(sets))
    while True:
        smaller = np.where(linked, top, len(sets)).min(1)
        if np.array_equal(smaller, top):
            return top
        top = smaller


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare full sets: in large nodes all at once, else the likeliest pairs first, without those that are connected already.

    Gives ``top``, the smallest document of the node that a document is connected to, where that is not itself.
    """
    for batch in whole_groups(batches, "node", 1024):
        node, doc = batch.column("node").to_numpy(), batch.column("doc").to_numpy()
        tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
        sets = [np.frombuffer(s, "<u4") for s in batch.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        top, found = np.arange(len(doc)), []
        starts = np.flatnonzero(np.diff(node, prepend=node[0] - 1))
        many = np.diff(starts, append=len(node)) > MANY
        for a in starts[many]:
            rows = np.flatnonzero(node == node[a])
            rows = rows[np.argsort(doc[rows])]
            top[rows] = rows[_linked_at_once([sets[r] for r in rows], percent)]
        few = np.flatnonzero(~np.repeat(many, np.diff(starts, append=len(node))))
        for left, right in _pairs(node[few]):
            left, right, share = _likely(tokens, few[left], few[right], percent)
            small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
            fits = 100 * small >= percent * large
            found.append((left[fits], right[fits], share[fits]))
        if found:
            left, right, share = (np.concatenate(c) for c in zip(*found))
            order = np.argsort(-share, kind="stable")
            left, right = left[order], right[order]
            while len(left):
                for a, b in zip(left[:256].tolist(), right[:256].tolist()):
                    if top[a] != top[b]:
                        both = len(np.intersect1d(sets[a], sets[b]))
                        if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                            one, other = sorted((top[a], top[b]), key=doc.__getitem__)
                            top[top == other] = one
                left, right = left[256:], right[256:]
                apart = top[left] != top[right]
                left, right = left[apart], right[apart]
        linked = np.flatnonzero(top != np.arange(len(doc)))
        yield pa.RecordBatch.from_arrays([pa.array(c[linked]) for c in (node, doc, doc[top])], names=["node", "doc", "top"])


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept``.

    Documents are linked if they share at least ``percent`` % of their shingles of ``size`` words.
    Each row is judged by its own text, also where rows share a ``doc_id``.
    Rows without words, and rows without a ``doc_id``, are all kept.
    """
    found = _grouped(docs.select("doc_id", "text"), size, percent)
    return found.select("doc_id", "n_shingles", "component_id").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The columns of ``docs`` but for ``text``, ``n_shingles``, ``component_id`` and ``group``, which only linked texts share."""
    kept = [c for c in docs.columns if c != "text"]
    known = saved(features(docs, size), "shingle_sets")
    worded = known.where("n_shingles > 0 and doc_id is not null")
    classes = saved(worded.groupBy("set_id").agg(F.min("doc_id").alias("first_doc")), "set_classes")
    tokens = saved(worded.select(F.col("set_id").alias("doc"), "tokens").dropDuplicates(["doc"]), "minwise_tokens")

    def connected(groups: DataFrame) -> DataFrame:
        dealt = groups.join(tokens, "doc").repartition("node").sortWithinPartitions("node")
        likely = saved(dealt.mapInArrow(partial(_with_partner, percent=percent), "node long, doc long"), "likely_duplicates")
        wanted = likely.select(F.col("doc").alias("set_id")).distinct().join(classes, "set_id")
        sets = (worded.join(wanted.withColumnRenamed("first_doc", "doc_id"), ["set_id", "doc_id"])
                .select(F.col("set_id").alias("doc"), "tokens", "shingles").dropDuplicates(["doc"]))
        compared = likely.join(sets, "doc").repartition("node").sortWithinPartitions("node")
        return saved(compared.mapInArrow(partial(_linked, percent=percent), "node long, doc long, top long"), "connected")

    ended = saved(leaves(tokens, percent), "path_ends")
    links = connected(ended.where("not crowded").select("node", "doc"))
    if not (crowded := ended.where("crowded")).isEmpty():
        blocks = saved(_blocks(crowded.select("node", "doc")), "crowded_blocks")
        within = connected(_with_pivots(blocks))
        links = links.unionByName(within).unionByName(connected(_strangers(blocks, within)))
    component = saved(connected_components(links.select(F.col("doc").alias("a"), F.col("top").alias("b"))), "components")

    group = F.coalesce("component", "set_id")
    grouped = classes.join(component, F.col("set_id") == F.col("node"), "left").withColumn("group", group)
    firsts = saved(grouped.groupBy("group").agg(F.min("first_doc").alias("component_id")), "component_firsts")
    named = saved(grouped.join(firsts, "group").select("set_id", "component_id", "group"), "set_components")
    return (known.where("doc_id is not null").select(*kept, "n_shingles", "set_id").join(named, "set_id", "left")
            .unionByName(known.where("doc_id is null").select(*kept, "n_shingles", "set_id"), allowMissingColumns=True)
            .select(*kept, "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.when(F.col("n_shingles") > 0, F.col("group")).alias("group")))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicates`, the one with the smallest ``doc_id``.

    Rows are told apart by id and text: where rows share an id, each goes or
    stays by its own text. Of rows with the same id and text, one stays. Rows
    without words are in no group; those without an id are compared with none.
    """
    key = ["doc_id", "text_hash"]
    hashed = docs.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = saved(_grouped(hashed.select(*key, "text"), size, percent).select(*key, "group"), "document_groups")
    first = found.where("group is not null").groupBy("group").agg(F.min(F.struct(*key)).alias("first"))
    gone = found.join(first, "group").where(F.struct(*key) != F.col("first")).select(*key).distinct()
    repeated = found.groupBy(*key).count().where("count > 1").select(*key)

    def same(others: DataFrame):
        return hashed["doc_id"].eqNullSafe(others["doc_id"]) & (hashed["text_hash"] == others["text_hash"])

    if repeated.isEmpty():
        return hashed.join(gone, same(gone), "left_anti").select(docs.columns)
    # Only repeated rows move to be reduced to one.
    several, absent = saved(repeated, "repeated_rows"), saved(gone, "near_duplicates")
    once = hashed.join(several, same(several), "left_semi").dropDuplicates(key)
    rest = hashed.join(several, same(several), "left_anti")
    both = rest.unionByName(once)
    return both.join(absent, both["doc_id"].eqNullSafe(absent["doc_id"]) & (both["text_hash"] == absent["text_hash"]), "left_anti").select(docs.columns)
