"""Ranked lexical search: the best documents of a whole corpus for each query text.

A term is a run of ASCII letters and digits and of characters beyond ASCII;
only A-Z are lower-cased. A document scores, for each of the query's terms
(repeats included), the term's weight, which grows with its rarity, times a
share of 1,000,000 that grows with its occurrences in the document and shrinks
with the document's length against the average one.

Documents are reduced to counts of the terms that occur in queries. Each task
sorts its documents by these terms, the most frequent first, so that documents
sharing them share a path of a tree. Every node of the tree keeps, over all
documents below it, the most occurrences of each term and the smallest length
factor, which bound the score of all of them. A depth-first search takes the
most promising branch first and leaves out those that cannot reach the best
documents found so far. It is exact: nothing is left out that could be ranked.

Queries are worked off in blocks, so what is sent to tasks stays bounded
however many there are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.common import offsets, saved, slices, with_text_columns

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Text of the queries that one pass over the documents takes, in bytes.
BLOCK_BYTES = 8 << 20
#: Terms of the queries that share a tree, unless a single query has more.
TREE_TERMS = 8192
#: Counts of terms that one tree holds.
TREE_COUNTS = 1 << 20
#: A branch with at most so many documents is not divided further.
LEAF = 64


def terms_of(text: bytes) -> list[bytes]:
    return TERM.findall(text.lower())  # lower() of bytes changes A-Z alone


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` terms in all, and how often each term in ``numbers`` occurs (``terms``, ``counts``)."""
    def setup():
        def compute(column: pa.Array):
            sizes, terms, counts = [], [], []
            for text in column.cast(pa.binary()).to_pylist():
                words = terms_of(text or b"")
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            return sizes, terms, counts
        return compute

    return with_text_columns(docs.select("doc_id", "text"), "n long, terms array<int>, counts array<int>", setup, keep=["doc_id"])


def share(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term's occurrences add, of 1,000,000; grows with ``counts`` and shrinks with ``length``."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


class DocumentTree:
    """Documents sorted by their terms; nodes are ranges of them with bounds over all that they hold."""

    def __init__(self, ids: np.ndarray, length: np.ndarray, doc: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        """``doc``, ``terms`` and ``counts`` have one value for each term of a document; lower terms are more frequent."""
        at = np.lexsort((terms, doc))
        doc, terms, counts = doc[at], terms[at], counts[at]
        used, first = np.unique(doc, return_index=True)  # others cannot score
        ends = np.append(first, len(doc))
        path = terms.astype(">u4").tobytes()
        paths = [path[4 * a:4 * b] for a, b in zip(ends, ends[1:])]
        order = np.array(sorted(range(len(used)), key=paths.__getitem__), np.int64)
        place = np.empty(len(used), np.int64)
        place[order] = np.arange(len(used))
        where = place[np.repeat(np.arange(len(used)), np.diff(ends))]
        at = np.lexsort((terms, where))
        self.ids, self.length = ids[used[order]], length[used[order]]
        self.terms, counts, where = terms[at], counts[at], where[at]
        self.starts = np.searchsorted(where, np.arange(len(used) + 1))
        self.values = share(counts, self.length[where])
        self.nodes = self._divide([paths[i] for i in order])
        self.bounds = self._bounds(where, counts, n_terms)

    def _divide(self, paths: list[bytes]) -> list[tuple[int, int, range]]:
        """(first document, end, nodes below) of each node; the nodes below one follow it."""
        nodes, k = [(0, len(paths), range(0))], 0
        while k < len(nodes):
            lo, hi, _ = nodes[k]
            if hi - lo > LEAF and paths[lo] != paths[hi - 1]:
                # All documents of a sorted range share what its first and last one share.
                a, b = (np.frombuffer(paths[i], ">u4") for i in (lo, hi - 1))
                n = min(len(a), len(b))
                apart = np.flatnonzero(a[:n] != b[:n])
                depth = 4 * int(apart[0] if len(apart) else n)
                cuts, last = [lo], paths[lo][depth:depth + 4]
                for i in range(lo + 1, hi):
                    step = paths[i][depth:depth + 4]
                    if step != last:
                        cuts.append(i)
                        last = step
                merged = [lo]  # small neighbours stay together
                for a, b in zip(cuts[1:], cuts[2:] + [hi]):
                    if b - merged[-1] > LEAF:
                        merged.append(a)
                merged.append(hi)
                nodes[k] = (lo, hi, range(len(nodes), len(nodes) + len(merged) - 1))
                nodes += [(a, b, range(0)) for a, b in zip(merged, merged[1:])]
            k += 1
        return nodes

    def _bounds(self, where: np.ndarray, counts: np.ndarray, n_terms: int) -> np.ndarray:
        """For each node and term, the most that the term can add to a document of the node."""
        leaf_of = np.zeros(len(self.ids), np.int64)
        for k, (lo, hi, below) in enumerate(self.nodes):
            if not below:
                leaf_of[lo:hi] = k
        most = np.zeros((len(self.nodes), n_terms), np.int64)
        np.maximum.at(most, (leaf_of[where], self.terms), counts)
        for k in range(len(self.nodes) - 1, -1, -1):
            if below := self.nodes[k][2]:
                most[k] = most[below.start:below.stop].max(0)
        shortest = np.array([self.length[lo:hi].min() for lo, hi, _ in self.nodes])
        return share(most, shortest[:, None]).astype(np.int32)

    def best(self, terms: np.ndarray, weights: np.ndarray, every: np.ndarray, k: int,
             found: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best of ``found`` and the tree's documents, as (minus score, id). ``every`` has each term's weight, 0 if not asked for."""
        bounds = self.bounds[:, terms].astype(np.int64) @ weights
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            least = -found[-1][0] if len(found) == k else 1
            if bounds[node] < least:
                continue
            lo, hi, below = self.nodes[node]
            if below:
                open_nodes += (below.start + np.argsort(bounds[below.start:below.stop], kind="stable")).tolist()
                continue
            a, b = self.starts[lo], self.starts[hi]
            scores = np.add.reduceat(every[self.terms[a:b]] * self.values[a:b], self.starts[lo:hi] - a)
            good = np.flatnonzero(scores >= least)
            if len(good):
                good = good[np.lexsort((self.ids[lo + good], -scores[good]))[:k]]
                found = sorted(found + list(zip((-scores[good]).tolist(), self.ids[lo + good].tolist())))[:k]
        return found


def _tree_groups(queries: list[Counter]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Queries in groups that share a tree, with the sorted terms of each group."""
    group, terms = [], set()
    for q, asked in enumerate(queries):
        if group and len(terms | asked.keys()) > TREE_TERMS:
            yield group, np.array(sorted(terms))
            group, terms = [], set()
        group.append(q)
        terms |= asked.keys()
    if group:
        yield group, np.array(sorted(terms))


def _rank_block(docs: DataFrame, items: list, id_type: str, k: int) -> DataFrame:
    """The ``k`` best documents for each of ``items``, rows with ``item_id`` and ``text``."""
    asked = [Counter(terms_of((r.text or "").encode())) for r in items]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    counted = saved(term_counts(docs, numbers), "term_counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term asked for
        holders[term] = n
    # Terms are numbered anew, the most frequent first.
    rank = np.empty(len(numbers), np.int64)
    rank[np.argsort(-holders, kind="stable")] = np.arange(len(numbers))
    weight = np.zeros(len(numbers), np.int64)
    weight[rank] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()]
    queries = [Counter({int(rank[numbers[t]]): n for t, n in a.items()}) for a in asked]
    groups = list(_tree_groups(queries))
    schema = StructType.fromDDL(f"query int, item_id {id_type}, doc_id long, score long")
    arrow, item_ids = to_arrow_schema(schema), [r.item_id for r in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list] = [[] for _ in queries]
        for batch in batches:
            for part in slices(batch, "terms", TREE_COUNTS):
                ids = part.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
                length = 25 + 75 * part.column("n").to_numpy() * n_docs // max(n_terms, 1)
                doc = np.repeat(np.arange(part.num_rows), np.diff(offsets(part.column("terms"))))
                terms = rank[part.column("terms").flatten().to_numpy()]
                counts = part.column("counts").flatten().to_numpy().astype(np.int64)
                for group, known in groups:
                    held = np.isin(terms, known)
                    if not held.any():
                        continue
                    tree = DocumentTree(ids, length, doc[held], np.searchsorted(known, terms[held]), counts[held], len(known))
                    every = np.zeros(len(known), np.int64)
                    for q in group:
                        own = np.array(list(queries[q]), np.int64)
                        at = np.searchsorted(known, own)
                        weights = weight[own] * np.array(list(queries[q].values()), np.int64)
                        every[at] = weights
                        found[q] = tree.best(at, weights, every, k, found[q])
                        every[at] = 0
        rows = [(q, item_ids[q], None if i == np.iinfo(np.int64).max else i, -s) for q, best in enumerate(found) for s, i in best]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 4, arrow.types)], schema=arrow)

    ordered = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (counted.where(F.size("terms") > 0).mapInArrow(run, schema)
            .withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has
    ``item_id`` and ``text``; other columns are ignored. Equal scores rank by
    ascending ``doc_id``, null last. Each row of ``docs`` is a document of its
    own, also when it repeats another. Items repeated with the same text count
    once; those that share an id but not the text are ranked apart. Null and
    empty texts have no terms: such items have no rows and such documents are
    never found.
    """
    asked = items.select("item_id", "text").where(F.octet_length("text") > 0).distinct()
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // BLOCK_BYTES)
    id_type = items.schema["item_id"].dataType.simpleString()
    found = None
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()  # about BLOCK_BYTES
        rows = [r for r in sorted(rows, key=lambda r: (str(r.item_id), r.text)) if terms_of(r.text.encode())]
        if rows:
            ranked = _rank_block(docs, rows, id_type, k)
            found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return found
