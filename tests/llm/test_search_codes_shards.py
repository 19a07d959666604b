"""Lexical search, vector codes and sharding against brute-force versions, on small rows made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import jobs, lexical_search, sharding, vector_codes

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(docs, items, k=10):
    """(item id, rank, doc id, score) of all documents scored one by one."""
    counts = [(i, _terms(t)) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = Counter()
    for item, text in set(items):
        scored = []
        for doc, held in counts:
            m = 25 + 75 * sum(held.values()) * n_docs // max(n_terms, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10 ** 9 * held[t] // (1000 * held[t] + 8 * m))
                        for t, n in _terms(text).items() if t in held)
            if score:
                scored.append((-score, doc is None, doc))
        found.update((item, at + 1, doc, -s) for at, (s, _, doc) in enumerate(sorted(scored, key=lambda r: (r[0], r[1], r[2] or 0))[:k]))
    return found


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(11)
    words = [f"W{min(draw.randrange(60), draw.randrange(60))}" for _ in range(3000)] + ["Ünder", "日本", "é9", "K"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice((1, 5, 20, 80))))) for i in range(400)]
    docs += [(400 + i, docs[3][1]) for i in range(150)]  # equal scores
    docs += [(600, None), (601, ""), (602, "-- !"), (603, "w1 " * 40_000), (7, docs[7][1]), (None, docs[9][1])]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(12)]
    items += [(20, docs[3][1]), (21, None), (22, ""), (23, "not there"), (0, items[0][1]), (None, "w1 W1, w2"), (24, "日本 ünder Ünder")]
    return docs, items


def test_search_finds_the_best_documents(spark, corpus):
    docs, items = corpus
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, n int, terms int").repartition(3)
    asked = spark.createDataFrame([(i, t, 3) for i, t in items], "item_id long, text string, rank int")
    found = lexical_search.search(table, asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(tuple(r) for r in found.collect()) == _ranked(docs, items)


def test_search_in_several_trees_and_blocks(spark, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "TREE_TERMS", 20)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 400)
    monkeypatch.setattr(lexical_search, "TREE_COUNTS", 500)
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert Counter(tuple(r) for r in found.collect()) == _ranked(docs, items, 3)


def test_search_without_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert lexical_search.search(none, one).count() == 0
    assert lexical_search.search(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).count() == 0


def _codes(rows, width):
    """(id, label, code, error) of all usable rows, and the codebooks, comparing every part with every entry."""
    rows = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = np.floor(1024 * np.array([r[1] for r in rows], float)).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, whole[i].tolist()))[:256]
    parts = np.split(whole, 4, 1)
    books = [p[first].copy() for p in parts]

    def nearest():
        return [((p[:, None] - b[None]) ** 2).sum(2).argmin(1) for p, b in zip(parts, books)]

    for _ in range(4):
        for part, book, code in zip(parts, books, nearest()):
            for k in set(code.tolist()):
                book[k] = part[code == k].sum(0) // (code == k).sum()
    codes = nearest()
    error = sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(parts, books, codes))
    return [(r[0], r[2], bytes(int(c[i]) for c in codes), int(error[i])) for i, r in enumerate(rows)], np.stack(books)


def _vectors(n, width=8):
    draw = np.random.default_rng(12)
    centres = draw.normal(size=(9, width))
    rows = [(i, (centres[i % 9] + draw.normal(size=width) * 0.2).tolist(), [None, 1, 2][i % 3]) for i in range(n)]
    rows += [(n + i, rows[5][1], 1) for i in range(50)] + [rows[0], (None, rows[1][1], None)]
    return rows + [(-1, None, 1), (-2, [], 1), (-3, [None] * width, 1), (-4, [math.nan] * width, 1), (-5, [math.inf] + [0.0] * (width - 1), 2)]


@pytest.mark.parametrize("n", [6, 100, 3000])
def test_codes_equal_comparing_every_part_with_every_entry(spark, n):
    rows = _vectors(n)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<double>, label int, code string, whole string").repartition(2)
    coded, books = vector_codes.compress(table)
    expected, expected_books = _codes(rows, 8)
    assert np.array_equal(books, expected_books)
    totals = Counter()
    for _, label, _, error in expected:
        totals[label] += error
    got = Counter((r.vec_id, r.label, bytes(r.code), r.error, r.label_error) for r in vector_codes.with_label_error(coded).collect())
    assert got == Counter((*r, totals[r[1]]) for r in expected)


def test_no_usable_vector_gives_no_codes(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int"))
    assert coded.count() == 0 and books.size == 0


def test_each_size_enters_the_tightest_shard_that_holds_it():
    draw = random.Random(13)
    for capacity in (10, 50, 1000):
        sizes = [draw.randint(0, capacity) for _ in range(300)]
        rooms, expected = [], {}
        for i in sorted(range(300), key=lambda i: -sizes[i]):
            fitting = [(room, k) for k, room in enumerate(rooms) if room >= sizes[i]]
            k = min(fitting)[1] if fitting else len(rooms)
            if not fitting:
                rooms.append(capacity)
            rooms[k] -= sizes[i]
            expected[i] = k
        assert sharding.best_fit_decreasing(sizes, capacity) == [expected[i] for i in range(300)]


def test_a_group_beyond_an_equal_share_is_alone():
    shards = sharding.pack([1000, *[7] * 100, 3], 4)
    filled = Counter()
    for shard, size in zip(shards, [1000, *[7] * 100, 3]):
        filled[shard] += size
    # 34 sevens are the least that one of three shards must hold.
    assert sorted(filled.values())[-2:] == [238, 1000] and len(filled) == 4
    assert sharding.pack([], 4) == []


def test_shards_keep_equal_texts_together_and_number_their_rows(spark, tmp_path):
    draw = random.Random(14)
    texts = ["x" * draw.randrange(200) for _ in range(500)] + ["a common text"] * 300 + [None, "", None, "ü" * 30_000]
    docs = spark.createDataFrame([(i, t, "s", 5) for i, t in enumerate(texts)] + [(3, texts[3], "s", 5), (None, "", "s", 5)],
                                 "doc_id long, text string, slot string, shard int")
    sharding.write_shards(docs, str(tmp_path / "out"), 5)
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    shards, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        shards[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values()) and len(slots) == 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sharding.write_shards(docs.limit(0), str(tmp_path / "none"), 5)


def test_ready_made_jobs_report_what_the_operators_found(spark, tmp_path):
    base, texts = str(tmp_path), ["One text", "one Text, two", None, "", "One text"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, "two texts")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    rows = _vectors(300)
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{base}/embeddings.parquet")
    assert [r[:3] for r in jobs.benchmark_search(spark, base).collect()] == [(1, 1, 1)]
    expected, books = _codes(rows, 8)
    digest = hashlib.sha256(",".join(str(int(x)) for part in books for entry in part for x in entry).encode()).hexdigest()
    assert Counter((r.vec_id, r.code, r.error, r.codebooks_sha256) for r in jobs.compressed_vectors(spark, base).collect()) == Counter(
        (i, code.hex(), error, digest) for i, _, code, error in expected)
    assert {(r.doc_id, r["size"], r.text_crc32, r.law, r.grown_shard) for r in jobs.document_shards(spark, base).collect()} == {
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "bytes", None) for i, t in enumerate(texts)}
