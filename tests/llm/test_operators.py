"""Text operators against brute-force versions, on small rows made up for these tests.

The rows hold nulls, empty and long texts, repeated rows, ties and extra
columns whose names clash with columns the operators add.
"""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (decontamination, fingerprints, language_id, licenses, line_dedup, near_dedup, quality,
                          sentence_pieces, span_dedup, token_files)

SCHEMA = "doc_id long, text string, votes string, n_tokens string, node string, words string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _texts():
    draw = random.Random(5)
    words = ["Alpha", "beta", "gamma,", "delta", "épsilon", "zeta.", "eta", "theta", "iota", "kappa", "ß", "日本"]
    base = [" ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n)) for n in (3, 12, 30, 60, 120, 200)]
    texts = [None, "", " ", "\n", "one", "one two", *base, base[3], base[3].upper()]
    for k in range(12):  # near copies, each with some words changed
        changed = base[5].split()
        for _ in range(k):
            changed[draw.randrange(200)] = f"new{draw.randrange(99)}"
        texts.append(" ".join(changed))
    line = "A line that several documents share."
    texts += [f"x{k}\n {line} \n{base[4][k * 9:]}\n{line.upper()}" for k in range(4)]
    return texts + ["ab" * 400, "aba" * 300, base[2] + "\n" + base[2], "word " * 3000]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "v", "n", "o", "w") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_lines_shared_by_three_documents_stay_in_the_last(docs, texts, none):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for r in line_dedup.dedup_lines(docs).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r.doc_id]
        assert ((r.text or ""), r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert r.votes == "v"
    assert line_dedup.dedup_lines(none).count() == 0


def test_deleted_documents_give_lines_back(spark):
    docs = spark.createDataFrame([(k, "The same long line in all of them") for k in range(4)], "doc_id long, text string")
    refs = line_dedup.references(docs)
    before = line_dedup.repeated_keys(refs)
    filters = line_dedup.build_filters(before, 2)
    fewer = refs.where("doc_id < 2")
    after = line_dedup.repeated_keys(fewer)
    updated = line_dedup.update_filters(filters, before, after)
    assert line_dedup.maybe_repeated(refs, filters).count() == 4
    assert line_dedup.maybe_repeated(refs, updated).count() == 0
    again = line_dedup.update_filters(updated, after, before)
    assert line_dedup.maybe_repeated(refs, again).count() == 4


def test_cuckoo_filter_holds_every_key_until_it_is_deleted():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 5000)
    held = line_dedup.CuckooFilter.for_keys(len(keys))
    assert held.insert(keys) and held.contains(keys).all()
    held.delete(keys[:2500])
    assert held.contains(keys[2500:]).all() and held.contains(keys[:2500]).mean() < 0.01


def test_near_duplicates_equal_all_pairs(docs, texts, none):
    sets = {}
    for i, text in texts.items():
        w = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert near_dedup.near_duplicates(none).count() == 0


def test_copies_with_a_sixth_appended_leave_the_corpus(spark):
    words = [f"w{k}" for k in range(240)]
    rows = [(1, " ".join(words[:200])), (2, " ".join(words)), (3, " ".join(words[120:]))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_large_nodes_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF", 8)
    monkeypatch.setattr(near_dedup, "MOST_DEPTH", 2)
    base = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(base[:k] + [f"changed{k}"] + base[k + 1:])) for k in range(40)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_pairs_at_the_threshold_are_found_in_large_nodes(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF", 2)
    draw = np.random.default_rng(3)
    tokens = draw.integers(0, 1 << 32, (600, near_dedup.TOKENS), np.uint32)
    tokens[:, :30] = tokens[0, :30]  # a crowd that stays together for long
    tokens[1::2] = np.where(np.arange(near_dedup.TOKENS) < 54, tokens[::2], tokens[1::2])  # pairs that share 54 of 64
    rows = spark.createDataFrame([(k, bytearray(t.tobytes())) for k, t in enumerate(tokens)], "doc long, tokens binary")
    nodes = {}
    for r in near_dedup.leaves(rows).collect():
        nodes.setdefault(r.node, set()).add(r.doc)
    met = {a for docs in nodes.values() for a in docs if a % 2 == 0 and a + 1 in docs}
    assert len(met) >= 297


def test_repeated_spans_equal_a_walk_over_all_strings(docs, texts, none):
    seen = set()
    want = {}
    for i, text in texts.items():
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        want[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in span_dedup.remove_repeated_spans(docs).collect()}
    assert got == want
    assert span_dedup.remove_repeated_spans(none).count() == 0


def test_contexts_of_common_starts_are_told_apart_in_parts(docs):
    def rows(found):
        return sorted((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect())

    assert rows(span_dedup.remove_repeated_spans(docs, most_contexts=1)) == rows(span_dedup.remove_repeated_spans(docs))
    text = random.Random(2).randbytes(400)
    parts = list(span_dedup._parts(text, 5, 200, 132, 300))
    strings = sorted(start + k for _, start, cut in parts for k in range(len(cut) - 99))
    assert strings == list(range(132, 201)) and sum(len(cut) for *_, cut in parts) < 500  # each string once, in few bytes


def test_a_string_under_two_starts_keeps_its_first_document():
    text = random.Random(3).randbytes(110)
    rows = [(1, 5), (2, 3), (2, 5), (2, 7)]  # rank and document: document 3 has it first, but not under the lower rank
    batches = [pa.RecordBatch.from_pydict({
        "rank": pa.array([rank] * 3000), "doc_id": pa.array([doc] * 3000), "text_key": pa.array([0] * 3000),
        "start": pa.array([0] * 3000, pa.int32()), "bytes": pa.array([text] * 3000), "owner": pa.array([10 * rank + doc] * 3000)})
        for rank, doc in rows]
    found = {d for batch in span_dedup._repeated_strings(iter(batches)) for d in batch.column("doc_id").to_pylist()}
    assert found == {5, 7}


def test_benchmark_passages_equal_a_search_for_every_window(spark, docs, texts, none):
    items = {"a": texts[10][40:200], "b": "one TWO", "c": None, "d": texts[11][:90] + " unseen words", "e": "...", "f": texts[10][40:200]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    for r in decontamination.overlap(docs, benchmark).collect():
        own, hit, names = words(texts[r.doc_id]), set(), set()
        for name, text in items.items():
            w = words(text)
            for window in {tuple(w[k:k + 10]) for k in range(max(1, len(w) - 9)) if w}:
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        names.add(name)
        assert (r.n_words, r.n_hit, r.items) == (len(own), len(hit), sorted(names))
    assert decontamination.overlap(none, benchmark).count() == 0
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_a_word_repeated_in_document_and_item(spark):
    rows = [(1, "tick " * 100_000), (2, "tick " * 9), (3, "tock " + "tick " * 12 + "tock")]
    items = [("a", "tick " * 100_000), ("b", "tick " * 11 + "tock"), ("c", "tick tock")]
    found = decontamination.overlap(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {1: (100_000, 100_000, ["a", "b"]), 2: (9, 0, []), 3: (14, 13, ["a", "b", "c"])}


def test_pieces_equal_the_library_and_decode(docs, texts, none):
    from sentencepiece import SentencePieceProcessor

    model = _tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for r in sentence_pieces.encode_and_decode(docs, model).collect():
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.token_ids, r.n_tokens, r.decoded) == (ids, len(ids), library.decode(ids))
    assert sentence_pieces.encode_and_decode(none, model).count() == 0


def test_token_files_give_back_every_id(spark, docs, texts, none, tmp_path):
    from tokenizers import Tokenizer

    name = _tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(name)
    token_files.write_token_files(token_files.tokenize(docs, name), str(tmp_path / "files"))
    start = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(token_files.tokenize(none, name), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_token_files_of_many_parts_keep_the_order(spark, docs, tmp_path):
    tokens = token_files.tokenize(docs, _tokenizer("byte_bpe_50k.json"))
    token_files.write_token_files(tokens, str(tmp_path / "files"), part_ids=2000)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    assert spark.read.parquet(str(tmp_path / "files/blocks")).select("part").distinct().count() > 2


def test_words_of_all_letters_equal_the_library(spark):
    from tokenizers import Tokenizer

    name = _tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(name)
    draw = random.Random(8)
    letters = "aeinrstAZ" + "".join(map(chr, range(0xA0, 0x260))) + "жωא日ﬁ'’-_09.\t"
    rows = [(k, " ".join("".join(draw.choices(letters, k=draw.randrange(1, 12))) for _ in range(200))) for k in range(50)]
    for r in token_files.tokenize(spark.createDataFrame(rows, "doc_id long, text string"), name).collect():
        assert np.frombuffer(r.ids, f"<u{r.id_bytes}").tolist() == tokenizer.encode(rows[r.doc_id][1], add_special_tokens=False).ids + [0]


def test_words_are_encoded_apart_from_signs_and_line_breaks():
    def pieces(*texts, whole=()):
        data, ends = "".join(texts).encode(), np.cumsum([len(t.encode()) for t in texts])
        stops = token_files.piece_ends(np.frombuffer(data, np.uint8), ends, np.isin(np.arange(len(texts)), whole)).tolist()
        return [data[a:b].decode() for a, b in zip([0, *stops], stops)]

    assert pieces("One été.\nTwo  it's 3日本 x") == ["One", " été", ".", "\n", "Two", " ", " it", "'s", " 3日本", " x"]
    assert pieces("a  ", "", "b c", whole=[2]) == ["a", "  ", "b c"]
    words = ["".join(p) for p in itertools.product("abc", repeat=3)]
    assert len(set(pieces(*(f"{a}.\n{b}" for a in words for b in words)))) == len(words) + 2
    assert pieces("", "") == []


def test_odd_texts_equal_the_library(spark):
    from tokenizers import Tokenizer

    name = _tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(name)
    draw = random.Random(5)
    parts = [*"ast' .-1_²éжאع日😀×ª’٣\n\t\v\x00\x1c\x85\xa0\u0301\u2003\u3000", "  ", "\r\n", "'s", "'ll", "<|endoftext|>"]  # made up for this test
    rows = [(k, "".join(draw.choices(parts, k=draw.randrange(14)))) for k in range(5000)]
    rows += [(5000 + k, f"a{chr(k)}b {chr(k)}1{chr(k)}. {chr(k)}{chr(k)} x") for k in range(1, 0x800)]
    texts = dict(rows)
    for r in token_files.tokenize(spark.createDataFrame(rows, "doc_id long, text string"), name).collect():
        assert np.frombuffer(r.ids, f"<u{r.id_bytes}").tolist() == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [0]


def test_written_out_special_tokens_keep_their_ids(spark):
    from tokenizers import Tokenizer

    name = _tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(name)
    rows = list(enumerate(["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y  z\n", "a <|endoftext| > b"]))  # made up for this test
    got = {r.doc_id: np.frombuffer(r.ids, f"<u{r.id_bytes}").tolist()
           for r in token_files.tokenize(spark.createDataFrame(rows, "doc_id long, text string"), name).collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in rows}
    assert [tokenizer.token_to_id("<|endoftext|>") in ids for _, ids in sorted(got.items())] == [True, True, True, False]


def test_each_document_meets_its_successor(docs, texts, none):
    edited = fingerprints.with_edited_text(fingerprints.with_next_text(docs))
    for r in edited.collect():
        text, after = texts[r.doc_id] or "", texts[(r.doc_id + 1) % len(texts)] or ""
        quarter = len(text) // 4
        assert (r.next_text, r.edited_text) == (after, text[:len(text) - quarter] + after[:quarter])
    assert fingerprints.with_next_text(none).count() == 0


def test_texts_that_share_four_words_share_a_mark(spark):
    rows = spark.createDataFrame([("a b c d e f g", "x y c d e f z z"), ("a b", "c d"), ("", None)], "one string, other string")
    marked = rows.select(*(fingerprints.hashes(fingerprints.fingerprint(F.col(c))).alias(c) for c in rows.columns))
    got = [r[0] for r in marked.select(fingerprints.likeness(F.col("one"), F.col("other"))).collect()]
    assert 0 < got[0] < 1 and got[1:] == [0.0, 1.0]


def test_texts_without_blanks_are_alike_where_they_are_unchanged(spark):
    draw = random.Random(2)
    text, other = ("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(400)) for _ in range(2))  # made up for this test
    rows = spark.createDataFrame([(text, text[:300] + other[:100]), (text, "x" + text), (text, other)], "one string, other string")
    marked = rows.select(*(fingerprints.hashes(fingerprints.fingerprint(F.col(c))).alias(c) for c in rows.columns))
    got = [r[0] for r in marked.select(fingerprints.likeness(F.col("one"), F.col("other"))).collect()]
    assert 0.5 < got[0] < 0.7 and got[1] > 0.95 and got[2] == 0


def test_license_notices_are_found_verbatim_and_slightly_changed(spark, docs, none):
    rows = [(1, "Some text.\nReleased under the MIT License. More."), (2, "released under  the mit license"), (3, "the license of the car"),
            (4, "This work is now licensed under the GNU General Public License, version 3."), (5, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "MIT"), (4, "GPL-3.0")]
    assert licenses.find_licenses(docs).count() == 0 and licenses.find_licenses(none).count() == 0


def test_similar_licenses_are_told_apart(spark):
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    rows = [("CC-BY-4.0", creative.format("")), ("CC-BY-NC-4.0", creative.format("-NonCommercial")), ("CC-BY-SA-4.0", creative.format("-ShareAlike")),
            ("CC-BY-NC-ND-4.0", creative.format("-NonCommercial-NoDerivatives")),
            ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
            ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name, _ in rows)


def test_language_of_held_out_documents(spark, sf001, none):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = language_id.held_out(F.col("doc_id"))
    network = language_id.learn(docs.where(~held_out))
    right = language_id.identify(docs.where(held_out), network).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 $ 34")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd, network).collect()} == {("und", 0.0)}
    assert language_id.learn(none.withColumn("lang", F.lit("en"))) is None


def test_unlabelled_documents_with_letters_stay_in_the_corpus(spark):
    rows = [(1, "Plain words.", None), (2, "日本語", None), (3, None, None), (4, "12 $ 34", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}


def test_symbols_with_two_cases_are_no_letters():
    assert [language_id.has_letter(t) for t in ("", "12 ⓐ Ⅷ …", "12 ª", "日", "... z")] == [False, False, True, True, True]


def test_quality_agrees_with_labels_it_never_saw(spark, sf001, docs, none):
    rated = quality.rate_quality(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet").withColumnRenamed("quality", "label")
    right = {r.label: r.right for r in rated.join(labels, "doc_id").groupBy("label").agg(
        F.avg((F.col("good") == (F.col("label") == 1)).cast("int")).alias("right")).collect()}
    assert right[1] > 0.97 and right[0] > 0.85
    assert quality.rate_quality(docs).count() == docs.count() and quality.rate_quality(none).count() == 0

