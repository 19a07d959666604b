"""The cleaning stages on small rows made up for these tests, with shared ids, repeated rows and emptied texts."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"word{k}" for k in range(60)]


def _docs(spark, *rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_rows_that_share_an_id_go_by_their_own_text(spark):
    text, near = " ".join(WORDS), " ".join(WORDS + ["more"])
    docs = _docs(spark, (1, text), (2, near), (2, "a text of its own that nothing else holds"), (3, "twice the same row"), (3, "twice the same row"),
                 (1, "another text under the first id"), (4, ""), (4, ""), (None, text), (5, None))
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == sorted([
        ("1", text), ("2", "a text of its own that nothing else holds"), ("3", "twice the same row"),
        ("1", "another text under the first id"), ("4", ""), ("None", text), ("5", "")])


def test_near_copies_under_one_id_leave_one(spark):
    docs = _docs(spark, (1, " ".join(WORDS)), (1, " ".join(WORDS).upper()), (2, " ".join(WORDS[:-1])))
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()] == [1]


def test_documents_emptied_of_their_lines_go(spark):
    line = "A line that several documents share"
    docs = _docs(spark, (1, line), (2, f"{line}\n \n{line}"), (3, f"{line}\nits own"), (4, line), (5, None))
    kept = corpus_pipeline.unique_lines(spark, docs, "")
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept.where("text is not null").collect()) == [(3, "its own", 7), (4, line, len(line))]


@pytest.mark.parametrize("rows", ["all", "none"])
def test_all_stages_in_a_row(spark, data_dir, tmp_path, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    if rows == "none":
        docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
        spark.read.parquet(os.path.join(base, "benchmark.parquet")).write.parquet(str(tmp_path / "benchmark.parquet"))
        base = str(tmp_path)
    found = corpus_pipeline.run(spark, base).collect()
    known = {r.doc_id for r in docs.collect()} if rows == "all" else set()
    assert {r.doc_id for r in found} <= known and len(found) == len({r.doc_id for r in found}) and (rows == "none" or len(found) > 100)
    assert all(r.n_tokens == len(r.token_ids) and r.decoded for r in found)
