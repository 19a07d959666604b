"""Text jobs, batch and streaming, against Python's full Unicode case mapping, over every text record."""

import os

import pyarrow.parquet as pq
import pytest

from tidemark.plans import live, text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_uppercase_matches_full_unicode_mapping(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    raw = pq.read_table(os.path.join(base, "texts.parquet"), columns=["seq", "msg_key", "msg_text"]).to_pylist()
    want = {r["seq"]: (r["msg_key"], None if r["msg_text"] is None else r["msg_text"].upper()) for r in raw}
    got = {r.seq: (r.msg_key, r.msg_text) for r in text.uppercase_texts(spark, base).collect()}
    assert got == want


def test_text_job_writes_every_record_upper_cased(spark, odd_dir):
    raw = pq.read_table(os.path.join(odd_dir, "texts.parquet"), columns=["seq", "msg_key", "msg_text"]).to_pylist()
    want = sorted((r["seq"], r["msg_key"], None if r["msg_text"] is None else r["msg_text"].upper()) for r in raw)
    got = sorted(tuple(r) for r in live.text_uppercase_job(spark, odd_dir).collect())
    assert got == want


def test_uppercase_special_cases(spark):
    df = spark.createDataFrame([(1, "k", "straße ﬁle ıstanbul ǅemal i\t🚀"), (2, None, None), (3, "e", "")],
                               "seq bigint, msg_key string, msg_text string")
    from tidemark.operators.text import uppercase_values
    got = {r.seq: r.msg_text for r in uppercase_values(df).collect()}
    assert got == {1: "STRASSE FILE ISTANBUL ǄEMAL I\t🚀", 2: None, 3: ""}


def test_labelled_lines_keep_one_row_per_record(spark):
    # Made-up records; one value holds a line break.
    df = spark.createDataFrame([(1, None, "a\nb"), (2, "k", None)], "seq bigint, msg_key string, msg_text string")
    from tidemark.operators.text import labelled_lines
    got = {r.seq: r.line for r in labelled_lines(df, "texts").collect()}
    assert got == {1: "[texts]: null, a\nb", 2: "[texts]: k, null"}
