"""Feed decoding checked against a plain-Python decoder of the same rules."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from tidemark.plans import feeds
from tidemark.schemas import PURCHASE, TRADE
from tidemark.sources.codec import decode_payloads

PY_DATE_FORMATS = ("%b %d, %Y, %I:%M:%S %p", "%b %d, %Y %I:%M:%S %p", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%dT%H:%M:%S.%fZ")


class Bad(Exception):
    pass


def _number(value, integral):
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        raise Bad()
    try:
        number = float(value) if isinstance(value, str) else value
    except ValueError:
        raise Bad()
    if integral:
        if number != int(number) or not -2**31 <= number < 2**31:
            raise Bad()
        return int(number)
    return float(number)


def _date(value):
    if not isinstance(value, str):
        raise Bad()
    text = value.replace("\u202f", " ")
    for fmt in PY_DATE_FORMATS:
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    raise Bad()


def py_decode(payload, record):
    """(status, fields) under the documented rules."""
    if payload is None or payload.decode("utf-8", "replace").strip() == "null":
        return "null", None
    try:
        obj = json.loads(payload.decode("utf-8", "replace"))
    except ValueError:
        return "bad", None
    if not isinstance(obj, dict):
        return "bad", None
    out = {}
    try:
        for field in record.fields:
            value = obj.get(field.name)
            kind = field.dataType.typeName()
            if kind == "integer":
                out[field.name] = 0 if value is None else _number(value, True)
            elif kind == "double":
                out[field.name] = 0.0 if value is None else _number(value, False)
            elif kind == "boolean":
                if value is None:
                    out[field.name] = False
                elif str(value).lower() in ("true", "false"):
                    out[field.name] = str(value).lower() == "true"
                else:
                    raise Bad()
            elif kind == "timestamp":
                out[field.name] = None if value is None else _date(value)
            else:
                out[field.name] = value
    except Bad:
        return "bad", None
    return "record", out


def test_decode_examples(spark):
    # Payloads made up for the test.
    rows = [(1, b'{"purchaseDate":"Jan 5, 2024, 3:04:05 PM"}'), (2, b'{"purchaseDate":"Jan 5, 2024 3:04:05 PM"}'),
            (3, b'{"purchaseDate":"2024-01-05T15:04:05Z"}'), (4, b'{"quantity":"3","extra":1}'), (5, None),
            (6, b"null"), (7, b"{bad"), (8, b'{"quantity":"x"}'), (9, b'{"purchaseDate":"yesterday"}'),
            (10, b"[1,2]"), (11, b'{"itemPurchased":"Tom \\u0026 Jerry"}'), (12, b'{"a":1} junk'),
            (14, b'{"quantity":1}]'), (15, b'{"quantity":1}] x'), (16, b'{"quantity":1},{"quantity":2}'), (17, b'{"quantity":1'),
            (18, b"{}"), (19, b""), (20, b'{"quantity":1},'), (21, b'{"quantity":2147483648}'),
            (13, "{\"purchaseDate\":\"Jan 5, 2024, 3:04:05 PM\"}".encode())]
    feed = spark.createDataFrame(rows, "seq bigint, payload binary")
    got = {r.seq: r for r in decode_payloads(feed, PURCHASE).collect()}
    when = dt.datetime(2024, 1, 5, 15, 4, 5)
    assert [got[i].purchaseDate for i in (1, 2, 3, 13)] == [when] * 4
    assert got[1].quantity == 0 and got[1].price == 0.0 and got[1].customerId is None
    assert got[4].status == "record" and got[4].quantity == 3
    assert got[5].status == "null" and got[6].status == "null"
    assert [got[i].status for i in (7, 8, 9, 10, 12)] == ["bad"] * 5
    assert [got[i].reason for i in (7, 8, 9, 10, 12)] == ["malformed_json", "unreadable_number", "unreadable_date",
                                                          "malformed_json", "malformed_json"]
    assert got[1].reason is None and got[5].reason is None
    assert [got[i].reason for i in (14, 15, 16, 17, 19, 20)] == ["malformed_json"] * 6
    assert got[18].status == "record" and got[21].reason == "unreadable_number"
    assert got[11].itemPurchased == "Tom & Jerry"


def test_each_date_is_parsed_once(spark, sf001):
    good = feeds.decoded_purchases(spark, spark.read.parquet(os.path.join(sf001, "purchase_feed.parquet")))
    plan = good.where("price > 5")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("yyyy-MM-dd") == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,record", [("purchase_feed", PURCHASE), ("trade_feed", TRADE)])
def test_decode_matches_python_decoder(spark, data_dir, folder, table, record):
    base = os.path.join(data_dir, folder)
    raw = pq.read_table(os.path.join(base, f"{table}.parquet"), columns=["seq", "payload"]).to_pylist()
    want = {r["seq"]: py_decode(r["payload"], record) for r in raw}
    feed = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
    decoded = decode_payloads(feed, record, keep=("seq",))
    names = record.fieldNames()
    for row in decoded.collect():
        status, fields = want[row.seq]
        assert row.status == status, (row.seq, row.payload)
        if status == "record":
            got = {n: row[n] for n in names}
            for n in names:
                if isinstance(fields[n], float):
                    assert got[n] == pytest.approx(fields[n]), (row.seq, n)
                else:
                    assert got[n] == fields[n], (row.seq, n, got[n], fields[n])


def test_quarantine_reasons_count_every_bad_row(spark, sf001):
    reasons = {(r.feed, r.reason): r.records for r in feeds.feed_quarantine_reasons(spark, sf001).collect()}
    for feed, quarantine in (("purchase_feed", feeds.purchase_feed_quarantine), ("trade_feed", feeds.trade_feed_quarantine)):
        assert sum(n for (f, _), n in reasons.items() if f == feed) == quarantine(spark, sf001).count()


def test_quarantine_and_ingest_partition_the_non_null_rows(spark, sf001):
    bad = {r.seq for r in feeds.purchase_feed_quarantine(spark, sf001).collect()}
    decoded = feeds.purchase_json_decode(spark, sf001)
    good = {r.seq for r in decoded.where("status = 'record'").collect()}
    null = {r.seq for r in decoded.where("status = 'null'").collect()}
    assert not bad & good
    assert bad | good | null == {r.seq for r in decoded.collect()}


def test_wire_dates_mean_utc_in_any_session_zone(spark):
    from pyspark.sql import functions as F

    from tidemark.functions.dates import format_wire_date, parse_wire_date
    zone = "America/New_York"
    df = spark.createDataFrame([("Nov 2, 2026, 4:39:06 AM",), ("2026-11-02T04:39:06Z",)], "s string")
    want = int(dt.datetime(2026, 11, 2, 4, 39, 6, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(F.unix_micros(parse_wire_date("s", zone)).alias("u"),
                         format_wire_date(parse_wire_date("s", zone), zone).alias("text")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.u for r in rows] == [want, want]
    assert [r.text for r in rows] == ["Nov 2, 2026, 4:39:06 AM"] * 2


@pytest.mark.parametrize("payload", ['{"quantity":1} {"price":2}', '{"quantity":1}}', "{'quantity':1}", '{"price":"NaN"}',
                                     '{"price":"12f"}', '[{"quantity":1}]', '{"quantity":1},{"quantity":2}', "5", '{"quantity":1'])
def test_text_that_is_not_one_object_with_plain_numbers_is_bad(spark, payload):
    """Payloads damaged on purpose for this test."""
    row = decode_payloads(spark.createDataFrame([(1, payload)], "seq long, payload string"), PURCHASE).first()
    assert row.status == "bad"


@pytest.mark.parametrize("digits", range(1, 7))
def test_iso_dates_take_one_to_six_decimals(spark, digits):
    text = '{"purchaseDate":"2026-11-02T04:39:06.' + "5" * digits + 'Z"}'
    row = decode_payloads(spark.createDataFrame([(1, text)], "seq long, payload string"), PURCHASE).first()
    assert row.status == "record" and row.purchaseDate.microsecond == int(("5" * digits).ljust(6, "0"))
