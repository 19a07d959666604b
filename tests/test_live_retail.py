"""The retail job on a live source against plain Python, and its start, stop and resumption by command."""

import datetime as dt
import json
import os
import signal
import subprocess
import sys
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.test_codec import py_decode
from tidemark.__main__ import start_offsets
from tidemark.plans import live
from tidemark.schemas import PURCHASE, PURCHASE_COLUMNS
from tidemark.sources import log


def _same(value):
    return tuple(sorted((k, round(v, 6) if isinstance(v, float) else v) for k, v in value.items() if v is not None))


def _published(rows):
    """(partition, offset, topic, key, JSON fields) that each raw record publishes."""
    found = Counter()
    for r in rows:
        status, p = py_decode(r["payload"], PURCHASE)
        if status != "record" or p["creditCardNumber"] is None:
            continue
        groups = p["creditCardNumber"].rstrip("-").split("-")
        when = p["purchaseDate"] and p["purchaseDate"].replace(tzinfo=dt.timezone.utc)
        date = when and f"{when:%b} {when.day}, {when.year}, {when.hour % 12 or 12}:{when:%M:%S %p}"
        whole = {**{c: p[c] for c in PURCHASE_COLUMNS}, "purchaseDate": date,
                 "creditCardNumber": "xxxx" if len(groups) < 4 else "xxxx-xxxx-xxxx-" + groups[3]}
        total = p["price"] * p["quantity"]
        records = {
            "patterns": {"zipCode": p["zipCode"], "item": p["itemPurchased"], "date": date, "amount": total},
            "rewards": {"customerId": f"{p['lastName'] or 'null'},{p['firstName'] or 'null'}", "purchaseTotal": total,
                        "currentRewardPoints": int(total), "totalRewardPoints": int(total), "daysFromLastPurchase": 0}}
        department = (p["department"] or "").lower()
        if department in ("coffee", "electronics"):
            records[department] = whole
        if p["price"] > 5 and when:
            records["purchases"] = whole
        for topic, value in records.items():
            key = int(when.timestamp() * 1000).to_bytes(8, "big", signed=True) if topic == "purchases" else r["msg_key"]
            found[r["log_partition"], r["log_offset"], topic, key, _same(value)] += 1
    return found


def _rows(records):
    return Counter((r["log_partition"], r["log_offset"], r["topic"], r["recordKey"] and bytes(r["recordKey"]),
                    _same(json.loads(r["recordValue"]))) for r in records)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_records_equal_python(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    raw = pq.read_table(os.path.join(base, "purchase_feed.parquet")).to_pylist()
    assert _rows(r.asDict() for r in live.live_retail_job(spark, base).collect()) == _published(raw)


def _payload(**fields):
    return json.dumps({"creditCardNumber": "1-2-3-4", "purchaseDate": "Jan 5, 2024, 3:04:05 PM", "price": 9.5, "quantity": 1, **fields}).encode()


def _read(path):
    try:
        return pq.read_table(path).to_pylist()
    except (FileNotFoundError, OSError, pa.ArrowException):
        return []


def test_command_runs_until_stopped_and_resumes(tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    # Records made up for the test.
    batches = [[_payload(department="Coffee", employeeId="48971"), b"{bad"], [_payload(creditCardNumber=None), None],
               [_payload(purchaseDate=None)], [_payload(department="Books")]]
    rows = []

    def land(k):
        part = [{"log_partition": 0, "log_offset": 10 * k + i, "log_time": dt.datetime(2024, 1, 5), "msg_key": None, "payload": p}
                for i, p in enumerate(batches[k])]
        schema = pa.schema([("log_partition", pa.int32()), ("log_offset", pa.int64()), ("log_time", pa.timestamp("us", "UTC")),
                            ("msg_key", pa.binary()), ("payload", pa.binary())])
        pq.write_table(pa.Table.from_pylist(part, schema), tmp_path / "new")
        os.rename(tmp_path / "new", landing / f"{k}.parquet")
        rows.extend(part)

    def until_published():
        end = time.time() + 90
        while _rows(_read(out / "records")) != _published(rows):
            assert time.time() < end, (tmp_path / "log").read_text()[-2000:]
            time.sleep(0.5)

    for first in (0, 2):
        land(first)
        with open(tmp_path / "log", "a") as said:
            job = subprocess.Popen([sys.executable, "-m", "tidemark", "start", "retail", str(landing), str(out), "--flush", "1 second",
                                    "--master", "local[2]"], stdout=said, stderr=said)
        try:
            until_published()
            land(first + 1)  # arrives while the job runs
            until_published()
        finally:
            job.send_signal(signal.SIGTERM)
            assert job.wait(60) == 0
    assert [(r["log_offset"], r["employeeId"]) for r in _read(out / "audit")] == [(0, "48971")]
    assert {(r["log_offset"], r["reason"]) for r in _read(out / "quarantine")} == {
        (1, "malformed_json"), (10, "no_card"), (20, "no_purchase_date")}


def test_start_offsets():
    assert start_offsets("latest") == "latest" and start_offsets("0=12,2=latest") == {0: 12, 2: "latest"}
    assert json.loads(log.kafka_starting_offsets("sales", {0: 12, 2: "latest"}, 4)) == {"sales": {"0": 12, "1": -2, "2": -1, "3": -2}}
    assert log.kafka_starting_offsets("sales", None) == "earliest"
    with pytest.raises(ValueError):
        log.kafka_starting_offsets("sales", {0: 12})


def test_kafka_records_carry_their_source_position(spark):
    record = spark.createDataFrame([(1, 7, "patterns", b"k", b"v")],
                                   "log_partition int, log_offset long, topic string, recordKey binary, recordValue binary")
    sent = log.to_kafka_envelope(record).first().asDict(recursive=True)
    assert (sent["topic"], bytes(sent["key"]), bytes(sent["value"])) == ("patterns", b"k", b"v")
    assert {h["key"]: bytes(h["value"]) for h in sent["headers"]} == {"log_partition": b"1", "log_offset": b"7"}


def test_landing_folder_starts_at_offsets(spark, tmp_path, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "purchase_feed.parquet"))
    feed.write.parquet(str(tmp_path / "in"))
    stream = log.read_landing_folder(spark, str(tmp_path / "in"), {0: 5})
    query = stream.writeStream.format("memory").queryName("from_offset").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("from_offset").count() == feed.where("log_partition != 0 or log_offset >= 5").count()
