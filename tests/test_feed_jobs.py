"""Jobs over the raw JSON logs, checked against computations done here in Python."""

import datetime as dt
import json
import os
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.test_codec import py_decode
from tidemark.operators import market as market_ops
from tidemark.plans import feeds, live, retail
from tidemark.schemas import PURCHASE


@pytest.fixture(scope="module")
def decoded_purchases(sf001):
    raw = pq.read_table(os.path.join(sf001, "purchase_feed.parquet"),
                        columns=["seq", "log_time", "payload"]).to_pylist()
    out = []
    for r in raw:
        status, fields = py_decode(r["payload"], PURCHASE)
        out.append({"seq": r["seq"], "log_time": r["log_time"], "status": status, **(fields or {})})
    return out


def test_fanout_counts(spark, sf001, decoded_purchases):
    want = Counter({s: 0 for s in ("coffee", "electronics", "patterns", "rewards", "purchases", "audit", "quarantine")})
    for r in decoded_purchases:
        if r["status"] == "bad":
            want["quarantine"] += 1
            continue
        if r["status"] != "record":
            continue
        if r["creditCardNumber"] is None:
            want["quarantine"] += 1
            continue
        dept = (r["department"] or "").lower() if r["department"] is not None else None
        if dept == "coffee":
            want["coffee"] += 1
        elif dept == "electronics":
            want["electronics"] += 1
        want["patterns"] += 1
        want["rewards"] += 1
        if r["price"] > 5.0:
            if r["purchaseDate"] is not None:
                want["purchases"] += 1
            else:
                want["quarantine"] += 1
        if r["employeeId"] is not None and r["employeeId"].lower() == "48971":
            want["audit"] += 1
    got = {r.sink: r.records for r in live.retail_fanout_job(spark, sf001).collect()}
    assert got == dict(want)


def test_rewards_job_running_totals(spark, sf001, decoded_purchases):
    rows = sorted((r for r in decoded_purchases if r["status"] == "record" and r["creditCardNumber"] is not None),
                  key=lambda r: (r["log_time"], r["seq"]))
    totals, want = defaultdict(int), {}
    for r in rows:
        key = f"{r['lastName'] if r['lastName'] is not None else 'null'},{r['firstName'] if r['firstName'] is not None else 'null'}"
        points = int(r["price"] * r["quantity"])
        totals[key] += points
        want[r["seq"]] = (key, points, totals[key])
    got = {r.seq: (r.rewardKey, r.currentRewardPoints, r.totalRewardPoints)
           for r in live.retail_rewards_job(spark, sf001).collect()}
    assert got == want


def test_join_job_in_one_micro_batch_finds_every_pair(spark, sf001, decoded_purchases):
    recs = [r for r in decoded_purchases if r["status"] == "record" and r["creditCardNumber"] is not None
            and r["purchaseDate"] is not None]

    def route(r):
        d = r["department"].lower() if r["department"] is not None else None
        return "coffee" if d == "coffee" else "electronics" if d == "electronics" else None

    by_customer = defaultdict(list)
    for r in recs:
        if r["customerId"] is not None and route(r):
            by_customer[r["customerId"]].append(r)
    want = set()
    for group in by_customer.values():
        for c in group:
            for e in group:
                if route(c) == "coffee" and route(e) == "electronics" and \
                        abs((c["purchaseDate"] - e["purchaseDate"]).total_seconds()) <= 1200:
                    want.add((c["seq"], e["seq"]))
    whole = {(r.coffeeSeq, r.electronicsSeq) for r in live.retail_join_job(spark, sf001, segments=1).collect()}
    assert whole == want
    streamed = live.retail_join_job(spark, sf001).collect()
    pairs = [(r.coffeeSeq, r.electronicsSeq) for r in streamed]
    assert len(pairs) == len(set(pairs)) and set(pairs) <= want


def test_market_job_matches_batch_leaderboard(spark, sf001):
    trades = feeds.decoded_trades(spark, spark.read.parquet(os.path.join(sf001, "trade_feed.parquet")))
    want = market_ops.leaderboard_text(market_ops.top_n_by_industry(market_ops.share_volume_by_symbol(trades)))
    got = live.stock_leaderboard_job(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_equals_decoded_records(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "trade_feed.parquet"))
    want = feeds.decoded_trades(spark, feed)
    got = live.trade_feed_ingest(spark, sf001)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_fanout_restart_ends_like_an_uninterrupted_run(spark, odd_dir):
    once = sorted(map(tuple, live.retail_fanout_job(spark, odd_dir, segments=1).collect()))
    resumed = sorted(map(tuple, live.retail_fanout_restart(spark, odd_dir, segments=3).collect()))
    assert once == resumed
    assert sum(n for _, n in once) > 0


def test_time_keyed_sink_keys_and_masked_values(spark, odd_dir):
    def mask(card):
        parts = card.rstrip("-").split("-")
        return "xxxx" if len(parts) < 4 else "xxxx-xxxx-xxxx-" + parts[3]

    def millis(ts):
        ts = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
        return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)

    raw = pq.read_table(os.path.join(odd_dir, "purchases.parquet"),
                        columns=["seq", "creditCardNumber", "price", "purchaseDate"]).to_pylist()
    want = {r["seq"]: (struct.pack(">q", millis(r["purchaseDate"])), mask(r["creditCardNumber"]))
            for r in raw
            if r["creditCardNumber"] is not None and r["price"] > 5.0 and r["purchaseDate"] is not None}
    rows = retail.time_keyed_log_sink(spark, odd_dir).collect()
    assert {r["topic"] for r in rows} <= {"purchases"}
    got = {r["seq"]: (bytes(r["recordKey"]), json.loads(bytes(r["recordValue"]).decode("utf-8"))["creditCardNumber"])
           for r in rows}
    assert len(rows) == len(got)
    assert got == want
