"""Streaming jobs over small tables built here: stream results equal batch results,
deletes and restarts behave, and late data is bounded as documented."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.operators import market as market_ops
from tidemark.operators import ticks as tick_ops
from tidemark.plans import live
from tidemark.schemas import TABLE_SCHEMAS, TICKS_TABLE
from tidemark.session import new_run_dir
from tidemark.sources.replay import AVAILABLE_NOW, OrderedReplay
from tidemark.sources.changes import last_emitted
from tidemark.streaming import market, retail, ticks

T0 = dt.datetime(2026, 11, 2, 10, 0, 0)


@pytest.fixture()
def run_dir(spark):
    return new_run_dir(spark, f"test-{uuid.uuid4().hex[:8]}")


def _table(spark, run_dir, rows, schema):
    path = f"{run_dir}/table"
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


def _trades(spark, run_dir):
    rows = []
    for i in range(120):
        symbol = ["AAA", "BBB", "CCC", "DDD", "aaa", "AAA "][i % 6]
        industry = ["x", "y"][i % 2] if i % 17 else None
        rows.append((i, T0 + dt.timedelta(minutes=i), symbol, industry, 100 * (i % 7 + 1)))
    rows += rows[:5]  # repeated landings of the first rows
    return _table(spark, run_dir, rows, "seq bigint, log_time timestamp, symbol string, industry string, shares int")


def test_share_volume_stream_equals_batch_and_ranking_follows(spark, run_dir):
    trades = _trades(spark, run_dir)
    replay = OrderedReplay(trades, f"{run_dir}/landing", segments=4)
    replay.run(lambda: [
        market.start_share_volume_changes(replay.read_stream(), f"{run_dir}/changes", f"{run_dir}/cp1", AVAILABLE_NOW),
        market.start_top_symbols(replay.read_stream(), f"{run_dir}/rankings", f"{run_dir}/volume",
                                 f"{run_dir}/rank_changes", f"{run_dir}/cp2", 2, AVAILABLE_NOW),
    ])
    batch = market_ops.share_volume_by_symbol(trades.distinct())
    streamed = last_emitted(spark.read.parquet(f"{run_dir}/changes"), ["symbol"])
    assert sorted(map(tuple, streamed.select("symbol", "shares", "industry").collect())) == \
        sorted(map(tuple, batch.collect()))
    ranked = market.newest_per_group(spark.read.parquet(f"{run_dir}/rankings"), "industry")
    assert sorted(map(tuple, ranked.select("industry", "rank", "symbol", "shares").collect())) == \
        sorted(map(tuple, market_ops.top_n_by_industry(batch, 2).collect()))
    assert spark.read.parquet(f"{run_dir}/changes").select("batch_id").distinct().count() >= 3


def test_tick_table_deletes_across_micro_batches(spark, run_dir):
    rows = [(1, T0, "A", (10.0, "A")), (2, T0, "B", (20.0, "B")), (3, T0, "A", (11.0, "A")),
            (4, T0 + dt.timedelta(hours=1), "B", None), (5, T0 + dt.timedelta(hours=1), None, (1.0, "N"))]
    table = _table(spark, run_dir, rows, TICKS_TABLE)
    replay = OrderedReplay(table, f"{run_dir}/landing", segments=2)
    replay.run(lambda: [
        ticks.start_tick_changelog(replay.read_stream(), f"{run_dir}/changes", f"{run_dir}/cp1", AVAILABLE_NOW),
        ticks.start_latest_upsert(replay.read_stream(), f"{run_dir}/latest", f"{run_dir}/cp2", AVAILABLE_NOW),
    ])
    changes = spark.read.parquet(f"{run_dir}/changes")
    assert {(r.batch_id, r.ticker_key, r.deleted) for r in changes.collect()} == {
        (0, "A", False), (0, "B", False), (1, "B", True)}
    latest = ticks.live_prices(ticks.latest_prices_table(spark, f"{run_dir}/latest"))
    assert [tuple(r) for r in latest.collect()] == [("A", 11.0, "A", 3)]
    assert [tuple(r) for r in tick_ops.latest_ticks(table).collect()] == [("A", 11.0, "A", 3)]


def _purchases(spark, run_dir, rows):
    full = [(seq, T0 + dt.timedelta(seconds=seq), "L", "F", cust, None, f"item{seq}", dept, "1", 1, 4.0, when,
             None, None) for seq, cust, dept, when in rows]
    return _table(spark, run_dir, full,
                  "seq bigint, log_time timestamp, firstName string, lastName string, customerId string, "
                  "creditCardNumber string, itemPurchased string, department string, employeeId string, "
                  "quantity int, price double, purchaseDate timestamp, zipCode string, storeId string")


def _join_fixture():
    def t(h, m, s=0):
        return dt.datetime(2026, 11, 2, h, m, s)
    return [(1, "a", "coffee", t(10, 0)), (2, "a", "electronics", t(10, 20)), (3, "a", "electronics", t(10, 20, 1)),
            (4, "a", "electronics", t(9, 40)), (5, "z", "coffee", t(10, 30)), (6, "y", "electronics", t(10, 30)),
            (7, "x", "coffee", t(10, 30)), (8, "a", "coffee", t(10, 10))]


@pytest.mark.parametrize("lateness,expected", [(40, {(1, 2), (1, 4), (8, 2), (8, 3)}), (0, None)])
def test_late_join_is_a_subset_bounded_by_lateness(spark, run_dir, lateness, expected):
    table = _purchases(spark, run_dir, _join_fixture())
    # Three micro-batches: seqs 1-6, then 7, then 8 (log time a minute apart per seq, cut by hour below).
    table = table.withColumn("log_time", F.when(F.col("seq") <= 6, F.lit(T0))
                             .when(F.col("seq") == 7, F.lit(T0 + dt.timedelta(hours=1)))
                             .otherwise(F.lit(T0 + dt.timedelta(hours=2))))
    replay = OrderedReplay(table, f"{run_dir}/landing", segments=3)
    replay.run(lambda: retail.start_late_join(replay.read_stream(), f"{run_dir}/pairs", f"{run_dir}/cp",
                                              20, lateness, AVAILABLE_NOW))
    got = {(r.coffeeSeq, r.electronicsSeq) for r in spark.read.parquet(f"{run_dir}/pairs").collect()}
    everything = {(1, 2), (1, 4), (8, 2), (8, 3)}
    assert got <= everything and len(got) == len(set(got))
    if expected is not None:
        assert got == expected
    else:
        assert {(1, 2), (1, 4)} <= got


def test_reward_points_continue_after_restart(spark, run_dir):
    rows = [(i, ["a", "b", "c"][i % 3], "Coffee", T0 + dt.timedelta(minutes=i)) for i in range(60)]
    table = _purchases(spark, run_dir, rows)
    replay = OrderedReplay(table, f"{run_dir}/landing", segments=4)
    # Run the first two segments, then a fresh job object resumes from the checkpoint.
    replay.run(lambda: retail.start_reward_points(replay.read_stream(), f"{run_dir}/out", f"{run_dir}/state",
                                                  f"{run_dir}/cp", AVAILABLE_NOW), segments=range(2))
    resumed = OrderedReplay(table, f"{run_dir}/landing", segments=4)
    resumed.run(lambda: retail.start_reward_points(resumed.read_stream(), f"{run_dir}/out", f"{run_dir}/state",
                                                   f"{run_dir}/cp", AVAILABLE_NOW), segments=range(2, 4))
    out = {r.seq: r.totalRewardPoints for r in spark.read.parquet(f"{run_dir}/out").collect()}
    assert len(out) == 60
    assert max(out.values()) == 60 * 4  # one key, 4 points per purchase
    assert out[59] == 240 and out[0] == 4


def test_late_pair_misses_reports_a_purchase_that_arrived_behind_the_front(spark, run_dir):
    schema = TABLE_SCHEMAS["purchases"]
    names = schema.fieldNames()

    def row(seq, log_minute, customer, department, event_minute):
        values = {"seq": seq, "log_time": T0 + dt.timedelta(minutes=log_minute), "customerId": customer,
                  "department": department, "itemPurchased": department, "price": 1.0, "quantity": 1,
                  "purchaseDate": T0 + dt.timedelta(minutes=event_minute)}
        return tuple(values.get(n) for n in names)

    rows = [row(1, 0, "A", "coffee", 0), row(2, 1, "B", "electronics", 60),
            # second segment: A's electronics purchase arrives after B's moved the front to minute 60
            row(3, 90, "A", "electronics", 5), row(4, 91, "C", "coffee", 70), row(5, 92, "C", "electronics", 75)]
    base = f"{run_dir}/tables"
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/purchases.parquet")
    misses = live.late_pair_misses(spark, base, lateness_minutes=0, segments=2).collect()
    assert [(r["coffeeSeq"], r["electronicsSeq"], r["coffeeMinutesBehind"], r["electronicsMinutesBehind"])
            for r in misses] == [(1, 3, 0.0, 55.0)]


def test_a_record_that_lands_ninety_minutes_late_is_counted_once(spark, tmp_path):
    """Made-up trades: the late one lands in the second batch, and again in the third."""
    rows = [[(1, "2026-11-02 12:00:00", 5)], [(2, "2026-11-02 10:30:00", 7)], [(2, "2026-11-02 10:30:00", 7), (3, "2026-11-02 12:01:00", 1)]]
    landing = str(tmp_path / "landing")
    for batch in rows:
        df = spark.createDataFrame(batch, "seq long, at string, shares int").select(
            "seq", F.to_timestamp("at").alias("log_time"), F.lit("AAA").alias("symbol"), "shares", F.lit("x").alias("industry"))
        df.write.mode("append").parquet(landing)
        market.start_share_volume_changes(spark.readStream.schema(df.schema).parquet(landing), str(tmp_path / "changes"),
                                          str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
    last = spark.read.parquet(str(tmp_path / "changes")).orderBy(F.desc("batch_id")).first()
    assert last.shares == 13


def test_an_industry_that_loses_its_last_symbol_has_no_ranking(spark, tmp_path):
    """Made-up trades: an earlier trade arrives later and moves the only symbol to another industry."""
    landing = str(tmp_path / "landing")
    for seq, at, industry in [(1, "2026-11-02 12:00:00", "old"), (2, "2026-11-02 11:00:00", "new")]:
        df = spark.createDataFrame([(seq, at, industry)], "seq long, at string, industry string").select(
            "seq", F.to_timestamp("at").alias("log_time"), F.lit("AAA").alias("symbol"), F.lit(10).alias("shares"), "industry")
        df.write.mode("append").parquet(landing)
        market.start_top_symbols(spark.readStream.schema(df.schema).parquet(landing), *(str(tmp_path / d) for d in (
            "rankings", "volume", "changes", "checkpoint")), trigger={"availableNow": True}).awaitTermination()
    current = market.newest_per_group(spark.read.parquet(str(tmp_path / "rankings")), "industry").where("rank > 0")
    assert [(r.industry, r.symbol, r.shares) for r in current.collect()] == [("new", "AAA", 20)]
