"""Tables kept by change files: batches, repeats, late records and daily sales, on small rows made up for these tests."""

import datetime as dt
import glob
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.test_codec import py_decode
from tidemark.operators import market
from tidemark.plans import live
from tidemark.schemas import PURCHASE, TRADES_TABLE
from tidemark.sources.changes import DAY, ChangeTable, SeenRecords, time_part
from tidemark.sources.replay import AVAILABLE_NOW
from tidemark.streaming import tables

T0 = dt.datetime(2026, 11, 2, 9)


def _sums(spark, root, **options):
    return ChangeTable(spark, str(root), StructType.fromDDL("k string, n long"),
                       lambda rows: rows.groupBy("k", "part").agg(F.sum("n").alias("n")), **options)


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k string, n long, part string")


def test_changes_add_up_and_repeating_a_batch_changes_nothing(spark, tmp_path):
    table = _sums(spark, tmp_path, most_changes=3)
    total = defaultdict(int)
    for batch in range(9):
        rows = [("a", batch, "0"), ("b", 1, str(batch % 2))]
        for k, n, _ in rows:
            total[k] += n
        table.write(batch, _rows(spark, *rows))
        if batch in (3, 4, 8):  # a batch that failed after writing is done again, by this or another process
            table = _sums(spark, tmp_path, most_changes=3) if batch == 4 else table
            table.write(batch, _rows(spark, *rows))
        found = table.read().groupBy("k").agg(F.sum("n")).collect()
        assert dict(map(tuple, found)) == total
    assert dict(map(tuple, _sums(spark, tmp_path).read().groupBy("k").agg(F.sum("n")).collect())) == total
    assert len(glob.glob(f"{tmp_path}/batch=*/base=*/part=0")) < 9  # merged ones are gone
    assert table.write(9, _rows(spark).limit(0)) == []


def test_folders_of_an_earlier_process_stay(spark, tmp_path):
    for batch in range(3):
        _sums(spark, tmp_path, most_changes=1).write(batch, _rows(spark, ("a", 1, "0")))
    assert len(glob.glob(f"{tmp_path}/batch=*/base=*/part=0")) == 3
    assert [r.n for r in _sums(spark, tmp_path).read().collect()] == [3]


def test_unfinished_batches_are_not_read(spark, tmp_path):
    _sums(spark, tmp_path).write(0, _rows(spark, ("a", 1, "0")))
    _sums(spark, tmp_path).write(1, _rows(spark, ("a", 5, "0")))
    os.rename(tmp_path / "batch=1" / "_SUCCESS", tmp_path / "batch=1" / "_other")
    assert [r.n for r in _sums(spark, tmp_path).read().collect()] == [1]


def test_records_are_new_once(spark, tmp_path):
    def batch(*seqs):
        return spark.createDataFrame([(s, T0 + dt.timedelta(hours=s)) for s in seqs], "seq long, log_time timestamp")

    seen = SeenRecords(spark, str(tmp_path))
    for k, (records, new) in enumerate([((1, 1, 2), {1, 2}), ((2, 3), {3}), ((1, 40), {40})]):
        for _ in range(2):  # a repeated batch finds the same
            found = seen.new(batch(*records), k)
            assert sorted(r.seq for r in found.collect()) == sorted(new)
            seen.remember(found.persist(), k)


@pytest.fixture
def trade_rows():
    def trade(seq, symbol, minute, price, shares=10):
        return (seq, T0 + dt.timedelta(minutes=seq), symbol, "S", "I", shares, price, "c", minute and T0 + dt.timedelta(minutes=minute), True)

    days = 3 * 24 * 60
    return [[trade(1, "A", 5, 10.0), trade(1, "A", 5, 10.0), trade(2, "A", 5, 12.0), trade(3, None, 5, 1.0), trade(4, "A", None, 1.0)],
            [trade(5, "A", days, 20.0, 0)],
            [trade(2, "A", 5, 12.0), trade(6, "A", 1, 9.0)]]  # a copy and a late trade


def test_a_late_trade_writes_its_own_day_only(spark, tmp_path, trade_rows):
    root = str(tmp_path / "job")
    for rows in trade_rows:
        spark.createDataFrame(rows, TRADES_TABLE).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(TRADES_TABLE).parquet(str(tmp_path / "in"))
        tables.start_price_bars(stream, root, f"{root}/checkpoint", trigger=AVAILABLE_NOW).awaitTermination()
    bars = market.price_bars(tables.bars_table(spark, root).read()).orderBy("barStart").collect()
    assert [tuple(r) for r in bars] == [("A", T0, 9.0, 12.0, 9.0, 12.0, 30, 3, pytest.approx(31 / 3)),
                                        ("A", T0 + dt.timedelta(days=3), 20.0, 20.0, 20.0, 20.0, 0, 1, None)]
    first_day = spark.createDataFrame([(T0,)], "t timestamp").select(time_part("t", DAY)).first()[0]
    assert [os.path.basename(p) for p in glob.glob(f"{root}/bars/batch=2/*/*")] == [f"part={first_day}"]


def _daily(payloads):
    """Sales by day and store of the distinct payloads."""
    sales = defaultdict(lambda: [0, set(), 0, 0.0])
    for payload in set(payloads):
        status, p = py_decode(payload, PURCHASE)
        if status == "record" and p["purchaseDate"]:
            day = sales[p["purchaseDate"].date(), p["storeId"]]
            day[0] += 1
            day[1] |= {p["customerId"]} - {None}
            day[2] += p["quantity"]
            day[3] += p["price"] * p["quantity"]
    return {k: (n, len(c), units, pytest.approx(revenue, abs=1e-6)) for k, (n, c, units, revenue) in sales.items()}


@pytest.mark.parametrize("folder,segments", [("sf0.01", 2), ("odd", 1), ("odd", 3)])
def test_daily_sales_equal_python(spark, data_dir, folder, segments):
    base = os.path.join(data_dir, folder)
    payloads = pq.read_table(os.path.join(base, "purchase_feed.parquet"), columns=["payload"])["payload"].to_pylist()
    found = live.daily_store_sales_job(spark, base, segments=segments).collect()
    assert {(r.saleDate, r.storeId): tuple(r[2:]) for r in found} == _daily(payloads) and len(found) == len(_daily(payloads))


def test_sending_the_log_again_changes_no_sales(spark, sf001, tmp_path):
    feed = spark.read.parquet(os.path.join(sf001, "purchase_feed.parquet")).limit(500)
    root, rows = str(tmp_path / "job"), []
    for k in range(2):
        feed.withColumn("log_offset", F.col("log_offset") + 10_000 * k).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(feed.schema).parquet(str(tmp_path / "in"))
        tables.start_daily_sales(stream, root, f"{root}/checkpoint", AVAILABLE_NOW).awaitTermination()
        rows.append(sorted(map(repr, tables.daily_sales_table(spark, root).read().collect())))
    assert rows[0] == rows[1] != []
