"""Edge cases of the operators on small rows built here (names, cards and ids are made up)."""

import datetime as dt

from pyspark.sql import Window, functions as F

from tidemark.functions import long_key_bytes, mask_card
from tidemark.operators import joins, market, retail, ticks
from tidemark.operators.rewards import running_total_by_key
from tidemark.schemas import PURCHASE


def test_mask_card_keeps_fourth_group(spark):
    cards = ["1111-2222-3333-4444", "1111-2222-3333-4444-555", "3782-822463-10005", "1111222233334444", "",
             "1111-2222-3333-", "1-2-3--5", "----", None]
    df = spark.createDataFrame([(c,) for c in cards], "card string")
    got = [r[0] for r in df.select(mask_card("card")).collect()]
    assert got == ["xxxx-xxxx-xxxx-4444", "xxxx-xxxx-xxxx-4444", "xxxx", "xxxx", "xxxx", "xxxx",
                   "xxxx-xxxx-xxxx-", "xxxx", None]


def test_mask_card_is_idempotent_on_masked_output(spark):
    df = spark.createDataFrame([("1111-2222-3333-4444",), ("9-8-7-6-5",)], "card string")
    once = df.select(mask_card("card").alias("card"))
    twice = once.select(mask_card("card").alias("card"))
    assert once.collect() == twice.collect()


def _purchases(spark, rows):
    cols = ["seq", "log_time", "lastName", "firstName", "customerId", "price", "quantity"]
    return spark.createDataFrame(rows, "seq bigint, log_time timestamp, lastName string, firstName string, "
                                       "customerId string, price double, quantity int").select(*cols)


def test_rewards_truncate_points_per_purchase_and_key_by_name(spark):
    t0 = dt.datetime(2026, 11, 2, 10, 0, 0)
    rows = [(1, t0, "Doe", "Ann", "c1", 9.99, 3), (2, t0, "Roe", "Bob", "c2", 5.00, 2),
            (3, t0 + dt.timedelta(seconds=1), "Doe", "Ann", "c3", 0.29, 100),
            (4, t0 + dt.timedelta(seconds=2), "Doe", "Ann", "c1", 0.60, 1),
            (5, t0, None, "Ann", "c4", 5.01, 1)]
    df = _purchases(spark, rows)
    rewards = {r.seq: r for r in retail.purchase_rewards(df).collect()}
    assert [rewards[s].currentRewardPoints for s in range(1, 6)] == [29, 10, 28, 0, 5]
    assert rewards[5].rewardKey == "null,Ann" and rewards[1].rewardKey == "Doe,Ann"
    assert all(rewards[s].daysFromLastPurchase == 0 for s in rewards)
    keyed = retail.purchase_rewards(df, keep=("seq", "log_time"))
    running = running_total_by_key(keyed, "rewardKey", "currentRewardPoints", ("log_time", "seq"),
                                   out="running", chunks=3)
    totals = {r.seq: r.running for r in running.collect()}
    assert totals == {1: 29, 2: 10, 3: 57, 4: 57, 5: 5}
    priced = {r.seq for r in retail.purchases_over_price(df).collect()}
    assert priced == {1, 5}


def test_running_total_is_the_same_for_any_chunk_count(spark):
    base = dt.datetime(2026, 11, 2)
    rows = [(i, base + dt.timedelta(minutes=7 * i), "K" if i % 3 else "L", "x", "c", float(i % 5) - 1.0, 2)
            for i in range(200)]
    keyed = retail.purchase_rewards(_purchases(spark, rows), keep=("seq", "log_time"))
    results = []
    for chunks in (1, 7, 64):
        out = running_total_by_key(keyed.union(keyed), "rewardKey", "currentRewardPoints", ("log_time", "seq"),
                                   out="running", chunks=chunks, drop_copies=True)
        results.append(sorted((r.seq, r.running) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    brute, acc = {}, {}
    for i, t, last, first, _, price, qty in rows:
        key = f"{last},{first}"
        acc[key] = acc.get(key, 0) + int(price * qty)
        brute[i] = acc[key]
    assert dict(results[0]) == brute


def test_routing_first_match_without_trimming(spark):
    depts = ["Coffee", "COFFEE", "coffee", "Electronics", "Electronics & Books", " Coffee ", "Garden", None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(depts)], "seq bigint, department string")
    got = {r.seq: r.route for r in retail.route_by_department(df).collect()}
    assert got == {0: "coffee", 1: "coffee", 2: "coffee", 3: "electronics"}
    overlapping = (("first", "coffee"), ("second", "coffee"))
    assert {r.route for r in retail.route_by_department(df, overlapping).collect()} == {"first"}


def test_employee_filter_ignores_case_but_not_spaces(spark):
    df = spark.createDataFrame([(1, "48971"), (2, "48971 "), (3, "000000"), (4, None), (5, "AbC")],
                               "seq bigint, employeeId string")
    assert {r.seq for r in retail.employee_purchases(df).collect()} == {1}
    assert {r.seq for r in retail.employee_purchases(df, "abc").collect()} == {5}


def _join_rows(spark):
    def t(h, m, s=0):
        return dt.datetime(2026, 11, 2, h, m, s)
    rows = [(1, "a", "coffee", t(10, 0)), (2, "a", "electronics", t(10, 20)), (3, "a", "electronics", t(10, 20, 1)),
            (4, "a", "electronics", t(9, 40)), (5, "z", "coffee", t(10, 30)), (6, "y", "electronics", t(10, 30)),
            (7, "x", "coffee", t(10, 30)), (8, "a", "coffee", t(10, 10)), (9, None, "coffee", t(10, 0)),
            (10, None, "electronics", t(10, 0))]
    return spark.createDataFrame(rows, "seq bigint, customerId string, route string, purchaseDate timestamp")


def test_interval_join_bounds_are_inclusive_in_either_order(spark):
    pairs = joins.coffee_electronics_pairs(_join_rows(spark))
    assert {(r.coffeeSeq, r.electronicsSeq) for r in pairs.collect()} == {(1, 2), (1, 4), (8, 2), (8, 3)}


def test_interval_join_equals_brute_force_over_many_buckets(spark):
    base = dt.datetime(2026, 11, 2)
    rows = [(i, f"c{i % 4}", "coffee" if i % 2 else "electronics", base + dt.timedelta(minutes=(i * 37) % 500))
            for i in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, customerId string, route string, purchaseDate timestamp")
    got = {(r.coffeeSeq, r.electronicsSeq) for r in joins.coffee_electronics_pairs(df, 20).collect()}
    want = {(a[0], b[0]) for a in rows for b in rows
            if a[2] == "coffee" and b[2] == "electronics" and a[1] == b[1]
            and abs((a[3] - b[3]).total_seconds()) <= 20 * 60}
    assert got == want


def test_correlate_pairs_handles_missing_sides(spark):
    t = dt.datetime(2026, 11, 2, 10, 0)
    df = spark.createDataFrame(
        [(1, 2, "a", "b", "Mocha", "Radio", 4.5, 100.0, t, t),
         (3, 4, None, "b", "Mocha", None, 4.5, None, t, None)],
        "coffeeSeq bigint, electronicsSeq bigint, customerId string, other string, coffee_itemPurchased string, "
        "electronics_itemPurchased string, coffee_price double, electronics_price double, "
        "coffeeTime timestamp, electronicsTime timestamp")
    out = {r.coffeeSeq: r for r in joins.correlate_pairs(df, right_id="other").collect()}
    assert out[1].itemsPurchased == ["Mocha", "Radio"] and out[1].totalAmount == 104.5
    assert out[3].itemsPurchased == ["Mocha"] and out[3].totalAmount == 4.5
    assert out[3].customerId == "b" and out[3].secondPurchaseTime is None


def _trades(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 11, 2) + dt.timedelta(seconds=i), s, ind, sh) for i, (s, ind, sh) in enumerate(rows)],
        "seq bigint, log_time timestamp, symbol string, industry string, shares int")


def test_ranking_cut_off_reentry_and_ties(spark):
    trades = _trades(spark, [("A", "x", 1000), ("B", "x", 700), ("C", "x", 500), ("C", "y", 2000), ("B", "x", 300)])
    volumes = market.share_volume_by_symbol(trades)
    top = market.top_n_by_industry(volumes, 2)
    assert [(r.rank, r.symbol, r.shares) for r in top.orderBy("rank").collect()] == [(1, "C", 2500), (2, "A", 1000)]
    text = market.leaderboard_text(top).collect()
    assert [(r.industry, r.leaderboard) for r in text] == [("x", "\n1)C:2,500\n\n2)A:1,000\n")]


def test_share_sums_do_not_wrap_at_32_bits(spark):
    trades = _trades(spark, [("BIG", "x", 2_000_000_000), ("BIG", "x", 2_000_000_000)])
    assert market.share_volume_by_symbol(trades).first().shares == 4_000_000_000


def test_latest_by_key_honours_tombstones(spark):
    t = dt.datetime(2026, 11, 2)
    rows = [(1, t, "A", (10.0, "A")), (2, t, "B", (20.0, "B")), (3, t, "A", (11.0, "A")),
            (4, t, "B", None), (5, t, None, (1.0, "N"))]
    df = spark.createDataFrame(rows, "seq bigint, log_time timestamp, ticker_key string, "
                                     "tick struct<price: double, symbol: string>")
    assert [tuple(r) for r in ticks.latest_ticks(df).collect()] == [("A", 11.0, "A", 3)]


def test_long_key_bytes_big_endian(spark):
    row = spark.range(1).select(long_key_bytes(F.lit(1704067200000)).alias("k"), long_key_bytes(F.lit(-1)).alias("m")).first()
    assert bytes(row.k).hex().upper() == "0000018CC251F400"
    assert bytes(row.m) == b"\xff" * 8


def test_fanout_tags_are_independent(spark):
    t = dt.datetime(2026, 11, 2)
    df = spark.createDataFrame([(1, "Coffee", 6.0, t, "48971"), (2, "Garden", 6.0, None, None),
                                (3, "electronics", 5.0, t, "x")],
                               "seq bigint, department string, price double, purchaseDate timestamp, employeeId string")
    got = {(r.seq, r.output) for r in retail.tag_fanout(df).collect()}
    assert got == {(1, "coffee"), (1, "patterns"), (1, "rewards"), (1, "purchases"), (1, "audit"),
                   (2, "patterns"), (2, "rewards"), (3, "electronics"), (3, "patterns"), (3, "rewards")}


def test_purchase_schema_field_order_matches_wire_format():
    assert PURCHASE.fieldNames()[:3] == ["firstName", "lastName", "customerId"]


def test_cluster_conf_sizes_partitions_from_input():
    from tidemark.session import cluster_conf
    conf = cluster_conf(100 * 1024 ** 4, 8000, streaming_state=True)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert cluster_conf(1024, 8)["spark.sql.shuffle.partitions"] == "16"
    assert "RocksDB" in conf["spark.sql.streaming.stateStore.providerClass"]


def _churn_by_hand(rows):
    """Per industry: publications, member changes and entries, computed with plain Python."""
    published = {}
    for batch, industry, _rank, symbol in rows:
        published.setdefault(industry, {}).setdefault(batch, set()).add(symbol)
    out = {}
    for industry, by_batch in published.items():
        before, changes, entries = None, 0, 0
        for batch in sorted(by_batch):
            members = by_batch[batch]
            entries += len(members - (before or set()))
            changes += before is not None and members != before
            before = members
        out[industry] = (len(by_batch), changes, entries)
    return out


def test_ranking_churn_equals_a_walk_over_the_publications(spark):
    rows = [
        (0, "x", 1, "AAA"), (0, "x", 2, "BBB"),
        (1, "x", 1, "BBB"), (1, "x", 2, "AAA"),             # same members, new order: no change
        (3, "x", 1, "CCC"), (3, "x", 2, "AAA"),             # BBB leaves, CCC enters
        (4, "x", 1, "BBB"), (4, "x", 2, "AAA"),             # BBB re-enters
        (2, "y", 1, "AAA"),                                 # a symbol ranked in two industries
        (5, "y", 1, "AAA"), (5, "y", 2, "DDD"),
        (7, None, 1, "EEE"), (9, None, 1, "FFF"),           # rows without an industry
    ]
    df = spark.createDataFrame(rows, "batch_id bigint, industry string, rank int, symbol string")
    got = {r["industry"]: (r["publications"], r["memberChanges"], r["entries"])
           for r in market.ranking_churn(df).collect()}
    assert got == _churn_by_hand(rows)
    assert got["x"] == (4, 2, 4)


def test_minutes_behind_front_equals_a_walk_in_arrival_order(spark):
    t0 = dt.datetime(2026, 3, 1, 9, 0)
    rows = []
    for i in range(60):
        log_time = t0 + dt.timedelta(minutes=i // 3)                  # three arrivals share each log time
        event = None if i % 11 == 5 else t0 + dt.timedelta(minutes=(i * 37) % 50, seconds=i % 4 * 15)
        rows.append((i, log_time, event))
    df = spark.createDataFrame(rows, "seq bigint, log_time timestamp, purchaseDate timestamp")
    got = {r["seq"]: r["minutesBehind"]
           for r in joins.minutes_behind_front(df, "purchaseDate", chunks=5).collect()}
    want, front = {}, None
    for seq, _log_time, event in sorted(rows, key=lambda r: (r[1], r[0])):
        if event is None:
            continue
        want[seq] = max((front - event).total_seconds() / 60, 0.0) if front else 0.0
        front = event if front is None else max(front, event)
    assert got == want


def test_share_volume_by_side_adds_up_to_the_share_volume(spark):
    t0 = dt.datetime(2026, 5, 4, 9, 30)
    rows = [(1, t0, "AAA", "x", 100, True), (2, t0, "AAA", "x", 40, False), (3, t0, "AAA", "x", 7, None),
            (4, t0, "BBB", "y", 2_000_000_000, True), (5, t0, "BBB", "y", 2_000_000_000, True),
            (6, t0, None, "y", 5, True)]
    df = spark.createDataFrame(rows, "seq bigint, log_time timestamp, symbol string, industry string, "
                                     "shares int, purchase boolean")
    got = {r["symbol"]: tuple(r)[1:] for r in market.share_volume_by_side(df).collect()}
    assert got == {"AAA": (100, 40, 7, 3), "BBB": (4_000_000_000, 0, 0, 2)}
    volume = {r["symbol"]: r["shares"] for r in market.share_volume_by_symbol(df).collect()}
    assert {s: sum(v[:3]) for s, v in got.items()} == volume


def test_price_range_skips_tombstones_and_orders_by_arrival(spark):
    t0 = dt.datetime(2026, 5, 4, 9, 30)
    rows = [(1, t0, "k1", (10.0, "AAA")), (2, t0, "k1", (12.5, "AAA")),          # same log time: seq decides
            (3, t0 + dt.timedelta(minutes=1), "k1", None),                       # a delete
            (4, t0 + dt.timedelta(minutes=2), "k1", (9.0, "AAA")),
            (5, t0, "k2", (None, "BBB")), (6, t0, "k2", None),                   # no price at all
            (7, t0, None, (1.0, "CCC"))]
    df = spark.createDataFrame(rows, "seq bigint, log_time timestamp, ticker_key string, "
                                     "tick struct<price: double, symbol: string>")
    got = {r["ticker_key"]: tuple(r)[1:] for r in ticks.price_range(df).collect()}
    assert got == {"k1": (10.0, 9.0, 9.0, 12.5, 3)}


def test_running_total_is_right_with_carried_columns_and_a_cached_result(spark):
    """Made-up rewards: 40,000 rows, one name holding a third of them."""
    rows = (spark.range(40_000, numPartitions=7)
            .select(F.col("id").alias("seq"), F.timestamp_seconds(F.col("id") * 37 % 10_007).alias("log_time"),
                    F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("rewardKey"),
                    (F.col("id") % 11).alias("points"), F.rand(1).alias("carried"), F.lit("x").alias("more")))
    out = running_total_by_key(rows, "rewardKey", "points", ("log_time", "seq"), out="total").persist()
    plain = Window.partitionBy("rewardKey").orderBy("log_time", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("seq", F.sum("points").over(plain).alias("want"))
    assert out.count() == 40_000
    assert out.join(want, "seq").where("total != want").count() == 0
    out.unpersist()
