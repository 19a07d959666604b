"""Closed lots and value history of accounts, share by share in plain Python, on rows made up for these tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

from tidemark.operators import accounts, customers

T0 = dt.datetime(2026, 11, 2)
SCHEMA = "seq long, log_time timestamp, customerId string, symbol string, purchase boolean, shares int, sharePrice double, transactionTimestamp timestamp"


def _trades(draw, n):
    return [(s, T0 + dt.timedelta(minutes=draw.randrange(9000)), draw.choice(["busy"] * 6 + ["a", "b", None]), draw.choice(["X", "X", "Y", "y ", None]),
             draw.choice([True, True, False, False, None]), draw.choice([0, -5, 1, 2, 3, 40]), float(draw.randrange(9)),
             draw.choice([None] + [T0 + dt.timedelta(minutes=draw.randrange(90) * 100)] * 7)) for s in range(n)]


def test_closed_lots_match_single_shares(spark):
    rows = _trades(random.Random(1), 300)
    sides = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[7] or r[1], r[0])):
        if r[2] and r[3] and r[4] is not None and r[5] > 0:
            sides[r[2], r[3], r[4]] += [r] * r[5]
    expected = Counter()
    for who, what in {k[:2] for k in sides}:
        expected.update((b[0], s[0]) for b, s in zip(sides.get((who, what, True), []), sides.get((who, what, False), [])))
    by_seq = {r[0]: r for r in rows}
    table = spark.createDataFrame(rows, SCHEMA)
    for ranges in (1, 9, 500):
        found = accounts.closed_lots(accounts.numbered_shares(table, chunks=ranges).cache(), ranges=ranges).collect()
        assert {(r.buySeq, r.sellSeq): r.shares for r in found} == expected and len(found) == len(expected) > 50
    for r in found:
        buy, sell = by_seq[r.buySeq], by_seq[r.sellSeq]
        assert (r.customerId, r.symbol, r.buyPrice, r.sellPrice) == (buy[2], buy[3], buy[6], sell[6])
        assert r.profit == r.shares * (sell[6] - buy[6]) and r.closedAt == max(buy[7] or buy[1], sell[7] or sell[1])


def test_value_history_matches_a_daily_count(spark):
    rows = _trades(random.Random(2), 200)
    dated = sorted((r for r in rows if r[3] and r[7]), key=lambda r: (r[7], r[0]))
    last, expected = max(r[7] for r in dated).date(), {}
    for who in {r[2] for r in dated if r[2]}:
        day = min(r[7] for r in dated if r[2] == who).date()
        while day <= last:
            held, price, paid = Counter(), {}, 0.0
            for r in dated:
                if r[7].date() <= day:
                    price[r[3]] = r[6]
                    if r[2] == who and r[4] is not None:
                        held[r[3]] += r[5] if r[4] else -r[5]
                        paid += r[6] * (r[5] if r[4] else -r[5])
            expected[who, day] = (sum(n != 0 for n in held.values()), sum(n * price[s] for s, n in held.items()), paid)
            day += dt.timedelta(1)
    found = accounts.value_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.customerId, r.day): (r.positions, r.marketValue, r.netInvested) for r in found} == expected and len(found) == len(expected)


def test_without_trades_or_purchases(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert accounts.closed_lots(accounts.numbered_shares(none)).count() == accounts.value_history(none).count() == 0
    bought = spark.createDataFrame([], "customerId string, purchaseDate timestamp, price double, quantity int")
    assert customers.retention(customers.weekly_cohorts(bought)).count() == 0


def test_weeks_without_returning_customers(spark):
    rows = [("a", T0 + dt.timedelta(6, 86399), 2.0, 3), ("a", T0 + dt.timedelta(21), 1.0, 1), ("b", T0 + dt.timedelta(7), 5.0, 0), ("a", None, 9.0, 1)]
    cohorts = customers.weekly_cohorts(spark.createDataFrame(rows, "customerId string, purchaseDate timestamp, price double, quantity int"))
    week = T0.date()
    assert sorted(map(tuple, customers.retention(cohorts).collect())) == [
        (week, 0, 1, 1, 6.0), (week, 1, 1, 0, 0.0), (week, 2, 1, 0, 0.0), (week, 3, 1, 1, 1.0),
        (week + dt.timedelta(7), 0, 1, 1, 0.0), (week + dt.timedelta(7), 1, 1, 0, 0.0), (week + dt.timedelta(7), 2, 1, 0, 0.0)]
