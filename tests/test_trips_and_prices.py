"""Trips, scores, price checks and the tables that streams keep: against reference SQL, and on small rows made up for these tests."""

import datetime as dt
import math
import os
import random

import pytest

from tests.compare import duckdb_rows, spark_rows
from tidemark.operators import customers, joins, trips
from tidemark.plans import live, market, retail

T0 = dt.datetime(2026, 11, 2)
CASES = [
    (market.trade_price_check, market.TRADE_PRICE_CHECK_SQL),
    (retail.shopping_trips, retail.SHOPPING_TRIPS_SQL),
    (retail.department_affinity, retail.DEPARTMENT_AFFINITY_SQL),
    (retail.customer_value_scores, retail.CUSTOMER_VALUE_SCORES_SQL),
    (retail.customer_retention, retail.CUSTOMER_RETENTION_SQL),
    (market.realized_profit_job, market.REALIZED_PROFIT_SQL),
    (market.account_value_history, market.ACCOUNT_VALUE_HISTORY_SQL),
    (live.trade_bars_job, live.TRADE_BARS_JOB_SQL),
    (live.portfolio_valuation_job, live.PORTFOLIO_VALUATION_JOB_SQL),
]


def _alike(a, b):
    """Equal but for the last digits of sums that were added in another order."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-12, abs_tol=2e-6))


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    base = os.path.join(data_dir, folder)
    found, expected = (sorted(rows.elements(), key=repr) for rows in (spark_rows(job(spark, base)), duckdb_rows(sql, base)))
    assert len(found) == len(expected) > 0
    assert [(a, b) for a, b in zip(found, expected) if not all(map(_alike, a, b))] == []


def test_last_known_value_of_a_busy_key(spark):
    draw = random.Random(3)
    marks = [(s, draw.choice(["A", "A", "A", "B", None]), T0 + dt.timedelta(minutes=draw.randrange(400)), f"v{s}") for s in range(200)]
    rows = [(s, draw.choice(["A", "A", "B", "C", None]), draw.choice([None, *[T0 + dt.timedelta(minutes=draw.randrange(-9, 500))] * 9]))
            for s in range(300)] + [(999, "A", T0 + dt.timedelta(days=4000))]
    expected = {}
    for s, key, at in rows:
        earlier = [(t, m, v) for m, k, t, v in marks if at and k and k == key and t <= at]
        expected[s] = max(earlier)[2] if earlier else None
    table = spark.createDataFrame(rows, "id long, key string, at timestamp")
    prices = spark.createDataFrame(marks, "seq long, key string, at timestamp, price string")
    for ranges in (1, 7, 1000):
        found = joins.with_last_known(table, prices, "key", "at", "price", ranges=ranges)
        assert found.columns == ["id", "key", "at", "price"]
        assert {r.id: r.price for r in found.collect()} == expected and found.count() == len(rows)
    assert joins.with_last_known(table.limit(0), prices, "key", "at", "price").count() == 0
    assert joins.with_last_known(table, prices.limit(0), "key", "at", "price").where("price is not null").count() == 0


def test_trips_of_a_busy_customer_do_not_depend_on_ranges(spark):
    draw = random.Random(4)
    rows, at = [], T0
    for _ in range(400):
        at += dt.timedelta(minutes=draw.choice([0, 1, 5, 20, 20, 21, 90]))
        rows.append(("busy", at, draw.choice(["s1", "s2", None]), draw.choice(["Tea", "tea", "Books ", None]), 2.0, 1))
    rows += [("once", T0, None, None, 1.0, -1), (None, T0, "s1", "tea", 1.0, 1), ("undated", None, "s1", "tea", 1.0, 1)]
    table = spark.createDataFrame(rows, "customerId string, purchaseDate timestamp, storeId string, department string, price double, quantity int")
    expected, last = [], None
    for who, when, store, department, price, quantity in rows[:401]:
        if last is None or who != last[0] or when - last[1] > dt.timedelta(minutes=20):
            expected.append([who, when, when, 0, set(), set(), 0.0])
        last, trip = (who, when), expected[-1]
        trip[2], trip[3], trip[6] = when, trip[3] + 1, trip[6] + price * quantity
        trip[4] |= {store} - {None}
        trip[5] |= {department and department.lower()} - {None}
    expected = sorted((w, a, b, n, len(s), sorted(d), m) for w, a, b, n, s, d, m in expected)
    for ranges in (1, 5, 3000):
        assert sorted(map(tuple, trips.shopping_trips(table, ranges=ranges).collect())) == expected


def test_values_at_ranks_are_exact(spark):
    draw = random.Random(5)
    values = [(draw.choice([draw.randrange(-50, 50), draw.randrange(-10 ** 15, 10 ** 15)]), 7) for _ in range(500)]
    table = spark.createDataFrame(values, "a long, b long")
    ranks = [0, 99, 250, 499]
    assert customers.values_at_ranks(table, ["a", "b"], ranks) == {"a": [sorted(values)[r][0] for r in ranks], "b": [7] * 4}


def test_scores_of_few_or_no_customers(spark):
    schema = "customerId string, purchaseDate timestamp, price double, quantity int"
    rows = [("a", T0, 1.0, 1), ("b", T0, 1.0, 1), ("c", T0 + dt.timedelta(1), 9.0, 1), ("c", None, 1.0, 1)]
    scored = customers.scored_customers(customers.customer_totals(spark.createDataFrame(rows, schema)))
    assert {r.customerId: r[4:] for r in scored.collect()} == {"a": (1, 1, 1), "b": (1, 1, 1), "c": (4, 1, 4)}
    assert customers.scored_customers(customers.customer_totals(spark.createDataFrame([], schema))).count() == 0
