"""Operators on random small inputs, each checked against a plain-Python computation."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from tidemark.operators import joins, market

T0 = dt.datetime(2026, 6, 1, 8, 0)
FEW = settings(max_examples=8, deadline=None)


@FEW
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(0, 90))), max_size=40),
       st.integers(1, 7))
def test_minutes_behind_front_for_any_chunk_count(spark, arrivals, chunks):
    rows = [(seq, T0 + dt.timedelta(minutes=log), None if ev is None else T0 + dt.timedelta(minutes=ev))
            for seq, (log, ev) in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "seq bigint, log_time timestamp, purchaseDate timestamp")
    got = {r["seq"]: r["minutesBehind"]
           for r in joins.minutes_behind_front(df, "purchaseDate", chunks=chunks).collect()}
    want, front = {}, None
    for seq, _log, event in sorted(rows, key=lambda r: (r[1], r[0])):
        if event is None:
            continue
        want[seq] = max((front - event).total_seconds() / 60, 0.0) if front else 0.0
        front = event if front is None else max(front, event)
    assert got == want


@FEW
@given(st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["x", "y"]),
                          st.sets(st.sampled_from(["A", "B", "C", "D"]), min_size=1, max_size=3)),
                max_size=12, unique_by=lambda p: (p[0], p[1])))
def test_ranking_churn_for_random_publications(spark, publications):
    rows = [(batch, industry, rank, symbol)
            for batch, industry, members in publications
            for rank, symbol in enumerate(sorted(members), start=1)]
    df = spark.createDataFrame(rows, "batch_id bigint, industry string, rank int, symbol string")
    got = {r["industry"]: (r["publications"], r["memberChanges"], r["entries"])
           for r in market.ranking_churn(df).collect()}
    want = {}
    for industry in {p[1] for p in publications}:
        before, changes, entries = None, 0, 0
        ordered = sorted((b, m) for b, i, m in publications if i == industry)
        for _batch, members in ordered:
            entries += len(members - (before or set()))
            changes += before is not None and members != before
            before = members
        want[industry] = (len(ordered), changes, entries)
    assert got == want


@FEW
@given(st.lists(st.tuples(st.sampled_from(["AAA", "BBB", None]), st.integers(1, 2_000_000_000),
                          st.one_of(st.none(), st.booleans())), max_size=30))
def test_side_volumes_add_up_to_the_share_volume(spark, trades):
    rows = [(seq, T0, symbol, "x", shares, side) for seq, (symbol, shares, side) in enumerate(trades)]
    df = spark.createDataFrame(rows, "seq bigint, log_time timestamp, symbol string, industry string, "
                                     "shares int, purchase boolean")
    by_side = {r["symbol"]: r["sharesBought"] + r["sharesSold"] + r["sharesUnflagged"]
               for r in market.share_volume_by_side(df).collect()}
    want = {}
    for symbol, shares, _side in trades:
        if symbol is not None:
            want[symbol] = want.get(symbol, 0) + shares
    assert by_side == want
