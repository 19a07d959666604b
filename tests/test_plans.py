"""Physical plan shape of the batch jobs (no Python on the data path, filters in
the scan, a partial group limit for top-N and no Cartesian product in the pair
join), and the leaderboard churn report checked against plain Python."""

from datetime import timedelta

import pytest

from tidemark.plans import market, retail, ticks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [market.share_volume_by_symbol, market.top_symbols_by_industry, market.industry_leaderboard_text,
              ticks.ticker_latest_by_symbol, retail.masked_purchases, retail.running_reward_points,
              retail.coffee_electronics_pairs, retail.correlated_purchases, retail.purchase_rewards,
              market.trade_volume_by_side, ticks.ticker_price_range]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_on_the_data_path(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_top_n_limits_each_group_before_the_shuffle(spark, sf001):
    df = market.top_symbols_by_industry(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_pair_join_is_an_equi_join(spark, sf001):
    plan = _plan(retail.coffee_electronics_pairs(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(retail.purchases_over_price(spark, sf001))
    assert "GreaterThan(price,5.0)" in plan
    assert "ReadSchema: struct<seq:bigint,customerId:string,itemPurchased:string,quantity:int,price:double," in plan
    assert "firstName" not in plan
    assert "EqualTo(employeeId,48971)" in _plan(retail.employee_purchases(spark, sf001))
    side = _plan(market.trade_volume_by_side(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,symbol:string,shares:int,purchase:boolean>" in side


def test_leaderboard_churn_equals_ranking_day_by_day_in_plain_python(spark, odd_dir):
    rows = sorted(market.trades(spark, odd_dir, "log_time", "symbol", "shares", "industry").where("symbol is not null").collect(),
                  key=lambda r: (r.log_time, r.seq))
    industry, total, boards = {}, {}, {}
    days = [rows[0].log_time.date() + timedelta(k) for k in range((rows[-1].log_time.date() - rows[0].log_time.date()).days + 1)]
    for r in rows:
        industry.setdefault(r.symbol, r.industry)
    for day in days:
        for r in rows:
            if r.log_time.date() == day:
                total[r.symbol] = total.get(r.symbol, 0) + (r.shares or 0)
        for name in {industry[s] for s in total} - {None}:
            top = sorted((-v, s) for s, v in total.items() if industry[s] == name)[:5]
            boards.setdefault(name, []).append({s for _, s in top})
    want = {name: (len(b), sum(x != y for x, y in zip(b, b[1:])), len(b[0]) + sum(len(y - x) for x, y in zip(b, b[1:])))
            for name, b in boards.items()}
    got = {r.industry: (r.publications, r.memberChanges, r.entries) for r in market.leaderboard_churn(spark, odd_dir).collect()}
    assert got == want
