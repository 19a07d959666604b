"""Each batch job equals its reference SQL run in DuckDB over the same tables."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tidemark.plans import feeds, market, retail, text, ticks

CASES = [
    (market.share_volume_rows, market.SHARE_VOLUME_ROWS_SQL),
    (market.share_volume_by_symbol, market.SHARE_VOLUME_BY_SYMBOL_SQL),
    (market.trade_rollup_by_symbol, market.TRADE_ROLLUP_BY_SYMBOL_SQL),
    (market.top_symbols_by_industry, market.TOP_SYMBOLS_BY_INDUSTRY_SQL),
    (market.industry_leaderboard_text, market.INDUSTRY_LEADERBOARD_TEXT_SQL),
    (market.industry_share_volume, market.INDUSTRY_SHARE_VOLUME_SQL),
    (market.symbol_industry_conflicts, market.SYMBOL_INDUSTRY_CONFLICTS_SQL),
    (market.trade_volume_by_side, market.TRADE_VOLUME_BY_SIDE_SQL),
    (feeds.log_replay_from_offset, feeds.LOG_REPLAY_FROM_OFFSET_SQL),
    (ticks.ticker_latest_by_symbol, ticks.TICKER_LATEST_BY_SYMBOL_SQL),
    (ticks.ticker_price_range, ticks.TICKER_PRICE_RANGE_SQL),
    (text.labelled_text_lines, text.LABELLED_TEXT_LINES_SQL),
    (retail.purchase_dedup, retail.PURCHASE_DEDUP_SQL),
    (retail.masked_purchases, retail.MASKED_PURCHASES_SQL),
    (retail.purchase_patterns, retail.PURCHASE_PATTERNS_SQL),
    (retail.purchase_rewards, retail.PURCHASE_REWARDS_SQL),
    (retail.purchases_over_price, retail.PURCHASES_OVER_PRICE_SQL),
    (retail.employee_purchases, retail.EMPLOYEE_PURCHASES_SQL),
    (retail.employee_audit_records, retail.EMPLOYEE_AUDIT_RECORDS_SQL),
    (retail.purchases_keyed_by_time, retail.PURCHASES_KEYED_BY_TIME_SQL),
    (retail.purchases_keyed_by_customer, retail.PURCHASES_KEYED_BY_CUSTOMER_SQL),
    (retail.department_routes, retail.DEPARTMENT_ROUTES_SQL),
    (retail.masked_fanout, retail.MASKED_FANOUT_SQL),
    (retail.coffee_electronics_pairs, retail.COFFEE_ELECTRONICS_PAIRS_SQL),
    (retail.correlated_purchases, retail.CORRELATED_PURCHASES_SQL),
    (retail.customer_pair_counts, retail.CUSTOMER_PAIR_COUNTS_SQL),
    (retail.running_reward_points, retail.RUNNING_REWARD_POINTS_SQL),
    (retail.reward_points_by_name, retail.REWARD_POINTS_BY_NAME_SQL),
    (retail.pattern_amount_by_zip_item, retail.PATTERN_AMOUNT_BY_ZIP_ITEM_SQL),
    (retail.namesake_reward_keys, retail.NAMESAKE_REWARD_KEYS_SQL),
    (retail.event_time_purchases, retail.EVENT_TIME_PURCHASES_SQL),
    (retail.route_metrics_tap, retail.ROUTE_METRICS_TAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(spark_rows(job(spark, base)), duckdb_rows(sql, base))
