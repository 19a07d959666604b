"""Each streaming job, replayed over a whole table, ends equal to its reference SQL in DuckDB."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tidemark.plans import live

CASES = [
    (live.stream_share_volume, live.STREAM_SHARE_VOLUME_SQL),
    (live.volume_changelog, live.VOLUME_CHANGELOG_SQL),
    (live.share_volume_upsert, live.SHARE_VOLUME_UPSERT_SQL),
    (live.stream_top_symbols, live.STREAM_TOP_SYMBOLS_SQL),
    (live.leaderboard_restart_resume, live.LEADERBOARD_RESTART_RESUME_SQL),
    (live.ticker_changelog, live.TICKER_CHANGELOG_SQL),
    (live.stream_latest_ticks, live.STREAM_LATEST_TICKS_SQL),
    (live.ticker_latest_upsert, live.TICKER_LATEST_UPSERT_SQL),
    (live.stream_department_routes, live.STREAM_DEPARTMENT_ROUTES_SQL),
    (live.purchase_audit_job, live.PURCHASE_AUDIT_JOB_SQL),
    (live.stream_reward_points, live.STREAM_REWARD_POINTS_SQL),
    (live.rewards_restart_resume, live.REWARDS_RESTART_RESUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(spark_rows(job(spark, base)), duckdb_rows(sql, base))
