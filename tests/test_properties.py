"""Properties over the landed tables: routes are disjoint, the last running total of a
key equals its sum, results do not depend on the number of shuffle partitions, and
processing time is the time of the run."""

import time

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.plans import market, retail, ticks


def test_routes_are_disjoint_and_cover_only_matches(spark, odd_dir):
    routes = retail.department_routes(spark, odd_dir)
    assert routes.groupBy("seq").count().where("count > 1").count() == 0
    assert routes.where(F.lower("department").isin("coffee", "electronics") == F.lit(False)).count() == 0


def test_last_running_total_equals_the_key_sum(spark, odd_dir):
    running = retail.running_reward_points(spark, odd_dir)
    sums = running.groupBy("rewardKey").agg(F.sum("currentRewardPoints").alias("sum"))
    standing = retail.reward_points_by_name(spark, odd_dir)
    joined = sums.join(standing, "rewardKey")
    # Points can be negative, so compare against the last row in arrival order, not the maximum.
    purchases = retail.purchases(spark, odd_dir, "log_time")
    final = (running.join(purchases, "seq")
             .groupBy("rewardKey").agg(F.max_by("totalRewardPoints", F.struct("log_time", "seq")).alias("final")))
    assert joined.where(F.col("sum") != F.col("points")).count() == 0
    assert final.join(standing, "rewardKey").where(F.col("final") != F.col("points")).count() == 0
    assert final.count() == standing.count()


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    jobs = [market.share_volume_by_symbol, market.top_symbols_by_industry, retail.running_reward_points,
            retail.coffee_electronics_pairs, market.trade_volume_by_side, ticks.ticker_price_range]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([spark_rows(job(spark, odd_dir)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert_same_rows(a, b)


def test_processing_time_is_the_time_of_the_run(spark, odd_dir):
    start = int((time.time() - 1) * 1_000_000)
    stamped = retail.processing_time_purchases(spark, odd_dir)
    rows = stamped.select("seq", F.unix_micros("processingTime").alias("micros")).collect()
    end = int((time.time() + 1) * 1_000_000)
    assert len(rows) == len({r["seq"] for r in rows}) == retail.purchases(spark, odd_dir).count()
    assert all(start <= r["micros"] <= end for r in rows)
