"""Price tick jobs over the ``ticks`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ticks as tick_ops
from tidemark.tables import distinct_by_seq, read_table


def ticker_latest_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """The tick log read as a table: latest price per key, deleted keys absent."""
    return tick_ops.latest_ticks(read_table(spark, base, "ticks"))


def ticker_price_range(spark: SparkSession, base: str) -> DataFrame:
    """First, last, lowest and highest price per ticker key over the whole tick log."""
    ticks = distinct_by_seq(read_table(spark, base, "ticks"), "log_time", "ticker_key", "tick")
    return tick_ops.price_range(ticks)


# Reference SQL (DuckDB): the last row per key in arrival order, tombstones dropped.
TICKER_LATEST_BY_SYMBOL_SQL = """
SELECT ticker_key, tick.price AS price, tick.symbol AS symbol, seq FROM (
  SELECT ticker_key, tick, seq,
         row_number() OVER (PARTITION BY ticker_key ORDER BY log_time DESC, seq DESC) AS rn
  FROM ticks WHERE ticker_key IS NOT NULL)
WHERE rn = 1 AND tick IS NOT NULL"""

# Every priced tick of a key once (copies share seq), in arrival order.
TICKER_PRICE_RANGE_SQL = """
SELECT ticker_key,
       first(tick.price ORDER BY log_time, seq) AS firstPrice,
       first(tick.price ORDER BY log_time DESC, seq DESC) AS lastPrice,
       min(tick.price) AS lowPrice, max(tick.price) AS highPrice, count(*) AS ticks
FROM (SELECT DISTINCT seq, log_time, ticker_key, tick FROM ticks)
WHERE ticker_key IS NOT NULL AND tick.price IS NOT NULL GROUP BY ticker_key"""
