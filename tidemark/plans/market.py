"""Stock trade jobs over the ``trades`` table (landed at least once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import accounts, market
from tidemark.operators.joins import with_last_known
from tidemark.tables import distinct_by_seq, read_table, written


def trades(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """One row per logged trade, narrowed to ``columns``."""
    return distinct_by_seq(read_table(spark, base, "trades"), *columns)


def share_volume_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each trade narrowed to its share volume record: symbol, shares and industry."""
    return market.share_volume_rows(trades(spark, base, "symbol", "shares", "industry"))


def share_volume_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Total shares per symbol over the whole log, with the industry of its first trade."""
    return market.share_volume_by_symbol(trades(spark, base, "log_time", "symbol", "shares", "industry"))


def leaderboard_churn(spark: SparkSession, base: str, n: int = market.DEFAULT_TOP_N) -> DataFrame:
    """Per industry, how often the top symbols changed members from one day's end to the next."""
    rows = trades(spark, base, "log_time", "symbol", "shares", "industry")
    return market.ranking_churn(market.daily_top_n(rows, n), order="day")


def trade_rollup_by_symbol(spark: SparkSession, base: str, key: str = "symbol") -> DataFrame:
    """Trades rolled up per key: shares summed, every other field from the key's first trade."""
    cols = ("log_time", "symbol", "sector", "industry", "shares", "sharePrice", "customerId",
            "transactionTimestamp", "purchase")
    return market.trade_rollup(trades(spark, base, *cols), key)


def top_symbols_by_industry(spark: SparkSession, base: str, n: int = market.DEFAULT_TOP_N) -> DataFrame:
    """The n symbols with the most shares in each industry, ranked, ties broken by symbol."""
    return market.top_n_by_industry(share_volume_by_symbol(spark, base), n)


def industry_leaderboard_text(spark: SparkSession, base: str, n: int = market.DEFAULT_TOP_N) -> DataFrame:
    """Each industry's top-n symbols rendered as the published leaderboard text."""
    return market.leaderboard_text(top_symbols_by_industry(spark, base, n))


def symbol_industry_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Symbols whose trades name more than one industry, with how many trades they have."""
    return market.symbol_industry_conflicts(trades(spark, base, "symbol", "industry"))


def industry_share_volume(spark: SparkSession, base: str) -> DataFrame:
    """Shares and symbols per industry, each symbol counted in its first trade's industry."""
    return market.industry_share_volume(share_volume_by_symbol(spark, base))


def trade_volume_by_side(spark: SparkSession, base: str) -> DataFrame:
    """Shares bought, sold and without a side flag per symbol, which share volume adds together."""
    return market.share_volume_by_side(trades(spark, base, "symbol", "shares", "purchase"))


def trade_price_check(spark: SparkSession, base: str) -> DataFrame:
    """Each trade beside the ticker price in force when it was made, and how far its own price was off."""
    made = trades(spark, base, "symbol", "transactionTimestamp", "sharePrice")
    ticks = distinct_by_seq(read_table(spark, base, "ticks"), "log_time", "ticker_key", "tick")
    # A deleted key leaves an empty price, which hides the older ones.
    prices = ticks.select(F.col("ticker_key").alias("symbol"), F.col("log_time").alias("transactionTimestamp"), "seq",
                          F.struct(F.when(F.col("tick").isNotNull(), F.col("seq")).alias("seq"), "tick.price").alias("tick"))
    price, tick = F.col("sharePrice"), F.col("tick.price")
    return with_last_known(made, prices, "symbol", "transactionTimestamp", "tick").select(
        "seq", "symbol", "transactionTimestamp", "sharePrice", F.col("tick.seq").alias("tickSeq"), tick.alias("tickPrice"),
        F.when(tick != 0, (price - tick) / tick).alias("deviation"))


def realized_profit_job(spark: SparkSession, base: str) -> DataFrame:
    """The profit each account made on every closed lot, its sales matched with its buys, oldest shares first."""
    rows = trades(spark, base, "log_time", "customerId", "symbol", "purchase", "shares", "sharePrice", "transactionTimestamp")
    return accounts.closed_lots(written(accounts.numbered_shares(written(rows, "trades")), "numbered_shares"))


def account_value_history(spark: SparkSession, base: str) -> DataFrame:
    """What each account's holdings were worth at the end of every day, and how much money was in them."""
    return accounts.value_history(trades(spark, base, "customerId", "symbol", "purchase", "shares", "sharePrice", "transactionTimestamp"))


# Reference SQL (DuckDB, tables registered as views by name) stating what the
# jobs above return; tests compare the Spark results with it.
TRADES_ONCE_SQL = "(SELECT DISTINCT seq, log_time, symbol, sector, industry, shares, sharePrice, customerId, transactionTimestamp, purchase FROM trades)"

SHARE_VOLUME_ROWS_SQL = f"SELECT seq, symbol, shares, industry FROM {TRADES_ONCE_SQL}"

SHARE_VOLUME_BY_SYMBOL_SQL = f"""
SELECT symbol, CAST(sum(shares) AS BIGINT) AS shares, first(industry ORDER BY log_time, seq) AS industry
FROM {TRADES_ONCE_SQL} WHERE symbol IS NOT NULL GROUP BY symbol"""

TRADE_ROLLUP_BY_SYMBOL_SQL = f"""
SELECT symbol, CAST(sum(shares) AS BIGINT) AS shares,
       first(sector ORDER BY log_time, seq) AS sector,
       first(industry ORDER BY log_time, seq) AS industry,
       first(sharePrice ORDER BY log_time, seq) AS sharePrice,
       first(customerId ORDER BY log_time, seq) AS customerId,
       first(transactionTimestamp ORDER BY log_time, seq) AS transactionTimestamp,
       first(purchase ORDER BY log_time, seq) AS purchase
FROM {TRADES_ONCE_SQL} WHERE symbol IS NOT NULL GROUP BY symbol"""

TOP_SYMBOLS_BY_INDUSTRY_SQL = f"""
SELECT industry, CAST(rank AS INTEGER) AS rank, symbol, shares FROM (
  SELECT industry, symbol, shares,
         row_number() OVER (PARTITION BY industry ORDER BY shares DESC, symbol ASC) AS rank
  FROM ({SHARE_VOLUME_BY_SYMBOL_SQL}) WHERE industry IS NOT NULL)
WHERE rank <= 5"""

INDUSTRY_LEADERBOARD_TEXT_SQL = f"""
SELECT industry,
       string_agg(chr(10) || rank || ')' || symbol || ':' || format('{{:,}}', shares) || chr(10), '' ORDER BY rank)
         AS leaderboard
FROM ({TOP_SYMBOLS_BY_INDUSTRY_SQL}) GROUP BY industry"""

SYMBOL_INDUSTRY_CONFLICTS_SQL = f"""
SELECT symbol, list_sort(list(DISTINCT industry)) AS industries, count(*) AS trades
FROM {TRADES_ONCE_SQL} WHERE symbol IS NOT NULL AND industry IS NOT NULL
GROUP BY symbol HAVING count(DISTINCT industry) > 1"""

INDUSTRY_SHARE_VOLUME_SQL = f"""
SELECT industry, CAST(sum(shares) AS BIGINT) AS shares, count(*) AS symbols
FROM ({SHARE_VOLUME_BY_SYMBOL_SQL}) WHERE industry IS NOT NULL GROUP BY industry"""

TRADE_VOLUME_BY_SIDE_SQL = f"""
SELECT symbol,
       CAST(coalesce(sum(shares) FILTER (WHERE purchase), 0) AS BIGINT) AS sharesBought,
       CAST(coalesce(sum(shares) FILTER (WHERE NOT purchase), 0) AS BIGINT) AS sharesSold,
       CAST(coalesce(sum(shares) FILTER (WHERE purchase IS NULL), 0) AS BIGINT) AS sharesUnflagged,
       count(*) AS trades
FROM {TRADES_ONCE_SQL} WHERE symbol IS NOT NULL GROUP BY symbol"""

# The newest tick of a symbol at each log time; a trade takes the last one at or before its own time.
TRADE_PRICE_CHECK_SQL = f"""
SELECT t.seq, t.symbol, t.transactionTimestamp, t.sharePrice, CASE WHEN k.tick IS NOT NULL THEN k.seq END AS tickSeq,
       k.tick.price AS tickPrice, (t.sharePrice - k.tick.price) / nullif(k.tick.price, 0) AS deviation
FROM {TRADES_ONCE_SQL} t ASOF LEFT JOIN (
  SELECT ticker_key, log_time, max(seq) AS seq, arg_max(struct_pack(t := tick), seq).t AS tick
  FROM ticks WHERE ticker_key IS NOT NULL GROUP BY ticker_key, log_time) k
ON t.symbol = k.ticker_key AND t.transactionTimestamp >= k.log_time"""

REALIZED_PROFIT_SQL = f"""
WITH numbered AS (
  SELECT *, coalesce(transactionTimestamp, log_time) AS time, sum(shares) OVER (
    PARTITION BY customerId, symbol, purchase ORDER BY coalesce(transactionTimestamp, log_time), seq) AS last
  FROM {TRADES_ONCE_SQL} WHERE customerId IS NOT NULL AND symbol IS NOT NULL AND shares > 0)
SELECT b.customerId, b.symbol, b.seq AS buySeq, s.seq AS sellSeq,
       CAST(least(b.last, s.last) - greatest(b.last - b.shares, s.last - s.shares) AS BIGINT) AS shares,
       b.sharePrice AS buyPrice, s.sharePrice AS sellPrice,
       CAST(least(b.last, s.last) - greatest(b.last - b.shares, s.last - s.shares) AS BIGINT) * (s.sharePrice - b.sharePrice) AS profit,
       greatest(b.time, s.time) AS closedAt
FROM numbered b JOIN numbered s ON b.customerId = s.customerId AND b.symbol = s.symbol AND b.purchase AND NOT s.purchase
     AND b.last > s.last - s.shares AND s.last > b.last - b.shares"""

ACCOUNT_VALUE_HISTORY_SQL = f"""
WITH dated AS (SELECT *, CAST(transactionTimestamp AS DATE) AS day,
                      CASE WHEN purchase THEN shares WHEN NOT purchase THEN -shares ELSE 0 END AS moved
               FROM {TRADES_ONCE_SQL} WHERE symbol IS NOT NULL AND transactionTimestamp IS NOT NULL),
     days AS (SELECT customerId, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM dated), INTERVAL 1 DAY)) AS DATE) AS day
              FROM dated WHERE customerId IS NOT NULL GROUP BY customerId),
     closes AS (SELECT symbol, day, arg_max(sharePrice, (transactionTimestamp, seq)) AS close FROM dated GROUP BY symbol, day),
     held AS (SELECT days.customerId, days.day, symbol, sum(moved) AS position, sum(moved * sharePrice) AS invested
              FROM days JOIN dated ON days.customerId = dated.customerId AND dated.day <= days.day GROUP BY ALL)
SELECT customerId, held.day, count(*) FILTER (position != 0) AS positions, sum(CAST(position AS DOUBLE) * close) AS marketValue,
       sum(invested) AS netInvested
FROM held ASOF JOIN closes ON held.symbol = closes.symbol AND held.day >= closes.day GROUP BY ALL"""
