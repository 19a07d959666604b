"""Share volume, roll-ups and per-industry rankings of stock trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_TOP_N = 5
ARRIVAL = ("log_time", "seq")


def arrival_order(*cols: str) -> F.Column:
    """Sort key of arrival order: log time, then record number."""
    return F.struct(*[F.col(c) for c in (cols or ARRIVAL)])


def share_volume_rows(trades: DataFrame) -> DataFrame:
    """Narrow each trade to its share volume record (buys and sells alike)."""
    return trades.select("seq", "symbol", "shares", "industry")


def share_volume_by_symbol(trades: DataFrame) -> DataFrame:
    """Total shares per symbol (64-bit) with the industry of its first trade in arrival order.

    Map-side partial aggregation reduces every input partition to one row per
    symbol before the shuffle, so a symbol with a large share of all trades
    costs no more than any other.
    """
    return (trades.where(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.sum(F.col("shares").cast("bigint")).alias("shares"),
                 F.min_by("industry", arrival_order()).alias("industry")))


def trade_rollup(trades: DataFrame, key: str = "symbol") -> DataFrame:
    """Roll trades up per ``key``: shares summed, every other field from the first trade."""
    rest = [c for c in ("symbol", "sector", "industry", "sharePrice", "customerId",
                        "transactionTimestamp", "purchase") if c != key and c in trades.columns]
    first = F.min_by(F.struct(*rest), arrival_order()).alias("_first")
    return (trades.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum(F.col("shares").cast("bigint")).alias("shares"), first)
            .select(key, "shares", *[F.col(f"_first.{c}").alias(c) for c in rest]))


def top_n_by_industry(volumes: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` symbols with most shares per industry, ranked from 1, ties by symbol.

    ``row_number`` under a ``<= n`` filter plans a partial group limit before
    the shuffle, so each task forwards at most ``n`` rows per industry.
    """
    ranking = Window.partitionBy("industry").orderBy(F.col("shares").desc(), F.col("symbol").asc())
    return (volumes.where(F.col("industry").isNotNull())
            .withColumn("rank", F.row_number().over(ranking))
            .where(F.col("rank") <= n)
            .select("industry", "rank", "symbol", "shares"))


def leaderboard_line(rank: F.Column, symbol: F.Column, shares: F.Column) -> F.Column:
    """One leaderboard entry: line feed, rank, ')', symbol, ':', shares with US separators, line feed."""
    return F.concat(F.lit("\n"), rank.cast("string"), F.lit(")"), symbol, F.lit(":"),
                    F.format_number(shares, 0), F.lit("\n"))


def daily_top_n(trades: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` symbols with most shares per industry at the end of each arrival day, over all trades so far.

    Trades are summed per symbol and day first; a symbol's total then stands
    until the next day it is traded, so work after that grows with symbols
    and days, not with trades.
    """
    known = trades.where(F.col("symbol").isNotNull())
    day = F.to_date("log_time")
    industry = share_volume_by_symbol(known).select("symbol", "industry")
    last = F.lit(known.agg(F.max(day)).first()[0]).cast("date")
    by_day = Window.partitionBy("symbol").orderBy("day")
    totals = (known.groupBy("symbol", day.alias("day")).agg(F.sum(F.col("shares").cast("bigint")).alias("_sold"))
              .select("symbol", "day", F.sum("_sold").over(by_day).alias("shares"), F.lead("day").over(by_day).alias("_next")))
    standing = F.sequence("day", F.coalesce(F.date_sub("_next", 1), last))
    held = totals.select("symbol", "shares", F.explode(standing).alias("day")).join(industry, "symbol")
    ranking = Window.partitionBy("industry", "day").orderBy(F.col("shares").desc(), F.col("symbol").asc())
    return (held.where(F.col("industry").isNotNull()).withColumn("rank", F.row_number().over(ranking))
            .where(F.col("rank") <= n).select("day", "industry", "rank", "symbol", "shares"))


def leaderboard_text(rankings: DataFrame) -> DataFrame:
    """One leaderboard text per industry from its ranked rows (at most n per industry)."""
    entries = F.sort_array(F.collect_list(F.struct(
        F.col("rank"), leaderboard_line(F.col("rank"), F.col("symbol"), F.col("shares")).alias("line"))))
    return (rankings.groupBy("industry")
            .agg(entries.alias("_entries"))
            .select("industry", F.array_join(F.transform("_entries", lambda e: e["line"]), "")
                    .alias("leaderboard")))


def symbol_industry_conflicts(trades: DataFrame) -> DataFrame:
    """Symbols traded under more than one non-null industry.

    Volume is attributed to the industry of a symbol's first trade, so these
    are the symbols whose later trades name another industry. Distinct
    industries are reduced per (symbol, industry) first, so a busy symbol
    never sends all its trades to one task.
    """
    per_industry = (trades.where(F.col("symbol").isNotNull() & F.col("industry").isNotNull())
                    .groupBy("symbol", "industry").agg(F.count(F.lit(1)).alias("trades")))
    return (per_industry.groupBy("symbol")
            .agg(F.sort_array(F.collect_list("industry")).alias("industries"), F.sum("trades").alias("trades"))
            .where(F.size("industries") > 1))


def share_volume_by_side(trades: DataFrame) -> DataFrame:
    """Shares bought, sold and traded without a side flag per symbol, and its trade count.

    The three share figures add up to the symbol's share volume, which counts
    both sides alike. Aggregated map-side before the shuffle, as the share
    volume is.
    """
    shares = F.col("shares").cast("bigint")
    side = F.col("purchase")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, shares)), F.lit(0).cast("bigint"))

    return (trades.where(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(total(side).alias("sharesBought"), total(~side).alias("sharesSold"),
                 total(side.isNull()).alias("sharesUnflagged"), F.count(F.lit(1)).alias("trades")))


def industry_share_volume(volumes: DataFrame) -> DataFrame:
    """Shares and symbol count per industry, each symbol in its first trade's industry."""
    return (volumes.where(F.col("industry").isNotNull())
            .groupBy("industry")
            .agg(F.sum("shares").alias("shares"), F.count(F.lit(1)).alias("symbols")))


def ranking_churn(rankings: DataFrame, order: str = "batch_id") -> DataFrame:
    """How each industry's published ranking changed from one publication to the next.

    ``rankings`` holds the rows a live ranking job published: ``order`` (the
    commit), industry, rank and symbol. Per industry: ``publications`` counts
    its commits, ``memberChanges`` the publications whose set of symbols
    differs from the one before (a re-ordering or a new total alone is not a
    change), and ``entries`` the symbols that joined the ranking, counting the
    first publication's members. A publication's members are at most n
    symbols, and the comparison runs over commits, not trades, so its input
    grows with the number of commits.
    """
    members = (rankings.groupBy("industry", order)
               .agg(F.array_sort(F.collect_set("symbol")).alias("members")))
    before = F.lag("members").over(Window.partitionBy("industry").orderBy(order))
    steps = (members.withColumn("_before", before)
             .withColumn("_entered", F.when(F.col("_before").isNull(), F.col("members"))
                         .otherwise(F.array_except("members", "_before"))))
    changed = F.col("_before").isNotNull() & (F.col("members") != F.col("_before"))
    return (steps.groupBy("industry")
            .agg(F.count(F.lit(1)).alias("publications"),
                 F.count(F.when(changed, True)).alias("memberChanges"),
                 F.sum(F.size("_entered")).cast("bigint").alias("entries")))


def bar_parts(trades: DataFrame, minutes: int = 60) -> DataFrame:
    """Price bars of the given trades alone, in a form that :func:`merged_bars` adds up.

    Trades without a symbol or time are left out. ``barStart`` is a multiple
    of the bar's length since 1970.
    """
    length = F.lit(minutes * 60_000_000)
    dated = trades.where(F.col("symbol").isNotNull() & F.col("transactionTimestamp").isNotNull())
    start = F.timestamp_micros(F.floor(F.unix_micros("transactionTimestamp") / length) * length)
    at = F.struct(F.col("transactionTimestamp").alias("time"), "seq", F.col("sharePrice").alias("price"))
    return dated.groupBy("symbol", start.alias("barStart")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max("sharePrice").alias("high"), F.min("sharePrice").alias("low"),
        F.sum(F.col("shares").cast("long")).alias("volume"), F.count("*").alias("trades"),
        F.sum(F.col("shares") * F.col("sharePrice")).alias("amount"))


def merged_bars(parts: DataFrame, *keys: str) -> DataFrame:
    """Bars of all trades from bars of some of them."""
    return parts.groupBy("symbol", "barStart", *keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        *(F.sum(c).alias(c) for c in ("volume", "trades", "amount")))


def price_bars(bars: DataFrame) -> DataFrame:
    """Merged bars as charts read them: open, high, low and close, volume, trades and average price."""
    return bars.select("symbol", "barStart", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
                       "volume", "trades", F.when(F.col("volume") != 0, F.col("amount") / F.col("volume")).alias("averagePrice"))


def positions(trades: DataFrame) -> DataFrame:
    """Shares held and money paid and received by account and symbol; trades without either are left out."""
    bought = F.col("purchase")
    amount = F.col("shares") * F.col("sharePrice")
    return trades.where(F.col("customerId").isNotNull() & F.col("symbol").isNotNull()).groupBy("customerId", "symbol").agg(
        F.sum(F.when(bought, F.col("shares")).otherwise(-F.col("shares")).cast("long")).alias("position"),
        F.sum(F.when(bought, amount).otherwise(0.0)).alias("boughtAmount"),
        F.sum(F.when(bought, 0.0).otherwise(amount)).alias("soldAmount"))


def merged_positions(parts: DataFrame, *keys: str) -> DataFrame:
    """Positions from all trades, given those from some of them."""
    return parts.groupBy("customerId", "symbol", *keys).agg(*(F.sum(c).alias(c) for c in ("position", "boughtAmount", "soldAmount")))


def valued_positions(held: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions at the latest price of their symbol, with the profit made so far; null where the symbol has no price."""
    latest = prices.select(F.col("ticker_key").alias("symbol"), F.col("price").alias("tickPrice"))
    value = F.col("position") * F.col("tickPrice")
    return held.join(latest, "symbol", "left").select(
        "customerId", "symbol", "position", "boughtAmount", "soldAmount", "tickPrice", value.alias("marketValue"),
        (value + F.col("soldAmount") - F.col("boughtAmount")).alias("profit"))
