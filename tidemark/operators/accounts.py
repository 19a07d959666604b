"""Trading accounts over time: profit on closed lots, and what holdings were worth day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.dates import utc_day
from tidemark.operators.joins import with_last_known
from tidemark.operators.rewards import running_total_by_key


def numbered_shares(trades: DataFrame, chunks: int | None = None) -> DataFrame:
    """Number the shares an account bought of a symbol in order of trade time, then ``seq``, and the shares it sold likewise.

    A trade has the shares after ``start`` up to ``end``. Trades without an
    account, symbol or side, and those of no or negative shares, are left out.
    Arrival time stands in for a missing trade time.
    """
    counted = trades.where(F.col("customerId").isNotNull() & F.col("symbol").isNotNull() & F.col("purchase").isNotNull() & (F.col("shares") > 0))
    made = counted.select(F.struct("customerId", "symbol", "purchase").alias("side"), F.coalesce("transactionTimestamp", "log_time").alias("time"),
                          "seq", F.col("shares").cast("long").alias("shares"), "sharePrice")
    return (running_total_by_key(made, "side", "shares", ("time", "seq"), out="end", chunks=chunks)
            .select(F.struct("side.customerId", "side.symbol").alias("account"), F.col("side.purchase").alias("purchase"),
                    "seq", "time", "sharePrice", (F.col("end") - F.col("shares")).alias("start"), "end"))


def closed_lots(numbered: DataFrame, ranges: int | None = None) -> DataFrame:
    """A row for each buy and sell that have shares of the same numbers, oldest shares first, with the profit made on them.

    ``numbered`` (:func:`numbered_shares`) is read several times, so it should
    be a written table. Where a buy and a sell overlap, one of them starts
    within the other. So each trade only looks up the last trade of the other
    side that starts before it, and no account is joined with itself.
    """
    trade = F.struct("seq", "time", "sharePrice", "start", "end")

    def side(bought: bool, name: str) -> DataFrame:
        return numbered.where(F.col("purchase") == bought).select("account", "start", "seq", trade.alias(name))

    buys, sells = side(True, "buy"), side(False, "sell")
    from_sells = with_last_known(sells.drop("seq"), buys, "account", "start", "buy", ranges=ranges)
    from_buys = with_last_known(buys.drop("seq"), sells, "account", "start", "sell", ranges=ranges)
    # Trades that start together have met from the sell's side.
    met = from_sells.unionByName(from_buys.where(F.col("sell.start") < F.col("buy.start")))
    shares = F.least("buy.end", "sell.end") - F.greatest("buy.start", "sell.start")
    return met.where(F.col("buy").isNotNull() & (shares > 0)).select(
        "account.customerId", "account.symbol", F.col("buy.seq").alias("buySeq"), F.col("sell.seq").alias("sellSeq"), shares.alias("shares"),
        F.col("buy.sharePrice").alias("buyPrice"), F.col("sell.sharePrice").alias("sellPrice"),
        (shares * (F.col("sell.sharePrice") - F.col("buy.sharePrice"))).alias("profit"), F.greatest("buy.time", "sell.time").alias("closedAt"))


def value_history(trades: DataFrame) -> DataFrame:
    """Positions, their value at closing prices and the net money invested, for every account and day since its first trade.

    Trades without a symbol or time are left out; those without an account
    still set prices. Trades are summed by account, symbol and day first, so
    what follows grows with these, however often an account or symbol trades.
    """
    dated = trades.where(F.col("symbol").isNotNull() & F.col("transactionTimestamp").isNotNull()).withColumn("day", utc_day("transactionTimestamp"))
    last_day = F.lit(dated.agg(F.max("day")).first()[0]).cast("date")

    def until_next(*keys: str) -> Column:
        """The days from a row's own to the one before the next row of the same keys."""
        following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
        return F.sequence("day", F.coalesce(F.date_sub(following, 1), last_day))

    def so_far(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys).orderBy("day"))

    price = F.max(F.struct("transactionTimestamp", "seq", "sharePrice"))["sharePrice"]
    closes = (dated.groupBy("symbol", "day").agg(price.alias("close"))
              .select("symbol", "close", until_next("symbol").alias("days")).withColumn("day", F.explode("days")).drop("days"))
    shares = F.when(F.col("purchase"), F.col("shares")).when(~F.col("purchase"), -F.col("shares")).otherwise(0).cast("long")
    moves = (dated.where(F.col("customerId").isNotNull()).groupBy("customerId", "symbol", "day")
             .agg(F.sum(shares).alias("moved"), F.sum(shares * F.col("sharePrice")).alias("paid")))
    held = (moves.select("customerId", "symbol", so_far("moved", "customerId", "symbol").alias("position"),
                         until_next("customerId", "symbol").alias("days"))
            .where("position != 0").select("customerId", "symbol", "position", F.explode("days").alias("day"))
            .join(closes, ["symbol", "day"])
            .select("customerId", "day", F.lit(1).alias("positions"), (F.col("position") * F.col("close")).alias("marketValue"),
                    F.lit(0.0).alias("netInvested")))
    invested = (moves.groupBy("customerId", "day").agg(F.sum("paid").alias("paid"))
                .select("customerId", so_far("paid", "customerId").alias("netInvested"), until_next("customerId").alias("days"))
                .select("customerId", F.explode("days").alias("day"), F.lit(0).alias("positions"), F.lit(0.0).alias("marketValue"), "netInvested"))
    return held.unionByName(invested).groupBy("customerId", "day").agg(*(F.sum(c).alias(c) for c in ("positions", "marketValue", "netInvested")))
