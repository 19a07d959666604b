"""A keyed log read as a table: the latest value per key, where a null value deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def latest_by_key(log: DataFrame, key: str = "ticker_key", value: str = "tick",
                  order: tuple[str, ...] = ("log_time", "seq")) -> DataFrame:
    """Per non-null key, its last record in arrival order, with ``deleted`` set
    when that record's value is null (a tombstone).

    ``max`` of a struct that leads with the arrival columns picks the last
    record; partial aggregation keeps one row per key and task before the
    shuffle, so a hot key does not pile up in one task.
    """
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_value"))).alias("_last")
    return (log.where(F.col(key).isNotNull())
            .groupBy(key).agg(last)
            .select(key, F.col("_last._value").isNull().alias("deleted"),
                    F.col("_last._value").alias(value), F.col("_last.seq").alias("seq")))


def latest_ticks(ticks: DataFrame) -> DataFrame:
    """The latest-price table: key, price, symbol and seq of each live key."""
    return (latest_by_key(ticks)
            .where(~F.col("deleted"))
            .select("ticker_key", F.col("tick.price").alias("price"), F.col("tick.symbol").alias("symbol"), "seq"))


def tick_changes(latest: DataFrame) -> DataFrame:
    """Changelog rows of the latest-price table: deletes carry null price and symbol."""
    return latest.select("ticker_key", "deleted", F.col("tick.price").alias("price"),
                         F.col("tick.symbol").alias("symbol"))


def tick_stream_view(ticks: DataFrame) -> DataFrame:
    """Every tick record as an event, repeats, null keys and deletes included."""
    return ticks.select(F.lit("stream").alias("view"), "seq", "ticker_key",
                        F.col("tick.price").alias("price"), F.col("tick.symbol").alias("symbol"))


def price_range(ticks: DataFrame, order: tuple[str, ...] = ("log_time", "seq")) -> DataFrame:
    """Per non-null key, the first, last, lowest and highest price of its ticks
    in arrival order, and how many ticks carried a price.

    A null tick ends a key's current value but not its price history, so it
    is skipped here rather than clearing the key. All five figures are
    aggregated map-side before the shuffle, so a busy key costs one partial
    row per input partition.
    """
    price = F.col("tick.price")
    arrival = F.struct(*[F.col(c) for c in order])
    return (ticks.where(F.col("ticker_key").isNotNull() & price.isNotNull())
            .groupBy("ticker_key")
            .agg(F.min_by(price, arrival).alias("firstPrice"), F.max_by(price, arrival).alias("lastPrice"),
                 F.min(price).alias("lowPrice"), F.max(price).alias("highPrice"),
                 F.count(F.lit(1)).alias("ticks")))
