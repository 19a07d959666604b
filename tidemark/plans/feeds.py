"""Jobs over the raw JSON logs ``purchase_feed`` and ``trade_feed``.

Feeds are not de-duplicated: a payload the producer sent again sits at a new
offset with a new ``seq`` and counts as its own record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.schemas import PURCHASE, PURCHASE_COLUMNS, TRADE, TRADE_COLUMNS
from tidemark.session import session_time_zone
from tidemark.sources import log
from tidemark.sources.codec import decode_payloads, split_decoded
from tidemark.tables import read_table

FEED_POSITION = ("seq", "log_partition", "log_offset", "log_time")


def decode_feed(spark: SparkSession, feed: DataFrame, record) -> DataFrame:
    return decode_payloads(feed, record, keep=FEED_POSITION, session_tz=session_time_zone(spark))


def purchase_json_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase feed row with its decode status and typed fields."""
    decoded = decode_feed(spark, read_table(spark, base, "purchase_feed"), PURCHASE)
    return decoded.select("seq", "status", "customerId", "firstName", "lastName", "creditCardNumber",
                          "itemPurchased", "department", "employeeId", "quantity", "price", "purchaseDate",
                          "zipCode", "storeId")


def _quarantine(spark: SparkSession, base: str, table: str, record) -> DataFrame:
    _, bad = split_decoded(decode_feed(spark, read_table(spark, base, table), record))
    return bad.select("seq", "log_partition", "log_offset", "payload")


def purchase_feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Raw purchase log records whose payload cannot be decoded, kept as raw bytes for replay."""
    return _quarantine(spark, base, "purchase_feed", PURCHASE)


def trade_feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Raw trade log records whose payload cannot be decoded, kept as raw bytes for replay."""
    return _quarantine(spark, base, "trade_feed", TRADE)


def decoded_purchases(spark: SparkSession, feed: DataFrame) -> DataFrame:
    good, _ = split_decoded(decode_feed(spark, feed, PURCHASE))
    return good.select(*FEED_POSITION, *PURCHASE_COLUMNS)


def decoded_trades(spark: SparkSession, feed: DataFrame) -> DataFrame:
    good, _ = split_decoded(decode_feed(spark, feed, TRADE))
    return good.select(*FEED_POSITION, *TRADE_COLUMNS)


def feed_quarantine_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Bad payloads of both raw logs counted by reason, to see what producers get wrong."""
    counts = []
    for table, record in (("purchase_feed", PURCHASE), ("trade_feed", TRADE)):
        _, bad = split_decoded(decode_feed(spark, read_table(spark, base, table), record))
        counts.append(bad.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))
                      .select(F.lit(table).alias("feed"), "reason", "records"))
    return counts[0].unionByName(counts[1])


def log_replay_from_offset(spark: SparkSession, base: str,
                           starts: Mapping[int, int | str] | None = None) -> DataFrame:
    """Purchase log rows from chosen start offsets per partition (all from the start by default)."""
    return log.read_from_offsets(read_table(spark, base, "purchase_feed"), starts)


# Reference SQL (DuckDB): with no start offsets every row is read.
LOG_REPLAY_FROM_OFFSET_SQL = "SELECT seq, log_partition, log_offset, payload FROM purchase_feed"
