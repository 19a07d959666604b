"""Tables that a stream keeps current: price bars, positions and daily store sales.

Each micro-batch handles the records it has not seen before, sums them up and
writes the sums as changes (:mod:`tidemark.sources.changes`). What a batch
reads and writes follows its own records, not the length of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.rewards import purchase_total
from tidemark.operators import market
from tidemark.schemas import BARS, DAILY_SALES, POSITIONS, PURCHASE, VISITS
from tidemark.session import session_time_zone
from tidemark.sources.changes import DAY, HOUR, ChangeTable, SeenRecords, key_part, time_part
from tidemark.sources.codec import STATUS_BAD, STATUS_RECORD, decode_payloads
from tidemark.streaming.common import start_writer, state_path, write_batch

POSITION_PARTS = 64


def bars_table(spark: SparkSession, root: str) -> ChangeTable:
    """Price bars by day; a late trade adds to its own day alone."""
    return ChangeTable(spark, f"{root}/bars", BARS, lambda rows: market.merged_bars(rows, "part"))


def start_price_bars(trades: DataFrame, root: str, checkpoint: str, minutes: int = 60, trigger: dict | None = None,
                     seen_by: int = HOUR) -> StreamingQuery:
    """Keep price bars of ``minutes`` current; read them with ``price_bars(bars_table(...).read())``.

    Seen record numbers are kept by hour of log time; ``seen_by`` can widen
    that where a micro-batch covers days, as when an old log is replayed.
    """
    table, seen = bars_table(trades.sparkSession, root), SeenRecords(trades.sparkSession, state_path(checkpoint, "seen"), width=seen_by)

    def step(batch: DataFrame, batch_id: int) -> None:
        new = seen.new(batch, batch_id).persist()
        try:
            table.write(batch_id, market.bar_parts(new, minutes).withColumn("part", time_part("barStart", DAY)))
            seen.remember(new, batch_id)
        finally:
            new.unpersist()

    return start_writer(trades.writeStream.foreachBatch(step), checkpoint, trigger, "price_bars")


def positions_table(spark: SparkSession, root: str) -> ChangeTable:
    return ChangeTable(spark, f"{root}/positions", POSITIONS, lambda rows: market.merged_positions(rows, "part"))


def start_positions(trades: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, seen_by: int = HOUR) -> StreamingQuery:
    """Keep what each account holds of each symbol, and what it paid and received, current."""
    table, seen = positions_table(trades.sparkSession, root), SeenRecords(trades.sparkSession, state_path(checkpoint, "seen"), width=seen_by)

    def step(batch: DataFrame, batch_id: int) -> None:
        new = seen.new(batch, batch_id).persist()
        try:
            table.write(batch_id, market.positions(new).withColumn("part", key_part(POSITION_PARTS, "customerId")))
            seen.remember(new, batch_id)
        finally:
            new.unpersist()

    return start_writer(trades.writeStream.foreachBatch(step), checkpoint, trigger, "positions")


def _merged_visits(rows: DataFrame) -> DataFrame:
    return rows.groupBy("saleDate", "storeId", "customerId", "part").agg(*(F.sum(c).alias(c) for c in ("purchases", "units", "revenue")))


def daily_sales_table(spark: SparkSession, root: str) -> ChangeTable:
    """Sales by day and store; a batch replaces the days that it changes."""
    return ChangeTable(spark, f"{root}/sales", DAILY_SALES, lambda rows: rows)


def start_daily_sales(feed: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each store's daily sales current from the raw purchase log.

    A record sent again has the same bytes, wherever it stands in the log, and
    counts once: digests of all records are kept by day of purchase. Sums are
    kept for each customer, store and day, so that the number of customers
    stays right when purchases arrive late. Undecodable records go to
    ``root/quarantine``.
    """
    spark = feed.sparkSession
    seen = SeenRecords(spark, state_path(checkpoint, "seen"), record="digest", time="purchaseDate", width=DAY)
    visits = ChangeTable(spark, f"{root}/visits", VISITS, _merged_visits)
    sales = daily_sales_table(spark, root)
    position = ("log_partition", "log_offset")

    def step(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_payloads(batch, PURCHASE, keep=position, session_tz=session_time_zone(spark)).persist()
        dated = decoded.where((F.col("status") == STATUS_RECORD) & F.col("purchaseDate").isNotNull())
        new = seen.new(dated.select("purchaseDate", "storeId", "customerId", "quantity", "price",
                                    F.unhex(F.sha2("payload", 256)).alias("digest")), batch_id).persist()
        try:
            write_batch(decoded.where(F.col("status") == STATUS_BAD).select(*position, "payload", "reason"), f"{root}/quarantine", batch_id)
            date = F.date_from_unix_date(F.col("part").cast("int"))
            changed = visits.write(batch_id, new.groupBy(date.alias("saleDate"), "storeId", "customerId", "part").agg(
                F.count("*").alias("purchases"), F.sum(F.col("quantity").cast("long")).alias("units"), F.sum(purchase_total()).alias("revenue")))
            sales.write(batch_id, visits.read(changed).groupBy("saleDate", "storeId", "part").agg(
                F.sum("purchases").alias("purchases"), F.count("customerId").alias("customers"), F.sum("units").alias("units"),
                F.sum("revenue").alias("revenue")), replace=True)
            seen.remember(new, batch_id)
        finally:
            new.unpersist()
            decoded.unpersist()

    return start_writer(feed.writeStream.foreachBatch(step), checkpoint, trigger, "daily_sales")
