"""The tick log as a live event stream and as a live latest-value table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import labelled_line
from tidemark.operators import ticks as tick_ops
from tidemark.schemas import TICKS_TABLE
from tidemark.sources.changes import ChangeTable, key_part
from tidemark.streaming.common import start_writer, write_batch

PRICE_PARTS = 16
DEFAULT_FLUSH = {"processingTime": "15 seconds"}
STREAM_LABEL = "Stocks-KStream"
TABLE_LABEL = "Stocks-KTable"


def latest_tick_updates(ticks: DataFrame) -> DataFrame:
    """Newest record per ticker key as a streaming aggregation (emit in ``update`` mode).

    The state holds one row per key and never expires; a null tick is kept as
    a delete so that a later micro-batch can still remove the key.
    """
    return tick_ops.latest_by_key(ticks.select("seq", "log_time", "ticker_key", "tick"))


def changelog_rows(updates: DataFrame) -> DataFrame:
    return updates.select("ticker_key", "deleted", F.col("tick.price").alias("price"),
                          F.col("tick.symbol").alias("symbol"), "seq")


def start_tick_changelog(ticks: DataFrame, changes_dir: str, checkpoint: str,
                         trigger: dict | None = DEFAULT_FLUSH, lines_dir: str | None = None) -> StreamingQuery:
    """Emit, per flush, each changed key's newest value or a delete, to ``changes_dir/batch_id=N``.

    With ``lines_dir`` each change is also printed as ``[Stocks-KTable]: key, value``.
    """
    def flush(batch: DataFrame, batch_id: int) -> None:
        rows = changelog_rows(batch).persist()
        try:
            write_batch(rows, changes_dir, batch_id)
            if lines_dir:
                value = F.when(~F.col("deleted"), F.to_json(F.struct("price", "symbol")))
                write_batch(rows.select(labelled_line(TABLE_LABEL, F.col("ticker_key"), value).alias("value")),
                            lines_dir, batch_id, fmt="text")
        finally:
            rows.unpersist()

    writer = latest_tick_updates(ticks).writeStream.outputMode("update").foreachBatch(flush)
    return start_writer(writer, checkpoint, trigger, "tick_changelog")


def _newest_ticks(rows: DataFrame) -> DataFrame:
    newest = F.max(F.struct("log_time", "seq", "tick")).alias("_newest")
    return rows.groupBy("ticker_key", "part").agg(newest).select("ticker_key", "_newest.*", "part")


def latest_prices_table(spark: SparkSession, root: str) -> ChangeTable:
    """The newest tick of every key, deletes included, in parts by a hash of the key."""
    return ChangeTable(spark, root, TICKS_TABLE, _newest_ticks)


def live_prices(table: ChangeTable) -> DataFrame:
    """Key, price, symbol and record number of every key that is not deleted."""
    return table.read().where("tick is not null").select("ticker_key", "tick.price", "tick.symbol", "seq")


def start_latest_upsert(ticks: DataFrame, table_dir: str, checkpoint: str,
                        trigger: dict | None = DEFAULT_FLUSH) -> StreamingQuery:
    """Write each micro-batch's newest ticks to a stored latest-price table; read it with :func:`live_prices`.

    A tick that arrives after a newer one of its key changes nothing, and a
    key's null tick stays in the table, so that no older price comes back.
    """
    table = latest_prices_table(ticks.sparkSession, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("ticker_key").isNotNull()).withColumn("part", key_part(PRICE_PARTS, "ticker_key"))
        rows = _newest_ticks(keyed).persist()
        try:
            table.write(batch_id, rows)
        finally:
            rows.unpersist()

    return start_writer(ticks.writeStream.foreachBatch(merge), checkpoint, trigger, "latest_ticks_upsert")


def start_tick_events(ticks: DataFrame, events_dir: str, lines_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Every tick record as an event, printed as ``[Stocks-KStream]: key, value``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = tick_ops.tick_stream_view(batch).persist()
        try:
            write_batch(rows, events_dir, batch_id)
            value = F.when(F.col("price").isNotNull() | F.col("symbol").isNotNull(),
                           F.to_json(F.struct("price", "symbol")))
            write_batch(rows.select(labelled_line(STREAM_LABEL, F.col("ticker_key"), value).alias("value")),
                        lines_dir, batch_id, fmt="text")
        finally:
            rows.unpersist()

    return start_writer(ticks.writeStream.foreachBatch(write), checkpoint, trigger, "tick_events")
