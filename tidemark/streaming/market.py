"""Share volume and leaderboards kept current on a live trade stream.

Totals per symbol are kept as change files (:mod:`tidemark.sources.changes`),
so a micro-batch reads and writes only the parts of the table that its own
trades touch. Rankings need every symbol of an industry; only industries that
changed are ranked again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import market
from tidemark.schemas import SHARE_VOLUME, VOLUME_PARTS as VOLUME_ROWS
from tidemark.sources.changes import HOUR, ChangeTable, SeenRecords, key_part
from tidemark.streaming.common import batch_path, start_writer, state_path, write_batch

DEFAULT_FLUSH = {"processingTime": "10 seconds"}
PARTS = 16


def volume_table(spark: SparkSession, root: str) -> ChangeTable:
    """Shares traded and first trade of each symbol, in parts by a hash of the symbol."""
    return ChangeTable(spark, root, VOLUME_ROWS, lambda rows: rows.groupBy("symbol", "part").agg(
        F.sum("shares").alias("shares"), F.min("first").alias("first")))


def volumes(rows: DataFrame) -> DataFrame:
    """Merged rows of the table as share volumes: symbol, shares and the industry of the first trade."""
    return rows.select("symbol", "shares", "first.industry")


def _start(trades: DataFrame, table_dir: str, changes_dir: str, checkpoint: str, trigger: dict | None, name: str, dedup: bool,
           seen_by: int, publish: Callable[[ChangeTable, int, DataFrame], None] | None = None) -> StreamingQuery:
    """Add each micro-batch to the volume table, write the totals it changed to ``changes_dir/batch_id=N`` and hand them to ``publish``."""
    spark = trades.sparkSession
    table, seen = volume_table(spark, table_dir), SeenRecords(spark, state_path(checkpoint, "seen"), width=seen_by)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "log_time", "symbol", "shares", "industry")
        new = (seen.new(rows, batch_id) if dedup else rows).persist()
        try:
            added = new.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
                F.sum(F.col("shares").cast("long")).alias("shares"), F.min(F.struct("log_time", "seq", "industry")).alias("first"))
            parts = table.write(batch_id, added.withColumn("part", key_part(PARTS, "symbol")))
            changed = volumes(table.read(parts)).join(new.select("symbol").distinct(), "symbol", "left_semi")
            write_batch(changed, changes_dir, batch_id)
            if publish and parts:
                publish(table, batch_id, spark.read.schema(SHARE_VOLUME).parquet(batch_path(changes_dir, batch_id)))
            if dedup:
                seen.remember(new, batch_id)
        finally:
            new.unpersist()

    return start_writer(trades.writeStream.foreachBatch(step), checkpoint, trigger, name)


def start_share_volume_changes(trades: DataFrame, changes_dir: str, checkpoint: str, trigger: dict | None = DEFAULT_FLUSH,
                               dedup: bool = True, seen_by: int = HOUR) -> StreamingQuery:
    """Emit each flush's changed per-symbol totals to ``changes_dir/batch_id=N``.

    The flush interval is the trigger (10 seconds by default): updates to a
    symbol between flushes collapse into its latest total. ``seen_by``: see
    :func:`~tidemark.streaming.tables.start_price_bars`.
    """
    return _start(trades, state_path(checkpoint, "volume"), changes_dir, checkpoint, trigger, "share_volume_changes", dedup, seen_by)


def start_share_volume_upsert(trades: DataFrame, table_dir: str, changes_dir: str, checkpoint: str, trigger: dict | None = DEFAULT_FLUSH,
                              dedup: bool = True, seen_by: int = HOUR) -> StreamingQuery:
    """Merge each micro-batch into a stored per-symbol volume table; read it with ``volumes(volume_table(...).read())``."""
    return _start(trades, table_dir, changes_dir, checkpoint, trigger, "share_volume_upsert", dedup, seen_by)


def rerank_changed(table: ChangeTable, batch_id: int, changed: DataFrame, n: int) -> DataFrame:
    """Fresh top-``n`` rows of every industry that the ``changed`` totals of a micro-batch touch.

    An industry is touched when a changed symbol is in it now or was in it
    before, so a symbol moving between industries updates both. An industry
    left without symbols gets one row with rank 0 and no symbol, which
    replaces its earlier ranking.
    """
    before = volumes(table.read(before=batch_id)).join(changed.select("symbol"), "symbol", "left_semi")
    touched = changed.select("industry").unionByName(before.select("industry")).where(F.col("industry").isNotNull()).distinct()
    ranked = market.top_n_by_industry(volumes(table.read()).join(touched, "industry", "left_semi"), n)
    return (touched.join(ranked, "industry", "left").withColumn("rank", F.coalesce("rank", F.lit(0)))
            .select("industry", "rank", "symbol", "shares"))


def start_top_symbols(trades: DataFrame, rankings_dir: str, table_dir: str, changes_dir: str, checkpoint: str,
                      n: int = market.DEFAULT_TOP_N, trigger: dict | None = DEFAULT_FLUSH,
                      dedup: bool = True, seen_by: int = HOUR) -> StreamingQuery:
    """Publish the fresh top-``n`` of each changed industry to ``rankings_dir/batch_id=N``.

    The newest published rows of each industry are its current ranking: a
    symbol appears once, and a symbol pushed out re-enters as soon as its
    total qualifies.
    """
    def publish(table: ChangeTable, batch_id: int, changed: DataFrame) -> None:
        write_batch(rerank_changed(table, batch_id, changed, n), rankings_dir, batch_id)

    return _start(trades, table_dir, changes_dir, checkpoint, trigger, "top_symbols", dedup, seen_by, publish)


def start_leaderboard(trades: DataFrame, published_dir: str, lines_dir: str, table_dir: str, changes_dir: str,
                      checkpoint: str,
                      n: int = market.DEFAULT_TOP_N, trigger: dict | None = DEFAULT_FLUSH) -> StreamingQuery:
    """Publish each changed industry's leaderboard text at every commit.

    Rows go to ``published_dir/batch_id=N`` (industry, leaderboard) and a
    readable log line per leaderboard to ``lines_dir/batch_id=N``. Every
    decoded trade counts (no de-duplication: the producer's re-sends are
    separate records).
    """
    def publish(table: ChangeTable, batch_id: int, changed: DataFrame) -> None:
        texts = market.leaderboard_text(rerank_changed(table, batch_id, changed, n)).persist()
        try:
            write_batch(texts, published_dir, batch_id)
            lines = texts.select(F.concat(F.lit("[stock-volume-by-company]: "), F.col("industry"), F.lit(", "),
                                          F.col("leaderboard")).alias("value"))
            write_batch(lines, lines_dir, batch_id, fmt="text")
        finally:
            texts.unpersist()

    return _start(trades, table_dir, changes_dir, checkpoint, trigger, "stock_leaderboard", False, HOUR, publish)


def newest_per_group(published: DataFrame, group: str, order: str = "batch_id") -> DataFrame:
    """Rows of each group's newest micro-batch; groups that it left empty have none."""
    newest = published.groupBy(group).agg(F.max(order).alias("_newest"))
    return (published.join(newest, [group])
            .where(F.col(order) == F.col("_newest")).drop("_newest", order))
