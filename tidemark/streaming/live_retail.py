"""The retail job on a live source: it publishes keyed records to the output topics until it is stopped.

Records are known by log partition and offset. Each purchase with a card is
masked and published as JSON: to the topic of its department's route, to
``patterns``, to ``rewards`` and, if it is dated and its unit price is over a
threshold, to ``purchases`` under its purchase time. Purchases of the watched
employee also go to an audit table. Undecodable records, purchases without a
card and undated ones over the threshold are kept aside with their raw bytes.

A micro-batch makes all its records in one pass and writes them to a folder of
its own, so that a batch repeated after a failure replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import epoch_millis, format_wire_date, long_key_bytes
from tidemark.operators import retail
from tidemark.schemas import PURCHASE, PURCHASE_COLUMNS
from tidemark.session import session_time_zone
from tidemark.sources.codec import STATUS_BAD, STATUS_RECORD, decode_payloads
from tidemark.sources.log import write_kafka
from tidemark.streaming.common import start_writer, write_batch

POSITION = ("log_partition", "log_offset")
DEFAULT_FLUSH = "10 seconds"


def _json(fields: list[Column]) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def published_records(decoded: DataFrame, threshold: float = retail.DEFAULT_PRICE_THRESHOLD) -> DataFrame:
    """All records that decoded purchases publish: their position, ``topic``, ``recordKey`` and ``recordValue``."""
    zone = session_time_zone(decoded.sparkSession)
    carded = decoded.where((F.col("status") == STATUS_RECORD) & F.col("creditCardNumber").isNotNull())
    masked = retail.mask_purchases(carded).withColumns({
        "_millis": epoch_millis("purchaseDate"), "_priced": retail.price_above(threshold) & F.col("purchaseDate").isNotNull(),
        "_rewards": _json(retail.reward_fields("customerId")), "purchaseDate": format_wire_date("purchaseDate", zone)})
    whole = masked.withColumns({"_purchase": _json([F.col(c) for c in PURCHASE_COLUMNS]), "_pattern": _json(retail.pattern_fields())})

    def record(topic: Column, key: Column, value: str) -> Column:
        return F.struct(topic.alias("topic"), key.alias("recordKey"), F.encode(F.col(value), "UTF-8").alias("recordValue"))

    key, route = F.col("msg_key"), retail.route_of()
    return whole.select(*POSITION, F.inline(F.array_compact(F.array(
        F.when(route.isNotNull(), record(route, key, "_purchase")),
        record(F.lit("patterns"), key, "_pattern"),
        record(F.lit("rewards"), key, "_rewards"),
        F.when(F.col("_priced"), record(F.lit("purchases"), long_key_bytes("_millis"), "_purchase"))))))


def rejected_records(decoded: DataFrame, threshold: float = retail.DEFAULT_PRICE_THRESHOLD) -> DataFrame:
    """Records that cannot be published in full, with their raw bytes and why."""
    reason = (F.when(F.col("status") == STATUS_BAD, F.col("reason"))
              .when(F.col("status") != STATUS_RECORD, F.lit(None))
              .when(F.col("creditCardNumber").isNull(), F.lit("no_card"))
              .when(retail.price_above(threshold) & F.col("purchaseDate").isNull(), F.lit("no_purchase_date")))
    return decoded.select(*POSITION, "msg_key", "payload", reason.alias("reason")).where("reason is not null")


def to_folder(path: str) -> Callable[[DataFrame, int], None]:
    """Publish to a log folder."""
    return lambda records, batch_id: write_batch(records, path, batch_id)


def to_kafka(bootstrap_servers: str) -> Callable[[DataFrame, int], None]:
    """Publish to Kafka topics."""
    return lambda records, batch_id: write_kafka(records, bootstrap_servers)


def start_live_retail(feed: DataFrame, publish: Callable[[DataFrame, int], None], out_dir: str, checkpoint: str,
                      flush: str = DEFAULT_FLUSH, threshold: float = retail.DEFAULT_PRICE_THRESHOLD,
                      employee_id: str = retail.WATCHED_EMPLOYEE) -> StreamingQuery:
    """Start the job on ``feed`` (:func:`~tidemark.sources.log.read_kafka` or
    :func:`~tidemark.sources.log.read_landing_folder`) and leave it running.

    Every ``flush`` interval, ``publish`` gets the new records; audit and
    quarantine tables are kept below ``out_dir``. A job started again with the
    same ``checkpoint`` goes on where the last one stopped.
    """
    decoded = decode_payloads(feed, PURCHASE, keep=(*POSITION, "msg_key"), session_tz=session_time_zone(feed.sparkSession))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            publish(published_records(batch, threshold), batch_id)
            audited = batch.where((F.col("status") == STATUS_RECORD) & F.col("creditCardNumber").isNotNull() & retail.by_employee(employee_id))
            write_batch(audited.select(*POSITION, "purchaseDate", "employeeId", "itemPurchased"), f"{out_dir}/audit", batch_id)
            write_batch(rejected_records(batch, threshold), f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return start_writer(decoded.writeStream.foreachBatch(step), checkpoint, {"processingTime": flush}, "live_retail")
