"""Landing a raw JSON log as typed records, with a quarantine for bad payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.sources.codec import STATUS_BAD, STATUS_RECORD, decode_payloads
from tidemark.streaming.common import start_writer, write_batch

POSITION = ("seq", "log_partition", "log_offset", "log_time")


def start_feed_ingest(feed: DataFrame, record: StructType, table_dir: str, quarantine_dir: str,
                      checkpoint: str, trigger: dict | None = None, session_tz: str | None = None) -> StreamingQuery:
    """Decode each micro-batch once; write records to ``table_dir`` and bad rows,
    with their raw bytes, to ``quarantine_dir``. Deletes (null payloads) are
    skipped. Outputs are replaced per batch id, so a restart neither loses nor
    repeats rows."""
    fields = [f.name for f in record.fields]

    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_payloads(batch, record, keep=POSITION, session_tz=session_tz).persist()
        try:
            write_batch(decoded.where(F.col("status") == STATUS_RECORD).select(*POSITION, *fields),
                        table_dir, batch_id)
            write_batch(decoded.where(F.col("status") == STATUS_BAD)
                        .select("seq", "log_partition", "log_offset", "payload"), quarantine_dir, batch_id)
        finally:
            decoded.unpersist()

    return start_writer(feed.writeStream.foreachBatch(land), checkpoint, trigger, "feed_ingest")
