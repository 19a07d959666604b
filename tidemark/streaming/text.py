"""The text job: upper-case a text log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.text import uppercase_values
from tidemark.streaming.common import start_writer


def start_uppercase(texts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upper-case every value, keep its key, append to an output log folder (exactly once)."""
    rows = uppercase_values(texts.select("seq", "msg_key", "msg_text"))
    writer = rows.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return start_writer(writer, checkpoint, trigger, "uppercase_texts")
