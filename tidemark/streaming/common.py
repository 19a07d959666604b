"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def state_path(checkpoint: str, name: str) -> str:
    """Folder of a table that a job needs to go on from ``checkpoint``, and so lives and goes with it."""
    return f"{checkpoint.rstrip('/')}/tables/{name}"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", by: tuple[str, ...] = ()) -> None:
    """Overwrite this micro-batch's folder, so a retried batch replaces its own output. ``by`` names partition columns."""
    df.write.mode("overwrite").format(fmt).partitionBy(*by).save(batch_path(root, batch_id))


def start_writer(stream_writer, checkpoint: str, trigger: dict | None, name: str | None = None):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()
