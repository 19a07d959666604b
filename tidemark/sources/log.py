"""Keyed logs kept as folders of Parquet files.

A log folder holds the broker envelope: ``topic``, ``recordKey`` and
``recordValue`` bytes, plus the record number. The same shape is what a
Kafka sink takes (``topic``, ``key``, ``value``), so a job can switch sinks
without changing its plan.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidemark.schemas import FEED_TABLE

EARLIEST = "earliest"
LATEST = "latest"


def read_from_offsets(feed: DataFrame, starts: Mapping[int, int | str] | None = None) -> DataFrame:
    """Feed rows at or after a start offset per log partition, as a consumer reads them.

    ``starts`` maps a log partition to an offset, ``earliest`` (0) or
    ``latest`` (one past the last offset, so nothing present is read).
    Partitions not named are read from 0. The condition is a plain filter on
    partition and offset, so it reaches the Parquet scan.
    """
    return from_offsets(feed, starts).select("seq", "log_partition", "log_offset", "payload")


def from_offsets(feed: DataFrame, starts: Mapping[int, int | str] | None) -> DataFrame:
    cond = None
    for partition, start in (starts or {}).items():
        if start == LATEST:
            keep = F.col("log_partition") != F.lit(int(partition))
        else:
            offset = 0 if start == EARLIEST else int(start)
            keep = (F.col("log_partition") != F.lit(int(partition))) | (F.col("log_offset") >= F.lit(offset))
        cond = keep if cond is None else cond & keep
    return feed.where(cond) if cond is not None else feed


def keyed_records(df: DataFrame, topic: str, key: F.Column | None, value: F.Column,
                  keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Rows in the log envelope: kept columns, ``topic``, ``recordKey`` and ``recordValue`` bytes."""
    key_col = key if key is not None else F.lit(None).cast("binary")
    return df.select(*keep, F.lit(topic).alias("topic"), key_col.cast("binary").alias("recordKey"),
                     F.encode(value, "UTF-8").alias("recordValue"))


def write_log(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    records.write.mode(mode).parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_text_lines(lines: DataFrame, path: str, line_col: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row for people to read; line breaks inside a value stay as they are."""
    lines.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def kafka_starting_offsets(topic: str, starts: Mapping[int, int | str] | str | None, partitions: int | None = None) -> str:
    """``startingOffsets`` option for a Kafka source: ``earliest``, ``latest`` or per-partition offsets.

    Per-partition values use the connector's JSON form, where -2 means
    earliest and -1 latest. The connector wants every partition of the topic
    named, so ``partitions``, their number, is needed; those not in ``starts``
    start from the earliest.
    """
    if not starts:
        return EARLIEST
    if isinstance(starts, str):
        return starts
    if partitions is None or max(starts) >= partitions:
        raise ValueError("per-partition start offsets need the topic's number of partitions")
    codes = {EARLIEST: -2, LATEST: -1}
    return json.dumps({topic: {str(p): int(codes.get(starts.get(p, EARLIEST), starts.get(p))) for p in range(partitions)}})


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starts: Mapping[int, int | str] | str | None = None, partitions: int | None = None,
               most_records: int | None = None) -> DataFrame:
    """A Kafka topic as a stream with the feed's column names:
    ``log_partition``, ``log_offset``, ``log_time``, ``msg_key`` and ``payload``.

    ``most_records`` bounds a micro-batch. Needs the Spark Kafka connector on
    the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", kafka_starting_offsets(topic, starts, partitions)))
    if most_records:
        reader = reader.option("maxOffsetsPerTrigger", str(most_records))
    return reader.load().select(F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
                                F.col("timestamp").alias("log_time"), F.col("key").alias("msg_key"),
                                F.col("value").alias("payload"))


def read_landing_folder(spark: SparkSession, path: str, starts: Mapping[int, int | str] | None = None,
                        most_files: int | None = None) -> DataFrame:
    """A folder that a raw log is landed in as a stream with the same columns as :func:`read_kafka`.

    ``starts`` maps partitions to the first offset to read (others from the
    earliest); ``most_files`` bounds a micro-batch.
    """
    if LATEST in (starts or {}).values():
        raise ValueError("a landing folder has no latest offset to start from; name the offset")
    schema = StructType([f for f in FEED_TABLE if f.name != "seq"])
    reader = spark.readStream.schema(schema)
    if most_files:
        reader = reader.option("maxFilesPerTrigger", str(most_files))
    return from_offsets(reader.parquet(path), starts)


def to_kafka_envelope(records: DataFrame) -> DataFrame:
    """Log envelope rows as the Kafka sink takes them (``topic``, ``key``, ``value``).

    Where the rows tell the position they were made from (``log_partition``,
    ``log_offset``), it goes along as headers: a retried write can send a
    record again, and readers know it by topic and position.
    """
    position = [F.struct(F.lit(c).alias("key"), F.encode(F.col(c).cast("string"), "UTF-8").alias("value"))
                for c in ("log_partition", "log_offset") if c in records.columns]
    return records.select("topic", F.col("recordKey").alias("key"), F.col("recordValue").alias("value"),
                          *([F.array(*position).alias("headers")] if position else []))


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send log envelope rows to the topics they name. Needs the Spark Kafka connector."""
    to_kafka_envelope(records).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
