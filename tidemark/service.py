"""Jobs that run on a live source until they are told to stop."""

from __future__ import annotations

import re
import signal
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.log import read_kafka, read_landing_folder
from tidemark.streaming import live_retail

_KAFKA = re.compile(r"kafka://([^/]+)(?:/(.+))?")


def open_log(spark: SparkSession, source: str, starts: Mapping[int, int | str] | str | None = None,
             partitions: int | None = None, most: int | None = None) -> DataFrame:
    """A raw log as a stream: ``kafka://servers/topic``, or the folder that the log is landed in.

    ``most`` bounds a micro-batch: records of a topic, files of a folder.
    """
    if found := _KAFKA.fullmatch(source):
        return read_kafka(spark, found[1], found[2], starts, partitions, most)
    return read_landing_folder(spark, source, None if isinstance(starts, str) else starts, most)


def start_retail(spark: SparkSession, source: str, out_dir: str, publish_to: str | None = None, flush: str = live_retail.DEFAULT_FLUSH,
                 starts: Mapping[int, int | str] | str | None = None, partitions: int | None = None,
                 most: int | None = None) -> StreamingQuery:
    """Start the retail job on ``source``. Records go to ``publish_to``, ``kafka://servers``, or to ``out_dir/records``.

    Its checkpoint is ``out_dir/checkpoint``; started again with the same
    ``out_dir``, the job goes on where it stopped.
    """
    kafka = _KAFKA.fullmatch(publish_to or "")
    publish: Callable = live_retail.to_kafka(kafka[1]) if kafka else live_retail.to_folder(publish_to or f"{out_dir}/records")
    return live_retail.start_live_retail(open_log(spark, source, starts, partitions, most), publish, out_dir,
                                         f"{out_dir}/checkpoint", flush)


JOBS = {"retail": start_retail}


def run_until_stopped(query: StreamingQuery) -> None:
    """Wait until the process gets an interrupt or a termination signal, then stop ``query``. Its failure is raised."""
    told = []
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: told.append(True))
    while not told and not query.awaitTermination(1):
        pass
    query.stop()
