"""Replaying a landed log table as a stream, in arrival order.

Live jobs read a broker or a landing folder. To backfill from a table, the
table is cut by arrival time into segments that are appended to a landing
folder one after another. After each segment lands, the stream jobs run with
``trigger(availableNow=True)``: they consume what has landed, commit, stop,
and resume from their checkpoints when the next segment lands. Every
micro-batch therefore holds whole arrival-time ranges, in order, and every
segment after the first exercises a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

AVAILABLE_NOW = {"availableNow": True}


class OrderedReplay:
    """Lands ``table`` into ``landing_dir`` in ``segments`` arrival-time ranges."""

    def __init__(self, table: DataFrame, landing_dir: str, segments: int = 3, time_col: str = "log_time"):
        if segments < 1:
            raise ValueError("segments must be at least 1")
        self.table = table
        self.landing_dir = landing_dir
        self.segments = segments
        self.time_col = time_col
        self._cuts: list[int] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.table.sparkSession

    @property
    def schema(self) -> StructType:
        return self.table.schema

    def _micros(self):
        return F.unix_micros(F.col(self.time_col))

    def cuts(self) -> list[int]:
        """Segment bounds in epoch microseconds: equal-width arrival-time ranges."""
        if self._cuts is None:
            lo, hi = self.table.agg(F.min(self._micros()), F.max(self._micros())).first()
            lo, hi = (lo or 0), (hi or 0)
            width = max((hi - lo + 1) // self.segments, 1)
            inner = [lo + width * k for k in range(1, self.segments)]
            self._cuts = [c for c in inner if c <= hi]
        return self._cuts

    def segment(self, k: int) -> DataFrame:
        """Rows of segment ``k``; the bounds compare the time column with constants,
        so the filter reaches the Parquet scan and skips row groups by their statistics."""
        cuts = self.cuts()
        t = F.col(self.time_col)
        cond = F.lit(True)
        if k > 0:
            cond = cond & (t >= F.timestamp_micros(F.lit(cuts[k - 1])))
        if k < len(cuts):
            cond = cond & (t < F.timestamp_micros(F.lit(cuts[k])))
        return self.table.where(cond)

    def segment_count(self) -> int:
        return len(self.cuts()) + 1

    def land(self, k: int) -> None:
        """Append segment ``k`` to the landing folder (one write job, committed before any read)."""
        self.segment(k).write.mode("append").parquet(self.landing_dir)

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The landing folder as a stream with the table's declared schema."""
        reader = self.spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.landing_dir)

    def run(self, start: Callable[[], Iterable[StreamingQuery] | StreamingQuery],
            segments: Iterable[int] | None = None) -> None:
        """Land each segment and run the jobs ``start`` returns until they have consumed it."""
        for k in (segments if segments is not None else range(self.segment_count())):
            self.land(k)
            await_all(start())


def await_all(queries: Iterable[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to finish; re-raise a query's failure."""
    if isinstance(queries, StreamingQuery):
        queries = [queries]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
