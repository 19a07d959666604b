"""Tables kept up to date from a stream by writing what each micro-batch changes.

A table is cut into parts, such as hours, days or hash buckets of its keys. A
micro-batch writes its changes to a folder of its own, and reading merges the
changes of a part. When a part has gathered many, the next batch that touches
it writes the merged rows as a new base, and reading starts there. So the
work of a batch follows what it changes, not the size of the table, and late
records touch only the part they belong to.

A batch that is repeated after a failure sees only what earlier ones wrote and
replaces its own folder, so it changes nothing twice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_FOLDER = re.compile(r"/batch=(\d+)/base=(\d)/part=([^/]+)$")
HOUR = 3_600_000_000
DAY = 24 * HOUR


def time_part(time: str, width: int) -> Column:
    """The part of a row by its time: a number of periods of ``width`` microseconds."""
    return F.floor(F.unix_micros(time) / F.lit(width)).cast("string")


def key_part(parts: int, *keys: str) -> Column:
    """The part of a row by a hash of its key."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string")


class ChangeTable:
    """``schema`` has the columns without ``part``, which every written row has too.

    ``merge`` turns rows of whole parts into at most one for each key; merging
    merged rows with others must give the same as merging all at once.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame],
                 most_changes: int = 20):
        self.spark, self.root, self.merge, self.most_changes = spark, root.rstrip("/"), merge, most_changes
        self.columns = [*schema.names, "part"]
        self.stored = StructType([*schema, StructField("base", IntegerType()), StructField("part", StringType())])
        self._folders: dict[str, dict[int, int]] | None = None
        self._own: set[tuple[int, int, str]] = set()

    def _files(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm.org.apache.hadoop.fs.Path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _found(self, batch: str = "*") -> Iterable[tuple[int, int, str]]:
        """(batch, base, part) of the folders of whole batches."""
        path, files = self._files()
        whole = {s.getPath().getParent().getName() for s in files.globStatus(path(f"{self.root}/batch={batch}/_SUCCESS")) or ()}
        for status in files.globStatus(path(f"{self.root}/batch={batch}/base=*/part=*")) or ():
            if (m := _FOLDER.search(status.getPath().toString())) and f"batch={m[1]}" in whole:
                yield int(m[1]), int(m[2]), m[3]

    def folders(self) -> dict[str, dict[int, int]]:
        """For each part, its batches and whether they wrote a base. Listed once, then kept in memory."""
        if self._folders is None:
            self._folders = defaultdict(dict)
            for batch, base, part in self._found():
                self._folders[part][batch] = base
        return self._folders

    def _current(self, part: str, before: int | None) -> list[tuple[int, int]]:
        """(batch, base) of a part's newest base and the changes after it."""
        written = sorted((b, base) for b, base in self.folders().get(part, {}).items() if before is None or b < before)
        first = max((i for i, (_, base) in enumerate(written) if base), default=0)
        return written[first:]

    def changes(self, parts: Iterable[str] | None = None, before: int | None = None) -> DataFrame:
        """The unmerged rows of ``parts`` (default: all) that batches earlier than ``before`` wrote."""
        paths = [f"{self.root}/batch={batch}/base={base}/part={part}"
                 for part in (self.folders() if parts is None else parts) for batch, base in self._current(part, before)]
        if not paths:
            return self.spark.createDataFrame([], self.stored).select(*self.columns)
        return self.spark.read.schema(self.stored).option("basePath", self.root).parquet(*paths).select(*self.columns)

    def read(self, parts: Iterable[str] | None = None, before: int | None = None) -> DataFrame:
        """The merged rows of ``parts`` (default: all), before a batch if given."""
        return self.merge(self.changes(parts, before))

    def write(self, batch_id: int, rows: DataFrame, replace: bool = False) -> list[str]:
        """Write what micro-batch ``batch_id`` changes and return the parts that it touches.

        With ``replace``, ``rows`` are all rows of their parts.
        """
        rows = rows.select(*self.columns)
        parts = [r[0] for r in rows.select("part").distinct().collect()]
        if not parts:
            return []
        full = [] if replace else [p for p in parts if len(self._current(p, batch_id)) >= self.most_changes]
        merging = F.col("part").isin(full) if full else F.lit(False)
        written = rows.where(~merging).withColumn("base", F.lit(int(replace)))
        if full:
            whole = self.merge(rows.where(merging).unionByName(self.changes(full, batch_id)))
            written = written.unionByName(whole.select(*self.columns).withColumn("base", F.lit(1)))
        path = f"{self.root}/batch={batch_id}"
        written.hint("rebalance", "part").write.mode("overwrite").partitionBy("base", "part").parquet(path)
        for batch, base, part in self._found(str(batch_id)):
            self.folders()[part][batch] = base
            self._own.add((batch, base, part))
        self._drop_replaced(parts, batch_id)
        return parts

    def _drop_replaced(self, parts: list[str], batch_id: int) -> None:
        """Remove folders this table wrote that neither reading nor repeating ``batch_id`` needs."""
        path, files = self._files()
        for part in parts:
            needed = dict(self._current(part, batch_id)) | dict(self._current(part, None))
            for batch, base in list(self.folders()[part].items()):
                if batch not in needed and (batch, base, part) in self._own:
                    files.delete(path(f"{self.root}/batch={batch}/base={base}/part={part}"), True)
                    del self.folders()[part][batch]
                    self._own.remove((batch, base, part))


class SeenRecords:
    """Record numbers that a stream has handled, by the hour that a record was logged.

    Copies of a record share number and log time, so a micro-batch looks only
    at the hours its own records come from, however long the stream has run.
    """

    def __init__(self, spark: SparkSession, root: str, record: str = "seq", time: str = "log_time", width: int = HOUR):
        self.record, self.time, self.width = record, time, width
        self.spark, self.root, self.table = spark, root, None

    def new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier batch had, each once, with their ``part``."""
        once = batch.withColumn("part", time_part(self.time, self.width)).dropDuplicates(["part", self.record])
        if self.table is None:
            field = StructType([StructField(self.record, batch.schema[self.record].dataType)])
            self.table = ChangeTable(self.spark, self.root, field, lambda rows: rows.distinct())
        parts = [r[0] for r in once.select("part").distinct().collect()]
        return once.join(self.table.changes(parts, batch_id), ["part", self.record], "left_anti")

    def remember(self, new: DataFrame, batch_id: int) -> None:
        """Keep the records that :meth:`new` found; call it last in a batch."""
        self.table.write(batch_id, new)


def last_emitted(changes: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """Per key, the row of the latest micro-batch that emitted it."""
    others = [c for c in changes.columns if c not in keys and c != order]
    last = F.max_by(F.struct(*others), F.col(order)).alias("_last")
    return changes.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])
