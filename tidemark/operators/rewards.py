"""Running totals per key in arrival order, without hot keys.

A plain window partitioned by key would send every row of a popular key to
one task. Instead the log is cut into arrival ranges of equal width. Running sums are taken within each (key, range); each range's total per
key is a small row, the totals of earlier ranges are summed per key, and that
offset is added back. The largest group any task sorts is one key's rows
within one range. The width is computed once, so a row's range is the same
wherever the plan needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.operators.ranges import range_number, range_width


def running_total_by_key(df: DataFrame, key: str, value: str, order: tuple[str, ...],
                         out: str = "runningTotal", chunks: int | None = None,
                         drop_copies: bool = False) -> DataFrame:
    """Add ``out``: sum of ``value`` over rows of the same ``key`` up to and including this one.

    Rows are ordered by ``order``, which must be unique per row (copies
    aside) and start with a time or number. ``key`` must not be null.
    ``chunks`` is the number of arrival ranges (default: the session's shuffle
    partitions). With ``drop_copies`` identical rows count once; copies share
    key and range, so the one shuffle by these brings them together.
    """
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = df.withColumn("_chunk", range_number(order[0], range_width(df, order[0], n)))
    if drop_copies:
        chunked = chunked.repartition(key, "_chunk").distinct()
    within = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.withColumn("_local", F.sum(value).over(within))
    totals = local.groupBy(key, "_chunk").agg(F.sum(value).alias("_chunk_total"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)))
    return (local.join(offsets.select(key, "_chunk", "_offset"), [key, "_chunk"], "inner")
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint"))
            .drop("_chunk", "_local", "_offset"))
