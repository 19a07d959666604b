"""Time-bounded pairing of coffee and electronics purchases by customer.

Both sides carry a time bucket of the window's width. Two purchases at most
one window apart sit in the same or adjacent buckets, so each electronics
purchase is offered to its own bucket and the two neighbours, and the join
runs on (customer, bucket) followed by the exact time test. A customer with a
huge share of purchases is spread over many buckets instead of meeting all of
its purchases in one task, and no pair is compared that could not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.operators.ranges import range_number, range_width

DEFAULT_WINDOW_MINUTES = 20


def _micros(col: str):
    return F.unix_micros(F.col(col))


def _bucket(col: str, width_micros: int):
    return F.floor(_micros(col) / F.lit(width_micros)).cast("bigint")


def interval_pairs(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                   window_minutes: int = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """Inner join of ``left`` and ``right`` rows with equal, non-null ``key`` and
    times at most the window apart in either order, bounds included.

    Column names of the two sides must differ except for ``key``; the result
    keeps ``key`` once (from ``left``).
    """
    width = int(window_minutes) * 60 * 1_000_000
    l = (left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull())
         .withColumn("_bucket", _bucket(left_time, width)))
    r = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
         .withColumnRenamed(key, "_rkey")
         .withColumn("_bucket", F.explode(F.sequence(_bucket(right_time, width) - 1,
                                                     _bucket(right_time, width) + 1))))
    joined = l.join(r, (l[key] == r["_rkey"]) & (l["_bucket"] == r["_bucket"]), "inner")
    close = F.abs(_micros(left_time) - _micros(right_time)) <= F.lit(width)
    return joined.where(close).drop("_bucket", "_rkey")


def coffee_electronics_pairs(purchases: DataFrame, window_minutes: int = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """Every (coffee, electronics) purchase pair of one customer within the window.

    ``purchases`` needs seq, customerId, purchaseDate, route and any of
    itemPurchased and price, which are carried through with a side prefix.
    """
    carried = [c for c in ("itemPurchased", "price") if c in purchases.columns]
    coffee = purchases.where(F.col("route") == "coffee").select(
        F.col("seq").alias("coffeeSeq"), "customerId", F.col("purchaseDate").alias("coffeeTime"),
        *[F.col(c).alias(f"coffee_{c}") for c in carried])
    electronics = purchases.where(F.col("route") == "electronics").select(
        F.col("seq").alias("electronicsSeq"), "customerId", F.col("purchaseDate").alias("electronicsTime"),
        *[F.col(c).alias(f"electronics_{c}") for c in carried])
    return interval_pairs(coffee, electronics, "customerId", "coffeeTime", "electronicsTime", window_minutes)


def correlate_pairs(pairs: DataFrame, left_id: str = "customerId", right_id: str | None = None) -> DataFrame:
    """Merge each pair into a correlated purchase record.

    customerId is the coffee side's, else the electronics side's; items list
    the coffee item then the electronics item without nulls; the amount adds
    the two unit prices (quantity ignored, a missing side counts 0.0); times
    are the coffee time first and the electronics time second.
    """
    right = F.col(right_id) if right_id else F.lit(None).cast("string")
    return pairs.select(
        "coffeeSeq", "electronicsSeq",
        F.coalesce(F.col(left_id), right).alias("customerId"),
        F.array_compact(F.array(F.col("coffee_itemPurchased"), F.col("electronics_itemPurchased")))
        .alias("itemsPurchased"),
        (F.coalesce(F.col("coffee_price"), F.lit(0.0)) + F.coalesce(F.col("electronics_price"), F.lit(0.0)))
        .alias("totalAmount"),
        F.col("coffeeTime").alias("firstPurchaseTime"),
        F.col("electronicsTime").alias("secondPurchaseTime"),
    )


def customer_pair_counts(correlated: DataFrame) -> DataFrame:
    """Per customer: pairs, distinct electronics purchases among them, and their amount."""
    per_electronics = (correlated.groupBy("customerId", "electronicsSeq")
                       .agg(F.count(F.lit(1)).alias("n"), F.sum("totalAmount").alias("amount")))
    return (per_electronics.groupBy("customerId")
            .agg(F.sum("n").alias("pairs"), F.count(F.lit(1)).alias("electronicsPurchases"),
                 F.sum("amount").alias("totalAmount")))


def minutes_behind_front(df: DataFrame, event_time: str, order: tuple[str, ...] = ("log_time", "seq"),
                         out: str = "minutesBehind", chunks: int | None = None) -> DataFrame:
    """Add ``out``: how many minutes a row's event time was behind the stream's
    event-time front when it arrived, 0 when it was at or ahead of the front.

    The front at a row is the largest ``event_time`` among rows arriving
    before it in ``order``; a watermark trails that front by the lateness
    allowance, so a purchase behind it by more than the allowance arrives too
    late to be joined. Rows without an event time are left out. The running
    maximum runs over arrival ranges of equal width: each range takes its own
    running maximum, and the maxima of earlier ranges, one row per range, are
    joined back. The window is shuffled by range number;
    the default of four ranges per shuffle partition keeps hash collisions of
    range numbers from doubling any one task's share.
    """
    n = chunks or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    timed = df.where(F.col(event_time).isNotNull())
    ranged = timed.withColumn("_chunk", range_number(order[0], range_width(timed, order[0], n)))
    earlier = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(event_time).over(earlier))
    chunk_max = local.groupBy("_chunk").agg(F.max(event_time).alias("_chunk_max"))
    earlier_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_max.select("_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_offset"))
    front = F.greatest(F.col("_local"), F.col("_offset"))
    behind = (F.unix_micros(front) - F.unix_micros(F.col(event_time))) / F.lit(60_000_000.0)
    return (local.join(offsets, "_chunk", "left")
            .withColumn(out, F.greatest(F.coalesce(behind, F.lit(0.0)), F.lit(0.0)))
            .drop("_chunk", "_local", "_offset"))


def with_last_known(rows: DataFrame, marks: DataFrame, key: str, time: str, value: str, order: str = "seq",
                    ranges: int | None = None) -> DataFrame:
    """Add ``value``: that of the last mark of the same ``key`` at or before the row's ``time``; null if there is none.

    ``marks`` has ``key``, ``time``, ``order``, which decides between marks of
    one time, and ``value``, which should not be null. Rows without a key or
    time stay, with null.

    Rows and marks are sorted together within a key and a range of times, so
    each row is handled once however many marks precede it, and a busy key is
    spread over many tasks. Where a range holds no earlier mark, the newest one
    of the key's earlier ranges counts.
    """
    n = ranges or 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = range_width(rows, time, n)
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    # Rows that match nothing are spread by a hash of all their columns.
    place = F.when(known, range_number(time, width)).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(n)))
    both = (rows.select(F.when(known, F.col(key)).alias("_key"), place.alias("_range"), F.col(time).alias("_time"),
                        F.struct(*rows.columns).alias("_row"))
            .unionByName(marks.where(known).select(
                F.col(key).alias("_key"), range_number(time, width).alias("_range"), F.col(time).alias("_time"),
                F.col(order).alias("_order"), F.col(value).alias("_value")), allowMissingColumns=True))
    marked = F.when(F.col("_row").isNull(), F.struct("_time", "_order", "_value"))
    newest = both.groupBy("_key", "_range").agg(F.max(marked).alias("_newest"))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.select("_key", "_range", F.max("_newest").over(earlier)["_value"].alias("_carried"))
    # At equal times marks come before rows.
    so_far = (Window.partitionBy("_key", "_range").orderBy("_time", F.col("_row").isNotNull(), "_order")
              .rowsBetween(Window.unboundedPreceding, 0))
    local = both.withColumn("_local", F.last("_value", ignorenulls=True).over(so_far)).where("_row is not null")
    return (local.join(carried, ["_key", "_range"], "left")
            .select("_row.*", F.coalesce("_local", "_carried").alias(value)))
