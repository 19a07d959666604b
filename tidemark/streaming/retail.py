"""Retail purchase streams: routing, audit, running reward points, the
coffee/electronics join and the fan-out jobs over the raw purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import epoch_millis, labelled_line, long_key_bytes, reward_key, reward_points
from tidemark.operators import joins, retail
from tidemark.operators.rewards import running_total_by_key
from tidemark.schemas import PURCHASE_COLUMNS, REWARD_ROW, REWARD_TOTAL
from tidemark.sources import log
from tidemark.sources.changes import HOUR, ChangeTable, SeenRecords, key_part
from tidemark.sources.codec import STATUS_BAD, STATUS_RECORD, encode_json
from tidemark.streaming.common import batch_path, start_writer, state_path, write_batch

REWARD_SCHEMA = REWARD_ROW
DEFAULT_LATENESS_MINUTES = 40
REWARD_PARTS = 64


def _start_once(purchases: DataFrame, step, checkpoint: str, trigger: dict | None, name: str, seen_by: int) -> StreamingQuery:
    """Run ``step`` on each micro-batch's purchases that no earlier one had."""
    seen = SeenRecords(purchases.sparkSession, state_path(checkpoint, "seen"), width=seen_by)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = seen.new(batch, batch_id).persist()
        try:
            step(new, batch_id)
            seen.remember(new, batch_id)
        finally:
            new.unpersist()

    return start_writer(purchases.writeStream.foreachBatch(handle), checkpoint, trigger, name)


def start_route_folders(purchases: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                        seen_by: int = HOUR) -> StreamingQuery:
    """Route a purchase stream into one folder per route (``route=coffee``, ``route=electronics``) of each micro-batch."""
    def write(new: DataFrame, batch_id: int) -> None:
        write_batch(retail.route_by_department(new).select("seq", "department", "route"), out_dir, batch_id, by=("route",))

    return _start_once(purchases.select("seq", "log_time", "department"), write, checkpoint, trigger, "department_routes", seen_by)


def start_audit(purchases: DataFrame, audit_dir: str, checkpoint: str, employee_id: str = retail.WATCHED_EMPLOYEE,
                trigger: dict | None = None, seen_by: int = HOUR) -> StreamingQuery:
    """Append the purchases of the watched employee to an audit table, once per purchase."""
    # Copies are equal, so only the watched employee's records need to be remembered.
    watched = purchases.where(retail.by_employee(employee_id)).select("seq", "log_time", "purchaseDate", "employeeId", "itemPurchased")
    return _start_once(watched, lambda new, batch_id: write_batch(new.drop("log_time", "part"), audit_dir, batch_id),
                       checkpoint, trigger, "purchase_audit", seen_by)


def _reward_rows(purchases: DataFrame, extra: list[str]) -> DataFrame:
    return purchases.select("seq", "log_time", reward_key().alias("rewardKey"),
                            reward_points().alias("currentRewardPoints"), *extra)


def reward_totals(spark: SparkSession, root: str) -> ChangeTable:
    """Points of every reward key so far, in parts by a hash of the key."""
    return ChangeTable(spark, root, REWARD_TOTAL, lambda rows: rows.groupBy("rewardKey", "part").agg(F.sum("total").alias("total")))


def apply_reward_batch(rows: DataFrame, totals: ChangeTable, batch_id: int) -> DataFrame:
    """Reward rows of one micro-batch with running totals that continue the stored ones.

    ``rows`` hold seq, log_time, rewardKey and currentRewardPoints (plus any
    carried columns). Running sums inside the batch use the arrival ranges of
    :func:`~tidemark.operators.rewards.running_total_by_key`, so a popular name
    is spread over many tasks; what each key had before the batch is added.
    The batch's own points go to ``totals``. A repeated batch reads only what
    earlier ones wrote, so the result is the same.
    """
    added = rows.groupBy("rewardKey").agg(F.sum("currentRewardPoints").alias("total"))
    parts = totals.write(batch_id, added.withColumn("part", key_part(REWARD_PARTS, "rewardKey")))
    before = totals.read(parts, before=batch_id).select("rewardKey", F.col("total").alias("_before"))
    running = running_total_by_key(rows, "rewardKey", "currentRewardPoints", ("log_time", "seq"), out="_running")
    return (running.join(before, "rewardKey", "left")
            .withColumn("totalRewardPoints", F.col("_running") + F.coalesce(F.col("_before"), F.lit(0)))
            .drop("_running", "_before"))


def _landed(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own folder and read it back, cutting its lineage."""
    write_batch(batch, path, batch_id)
    return batch.sparkSession.read.parquet(batch_path(path, batch_id))


def start_reward_points(purchases: DataFrame, out_dir: str, work_dir: str, checkpoint: str, trigger: dict | None = None,
                        seen_by: int = HOUR) -> StreamingQuery:
    """One reward row per purchase with its reward key's running total, appended per micro-batch.

    Totals per key are kept from batch to batch below ``work_dir`` and never
    expire; micro-batches must follow arrival order.
    """
    totals = reward_totals(purchases.sparkSession, f"{work_dir}/totals")

    def write(new: DataFrame, batch_id: int) -> None:
        write_batch(apply_reward_batch(new, totals, batch_id).select(*REWARD_SCHEMA.fieldNames()), out_dir, batch_id)

    return _start_once(_reward_rows(purchases, []), write, checkpoint, trigger, "reward_points", seen_by)


def pairs_stream(purchases: DataFrame, window_minutes: int = joins.DEFAULT_WINDOW_MINUTES,
                 lateness_minutes: int = DEFAULT_LATENESS_MINUTES, dedup: bool = True) -> DataFrame:
    """Coffee/electronics pairs of one customer within the window, as a stream-stream join.

    Purchase time is the event time, watermarked ``lateness_minutes`` behind
    the latest seen; join state is dropped once the watermark has passed a
    purchase by more than the window. Purchases at or behind the watermark
    are dropped as late, so it trails by a millisecond more than the
    allowance: a purchase exactly that late is still joined.
    """
    events = purchases.where(F.col("purchaseDate").isNotNull()).withWatermark(
        "purchaseDate", f"{int(lateness_minutes) * 60_000 + 1} milliseconds")
    routed = events.withColumn("route", retail.route_of())

    def side(name: str) -> DataFrame:
        # Each side of the join drops its own repeats after the route filter
        # (copies share a department), so its state holds only that route.
        rows = routed.where(F.col("route") == name)
        return rows.dropDuplicatesWithinWatermark(["seq"]) if dedup else rows

    coffee = side("coffee").select(
        F.col("seq").alias("coffeeSeq"), F.col("customerId").alias("coffeeCustomer"),
        F.col("purchaseDate").alias("coffeeTime"), F.col("itemPurchased").alias("coffee_itemPurchased"),
        F.col("price").alias("coffee_price"))
    electronics = side("electronics").select(
        F.col("seq").alias("electronicsSeq"), F.col("customerId").alias("electronicsCustomer"),
        F.col("purchaseDate").alias("electronicsTime"), F.col("itemPurchased").alias("electronics_itemPurchased"),
        F.col("price").alias("electronics_price"))
    # As in the batch join, times are bucketed by the window width and each
    # electronics purchase is offered to its bucket and both neighbours, so a
    # busy customer's join state is spread over (customer, bucket) keys.
    width = int(window_minutes) * 60 * 1_000_000
    coffee = coffee.withColumn("_cbucket", F.floor(F.unix_micros("coffeeTime") / F.lit(width)).cast("bigint"))
    ebucket = F.floor(F.unix_micros("electronicsTime") / F.lit(width)).cast("bigint")
    electronics = electronics.withColumn("_ebucket", F.explode(F.sequence(ebucket - 1, ebucket + 1)))
    window = F.expr(f"INTERVAL {int(window_minutes)} MINUTES")
    cond = ((F.col("coffeeCustomer") == F.col("electronicsCustomer"))
            & (F.col("_cbucket") == F.col("_ebucket"))
            & (F.col("electronicsTime") >= F.col("coffeeTime") - window)
            & (F.col("electronicsTime") <= F.col("coffeeTime") + window))
    return (coffee.join(electronics, cond, "inner").drop("_cbucket", "_ebucket")
            .withColumnRenamed("coffeeCustomer", "customerId"))


def start_late_join(purchases: DataFrame, out_dir: str, checkpoint: str,
                    window_minutes: int = joins.DEFAULT_WINDOW_MINUTES,
                    lateness_minutes: int = DEFAULT_LATENESS_MINUTES, trigger: dict | None = None) -> StreamingQuery:
    pairs = pairs_stream(purchases, window_minutes, lateness_minutes).select(
        "coffeeSeq", "electronicsSeq", "customerId", "coffeeTime", "electronicsTime")
    writer = pairs.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return start_writer(writer, checkpoint, trigger, "late_purchase_join")


# ---------------------------------------------------------------------------
# Jobs over the raw purchase log (decoded by tidemark.sources.codec).

SINKS = ("coffee", "electronics", "patterns", "rewards", "purchases", "audit", "quarantine")


def _json_sink(df: DataFrame, topic: str, fields: list[str], date_fields: tuple[str, ...],
               key: F.Column | None = None) -> DataFrame:
    return log.keyed_records(df, topic, key, encode_json(df, fields, date_fields))


def fanout_outputs(decoded: DataFrame, threshold: float = retail.DEFAULT_PRICE_THRESHOLD,
                   employee_id: str = retail.WATCHED_EMPLOYEE) -> dict[str, DataFrame]:
    """The seven retail outputs of a decoded micro-batch; the card is masked once for all."""
    records = decoded.where(F.col("status") == STATUS_RECORD)
    carded = records.where(F.col("creditCardNumber").isNotNull())
    masked = retail.mask_purchases(carded)
    patterns = retail.purchase_patterns(masked)
    rewards = retail.purchase_rewards(masked)
    priced = retail.priced_purchases(masked, threshold)
    quarantine = (decoded.where(F.col("status") == STATUS_BAD)
                  .unionByName(records.where(F.col("creditCardNumber").isNull()
                                             | (retail.price_above(threshold) & F.col("purchaseDate").isNull())))
                  .select("seq", "log_partition", "log_offset", "payload", "status"))
    return {
        "coffee": _json_sink(retail.branch(masked, "coffee"), "coffee", PURCHASE_COLUMNS, ("purchaseDate",)),
        "electronics": _json_sink(retail.branch(masked, "electronics"), "electronics", PURCHASE_COLUMNS,
                                  ("purchaseDate",)),
        "patterns": _json_sink(patterns, "patterns", ["zipCode", "item", "date", "amount"], ("date",)),
        "rewards": _json_sink(rewards, "rewards", ["rewardKey", "purchaseTotal", "currentRewardPoints",
                                                   "totalRewardPoints", "daysFromLastPurchase"], ()),
        "purchases": _json_sink(priced, "purchases", PURCHASE_COLUMNS, ("purchaseDate",),
                                long_key_bytes(epoch_millis("purchaseDate"))),
        "audit": retail.audit_records(masked, employee_id),
        "quarantine": quarantine,
    }


def start_retail_fanout(decoded: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                        threshold: float = retail.DEFAULT_PRICE_THRESHOLD,
                        employee_id: str = retail.WATCHED_EMPLOYEE) -> StreamingQuery:
    """Write every retail output of each micro-batch to ``out_dir/<sink>/batch_id=N``.

    The micro-batch is decoded and cached once; each output is a separate
    write that replaces its own batch folder, so a retried batch writes
    nothing twice.
    """
    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink, rows in fanout_outputs(batch, threshold, employee_id).items():
                write_batch(rows, f"{out_dir}/{sink}", batch_id)
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(fan_out)
    return start_writer(writer, checkpoint, trigger, "retail_fanout")


def start_retail_rewards(decoded: DataFrame, out_dir: str, work_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Masked purchases, their patterns and running reward points per customer name.

    Records without a card are left out. Every decoded record counts, re-sent
    ones too; totals continue across micro-batches and restarts.
    """
    records = decoded.where((F.col("status") == STATUS_RECORD) & F.col("creditCardNumber").isNotNull())
    masked = retail.mask_purchases(records).select("seq", "log_time", *PURCHASE_COLUMNS)
    totals = reward_totals(decoded.sparkSession, f"{work_dir}/totals")

    def step(batch: DataFrame, batch_id: int) -> None:
        landed = _landed(batch, f"{work_dir}/batches", batch_id)
        if landed.isEmpty():
            return
        write_batch(_json_sink(landed, "purchases", PURCHASE_COLUMNS, ("purchaseDate",)),
                    f"{out_dir}/purchases", batch_id)
        write_batch(_json_sink(retail.purchase_patterns(landed), "patterns",
                               ["zipCode", "item", "date", "amount"], ("date",)), f"{out_dir}/patterns", batch_id)
        rewards = apply_reward_batch(_reward_rows(landed, ["price", "quantity"]), totals, batch_id)
        write_batch(rewards.select("seq", "rewardKey", (F.col("price") * F.col("quantity").cast("double"))
                                   .alias("purchaseTotal"), "currentRewardPoints", "totalRewardPoints",
                                   F.lit(0).alias("daysFromLastPurchase")), f"{out_dir}/rewards", batch_id)

    return start_writer(masked.writeStream.foreachBatch(step), checkpoint, trigger, "retail_rewards")


def start_retail_join(decoded: DataFrame, out_dir: str, checkpoints: tuple[str, str],
                      window_minutes: int = joins.DEFAULT_WINDOW_MINUTES,
                      lateness_minutes: int = DEFAULT_LATENESS_MINUTES,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Two queries over one decoded stream: the priced/rewards/patterns outputs,
    and coffee/electronics pairs within the window written with a labelled
    ``joinedStream`` line each. Records without a card or a purchase date are
    rejected before either."""
    records = decoded.where((F.col("status") == STATUS_RECORD) & F.col("creditCardNumber").isNotNull()
                            & F.col("purchaseDate").isNotNull())
    masked = retail.mask_purchases(records)

    def write_outputs(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(_json_sink(retail.priced_purchases(batch), "purchases", PURCHASE_COLUMNS, ("purchaseDate",),
                                   long_key_bytes(epoch_millis("purchaseDate"))), f"{out_dir}/purchases", batch_id)
            write_batch(_json_sink(retail.purchase_rewards(batch), "rewards",
                                   ["rewardKey", "purchaseTotal", "currentRewardPoints", "totalRewardPoints",
                                    "daysFromLastPurchase"], ()), f"{out_dir}/rewards", batch_id)
            write_batch(_json_sink(retail.purchase_patterns(batch), "patterns",
                                   ["zipCode", "item", "date", "amount"], ("date",)), f"{out_dir}/patterns", batch_id)
        finally:
            batch.unpersist()

    def write_pairs(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, f"{out_dir}/pairs", batch_id)
            lines = batch.select(labelled_line("joinedStream", F.col("customerId"),
                                               F.to_json(F.struct(*[c for c in batch.columns if c != "customerId"])))
                                 .alias("value"))
            write_batch(lines, f"{out_dir}/pair_lines", batch_id, fmt="text")
        finally:
            batch.unpersist()

    pairs = joins.correlate_pairs(pairs_stream(masked, window_minutes, lateness_minutes, dedup=False))
    outputs = start_writer(masked.writeStream.foreachBatch(write_outputs), checkpoints[0], trigger, "retail_join_outputs")
    joined = start_writer(pairs.writeStream.outputMode("append").foreachBatch(write_pairs), checkpoints[1],
                          trigger, "retail_join_pairs")
    return [outputs, joined]
