"""Per-purchase projections, filters, routing and retail roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions import (epoch_millis, equals_ignore_case, long_key_bytes, mask_card,
                                reward_key, reward_points)
from tidemark.functions.rewards import purchase_total

# Retail branches in priority order: (route name, department it takes).
DEFAULT_ROUTES: tuple[tuple[str, str], ...] = (("coffee", "coffee"), ("electronics", "electronics"))
DEFAULT_PRICE_THRESHOLD = 5.0
WATCHED_EMPLOYEE = "48971"
FANOUT_OUTPUTS = ("coffee", "electronics", "patterns", "rewards", "purchases", "audit")


def mask_purchases(df: DataFrame, card_col: str = "creditCardNumber", out_col: str | None = None) -> DataFrame:
    """Replace (or add, with ``out_col``) the masked card number."""
    return df.withColumn(out_col or card_col, mask_card(card_col))


def split_null_cards(df: DataFrame, card_col: str = "creditCardNumber") -> tuple[DataFrame, DataFrame]:
    """(purchases with a card, purchases without one). The second is a quarantine."""
    return df.where(F.col(card_col).isNotNull()), df.where(F.col(card_col).isNull())


def pattern_fields() -> list[Column]:
    """Fields of a purchase's shopping pattern: zip code, item, date and amount."""
    return [F.col("zipCode"), F.col("itemPurchased").alias("item"), F.col("purchaseDate").alias("date"),
            purchase_total().alias("amount")]


def purchase_patterns(df: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """The shopping pattern of each purchase: zip code, item, date and amount."""
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept, *pattern_fields())


def reward_fields(key: str = "rewardKey") -> list[Column]:
    """Fields of a purchase's own reward record; ``key`` names the one that holds the reward key."""
    points = reward_points()
    return [reward_key().alias(key), purchase_total().alias("purchaseTotal"), points.alias("currentRewardPoints"),
            points.alias("totalRewardPoints"), F.lit(0).alias("daysFromLastPurchase")]


def purchase_rewards(df: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """The reward record of each purchase taken on its own."""
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept, *reward_fields())


def price_above(threshold: float = DEFAULT_PRICE_THRESHOLD) -> Column:
    """Unit price strictly above ``threshold`` (quantity does not count).

    A plain comparison, so the filter reaches the Parquet scan.
    """
    return F.col("price") > F.lit(float(threshold))


def purchases_over_price(df: DataFrame, threshold: float = DEFAULT_PRICE_THRESHOLD) -> DataFrame:
    return df.where(price_above(threshold))


def by_employee(employee_id: str = WATCHED_EMPLOYEE) -> Column:
    return equals_ignore_case("employeeId", employee_id)


def employee_purchases(df: DataFrame, employee_id: str = WATCHED_EMPLOYEE) -> DataFrame:
    return df.where(by_employee(employee_id))


def audit_records(df: DataFrame, employee_id: str = WATCHED_EMPLOYEE) -> DataFrame:
    """Security audit records (date, employee, item) of the watched employee."""
    return employee_purchases(df, employee_id).select("seq", "purchaseDate", "employeeId", "itemPurchased")


def keyed_by_time(df: DataFrame) -> DataFrame:
    """Key each purchase by purchase time: epoch milliseconds and its 8-byte form."""
    millis = epoch_millis("purchaseDate")
    return df.withColumn("recordKey", millis).withColumn("keyBytes", long_key_bytes(millis))


def priced_purchases(df: DataFrame, threshold: float = DEFAULT_PRICE_THRESHOLD) -> DataFrame:
    """Purchases that go to the priced purchases log: over the threshold and dated."""
    return df.where(price_above(threshold) & F.col("purchaseDate").isNotNull())


def keyed_by_customer(df: DataFrame) -> DataFrame:
    """Key each purchase by customer id; Spark shuffles on it when a consumer needs it."""
    return df.withColumn("recordKey", F.col("customerId"))


def route_of(routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES, department: str = "department") -> Column:
    """Name of the first branch whose department matches ignoring case, else null."""
    expr = None
    for name, dept in routes:
        cond = equals_ignore_case(department, dept)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def route_by_department(df: DataFrame, routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES) -> DataFrame:
    """Routed purchases with a ``route`` column; unmatched rows are dropped."""
    return df.withColumn("route", route_of(routes)).where(F.col("route").isNotNull())


def branch(df: DataFrame, name: str, routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES) -> DataFrame:
    """The rows of one branch (first match wins across ``routes``)."""
    return df.where(route_of(routes) == F.lit(name))


def fanout_outputs(threshold: float = DEFAULT_PRICE_THRESHOLD,
                   employee_id: str = WATCHED_EMPLOYEE) -> Column:
    """Array of the retail outputs a masked purchase reaches."""
    return F.array_compact(F.array(
        route_of(),
        F.lit("patterns"),
        F.lit("rewards"),
        F.when(price_above(threshold) & F.col("purchaseDate").isNotNull(), F.lit("purchases")),
        F.when(by_employee(employee_id), F.lit("audit")),
    ))


def tag_fanout(df: DataFrame, threshold: float = DEFAULT_PRICE_THRESHOLD,
               employee_id: str = WATCHED_EMPLOYEE) -> DataFrame:
    """One row per (purchase, output) it reaches, from a single pass."""
    return df.select("seq", F.explode(fanout_outputs(threshold, employee_id)).alias("output"))


def split_event_time(df: DataFrame, time_col: str = "purchaseDate") -> tuple[DataFrame, DataFrame]:
    """(rows stamped with ``eventTime``, rows rejected for having no time)."""
    stamped = df.where(F.col(time_col).isNotNull()).withColumn("eventTime", F.col(time_col))
    return stamped, df.where(F.col(time_col).isNull())


def with_processing_time(df: DataFrame) -> DataFrame:
    """Stamp rows with the time the job handled them; no other value depends on it."""
    return df.withColumn("processingTime", F.current_timestamp())


def pattern_amounts(patterns: DataFrame) -> DataFrame:
    """Pattern count and amount per (zip code, item); nulls form their own groups."""
    return patterns.groupBy("zipCode", "item").agg(F.count(F.lit(1)).alias("purchases"),
                                                   F.sum("amount").alias("amount"))


def reward_standing(df: DataFrame) -> DataFrame:
    """Per reward key: purchases, money spent and points (the final running total)."""
    return (df.select(reward_key().alias("rewardKey"), purchase_total().alias("total"),
                      reward_points().alias("points"))
            .groupBy("rewardKey")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("total").alias("spent"),
                 F.sum("points").alias("points")))


def namesake_reward_keys(df: DataFrame, min_customers: int = 2) -> DataFrame:
    """Reward keys whose purchases carry several distinct customer ids.

    Distinct ids are counted by grouping on (key, id) first, so each key's ids
    are reduced map-side before the final count; a hot key never sends all its
    rows to one task.
    """
    keyed = df.select(reward_key().alias("rewardKey"), "customerId")
    per_id = keyed.groupBy("rewardKey", "customerId").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy("rewardKey")
            .agg(F.count("customerId").alias("customers"), F.sum("n").alias("purchases"))
            .where(F.col("customers") >= min_customers))
