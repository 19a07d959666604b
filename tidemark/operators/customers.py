"""Customers by how recently, how often and for how much they bought, and how many of them come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.dates import utc_day
from tidemark.functions.rewards import purchase_total

LEVELS = 5
#: Counts that one step of the search below takes from each open interval.
BINS = 4096


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Last purchase, number of purchases and money spent, in whole cents, of each customer."""
    dated = purchases.where(F.col("customerId").isNotNull() & F.col("purchaseDate").isNotNull())
    return dated.groupBy("customerId").agg(F.max("purchaseDate").alias("lastPurchase"), F.count("*").alias("purchases"),
                                           F.round(F.sum(purchase_total()), 2).alias("spent"))


def values_at_ranks(df: DataFrame, columns: Sequence[str], ranks: Sequence[int]) -> dict[str, list[int]]:
    """The exact value at each of ``ranks``, from 0, in ascending order of each column; columns are whole numbers without null.

    No sort is needed: the interval that holds a value is cut into ``BINS``,
    the rows in them are counted, and the bin with the rank is the next
    interval, until it is a single number.
    """
    ends = df.agg(*(f(c) for c in columns for f in (F.min, F.max))).first()
    # Column, start and end of the interval, and the rank within it, for each value sought.
    sought = [[c, ends[2 * i], ends[2 * i + 1] + 1, r] for i, c in enumerate(columns) for r in ranks]
    while spans := sorted({(c, a, b) for c, a, b, _ in sought if b - a > 1}):
        widths = [-(-(b - a) // BINS) for _, a, b in spans]
        bins = [F.when((F.col(c) >= a) & (F.col(c) < b), F.struct(F.lit(i).alias("span"), F.expr(f"(`{c}` - ({a}L)) div {w}L").alias("bin")))
                for i, ((c, a, b), w) in enumerate(zip(spans, widths))]
        counts: dict[int, list[tuple[int, int]]] = {}
        for span, at, n in df.select(F.inline(F.array_compact(F.array(*bins)))).groupBy("span", "bin").count().collect():
            counts.setdefault(span, []).append((at, n))
        for one in sought:
            if tuple(one[:3]) in spans:
                i = spans.index(tuple(one[:3]))
                for at, n in sorted(counts[i]):
                    if one[3] < n:
                        break
                    one[3] -= n
                one[1], one[2] = one[1] + at * widths[i], min(one[1] + (at + 1) * widths[i], one[2])
    values = [a for _, a, _, _ in sought]
    return {c: values[i * len(ranks):(i + 1) * len(ranks)] for i, c in enumerate(columns)}


def scored_customers(totals: DataFrame) -> DataFrame:
    """Add scores from 1 to ``LEVELS``: one more for each fifth of all customers that have a lower value.

    ``totals`` (:func:`customer_totals`) is read several times, so it should
    be a written table. Customers with equal values get equal scores.
    """
    whole = totals.withColumns({"_recency": F.unix_micros("lastPurchase"), "_frequency": F.col("purchases"),
                                "_spend": F.round(F.col("spent") * 100).cast("long")})
    n = totals.count()
    measures = ("_recency", "_frequency", "_spend")
    # A value has at least k fifths of all below it if it exceeds the last of these k fifths.
    limits = values_at_ranks(whole, measures, [-(-k * n // LEVELS) - 1 for k in range(1, LEVELS)]) if n else dict.fromkeys(measures, [])

    def score(measure: str) -> Column:
        return sum((F.when(F.col(measure) > v, 1).otherwise(0) for v in limits[measure]), F.lit(1))

    return whole.select("customerId", "lastPurchase", "purchases", "spent",
                        *(score(m).cast("int").alias(f"{m[1:]}Score") for m in measures))


def weekly_cohorts(purchases: DataFrame) -> DataFrame:
    """Customers and money spent by the week of a customer's first purchase and the week of buying; weeks start on Monday.

    Purchases without a customer or a date are left out. They are summed by
    customer and week before a customer's weeks are brought together.
    """
    dated = purchases.where(F.col("customerId").isNotNull() & F.col("purchaseDate").isNotNull())
    weeks = dated.groupBy("customerId", F.trunc(utc_day("purchaseDate"), "week").alias("week")).agg(F.sum(purchase_total()).alias("spent"))
    return (weeks.withColumn("firstWeek", F.min("week").over(Window.partitionBy("customerId")))
            .groupBy("firstWeek", "week").agg(F.count("*").alias("customers"), F.sum("spent").alias("spent")))


def retention(cohorts: DataFrame) -> DataFrame:
    """How many of each week's new customers bought again in each week up to the last one, weeks without any included.

    ``cohorts`` (:func:`weekly_cohorts`) is read several times, so it should be
    a written table.
    """
    last = F.lit(cohorts.agg(F.max("week")).first()[0]).cast("date")
    weeks = F.sequence("firstWeek", last, F.expr("interval 7 days"))
    began = cohorts.where("week = firstWeek").select("firstWeek", F.col("customers").alias("newCustomers"), F.explode(weeks).alias("week"))
    return began.join(cohorts, ["firstWeek", "week"], "left").select(
        "firstWeek", (F.datediff("week", "firstWeek") / 7).cast("int").alias("weeksLater"), "newCustomers",
        F.coalesce("customers", F.lit(0)).alias("customers"), F.coalesce("spent", F.lit(0.0)).alias("spent"))
