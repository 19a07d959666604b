"""Shopping trips: runs of a customer's purchases with only short gaps between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.rewards import purchase_total
from tidemark.operators.ranges import range_number, range_width

DEFAULT_GAP_MINUTES = 20


def shopping_trips(purchases: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES, ranges: int | None = None) -> DataFrame:
    """One row per trip: a longest run of a customer's purchases, each at most the gap after the one before.

    Purchases without a customer or a date are left out. Runs are found within
    ranges of time first, so a busy customer is spread over many tasks, and
    summed up there. Then each customer's runs are stitched where only the
    border of a range parted them. A customer has few of these: no more than
    there are gaps and ranges in the time that the log covers.
    """
    n = ranges or 4 * int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dated = purchases.where(F.col("customerId").isNotNull() & F.col("purchaseDate").isNotNull())
    dated = dated.withColumn("_range", range_number("purchaseDate", range_width(dated, "purchaseDate", n)))

    def numbered(rows: DataFrame, keys: list[str], time: str, last: str) -> DataFrame:
        ordered = Window.partitionBy(*keys).orderBy(time)
        pause = F.unix_micros(time) - F.unix_micros(F.lag(last).over(ordered))
        return (rows.withColumn("_starts", F.when(pause > int(gap_minutes * 60_000_000), 1).otherwise(0))
                .withColumn("_run", F.sum("_starts").over(ordered)))

    runs = (numbered(dated, ["customerId", "_range"], "purchaseDate", "purchaseDate")
            .groupBy("customerId", "_range", "_run")
            .agg(F.min("purchaseDate").alias("tripStart"), F.max("purchaseDate").alias("tripEnd"), F.count("*").alias("purchases"),
                 F.collect_set("storeId").alias("stores"), F.collect_set(F.lower("department")).alias("departments"),
                 F.sum(purchase_total()).alias("amount")).drop("_run"))

    def together(sets: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(sets)))

    return (numbered(runs, ["customerId"], "tripStart", "tripEnd")
            .groupBy("customerId", "_run")
            .agg(F.min("tripStart").alias("tripStart"), F.max("tripEnd").alias("tripEnd"), F.sum("purchases").alias("purchases"),
                 F.size(together("stores")).cast("long").alias("stores"), F.sort_array(together("departments")).alias("departments"),
                 F.sum("amount").alias("amount"))
            .drop("_run"))


def department_affinity(trips: DataFrame) -> DataFrame:
    """For each pair of departments on one trip, how many trips have both, how many each, and how far beyond chance.

    Trips are counted by their set of departments before pairs are made, so
    pairs are made once for each set that occurs, not for each trip.
    """
    sets = trips.groupBy("departments").agg(F.count("*").alias("n"))
    every = sets.agg(F.sum("n")).scalar()
    single = sets.select(F.explode("departments").alias("department"), "n").groupBy("department").agg(F.sum("n").alias("n"))
    pairs = (sets.select("n", "departments", F.posexplode("departments").alias("_at", "departmentA"))
             .select("n", "departmentA", F.explode(F.slice("departments", F.col("_at") + 2, F.size("departments"))).alias("departmentB"))
             .groupBy("departmentA", "departmentB").agg(F.sum("n").alias("trips")))
    return (pairs.join(single.select(F.col("department").alias("departmentA"), F.col("n").alias("tripsA")), "departmentA")
            .join(single.select(F.col("department").alias("departmentB"), F.col("n").alias("tripsB")), "departmentB")
            .select("departmentA", "departmentB", "trips", "tripsA", "tripsB",
                    (F.col("trips") * every.cast("double") / (F.col("tripsA") * F.col("tripsB").cast("double"))).alias("lift")))
