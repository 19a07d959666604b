"""Retail purchase jobs over the ``purchases`` table.

The table is landed at least once: rows sharing a ``seq`` are identical
copies, and every job counts them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tidemark.functions import epoch_millis, long_key_bytes, mask_card, reward_key, reward_points
from tidemark.operators import customers, joins, retail, trips
from tidemark.operators.rewards import running_total_by_key
from tidemark.schemas import PURCHASE_COLUMNS
from tidemark.session import new_run_dir, session_time_zone
from tidemark.sources import log
from tidemark.sources.codec import encode_json
from tidemark.tables import distinct_by_seq, read_table, written


def purchases(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """One row per logged purchase, narrowed to ``columns`` (all when none are named)."""
    cols = columns or ("log_time", *PURCHASE_COLUMNS)
    return distinct_by_seq(read_table(spark, base, "purchases"), *cols)


def purchase_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The purchase table with repeated landings removed; every column unchanged."""
    return purchases(spark, base)


def quarantine_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the rows a run of ``job`` rejects."""
    return new_run_dir(spark, f"quarantine/{job}")


def masked_purchases(spark: SparkSession, base: str, rejected_dir: str | None = None) -> DataFrame:
    """Purchases with the card masked; those without a card are written to ``rejected_dir``."""
    rows = purchases(spark, base, "creditCardNumber", "customerId", "itemPurchased", "department",
                     "employeeId", "quantity", "price", "purchaseDate")
    good, rejected = retail.split_null_cards(rows)
    rejected.write.parquet(rejected_dir or quarantine_dir(spark, "masked_purchases"))
    return good.select("seq", "customerId", mask_card("creditCardNumber").alias("maskedCard"),
                       "itemPurchased", "department", "employeeId", "quantity", "price", "purchaseDate")


def purchase_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase projected to its shopping pattern: zip code, item, date and amount spent."""
    rows = purchases(spark, base, "zipCode", "itemPurchased", "purchaseDate", "price", "quantity")
    return retail.purchase_patterns(rows)


def purchase_rewards(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase's own reward record: key from the customer's name, total spent and points."""
    rows = purchases(spark, base, "firstName", "lastName", "price", "quantity")
    return retail.purchase_rewards(rows)


def purchases_over_price(spark: SparkSession, base: str, threshold: float = retail.DEFAULT_PRICE_THRESHOLD) -> DataFrame:
    """Purchases whose unit price is strictly above the threshold."""
    # The filter sits below the de-duplication, so it is pushed into the scan.
    rows = read_table(spark, base, "purchases").where(retail.price_above(threshold))
    return distinct_by_seq(rows, "customerId", "itemPurchased", "quantity", "price", "purchaseDate")


def employee_purchases(spark: SparkSession, base: str, employee_id: str = retail.WATCHED_EMPLOYEE) -> DataFrame:
    """Purchases rung up by one employee id, compared ignoring case but not trimmed."""
    rows = read_table(spark, base, "purchases").where(retail.by_employee(employee_id))
    return distinct_by_seq(rows, "employeeId", "storeId", "itemPurchased", "purchaseDate")


def employee_audit_records(spark: SparkSession, base: str, employee_id: str = retail.WATCHED_EMPLOYEE,
                           audit_dir: str | None = None) -> DataFrame:
    """Audit records of the watched employee, written to an audit table and read back.

    The table is overwritten as a whole, so running the job again leaves it
    as if it ran once.
    """
    rows = read_table(spark, base, "purchases").where(retail.by_employee(employee_id))
    records = distinct_by_seq(rows, "purchaseDate", "employeeId", "itemPurchased")
    target = audit_dir or f"{new_run_dir(spark, 'employee_audit')}/audit"
    records.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def purchases_keyed_by_time(spark: SparkSession, base: str) -> DataFrame:
    """Priced purchases keyed by purchase time in epoch milliseconds, with the 8-byte key."""
    rows = purchases(spark, base, "price", "purchaseDate")
    return retail.keyed_by_time(retail.priced_purchases(rows)).select("seq", "recordKey", "keyBytes", "price")


def purchases_keyed_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Purchases re-keyed by customer id, as done before joining one customer's purchases."""
    rows = purchases(spark, base, "customerId", "department", "purchaseDate", "price")
    return retail.keyed_by_customer(rows).select("seq", "recordKey", "department", "purchaseDate", "price")


def department_routes(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase routed to the coffee or electronics branch (first match, ignoring case); others dropped."""
    rows = purchases(spark, base, "department")
    return retail.route_by_department(rows).select("seq", "route", "department")


def masked_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Write masked purchases to a folder per retail output, in one pass; returns what reached each output."""
    good, _ = retail.split_null_cards(purchases(spark, base))
    masked = retail.mask_purchases(good)
    out = new_run_dir(spark, "masked_fanout")
    masked.select("*", F.explode(retail.fanout_outputs()).alias("output")).write.partitionBy("output").parquet(out)
    return spark.read.parquet(out).select("seq", "output")


def _routed_for_pairs(spark: SparkSession, base: str) -> DataFrame:
    rows = purchases(spark, base, "customerId", "purchaseDate", "department", "itemPurchased", "price")
    return retail.route_by_department(rows)


def coffee_electronics_pairs(spark: SparkSession, base: str,
                             window_minutes: int = joins.DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """Every coffee and electronics purchase of one customer at most the window apart, in either order."""
    pairs = joins.coffee_electronics_pairs(_routed_for_pairs(spark, base), window_minutes)
    return pairs.select("coffeeSeq", "electronicsSeq", "customerId", "coffeeTime", "electronicsTime")


def correlated_purchases(spark: SparkSession, base: str,
                         window_minutes: int = joins.DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """Each coffee/electronics pair merged into one record: customer, items, summed unit prices, both times."""
    return joins.correlate_pairs(joins.coffee_electronics_pairs(_routed_for_pairs(spark, base), window_minutes))


def customer_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per customer, how many coffee/electronics pairs occurred and their combined amount."""
    return joins.customer_pair_counts(correlated_purchases(spark, base))


def running_reward_points(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase with the reward points its customer name has earned so far, in arrival order."""
    rows = read_table(spark, base, "purchases").select(
        "seq", "log_time", reward_key().alias("rewardKey"), reward_points().alias("currentRewardPoints"))
    totals = running_total_by_key(rows, "rewardKey", "currentRewardPoints", ("log_time", "seq"),
                                  out="totalRewardPoints", drop_copies=True)
    return totals.select("seq", "rewardKey", "currentRewardPoints", "totalRewardPoints")


def reward_points_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Final standing per reward key: purchases, money spent and points."""
    return retail.reward_standing(purchases(spark, base, "firstName", "lastName", "price", "quantity"))


def pattern_amount_by_zip_item(spark: SparkSession, base: str) -> DataFrame:
    """Purchase pattern amounts summed per store zip code and item."""
    return retail.pattern_amounts(purchase_patterns(spark, base))


def namesake_reward_keys(spark: SparkSession, base: str) -> DataFrame:
    """Reward keys (last,first name) shared by several customer ids, whose points are pooled."""
    return retail.namesake_reward_keys(purchases(spark, base, "firstName", "lastName", "customerId"))


def event_time_purchases(spark: SparkSession, base: str, rejected_dir: str | None = None) -> DataFrame:
    """Purchases stamped with their purchase date as event time; those without one are written to ``rejected_dir``."""
    stamped, rejected = retail.split_event_time(purchases(spark, base, "purchaseDate"))
    rejected.write.parquet(rejected_dir or quarantine_dir(spark, "event_time_purchases"))
    return stamped.select("seq", "eventTime")


def processing_time_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Purchases stamped with the time they were processed rather than when they happened."""
    return retail.with_processing_time(purchases(spark, base, "price")).select("seq", "price", "processingTime")


def route_metrics_tap(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Count purchases passing the coffee, electronics and priced branches while
    the routed rows are written, in the same pass, as named metrics."""
    rows = purchases(spark, base, "department", "price")
    route = retail.route_of()
    taps = Observation("retail_branches")
    tapped = rows.withColumn("route", route).observe(
        taps,
        F.count_if(F.col("route") == "coffee").alias("coffee"),
        F.count_if(F.col("route") == "electronics").alias("electronics"),
        F.count_if(retail.price_above()).alias("purchases"),
    )
    target = out_dir or f"{new_run_dir(spark, 'route_metrics_tap')}/routed"
    tapped.write.mode("overwrite").parquet(target)
    metrics = taps.get
    return spark.createDataFrame([(name, int(metrics.get(name) or 0)) for name in ("coffee", "electronics", "purchases")],
                                 "metric string, value bigint")


def pattern_json_encode(spark: SparkSession, base: str) -> DataFrame:
    """Purchase patterns encoded as UTF-8 JSON in the wire format of the patterns log."""
    tz = session_time_zone(spark)
    patterns = purchase_patterns(spark, base)
    return patterns.select("seq", encode_json(patterns, ["zipCode", "item", "date", "amount"], ("date",), tz)
                           .alias("json"))


def purchase_json_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Masked purchases written as JSON lines (one record per line) to a folder;
    returns (seq, json) of the exported records."""
    rows, _ = retail.split_null_cards(purchases(spark, base, *PURCHASE_COLUMNS))
    masked = retail.mask_purchases(rows)
    out = masked.select("seq", encode_json(masked, PURCHASE_COLUMNS, ("purchaseDate",),
                                           session_time_zone(spark)).alias("json"))
    target = out_dir or f"{new_run_dir(spark, 'purchase_json_export')}/purchases"
    log.write_text_lines(out, target, "json")
    return out


def time_keyed_log_sink(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Priced purchases in the ``purchases`` log: key is the purchase time as an
    8-byte long, value the masked purchase JSON."""
    rows, _ = retail.split_null_cards(purchases(spark, base, *PURCHASE_COLUMNS))
    priced = retail.mask_purchases(retail.priced_purchases(rows))
    value = encode_json(priced, PURCHASE_COLUMNS, ("purchaseDate",), session_time_zone(spark))
    records = log.keyed_records(priced, "purchases", long_key_bytes(epoch_millis("purchaseDate")), value)
    target = out_dir or f"{new_run_dir(spark, 'time_keyed_log_sink')}/purchases"
    log.write_log(records, target)
    return log.read_log(spark, target)


def shopping_trips(spark: SparkSession, base: str, gap_minutes: float = trips.DEFAULT_GAP_MINUTES) -> DataFrame:
    """Each customer's purchases grouped into shopping trips across stores, parted by gaps of over 20 minutes."""
    rows = purchases(spark, base, "customerId", "purchaseDate", "storeId", "department", "price", "quantity")
    return trips.shopping_trips(rows, gap_minutes)


def department_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of departments visited on the same trip, and how much more often than by chance."""
    return trips.department_affinity(written(shopping_trips(spark, base).select("departments"), "trip_departments"))


def customer_value_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's last purchase, number of purchases and money spent, each scored from 1 to 5 among all customers."""
    totals = customers.customer_totals(purchases(spark, base, "customerId", "purchaseDate", "price", "quantity"))
    return customers.scored_customers(written(totals, "customer_totals"))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of each week's new customers come back in the weeks after, and what they spend."""
    cohorts = customers.weekly_cohorts(purchases(spark, base, "customerId", "purchaseDate", "price", "quantity"))
    return customers.retention(written(cohorts, "weekly_cohorts"))


# Reference SQL (DuckDB, tables registered as views by name) stating what the
# jobs above return; tests compare the Spark results with it.
PURCHASES_ONCE_SQL = """(SELECT DISTINCT seq, log_time, firstName, lastName, customerId, creditCardNumber,
  itemPurchased, department, employeeId, quantity, price, purchaseDate, zipCode, storeId FROM purchases)"""

REWARD_KEY_SQL = "coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null')"
POINTS_SQL = "CAST(trunc(price * quantity) AS BIGINT)"
ROUTE_SQL = ("CASE WHEN lower(department) = 'coffee' THEN 'coffee' "
             "WHEN lower(department) = 'electronics' THEN 'electronics' END")

PURCHASE_DEDUP_SQL = f"SELECT * FROM {PURCHASES_ONCE_SQL}"

MASKED_PURCHASES_SQL = f"""
SELECT seq, customerId,
       CASE WHEN len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) < 4 THEN 'xxxx'
            ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4] END
         AS maskedCard,
       itemPurchased, department, employeeId, quantity, price, purchaseDate
FROM {PURCHASES_ONCE_SQL} WHERE creditCardNumber IS NOT NULL"""

PURCHASE_PATTERNS_SQL = f"""
SELECT seq, zipCode, itemPurchased AS item, purchaseDate AS date, price * quantity AS amount
FROM {PURCHASES_ONCE_SQL}"""

PURCHASE_REWARDS_SQL = f"""
SELECT seq, {REWARD_KEY_SQL} AS rewardKey, price * quantity AS purchaseTotal,
       {POINTS_SQL} AS currentRewardPoints, {POINTS_SQL} AS totalRewardPoints,
       CAST(0 AS INTEGER) AS daysFromLastPurchase
FROM {PURCHASES_ONCE_SQL}"""

PURCHASES_OVER_PRICE_SQL = f"""
SELECT seq, customerId, itemPurchased, quantity, price, purchaseDate FROM {PURCHASES_ONCE_SQL} WHERE price > 5.0"""

EMPLOYEE_PURCHASES_SQL = f"""
SELECT seq, employeeId, storeId, itemPurchased, purchaseDate FROM {PURCHASES_ONCE_SQL}
WHERE lower(employeeId) = '48971'"""

EMPLOYEE_AUDIT_RECORDS_SQL = f"""
SELECT seq, purchaseDate, employeeId, itemPurchased FROM {PURCHASES_ONCE_SQL} WHERE lower(employeeId) = '48971'"""

PURCHASES_KEYED_BY_TIME_SQL = f"""
SELECT seq, epoch_ms(purchaseDate) AS recordKey, unhex(lpad(hex(epoch_ms(purchaseDate)), 16, '0')) AS keyBytes, price
FROM {PURCHASES_ONCE_SQL} WHERE price > 5.0 AND purchaseDate IS NOT NULL"""

PURCHASES_KEYED_BY_CUSTOMER_SQL = f"""
SELECT seq, customerId AS recordKey, department, purchaseDate, price FROM {PURCHASES_ONCE_SQL}"""

DEPARTMENT_ROUTES_SQL = f"""
SELECT seq, {ROUTE_SQL} AS route, department FROM {PURCHASES_ONCE_SQL} WHERE ({ROUTE_SQL}) IS NOT NULL"""

MASKED_FANOUT_SQL = f"""
SELECT seq, {ROUTE_SQL} AS output FROM {PURCHASES_ONCE_SQL}
  WHERE creditCardNumber IS NOT NULL AND ({ROUTE_SQL}) IS NOT NULL
UNION ALL SELECT seq, 'patterns' FROM {PURCHASES_ONCE_SQL} WHERE creditCardNumber IS NOT NULL
UNION ALL SELECT seq, 'rewards' FROM {PURCHASES_ONCE_SQL} WHERE creditCardNumber IS NOT NULL
UNION ALL SELECT seq, 'purchases' FROM {PURCHASES_ONCE_SQL}
  WHERE creditCardNumber IS NOT NULL AND price > 5.0 AND purchaseDate IS NOT NULL
UNION ALL SELECT seq, 'audit' FROM {PURCHASES_ONCE_SQL}
  WHERE creditCardNumber IS NOT NULL AND lower(employeeId) = '48971'"""

PAIRS_SQL = f"""
SELECT c.seq AS coffeeSeq, e.seq AS electronicsSeq, c.customerId AS customerId,
       c.purchaseDate AS coffeeTime, e.purchaseDate AS electronicsTime,
       c.itemPurchased AS coffeeItem, e.itemPurchased AS electronicsItem,
       c.price AS coffeePrice, e.price AS electronicsPrice
FROM (SELECT * FROM {PURCHASES_ONCE_SQL} WHERE ({ROUTE_SQL}) = 'coffee') c
JOIN (SELECT * FROM {PURCHASES_ONCE_SQL} WHERE ({ROUTE_SQL}) = 'electronics') e
  ON c.customerId = e.customerId
 AND abs(epoch_us(c.purchaseDate) - epoch_us(e.purchaseDate)) <= 1200000000"""

COFFEE_ELECTRONICS_PAIRS_SQL = f"""
SELECT coffeeSeq, electronicsSeq, customerId, coffeeTime, electronicsTime FROM ({PAIRS_SQL})"""

CORRELATED_PURCHASES_SQL = f"""
SELECT coffeeSeq, electronicsSeq, customerId,
       list_filter([coffeeItem, electronicsItem], lambda x: x IS NOT NULL) AS itemsPurchased,
       coalesce(coffeePrice, 0.0) + coalesce(electronicsPrice, 0.0) AS totalAmount,
       coffeeTime AS firstPurchaseTime, electronicsTime AS secondPurchaseTime
FROM ({PAIRS_SQL})"""

CUSTOMER_PAIR_COUNTS_SQL = f"""
SELECT customerId, count(*) AS pairs, count(DISTINCT electronicsSeq) AS electronicsPurchases,
       sum(totalAmount) AS totalAmount
FROM ({CORRELATED_PURCHASES_SQL}) GROUP BY customerId"""

RUNNING_REWARD_POINTS_SQL = f"""
SELECT seq, {REWARD_KEY_SQL} AS rewardKey, {POINTS_SQL} AS currentRewardPoints,
       CAST(sum({POINTS_SQL}) OVER (PARTITION BY {REWARD_KEY_SQL} ORDER BY log_time, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS totalRewardPoints
FROM {PURCHASES_ONCE_SQL}"""

REWARD_POINTS_BY_NAME_SQL = f"""
SELECT {REWARD_KEY_SQL} AS rewardKey, count(*) AS purchases, sum(price * quantity) AS spent,
       CAST(sum({POINTS_SQL}) AS BIGINT) AS points
FROM {PURCHASES_ONCE_SQL} GROUP BY 1"""

PATTERN_AMOUNT_BY_ZIP_ITEM_SQL = f"""
SELECT zipCode, item, count(*) AS purchases, sum(amount) AS amount
FROM ({PURCHASE_PATTERNS_SQL}) GROUP BY zipCode, item"""

NAMESAKE_REWARD_KEYS_SQL = f"""
SELECT {REWARD_KEY_SQL} AS rewardKey, count(DISTINCT customerId) AS customers, count(*) AS purchases
FROM {PURCHASES_ONCE_SQL} GROUP BY 1 HAVING count(DISTINCT customerId) >= 2"""

EVENT_TIME_PURCHASES_SQL = f"""
SELECT seq, purchaseDate AS eventTime FROM {PURCHASES_ONCE_SQL} WHERE purchaseDate IS NOT NULL"""

ROUTE_METRICS_TAP_SQL = f"""
SELECT 'coffee' AS metric, count(*) FILTER (WHERE ({ROUTE_SQL}) = 'coffee') AS value FROM {PURCHASES_ONCE_SQL}
UNION ALL SELECT 'electronics', count(*) FILTER (WHERE ({ROUTE_SQL}) = 'electronics') FROM {PURCHASES_ONCE_SQL}
UNION ALL SELECT 'purchases', count(*) FILTER (WHERE price > 5.0) FROM {PURCHASES_ONCE_SQL}"""

SHOPPING_TRIPS_SQL = f"""
SELECT customerId, min(purchaseDate) AS tripStart, max(purchaseDate) AS tripEnd, count(*) AS purchases,
       count(DISTINCT storeId) AS stores,
       coalesce(list_sort(list(DISTINCT lower(department)) FILTER (department IS NOT NULL)), []) AS departments,
       sum(price * quantity) AS amount
FROM (SELECT *, sum(starts) OVER (PARTITION BY customerId ORDER BY purchaseDate) AS run FROM (
  SELECT *, CAST(epoch_us(purchaseDate) - lag(epoch_us(purchaseDate)) OVER (PARTITION BY customerId ORDER BY purchaseDate)
                 > 1200000000 AS INTEGER) AS starts
  FROM {PURCHASES_ONCE_SQL} WHERE customerId IS NOT NULL AND purchaseDate IS NOT NULL))
GROUP BY customerId, coalesce(run, 0)"""

DEPARTMENT_AFFINITY_SQL = f"""
WITH trips AS (SELECT row_number() OVER () AS trip, departments FROM ({SHOPPING_TRIPS_SQL})),
     visits AS (SELECT trip, unnest(departments) AS department FROM trips),
     single AS (SELECT department, count(*) AS trips FROM visits GROUP BY department),
     pairs AS (SELECT a.department AS a, b.department AS b, count(*) AS trips
               FROM visits a JOIN visits b ON a.trip = b.trip AND a.department < b.department GROUP BY ALL)
SELECT a AS departmentA, b AS departmentB, pairs.trips, sa.trips AS tripsA, sb.trips AS tripsB,
       pairs.trips * (SELECT count(*) FROM trips)::DOUBLE / (sa.trips * sb.trips::DOUBLE) AS lift
FROM pairs JOIN single sa ON a = sa.department JOIN single sb ON b = sb.department"""

# rank() - 1 customers have a lower value.
CUSTOMER_VALUE_SCORES_SQL = f"""
SELECT customerId, lastPurchase, purchases, spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY lastPurchase) - 1) // count(*) OVER () AS INTEGER) AS recencyScore,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequencyScore,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS spendScore
FROM (SELECT customerId, max(purchaseDate) AS lastPurchase, count(*) AS purchases, round(sum(price * quantity), 2) AS spent
      FROM {PURCHASES_ONCE_SQL} WHERE customerId IS NOT NULL AND purchaseDate IS NOT NULL GROUP BY customerId)"""

CUSTOMER_RETENTION_SQL = f"""
WITH weeks AS (SELECT customerId, CAST(date_trunc('week', purchaseDate) AS DATE) AS week, sum(price * quantity) AS spent
               FROM {PURCHASES_ONCE_SQL} WHERE customerId IS NOT NULL AND purchaseDate IS NOT NULL GROUP BY ALL),
     first AS (SELECT customerId, min(week) AS firstWeek FROM weeks GROUP BY customerId),
     later AS (SELECT firstWeek, count(*) AS newCustomers,
                      CAST(unnest(generate_series(firstWeek, (SELECT max(week) FROM weeks), INTERVAL 7 DAY)) AS DATE) AS week
               FROM first GROUP BY firstWeek)
SELECT firstWeek, CAST((week - firstWeek) // 7 AS INTEGER) AS weeksLater, newCustomers,
       count(customerId) AS customers, coalesce(sum(spent), 0.0) AS spent
FROM later LEFT JOIN (SELECT * FROM weeks JOIN first USING (customerId)) USING (firstWeek, week) GROUP BY ALL"""
