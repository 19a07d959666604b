"""Record schemas. Field names follow the wire format so JSON stays compatible."""

from pyspark.sql import types as T

PURCHASE_FIELDS = [
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("creditCardNumber", T.StringType()),
    T.StructField("itemPurchased", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("employeeId", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("purchaseDate", T.TimestampType()),
    T.StructField("zipCode", T.StringType()),
    T.StructField("storeId", T.StringType()),
]
PURCHASE = T.StructType(PURCHASE_FIELDS)
PURCHASE_COLUMNS = [f.name for f in PURCHASE_FIELDS]

TRADE_FIELDS = [
    T.StructField("symbol", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("shares", T.IntegerType()),
    T.StructField("sharePrice", T.DoubleType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("transactionTimestamp", T.TimestampType()),
    T.StructField("purchase", T.BooleanType()),
]
TRADE = T.StructType(TRADE_FIELDS)
TRADE_COLUMNS = [f.name for f in TRADE_FIELDS]

TICK = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("symbol", T.StringType()),
])

# Landed tables: the record plus its position in the log.
LOG_POSITION = [
    T.StructField("seq", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
]
PURCHASES_TABLE = T.StructType(LOG_POSITION + PURCHASE_FIELDS)
TRADES_TABLE = T.StructType(LOG_POSITION + TRADE_FIELDS)
TICKS_TABLE = T.StructType(LOG_POSITION + [
    T.StructField("ticker_key", T.StringType()),
    T.StructField("tick", TICK),
])
TEXTS_TABLE = T.StructType(LOG_POSITION + [
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_text", T.StringType()),
])

# A raw log of JSON payloads, as a message broker hands them out.
FEED_TABLE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
])

TABLE_SCHEMAS = {
    "purchases": PURCHASES_TABLE,
    "trades": TRADES_TABLE,
    "ticks": TICKS_TABLE,
    "texts": TEXTS_TABLE,
    "purchase_feed": FEED_TABLE,
    "trade_feed": FEED_TABLE,
}

# Outputs of the streaming jobs.
SHARE_VOLUME = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("shares", T.LongType()),
    T.StructField("industry", T.StringType()),
])
# Share volume as it is stored, with the first trade, which decides the industry.
VOLUME_PARTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("shares", T.LongType()),
    T.StructField("first", T.StructType(LOG_POSITION[::-1] + [T.StructField("industry", T.StringType())])),
])
REWARD_ROW = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("rewardKey", T.StringType()),
    T.StructField("currentRewardPoints", T.LongType()),
    T.StructField("totalRewardPoints", T.LongType()),
])
REWARD_TOTAL = T.StructType([T.StructField("rewardKey", T.StringType()), T.StructField("total", T.LongType())])

_BAR_TRADE = T.StructType([T.StructField("time", T.TimestampType()), T.StructField("seq", T.LongType()), T.StructField("price", T.DoubleType())])
BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("barStart", T.TimestampType()),
    T.StructField("first", _BAR_TRADE),
    T.StructField("last", _BAR_TRADE),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("trades", T.LongType()),
    T.StructField("amount", T.DoubleType()),
])
POSITIONS = T.StructType([
    T.StructField("customerId", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("boughtAmount", T.DoubleType()),
    T.StructField("soldAmount", T.DoubleType()),
])
STORE_DAY = [T.StructField("saleDate", T.DateType()), T.StructField("storeId", T.StringType())]
# Purchases of one customer in one store on one day.
VISITS = T.StructType(STORE_DAY + [
    T.StructField("customerId", T.StringType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])
DAILY_SALES = T.StructType(STORE_DAY + [
    T.StructField("purchases", T.LongType()),
    T.StructField("customers", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])
