"""Streaming jobs run over landed tables.

Each function replays a table as an arrival-ordered stream (see
:class:`~tidemark.sources.replay.OrderedReplay`), runs the streaming job
segment by segment from its checkpoint, and returns the job's outputs read
back from the folders it wrote. All folders live in a fresh run folder below
the session's shared work area.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark import service
from tidemark.operators import joins as joins_ops, market as market_ops
from tidemark.plans import market as market_jobs, retail as retail_jobs, ticks as tick_jobs
from tidemark.schemas import PURCHASE, TRADE
from tidemark.session import new_run_dir, session_time_zone
from tidemark.sources.changes import DAY, last_emitted
from tidemark.sources.codec import STATUS_BAD, STATUS_RECORD, decode_payloads
from tidemark.sources.replay import AVAILABLE_NOW, OrderedReplay
from tidemark.streaming import ingest, market, retail, tables, text, ticks
from tidemark.tables import read_table

DEFAULT_SEGMENTS = 2
RESTART_SEGMENTS = 3
POSITION = ("seq", "log_partition", "log_offset", "log_time")


class Run:
    """Folders of one job run: landing, checkpoints and outputs."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str = "job") -> str:
        return f"{self.root}/checkpoints/{name}"

    def replay(self, base: str, table: str, segments: int) -> OrderedReplay:
        return OrderedReplay(read_table(self.spark, base, table), self.path(f"landing/{table}"), segments)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _decoded(spark: SparkSession, stream: DataFrame, record) -> DataFrame:
    return decode_payloads(stream, record, keep=POSITION, session_tz=session_time_zone(spark))


# ----------------------------------------------------------------- market

def _volume_changes(spark: SparkSession, base: str, job: str, segments: int) -> DataFrame:
    run = Run(spark, job)
    replay = run.replay(base, "trades", segments)
    replay.run(lambda: market.start_share_volume_changes(
        replay.read_stream(), run.path("changes"), run.checkpoint(), AVAILABLE_NOW, seen_by=DAY))
    return last_emitted(_read(spark, run.path("changes")), ["symbol"]).select("symbol", "shares", "industry")


# Whatever the micro-batch sizes, each symbol's last emitted total equals the
# batch total over the whole log.
STREAM_SHARE_VOLUME_SQL = market_jobs.SHARE_VOLUME_BY_SYMBOL_SQL


def stream_share_volume(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Running share volume per symbol on a trade stream; returns each symbol's latest emitted total."""
    return _volume_changes(spark, base, "stream_share_volume", segments)


VOLUME_CHANGELOG_SQL = market_jobs.SHARE_VOLUME_BY_SYMBOL_SQL


def volume_changelog(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The per-symbol volume table's changelog; returns each symbol's last emitted change."""
    return _volume_changes(spark, base, "volume_changelog", segments)


# The stored table ends equal to the batch totals.
SHARE_VOLUME_UPSERT_SQL = market_jobs.SHARE_VOLUME_BY_SYMBOL_SQL


def share_volume_upsert(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The stored per-symbol volume table after merging every micro-batch's changes."""
    run = Run(spark, "share_volume_upsert")
    replay = run.replay(base, "trades", segments)
    replay.run(lambda: market.start_share_volume_upsert(
        replay.read_stream(), run.path("volume"), run.path("changes"), run.checkpoint(), AVAILABLE_NOW, seen_by=DAY))
    return market.volumes(market.volume_table(spark, run.path("volume")).read())


def _published_rankings(spark: SparkSession, base: str, job: str, segments: int, n: int) -> DataFrame:
    """Every ranking the live top-n job published, with the commit (batch id) that published it."""
    run = Run(spark, job)
    replay = run.replay(base, "trades", segments)
    replay.run(lambda: market.start_top_symbols(
        replay.read_stream(), run.path("rankings"), run.path("volume"), run.path("changes"), run.checkpoint(), n,
        AVAILABLE_NOW, seen_by=DAY))
    return _read(spark, run.path("rankings"))


def _top_symbols(spark: SparkSession, base: str, job: str, segments: int, n: int) -> DataFrame:
    newest = market.newest_per_group(_published_rankings(spark, base, job, segments, n), "industry")
    return newest.where("rank > 0").select("industry", "rank", "symbol", "shares")


# The last published ranking of every industry equals the batch top five.
STREAM_TOP_SYMBOLS_SQL = market_jobs.TOP_SYMBOLS_BY_INDUSTRY_SQL


def stream_top_symbols(spark: SparkSession, base: str, n: int = market_ops.DEFAULT_TOP_N,
                       segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Live top-n symbols per industry; returns the current ranking of every industry."""
    return _top_symbols(spark, base, "stream_top_symbols", segments, n)


LEADERBOARD_RESTART_RESUME_SQL = market_jobs.TOP_SYMBOLS_BY_INDUSTRY_SQL


def leaderboard_restart_resume(spark: SparkSession, base: str, n: int = market_ops.DEFAULT_TOP_N,
                               segments: int = RESTART_SEGMENTS) -> DataFrame:
    """The live top-n stopped after each segment and resumed from its checkpoint."""
    return _top_symbols(spark, base, "leaderboard_restart_resume", segments, n)


def _leaderboard_run(spark: SparkSession, base: str, job: str, segments: int) -> Run:
    run = Run(spark, job)
    replay = run.replay(base, "trade_feed", segments)

    def start():
        decoded = _decoded(spark, replay.read_stream(), TRADE)
        good = decoded.where(F.col("status") == STATUS_RECORD)
        bad = decoded.where(F.col("status") == STATUS_BAD).select("seq", "log_partition", "log_offset", "payload")
        quarantine = (bad.writeStream.format("parquet").option("path", run.path("quarantine"))
                      .option("checkpointLocation", run.checkpoint("quarantine")).trigger(availableNow=True).start())
        board = market.start_leaderboard(good, run.path("published"), run.path("lines"), run.path("volume"),
                                         run.path("changes"), run.checkpoint("leaderboard"), trigger=AVAILABLE_NOW)
        return [quarantine, board]

    replay.run(start)
    return run


def stock_leaderboard_job(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The market job over the raw trade log; returns each industry's latest leaderboard text."""
    run = _leaderboard_run(spark, base, "stock_leaderboard_job", segments)
    newest = market.newest_per_group(_read(spark, run.path("published")), "industry")
    return newest.where("leaderboard != ''").select("industry", "leaderboard")


def leaderboard_updates_feed(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Every leaderboard text the market job published, with the commit (batch id) that published it."""
    run = _leaderboard_run(spark, base, "leaderboard_updates_feed", segments)
    return _read(spark, run.path("published")).select("batch_id", "industry", "leaderboard")


def _feed_ingest(spark: SparkSession, base: str, table: str, record, job: str, segments: int) -> DataFrame:
    run = Run(spark, job)
    replay = run.replay(base, table, segments)
    replay.run(lambda: ingest.start_feed_ingest(replay.read_stream(), record, run.path("records"),
                                                run.path("quarantine"), run.checkpoint(), AVAILABLE_NOW,
                                                session_time_zone(spark)))
    return _read(spark, run.path("records")).drop("batch_id")


def trade_feed_ingest(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Typed trades landed from the raw trade log (bad payloads go to a quarantine folder)."""
    return _feed_ingest(spark, base, "trade_feed", TRADE, "trade_feed_ingest", segments)


def purchase_feed_ingest(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Typed purchases landed from the raw purchase log (bad payloads go to a quarantine folder)."""
    return _feed_ingest(spark, base, "purchase_feed", PURCHASE, "purchase_feed_ingest", segments)


# First and last trades of a bar are those of the earliest and latest time, then record number.
TRADE_BARS_JOB_SQL = f"""
SELECT symbol, to_timestamp(epoch_us(transactionTimestamp) // 3600000000 * 3600) AS barStart,
       first(sharePrice ORDER BY transactionTimestamp, seq) AS open, max(sharePrice) AS high, min(sharePrice) AS low,
       first(sharePrice ORDER BY transactionTimestamp DESC, seq DESC) AS close, CAST(sum(shares) AS BIGINT) AS volume,
       count(*) AS trades, sum(shares * sharePrice) / nullif(sum(shares), 0) AS averagePrice
FROM {market_jobs.TRADES_ONCE_SQL} WHERE symbol IS NOT NULL AND transactionTimestamp IS NOT NULL GROUP BY ALL"""


def trade_bars_job(spark: SparkSession, base: str, minutes: int = 60, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Price bars per symbol (open, high, low, close, volume) kept current from the trade stream, late trades included."""
    run = Run(spark, "trade_bars_job")
    replay = run.replay(base, "trades", segments)
    replay.run(lambda: tables.start_price_bars(replay.read_stream(), run.root, run.checkpoint(), minutes, AVAILABLE_NOW, DAY))
    return market_ops.price_bars(tables.bars_table(spark, run.root).read())


PORTFOLIO_VALUATION_JOB_SQL = f"""
SELECT *, position * tickPrice AS marketValue, position * tickPrice + soldAmount - boughtAmount AS profit FROM (
  SELECT customerId, h.symbol, position, boughtAmount, soldAmount, price AS tickPrice FROM (
    SELECT customerId, symbol, CAST(sum(CASE WHEN purchase THEN shares ELSE -shares END) AS BIGINT) AS position,
           sum(CASE WHEN purchase THEN shares * sharePrice ELSE 0.0 END) AS boughtAmount,
           sum(CASE WHEN purchase THEN 0.0 ELSE shares * sharePrice END) AS soldAmount
    FROM {market_jobs.TRADES_ONCE_SQL} WHERE customerId IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL) h
  LEFT JOIN ({tick_jobs.TICKER_LATEST_BY_SYMBOL_SQL}) k ON h.symbol = k.ticker_key)"""


def portfolio_valuation_job(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Every account's holdings at the latest ticker prices, from positions and prices that two streams keep current."""
    run = Run(spark, "portfolio_valuation_job")
    trades, prices = run.replay(base, "trades", segments), run.replay(base, "ticks", segments)
    trades.run(lambda: tables.start_positions(trades.read_stream(), run.root, run.checkpoint("positions"), AVAILABLE_NOW, DAY))
    prices.run(lambda: ticks.start_latest_upsert(prices.read_stream(), run.path("prices"), run.checkpoint("prices"), AVAILABLE_NOW))
    return market_ops.valued_positions(tables.positions_table(spark, run.root).read(),
                                       ticks.live_prices(ticks.latest_prices_table(spark, run.path("prices"))))


# ------------------------------------------------------------------ ticks

def _tick_changes(spark: SparkSession, base: str, job: str, segments: int) -> DataFrame:
    run = Run(spark, job)
    replay = run.replay(base, "ticks", segments)
    replay.run(lambda: ticks.start_tick_changelog(replay.read_stream(), run.path("changes"),
                                                  run.checkpoint(), AVAILABLE_NOW))
    return last_emitted(_read(spark, run.path("changes")), ["ticker_key"])


# Per key, the last change: its final row, a delete when that row's tick is null.
TICKER_CHANGELOG_SQL = """
SELECT ticker_key, tick IS NULL AS deleted, tick.price AS price, tick.symbol AS symbol FROM (
  SELECT ticker_key, tick,
         row_number() OVER (PARTITION BY ticker_key ORDER BY log_time DESC, seq DESC) AS rn
  FROM ticks WHERE ticker_key IS NOT NULL)
WHERE rn = 1"""


def ticker_changelog(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The latest-price table's changelog; returns each key's last emitted change (deletes included)."""
    return _tick_changes(spark, base, "ticker_changelog", segments).select("ticker_key", "deleted", "price", "symbol")


# The final state equals the tick log read as a table.
STREAM_LATEST_TICKS_SQL = tick_jobs.TICKER_LATEST_BY_SYMBOL_SQL


def stream_latest_ticks(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The latest tick per key maintained on a live stream; deleted keys absent."""
    changes = _tick_changes(spark, base, "stream_latest_ticks", segments)
    return changes.where(~F.col("deleted")).select("ticker_key", "price", "symbol", "seq")


TICKER_LATEST_UPSERT_SQL = tick_jobs.TICKER_LATEST_BY_SYMBOL_SQL


def ticker_latest_upsert(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The stored latest-price table after merging every micro-batch (deletes remove keys)."""
    run = Run(spark, "ticker_latest_upsert")
    replay = run.replay(base, "ticks", segments)
    replay.run(lambda: ticks.start_latest_upsert(replay.read_stream(), run.path("latest"),
                                                 run.checkpoint(), AVAILABLE_NOW))
    return ticks.live_prices(ticks.latest_prices_table(spark, run.path("latest")))


def ticker_stream_vs_table_job(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The tick log shown as an event stream and as a latest-value table, both printed with labels.

    Returns the final content of both views: ``stream`` has every tick
    record, ``table`` the live keys with their newest value.
    """
    run = Run(spark, "ticker_stream_vs_table_job")
    replay = run.replay(base, "ticks", segments)
    replay.run(lambda: [
        ticks.start_tick_events(replay.read_stream(), run.path("events"), run.path("event_lines"),
                                run.checkpoint("events"), AVAILABLE_NOW),
        ticks.start_tick_changelog(replay.read_stream(), run.path("changes"), run.checkpoint("table"),
                                   AVAILABLE_NOW, lines_dir=run.path("table_lines")),
    ])
    events = _read(spark, run.path("events")).select("view", "seq", "ticker_key", "price", "symbol")
    table = (last_emitted(_read(spark, run.path("changes")), ["ticker_key"]).where(~F.col("deleted"))
             .select(F.lit("table").alias("view"), "seq", "ticker_key", "price", "symbol"))
    return events.unionByName(table)


# ----------------------------------------------------------------- retail

# The route folders read back hold exactly the batch routes.
STREAM_DEPARTMENT_ROUTES_SQL = retail_jobs.DEPARTMENT_ROUTES_SQL


def stream_department_routes(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Coffee and electronics purchases of a live stream, written as one folder per route."""
    run = Run(spark, "stream_department_routes")
    replay = run.replay(base, "purchases", segments)
    replay.run(lambda: retail.start_route_folders(replay.read_stream(), run.path("routes"),
                                                  run.checkpoint(), AVAILABLE_NOW, DAY))
    return _read(spark, run.path("routes")).select("seq", "route", "department")


# The audit table ends with one row per purchase of the watched employee.
PURCHASE_AUDIT_JOB_SQL = retail_jobs.EMPLOYEE_AUDIT_RECORDS_SQL


def purchase_audit_job(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The audit table appended by a live stream, once per purchase of the watched employee."""
    run = Run(spark, "purchase_audit_job")
    replay = run.replay(base, "purchases", segments)
    replay.run(lambda: retail.start_audit(replay.read_stream(), run.path("audit"), run.checkpoint(),
                                          trigger=AVAILABLE_NOW, seen_by=DAY))
    return _read(spark, run.path("audit")).select("seq", "purchaseDate", "employeeId", "itemPurchased")


def _reward_points(spark: SparkSession, base: str, job: str, segments: int) -> DataFrame:
    run = Run(spark, job)
    replay = run.replay(base, "purchases", segments)
    replay.run(lambda: retail.start_reward_points(replay.read_stream(), run.path("rewards"), run.path("state"),
                                                  run.checkpoint(), AVAILABLE_NOW, DAY))
    return _read(spark, run.path("rewards")).select("seq", "rewardKey", "currentRewardPoints", "totalRewardPoints")


# One reward row per purchase, equal to the batch running totals.
STREAM_REWARD_POINTS_SQL = retail_jobs.RUNNING_REWARD_POINTS_SQL


def stream_reward_points(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Running reward points per customer name kept in stream state; one row per purchase."""
    return _reward_points(spark, base, "stream_reward_points", segments)


REWARDS_RESTART_RESUME_SQL = retail_jobs.RUNNING_REWARD_POINTS_SQL


def rewards_restart_resume(spark: SparkSession, base: str, segments: int = RESTART_SEGMENTS) -> DataFrame:
    """The reward stream stopped after each segment and resumed from its checkpoint."""
    return _reward_points(spark, base, "rewards_restart_resume", segments)


def late_purchase_join(spark: SparkSession, base: str, window_minutes: int = 20,
                       lateness_minutes: int = retail.DEFAULT_LATENESS_MINUTES,
                       segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Coffee/electronics pairs from a live stream with a bounded lateness allowance."""
    run = Run(spark, "late_purchase_join")
    replay = run.replay(base, "purchases", segments)
    replay.run(lambda: retail.start_late_join(replay.read_stream(), run.path("pairs"), run.checkpoint(),
                                              window_minutes, lateness_minutes, AVAILABLE_NOW))
    return _read(spark, run.path("pairs")).select("coffeeSeq", "electronicsSeq", "customerId",
                                                  "coffeeTime", "electronicsTime")


def late_pair_misses(spark: SparkSession, base: str, window_minutes: int = 20,
                     lateness_minutes: int = retail.DEFAULT_LATENESS_MINUTES,
                     segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Pairs of the exact coffee/electronics join that the live join missed under its
    lateness allowance, with how far each purchase was behind the stream's
    event-time front when it arrived; comparing those with the allowance sizes it."""
    found = late_purchase_join(spark, base, window_minutes, lateness_minutes, segments).select(
        "coffeeSeq", "electronicsSeq")
    exact = retail_jobs.coffee_electronics_pairs(spark, base, window_minutes)
    missed = exact.join(found, ["coffeeSeq", "electronicsSeq"], "left_anti")
    arrivals = retail_jobs.purchases(spark, base, "log_time", "purchaseDate")
    behind = joins_ops.minutes_behind_front(arrivals, "purchaseDate").select("seq", "minutesBehind")
    return (missed
            .join(behind.withColumnRenamed("seq", "coffeeSeq")
                  .withColumnRenamed("minutesBehind", "coffeeMinutesBehind"), "coffeeSeq", "left")
            .join(behind.withColumnRenamed("seq", "electronicsSeq")
                  .withColumnRenamed("minutesBehind", "electronicsMinutesBehind"), "electronicsSeq", "left")
            .select("coffeeSeq", "electronicsSeq", "customerId", "coffeeTime", "electronicsTime",
                    "coffeeMinutesBehind", "electronicsMinutesBehind"))


def _fanout_counts(spark: SparkSession, run: Run) -> DataFrame:
    """Records per sink over all micro-batches; a sink that never got a record counts 0."""
    written = [_read(spark, run.path(f"out/{sink}")).select(F.lit(sink).alias("sink"))
               for sink in retail.SINKS if _exists(spark, run.path(f"out/{sink}"))]
    sinks = spark.createDataFrame([(s,) for s in retail.SINKS], "sink string")
    if not written:
        return sinks.select("sink", F.lit(0).cast("bigint").alias("records"))
    rows = written[0]
    for more in written[1:]:
        rows = rows.unionByName(more)
    counts = rows.groupBy("sink").agg(F.count(F.lit(1)).alias("records"))
    return sinks.join(counts, "sink", "left").select("sink", F.coalesce("records", F.lit(0)).alias("records"))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def _fanout(spark: SparkSession, base: str, job: str, segments: int) -> DataFrame:
    run = Run(spark, job)
    replay = run.replay(base, "purchase_feed", segments)
    replay.run(lambda: retail.start_retail_fanout(_decoded(spark, replay.read_stream(), PURCHASE),
                                                  run.path("out"), run.checkpoint(), AVAILABLE_NOW))
    return _fanout_counts(spark, run)


def retail_fanout_job(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The retail fan-out over the raw purchase log; returns the record count of each sink."""
    return _fanout(spark, base, "retail_fanout_job", segments)


def retail_fanout_restart(spark: SparkSession, base: str, segments: int = RESTART_SEGMENTS) -> DataFrame:
    """The retail fan-out stopped after each segment and resumed from its checkpoint."""
    return _fanout(spark, base, "retail_fanout_restart", segments)


def retail_rewards_job(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The stateful retail job; returns the reward record of every purchase with its running total."""
    run = Run(spark, "retail_rewards_job")
    replay = run.replay(base, "purchase_feed", segments)
    replay.run(lambda: retail.start_retail_rewards(_decoded(spark, replay.read_stream(), PURCHASE),
                                                   run.path("out"), run.path("state"), run.checkpoint(),
                                                   AVAILABLE_NOW))
    return _read(spark, run.path("out/rewards")).select(
        "seq", "rewardKey", "purchaseTotal", "currentRewardPoints", "totalRewardPoints", "daysFromLastPurchase")


def retail_join_job(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The joining retail job; returns the correlated coffee/electronics pairs it found."""
    run = Run(spark, "retail_join_job")
    replay = run.replay(base, "purchase_feed", segments)
    replay.run(lambda: retail.start_retail_join(_decoded(spark, replay.read_stream(), PURCHASE), run.path("out"),
                                                (run.checkpoint("outputs"), run.checkpoint("pairs")),
                                                trigger=AVAILABLE_NOW))
    return _read(spark, run.path("out/pairs")).select(
        "coffeeSeq", "electronicsSeq", "customerId", "itemsPurchased", "totalAmount",
        "firstPurchaseTime", "secondPurchaseTime")


def daily_store_sales_job(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Each store's daily sales kept current from the raw purchase log; re-sent records count once, late ones on their day."""
    run = Run(spark, "daily_store_sales_job")
    replay = run.replay(base, "purchase_feed", segments)
    replay.run(lambda: tables.start_daily_sales(replay.read_stream(), run.root, run.checkpoint(), AVAILABLE_NOW))
    return tables.daily_sales_table(spark, run.root).read().drop("part")


def live_retail_job(spark: SparkSession, base: str, segments: int = RESTART_SEGMENTS, flush: str = "0 seconds") -> DataFrame:
    """The retail job left running while the raw purchase log arrives, stopped once and resumed; returns what it published."""
    run = Run(spark, "live_retail_job")
    arriving = OrderedReplay(read_table(spark, base, "purchase_feed").drop("seq"), run.path("landing"), segments)
    query = None
    for k in range(arriving.segment_count()):
        arriving.land(k)
        if k < 2:  # started on the first segment, started again on the second
            if query:
                query.stop()
            query = service.start_retail(spark, run.path("landing"), run.path("out"), flush=flush)
        query.processAllAvailable()
    query.stop()
    return _read(spark, run.path("out/records")).drop("batch_id")


# ------------------------------------------------------------------- text

def text_uppercase_job(spark: SparkSession, base: str, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """The text job: upper-cased texts written to an output log folder, read back."""
    run = Run(spark, "text_uppercase_job")
    replay = run.replay(base, "texts", segments)
    replay.run(lambda: text.start_uppercase(replay.read_stream(), run.path("out"), run.checkpoint(), AVAILABLE_NOW))
    return _read(spark, run.path("out")).select("seq", "msg_key", "msg_text")
