"""Window analytics per day and per card.

Per-card sequences use ``operators.sequence`` (two-level windows over day slices) and
trailing-time frames use ``operators.timeslice``, so a card with a very large share of the
transactions never lands in a single task. Per-day ranking partitions by day, whose rows are
one per active terminal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.operators.sequence import with_neighbours
from cardledger.operators.timeslice import MICROS_PER_MINUTE, epoch_micros, time_sliced
from cardledger.plans.enrich import TXN_ENRICH_STEP, Warehouse, with_terminal_city
from cardledger.plans.sqlsteps import with_steps
from cardledger.plans.staging import LATEST_TRANSACTIONS_STEP


def daily_terminal_ranks(latest: DataFrame) -> DataFrame:
    turnover = (latest.where(F.col("result") == "APPROVED").groupBy("txn_date", "terminal_id")
                .agg(F.sum("amount").cast("decimal(28,2)").alias("turnover")))
    w = Window.partitionBy("txn_date").orderBy(F.col("turnover").desc(), F.col("terminal_id"))
    ties = Window.partitionBy("txn_date").orderBy(F.col("turnover").desc())
    return turnover.select("txn_date", "terminal_id", "turnover",
                           F.rank().over(ties).alias("rnk"), F.dense_rank().over(ties).alias("dense_rnk"),
                           F.row_number().over(w).alias("row_no"), F.ntile(4).over(w).alias("quartile"))


def card_neighbours(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Previous and next operation of the same card, the gap, the card's first operation and
    its last known city."""
    e = with_terminal_city(latest, history).select(
        "txn_id", "card_no", "txn_ts", "terminal_id", "amount", "city"
    ).withColumn("_ts_us", epoch_micros("txn_ts"))
    n = with_neighbours(e, "card_no", "_ts_us", "txn_id", prev=["txn_ts", "terminal_id"],
                        nxt=["amount"], last_known=["city"], key_first=["txn_ts"])
    return n.select("txn_id", "card_no", "prev_txn_ts", "prev_terminal_id",
                    F.timestamp_diff("SECOND", "prev_txn_ts", "txn_ts").alias("gap_seconds"),
                    F.col("next_amount"), F.col("first_txn_ts"),
                    F.col("last_known_city"))


def card_running_totals(latest: DataFrame) -> DataFrame:
    a = latest.where(F.col("result") == "APPROVED").select(
        "txn_id", "card_no", "txn_ts", "amount").withColumn("_ts_us", epoch_micros("txn_ts"))
    n = with_neighbours(a, "card_no", "_ts_us", "txn_id", running_sum=["amount"],
                        key_total=["amount"], trailing=("amount", 5))
    return n.select(
        "txn_id", "card_no", F.col("running_amount").cast("decimal(28,2)").alias("running_total"),
        (F.col("trail_amount").cast("double") / F.col("trail_rows")).alias("moving_avg_5"),
        F.try_divide(F.col("amount").cast("double"), F.col("total_amount").cast("double"))
        .alias("share_of_card"))


def trailing_day_activity(latest: DataFrame, hours: int = 24, slice_hours: int = 96) -> DataFrame:
    """Per transaction: the card's transactions, amount and distinct terminals within
    ``[txn_ts - hours, txn_ts]``, over (card, time slice) partitions with look-back copies.

    A transaction enters the window at its own time and leaves it ``hours`` later. A terminal
    enters with the first of its transactions that follow each other within ``hours`` and leaves
    with the last. Running totals over these events give all three figures, so the work grows
    with a card's transactions and not with their square.
    """
    look = hours * 60 * MICROS_PER_MINUTE
    base = latest.select("txn_id", "card_no", "amount", "terminal_id", epoch_micros("txn_ts").alias("_ts_us"))
    sliced = time_sliced(base, "_ts_us", look, max(slice_hours * 60 * MICROS_PER_MINUTE, look)).repartition(
        "card_no", "_slice")
    visits = Window.partitionBy("card_no", "_slice", "terminal_id").orderBy("_ts_us", "txn_id")
    at = F.col("_ts_us")
    known = F.col("terminal_id").isNotNull()
    comes = known & F.coalesce(at - F.lag(at).over(visits) > look, F.lit(True))
    goes = known & F.coalesce(F.lead(at).over(visits) - at > look, F.lit(True))
    spans = sliced.withColumn("_comes", comes.cast("int")).withColumn("_goes", goes.cast("int"))
    events = spans.select("card_no", "_slice", F.explode(F.array(
        F.struct(at.alias("at"), F.lit(1).alias("n"), F.col("amount"), F.col("_comes").alias("terminals"),
                 "txn_id", "_own"),
        F.struct((at + look + 1).alias("at"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount"),
                 (-F.col("_goes")).alias("terminals"), "txn_id", F.lit(False).alias("_own")))).alias("e"))
    w = Window.partitionBy("card_no", "_slice").orderBy("e.at").rangeBetween(Window.unboundedPreceding, 0)
    return events.select(
        "e.txn_id", "card_no", "e._own", F.sum("e.n").over(w).alias("txns_24h"),
        F.sum("e.amount").over(w).cast("decimal(28,2)").alias("amount_24h"),
        F.sum("e.terminals").over(w).alias("terminals_24h")).where("_own").drop("_own")


def window_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_terminal_ranks(Warehouse.of(spark, source_dir).latest())


def window_offset_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.of(spark, source_dir)
    return card_neighbours(wh.latest(), wh.terminal_history())


def window_rows_frame_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_running_totals(Warehouse.of(spark, source_dir).latest())


def window_range_frame_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trailing_day_activity(Warehouse.of(spark, source_dir).latest())


WINDOW_RANK_SQL = with_steps("""
SELECT txn_date, terminal_id, turnover,
       CAST(rank() OVER ties AS INTEGER) AS rnk, CAST(dense_rank() OVER ties AS INTEGER) AS dense_rnk,
       CAST(row_number() OVER w AS INTEGER) AS row_no, CAST(ntile(4) OVER w AS INTEGER) AS quartile
FROM (SELECT txn_date, terminal_id, CAST(sum(amount) AS DECIMAL(28,2)) AS turnover
      FROM latest_transactions WHERE result = 'APPROVED' GROUP BY 1, 2) t
WINDOW w AS (PARTITION BY txn_date ORDER BY turnover DESC, terminal_id),
       ties AS (PARTITION BY txn_date ORDER BY turnover DESC)
""", LATEST_TRANSACTIONS_STEP)

WINDOW_OFFSET_SQL = with_steps("""
SELECT txn_id, card_no, lag(txn_ts) OVER w AS prev_txn_ts, lag(terminal_id) OVER w AS prev_terminal_id,
       CAST(epoch(txn_ts) - epoch(lag(txn_ts) OVER w) AS BIGINT) AS gap_seconds,
       lead(amount) OVER w AS next_amount, first_value(txn_ts) OVER w AS first_txn_ts,
       last_value(city IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_known_city
FROM txn_enrich WINDOW w AS (PARTITION BY card_no ORDER BY txn_ts, txn_id)
""", TXN_ENRICH_STEP)

WINDOW_ROWS_FRAME_SQL = with_steps("""
SELECT txn_id, card_no,
       CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total,
       avg(CAST(amount AS DOUBLE)) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg_5,
       CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER (PARTITION BY card_no) AS DOUBLE), 0) AS share_of_card
FROM latest_transactions WHERE result = 'APPROVED'
WINDOW w AS (PARTITION BY card_no ORDER BY txn_ts, txn_id)
""", LATEST_TRANSACTIONS_STEP)

WINDOW_RANGE_FRAME_SQL = with_steps("""
SELECT a.txn_id, a.card_no, count(*) AS txns_24h, CAST(sum(b.amount) AS DECIMAL(28,2)) AS amount_24h,
       count(DISTINCT b.terminal_id) AS terminals_24h
FROM latest_transactions a JOIN latest_transactions b
  ON a.card_no = b.card_no AND b.txn_ts BETWEEN a.txn_ts - INTERVAL 24 HOUR AND a.txn_ts
GROUP BY a.txn_id, a.card_no
""", LATEST_TRANSACTIONS_STEP)
