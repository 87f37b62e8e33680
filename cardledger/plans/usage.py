"""Card usage over time: small stored summaries per day, regular payments, and which past days a
change of card, account, client or blocklist data makes stale.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.operators.latest import latest_per_key
from cardledger.plans.enrich import Warehouse
from cardledger.plans.sqlsteps import with_steps
from cardledger.plans.staging import LATEST_TRANSACTIONS_STEP, conform_transactions, latest_from_conformed
from cardledger.session import new_work_dir
from cardledger.sources.tables import replace_partitions, stored, write_partitioned

FIRST_DAY, LAST_DAY = dt.date(2025, 9, 1), dt.date(2025, 9, 30)


class DailyCardSummaries:
    """One row per day under ``root``: its transactions and a sketch of its different cards.

    Sketches of several days merge without counting a card twice, with an error of about 1 %, so
    any period is answered from at most one small row a day.
    """

    SKETCH_SIZE = 14  # 2^14 registers
    SCHEMA = "txns bigint, cards binary, txn_date date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/daily-cards"

    def refresh(self, fact: DataFrame, days: Sequence[dt.date]) -> None:
        """Replace the summaries of ``days``, reading only these from ``fact``."""
        rows = fact.where(F.col("txn_date").isin(list(days))).groupBy("txn_date").agg(
            F.count("*").alias("txns"), F.hll_sketch_agg("card_no", self.SKETCH_SIZE).alias("cards"))
        rows = rows.select("txns", "cards", "txn_date")
        staged = f"{self.path}-staged-{uuid.uuid4().hex}"
        write_partitioned(rows.coalesce(1), staged, "txn_date")
        replace_partitions(self.spark, staged, rows.schema, self.path, "txn_date", list(days))

    def periods(self, first: dt.date, last: dt.date) -> DataFrame:
        """Every period of days from ``first`` to ``last`` with its cards and transactions."""
        day = F.col("first_day")
        every = self.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("first_day")).select(
            "first_day", F.explode(F.sequence(day, F.lit(last))).alias("last_day"))
        by_day = every.select("*", F.explode(F.sequence("first_day", "last_day")).alias("txn_date"))
        stored = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        return by_day.join(F.broadcast(stored), "txn_date", "left").groupBy("first_day", "last_day").agg(
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("cards")), F.lit(0)).cast("double").alias("cards_estimate"),
            F.coalesce(F.sum("txns"), F.lit(0)).alias("txns"))


def days_touched(before: DataFrame, delivered: DataFrame) -> list[dt.date]:
    """Days that the operations of ``delivered`` are on, or were on in ``before``."""
    moved = before.join(delivered.select("txn_id"), "txn_id", "left_semi")
    return sorted(r[0] for r in delivered.select("txn_date").union(moved.select("txn_date")).distinct().collect())


def recurring_payments(latest: DataFrame) -> DataFrame:
    """Cards that pay at a terminal at regular gaps, and the day on which the next payment is due.

    There must be three payment days at least and no gap under 5 days; the longest gap may be 2 days
    longer than the shortest. Payments are summed per day first, so a busy pair is one row a day.
    """
    paid = latest.where((F.col("op_type") == "PAYMENT") & (F.col("result") == "APPROVED"))
    days = paid.groupBy("card_no", "terminal_id", "txn_date").agg(F.sum("amount").alias("amount"))
    gap = F.datediff("txn_date", F.lag("txn_date").over(Window.partitionBy("card_no", "terminal_id").orderBy("txn_date")))
    pairs = days.withColumn("gap", gap).groupBy("card_no", "terminal_id").agg(
        F.count("*").alias("payments"), F.min("txn_date").alias("first_day"), F.max("txn_date").alias("last_day"),
        F.round(F.avg("gap")).cast("int").alias("usual_gap"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.min("gap").alias("shortest"), F.max("gap").alias("longest"))
    regular = pairs.where("payments >= 3 AND shortest >= 5 AND longest <= shortest + 2")
    return regular.select("card_no", "terminal_id", "payments", "first_day", "last_day", "usual_gap",
                          F.date_add("last_day", F.col("usual_gap")).alias("next_due"), "amount")


def active_cards_by_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the summaries of the month's first half, take in the other files, answer all periods."""
    summaries, half = DailyCardSummaries(spark, new_work_dir(spark, "card-summaries")), F.lit(dt.date(2025, 9, 15))
    # One pass finds the newest version of each operation in either half; files without a date come first.
    delivery = F.when(F.col("file_date") > half, 2).when(F.col("file_date") <= half, 1).otherwise(0)
    lines = conform_transactions(Warehouse.of(spark, source_dir).feeds.transactions.repartition("txn_id"))
    versions = stored(latest_from_conformed(lines.withColumn("delivery", delivery), "delivery").select(
        "txn_id", "txn_date", "card_no", "delivery"), "card-use", "zstd")
    before, delivered = versions.where("delivery = 1"), versions.where("delivery = 2")
    after = latest_per_key(versions, ["txn_id"], [F.col("delivery").desc()])
    summaries.refresh(before, [r[0] for r in before.select("txn_date").distinct().collect()])
    summaries.refresh(after, days_touched(before, delivered))
    return summaries.periods(FIRST_DAY, LAST_DAY)


def recurring_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recurring_payments(Warehouse.of(spark, source_dir).latest())


RECURRING_PAYMENTS_SQL = with_steps("""
SELECT card_no, terminal_id, payments, first_day, last_day, usual_gap, last_day + usual_gap AS next_due, amount
FROM (SELECT card_no, terminal_id, count(*) AS payments, min(txn_date) AS first_day, max(txn_date) AS last_day,
             CAST(floor((max(txn_date) - min(txn_date)) / (count(*) - 1) + 0.5) AS INTEGER) AS usual_gap,
             CAST(sum(amount) AS DECIMAL(28,2)) AS amount, min(gap) AS shortest, max(gap) AS longest
      FROM (SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY card_no, terminal_id ORDER BY txn_date) AS gap
            FROM (SELECT card_no, terminal_id, txn_date, sum(amount) AS amount FROM latest_transactions
                  WHERE op_type = 'PAYMENT' AND result = 'APPROVED' GROUP BY 1, 2, 3) d) g
      GROUP BY 1, 2 HAVING count(*) >= 3) p
WHERE shortest >= 5 AND longest <= shortest + 2
""", LATEST_TRANSACTIONS_STEP)

# The exact counts that the estimates approach.
ACTIVE_CARDS_BY_PERIOD_SQL = with_steps(f"""
SELECT a.d AS first_day, b.d AS last_day, CAST(count(DISTINCT t.card_no) AS DOUBLE) AS cards_estimate, count(t.card_no) AS txns
FROM (SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) s(x)) a
JOIN (SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) s(x)) b ON a.d <= b.d
LEFT JOIN latest_transactions t ON t.txn_date BETWEEN a.d AND b.d
GROUP BY 1, 2
""", LATEST_TRANSACTIONS_STEP)
