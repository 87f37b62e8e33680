"""Daily turnover sheet: opening balance, credits, debits and closing balance of every account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.plans.enrich import TXN_ENRICH_STEP, Warehouse
from cardledger.plans.sqlsteps import with_steps

FIRST_DAY = dt.date(2025, 9, 1)
LAST_DAY = dt.date(2025, 9, 30)


def turnover_sheet(latest: DataFrame, cards: DataFrame, accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per account and day from ``first`` to ``last``, with or without transactions.

    Approved deposits are credits, approved payments and withdrawals debits. Balances start from
    zero before the earliest transaction known, so they may be negative. The transactions are summed
    per account and day before any account's days are put in order, so a busy account is one row a day.
    """
    before = first - dt.timedelta(days=1)  # one row for all earlier days together

    def total(*op_types: str) -> Column:
        return F.sum(F.when(F.col("op_type").isin(*op_types), F.col("amount")).otherwise(0)).cast("decimal(28,2)")

    moved = latest.where((F.col("result") == "APPROVED") & (F.col("txn_date") <= F.lit(last)))
    daily = (moved.join(cards.select("card_no", "account_no"), "card_no")
             .groupBy("account_no", F.greatest("txn_date", F.lit(before)).alias("txn_date"))
             .agg(total("DEPOSIT").alias("credits"), total("PAYMENT", "WITHDRAW").alias("debits")))
    by_account = daily.groupBy("account_no").agg(F.map_from_entries(F.collect_list(
        F.struct("txn_date", F.struct("credits", "debits")))).alias("days"))
    sheet = accounts.select("account_no").join(by_account, "account_no", "left").select(
        "account_no", "days", F.explode(F.sequence(F.lit(before), F.lit(last))).alias("txn_date"))
    day = F.try_element_at("days", "txn_date")
    nothing = F.lit(0).cast("decimal(28,2)")
    sheet = sheet.select("account_no", "txn_date", F.coalesce(day["credits"], nothing).alias("credits"),
                         F.coalesce(day["debits"], nothing).alias("debits"))
    w = Window.partitionBy("account_no").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    sheet = sheet.withColumn("closing", F.sum(F.col("credits") - F.col("debits")).over(w).cast("decimal(28,2)"))
    opening = (F.col("closing") - F.col("credits") + F.col("debits")).cast("decimal(28,2)")
    return sheet.where(F.col("txn_date") >= F.lit(first)).select(
        "account_no", "txn_date", opening.alias("opening"), "credits", "debits", "closing")


def turnover_sheet_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.of(spark, source_dir)
    return turnover_sheet(wh.latest(), wh.cards(), wh.accounts(), FIRST_DAY, LAST_DAY)


TURNOVER_SHEET_SQL = with_steps(f"""
SELECT a.account_no, CAST(g.d AS DATE) AS txn_date,
       CAST(coalesce(sum(s.amount) FILTER (s.txn_date < g.d), 0) AS DECIMAL(28,2)) AS opening,
       CAST(coalesce(sum(s.amount) FILTER (s.txn_date = g.d AND s.amount > 0), 0) AS DECIMAL(28,2)) AS credits,
       CAST(coalesce(-sum(s.amount) FILTER (s.txn_date = g.d AND s.amount < 0), 0) AS DECIMAL(28,2)) AS debits,
       CAST(coalesce(sum(s.amount), 0) AS DECIMAL(28,2)) AS closing
FROM account_dimension a CROSS JOIN generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) g(d)
LEFT JOIN (SELECT account_no, txn_date, CASE WHEN op_type = 'DEPOSIT' THEN amount ELSE -amount END AS amount
           FROM txn_enrich WHERE result = 'APPROVED') s ON s.account_no = a.account_no AND s.txn_date <= g.d
GROUP BY 1, 2
""", TXN_ENRICH_STEP)
