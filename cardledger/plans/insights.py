"""Business views over the warehouse: client profiles, terminal turnover, travel between
cities, decline rates, dormant accounts, blocked clients' activity, expiring passports and
terminal concentration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.operators.sequence import with_neighbours
from cardledger.operators.timeslice import epoch_micros
from cardledger.plans.dimensions import (
    ACCOUNT_DIMENSION_STEP,
    BLOCKLIST_DIMENSION_STEP,
    CARD_DIMENSION_STEP,
    CUSTOMER_DIMENSION_STEP,
)
from cardledger.plans.enrich import TXN_ENRICH_STEP, Warehouse, with_terminal_city
from cardledger.plans.fraud import FRAUD_REPORT_STEP, full_report
from cardledger.plans.sqlsteps import with_steps
from cardledger.plans.staging import LATEST_TRANSACTIONS_STEP



def _zero() -> F.Column:
    return F.lit(0).cast("decimal(28,2)")


def _card_activity(latest: DataFrame) -> DataFrame:
    """Per card number: transactions, approved amount, latest time (one row per card)."""
    return latest.groupBy("card_no").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum(F.when(F.col("result") == "APPROVED", F.col("amount"))).alias("approved_amount"),
        F.max("txn_ts").alias("last_txn_ts"))


def _client_cards(wh: Warehouse) -> DataFrame:
    """Current cards of current accounts, with the account's client (not necessarily known)."""
    return wh.cards().select("card_no", "account_no").join(
        wh.accounts().select("account_no", "client_id"), "account_no")


def client_profiles(wh: Warehouse) -> DataFrame:
    """Aggregate first (per card, per client), then join the small per-client results."""
    accounts = wh.accounts().groupBy("client_id").agg(F.count(F.lit(1)).alias("accounts"))
    cc = _client_cards(wh)
    cards = cc.groupBy("client_id").agg(F.count(F.lit(1)).alias("cards"))
    txns = (cc.join(_card_activity(wh.latest()), "card_no").groupBy("client_id").agg(
        F.sum("txns").alias("txns"), F.sum("approved_amount").alias("approved_amount"),
        F.max("last_txn_ts").alias("last_txn_ts")))
    fraud = (full_report(wh).where(F.col("client_id").isNotNull()).groupBy("client_id")
             .agg(F.count(F.lit(1)).alias("fraud_rows"),
                  F.count_distinct("rule").alias("fraud_rules")))
    c = wh.customers().select("client_id", "full_name")
    j = (c.join(accounts, "client_id", "left").join(cards, "client_id", "left")
         .join(txns, "client_id", "left").join(fraud, "client_id", "left"))
    return j.select(
        "client_id", "full_name", F.coalesce("accounts", F.lit(0)).alias("accounts"),
        F.coalesce("cards", F.lit(0)).alias("cards"), F.coalesce("txns", F.lit(0)).alias("txns"),
        F.coalesce(F.col("approved_amount").cast("decimal(28,2)"), _zero()).alias("approved_amount"),
        "last_txn_ts", F.coalesce("fraud_rows", F.lit(0)).alias("fraud_rows"),
        F.coalesce("fraud_rules", F.lit(0)).alias("fraud_rules"))


def terminal_day_turnover(wh: Warehouse) -> DataFrame:
    """Aggregate per (terminal, day) first; the as-of join then meets one row per terminal-day
    instead of one per transaction."""
    per_day = wh.latest().groupBy("terminal_id", "txn_date").agg(
        F.count(F.lit(1)).alias("txns"), F.count_distinct("card_no").alias("cards"),
        F.coalesce(F.sum(F.when(F.col("result") == "APPROVED", F.col("amount")))
                   .cast("decimal(28,2)"), _zero()).alias("approved_amount"))
    return with_terminal_city(per_day, wh.terminal_history()).select(
        "terminal_id", "txn_date", "city", "txns", "cards", "approved_amount")


def city_moves(wh: Warehouse) -> DataFrame:
    """Consecutive operations of a card in two different known cities, counted per pair."""
    e = with_terminal_city(wh.latest(), wh.terminal_history()).select(
        "txn_id", "card_no", "txn_ts", "city").withColumn("_ts_us", epoch_micros("txn_ts"))
    n = with_neighbours(e, "card_no", "_ts_us", "txn_id", prev=["city", "txn_ts"])
    moves = n.where(F.col("city").isNotNull() & F.col("prev_city").isNotNull()
                    & (F.col("city") != F.col("prev_city")))
    return moves.groupBy(F.col("prev_city").alias("from_city"), F.col("city").alias("to_city")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("card_no").alias("cards"),
        F.min(F.timestamp_diff("SECOND", "prev_txn_ts", "txn_ts")).alias("min_gap_seconds"))


def top_decline_rates(latest: DataFrame, min_txns: int = 20, k: int = 20) -> DataFrame:
    stats = latest.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count_if(F.col("result") == "DECLINED").alias("declined")).where(
        F.col("txns") >= min_txns).withColumn(
        "decline_rate", F.col("declined").cast("double") / F.col("txns"))
    order = [F.col("decline_rate").desc(), F.col("txns").desc(), F.col("terminal_id").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), "terminal_id",
                      "txns", "declined", "decline_rate")


DORMANT_OPEN_ON = dt.date(2025, 9, 30)


def dormant(wh: Warehouse, open_on: dt.date = DORMANT_OPEN_ON) -> DataFrame:
    cards = wh.cards().select("card_no", "account_no")
    per_account = cards.groupBy("account_no").agg(F.count(F.lit(1)).alias("cards"))
    used = cards.join(wh.latest().select("card_no"), "card_no", "left_semi").select("account_no")
    open_acc = wh.accounts().where(F.col("valid_to") >= F.lit(open_on)).select(
        "account_no", "client_id")
    return (open_acc.join(per_account, "account_no").join(used, "account_no", "left_anti")
            .select("account_no", "client_id", "cards"))


def blocked_activity(wh: Warehouse) -> DataFrame:
    blocked = wh.customers().select("client_id", "document_no").join(
        wh.blocklist().select("document_no", "listed_on"), "document_no")
    txns = wh.latest().select("card_no", "txn_date", "result", "amount").join(
        _client_cards(wh).select("card_no", "client_id"), "card_no")
    after = txns.join(blocked.select("client_id", "listed_on"), "client_id").where(
        F.col("txn_date") >= F.col("listed_on")).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("txns_after"),
        F.count_if(F.col("result") == "APPROVED").alias("approved_after"),
        F.sum(F.when(F.col("result") == "APPROVED", F.col("amount"))).alias("_amt"))
    return blocked.join(after, "client_id", "left").select(
        "client_id", "document_no", "listed_on", F.coalesce("txns_after", F.lit(0)).alias("txns_after"),
        F.coalesce("approved_after", F.lit(0)).alias("approved_after"),
        F.coalesce(F.col("_amt").cast("decimal(28,2)"), _zero()).alias("approved_amount_after"))


def expiring_next_month(wh: Warehouse, first=dt.date(2025, 10, 1), last=dt.date(2025, 10, 31)):
    clients = wh.customers().where(F.col("document_valid_to").between(F.lit(first), F.lit(last)))
    last_use = (_client_cards(wh).join(_card_activity(wh.latest()), "card_no")
                .groupBy("client_id").agg(F.max("last_txn_ts").alias("last_txn_ts")))
    return clients.join(last_use, "client_id").select(
        "client_id", "full_name", "document_valid_to", "phone", "last_txn_ts")


def terminal_concentration(latest: DataFrame, k: int = 10) -> DataFrame:
    per = latest.groupBy("terminal_id").agg(F.count(F.lit(1)).alias("txns"))
    total = latest.agg(F.count(F.lit(1))).scalar()
    order = [F.col("txns").desc(), F.col("terminal_id").asc()]
    top = per.orderBy(*order).limit(k).withColumn("share", F.col("txns") / total)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("pos"), "terminal_id", "txns", "share",
                      F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0))
                      .alias("cumulative_share"))


def client_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return client_profiles(Warehouse.of(spark, source_dir))


def terminal_daily_turnover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return terminal_day_turnover(Warehouse.of(spark, source_dir))


def city_travel_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_moves(Warehouse.of(spark, source_dir))


def decline_rate_by_terminal_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_decline_rates(Warehouse.of(spark, source_dir).latest())


def dormant_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dormant(Warehouse.of(spark, source_dir))


def blocked_client_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return blocked_activity(Warehouse.of(spark, source_dir))


def expiring_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return expiring_next_month(Warehouse.of(spark, source_dir))


def hot_terminal_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return terminal_concentration(Warehouse.of(spark, source_dir).latest())


_CHAIN = (CARD_DIMENSION_STEP, ACCOUNT_DIMENSION_STEP, CUSTOMER_DIMENSION_STEP)
_CLIENT_TXNS = """
(SELECT a.client_id, t.* FROM latest_transactions t JOIN card_dimension c ON c.card_no = t.card_no
 JOIN account_dimension a ON a.account_no = c.account_no)
"""

CLIENT_PROFILE_SQL = with_steps(f"""
SELECT cu.client_id, cu.full_name,
       (SELECT count(*) FROM account_dimension a WHERE a.client_id = cu.client_id) AS accounts,
       (SELECT count(*) FROM card_dimension c JOIN account_dimension a ON a.account_no = c.account_no
        WHERE a.client_id = cu.client_id) AS cards,
       (SELECT count(*) FROM {_CLIENT_TXNS} x WHERE x.client_id = cu.client_id) AS txns,
       CAST(coalesce((SELECT sum(amount) FROM {_CLIENT_TXNS} x
                      WHERE x.client_id = cu.client_id AND x.result = 'APPROVED'), 0) AS DECIMAL(28,2))
         AS approved_amount,
       (SELECT max(txn_ts) FROM {_CLIENT_TXNS} x WHERE x.client_id = cu.client_id) AS last_txn_ts,
       (SELECT count(*) FROM fraud_report f WHERE f.client_id = cu.client_id) AS fraud_rows,
       (SELECT count(DISTINCT rule) FROM fraud_report f WHERE f.client_id = cu.client_id) AS fraud_rules
FROM customer_dimension cu
""", LATEST_TRANSACTIONS_STEP, *_CHAIN, FRAUD_REPORT_STEP)

TERMINAL_DAILY_TURNOVER_SQL = with_steps("""
SELECT terminal_id, txn_date, any_value(city) AS city, count(*) AS txns,
       count(DISTINCT card_no) AS cards,
       CAST(coalesce(sum(amount) FILTER (WHERE result = 'APPROVED'), 0) AS DECIMAL(28,2)) AS approved_amount
FROM txn_enrich GROUP BY terminal_id, txn_date
""", TXN_ENRICH_STEP)

CITY_TRAVEL_PAIRS_SQL = with_steps("""
SELECT prev_city AS from_city, city AS to_city, count(*) AS moves, count(DISTINCT card_no) AS cards,
       min(CAST(epoch(txn_ts) - epoch(prev_ts) AS BIGINT)) AS min_gap_seconds
FROM (SELECT card_no, city, txn_ts, lag(city) OVER w AS prev_city, lag(txn_ts) OVER w AS prev_ts
      FROM txn_enrich WINDOW w AS (PARTITION BY card_no ORDER BY txn_ts, txn_id)) m
WHERE city IS NOT NULL AND prev_city IS NOT NULL AND city <> prev_city
GROUP BY 1, 2
""", TXN_ENRICH_STEP)

DECLINE_RATE_BY_TERMINAL_SQL = with_steps("""
SELECT CAST(row_number() OVER (ORDER BY decline_rate DESC, txns DESC, terminal_id) AS INTEGER) AS pos,
       terminal_id, txns, declined, decline_rate
FROM (SELECT terminal_id, count(*) AS txns, count(*) FILTER (WHERE result = 'DECLINED') AS declined,
             CAST(count(*) FILTER (WHERE result = 'DECLINED') AS DOUBLE) / count(*) AS decline_rate
      FROM latest_transactions GROUP BY 1 HAVING count(*) >= 20) s
ORDER BY pos LIMIT 20
""", LATEST_TRANSACTIONS_STEP)

DORMANT_ACCOUNTS_SQL = with_steps("""
SELECT a.account_no, a.client_id, count(*) AS cards
FROM account_dimension a JOIN card_dimension c ON c.account_no = a.account_no
WHERE a.valid_to >= DATE '2025-09-30'
GROUP BY a.account_no, a.client_id
HAVING count(*) FILTER (WHERE c.card_no IN (SELECT card_no FROM latest_transactions)) = 0
""", LATEST_TRANSACTIONS_STEP, *_CHAIN)

BLOCKED_CLIENT_ACTIVITY_SQL = with_steps(f"""
SELECT cu.client_id, cu.document_no, b.listed_on,
       count(x.txn_id) AS txns_after, count(x.txn_id) FILTER (WHERE x.result = 'APPROVED') AS approved_after,
       CAST(coalesce(sum(x.amount) FILTER (WHERE x.result = 'APPROVED'), 0) AS DECIMAL(28,2)) AS approved_amount_after
FROM customer_dimension cu JOIN blocklist_dimension b ON b.document_no = cu.document_no
LEFT JOIN {_CLIENT_TXNS} x ON x.client_id = cu.client_id AND x.txn_date >= b.listed_on
GROUP BY cu.client_id, cu.document_no, b.listed_on
""", LATEST_TRANSACTIONS_STEP, *_CHAIN, BLOCKLIST_DIMENSION_STEP)

EXPIRING_DOCUMENTS_SQL = with_steps(f"""
SELECT cu.client_id, cu.full_name, cu.document_valid_to, cu.phone, max(x.txn_ts) AS last_txn_ts
FROM customer_dimension cu JOIN {_CLIENT_TXNS} x ON x.client_id = cu.client_id
WHERE cu.document_valid_to BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
GROUP BY 1, 2, 3, 4
""", LATEST_TRANSACTIONS_STEP, *_CHAIN)

HOT_TERMINAL_SHARE_SQL = with_steps("""
SELECT CAST(pos AS INTEGER) AS pos, terminal_id, txns, share,
       sum(share) OVER (ORDER BY pos) AS cumulative_share
FROM (SELECT row_number() OVER (ORDER BY txns DESC, terminal_id) AS pos, terminal_id, txns,
             CAST(txns AS DOUBLE) / (SELECT count(*) FROM latest_transactions) AS share
      FROM (SELECT terminal_id, count(*) AS txns FROM latest_transactions GROUP BY 1) t) r
WHERE pos <= 10
""", LATEST_TRANSACTIONS_STEP)
