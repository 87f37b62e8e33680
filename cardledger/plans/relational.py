"""Projections, filters, joins, set operations, sorting and parameterised SQL over the
warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.plans.dimensions import (
    ACCOUNT_DIMENSION_STEP,
    BLOCKLIST_DIMENSION_STEP,
    CARD_DIMENSION_STEP,
    CUSTOMER_DIMENSION_STEP,
)
from cardledger.plans.enrich import TXN_ENRICH_STEP, Warehouse, located, with_terminal_city
from cardledger.plans.sqlsteps import with_steps
from cardledger.plans.staging import LATEST_TRANSACTIONS_STEP
from cardledger.plans.terminals import TERMINAL_HISTORY_STEP


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c).cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))


# ---- projections, filters, conditionals --------------------------------------------------

def derive_columns(latest: DataFrame) -> DataFrame:
    kind = (F.when(F.col("terminal_id").startswith("P"), "pos")
            .when(F.col("terminal_id").startswith("A"), "atm")
            .when(F.col("terminal_id").startswith("E"), "online").otherwise("other"))
    return latest.select(
        "txn_id", "txn_date", F.hour("txn_ts").alias("txn_hour"), "amount",
        (F.col("amount") * 100).cast("bigint").alias("amount_kopecks"),
        F.col("op_type").isin("WITHDRAW", "DEPOSIT").alias("is_cash"),
        F.when(F.col("op_type") == "DEPOSIT", F.col("amount")).otherwise(-F.col("amount"))
        .cast("decimal(18,2)").alias("signed_amount"),
        kind.alias("terminal_kind"))


FILTER_FROM = dt.datetime(2025, 9, 5)
FILTER_TO = dt.datetime(2025, 9, 12)


def select_transactions(latest: DataFrame) -> DataFrame:
    """Amount range, type list, terminal prefix, half-open time range, and a compound test."""
    cond = (F.col("amount").between(F.lit(10000).cast("decimal(18,2)"),
                                    F.lit(50000).cast("decimal(18,2)"))
            & F.col("op_type").isin("PAYMENT", "WITHDRAW")
            & (F.col("terminal_id").startswith("A") | F.col("terminal_id").startswith("P"))
            & (F.col("txn_ts") >= F.lit(FILTER_FROM)) & (F.col("txn_ts") < F.lit(FILTER_TO))
            & ((F.col("result") == "DECLINED") | (F.hour("txn_ts") < 6)))
    return latest.where(cond).select("txn_id", "txn_ts", "amount", "op_type", "result",
                                     "terminal_id")


AGE_ON = dt.date(2025, 9, 1)


def classify_clients(customers: DataFrame) -> DataFrame:
    v = F.col("document_valid_to")
    status = (F.when(v.isNull(), "no expiry").when(v < F.lit(dt.date(2025, 9, 1)), "expired")
              .when(v <= F.lit(dt.date(2025, 9, 30)), "expires this month").otherwise("valid"))
    b = F.col("birth_date")
    before_birthday = ((F.month(b) > AGE_ON.month)
                       | ((F.month(b) == AGE_ON.month) & (F.dayofmonth(b) > AGE_ON.day)))
    age = F.lit(AGE_ON.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return customers.select(
        "client_id", F.coalesce("phone", F.lit("no phone")).alias("contact"),
        status.alias("document_status"),
        F.coalesce("patronymic", F.lit("")).alias("patronymic_or_empty"),
        age.cast("int").alias("age"))


CITY_SHARE_SQL = """
WITH period AS (
  SELECT city, amount, result FROM txn_enrich
  WHERE op_type = :op AND txn_date BETWEEN :date_from AND :date_to
), by_city AS (
  SELECT city, count(*) AS txns,
         coalesce(sum(CASE WHEN result = 'APPROVED' THEN amount END), 0) AS approved_amount
  FROM period GROUP BY city
)
SELECT city, txns, CAST(approved_amount AS DECIMAL(28,2)) AS approved_amount,
       CAST(approved_amount AS DOUBLE) / nullif(CAST(sum(approved_amount) OVER () AS DOUBLE), 0)
         AS share
FROM by_city
"""


def city_share(spark: SparkSession, enr: DataFrame, date_from: dt.date, date_to: dt.date,
               op: str) -> DataFrame:
    """Parameterised SQL with CTEs over the enriched transactions registered as a view. The
    final window runs over one row per city."""
    enr.createOrReplaceTempView("txn_enrich")
    return spark.sql(CITY_SHARE_SQL, args={"op": op, "date_from": date_from, "date_to": date_to})


def far_above_average(latest: DataFrame) -> DataFrame:
    """Rows above 10x their card's average and above the overall average, compared exactly
    (``amount * n > 10 * sum``) so no rounded average decides a borderline row."""
    per_card = latest.groupBy("card_no").agg(F.sum("amount").alias("_s"),
                                             F.count(F.lit(1)).alias("_n"))
    overall = latest.agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"))
    j = latest.join(per_card, "card_no")
    return j.where((F.col("amount") * F.col("_n") > F.col("_s") * 10)
                   & (F.col("amount") * overall.select("n").scalar()
                      > overall.select("s").scalar())).select(
        "txn_id", "card_no", "amount",
        (F.col("_s").cast("double") / F.col("_n")).alias("card_avg"))


# ---- joins ------------------------------------------------------------------------------

def owned_cards(wh: Warehouse) -> DataFrame:
    """Current card -> current account -> current client; the small dimension chain."""
    return (wh.cards().select("card_no", "account_no")
            .join(wh.accounts().select("account_no", "client_id"), "account_no")
            .join(wh.customers().select("client_id", "full_name"), "client_id"))


def client_turnover(wh: Warehouse) -> DataFrame:
    j = wh.latest().select("card_no", "amount").join(owned_cards(wh), "card_no")
    return j.groupBy("client_id", "full_name").agg(
        F.count_distinct("card_no").alias("cards"), F.count(F.lit(1)).alias("txns"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"))


def card_activity_match(wh: Warehouse) -> DataFrame:
    used = wh.latest().groupBy("card_no").agg(F.count(F.lit(1)).alias("txns"))
    cards = wh.cards().select("card_no", "account_no", F.lit(True).alias("_in"))
    return cards.join(used, "card_no", "full").select(
        "card_no", F.coalesce("_in", F.lit(False)).alias("in_cards"), "account_no",
        F.coalesce("txns", F.lit(0)).alias("txns"))


def atm_clients(wh: Warehouse) -> DataFrame:
    atm = wh.latest().where(F.col("terminal_id").startswith("A")).select("card_no")
    users = owned_cards(wh).join(atm, "card_no", "left_semi").select("client_id")
    return wh.customers().select("client_id", "full_name").join(users, "client_id", "left_semi")


def unused_cards(wh: Warehouse) -> DataFrame:
    return wh.cards().select("card_no", "account_no").join(
        wh.latest().select("card_no"), "card_no", "left_anti")


AMOUNT_BANDS = [("0-100", 0, 100), ("100-1000", 100, 1000), ("1000-10000", 1000, 10000),
                ("10000-100000", 10000, 100000), ("100000+", 100000, None)]


def amount_bands(spark: SparkSession, latest: DataFrame, bands=AMOUNT_BANDS) -> DataFrame:
    """Count per amount band; the band table has a handful of rows, so it is broadcast and the
    range condition runs as a nested loop against it, with empty bands kept."""
    b = spark.createDataFrame(bands, "band string, lo long, hi long").select(
        "band", F.col("lo").cast("decimal(18,2)").alias("lo"),
        F.col("hi").cast("decimal(18,2)").alias("hi"))
    cond = (latest.amount >= b.lo) & (b.hi.isNull() | (latest.amount < b.hi))
    counted = (latest.select("amount").join(F.broadcast(b), cond)
               .groupBy("band").agg(F.count(F.lit(1)).alias("txns"),
                                    F.sum("amount").cast("decimal(28,2)").alias("amount")))
    return b.select("band").join(counted, "band", "left").select(
        "band", F.coalesce("txns", F.lit(0)).alias("txns"),
        F.coalesce("amount", F.lit(0).cast("decimal(28,2)")).alias("amount"))


def terminal_version_at(wh: Warehouse) -> DataFrame:
    h = wh.terminal_history().select(F.col("terminal_id").alias("_t"), "city", "address",
                                     "valid_from", F.col("valid_to").alias("_to"))
    t = wh.latest().select("txn_id", "terminal_id", "txn_date")
    cond = (t.terminal_id == h._t) & (h.valid_from <= t.txn_date) & (t.txn_date < h._to)
    return t.join(h, cond, "left").select("txn_id", "terminal_id", "txn_date", "city", "address",
                                          "valid_from")


# ---- sets, sorting ----------------------------------------------------------------------

def known_documents(wh: Warehouse) -> DataFrame:
    return (wh.customers().select("document_no")
            .union(wh.blocklist().select("document_no")).distinct())


def blocked_client_documents(wh: Warehouse) -> DataFrame:
    return wh.customers().select("document_no").intersect(wh.blocklist().select("document_no"))


def unknown_card_numbers(wh: Warehouse) -> DataFrame:
    return wh.latest().select("card_no").subtract(wh.cards().select("card_no"))


def largest_approved_page(latest: DataFrame, page: int = 3, size: int = 100) -> DataFrame:
    """Page ``page`` of approved rows by amount descending, txn_id ascending.

    Only the first ``page * size`` rows leave the partitions (a top-k sort), and positions are
    numbered over that bounded set.
    """
    top = (latest.where(F.col("result") == "APPROVED")
           .orderBy(F.col("amount").desc(), F.col("txn_id").asc()).limit(page * size))
    w = Window.orderBy(F.col("amount").desc(), F.col("txn_id").asc())
    numbered = top.select(F.row_number().over(w).cast("bigint").alias("pos"), "txn_id",
                          "amount", "txn_ts")
    return numbered.where(F.col("pos") > (page - 1) * size)


def top_cards_per_city(wh: Warehouse, k: int = 3) -> DataFrame:
    t = wh.latest().where((F.col("result") == "APPROVED") & (F.col("op_type") == "PAYMENT"))
    e = with_terminal_city(t, wh.terminal_history()).where(F.col("city").isNotNull())
    spend = e.groupBy("city", "card_no").agg(F.sum("amount").cast("decimal(28,2)").alias("spend"))
    w = Window.partitionBy("city").orderBy(F.col("spend").desc(), F.col("card_no").asc())
    return (spend.withColumn("rank_in_city", F.row_number().over(w))
            .where(F.col("rank_in_city") <= k)
            .select("city", "rank_in_city", "card_no", "spend"))


# ---- jobs -------------------------------------------------------------------------------

def project_derive_job(spark, source_dir):
    return derive_columns(Warehouse.of(spark, source_dir).latest())


def filter_predicates_job(spark, source_dir):
    return select_transactions(Warehouse.of(spark, source_dir).latest())


def case_and_nulls_job(spark, source_dir):
    return classify_clients(Warehouse.of(spark, source_dir).customers())


CITY_SHARE_FROM = dt.date(2025, 9, 8)
CITY_SHARE_TO = dt.date(2025, 9, 14)


def sql_cte_job(spark, source_dir):
    return city_share(spark, located(Warehouse.of(spark, source_dir)), CITY_SHARE_FROM,
                      CITY_SHARE_TO, "PAYMENT")


def subquery_scalar_job(spark, source_dir):
    return far_above_average(Warehouse.of(spark, source_dir).latest())


def join_inner_job(spark, source_dir):
    return client_turnover(Warehouse.of(spark, source_dir))


def join_outer_job(spark, source_dir):
    return card_activity_match(Warehouse.of(spark, source_dir))


def join_semi_job(spark, source_dir):
    return atm_clients(Warehouse.of(spark, source_dir))


def join_anti_job(spark, source_dir):
    return unused_cards(Warehouse.of(spark, source_dir))


def join_range_job(spark, source_dir):
    return amount_bands(spark, Warehouse.of(spark, source_dir).latest())


def join_as_of_job(spark, source_dir):
    return terminal_version_at(Warehouse.of(spark, source_dir))


def set_union_job(spark, source_dir):
    return known_documents(Warehouse.of(spark, source_dir))


def set_intersect_job(spark, source_dir):
    return blocked_client_documents(Warehouse.of(spark, source_dir))


def set_except_job(spark, source_dir):
    return unknown_card_numbers(Warehouse.of(spark, source_dir))


def sort_limit_job(spark, source_dir):
    return largest_approved_page(Warehouse.of(spark, source_dir).latest())


def top_k_per_group_job(spark, source_dir):
    return top_cards_per_city(Warehouse.of(spark, source_dir))


# ---- DuckDB formulations ----------------------------------------------------------------

PROJECT_DERIVE_SQL = with_steps("""
SELECT txn_id, txn_date, CAST(hour(txn_ts) AS INTEGER) AS txn_hour, amount,
       CAST(amount * 100 AS BIGINT) AS amount_kopecks, op_type IN ('WITHDRAW', 'DEPOSIT') AS is_cash,
       CAST(CASE WHEN op_type = 'DEPOSIT' THEN amount ELSE -amount END AS DECIMAL(18,2)) AS signed_amount,
       CASE left(terminal_id, 1) WHEN 'P' THEN 'pos' WHEN 'A' THEN 'atm' WHEN 'E' THEN 'online'
            ELSE 'other' END AS terminal_kind
FROM latest_transactions
""", LATEST_TRANSACTIONS_STEP)

FILTER_PREDICATES_SQL = with_steps("""
SELECT txn_id, txn_ts, amount, op_type, result, terminal_id FROM latest_transactions
WHERE amount BETWEEN 10000 AND 50000 AND op_type IN ('PAYMENT', 'WITHDRAW')
  AND (terminal_id LIKE 'A%' OR terminal_id LIKE 'P%')
  AND txn_ts >= TIMESTAMP '2025-09-05 00:00:00' AND txn_ts < TIMESTAMP '2025-09-12 00:00:00'
  AND (result = 'DECLINED' OR hour(txn_ts) < 6)
""", LATEST_TRANSACTIONS_STEP)

CASE_AND_NULLS_SQL = with_steps("""
SELECT client_id, coalesce(phone, 'no phone') AS contact,
       CASE WHEN document_valid_to IS NULL THEN 'no expiry'
            WHEN document_valid_to < DATE '2025-09-01' THEN 'expired'
            WHEN document_valid_to <= DATE '2025-09-30' THEN 'expires this month'
            ELSE 'valid' END AS document_status,
       coalesce(patronymic, '') AS patronymic_or_empty,
       CAST(date_sub('year', birth_date, DATE '2025-09-01') AS INTEGER) AS age
FROM customer_dimension
""", CUSTOMER_DIMENSION_STEP)

SQL_CTE_SQL = with_steps("""
SELECT city, count(*) AS txns,
       CAST(coalesce(sum(amount) FILTER (WHERE result = 'APPROVED'), 0) AS DECIMAL(28,2)) AS approved_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE result = 'APPROVED'), 0) AS DOUBLE)
         / nullif(CAST(sum(coalesce(sum(amount) FILTER (WHERE result = 'APPROVED'), 0)) OVER () AS DOUBLE), 0) AS share
FROM txn_enrich
WHERE op_type = 'PAYMENT' AND txn_date BETWEEN DATE '2025-09-08' AND DATE '2025-09-14'
GROUP BY city
""", TXN_ENRICH_STEP)

SUBQUERY_SCALAR_SQL = with_steps("""
SELECT t.txn_id, t.card_no, t.amount,
       (SELECT CAST(sum(amount) AS DOUBLE) / count(*) FROM latest_transactions c
        WHERE c.card_no = t.card_no) AS card_avg
FROM latest_transactions t
WHERE t.amount * (SELECT count(*) FROM latest_transactions c WHERE c.card_no = t.card_no)
        > 10 * (SELECT sum(amount) FROM latest_transactions c WHERE c.card_no = t.card_no)
  AND t.amount * (SELECT count(*) FROM latest_transactions) > (SELECT sum(amount) FROM latest_transactions)
""", LATEST_TRANSACTIONS_STEP)

_CHAIN = (CARD_DIMENSION_STEP, ACCOUNT_DIMENSION_STEP, CUSTOMER_DIMENSION_STEP)

JOIN_INNER_SQL = with_steps("""
SELECT cu.client_id, cu.full_name, count(DISTINCT t.card_no) AS cards, count(*) AS txns,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS amount
FROM latest_transactions t JOIN card_dimension c ON c.card_no = t.card_no
JOIN account_dimension a ON a.account_no = c.account_no
JOIN customer_dimension cu ON cu.client_id = a.client_id
GROUP BY cu.client_id, cu.full_name
""", LATEST_TRANSACTIONS_STEP, *_CHAIN)

JOIN_OUTER_SQL = with_steps("""
SELECT coalesce(c.card_no, u.card_no) AS card_no, c.card_no IS NOT NULL AS in_cards, c.account_no,
       coalesce(u.txns, 0) AS txns
FROM card_dimension c FULL JOIN (SELECT card_no, count(*) AS txns FROM latest_transactions GROUP BY 1) u
  ON u.card_no = c.card_no
""", LATEST_TRANSACTIONS_STEP, CARD_DIMENSION_STEP)

JOIN_SEMI_SQL = with_steps("""
SELECT cu.client_id, cu.full_name FROM customer_dimension cu
WHERE EXISTS (SELECT 1 FROM latest_transactions t JOIN card_dimension c ON c.card_no = t.card_no
              JOIN account_dimension a ON a.account_no = c.account_no
              WHERE a.client_id = cu.client_id AND t.terminal_id LIKE 'A%')
""", LATEST_TRANSACTIONS_STEP, *_CHAIN)

JOIN_ANTI_SQL = with_steps("""
SELECT c.card_no, c.account_no FROM card_dimension c
WHERE NOT EXISTS (SELECT 1 FROM latest_transactions t WHERE t.card_no = c.card_no)
""", LATEST_TRANSACTIONS_STEP, CARD_DIMENSION_STEP)

JOIN_RANGE_SQL = with_steps("""
SELECT b.band, count(t.amount) AS txns, CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28,2)) AS amount
FROM (VALUES ('0-100', 0, 100), ('100-1000', 100, 1000), ('1000-10000', 1000, 10000),
             ('10000-100000', 10000, 100000), ('100000+', 100000, NULL)) b(band, lo, hi)
LEFT JOIN latest_transactions t ON t.amount >= b.lo AND (b.hi IS NULL OR t.amount < b.hi)
GROUP BY b.band
""", LATEST_TRANSACTIONS_STEP)

JOIN_AS_OF_SQL = with_steps("""
SELECT t.txn_id, t.terminal_id, t.txn_date, h.city, h.address, h.valid_from
FROM latest_transactions t LEFT JOIN terminal_history h
  ON h.terminal_id = t.terminal_id AND h.valid_from <= t.txn_date AND t.txn_date < h.valid_to
""", LATEST_TRANSACTIONS_STEP, TERMINAL_HISTORY_STEP)

SET_UNION_SQL = with_steps("""
SELECT document_no FROM customer_dimension UNION SELECT document_no FROM blocklist_dimension
""", CUSTOMER_DIMENSION_STEP, BLOCKLIST_DIMENSION_STEP)

SET_INTERSECT_SQL = with_steps("""
SELECT document_no FROM customer_dimension INTERSECT SELECT document_no FROM blocklist_dimension
""", CUSTOMER_DIMENSION_STEP, BLOCKLIST_DIMENSION_STEP)

SET_EXCEPT_SQL = with_steps("""
SELECT card_no FROM latest_transactions EXCEPT SELECT card_no FROM card_dimension
""", LATEST_TRANSACTIONS_STEP, CARD_DIMENSION_STEP)

SORT_LIMIT_SQL = with_steps("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY amount DESC, txn_id) AS pos, txn_id, amount, txn_ts
  FROM latest_transactions WHERE result = 'APPROVED') p
WHERE pos BETWEEN 201 AND 300
""", LATEST_TRANSACTIONS_STEP)

TOP_K_PER_GROUP_SQL = with_steps("""
SELECT city, rank_in_city, card_no, spend FROM (
  SELECT city, card_no, spend,
         row_number() OVER (PARTITION BY city ORDER BY spend DESC, card_no) AS rank_in_city
  FROM (SELECT city, card_no, CAST(sum(amount) AS DECIMAL(28,2)) AS spend FROM txn_enrich
        WHERE result = 'APPROVED' AND op_type = 'PAYMENT' AND city IS NOT NULL GROUP BY 1, 2) s) r
WHERE rank_in_city <= 3
""", TXN_ENRICH_STEP)
