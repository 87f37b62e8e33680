"""Data-quality reports: broken references, per-file balance, rejects by reason, late lines
and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.plans.dimensions import (
    ACCOUNT_DIMENSION_STEP,
    CARD_DIMENSION_STEP,
    CUSTOMER_DIMENSION_STEP,
)
from cardledger.plans.enrich import Warehouse
from cardledger.plans.sqlsteps import with_steps
from cardledger.plans.staging import (
    CONFORM_TRANSACTIONS_STEP,
    LATEST_TRANSACTIONS_STEP,
    VERSION_FIELDS,
    conform_transactions,
    transaction_rejects,
    valid_lines,
)
from cardledger.plans.terminals import TERMINALS_CONFORMED_STEP, conform_terminals



def _zero() -> F.Column:
    return F.lit(0).cast("decimal(28,2)")


def integrity_violations(wh: Warehouse) -> DataFrame:
    """One row per broken reference or shared parent key."""
    cards, accounts, customers = wh.cards(), wh.accounts(), wh.customers()
    latest = wh.latest()
    one = F.lit(1).cast("bigint")
    checks = [
        cards.join(accounts.select("account_no"), "account_no", "left_anti").select(
            F.lit("card_without_account").alias("check"), F.col("card_no").alias("key_value"),
            one.alias("clients")),
        accounts.join(customers.select("client_id"), "client_id", "left_anti").select(
            F.lit("account_without_client").alias("check"), F.col("account_no").alias("key_value"),
            one.alias("clients")),
        latest.join(cards.select("card_no"), "card_no", "left_anti").select(
            F.lit("txn_unknown_card").alias("check"), F.col("txn_id").cast("string").alias("key_value"),
            one.alias("clients")),
        latest.join(conform_terminals(wh.feeds.terminals).select("terminal_id").distinct(),
                    "terminal_id", "left_anti").select(
            F.lit("txn_unknown_terminal").alias("check"),
            F.col("txn_id").cast("string").alias("key_value"), one.alias("clients")),
        customers.groupBy("document_no").agg(F.count(F.lit(1)).alias("clients")).where(
            F.col("clients") >= 2).select(F.lit("shared_document").alias("check"),
                                          F.col("document_no").alias("key_value"), "clients"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def file_balance(conformed: DataFrame) -> DataFrame:
    """Per delivered file: repeated lines, rejected, kept and superseded lines, with amounts."""
    totals = conformed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("file_rows"), F.count_distinct("line_no").alias("_lines"))
    # Repeats of a line have its operation too, so one sort by operation tells them and the version kept.
    rows = conformed.select("txn_id", "file_date", "file_name", "line_no", "amount", (F.size("reasons") == 0).alias("_valid"))
    versions = Window.partitionBy("txn_id").orderBy(*[F.col(c).desc() for c in ("_valid", "file_date", "file_name", "line_no")])
    marked = rows.withColumns({
        "_kept": F.col("_valid") & (F.row_number().over(versions) == 1),
        "_repeat": (F.lag("file_name").over(versions) == F.col("file_name")) & (F.lag("line_no").over(versions) == F.col("line_no"))})
    marked = marked.where(~F.coalesce("_repeat", F.lit(False)))
    valid, is_kept, is_sup = F.col("_valid"), F.col("_kept"), F.col("_valid") & ~F.col("_kept")
    per_file = marked.groupBy("file_name").agg(
        F.count_if(~valid).alias("rejected_lines"), F.count_if(is_kept).alias("kept_lines"),
        F.count_if(is_sup).alias("superseded_lines"),
        F.sum(F.when(is_kept, F.col("amount"))).alias("_ka"),
        F.sum(F.when(is_sup, F.col("amount"))).alias("_sa"))
    return totals.join(per_file, "file_name").select(
        "file_name", "file_rows", (F.col("file_rows") - F.col("_lines")).alias("repeated_rows"),
        "rejected_lines", "kept_lines", "superseded_lines",
        F.coalesce(F.col("_ka").cast("decimal(28,2)"), _zero()).alias("kept_amount"),
        F.coalesce(F.col("_sa").cast("decimal(28,2)"), _zero()).alias("superseded_amount"))


class UnbalancedBatch(RuntimeError):
    """Delivered files whose lines do not add up; ``files`` has a row for each of them."""

    def __init__(self, files: DataFrame, count: int):
        super().__init__(f"{count} delivered files are out of balance")
        self.files = files


def assert_balanced(balance: DataFrame) -> DataFrame:
    """Fail when any file breaks ``file_rows = repeated + rejected + kept + superseded``."""
    broken = balance.where(F.col("file_rows") != F.col("repeated_rows") + F.col("rejected_lines")
                           + F.col("kept_lines") + F.col("superseded_lines"))
    count = broken.count()
    if count:
        raise UnbalancedBatch(broken, count)
    return balance


def assert_stored(conformed: DataFrame, candidates: DataFrame, fact: DataFrame, rejects: DataFrame) -> None:
    """Fail when the stored tables do not account for every line of the delivered files.

    Per file, ``rejects`` must hold each failed line. ``fact`` must hold each operation of
    ``candidates`` (the files' latest valid versions): with the same amount if it comes from that
    file, or else in a version from another one.
    """
    kept = fact.select(F.col("txn_id").alias("_id"), F.col("file_name").alias("_file"), F.col("amount").alias("_amount"))
    lost = F.col("_id").isNull() | ((F.col("_file") == F.col("file_name")) & ~F.col("_amount").eqNullSafe(F.col("amount")))
    operations = candidates.join(kept, F.col("txn_id") == F.col("_id"), "left").select(
        "file_name", lost.cast("long").alias("lost"), F.lit(0).alias("failed"))
    delivered = conformed.where(F.size("reasons") > 0).select("file_name", F.lit(0).alias("lost"), F.lit(1).alias("failed"))
    stored = rejects.select("file_name", F.lit(0).alias("lost"), F.lit(-1).alias("failed"))
    broken = operations.union(delivered).union(stored).groupBy("file_name").agg(
        F.sum("lost").alias("lost_operations"), F.sum("failed").alias("lost_rejects")).where(
        "lost_operations <> 0 OR lost_rejects <> 0")
    count = broken.count()
    if count:
        raise UnbalancedBatch(broken, count)


def rejects_per_reason(rejects: DataFrame) -> DataFrame:
    return (rejects.select("file_name", F.explode("reasons").alias("reason"))
            .groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines")))


def late_lines(conformed: DataFrame) -> DataFrame:
    lines = valid_lines(conformed).dropDuplicates(["file_name", "line_no"])
    late_days = F.datediff("file_date", F.to_date("txn_ts"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late_days > 0).alias("late_lines"),
        F.coalesce(F.max(F.when(late_days > 0, late_days)), F.lit(0)).alias("max_days_late"))


def repeated_deliveries(conformed: DataFrame) -> DataFrame:
    """Operations at two or more distinct (file, line) places: places, distinct versions, and
    the file of the version kept (the greatest (file_date, file_name, line_no))."""
    places = valid_lines(conformed).dropDuplicates(["file_name", "line_no"])
    return places.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(*VERSION_FIELDS).alias("versions"),
        F.max(F.struct("file_date", "file_name", "line_no")).getField("file_name").alias(
            "kept_file")).where(F.col("copies") >= 2)


def integrity_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity_violations(Warehouse.of(spark, source_dir))


def load_reconcile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance every file and fail when one does not add up."""
    conformed = conform_transactions(Warehouse.of(spark, source_dir).feeds.transactions)
    return assert_balanced(file_balance(conformed))


def rejects_by_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejects_per_reason(transaction_rejects(Warehouse.of(spark, source_dir).feeds.transactions))


def late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_lines(conform_transactions(Warehouse.of(spark, source_dir).feeds.transactions))


def duplicate_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_deliveries(
        conform_transactions(Warehouse.of(spark, source_dir).feeds.transactions))


INTEGRITY_CHECK_SQL = with_steps("""
SELECT 'card_without_account' AS "check", card_no AS key_value, CAST(1 AS BIGINT) AS clients
FROM card_dimension c WHERE NOT EXISTS (SELECT 1 FROM account_dimension a WHERE a.account_no = c.account_no)
UNION ALL
SELECT 'account_without_client', account_no, 1
FROM account_dimension a WHERE NOT EXISTS (SELECT 1 FROM customer_dimension cu WHERE cu.client_id = a.client_id)
UNION ALL
SELECT 'txn_unknown_card', CAST(txn_id AS VARCHAR), 1
FROM latest_transactions t WHERE NOT EXISTS (SELECT 1 FROM card_dimension c WHERE c.card_no = t.card_no)
UNION ALL
SELECT 'txn_unknown_terminal', CAST(txn_id AS VARCHAR), 1
FROM latest_transactions t
WHERE NOT EXISTS (SELECT 1 FROM terminals_conformed l WHERE l.terminal_id = t.terminal_id)
UNION ALL
SELECT 'shared_document', document_no, count(*) FROM customer_dimension GROUP BY document_no
HAVING count(*) >= 2
""", LATEST_TRANSACTIONS_STEP, CARD_DIMENSION_STEP, ACCOUNT_DIMENSION_STEP, CUSTOMER_DIMENSION_STEP,
    TERMINALS_CONFORMED_STEP)

LOAD_RECONCILE_SQL = with_steps("""
SELECT f.file_name, f.file_rows, f.file_rows - f.lines AS repeated_rows,
       count(*) FILTER (WHERE len(l.reasons) > 0) AS rejected_lines,
       count(*) FILTER (WHERE len(l.reasons) = 0 AND k.txn_id IS NOT NULL) AS kept_lines,
       count(*) FILTER (WHERE len(l.reasons) = 0 AND k.txn_id IS NULL) AS superseded_lines,
       CAST(coalesce(sum(l.amount) FILTER (WHERE len(l.reasons) = 0 AND k.txn_id IS NOT NULL), 0) AS DECIMAL(28,2)) AS kept_amount,
       CAST(coalesce(sum(l.amount) FILTER (WHERE len(l.reasons) = 0 AND k.txn_id IS NULL), 0) AS DECIMAL(28,2)) AS superseded_amount
FROM (SELECT file_name, count(*) AS file_rows, count(DISTINCT line_no) AS lines
      FROM conform_transactions GROUP BY 1) f
JOIN (SELECT DISTINCT ON (file_name, line_no) * FROM conform_transactions) l ON l.file_name = f.file_name
LEFT JOIN (SELECT txn_id, file_name, line_no FROM (
             SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY file_date DESC, file_name DESC,
                                          line_no DESC) AS rn
             FROM conform_transactions WHERE len(reasons) = 0) v WHERE rn = 1) k
  ON k.file_name = l.file_name AND k.line_no = l.line_no
GROUP BY f.file_name, f.file_rows, f.lines
""", CONFORM_TRANSACTIONS_STEP)

REJECTS_BY_REASON_SQL = with_steps("""
SELECT file_name, reason, count(*) AS lines
FROM (SELECT file_name, unnest(reasons) AS reason FROM conform_transactions WHERE len(reasons) > 0) r
GROUP BY 1, 2
""", CONFORM_TRANSACTIONS_STEP)

LATE_ARRIVALS_SQL = with_steps("""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE CAST(txn_ts AS DATE) < file_date) AS late_lines,
       CAST(coalesce(max(file_date - CAST(txn_ts AS DATE)) FILTER (WHERE CAST(txn_ts AS DATE) < file_date), 0)
            AS INTEGER) AS max_days_late
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM conform_transactions WHERE len(reasons) = 0) l
GROUP BY file_name
""", CONFORM_TRANSACTIONS_STEP)

DUPLICATE_DELIVERIES_SQL = with_steps("""
SELECT p.txn_id, count(*) AS copies,
       count(DISTINCT (p.txn_ts, p.amount, p.card_no, p.op_type, p.result, p.terminal_id)) AS versions,
       any_value(k.file_name) AS kept_file
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM conform_transactions WHERE len(reasons) = 0) p
JOIN latest_transactions k ON k.txn_id = p.txn_id
GROUP BY p.txn_id HAVING count(*) >= 2
""", CONFORM_TRANSACTIONS_STEP, LATEST_TRANSACTIONS_STEP)
