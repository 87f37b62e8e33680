"""Staging of the transaction feed: conform, validate, quarantine and keep the latest version.

Every feed line is conformed (white space, decimal commas, code case) and checked; failed
checks are listed in ``reasons``. Valid lines collapse to one current version per ``txn_id``:
a line re-sent in a later file is a correction and replaces the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.conform import (
    AMOUNT_PATTERN,
    CARD_PATTERN,
    PLAIN_AMOUNT_PATTERN,
    amount_text,
    code_upper,
    is_plain_card,
    strip_whitespace,
)
from cardledger.operators.latest import latest_per_key
from cardledger.operators.quality import reasons_of
from cardledger.plans.sqlsteps import SqlStep, with_steps
from cardledger.sources.feeds import Feeds

OP_TYPES = ("PAYMENT", "WITHDRAW", "DEPOSIT")
RESULTS = ("APPROVED", "DECLINED")

# Failed-check labels, in the order they are listed in ``reasons``.
REASON_ORDER = ("bad_ts", "bad_amount", "bad_card", "bad_op_type", "bad_result", "bad_terminal")

FILE_DATE_PATTERN = r"_([0-9]{8})\.csv$"

RAW_COLUMNS = ("file_name", "line_no", "txn_id", "txn_ts", "amount", "card_no", "op_type",
               "result", "terminal_id")

CONFORMED_COLUMNS = ("txn_id", "file_name", "line_no", "file_date", "txn_ts", "amount",
                     "card_no", "op_type", "result", "terminal_id", "reasons")

LATEST_COLUMNS = ("txn_id", "txn_ts", "txn_date", "amount", "card_no", "op_type", "result",
                  "terminal_id", "file_name")

# Fields compared to decide whether a re-sent operation changed.
VERSION_FIELDS = ("txn_ts", "amount", "card_no", "op_type", "result", "terminal_id")


def file_digits_of(file_name: F.Column) -> F.Column:
    """``YYYYMMDD`` of ``txn_pcNN_YYYYMMDD.csv``, or empty text for other names.

    Usual names are cut at fixed places, which costs far less than a pattern; only others are searched.
    """
    digits = F.substring(file_name, -12, 8)
    usual = (file_name.endswith(".csv") & (F.substring(file_name, -13, 1) == "_") & (F.octet_length(digits) == 8)
             & (digits.try_cast("int") >= 10_000_000))
    return F.when(usual, digits).otherwise(F.regexp_extract(file_name, FILE_DATE_PATTERN, 1))


def file_date_of(file_name: F.Column) -> F.Column:
    """The delivery day written in ``txn_pcNN_YYYYMMDD.csv``."""
    digits = file_digits_of(file_name)
    return F.concat_ws("-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)).try_cast("date")


def conform_with_raw(raw: DataFrame) -> DataFrame:
    """Conformed columns plus ``raw_*`` copies of the values as delivered."""
    # Each step is a projection of its own: as one, it would clean a value again wherever it is used.
    # Most amounts and cards come without white space; one cheap look at these saves cleaning and checking them.
    looked_at = raw.select("*", F.coalesce(F.col("amount").rlike(PLAIN_AMOUNT_PATTERN), F.lit(False)).alias("_plain_amount"),
                           F.coalesce(is_plain_card(F.col("card_no")), F.lit(False)).alias("_plain_card"))
    texts = looked_at.select(
        "*", F.when(F.col("_plain_amount"), F.replace("amount", F.lit(","), F.lit("."))).otherwise(amount_text("amount")).alias("_amount"),
        F.when(F.col("_plain_card"), F.col("card_no")).otherwise(strip_whitespace("card_no")).alias("_card"),
        code_upper("op_type").alias("_op"), code_upper("result").alias("_result"), F.trim("terminal_id").alias("_terminal"))
    checks = {"bad_ts": F.col("txn_ts").isNotNull(), "bad_amount": F.col("_plain_amount") | F.col("_amount").rlike(AMOUNT_PATTERN),
              "bad_card": F.col("_plain_card") | F.col("_card").rlike(CARD_PATTERN), "bad_op_type": F.col("_op").isin(*OP_TYPES),
              "bad_result": F.col("_result").isin(*RESULTS), "bad_terminal": F.col("_terminal") != ""}
    checked = texts.select("*", *[F.coalesce(ok, F.lit(False)).alias(f"_{label}_ok") for label, ok in checks.items()])

    def valid(label: str, value: F.Column) -> F.Column:
        return F.when(F.col(f"_{label}_ok"), value)

    return checked.select(
        "txn_id", "file_name", "line_no",
        file_date_of(F.col("file_name")).alias("file_date"),
        "txn_ts",
        valid("bad_amount", F.col("_amount").cast("decimal(18,2)")).alias("amount"),
        valid("bad_card", F.col("_card")).alias("card_no"),
        valid("bad_op_type", F.col("_op")).alias("op_type"),
        valid("bad_result", F.col("_result")).alias("result"),
        valid("bad_terminal", F.col("_terminal")).alias("terminal_id"),
        reasons_of([(F.col(f"_{label}_ok"), label) for label in REASON_ORDER]).alias("reasons"),
        *[F.col(c).alias(f"raw_{c}") for c in ("amount", "card_no", "op_type", "result",
                                                "terminal_id")],
    )


def conform_transactions(raw: DataFrame) -> DataFrame:
    """Every feed line, conformed, with the list of failed checks (empty when valid)."""
    return conform_with_raw(raw).select(*CONFORMED_COLUMNS)


def transaction_rejects(raw: DataFrame) -> DataFrame:
    """Lines failing any check, with their raw values and every failed check."""
    return rejected_lines(conform_with_raw(raw))


def rejected_lines(conformed: DataFrame) -> DataFrame:
    """The failed lines of a feed conformed with its raw values."""
    return conformed.where(F.size("reasons") > 0).select(
        "file_name", "line_no", "txn_id", "txn_ts",
        F.col("raw_amount").alias("amount"), F.col("raw_card_no").alias("card_no"),
        F.col("raw_op_type").alias("op_type"), F.col("raw_result").alias("result"),
        F.col("raw_terminal_id").alias("terminal_id"), "reasons")


def valid_lines(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.size("reasons") == 0)


def latest_from_conformed(conformed: DataFrame, *apart: str) -> DataFrame:
    """One current version per ``txn_id`` among valid lines; with columns ``apart``, one per value of these.

    Valid lines rank first inside the per-operation window and validity is tested after it. A
    filter on ``reasons`` before the window would be pushed into the scan's projection and
    evaluate every check twice.
    """
    ranked = conformed.withColumn("_valid", F.size("reasons") == 0)
    latest = latest_per_key(ranked, ["txn_id", *apart], [F.col("_valid").desc(),
                                                  F.col("file_date").desc(),
                                                  F.col("file_name").desc(),
                                                  F.col("line_no").desc()]).where("_valid")
    return latest.select(
        "txn_id", "txn_ts", F.to_date("txn_ts").alias("txn_date"), "amount", "card_no",
        "op_type", "result", "terminal_id", "file_name", *apart)


def latest_transactions(raw: DataFrame) -> DataFrame:
    """The clean transactions: one current, valid version per operation.

    The raw lines are shuffled by operation before they are conformed. The choice of the newest
    version needs that shuffle anyway, and this way conforming is as parallel as the shuffle,
    however few splits the feed has.
    """
    return latest_from_conformed(conform_transactions(raw.repartition("txn_id")))


def conform_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_transactions(Feeds(spark, source_dir).transactions)


def transaction_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of rejected lines and return it as stored."""
    from cardledger.session import new_work_dir
    path = new_work_dir(spark, "rejects")
    transaction_rejects(Feeds(spark, source_dir).transactions).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_transactions(Feeds(spark, source_dir).transactions)


# DuckDB formulation of the staging steps.
_WS = r"[\t\n\x0B\f\r\p{Z}]"

CONFORM_TRANSACTIONS_STEP = SqlStep("conform_transactions", rf"""
SELECT txn_id, file_name, line_no, file_date, txn_ts,
       CASE WHEN a_ok THEN CAST(a_txt AS DECIMAL(18,2)) END AS amount,
       CASE WHEN c_ok THEN c_txt END AS card_no,
       CASE WHEN o_ok THEN o_txt END AS op_type,
       CASE WHEN r_ok THEN r_txt END AS result,
       CASE WHEN t_ok THEN t_txt END AS terminal_id,
       list_filter([CASE WHEN txn_ts IS NULL THEN 'bad_ts' END,
                    CASE WHEN NOT a_ok THEN 'bad_amount' END,
                    CASE WHEN NOT c_ok THEN 'bad_card' END,
                    CASE WHEN NOT o_ok THEN 'bad_op_type' END,
                    CASE WHEN NOT r_ok THEN 'bad_result' END,
                    CASE WHEN NOT t_ok THEN 'bad_terminal' END], lambda x: x IS NOT NULL) AS reasons,
       amount AS raw_amount, card_no AS raw_card_no, op_type AS raw_op_type,
       result AS raw_result, terminal_id AS raw_terminal_id
FROM (
  SELECT *,
         coalesce(regexp_full_match(a_txt, '[0-9]{{1,16}}(\.[0-9]{{1,2}})?'), false) AS a_ok,
         coalesce(regexp_full_match(c_txt, '[0-9]{{16}}'), false) AS c_ok,
         coalesce(o_txt IN ('PAYMENT', 'WITHDRAW', 'DEPOSIT'), false) AS o_ok,
         coalesce(r_txt IN ('APPROVED', 'DECLINED'), false) AS r_ok,
         coalesce(t_txt <> '', false) AS t_ok
  FROM (
    SELECT *,
           CAST(try_strptime(regexp_extract(file_name, '_([0-9]{{8}})\.csv$', 1), '%Y%m%d') AS DATE)
             AS file_date,
           replace(regexp_replace(amount, '{_WS}', '', 'g'), ',', '.') AS a_txt,
           regexp_replace(card_no, '{_WS}', '', 'g') AS c_txt,
           upper(trim(op_type)) AS o_txt,
           upper(trim(result)) AS r_txt,
           trim(terminal_id) AS t_txt
    FROM src_transactions) s) t
""")

LATEST_TRANSACTIONS_STEP = SqlStep("latest_transactions", """
SELECT txn_id, txn_ts, CAST(txn_ts AS DATE) AS txn_date, amount, card_no, op_type, result,
       terminal_id, file_name
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id
                                   ORDER BY file_date DESC, file_name DESC, line_no DESC) AS rn
      FROM conform_transactions WHERE len(reasons) = 0) v
WHERE rn = 1
""", (CONFORM_TRANSACTIONS_STEP,))

CONFORM_TRANSACTIONS_SQL = with_steps(
    "SELECT txn_id, file_name, line_no, file_date, txn_ts, amount, card_no, op_type, result, "
    "terminal_id, reasons FROM conform_transactions", CONFORM_TRANSACTIONS_STEP)

TRANSACTION_REJECTS_SQL = with_steps(
    "SELECT file_name, line_no, txn_id, txn_ts, raw_amount AS amount, raw_card_no AS card_no, "
    "raw_op_type AS op_type, raw_result AS result, raw_terminal_id AS terminal_id, reasons "
    "FROM conform_transactions WHERE len(reasons) > 0", CONFORM_TRANSACTIONS_STEP)

LATEST_TRANSACTIONS_SQL = with_steps("SELECT * FROM latest_transactions", LATEST_TRANSACTIONS_STEP)
