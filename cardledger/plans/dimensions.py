"""Current (type-1) dimensions from the versioned client, account, card and blocklist extracts,
plus change detection against a stored dimension and high-water-mark extraction.

Each extract holds one row per stored version; the newest ``updated_at`` is current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.conform import clean_text, strip_whitespace
from cardledger.operators.latest import latest_per_key
from cardledger.operators.upsert import upsert
from cardledger.plans.sqlsteps import SqlStep, with_steps
from cardledger.session import new_work_dir
from cardledger.sources.feeds import Feeds

CUSTOMER_COLUMNS = ("client_id", "last_name", "first_name", "patronymic", "full_name",
                    "birth_date", "document_no", "document_valid_to", "phone", "created_at",
                    "updated_at")

# Client attributes whose change makes a new current row.
CUSTOMER_TRACKED = ("last_name", "first_name", "patronymic", "birth_date", "document_no",
                    "document_valid_to", "phone")


def conform_customers(versions: DataFrame) -> DataFrame:
    """Names trimmed and NFC (empty becomes NULL), passport without white space, phone trimmed."""
    return versions.select(
        "client_id",
        clean_text("last_name").alias("last_name"),
        clean_text("first_name").alias("first_name"),
        clean_text("patronymic").alias("patronymic"),
        "birth_date",
        strip_whitespace("document_no").alias("document_no"),
        "document_valid_to",
        F.nullif(F.trim("phone"), F.lit("")).alias("phone"),
        "created_at", "updated_at",
    ).withColumn("full_name", F.concat_ws(" ", "last_name", "first_name", "patronymic")
                 ).select(*CUSTOMER_COLUMNS)


def customer_dimension(versions: DataFrame) -> DataFrame:
    """One current row per client: the newest version, conformed."""
    current = latest_per_key(versions, ["client_id"], [F.col("updated_at").desc()])
    return conform_customers(current)


def account_dimension(versions: DataFrame) -> DataFrame:
    """One current row per (trimmed) account number."""
    acc = versions.withColumn("account_no", F.trim("account_no"))
    current = latest_per_key(acc, ["account_no"], [F.col("updated_at").desc()])
    return current.select("account_no", "client_id", "valid_to", "created_at", "updated_at")


def card_dimension(versions: DataFrame) -> DataFrame:
    """Which account each card number belongs to now; ties on ``updated_at`` go to the greater
    account number."""
    cards = versions.select(strip_whitespace("card_no").alias("card_no"),
                            F.trim("account_no").alias("account_no"), "created_at", "updated_at")
    return latest_per_key(cards, ["card_no"], [F.col("updated_at").desc(),
                                               F.col("account_no").desc()])


def blocklist_dimension(notices: DataFrame) -> DataFrame:
    """One row per passport: blocked from its earliest ``listed_on``."""
    return (notices.groupBy(strip_whitespace("document_no").alias("document_no"))
            .agg(F.min("listed_on").alias("listed_on"),
                 F.min("file_date").alias("first_file_date")))


def extract_incremental(versions: DataFrame, after, upto, mark: str = "updated_at") -> DataFrame:
    """Versions changed in ``after < mark <= upto``, newest per client, raw values, plus the
    window's new high-water mark (the greatest kept ``updated_at``) on every row.

    The mark predicate is a plain comparison on a stored column, so it reaches the scan.
    """
    window = versions.where((F.col(mark) > F.lit(after)) & (F.col(mark) <= F.lit(upto)))
    kept = latest_per_key(window, ["client_id"], [F.col(mark).desc()])
    return kept.withColumn("new_mark", kept.agg(F.max(mark)).scalar())


class ExtractionStore:
    """Extracted client versions under ``root`` and the mark up to which they are complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def mark(self, start: dt.datetime) -> dt.datetime:
        """The greatest ``updated_at`` extracted so far, or ``start`` before the first extraction."""
        try:
            marks = self.spark.read.schema("mark timestamp_ntz").parquet(f"{self.root}/marks")
        except AnalysisException:
            return start
        return marks.agg(F.max("mark")).first()[0] or start

    def extract(self, versions: DataFrame, start: dt.datetime, upto: dt.datetime) -> DataFrame:
        """Store the versions changed after the mark, up to ``upto``; then move the mark.

        A run that fails before its rows are stored leaves the mark, so the next run extracts the
        same window again and replaces what was left of it.
        """
        after = self.mark(start)
        path = f"{self.root}/changes/after={after:%Y%m%dT%H%M%S.%f}"
        extract_incremental(versions, after, upto).write.mode("overwrite").parquet(path)
        rows = self.spark.read.parquet(path)
        rows.agg(F.max("new_mark").alias("mark")).where("mark IS NOT NULL").write.mode("append").parquet(
            f"{self.root}/marks")
        return rows


def customer_changes(versions: DataFrame, mark) -> DataFrame:
    """Compare client versions after ``mark`` with the dimension stored as of ``mark``.

    One row per client with a newer version: ``insert`` when the client was unknown,
    ``update`` when a tracked attribute differs (NULL equals NULL), else ``unchanged``.
    """
    stored = customer_dimension(versions.where(F.col("updated_at") <= F.lit(mark)))
    newer = customer_dimension(versions.where(F.col("updated_at") > F.lit(mark)))
    s = stored.alias("s")
    n = newer.alias("n")
    same = None
    for c in CUSTOMER_TRACKED:
        eq = F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}"))
        same = eq if same is None else same & eq
    action = (F.when(F.col("s.client_id").isNull(), "insert")
              .when(~same, "update").otherwise("unchanged"))
    return n.join(s, F.col("n.client_id") == F.col("s.client_id"), "left").select(
        F.col("n.client_id").alias("client_id"), action.alias("action"),
        F.col("n.full_name").alias("full_name"), F.col("n.document_no").alias("document_no"),
        F.col("n.document_valid_to").alias("document_valid_to"), F.col("n.phone").alias("phone"),
        F.col("n.updated_at").alias("updated_at"))


def apply_customer_changes(stored: DataFrame, changed_rows: DataFrame,
                           deleted: DataFrame | None = None) -> DataFrame:
    """Type-1 upsert: rows of ``changed_rows`` replace or add to ``stored`` by ``client_id``,
    clients in ``deleted`` are removed, and clients not in the change set stay as stored."""
    return upsert(stored, changed_rows, ["client_id"], deleted)


def customer_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_dimension(Feeds(spark, source_dir).customers)


def account_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_dimension(Feeds(spark, source_dir).accounts)


def card_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_dimension(Feeds(spark, source_dir).cards)


def blocklist_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return blocklist_dimension(Feeds(spark, source_dir).blocklist)


INCREMENTAL_AFTER = "2025-09-10 00:00:00"
INCREMENTAL_UPTO = "2025-09-20 00:00:00"
UPSERT_MARK = "2025-09-15 00:00:00"


def extract_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client versions changed in the mark window 2025-09-10 .. 2025-09-20."""
    store = ExtractionStore(spark, new_work_dir(spark, "client-changes"))
    return store.extract(Feeds(spark, source_dir).customers, dt.datetime.fromisoformat(INCREMENTAL_AFTER),
                         dt.datetime.fromisoformat(INCREMENTAL_UPTO))


def customer_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client changes after 2025-09-15 00:00 against the dimension stored at that mark."""
    return customer_changes(Feeds(spark, source_dir).customers,
                            F.lit(UPSERT_MARK).cast("timestamp_ntz"))


# DuckDB formulation of the dimensions.
_WS = r"[\t\n\x0B\f\r\p{Z}]"


def _clean(c: str) -> str:
    return f"nullif(trim(nfc_normalize({c})), '')"


CUSTOMER_CONFORM = f"""
SELECT client_id, last_name, first_name, patronymic,
       concat_ws(' ', last_name, first_name, patronymic) AS full_name,
       birth_date, document_no, document_valid_to, phone, created_at, updated_at
FROM (SELECT client_id, {_clean('last_name')} AS last_name, {_clean('first_name')} AS first_name,
             {_clean('patronymic')} AS patronymic, birth_date,
             regexp_replace(document_no, '{_WS}', '', 'g') AS document_no, document_valid_to,
             nullif(trim(phone), '') AS phone, created_at, updated_at
      FROM <source>) c
"""



def _customer_conform(source: str) -> str:
    return CUSTOMER_CONFORM.replace("<source>", source)


CUSTOMER_DIMENSION_STEP = SqlStep("customer_dimension", _customer_conform("""(
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC) AS rn
                 FROM src_customers) v WHERE rn = 1)"""))

ACCOUNT_DIMENSION_STEP = SqlStep("account_dimension", """
SELECT account_no, client_id, valid_to, created_at, updated_at
FROM (SELECT trim(account_no) AS account_no, client_id, valid_to, created_at, updated_at,
             row_number() OVER (PARTITION BY trim(account_no) ORDER BY updated_at DESC) AS rn
      FROM src_accounts) a WHERE rn = 1
""")

CARD_DIMENSION_STEP = SqlStep("card_dimension", f"""
SELECT card_no, account_no, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY card_no ORDER BY updated_at DESC, account_no DESC) AS rn
      FROM (SELECT regexp_replace(card_no, '{_WS}', '', 'g') AS card_no, trim(account_no) AS account_no,
                   created_at, updated_at FROM src_cards) c) v
WHERE rn = 1
""")

BLOCKLIST_DIMENSION_STEP = SqlStep("blocklist_dimension", f"""
SELECT regexp_replace(document_no, '{_WS}', '', 'g') AS document_no, min(listed_on) AS listed_on,
       min(file_date) AS first_file_date
FROM src_blocklist GROUP BY 1
""")

CUSTOMER_DIMENSION_SQL = with_steps(
    "SELECT * FROM customer_dimension", CUSTOMER_DIMENSION_STEP)
ACCOUNT_DIMENSION_SQL = with_steps("SELECT * FROM account_dimension", ACCOUNT_DIMENSION_STEP)
CARD_DIMENSION_SQL = with_steps("SELECT * FROM card_dimension", CARD_DIMENSION_STEP)
BLOCKLIST_DIMENSION_SQL = with_steps("SELECT * FROM blocklist_dimension", BLOCKLIST_DIMENSION_STEP)

EXTRACT_INCREMENTAL_SQL = f"""
WITH w AS (
  SELECT * FROM src_customers
  WHERE updated_at > TIMESTAMP '{INCREMENTAL_AFTER}' AND updated_at <= TIMESTAMP '{INCREMENTAL_UPTO}'),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC) AS rn FROM w) v
  WHERE rn = 1)
SELECT kept.*, (SELECT max(updated_at) FROM kept) AS new_mark FROM kept
"""

_STORED = _customer_conform(f"""(
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC) AS rn
                 FROM src_customers WHERE updated_at <= TIMESTAMP '{UPSERT_MARK}') v WHERE rn = 1)""")
_NEWER = _customer_conform(f"""(
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC) AS rn
                 FROM src_customers WHERE updated_at > TIMESTAMP '{UPSERT_MARK}') v WHERE rn = 1)""")

CUSTOMER_UPSERT_SQL = f"""
WITH stored AS ({_STORED}), newer AS ({_NEWER})
SELECT n.client_id,
       CASE WHEN s.client_id IS NULL THEN 'insert'
            WHEN n.last_name IS NOT DISTINCT FROM s.last_name
             AND n.first_name IS NOT DISTINCT FROM s.first_name
             AND n.patronymic IS NOT DISTINCT FROM s.patronymic
             AND n.birth_date IS NOT DISTINCT FROM s.birth_date
             AND n.document_no IS NOT DISTINCT FROM s.document_no
             AND n.document_valid_to IS NOT DISTINCT FROM s.document_valid_to
             AND n.phone IS NOT DISTINCT FROM s.phone THEN 'unchanged'
            ELSE 'update' END AS action,
       n.full_name, n.document_no, n.document_valid_to, n.phone, n.updated_at
FROM newer n LEFT JOIN stored s ON n.client_id = s.client_id
"""
