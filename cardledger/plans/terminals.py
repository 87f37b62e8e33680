"""Terminal lists: conforming, versioned history (rebuilt or applied day by day), comparison."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions.conform import city_case, clean_text
from cardledger.operators.history import history_apply, history_rebuild, snapshot_diff
from cardledger.plans.sqlsteps import SqlStep, with_steps
from cardledger.session import new_work_dir
from cardledger.sources.feeds import Feeds

TERMINAL_KEYS = ("terminal_id",)
TERMINAL_TRACKED = ("city", "address")
HISTORY_COLUMNS = ("terminal_id", "city", "address", "valid_from", "valid_to")

DIFF_OLD_DAY = dt.date(2025, 9, 13)
DIFF_NEW_DAY = dt.date(2025, 9, 15)


def conform_terminals(lists: DataFrame) -> DataFrame:
    """Terminal id trimmed; city trimmed, NFC, capitalised; address trimmed and NFC; empty text
    becomes NULL. Repeated rows of a day count once."""
    return lists.select(
        "snapshot_date", F.trim("terminal_id").alias("terminal_id"),
        city_case(clean_text("city")).alias("city"), clean_text("address").alias("address"),
    ).dropDuplicates(["snapshot_date", "terminal_id"])


def terminal_history(lists: DataFrame) -> DataFrame:
    """Type-2 terminal history rebuilt from every daily list at once."""
    return history_rebuild(conform_terminals(lists), TERMINAL_KEYS, TERMINAL_TRACKED).select(
        *HISTORY_COLUMNS)


def terminal_diff(lists: DataFrame, old_day, new_day) -> DataFrame:
    """Compare the lists of two days; only those lists are read."""
    old = conform_terminals(lists.where(F.col("snapshot_date") == F.lit(old_day)))
    new = conform_terminals(lists.where(F.col("snapshot_date") == F.lit(new_day)))
    return snapshot_diff(old, new, TERMINAL_KEYS, TERMINAL_TRACKED).select(
        "terminal_id", "change", "old_city", "new_city", "old_address", "new_address")


def _applied_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Days whose history was written completely (a folder holds data files only once its
    write committed)."""
    try:
        hist = spark.read.schema(HISTORY_SCHEMA_WITH_DAY).parquet(f"{root}/history")
        return sorted(r.day for r in hist.select("day").distinct().collect())
    except AnalysisException:
        return []


CONFORMED_LIST_SCHEMA = ("terminal_id string, city string, address string, "
                         "snapshot_date date")
HISTORY_SCHEMA_WITH_DAY = ("terminal_id string, city string, address string, valid_from date, "
                           "valid_to date, day date")


def apply_terminal_lists(spark: SparkSession, lists: DataFrame, root: str) -> DataFrame:
    """Maintain the history under ``root`` by applying each daily list in date order.

    After each day the whole history is written to ``history/day=<day>``; the written days are
    the progress record, so a stopped run resumes from the first list not yet applied. Returns
    the final history.
    """
    # The lists are conformed once per run into a day-partitioned staging table, so each day
    # reads only its own list; it is rewritten on every run, since new lists may have arrived.
    staged = f"{root}/lists"
    conform_terminals(lists).write.mode("overwrite").partitionBy("snapshot_date").parquet(staged)
    conformed = spark.read.schema(CONFORMED_LIST_SCHEMA).parquet(staged)
    days = sorted(r.snapshot_date for r in conformed.select("snapshot_date").distinct().collect())
    done = set(_applied_days(spark, root))
    empty = spark.createDataFrame([], "terminal_id string, city string, address string, "
                                      "valid_from date, valid_to date")
    last_done = max(done) if done else None
    history = (spark.read.schema(schemas.TERMINAL_HISTORY).parquet(
        f"{root}/history/day={last_done.isoformat()}") if last_done else empty)
    for day in days:
        if day in done:
            continue
        snap = conformed.where(F.col("snapshot_date") == F.lit(day))
        out = f"{root}/history/day={day.isoformat()}"
        history_apply(history, snap, day, TERMINAL_KEYS, TERMINAL_TRACKED).select(
            *HISTORY_COLUMNS).write.mode("overwrite").parquet(out)
        history = spark.read.schema(schemas.TERMINAL_HISTORY).parquet(out)
    return history


def terminal_history_rebuild_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return terminal_history(Feeds(spark, source_dir).terminals)


def terminal_snapshot_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The list of 2025-09-13 against that of 2025-09-15."""
    return terminal_diff(Feeds(spark, source_dir).terminals, DIFF_OLD_DAY, DIFF_NEW_DAY)


def terminal_history_apply_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_work_dir(spark, "terminal-history")
    return apply_terminal_lists(spark, Feeds(spark, source_dir).terminals, root)


# DuckDB formulation: islands found by comparing each listing with the terminal's previous
# listing day (a different method from the Spark job's row-number difference).
TERMINALS_CONFORMED_STEP = SqlStep("terminals_conformed", """
SELECT DISTINCT ON (snapshot_date, terminal_id) snapshot_date, terminal_id,
       CASE WHEN c IS NULL THEN NULL ELSE upper(substr(c, 1, 1)) || lower(substr(c, 2)) END AS city,
       a AS address
FROM (SELECT snapshot_date, trim(terminal_id) AS terminal_id,
             nullif(trim(nfc_normalize(city)), '') AS c,
             nullif(trim(nfc_normalize(address)), '') AS a FROM src_terminals) t
""")

TERMINAL_HISTORY_STEP = SqlStep("terminal_history", """
SELECT terminal_id, city, address, valid_from,
       coalesce((SELECT min(c2.d) FROM cal c2 WHERE c2.d > last_day), DATE '9999-12-31') AS valid_to
FROM (
  SELECT terminal_id, city, address, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_day
  FROM (
    SELECT *, sum(CASE WHEN prev_no = day_no - 1 AND prev_city IS NOT DISTINCT FROM city
                         AND prev_address IS NOT DISTINCT FROM address THEN 0 ELSE 1 END)
                OVER (PARTITION BY terminal_id ORDER BY day_no) AS version_no
    FROM (
      SELECT l.*, cal.day_no,
             lag(cal.day_no) OVER w AS prev_no, lag(l.city) OVER w AS prev_city,
             lag(l.address) OVER w AS prev_address
      FROM terminals_conformed l JOIN cal ON l.snapshot_date = cal.d
      WINDOW w AS (PARTITION BY l.terminal_id ORDER BY l.snapshot_date)) x) y
  GROUP BY terminal_id, city, address, version_no) v
""", (TERMINALS_CONFORMED_STEP, SqlStep("cal", """
SELECT d, row_number() OVER (ORDER BY d) AS day_no
FROM (SELECT DISTINCT snapshot_date AS d FROM src_terminals) c
""")))

TERMINAL_HISTORY_SQL = with_steps("SELECT * FROM terminal_history", TERMINAL_HISTORY_STEP)

TERMINAL_SNAPSHOT_DIFF_SQL = with_steps(f"""
SELECT coalesce(o.terminal_id, n.terminal_id) AS terminal_id,
       CASE WHEN o.terminal_id IS NULL THEN 'inserted' WHEN n.terminal_id IS NULL THEN 'deleted'
            WHEN o.city IS NOT DISTINCT FROM n.city AND o.address IS NOT DISTINCT FROM n.address
            THEN 'unchanged' ELSE 'updated' END AS change,
       o.city AS old_city, n.city AS new_city, o.address AS old_address, n.address AS new_address
FROM (SELECT * FROM terminals_conformed WHERE snapshot_date = DATE '{DIFF_OLD_DAY}') o
FULL JOIN (SELECT * FROM terminals_conformed WHERE snapshot_date = DATE '{DIFF_NEW_DAY}') n
  ON o.terminal_id = n.terminal_id
""", TERMINALS_CONFORMED_STEP)
