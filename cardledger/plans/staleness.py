"""Which past report days a delivery makes stale, from a stored index of the days each card was used.

A change of a card's account, client or passport data, or a new notice on the passport, can change
alerts of any day on which the card has transactions. The index answers which days these are, so that
the fact need not be read for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.conform import strip_whitespace
from cardledger.operators.periods import followed, periods
from cardledger.plans.enrich import Warehouse
from cardledger.plans.holders import PROFILES_BY_DAY_STEP, card_history, end_of_day
from cardledger.plans.sqlsteps import SqlStep, with_steps
from cardledger.plans.staging import CONFORM_TRANSACTIONS_STEP, conform_transactions
from cardledger.session import new_work_dir
from cardledger.sources.tables import write_partitioned

PROFILE = ("account_no", "account_valid_to", "client_id", "full_name", "document_no", "document_valid_to", "listed_on")
FIRST_LOAD, LAST_LOAD = dt.date(2025, 9, 2), dt.date(2025, 9, 30)


def index_changes(lines: DataFrame) -> DataFrame:
    """What each delivery day adds to the number of stored transactions per card and day.

    A corrected operation leaves the card and day of its earlier version and joins those of the new
    one. For the next delivery alone, give its lines together with all earlier ones of the same operations.
    """
    rows = lines.withColumn("valid", F.size("reasons") == 0)
    w = Window.partitionBy("txn_id", "valid").orderBy("file_date", "file_name", "line_no")
    rows = rows.withColumn("replaced_on", F.lead("file_date").over(w)).where("valid")
    came = F.struct(F.col("file_date").alias("load_date"), F.lit(1).alias("n"))
    went = F.when(F.col("replaced_on").isNotNull(), F.struct(F.col("replaced_on").alias("load_date"), F.lit(-1).alias("n")))
    moves = rows.select("card_no", F.to_date("txn_ts").alias("txn_date"), F.explode(F.array_compact(F.array(came, went))).alias("m"))
    return moves.groupBy("card_no", "txn_date", "m.load_date").agg(F.sum("m.n").alias("txns")).where("txns <> 0")


def changed_cards(cards: DataFrame, accounts: DataFrame, customers: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``load_date`` and ``card_no`` where the card's profile at the end of the day differs from the day before.

    A profile that changes and returns within a day, and versions without a change, give no row.
    """
    notices = blocklist.groupBy(strip_whitespace("document_no").alias("document_no"), "file_date").agg(F.min("listed_on").alias("listed_on"))
    so_far = Window.partitionBy("document_no").orderBy("file_date")
    notices = notices.select("document_no", F.min("listed_on").over(so_far).alias("listed_on"),
                             F.col("file_date").cast("timestamp_ntz").alias("known_at"))
    history = followed(card_history(cards, accounts, customers),
                       periods(notices, "document_no", "known_at", from_beginning=True), "document_no")
    day = F.to_date("valid_from")
    at_day_ends = history.where(end_of_day(day) <= F.col("valid_to")).select("card_no", day.alias("load_date"), *PROFILE)
    w = Window.partitionBy("card_no").orderBy("load_date")
    same = F.lit(True)
    for c in PROFILE:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    return at_day_ends.withColumn("same", same).where("NOT same").select("load_date", "card_no")


def stale_days(changed: DataFrame, index: DataFrame) -> DataFrame:
    """Per delivery day, the earlier stored days on which changed cards were used."""
    earlier = index.withColumnRenamed("load_date", "stored_on")
    used = (changed.join(earlier, "card_no").where("stored_on < load_date")
            .groupBy("load_date", "txn_date", "card_no").agg(F.sum("txns").alias("txns")).where("txns > 0"))
    return used.groupBy("load_date", "txn_date").agg(F.count("*").alias("cards"), F.sum("txns").alias("txns"))


def stale_report_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the index by delivery day, then find the stale days of every delivery from it."""
    feeds, path = Warehouse.of(spark, source_dir).feeds, new_work_dir(spark, "card-days")
    write_partitioned(index_changes(conform_transactions(feeds.transactions.repartition("txn_id"))), path, "load_date")
    index = spark.read.schema("card_no string, txn_date date, txns bigint, load_date date").parquet(path)
    changed = changed_cards(feeds.cards, feeds.accounts, feeds.customers, feeds.blocklist)
    return stale_days(changed.where(F.col("load_date").between(F.lit(FIRST_LOAD), F.lit(LAST_LOAD))), index)


# The whole state of every day side by side.
_STATE_DAYS = SqlStep("report_days", f"""
SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '{FIRST_LOAD - dt.timedelta(days=1)}', DATE '{LAST_LOAD}', INTERVAL 1 DAY) s(x)
""")
STALE_REPORT_DAYS_SQL = with_steps(f"""
SELECT c.d AS load_date, CAST(t.txn_ts AS DATE) AS txn_date, count(DISTINCT t.card_no) AS cards, count(*) AS txns
FROM (SELECT n.d, n.card_no
      FROM profiles_by_day n LEFT JOIN profiles_by_day o ON o.card_no = n.card_no AND o.d = n.d - 1
      WHERE n.d >= DATE '{FIRST_LOAD}' AND ({' OR '.join(f'n.{c} IS DISTINCT FROM o.{c}' for c in PROFILE)})) c
JOIN (SELECT d, l.*, row_number() OVER (PARTITION BY d, txn_id ORDER BY file_date DESC, file_name DESC, line_no DESC) AS rn
      FROM report_days JOIN conform_transactions l ON file_date < d AND len(reasons) = 0) t
  ON t.d = c.d AND t.card_no = c.card_no AND t.rn = 1
GROUP BY 1, 2
""", _STATE_DAYS, SqlStep("profiles_by_day", PROFILES_BY_DAY_STEP.body, (_STATE_DAYS,)), CONFORM_TRANSACTIONS_STEP)
