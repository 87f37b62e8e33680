"""Continuous loading of transaction files as they land, and day tables kept current from it.

The stream reads new landing files with a declared schema. Each micro-batch (``foreachBatch``)
is conformed, its rejected lines quarantined, and its valid lines upserted into the fact
table partitioned by transaction day: only the days the batch touches are rewritten. Derived
day tables (daily totals, terminal hours, fraud alerts) are then recomputed for those days
only, so late rows and corrections update past days. Progress lives in the checkpoint; a
micro-batch replayed after a failure repeats the same idempotent upsert, so a restart neither
loses nor doubles rows. ``trigger(availableNow=True)`` processes what is new, then stops.

All files that wait at the start of a run form one micro-batch. Every micro-batch rewrites the
days it touches, so with a fixed number of files in each, a month of twice the size would be
rewritten twice as often.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.plans.enrich import Warehouse
from cardledger.plans.etl import (
    WarehouseRoot,
    fact_changes,
    merge_into_fact,
    refresh_report_days,
    stored_versions_of,
)
from cardledger.plans.fraud import REPORT_COLUMNS
from cardledger.plans.staging import latest_transactions, transaction_rejects
from cardledger.session import bound_scans, new_work_dir
from cardledger.sources.feeds import TRANSACTIONS_SCHEMA, Feeds
from cardledger.sources.tables import PACKED, read_table, replace_partitions, write_partitioned

# A derived table: (name, partition column, function from the fact rows of some days to the
# table's rows for those days).
Derived = tuple[str, str, Callable[[DataFrame], DataFrame]]


def land_files(feed: DataFrame, landing: str, first: dt.date, last: dt.date, writers: int = 32) -> None:
    """Drop the feed lines of the files dated ``first``..``last`` into the landing folder.

    Up to ``writers`` tasks share the lines of one feed file. All lines of an operation go to the same
    one, so that its versions are compared within one micro-batch.
    """
    day = F.to_date(F.regexp_extract("file_name", r"_([0-9]{8})\.csv$", 1), "yyyyMMdd")
    (feed.where(day.between(F.lit(first), F.lit(last)))
     .repartition("file_name", F.pmod(F.xxhash64("txn_id"), F.lit(writers)))
     .write.mode("append").options(**PACKED).parquet(landing))


def refresh_days(spark: SparkSession, root: str, fact: DataFrame, derived: list[Derived],
                 days: list[dt.date], tag: str) -> None:
    for name, part, fn in derived:
        rows = fn(fact.where(F.col("txn_date").isin(days)))
        staging = f"{root}/_staging/{name}/{tag}"
        write_partitioned(rows, staging, part)
        replace_partitions(spark, staging, rows.schema, f"{root}/{name}", part, days)


class UpsertBatches:
    """The ``foreachBatch`` handler: quarantine, upsert by day, refresh derived day tables."""

    def __init__(self, spark: SparkSession, root: str, derived: list[Derived] = (),
                 on_days: Callable[[list[dt.date]], None] | None = None):
        self.spark, self.root, self.derived, self.on_days = spark, root, list(derived), on_days

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        wr = WarehouseRoot(self.spark, self.root)
        tag = f"epoch={epoch_id}"
        transaction_rejects(batch).write.mode("overwrite").parquet(f"{self.root}/rejects/{tag}")
        changes_path = f"{self.root}/_changes/{tag}"
        # the batch's own latest valid version per operation, by (file_date, file_name, line_no)
        cands = latest_transactions(batch)
        # A replayed batch reuses the change set measured before its first attempt, so the
        # merge and the day refreshes below repeat exactly.
        marker = f"_changes_done/{tag}"
        if not wr.exists(marker):
            fact_changes(stored_versions_of(wr.fact(), batch), cands).write.mode(
                "overwrite").options(**PACKED).parquet(changes_path)
            self.spark.createDataFrame([(tag,)], "tag string").write.mode("overwrite").parquet(
                wr.path(marker))
        days = merge_into_fact(wr, changes_path)
        if days:
            days = sorted(set(days) | {d + dt.timedelta(days=1) for d in days})
            refresh_days(self.spark, self.root, wr.fact(), self.derived, days, tag)
            if self.on_days:
                self.on_days(days)


def run_stream(spark: SparkSession, landing: str, checkpoint: str, handler: UpsertBatches,
               files_per_batch: int | None = None) -> None:
    """Process every landing file not yet in the checkpoint, then stop.

    They form one micro-batch, or several of ``files_per_batch`` files.
    """
    bound_scans(spark)
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def streamed_fact(spark: SparkSession, source_dir: str, derived: list[Derived] = (),
                  on_days_factory=None, split: dt.date = dt.date(2025, 9, 15)) -> tuple[str, str]:
    """Land the month in two deliveries with a stop and restart in between; return the
    warehouse root and its fact path."""
    feeds = Feeds(spark, source_dir)
    root = new_work_dir(spark, "stream")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    handler = UpsertBatches(spark, root, derived,
                            on_days_factory(root) if on_days_factory else None)
    land_files(feeds.transactions, landing, dt.date(2025, 9, 1), split)
    run_stream(spark, landing, checkpoint, handler)
    land_files(feeds.transactions, landing, split + dt.timedelta(days=1), dt.date(2025, 9, 30))
    run_stream(spark, landing, checkpoint, handler)
    return root, f"{root}/transactions"


def daily_totals(fact_days: DataFrame) -> DataFrame:
    approved = F.col("result") == "APPROVED"
    return fact_days.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(approved).alias("approved_txns"),
        F.count_if(F.col("result") == "DECLINED").alias("declined_txns"),
        F.coalesce(F.sum(F.when(approved, F.col("amount"))).cast("decimal(28,2)"),
                   F.lit(0).cast("decimal(28,2)")).alias("approved_amount"))


def terminal_hours(fact_days: DataFrame) -> DataFrame:
    """Activity per terminal and hour. Rows are dealt by these two, so that counting different cards
    needs no shuffle of its own."""
    ts = F.col("txn_ts")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0),
                                F.lit(0))
    uses = fact_days.select("terminal_id", hour.alias("hour_start"), "txn_date", "card_no",
                            F.when(F.col("result") == "APPROVED", F.col("amount")).alias("approved"))
    return uses.repartition("terminal_id", "hour_start").groupBy("terminal_id", "hour_start", "txn_date").agg(
        F.count(F.lit(1)).alias("txns"), F.count_distinct("card_no").alias("cards"),
        F.coalesce(F.sum("approved").cast("decimal(28,2)"),
                   F.lit(0).cast("decimal(28,2)")).alias("approved_amount"))


def stream_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, fact = streamed_fact(spark, source_dir)
    return read_table(spark, fact, schemas.TRANSACTIONS).select(
        "txn_id", "txn_ts", "txn_date", "amount", "card_no", "op_type", "result", "terminal_id",
        "file_name")


def stream_daily_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root, _ = streamed_fact(spark, source_dir, [("daily_totals", "txn_date", daily_totals)])
    return spark.read.schema("txns bigint, approved_txns bigint, declined_txns bigint, "
                             "approved_amount decimal(28,2), txn_date date").parquet(
        f"{root}/daily_totals").select("txn_date", "txns", "approved_txns", "declined_txns",
                                       "approved_amount")


def stream_terminal_hourly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root, _ = streamed_fact(spark, source_dir, [("terminal_hourly", "txn_date", terminal_hours)])
    return spark.read.schema("terminal_id string, hour_start timestamp_ntz, txns bigint, "
                             "cards bigint, approved_amount decimal(28,2), txn_date date").parquet(
        f"{root}/terminal_hourly").select("terminal_id", "hour_start", "txns", "cards",
                                          "approved_amount")


def stream_fraud_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts refreshed for the days each micro-batch touches, against dimensions read whole;
    a correction that removes a hit withdraws its alert."""
    wh = Warehouse.of(spark, source_dir)
    profiles_path = new_work_dir(spark, "profiles")
    history_path = new_work_dir(spark, "history")
    wh.card_profiles().write.parquet(profiles_path)
    wh.terminal_history().write.parquet(history_path)

    def factory(root: str):
        def refresh(days: list[dt.date]) -> None:
            refresh_report_days(spark, WarehouseRoot(spark, root), spark.read.parquet(profiles_path),
                                spark.read.parquet(history_path), days)
        return refresh

    root, _ = streamed_fact(spark, source_dir, on_days_factory=factory)
    return read_table(spark, f"{root}/fraud_report", schemas.FRAUD_REPORT).select(*REPORT_COLUMNS)




def _sql():
    from cardledger.plans.sqlsteps import with_steps
    from cardledger.plans.staging import LATEST_TRANSACTIONS_STEP
    totals = with_steps("""
SELECT txn_date, count(*) AS txns, count(*) FILTER (WHERE result = 'APPROVED') AS approved_txns,
       count(*) FILTER (WHERE result = 'DECLINED') AS declined_txns,
       CAST(coalesce(sum(amount) FILTER (WHERE result = 'APPROVED'), 0) AS DECIMAL(28,2)) AS approved_amount
FROM latest_transactions GROUP BY txn_date
""", LATEST_TRANSACTIONS_STEP)
    hourly = with_steps("""
SELECT terminal_id, date_trunc('hour', txn_ts) AS hour_start, count(*) AS txns,
       count(DISTINCT card_no) AS cards,
       CAST(coalesce(sum(amount) FILTER (WHERE result = 'APPROVED'), 0) AS DECIMAL(28,2)) AS approved_amount
FROM latest_transactions GROUP BY 1, 2
""", LATEST_TRANSACTIONS_STEP)
    return totals, hourly


STREAM_DAILY_TOTALS_SQL, STREAM_TERMINAL_HOURLY_SQL = _sql()
