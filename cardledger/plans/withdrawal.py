"""Taking back one day's transaction files that proved wrong after they were loaded.

The operations that the files brought leave the fact, the versions they had replaced become current
again, the files' rejected lines go, and the fraud report is corrected on every day that this touches.
The day then counts as not loaded, so that corrected files can be delivered for it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.plans.catchup import REJECTS_BY_DAY
from cardledger.plans.enrich import card_profiles
from cardledger.plans.etl import (
    DIM_SCHEMAS,
    LOG_COLUMNS,
    LOG_SCHEMA,
    MONTH_LAST,
    Sources,
    WarehouseRoot,
    build_warehouse,
    refresh_report_days,
)
from cardledger.plans.fraud import FRAUD_REPORT_STEP
from cardledger.plans.sqlsteps import with_steps
from cardledger.plans.staging import LATEST_COLUMNS, LATEST_TRANSACTIONS_STEP, conform_with_raw, file_date_of, latest_from_conformed
from cardledger.session import new_work_dir
from cardledger.sources.feeds import Feeds, files_of_day
from cardledger.sources.tables import overwrite_partition, read_table, replace_partitions, write_partitioned

WITHDRAWN_DAY = dt.date(2025, 9, 17)
# One row when a withdrawal is prepared, without counts, and one with them when it is complete.
WITHDRAWALS_SCHEMA = "file_date date, attempt string, dimensions_of date, removed long, restored long, alerts long"
DIFFERENCES_SCHEMA = ("txn_id long, change string, amount_before decimal(18,2), amount_after decimal(18,2), "
                      "result_before string, result_after string, rules_before array<string>, rules_after array<string>")


def withdrawals(wr: WarehouseRoot) -> DataFrame:
    try:
        return wr.spark.read.schema(WITHDRAWALS_SCHEMA).parquet(wr.path("withdrawals"))
    except AnalysisException:
        return wr.spark.createDataFrame([], WITHDRAWALS_SCHEMA)


def _record(wr: WarehouseRoot, *row) -> None:
    wr.spark.createDataFrame([row], WITHDRAWALS_SCHEMA).coalesce(1).write.mode("append").parquet(wr.path("withdrawals"))


def replaced_versions(transactions: DataFrame, gone: DataFrame, day: dt.date) -> DataFrame:
    """The version of each operation in ``gone`` that was current before the files of ``day`` came.

    Only earlier files can hold it: a valid line of a later one would have replaced the day's own.
    """
    first, last = gone.agg(F.min("txn_id"), F.max("txn_id")).first()
    earlier = transactions.where((file_date_of(F.col("file_name")) < F.lit(day)) & F.col("txn_id").between(F.lit(first), F.lit(last)))
    return latest_from_conformed(conform_with_raw(earlier.join(gone.select("txn_id"), "txn_id", "left_semi")))


def rules_per_operation(report: DataFrame, name: str) -> DataFrame:
    return report.groupBy("txn_id").agg(F.array_sort(F.collect_set("rule")).alias(name))


def _both_rules() -> dict[str, Column]:
    return {c: F.coalesce(c, F.array().cast("array<string>")) for c in ("rules_before", "rules_after")}


def differences(gone: DataFrame, restored: DataFrame, before: DataFrame, after: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per operation that was ``removed`` or ``restored``, or whose ``alerts`` alone differ.

    ``before`` and ``after`` hold the rules per operation; ``fact`` has the operations as they are now.
    """
    rules = before.join(after, "txn_id", "full").withColumns(_both_rules())
    now = restored.select("txn_id", F.col("amount").alias("amount_after"), F.col("result").alias("result_after"), F.lit("restored").alias("change"))
    moved = (gone.select("txn_id", F.col("amount").alias("amount_before"), F.col("result").alias("result_before"))
             .join(now, "txn_id", "left").join(rules, "txn_id", "left")
             .withColumns({"change": F.coalesce("change", F.lit("removed"))} | _both_rules()))
    alerts = rules.where("rules_before <> rules_after").join(gone.select("txn_id"), "txn_id", "left_anti").join(
        fact.select("txn_id", "amount", "result"), "txn_id").select(
        "*", F.lit("alerts").alias("change"), *[F.col(c).alias(f"{c}_{when}") for c in ("amount", "result") for when in ("before", "after")])
    columns = [c.split()[0] for c in DIFFERENCES_SCHEMA.split(", ")]
    return moved.select(*columns).unionByName(alerts.select(*columns))


def _of_days(column: str, days: list[dt.date]) -> Column:
    return F.col(column).isin(days) if days else F.lit(False)


def withdraw_delivery(wr: WarehouseRoot, transactions: DataFrame, day: dt.date) -> DataFrame:
    """Undo the delivery of ``day`` and return the ``differences`` it makes; ``transactions`` is the feed.

    Everything new is staged before a stored table changes. A run that was interrupted is finished from
    what it staged; one that finds nothing stored from the day's files changes nothing and returns no rows.
    """
    spark = wr.spark
    steps = withdrawals(wr).where(F.col("file_date") == F.lit(day)).groupBy("attempt", "dimensions_of").agg(F.count("removed").alias("done"))
    open_ = steps.where("done = 0").first()
    attempt = open_.attempt if open_ else uuid.uuid4().hex
    path = wr.path(f"_withdrawals/{attempt}")
    state = open_.dimensions_of if open_ else wr.state_before(dt.date.max)
    if open_ is None:
        stored = files_of_day(wr.fact(), day)
        rejected = read_table(spark, wr.path("rejects"), REJECTS_BY_DAY).where(F.col("file_date") == F.lit(day))
        if stored.isEmpty() and rejected.isEmpty():
            return spark.createDataFrame([], DIFFERENCES_SCHEMA)
        stored.write.parquet(f"{path}/gone")
        replaced_versions(transactions, spark.read.parquet(f"{path}/gone"), day).select(*LATEST_COLUMNS).write.parquet(f"{path}/restored")
    gone, restored = (spark.read.parquet(f"{path}/{name}") for name in ("gone", "restored"))
    days = sorted(r[0] for r in gone.select("txn_date").union(restored.select("txn_date")).distinct().collect())
    reported = sorted({d + dt.timedelta(days=i) for d in days for i in (0, 1)})  # the rules look back into the day before
    if open_ is None:
        kept = wr.fact().where(_of_days("txn_date", days)).where(~F.col("file_name").endswith(f"_{day:%Y%m%d}.csv"))
        write_partitioned(kept.unionByName(restored), f"{path}/transactions", "txn_date")
        rules_per_operation(wr.report().where(_of_days("report_date", reported)), "rules_before").write.parquet(f"{path}/rules")
        _record(wr, day, attempt, state, None, None, None)

    if days:
        replace_partitions(spark, f"{path}/transactions", schemas.TRANSACTIONS, wr.path("transactions"), "txn_date", days, cluster_by="txn_id")
    overwrite_partition(spark.createDataFrame([], schemas.REJECTS), wr.path("rejects"), "file_date", day)
    name = state.isoformat()
    dimensions = {n: wr.dimension(n, name, schema) for n, schema in DIM_SCHEMAS.items()}
    refresh_report_days(spark, wr, card_profiles(*[dimensions[n] for n in ("cards", "accounts", "customers", "blocklist")]),
                        dimensions["terminal_history"], reported)
    after = rules_per_operation(wr.report().where(_of_days("report_date", reported)), "rules_after")
    differences(gone, restored, spark.read.parquet(f"{path}/rules"), after, wr.fact().where(_of_days("txn_date", reported))).write.mode(
        "overwrite").parquet(f"{path}/differences")
    result = spark.read.schema(DIFFERENCES_SCHEMA).parquet(f"{path}/differences")

    # The day is open for a new delivery, whose changes are measured anew.
    spark.createDataFrame([], "load string").write.mode("overwrite").parquet(wr.path(f"_changes_done/load={day}"))
    overwrite_partition(spark.createDataFrame([], LOG_SCHEMA).select(*LOG_COLUMNS[1:]), wr.path("load_log"), "load_date", day)
    counts = {r.change: r["count"] for r in result.groupBy("change").count().collect()}
    _record(wr, day, attempt, state, *[counts.get(c, 0) for c in ("removed", "restored", "alerts")])
    return result


def delivery_withdrawal_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from all files, then withdraw those of 2025-09-17."""
    feeds, root = Feeds(spark, source_dir), new_work_dir(spark, "withdrawal")
    build_warehouse(spark, Sources(feeds), root, load=MONTH_LAST.isoformat())
    return withdraw_delivery(WarehouseRoot(spark, root), feeds.transactions, WITHDRAWN_DAY)


# The report over all files against the report over all others.
_OPERATIONS = with_steps("""
SELECT txn_id, amount, result, file_name, coalesce(rules, []) AS rules
FROM latest_transactions LEFT JOIN (SELECT txn_id, list_sort(list(rule)) AS rules FROM fraud_report GROUP BY 1) r USING (txn_id)
""", LATEST_TRANSACTIONS_STEP, FRAUD_REPORT_STEP)
_OTHER_FILES = f"FROM (SELECT * FROM src_transactions WHERE NOT ends_with(file_name, '{WITHDRAWN_DAY:%Y%m%d}.csv'))"
DELIVERY_WITHDRAWAL_SQL = f"""
SELECT b.txn_id,
       CASE WHEN a.txn_id IS NULL THEN 'removed' WHEN a.file_name <> b.file_name THEN 'restored' ELSE 'alerts' END AS change,
       b.amount AS amount_before, a.amount AS amount_after, b.result AS result_before, a.result AS result_after,
       b.rules AS rules_before, coalesce(a.rules, []) AS rules_after
FROM ({_OPERATIONS}) b LEFT JOIN ({_OPERATIONS.replace("FROM src_transactions", _OTHER_FILES)}) a ON a.txn_id = b.txn_id
WHERE a.txn_id IS NULL OR a.file_name <> b.file_name OR a.rules <> b.rules
"""
