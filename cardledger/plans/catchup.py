"""Catching up on missed delivery days: one load takes in a whole period.

A period costs as many Spark jobs as a single day, and reads the stored tables once. It leaves the
same tables and the same log rows (one per day) as daily loads in date order would, so daily loads
can go on from there.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schemas
from cardledger.operators.history import history_extend
from cardledger.operators.latest import latest_per_key
from cardledger.plans.etl import (
    DIM_SCHEMAS,
    HISTORY_SCHEMA,
    LOG_COLUMNS,
    MONTH_FIRST,
    MONTH_LAST,
    Sources,
    WarehouseRoot,
    build_warehouse,
    merge_into_fact,
    moved_dimensions,
    refresh_report,
    stored_versions_of,
    together,
)
from cardledger.plans.quality import assert_stored
from cardledger.plans.staging import (
    LATEST_COLUMNS,
    VERSION_FIELDS,
    conform_with_raw,
    file_date_of,
    latest_from_conformed,
    rejected_lines,
    valid_lines,
)
from cardledger.plans.terminals import HISTORY_COLUMNS, TERMINAL_KEYS, TERMINAL_TRACKED, conform_terminals
from cardledger.session import new_work_dir
from cardledger.sources.feeds import Feeds
from cardledger.sources.tables import PACKED, read_table, write_partitioned

STORED_DAY = dt.date(2025, 9, 10)
REJECTS_BY_DAY = T.StructType([*schemas.REJECTS.fields, T.StructField("file_date", T.DateType())])
DIMENSION_KEYS = {"customers": ["client_id"], "accounts": ["account_no"], "cards": ["card_no"],
                  "blocklist": ["document_no"], "terminal_history": ["terminal_id", "valid_from"]}


def delivered_versions(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """The valid version of each operation on each delivery day, compared with what came before.

    ``day_action`` compares with the version of the day before (or the stored one), ``action`` with
    the stored one: ``insert``, ``update`` or ``unchanged``. ``newest`` marks the version to store.
    Lines and stored versions are dealt by operation together, once for all comparisons.
    """
    kept = [c for c in LATEST_COLUMNS if c != "txn_date"]
    delivered = valid_lines(lines).select(*kept, "line_no", "file_date", F.lit(False).alias("_is_stored"))
    stored = stored_versions_of(fact, lines).select(
        *kept, F.lit(None).cast("int").alias("line_no"), file_date_of(F.col("file_name")).alias("file_date"),
        F.lit(True).alias("_is_stored"))
    versions = latest_per_key(delivered.unionByName(stored).repartition("txn_id"), ["txn_id", "file_date", "_is_stored"],
                              [F.col("file_name").desc(), F.col("line_no").desc()]).withColumn("txn_date", F.to_date("txn_ts"))
    operation = Window.partitionBy("txn_id")
    in_order = operation.orderBy("file_date", "file_name")
    version = F.struct(*VERSION_FIELDS)

    def compared(earlier: str) -> F.Column:
        return (F.when(F.col(earlier).isNull(), "insert")
                .when(F.col(earlier).eqNullSafe(version), "unchanged").otherwise("update"))

    return (versions
            .withColumn("_before", F.lag(version).over(in_order))
            .withColumn("newest", F.lead("txn_id").over(in_order).isNull())
            .withColumn("_stored", F.max(F.when(F.col("_is_stored"), version)).over(operation))
            .where(~F.col("_is_stored"))
            .select(*LATEST_COLUMNS, "file_date", "newest", compared("_before").alias("day_action"),
                    compared("_stored").alias("action"), F.col("_stored.txn_ts").alias("_old_ts")))


def _log_rows(spark: SparkSession, days: list[dt.date], lines: DataFrame, versions: DataFrame,
              customers: DataFrame, history: DataFrame, blocklist: DataFrame) -> DataFrame:
    def per_day(df: DataFrame, day, **counts) -> DataFrame:
        return df.groupBy(day.alias("load_date")).agg(*[c.alias(n) for n, c in counts.items()])

    rows, action = F.count(F.lit(1)), F.col("day_action")
    parts = [
        per_day(lines, F.col("file_date"), file_rows=rows, rejected_rows=F.count_if(F.size("reasons") > 0)),
        per_day(versions, F.col("file_date"), inserted=F.count_if(action == "insert"),
                updated=F.count_if(action == "update"), unchanged=F.count_if(action == "unchanged")),
        per_day(customers, F.to_date("updated_at"), clients_changed=F.count_distinct("client_id")),
        per_day(history, F.col("valid_from"), terminal_versions_opened=rows),
        per_day(blocklist, F.col("first_file_date"), documents_blocked=rows),
    ]
    calendar = spark.createDataFrame([(d,) for d in days], "load_date date")
    joined = reduce(lambda a, b: a.join(b, "load_date", "left"), parts, calendar)
    return joined.select("load_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in LOG_COLUMNS[1:]])


def staged_lines(delivered: DataFrame) -> DataFrame:
    """Conformed lines with the values as delivered only where a check failed; others don't need them."""
    lines = conform_with_raw(delivered)
    failed = F.size("reasons") > 0
    return lines.select(*[F.when(failed, F.col(c)).alias(c) if c.startswith("raw_") else c for c in lines.columns])


def load_period(spark: SparkSession, feeds: Feeds, root: str, first: dt.date, last: dt.date,
                with_report: bool = True) -> str:
    """Load all files delivered from ``first`` to ``last`` and log each day; returns the load's name.

    The stored lines must balance with the files before anything is logged. A run that failed is
    repeated with the same days: it measures nothing anew against tables it may have changed.
    """
    wr = WarehouseRoot(spark, root)
    name = f"{first}_to_{last}"
    prev_day, src = wr.state_before(first), Sources(feeds, last)
    new = moved_dimensions(wr, src, prev_day)
    lists = src.terminals()
    if prev_day is not None:
        lists = lists.where(F.col("snapshot_date") > F.lit(prev_day))
    new["terminal_history"] = history_extend(
        wr.dimension("terminal_history", prev_day and prev_day.isoformat(), HISTORY_SCHEMA),
        conform_terminals(lists), TERMINAL_KEYS, TERMINAL_TRACKED).select(*HISTORY_COLUMNS)
    staged = new_work_dir(spark, "period-lines")
    delivered = feeds.transactions.where(file_date_of(F.col("file_name")).between(F.lit(first), F.lit(last)))
    together(*[partial(df.write.mode("overwrite").parquet, wr.dim_path(n, last.isoformat())) for n, df in new.items()],
             partial(staged_lines(delivered).write.options(**PACKED).parquet, staged))
    lines = spark.read.parquet(staged)

    write_partitioned(rejected_lines(lines).withColumn(
        "file_date", file_date_of(F.col("file_name"))), wr.path("rejects"), "file_date")
    versions_path, changes_path = wr.path(f"_versions/load={name}"), wr.path(f"_changes/load={name}")
    if name not in [n for _, n in wr.loads()]:
        delivered_versions(lines, wr.fact()).write.mode("overwrite").options(**PACKED).parquet(versions_path)
        spark.read.parquet(versions_path).where("newest").drop("newest", "day_action", "file_date").write.mode(
            "overwrite").options(**PACKED).parquet(changes_path)
        wr.report().write.mode("overwrite").parquet(wr.path(f"_report_before/load={name}"))
        spark.createDataFrame([(name,)], "load string").write.mode("overwrite").parquet(
            wr.path(f"_changes_done/load={name}"))
    merge_into_fact(wr, changes_path)
    candidates = latest_from_conformed(lines)
    assert_stored(lines, candidates, stored_versions_of(wr.fact(), lines),
                  read_table(spark, wr.path("rejects"), REJECTS_BY_DAY).where(
                      F.col("file_date").between(F.lit(first), F.lit(last))))
    if with_report:
        refresh_report(wr, last)

    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    log = _log_rows(spark, days, lines, spark.read.parquet(versions_path), src.customers(),
                    *[wr.dimension(n, last.isoformat(), DIM_SCHEMAS[n]) for n in ("terminal_history", "blocklist")])
    write_partitioned(log.coalesce(1), wr.path("load_log"), "load_date")
    return name


def backfill(spark: SparkSession, feeds: Feeds, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Load every day not yet logged and return the log rows of all; a stopped run resumes.

    Neighbouring days are taken in together. A period whose load was interrupted is finished first.
    """
    wr = WarehouseRoot(spark, root)
    done = set(wr.logged_days())
    for end, name in sorted(wr.loads()):
        if "_to_" in name and end not in done:
            load_period(spark, feeds, root, dt.date.fromisoformat(name[:10]), end, with_report=False)
            done = set(wr.logged_days())
    periods: list[list[dt.date]] = []
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(days=i)
        if day in done:
            continue
        if periods and periods[-1][1] == day - dt.timedelta(days=1):
            periods[-1][1] = day
        else:
            periods.append([day, day])
    for start, end in periods:
        load_period(spark, feeds, root, start, end, with_report=False)
    if wr.reported_before(last + dt.timedelta(days=1)) != last:
        refresh_report(wr, last)
    return wr.log().where(F.col("load_date").between(F.lit(first), F.lit(last)))


def _compared(table: str, old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """How many keys of ``new`` are new, changed or gone; file names and update times don't count."""
    def values(df: DataFrame, name: str) -> DataFrame:
        rest = [c for c in new.columns if c not in (*keys, "file_name", "updated_at")]
        return df.select(*keys, F.struct(F.lit(1), *rest).alias(name))

    both = values(old, "_old").join(values(new, "_new"), keys, "full")
    in_old, in_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    return both.agg(F.count_if(in_old).alias("rows_before"), F.count_if(in_new & ~in_old).alias("inserted"),
                    F.count_if(in_old & in_new & (F.col("_old") != F.col("_new"))).alias("updated"),
                    F.count_if(in_old & ~in_new).alias("deleted"), F.count_if(in_new).alias("rows_after")).select(
        F.lit(table).alias("table_name"), "*")


def period_changes(spark: SparkSession, root: str, before: dt.date, name: str) -> DataFrame:
    """Rows of each warehouse table before and after the load ``name``, and what it changed.

    The fact is not compared as a whole: the load's change set tells what became of each operation.
    """
    wr, last = WarehouseRoot(spark, root), name[-10:]
    parts = [_compared(n, wr.dimension(n, before.isoformat(), DIM_SCHEMAS[n]), wr.dimension(n, last, DIM_SCHEMAS[n]), k)
             for n, k in DIMENSION_KEYS.items()]
    changes = spark.read.parquet(wr.path(f"_changes/load={name}")).agg(
        F.count_if(F.col("action") == "insert").alias("inserted"), F.count_if(F.col("action") == "update").alias("updated"))
    total = wr.fact().agg(F.count(F.lit(1)).alias("rows_after"))
    parts.append(total.join(F.broadcast(changes)).select(
        F.lit("transactions").alias("table_name"), (F.col("rows_after") - F.col("inserted")).alias("rows_before"),
        "inserted", "updated", F.lit(0).cast("long").alias("deleted"), "rows_after"))
    is_new = F.col("file_date") > F.lit(before)
    parts.append(read_table(spark, wr.path("rejects"), REJECTS_BY_DAY).agg(
        F.count_if(~is_new).alias("rows_before"), F.count_if(is_new).alias("inserted"), F.count(F.lit(1)).alias("rows_after"))
        .select(F.lit("rejects").alias("table_name"), "rows_before", "inserted", F.lit(0).cast("long").alias("updated"),
                F.lit(0).cast("long").alias("deleted"), "rows_after"))
    parts.append(_compared("fraud_report", spark.read.parquet(wr.path(f"_report_before/load={name}")), wr.report(),
                           ["txn_id", "rule"]))
    return reduce(DataFrame.unionByName, parts)


# ---- jobs ------------------------------------------------------------------------------------

def etl_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill an empty warehouse with the whole month and return its load log."""
    return backfill(spark, Feeds(spark, source_dir), new_work_dir(spark, "backfill"), MONTH_FIRST, MONTH_LAST)


def catch_up_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take a warehouse that stopped on 2025-09-10 to the end of the month in one load."""
    feeds, root = Feeds(spark, source_dir), new_work_dir(spark, "catch-up")
    build_warehouse(spark, Sources(feeds, STORED_DAY), root, load=STORED_DAY.isoformat())
    name = load_period(spark, feeds, root, STORED_DAY + dt.timedelta(days=1), MONTH_LAST)
    return period_changes(spark, root, STORED_DAY, name)
