"""Loading the warehouse: a full build from the feeds, an idempotent daily load, and the upsert
of one day's transaction files into the fact. Several days at once are taken in by ``catchup``.

Layout under a warehouse root (a folder shared by the cluster)::

    transactions/txn_date=.../       fact, one current version per operation
    rejects/file_date=.../           quarantined feed lines with reasons
    fraud_report/report_date=.../    report rows
    customers|accounts|cards|blocklist|terminal_history/load=YYYY-MM-DD/
    load_log/                        one row per completed load, written last

Dimension tables get a new folder per load (a table is never overwritten while it is read);
the log names the loads that completed, so a failed load leaves nothing a later run trusts,
and a rerun recomputes the same content from the last logged state.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators.history import history_apply
from cardledger.operators.upsert import upsert
from cardledger.plans import dimensions as dims
from cardledger.plans.enrich import Warehouse, card_profiles
from cardledger.plans.fraud import REPORT_COLUMNS, fraud_report
from cardledger.plans.quality import assert_stored
from cardledger.plans.staging import (
    CONFORM_TRANSACTIONS_STEP,
    LATEST_COLUMNS,
    LATEST_TRANSACTIONS_STEP,
    VERSION_FIELDS,
    conform_with_raw,
    file_date_of,
    file_digits_of,
    latest_from_conformed,
    rejected_lines,
    transaction_rejects,
    valid_lines,
)
from cardledger.plans.terminals import (
    HISTORY_COLUMNS,
    TERMINAL_KEYS,
    TERMINAL_TRACKED,
    conform_terminals,
    terminal_history,
)
from cardledger.session import bound_scans, new_work_dir
from cardledger.sources.feeds import Feeds, files_of_day
from cardledger.sources.tables import (
    PACKED,
    overwrite_partition,
    read_table,
    replace_partitions,
    write_partitioned,
)

LOG_SCHEMA = ("load_date date, file_rows bigint, rejected_rows bigint, inserted bigint, "
              "updated bigint, unchanged bigint, clients_changed bigint, "
              "terminal_versions_opened bigint, documents_blocked bigint")
LOG_COLUMNS = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
BUILD_LOG_SCHEMA = "load string, table_name string, rows bigint"
BUILD_TABLES = ("customers", "accounts", "cards", "blocklist", "terminal_history",
                "transactions", "rejects", "fraud_report")
DIMENSIONS = ("customers", "accounts", "cards", "blocklist", "terminal_history")


def _end_of(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


class Sources:
    """The feeds as known at the end of a day (or all of them when ``day`` is None)."""

    def __init__(self, feeds: Feeds, day: dt.date | None = None):
        self.feeds, self.day = feeds, day

    def _upto(self, df: DataFrame, col: str, is_ts: bool = False) -> DataFrame:
        if self.day is None:
            return df
        if is_ts:
            return df.where(F.col(col) < F.lit(_end_of(self.day)))
        return df.where(F.col(col) <= F.lit(self.day))

    def transactions(self) -> DataFrame:
        """The lines as delivered. Files without a day in their name count as known on every day."""
        lines = self.feeds.transactions
        return lines if self.day is None else lines.where(file_digits_of(F.col("file_name")) <= F.lit(f"{self.day:%Y%m%d}"))

    def conformed_lines(self) -> DataFrame:
        """The lines dealt by operation first, as the choice of newest versions needs them: this way
        it sorts them once, and only what was delivered is shuffled."""
        c = conform_with_raw(self.transactions().repartition("txn_id"))
        return self._upto(c, "file_date")

    def customers(self) -> DataFrame:
        return self._upto(self.feeds.customers, "updated_at", True)

    def accounts(self) -> DataFrame:
        return self._upto(self.feeds.accounts, "updated_at", True)

    def cards(self) -> DataFrame:
        return self._upto(self.feeds.cards, "updated_at", True)

    def blocklist(self) -> DataFrame:
        return self._upto(self.feeds.blocklist, "file_date")

    def terminals(self) -> DataFrame:
        return self._upto(self.feeds.terminals, "snapshot_date")


# ---- the warehouse folder ------------------------------------------------------------------

class WarehouseRoot:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        bound_scans(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def dim_path(self, name: str, load: str) -> str:
        return f"{self.root}/{name}/load={load}"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.path("load_log")).select(
                *LOG_COLUMNS)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def logged_days(self) -> list[dt.date]:
        return sorted(r.load_date for r in self.log().select("load_date").distinct().collect())

    def build_log(self) -> DataFrame:
        try:
            return self.spark.read.schema(BUILD_LOG_SCHEMA).parquet(self.path("build_log"))
        except AnalysisException:
            return self.spark.createDataFrame([], BUILD_LOG_SCHEMA)

    def state_before(self, day: dt.date) -> dt.date | None:
        """The latest completed load (daily, catch-up or full build as of a day) before ``day``."""
        built = [dt.date.fromisoformat(r.load) for r in
                 self.build_log().select("load").distinct().collect() if r.load[:1].isdigit()]
        logged = set(self.logged_days())
        done = [d for d in [*(d for d, _ in self.loads() if d in logged), *built] if d < day]
        return max(done) if done else None

    def loads(self) -> list[tuple[dt.date, str]]:
        """Last day and name of each load whose change set is stored and complete."""
        try:
            names = self.spark.read.schema("load string").parquet(
                self.path("_changes_done")).distinct().collect()
        except AnalysisException:
            return []
        return [(dt.date.fromisoformat(r.load[-10:]), r.load) for r in names]

    def reported_before(self, day: dt.date) -> dt.date | None:
        """The last load before ``day`` that the fraud report takes into account."""
        try:
            reported = [r.day for r in self.spark.read.schema("day date").parquet(
                self.path("_reported")).distinct().collect()]
        except AnalysisException:
            reported = []
        built = [dt.date.fromisoformat(r.load) for r in
                 self.build_log().select("load").distinct().collect() if r.load[:1].isdigit()]
        return max((d for d in [*reported, *built] if d < day), default=None)

    def append_log(self, row: DataFrame) -> None:
        """Record a completed load; a rerun replaces its own entry instead of adding one."""
        day = row.first().load_date
        overwrite_partition(row.select(*LOG_COLUMNS).drop("load_date"), self.path("load_log"),
                            "load_date", day)

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).limit(1).collect()
            return True
        except AnalysisException:
            return False

    def dimension(self, name: str, load: str | None, empty_schema: str) -> DataFrame:
        if load is None:
            return self.spark.createDataFrame([], empty_schema)
        return self.spark.read.parquet(self.dim_path(name, load))

    def fact(self) -> DataFrame:
        try:
            return read_table(self.spark, self.path("transactions"), schemas.TRANSACTIONS).select(
                *LATEST_COLUMNS)
        except AnalysisException:
            return self.spark.createDataFrame([], schemas.TRANSACTIONS).select(*LATEST_COLUMNS)

    def report(self) -> DataFrame:
        try:
            return read_table(self.spark, self.path("fraud_report"), schemas.FRAUD_REPORT).select(
                *REPORT_COLUMNS)
        except AnalysisException:
            return self.spark.createDataFrame([], schemas.FRAUD_REPORT).select(*REPORT_COLUMNS)


CUSTOMER_SCHEMA = ("client_id bigint, last_name string, first_name string, patronymic string, "
                   "full_name string, birth_date date, document_no string, "
                   "document_valid_to date, phone string, created_at timestamp_ntz, "
                   "updated_at timestamp_ntz")
ACCOUNT_SCHEMA = ("account_no string, client_id bigint, valid_to date, created_at timestamp_ntz, "
                  "updated_at timestamp_ntz")
CARD_SCHEMA = "card_no string, account_no string, created_at timestamp_ntz, updated_at timestamp_ntz"
BLOCKLIST_SCHEMA = "document_no string, listed_on date, first_file_date date"
HISTORY_SCHEMA = ("terminal_id string, city string, address string, valid_from date, "
                  "valid_to date")
DIM_SCHEMAS = {"customers": CUSTOMER_SCHEMA, "accounts": ACCOUNT_SCHEMA, "cards": CARD_SCHEMA,
               "blocklist": BLOCKLIST_SCHEMA, "terminal_history": HISTORY_SCHEMA}


# ---- full build -------------------------------------------------------------------------

def build_warehouse(spark: SparkSession, src: Sources, root: str, load: str = "full") -> DataFrame:
    """Write every table from the feeds, then the load log entry; return rows per table."""
    wr = WarehouseRoot(spark, root)
    conformed = src.conformed_lines()
    tables = {
        "customers": dims.customer_dimension(src.customers()),
        "accounts": dims.account_dimension(src.accounts()),
        "cards": dims.card_dimension(src.cards()),
        "blocklist": dims.blocklist_dimension(src.blocklist()),
        "terminal_history": terminal_history(src.terminals()),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(wr.dim_path(name, load))
    rejects = transaction_rejects(src.transactions())
    write_partitioned(rejects.withColumn("file_date", F.to_date(F.regexp_extract(
        "file_name", r"_([0-9]{8})\.csv$", 1), "yyyyMMdd")), wr.path("rejects"), "file_date")
    write_partitioned(latest_from_conformed(conformed), wr.path("transactions"), "txn_date",
                      cluster_by="txn_id")
    stored = {n: wr.dimension(n, load, DIM_SCHEMAS[n]) for n in DIMENSIONS}
    profiles = card_profiles(stored["cards"], stored["accounts"], stored["customers"],
                             stored["blocklist"])
    report = fraud_report(wr.fact(), profiles, stored["terminal_history"])
    write_partitioned(report, wr.path("fraud_report"), "report_date")
    counts = {n: stored[n].count() for n in DIMENSIONS}
    counts["transactions"] = wr.fact().count()
    counts["rejects"] = spark.read.parquet(wr.path("rejects")).count()
    counts["fraud_report"] = wr.report().count()
    result = spark.createDataFrame([(load, n, counts[n]) for n in BUILD_TABLES], BUILD_LOG_SCHEMA)
    result.drop("load").write.mode("overwrite").parquet(f"{wr.path('build_log')}/load={load}")
    return result.select("table_name", "rows")


# ---- the fact upsert ----------------------------------------------------------------------

def day_candidates(conformed: DataFrame, day: dt.date) -> DataFrame:
    """The latest valid version per operation among the lines of the files dated ``day``."""
    return latest_from_conformed(conformed.where(F.col("file_date") == F.lit(day)))


def stored_versions_of(fact: DataFrame, candidates: DataFrame) -> DataFrame:
    """The stored rows that may share an id with ``candidates``.

    Ids grow with time, and the fact is written sorted by id inside each day, so a literal id
    range lets the Parquet scan skip the row groups of older days by their statistics; the
    range holds every candidate id, so nothing is missed. The lines that the candidates are chosen
    from do as well in their place, and save making that choice just to know the range.
    """
    lo, hi = candidates.agg(F.min("txn_id"), F.max("txn_id")).first()
    if lo is None:
        return fact.where(F.lit(False))
    return fact.where(F.col("txn_id").between(F.lit(lo), F.lit(hi)))


def fact_changes(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Operations whose stored version changes: ``insert`` (unknown), ``update`` (a tracked
    field differs) or ``refresh`` (same values re-delivered in a later file, which only moves
    the row's ``file_name``; not a business change). A candidate from an older file than the
    stored version never wins."""
    s = stored.select("txn_id", *[F.col(c).alias(f"_s_{c}") for c in (*VERSION_FIELDS,
                                                                       "file_name")])
    j = candidates.join(s, "txn_id", "left")
    same = None
    for c in VERSION_FIELDS:
        eq = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        same = eq if same is None else same & eq
    stored_order = F.struct(file_date_of(F.col("_s_file_name")), F.col("_s_file_name"))
    newer = (F.col("_s_file_name").isNull()
             | (F.struct(file_date_of(F.col("file_name")), F.col("file_name")) >= stored_order))
    action = (F.when(F.col("_s_txn_ts").isNull(), "insert").when(~same & newer, "update")
              .when(same & newer & (F.col("file_name") != F.col("_s_file_name")), "refresh"))
    return j.withColumn("action", action).where(F.col("action").isNotNull()).select(
        "txn_id", "action", *LATEST_COLUMNS[1:], F.col("_s_txn_ts").alias("_old_ts"))


def without_outdated(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """``changes`` less those of operations that ``fact`` has from a later file by now."""
    stored = stored_versions_of(fact, changes).select("txn_id", F.col("file_name").alias("_now"))

    def order(name: str) -> Column:
        return F.struct(file_date_of(F.col(name)), F.col(name))

    outdated = changes.join(stored, "txn_id").where(order("file_name") < order("_now")).select("txn_id")
    return changes if outdated.isEmpty() else changes.join(outdated, "txn_id", "left_anti")


def merge_into_fact(wr: WarehouseRoot, changes_path: str) -> list[dt.date]:
    """Rewrite only the day partitions that the stored change set touches; returns them.

    A change set may be merged again after later ones: what they replaced stays replaced.

    The merged days are staged completely before any is replaced. A run that ends while days are
    being replaced may leave one without rows, so the next run finishes from the staged days and
    does not merge with the damaged table.
    """
    spark = wr.spark
    changes = spark.read.parquet(changes_path)
    step = MergeStep(spark, f"{changes_path}-merge-step")
    attempt = step.staged()
    if attempt is None:
        changes = without_outdated(wr.fact(), changes)
    days = sorted({r.d for r in changes.select(F.col("txn_date").alias("d")).union(
        changes.where(F.col("_old_ts").isNotNull()).select(F.to_date("_old_ts").alias("d"))
    ).distinct().collect()})
    if not days:
        return []
    if attempt is None:
        attempt = uuid.uuid4().hex
        touched = wr.fact().where(F.col("txn_date").isin(days))
        merged = touched.join(changes.select("txn_id"), "txn_id", "left_anti").unionByName(
            changes.select(*LATEST_COLUMNS))
        write_partitioned(merged, f"{changes_path}-merged-{attempt}", "txn_date")
        step.record(attempt, "staged")
    replace_partitions(spark, f"{changes_path}-merged-{attempt}", schemas.TRANSACTIONS,
                       wr.path("transactions"), "txn_date", days, cluster_by="txn_id")
    step.record(attempt, "replaced")
    return days


class MergeStep:
    """How far the merges of one change set came: a small table that only grows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def record(self, attempt: str, step: str) -> None:
        self.spark.createDataFrame([(attempt, step)], "attempt string, step string").coalesce(
            1).write.mode("append").parquet(self.path)

    def staged(self) -> str | None:
        """The merge that was staged but not yet put in place."""
        try:
            rows = self.spark.read.schema("attempt string, step string").parquet(self.path).collect()
        except AnalysisException:
            return None
        open_ = {r.attempt for r in rows} - {r.attempt for r in rows if r.step == "replaced"}
        return min(open_, default=None)


# ---- daily load ---------------------------------------------------------------------------

def together(*jobs: Callable) -> list:
    """Run independent Spark jobs side by side; small ones would otherwise leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def _upsert(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    return upsert(stored, changes, [key])


def moved_dimensions(wr: WarehouseRoot, src: Sources, prev_day: dt.date | None) -> dict[str, DataFrame]:
    """Clients, accounts, cards and blocklist moved from the state of ``prev_day`` to ``src``'s day."""
    prev = prev_day.isoformat() if prev_day else None

    def changed(df: DataFrame) -> DataFrame:
        return df if prev_day is None else df.where(F.col("updated_at") >= F.lit(_end_of(prev_day)))

    def arrived(df: DataFrame) -> DataFrame:
        return df if prev_day is None else df.where(F.col("file_date") > F.lit(prev_day))

    old = {n: wr.dimension(n, prev, DIM_SCHEMAS[n]) for n in ("customers", "accounts", "cards", "blocklist")}
    return {
        "customers": _upsert(old["customers"], dims.customer_dimension(changed(src.customers())),
                             "client_id"),
        "accounts": _upsert(old["accounts"], dims.account_dimension(changed(src.accounts())),
                            "account_no"),
        "cards": _upsert(old["cards"], dims.card_dimension(changed(src.cards())), "card_no"),
        "blocklist": old["blocklist"].unionByName(dims.blocklist_dimension(
            arrived(src.blocklist()))).groupBy("document_no").agg(
            F.min("listed_on").alias("listed_on"), F.min("first_file_date").alias("first_file_date")),
    }


def daily_load(spark: SparkSession, feeds: Feeds, root: str, day: dt.date,
               with_report: bool = True) -> DataFrame:
    """Load the files delivered on ``day`` and return its log row (written last).

    Dimensions move from the last logged load to ``day``; the fact is upserted partition by
    partition; the stored lines must balance with the files; the report is refreshed for the days
    whose inputs changed, or left to the caller (``refresh_report``) without ``with_report``. A day
    that a longer catch-up load took in is complete, and only its log row is returned.
    """
    wr = WarehouseRoot(spark, root)
    load = day.isoformat()
    if day in wr.logged_days() and load not in [name for _, name in wr.loads()]:
        return wr.log().where(F.col("load_date") == F.lit(day))
    prev_day = wr.state_before(day)
    new = moved_dimensions(wr, Sources(feeds, day), prev_day)
    history = wr.dimension("terminal_history", prev_day.isoformat() if prev_day else None, HISTORY_SCHEMA)
    lists = conform_terminals(feeds.terminals.where(F.col("snapshot_date") == F.lit(day)))
    new["terminal_history"] = history_apply(history, lists, day, TERMINAL_KEYS,
                                            TERMINAL_TRACKED).select(*HISTORY_COLUMNS)
    has_list = lists.limit(1).count() > 0
    if not has_list:
        new["terminal_history"] = history
    staged_lines = f"{root}/_conformed/load={load}-{uuid.uuid4().hex}"
    lines_of_day = conform_with_raw(files_of_day(feeds.transactions, day))
    together(*[partial(df.write.mode("overwrite").parquet, wr.dim_path(name, load)) for name, df in new.items()],
             partial(lines_of_day.write.parquet, staged_lines))
    stored = {n: wr.dimension(n, load, DIM_SCHEMAS[n]) for n in DIMENSIONS}

    # transactions of the day: quarantine, change set, upsert
    conformed = spark.read.parquet(staged_lines)
    overwrite_partition(rejected_lines(conformed), wr.path("rejects"), "file_date", day)
    # The change set is measured against the fact as it was before this day and kept; a rerun
    # (after success or after a failure past this point) reuses it rather than comparing the
    # day with a fact that already holds it.
    changes_path = f"{root}/_changes/load={load}"
    if load not in [name for _, name in wr.loads()]:
        cands = day_candidates(conformed, day)
        fact_changes(stored_versions_of(wr.fact(), conformed), cands).write.mode(
            "overwrite").options(**PACKED).parquet(changes_path)
        spark.createDataFrame([(load,)], "load string").write.mode("overwrite").parquet(
            wr.path(f"_changes_done/load={load}"))
    changes = spark.read.parquet(changes_path)
    merged = merge_into_fact(wr, changes_path)
    cands = day_candidates(conformed, day)
    assert_stored(conformed, cands, stored_versions_of(wr.fact(), conformed),
                  spark.read.schema(schemas.REJECTS).parquet(f"{wr.path('rejects')}/file_date={load}"))

    if with_report:
        # After an earlier day was loaded again, the report still sees the newest dimensions.
        newest = max(day, wr.state_before(dt.date.max) or day)
        refresh_report(wr, newest, merged if newest > day else ())

    # the log row
    lines, valid_ids, acts, clients, opened, blocked = together(
        conformed.agg(F.count(F.lit(1)).alias("file_rows"),
                      F.count_if(F.size("reasons") > 0).alias("rejected_rows")).first,
        valid_lines(conformed).select("txn_id").distinct().count,
        changes.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect,
        feeds.customers.where(F.to_date("updated_at") == F.lit(day)).select("client_id").distinct().count,
        stored["terminal_history"].where(F.col("valid_from") == F.lit(day)).count,
        stored["blocklist"].where(F.col("first_file_date") == F.lit(day)).count)
    acts = {r.action: r.n for r in acts}
    ins, upd = acts.get("insert", 0), acts.get("update", 0)
    row = spark.createDataFrame([(day, lines.file_rows, lines.rejected_rows, ins, upd,
                                  valid_ids - ins - upd, clients, opened, blocked)], LOG_SCHEMA)
    wr.append_log(row)
    return row


def refresh_report(wr: WarehouseRoot, day: dt.date, merged: Sequence[dt.date] = ()) -> None:
    """Bring the report up to the load of ``day``, over all loads since it was last refreshed.

    Days to recompute are those of changed transactions (and the next day, through the look-back),
    the loaded days, and every day with transactions of cards whose profile changed. ``merged`` names
    days that an earlier load has changed again.
    """
    spark = wr.spark
    last = wr.reported_before(day)
    loads = [(d, name) for d, name in wr.loads() if d <= day and (last is None or d > last)]

    def profiles(load: dt.date | None) -> DataFrame:
        name = load.isoformat() if load else None
        return card_profiles(*[wr.dimension(n, name, DIM_SCHEMAS[n])
                               for n in ("cards", "accounts", "customers", "blocklist")])

    old, new = profiles(last), profiles(day)
    moved = new.exceptAll(old).select("card_no").union(old.exceptAll(new).select("card_no")).distinct()
    changed = spark.read.parquet(*[f"{wr.root}/_changes/load={name}" for _, name in loads]).select(
        F.explode(F.array(F.col("txn_date"), F.date_add("txn_date", 1), F.to_date("_old_ts"),
                          F.date_add(F.to_date("_old_ts"), 1))).alias("txn_date"))
    days = changed.union(wr.fact().join(moved, "card_no", "left_semi").select("txn_date"))
    affected = {r[0] for r in days.where("txn_date IS NOT NULL").distinct().collect()} | {d for d, _ in loads}
    affected |= {d + dt.timedelta(days=i) for d in merged for i in (0, 1)}
    history = wr.dimension("terminal_history", day.isoformat(), HISTORY_SCHEMA)
    refresh_report_days(spark, wr, new, history, sorted(affected))
    spark.createDataFrame([(day,)], "day date").coalesce(1).write.mode("append").parquet(
        wr.path("_reported"))


def refresh_report_days(spark: SparkSession, wr: WarehouseRoot, profiles: DataFrame,
                        history: DataFrame, days: list[dt.date]) -> None:
    """Recompute the report partitions of ``days`` in one pass over those days plus their
    look-back, then replace exactly those partitions (emptied when no hits remain)."""
    if not days:
        return
    lookback = {d - dt.timedelta(days=1) for d in days}
    fact = wr.fact().where(F.col("txn_date").isin(sorted(set(days) | lookback)))
    report = fraud_report(fact, profiles, history).where(F.col("report_date").isin(days))
    staging = f"{wr.root}/_report_staging/{uuid.uuid4().hex}"
    write_partitioned(report, staging, "report_date")
    replace_partitions(spark, staging, schemas.FRAUD_REPORT, wr.path("fraud_report"),
                       "report_date", days)


# ---- jobs ------------------------------------------------------------------------------------

LOAD_DAY = dt.date(2025, 9, 11)
MONTH_FIRST = dt.date(2025, 9, 1)
MONTH_LAST = dt.date(2025, 9, 30)


def warehouse_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_work_dir(spark, "warehouse")
    return build_warehouse(spark, Sources(Feeds(spark, source_dir)), root)


def etl_daily_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring a warehouse to the end of the day before, then load 2025-09-11 incrementally."""
    feeds = Feeds(spark, source_dir)
    root = new_work_dir(spark, "daily-load")
    prev = LOAD_DAY - dt.timedelta(days=1)
    build_warehouse(spark, Sources(feeds, prev), root, load=prev.isoformat())
    return daily_load(spark, feeds, root, LOAD_DAY)


def fact_merge_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact of the files before 2025-09-11, then upsert that day's files into it."""
    feeds = Feeds(spark, source_dir)
    root = new_work_dir(spark, "fact-merge")
    wr = WarehouseRoot(spark, root)
    conformed = conform_with_raw(feeds.transactions)
    before = latest_from_conformed(conformed.where(F.col("file_date") < F.lit(LOAD_DAY)))
    write_partitioned(before, wr.path("transactions"), "txn_date", cluster_by="txn_id")
    changes_path = f"{root}/_changes/load={LOAD_DAY}"
    cands = day_candidates(conformed, LOAD_DAY)
    fact_changes(stored_versions_of(wr.fact(), cands), cands).write.parquet(changes_path)
    merge_into_fact(wr, changes_path)
    return spark.read.parquet(changes_path).where(F.col("action") != "refresh").select(
        "txn_id", "action", "txn_ts", "amount", "card_no", "op_type", "result", "terminal_id")


# ---- DuckDB formulations ----------------------------------------------------------------------

FACT_MERGE_DAY_SQL = f"""
WITH conform_transactions AS ({CONFORM_TRANSACTIONS_STEP.body}),
stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY file_date DESC,
                                              file_name DESC, line_no DESC) AS rn
                 FROM conform_transactions WHERE len(reasons) = 0 AND file_date < DATE '{LOAD_DAY}') s
  WHERE rn = 1),
cand AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY file_name DESC,
                                              line_no DESC) AS rn
                 FROM conform_transactions WHERE len(reasons) = 0 AND file_date = DATE '{LOAD_DAY}') c
  WHERE rn = 1)
SELECT c.txn_id, CASE WHEN s.txn_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       c.txn_ts, c.amount, c.card_no, c.op_type, c.result, c.terminal_id
FROM cand c LEFT JOIN stored s ON s.txn_id = c.txn_id
WHERE s.txn_id IS NULL OR s.txn_ts IS DISTINCT FROM c.txn_ts OR s.amount IS DISTINCT FROM c.amount
   OR s.card_no IS DISTINCT FROM c.card_no OR s.op_type IS DISTINCT FROM c.op_type
   OR s.result IS DISTINCT FROM c.result OR s.terminal_id IS DISTINCT FROM c.terminal_id
"""

_LOG_BODY = """
SELECT d.load_date,
       (SELECT count(*) FROM conform_transactions c WHERE c.file_date = d.load_date) AS file_rows,
       (SELECT count(*) FROM conform_transactions c
        WHERE c.file_date = d.load_date AND len(c.reasons) > 0) AS rejected_rows,
       (SELECT count(*) FROM versions v WHERE v.file_date = d.load_date AND v.prev_ts IS NULL) AS inserted,
       (SELECT count(*) FROM versions v WHERE v.file_date = d.load_date AND v.prev_ts IS NOT NULL
          AND NOT v.same) AS updated,
       (SELECT count(*) FROM versions v WHERE v.file_date = d.load_date AND v.same) AS unchanged,
       (SELECT count(DISTINCT client_id) FROM src_customers
        WHERE CAST(updated_at AS DATE) = d.load_date) AS clients_changed,
       (SELECT count(*) FROM terminal_history h WHERE h.valid_from = d.load_date) AS terminal_versions_opened,
       (SELECT count(*) FROM blocklist_dimension b WHERE b.first_file_date = d.load_date) AS documents_blocked
FROM <days> d
"""

_VERSIONS = """
SELECT txn_id, file_date, prev_ts,
       coalesce(prev_ts IS NOT DISTINCT FROM txn_ts AND prev_amount IS NOT DISTINCT FROM amount
                AND prev_card IS NOT DISTINCT FROM card_no AND prev_op IS NOT DISTINCT FROM op_type
                AND prev_result IS NOT DISTINCT FROM result
                AND prev_terminal IS NOT DISTINCT FROM terminal_id, false) AS same
FROM (SELECT *, lag(txn_ts) OVER w AS prev_ts, lag(amount) OVER w AS prev_amount,
             lag(card_no) OVER w AS prev_card, lag(op_type) OVER w AS prev_op,
             lag(result) OVER w AS prev_result, lag(terminal_id) OVER w AS prev_terminal
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id, file_date
                                                        ORDER BY file_name DESC, line_no DESC) AS rn
                           FROM conform_transactions WHERE len(reasons) = 0) x WHERE rn = 1) y
      WINDOW w AS (PARTITION BY txn_id ORDER BY file_date)) z
"""


def _log_sql(days: str) -> str:
    from cardledger.plans.dimensions import BLOCKLIST_DIMENSION_STEP
    from cardledger.plans.sqlsteps import SqlStep, with_steps
    from cardledger.plans.terminals import TERMINAL_HISTORY_STEP
    versions = SqlStep("versions", _VERSIONS, (CONFORM_TRANSACTIONS_STEP,))
    return with_steps(_LOG_BODY.replace("<days>", days), versions, TERMINAL_HISTORY_STEP,
                      BLOCKLIST_DIMENSION_STEP)


ETL_DAILY_LOAD_SQL = _log_sql(f"(SELECT DATE '{LOAD_DAY}' AS load_date)")
ETL_BACKFILL_SQL = _log_sql(
    f"(SELECT CAST(x AS DATE) AS load_date FROM generate_series(DATE '{MONTH_FIRST}', "
    f"DATE '{MONTH_LAST}', INTERVAL 1 DAY) s(x))")


def _warehouse_build_sql() -> str:
    from cardledger.plans import dimensions as d
    from cardledger.plans.fraud import FRAUD_REPORT_STEP
    from cardledger.plans.sqlsteps import with_steps
    from cardledger.plans.terminals import TERMINAL_HISTORY_STEP
    return with_steps("""
SELECT 'customers' AS table_name, count(*) AS rows FROM customer_dimension
UNION ALL SELECT 'accounts', count(*) FROM account_dimension
UNION ALL SELECT 'cards', count(*) FROM card_dimension
UNION ALL SELECT 'blocklist', count(*) FROM blocklist_dimension
UNION ALL SELECT 'terminal_history', count(*) FROM terminal_history
UNION ALL SELECT 'transactions', count(*) FROM latest_transactions
UNION ALL SELECT 'rejects', count(*) FROM conform_transactions WHERE len(reasons) > 0
UNION ALL SELECT 'fraud_report', count(*) FROM fraud_report
""", d.CUSTOMER_DIMENSION_STEP, d.ACCOUNT_DIMENSION_STEP, d.CARD_DIMENSION_STEP,
        d.BLOCKLIST_DIMENSION_STEP, TERMINAL_HISTORY_STEP, LATEST_TRANSACTIONS_STEP,
        FRAUD_REPORT_STEP)


WAREHOUSE_BUILD_SQL = _warehouse_build_sql()
