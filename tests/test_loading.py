"""Loading laws: reruns change nothing, a stopped backfill resumes to the same state, the
stream survives a restart, and a failing balance stops the batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardledger.plans import catchup, etl, quality
from cardledger.session import new_work_dir
from cardledger.sources.feeds import Feeds
from tests.support import assert_same


def _snapshot(spark, root):
    wr = etl.WarehouseRoot(spark, root)
    return sorted(wr.fact().collect()), sorted(wr.report().collect())


def test_daily_load_rerun_changes_nothing(spark, small_dir):
    feeds = Feeds(spark, small_dir)
    root = new_work_dir(spark, "test-rerun")
    first, second = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
    etl.daily_load(spark, feeds, root, first)
    row1 = etl.daily_load(spark, feeds, root, second).collect()
    state1 = _snapshot(spark, root)
    row2 = etl.daily_load(spark, feeds, root, second).collect()
    assert row1 == row2
    assert _snapshot(spark, root) == state1


def test_reloading_an_earlier_day_keeps_later_corrections(spark, small_dir):
    """The second day's files correct operations of the first, and client data changed since."""
    feeds, root = Feeds(spark, small_dir), new_work_dir(spark, "test-reload")
    first, second = dt.date(2025, 9, 14), dt.date(2025, 9, 15)
    etl.build_warehouse(spark, etl.Sources(feeds, dt.date(2025, 9, 13)), root, load="2025-09-13")
    row = etl.daily_load(spark, feeds, root, first).collect()
    between = _snapshot(spark, root)
    etl.daily_load(spark, feeds, root, second)
    state = _snapshot(spark, root)
    assert {r.txn_id for r in between[0]} & {r.txn_id for r in set(between[0]) - set(state[0])}
    assert etl.daily_load(spark, feeds, root, first).collect() == row
    assert _snapshot(spark, root) == state


def _tables(spark, root, load):
    wr = etl.WarehouseRoot(spark, root)
    rejects = spark.read.schema(catchup.REJECTS_BY_DAY).parquet(wr.path("rejects"))
    tables = {n: wr.dimension(n, load, etl.DIM_SCHEMAS[n]) for n in etl.DIMENSIONS}
    tables |= {"transactions": wr.fact(), "fraud_report": wr.report(), "rejects": rejects}
    return {n: sorted(map(str, df.select(*sorted(df.columns)).collect())) for n, df in tables.items()}


def test_month_with_a_stop_equals_the_full_build(spark, small_dir):
    """Days loaded singly, in two periods and all at once end in the same tables and log."""
    feeds = Feeds(spark, small_dir)
    root, full = new_work_dir(spark, "test-backfill"), new_work_dir(spark, "test-full")
    etl.daily_load(spark, feeds, root, etl.MONTH_FIRST)
    catchup.backfill(spark, feeds, root, etl.MONTH_FIRST, dt.date(2025, 9, 12))
    etl.daily_load(spark, feeds, root, dt.date(2025, 9, 13))
    log = catchup.backfill(spark, feeds, root, etl.MONTH_FIRST, etl.MONTH_LAST)
    assert_same(log, small_dir, etl.ETL_BACKFILL_SQL)
    etl.build_warehouse(spark, etl.Sources(feeds), full)
    got = _tables(spark, root, etl.MONTH_LAST.isoformat())
    assert got == _tables(spark, full, "full")
    rerun = etl.daily_load(spark, feeds, root, dt.date(2025, 9, 20)).collect()
    assert rerun == log.where("load_date = DATE '2025-09-20'").collect()
    assert _tables(spark, root, etl.MONTH_LAST.isoformat()) == got


def test_catch_up_reports_what_changed(spark, small_dir):
    """The report of one long load against a comparison of the two states built from the feeds."""
    feeds, states = Feeds(spark, small_dir), []
    for day in (catchup.STORED_DAY, etl.MONTH_LAST):
        root = new_work_dir(spark, "test-state")
        etl.build_warehouse(spark, etl.Sources(feeds, day), root, load=day.isoformat())
        wr = etl.WarehouseRoot(spark, root)
        rows = {n: (wr.dimension(n, day.isoformat(), etl.DIM_SCHEMAS[n]), k) for n, k in catchup.DIMENSION_KEYS.items()}
        rows |= {"transactions": (wr.fact(), ["txn_id"]), "fraud_report": (wr.report(), ["txn_id", "rule"])}
        states.append({n: {tuple(r[c] for c in k): {c: v for c, v in r.asDict().items() if c not in ("file_name", "updated_at")}
                           for r in df.collect()} for n, (df, k) in rows.items()})
    got = {r.table_name: tuple(r)[1:] for r in catchup.catch_up_job(spark, small_dir).collect()}
    for name, old in states[0].items():
        new = states[1][name]
        updated = sum(old[k] != new[k] for k in old.keys() & new.keys())
        assert got[name] == (len(old), len(new.keys() - old.keys()), updated, len(old.keys() - new.keys()), len(new)), name


def test_unbalanced_file_fails_the_batch(spark):
    bad = spark.createDataFrame([("f.csv", 3, 0, 1, 1, 0)], "file_name string, file_rows long, "
                                "repeated_rows long, rejected_lines long, kept_lines long, "
                                "superseded_lines long")
    with pytest.raises(quality.UnbalancedBatch):
        quality.assert_balanced(bad)


def test_stream_restart_matches_batch(spark, small_dir):
    from cardledger.plans.staging import latest_transactions
    from cardledger.streaming.ingest import stream_ingest_job
    got = stream_ingest_job(spark, small_dir)
    want = latest_transactions(Feeds(spark, small_dir).transactions)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_replayed_micro_batch_repeats_the_same_changes(spark, small_dir):
    """A batch run twice under one epoch (as after a failure before the checkpoint commit)
    leaves the fact and the daily totals as one run would."""
    from cardledger.plans.staging import latest_transactions
    from cardledger.streaming.ingest import UpsertBatches, daily_totals
    feeds = Feeds(spark, small_dir)
    root = new_work_dir(spark, "test-replay")
    handler = UpsertBatches(spark, root, [("daily_totals", "txn_date", daily_totals)])
    batch = feeds.transactions
    handler(batch, 0)
    first = sorted(spark.read.parquet(f"{root}/daily_totals").collect())
    handler(batch, 0)
    assert sorted(spark.read.parquet(f"{root}/daily_totals").collect()) == first
    got = etl.WarehouseRoot(spark, root).fact()
    want = latest_transactions(batch)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_history_apply_resumes_after_a_stop(spark, small_dir):
    """Lists applied up to a day, then the run restarted on all lists, equal the rebuild."""
    from cardledger.plans import terminals
    lists = Feeds(spark, small_dir).terminals
    root = new_work_dir(spark, "test-history-resume")
    terminals.apply_terminal_lists(spark, lists.where(F.col("snapshot_date") <= "2025-09-05"),
                                   root)
    final = terminals.apply_terminal_lists(spark, lists, root)
    assert sorted(final.collect(), key=str) == sorted(terminals.terminal_history(lists).collect(),
                                                      key=str)


def test_daily_report_reads_only_its_day_and_look_back(spark, small_dir):
    from cardledger.plans import fraud
    from cardledger.plans.enrich import Warehouse
    from cardledger.sources.tables import write_partitioned
    wh = Warehouse.of(spark, small_dir)
    path = new_work_dir(spark, "test-daily-scan")
    write_partitioned(wh.latest(), path, "txn_date")
    df = fraud.report_from_fact(spark, path, wh.card_profiles(), wh.terminal_history(),
                                dt.date(2025, 9, 15))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_date" in plan
    assert "2025-09-14" in plan and "2025-09-15" in plan


def test_stored_version_lookup_pushes_the_id_range_to_the_scan(spark, small_dir):
    from cardledger.plans.enrich import Warehouse
    from cardledger.sources.tables import write_partitioned
    wh = Warehouse.of(spark, small_dir)
    root = new_work_dir(spark, "test-lookup")
    write_partitioned(wh.latest(), f"{root}/transactions", "txn_date", cluster_by="txn_id")
    wr = etl.WarehouseRoot(spark, root)
    cands = wh.latest().where(F.col("txn_date") == "2025-09-20")
    stored = etl.stored_versions_of(wr.fact(), cands)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(txn_id," in plan and "LessThanOrEqual(txn_id," in plan
    ids = {r.txn_id for r in cands.select("txn_id").collect()}
    assert ids <= {r.txn_id for r in stored.select("txn_id").collect()}
