"""Operators against brute-force versions, and laws of the history and the report."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardledger.operators.quantiles import exact_percentiles
from cardledger.plans import fraud, terminals
from cardledger.plans.enrich import Warehouse
from cardledger.plans.udfs import luhn_valid


def _luhn(s: str) -> bool:
    if not (s.isascii() and s.isdigit()):
        return False
    total = 0
    for i, ch in enumerate(reversed(s)):
        d = int(ch) * (2 if i % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


@given(st.lists(st.one_of(st.text(alphabet="0123456789", min_size=1, max_size=19),
                          st.text(max_size=5)), max_size=40))
@settings(max_examples=60, deadline=None)
def test_luhn_matches_brute_force(values):
    got = luhn_valid(pd.Series(values, dtype=object)).tolist()
    assert got == [_luhn(v) for v in values]


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = [(g, float(v)) for g in ("a", "b") for v in rng.integers(0, 50, size=101 if g == "a" else 8)]
    df = spark.createDataFrame(values, "g string, x double")
    got = {r.g: (r.median, r.p90) for r in exact_percentiles(df, ["g"], "x",
                                                            {"median": 0.5, "p90": 0.9}).collect()}
    for g in ("a", "b"):
        xs = np.array([v for k, v in values if k == g])
        assert abs(got[g][0] - np.percentile(xs, 50)) < 1e-9
        assert abs(got[g][1] - np.percentile(xs, 90)) < 1e-9


def test_history_versions_never_overlap(spark, small_dir):
    h = Warehouse.of(spark, small_dir).terminal_history().alias("a")
    b = h.alias("b")
    overlap = h.join(b, (F.col("a.terminal_id") == F.col("b.terminal_id"))
                     & (F.col("a.valid_from") < F.col("b.valid_from"))
                     & (F.col("b.valid_from") < F.col("a.valid_to")))
    assert overlap.count() == 0


def test_daily_reports_add_up_to_full_report(spark, data_root):
    """Every day refreshed from its own partition and look-back gives the full report."""
    from cardledger.session import new_work_dir
    from cardledger.sources.tables import write_partitioned
    src = f"{data_root}/sf0.001"
    wh = Warehouse.of(spark, src)
    root = new_work_dir(spark, "test-daily")
    write_partitioned(wh.latest(), f"{root}/transactions", "txn_date")
    profiles, history = wh.card_profiles(), wh.terminal_history()
    day = dt.date(2025, 9, 1)
    while day <= dt.date(2025, 9, 30):
        fraud.refresh_report_day(spark, f"{root}/transactions", f"{root}/report", profiles,
                                 history, day)
        day += dt.timedelta(days=1)
    fraud.refresh_report_day(spark, f"{root}/transactions", f"{root}/report", profiles, history,
                             dt.date(2025, 9, 15))
    from cardledger import schemas
    daily = spark.read.schema(schemas.FRAUD_REPORT).parquet(f"{root}/report").select(
        *fraud.REPORT_COLUMNS)
    full = fraud.full_report(wh)
    assert sorted(daily.collect()) == sorted(full.collect())


def test_apply_twice_changes_nothing(spark, small_dir):
    from cardledger.operators.history import history_apply
    lists = terminals.conform_terminals(Warehouse.of(spark, small_dir).feeds.terminals)
    day = dt.date(2025, 9, 2)
    first = terminals.terminal_history(Warehouse.of(spark, small_dir).feeds.terminals.where(
        F.col("snapshot_date") <= F.lit(day)))
    snap = lists.where(F.col("snapshot_date") == F.lit(day))
    again = history_apply(first, snap, day, terminals.TERMINAL_KEYS, terminals.TERMINAL_TRACKED)
    assert sorted(again.collect()) == sorted(first.collect())


def test_upsert_inserts_overwrites_deletes_and_keeps(spark):
    from cardledger.operators.upsert import upsert
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    changes = spark.createDataFrame([(2, "B"), (4, "D")], "k int, v string")
    deletes = spark.createDataFrame([(3,)], "k int")
    got = sorted(tuple(r) for r in upsert(stored, changes, ["k"], deletes).collect())
    assert got == [(1, "a"), (2, "B"), (4, "D")]


def test_customer_changes_applied_give_the_dimension(spark, small_dir):
    """Applying inserts and updates after a mark to the stored dimension gives the current one."""
    from cardledger.plans import dimensions as d
    versions = Warehouse.of(spark, small_dir).feeds.customers
    mark = F.lit("2025-09-15 00:00:00").cast("timestamp_ntz")
    stored = d.customer_dimension(versions.where(F.col("updated_at") <= mark))
    newer = d.customer_dimension(versions.where(F.col("updated_at") > mark))
    changed = d.customer_changes(versions, mark).where(F.col("action") != "unchanged")
    applied = d.apply_customer_changes(stored, newer.join(changed.select("client_id"), "client_id"))
    assert sorted(applied.collect()) == sorted(d.customer_dimension(versions).collect())


def test_quality_split_lists_every_failed_check(spark):
    from cardledger.operators.quality import quality_split
    df = spark.createDataFrame([(1, 5), (None, -1), (2, None)], "a int, b int")
    good, bad = quality_split(df, [(F.col("a").isNotNull(), "no_a"), (F.col("b") > 0, "bad_b")])
    assert [tuple(r) for r in good.collect()] == [(1, 5)]
    assert sorted(((r.a, r.reasons) for r in bad.collect()), key=str) == sorted(
        [(None, ["no_a", "bad_b"]), (2, ["bad_b"])], key=str)


def test_bursts_are_exact_across_arrow_batch_edges(spark, small_dir):
    """Tiny Arrow batches split (card, slice) groups across many batch edges."""
    from cardledger.plans import udfs
    from tests.support import assert_same
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_same(udfs.udf_grouped_job(spark, small_dir), small_dir, udfs.UDF_GROUPED_SQL)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
