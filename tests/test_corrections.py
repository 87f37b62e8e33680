"""Ties, malformed values and interrupted replacements, on rows made up for the test."""

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.plans import etl, scalar, windows
from cardledger.plans.staging import LATEST_COLUMNS
from cardledger.sources.tables import write_partitioned

DAY = dt.date(2025, 9, 3)


def transactions(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2025, 9, 3, 12), DAY, Decimal(a), "4000000000000002", "PAYMENT", "APPROVED", t, "txn_pc00_20250903.csv")
         for i, a, t in rows],
        "txn_id long, txn_ts timestamp_ntz, txn_date date, amount decimal(18,2), card_no string, op_type string, "
        "result string, terminal_id string, file_name string").select(*LATEST_COLUMNS)


def test_equal_turnovers_share_a_rank(spark):
    ranks = windows.daily_terminal_ranks(transactions(spark, [(1, 50, "P1"), (2, 50, "P2"), (3, 20, "P3")]))
    assert [(r.terminal_id, r.rnk, r.dense_rnk, r.row_no) for r in ranks.orderBy("row_no").collect()] == [
        ("P1", 1, 1, 1), ("P2", 1, 1, 2), ("P3", 3, 2, 3)]


def test_json_member_needs_a_well_formed_object(spark):
    props = ['{"k": 1}', "{'k': 1}", '{"k": 1} x', '{"k": 1},{"k": 2}', '{"k": "a"}', '{"j": 1}', "[1]", None,
             '{"k":1}]', '{"k":1}],[2', '{"k":1}]x', '{"k":1}}', '{"k":1},"j":{"k":1}', ' { "k" : 7 } ', "", "{}", '{"k":1']
    got = scalar.json_member_k(spark.createDataFrame(list(enumerate(props)), "event_id long, props string"))
    assert [(r.k, r.has_k) for r in got.orderBy("event_id").collect()] == [
        (1, True), (None, False), (None, False), (None, False), (None, True), (None, False), (None, False), (None, False),
        *[(None, False)] * 5, (7, True), *[(None, False)] * 3]


def test_merge_finishes_after_a_day_was_lost_half_way(spark, tmp_path, monkeypatch):
    wr = etl.WarehouseRoot(spark, str(tmp_path))
    write_partitioned(transactions(spark, [(1, 10, "P1"), (2, 20, "P2")]), wr.path("transactions"), "txn_date")
    changes = f"{tmp_path}/changes"
    transactions(spark, [(2, 25, "P2")]).withColumns(
        {"action": F.lit("update"), "_old_ts": F.col("txn_ts")}).write.parquet(changes)

    def lose_the_day(*args, **kwargs):
        shutil.rmtree(tmp_path / "transactions" / f"txn_date={DAY}")
        raise OSError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(etl, "replace_partitions", lose_the_day)
        with pytest.raises(OSError, match="lost"):
            etl.merge_into_fact(wr, changes)
    assert etl.merge_into_fact(wr, changes) == [DAY]
    assert {(r.txn_id, int(r.amount)) for r in wr.fact().collect()} == {(1, 10), (2, 25)}
