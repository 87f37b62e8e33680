"""Stored balance and extraction marks, and figures over trailing windows against brute force."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from cardledger.plans import dimensions, etl, quality
from cardledger.plans.windows import trailing_day_activity
from cardledger.session import new_work_dir
from cardledger.sources.feeds import Feeds
from cardledger.sources.tables import overwrite_partition


def test_load_fails_when_the_store_loses_rows(spark, small_dir, monkeypatch):
    merge = etl.merge_into_fact

    def losing(wr, changes_path):
        days = merge(wr, changes_path)
        overwrite_partition(wr.fact().drop("txn_date").limit(0), wr.path("transactions"), "txn_date", days[-1])
        return days

    monkeypatch.setattr(etl, "merge_into_fact", losing)
    root = new_work_dir(spark, "test-balance")
    with pytest.raises(quality.UnbalancedBatch) as error:
        etl.daily_load(spark, Feeds(spark, small_dir), root, dt.date(2025, 9, 1), with_report=False)
    assert error.value.files.first().lost_operations > 0
    assert etl.WarehouseRoot(spark, root).logged_days() == []


def test_mark_moves_only_after_the_rows_are_stored(spark, small_dir, monkeypatch):
    versions = Feeds(spark, small_dir).customers
    start, middle, end = (dt.datetime(2025, 9, d) for d in (5, 12, 20))
    store = dimensions.ExtractionStore(spark, new_work_dir(spark, "test-mark"))
    first = store.extract(versions, start, middle)
    mark = store.mark(start)
    assert mark == max(r.updated_at for r in first.collect())

    with monkeypatch.context() as broken:
        broken.setattr(dimensions, "extract_incremental", lambda *_: versions.selectExpr("raise_error('lost') AS x"))
        with pytest.raises(Exception, match="lost"):
            store.extract(versions, start, end)
    assert store.mark(start) == mark

    second = store.extract(versions, start, end)
    got = {r.client_id for r in first.union(second).collect()}
    assert got == {r.client_id for r in versions.collect() if start < r.updated_at <= end}


def test_trailing_activity_of_a_busy_card(spark):
    pick = random.Random(5)
    begin = dt.datetime(2025, 9, 1)
    # Whole hours give equal times and gaps of exactly one day.
    rows = [(i, pick.choice("ab"), begin + dt.timedelta(hours=pick.randrange(400)), Decimal(pick.randrange(1, 999)) / 100,
             f"T{pick.randrange(12)}") for i in range(600)]
    latest = spark.createDataFrame(rows, "txn_id long, card_no string, txn_ts timestamp_ntz, amount decimal(18,2), "
                                         "terminal_id string")
    want = {}
    for i, card, ts, _, _ in rows:
        seen = [r for r in rows if r[1] == card and ts - dt.timedelta(hours=24) <= r[2] <= ts]
        want[i] = (len(seen), sum(r[3] for r in seen), len({r[4] for r in seen}))
    got = trailing_day_activity(latest).collect()
    assert len(got) == len(rows)
    assert {r.txn_id: (r.txns_24h, r.amount_24h, r.terminals_24h) for r in got} == want
