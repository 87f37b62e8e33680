"""A withdrawn delivery leaves what the other files alone would have given, and can come again."""

import pytest
from pyspark.sql import functions as F

from cardledger.plans import etl, withdrawal
from cardledger.session import new_work_dir
from cardledger.sources.feeds import Feeds

DAY = withdrawal.WITHDRAWN_DAY


def state(wr):
    rejects = wr.spark.read.parquet(wr.path("rejects")).select("file_name", "line_no")
    return [sorted(df.collect()) for df in (wr.fact(), wr.report(), rejects)]


def test_interrupted_withdrawal_is_finished_and_the_files_can_come_again(spark, small_dir, monkeypatch):
    feeds, root = Feeds(spark, small_dir), new_work_dir(spark, "test-withdrawal")
    wr, without = etl.WarehouseRoot(spark, root), etl.WarehouseRoot(spark, f"{root}-without")
    etl.build_warehouse(spark, etl.Sources(feeds), root, load="2025-09-30")
    others = Feeds(spark, small_dir)
    others.transactions = feeds.transactions.where(~F.col("file_name").endswith(f"_{DAY:%Y%m%d}.csv"))
    etl.build_warehouse(spark, etl.Sources(others), without.root)
    before = state(wr)

    def stop(*args):
        raise OSError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(withdrawal, "refresh_report_days", stop)
        with pytest.raises(OSError, match="lost"):
            withdrawal.withdraw_delivery(wr, feeds.transactions, DAY)
    changed = withdrawal.withdraw_delivery(wr, feeds.transactions, DAY).count()
    assert changed > 0
    assert state(wr) == state(without)
    assert withdrawal.withdraw_delivery(wr, feeds.transactions, DAY).count() == 0
    log = withdrawal.withdrawals(wr).where("removed IS NOT NULL").collect()
    assert [(r.file_date, r.removed + r.restored + r.alerts) for r in log] == [(DAY, changed)]

    etl.daily_load(spark, feeds, root, DAY)
    assert state(wr) == before
