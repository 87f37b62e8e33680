"""Evidence behind alerts and threshold settings, on made-up transactions of one card."""

import datetime as dt
from decimal import Decimal
from cardledger.sources.feeds import TRANSACTIONS_SCHEMA
from cardledger.streaming.ingest import land_files
from tests.support import ts

SCHEMA = ("txn_id long, txn_ts timestamp_ntz, txn_date date, card_no string, amount decimal(18,2), result string, city string")


def txns(spark, *rows):
    return spark.createDataFrame([(i, ts(f"2025-09-01 {t}"), dt.date(2025, 9, 1), "A", Decimal(a), r, c)
                                  for i, t, a, r, c in rows], SCHEMA)


def trip(spark):
    return txns(spark, (1, "07:59:00", "5", "APPROVED", "Rome"), (2, "08:00:00", "5", "APPROVED", "Rome"),
                (3, "08:10:00", "5", "APPROVED", None), (4, "09:00:00", "5", "APPROVED", "Oslo"),
                (5, "09:00:00", "5", "APPROVED", "Bonn"), (6, "12:00:01", "7", "APPROVED", "Rome"))


def test_several_tasks_write_a_landed_file_and_keep_versions_together(spark, tmp_path):
    lines = [(n % 50, ts("2025-09-01 10:00:00"), "1", "A", "PAYMENT", "APPROVED", "P1", "txn_pc00_20250901.csv", n) for n in range(200)]
    day = dt.date(2025, 9, 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        land_files(spark.createDataFrame(lines, TRANSACTIONS_SCHEMA), str(tmp_path / "landing"), day, day)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    landed = spark.read.parquet(str(tmp_path / "landing")).selectExpr("txn_id", "_metadata.file_name AS part")
    assert landed.count() == 200 and landed.select("part").distinct().count() > 1
    assert landed.distinct().count() == 50
