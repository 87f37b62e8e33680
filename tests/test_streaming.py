"""Micro-batches of the transaction stream."""

import pyarrow.parquet as pq

from cardledger.sources.feeds import TRANSACTIONS_SCHEMA, Feeds
from cardledger.sources.tables import write_partitioned
from cardledger.streaming import ingest
from cardledger.streaming.ingest import run_stream
from tests.support import ts


def test_all_waiting_files_form_one_micro_batch(spark, tmp_path):
    landing, taken = str(tmp_path / "landing"), []

    def land(first: int) -> None:
        lines = [(n, ts("2025-09-01 10:00:00"), "1", "A", "PAYMENT", "APPROVED", "P1", "txn_pc00_20250901.csv", n)
                 for n in range(first, first + 12)]
        spark.createDataFrame(lines, TRANSACTIONS_SCHEMA).repartition(12, "txn_id").write.option(
            "maxRecordsPerFile", 1).mode("append").parquet(landing)

    for first in (0, 12):
        land(first)
        run_stream(spark, landing, str(tmp_path / "progress"), lambda batch, _: taken.append(batch.count()))
    assert taken == [12, 12]


def test_lines_of_a_batch_are_sorted_only_after_they_are_dealt(spark, small_dir, tmp_path, monkeypatch):
    """Before that, one task would sort as many lines as it read."""
    seen, compare = [], ingest.fact_changes

    def changes(stored, candidates):
        plan = candidates._jdf.queryExecution().executedPlan().toString()
        seen.append((plan.count("Sort [txn_id"), plan.count("Exchange hashpartitioning(txn_id")))
        return compare(stored, candidates)

    monkeypatch.setattr(ingest, "fact_changes", changes)
    ingest.UpsertBatches(spark, str(tmp_path))(Feeds(spark, small_dir).transactions, 0)
    assert seen == [(1, 1)]


def test_a_stored_day_is_read_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = spark.range(0, 1_500_000, 1, 1).selectExpr("id", "uuid() AS value", "DATE '2025-09-01' AS day")
    write_partitioned(rows, path, "day")
    file = next((tmp_path / "rows").rglob("*.parquet"))
    assert pq.ParquetFile(file).num_row_groups > 1
