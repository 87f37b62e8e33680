"""Plans in which a costly step stands once, however many results build on it."""

import re

import pytest
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators.sequence import with_neighbours
from cardledger.plans import adhoc, catchup, etl, fraud, investigation, quality, risk, staging, usage
from cardledger.sources.feeds import Feeds
from cardledger.streaming import ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _transaction_scans(df) -> int:
    return len(re.findall(r"FileScan.*src_transactions", _plan(df)))


def test_each_value_of_a_line_is_cleaned_once(spark, small_dir):
    plan = _plan(staging.conform_transactions(Feeds(spark, small_dir).transactions))
    assert plan.count("regexp_replace(card_no") == 1
    assert plan.count("regexp_replace(amount") == 1


def test_sequence_rules_sort_a_card_once(spark):
    txns = spark.createDataFrame([], "txn_id long, txn_ts timestamp_ntz, card_no string, amount int, result string, city string")
    df = fraud.with_sequence_flags(txns.repartition(2))
    assert _plan(df.repartition(2)).count("Sort [card_no") <= 1
    rows = [(1, "A"), (2, "B"), (3, None), (4, "B")]
    same_time = spark.createDataFrame(rows, "txn_id long, city string").select(
        "txn_id", "city", F.lit("c").alias("card_no"), F.lit(0).alias("_slice"), F.lit(5).alias("_ts_us"))
    gaps = fraud.with_city_edges(same_time, ["card_no", "_slice"]).select("txn_id", fraud.city_gap_us().alias("gap"))
    assert dict(map(tuple, gaps.collect())) == {1: 0, 2: 0, 3: None, 4: 0}


def test_rows_and_their_summary_share_a_shuffle(spark, tmp_path):
    spark.range(50).selectExpr("id", "id % 7 AS k", "id * 1000000000 AS t").write.parquet(str(tmp_path / "rows"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = with_neighbours(spark.read.parquet(str(tmp_path / "rows")), "k", "t", "id", prev=["id"])
        assert "ReusedExchange" in _plan(df)
        assert {r.id: r.prev_id for r in df.collect()} == {i: i - 7 if i >= 7 else None for i in range(50)}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job, scans", [
    (adhoc.adhoc_sql_job, 0), (investigation.compromised_terminals_job, 0)])
def test_clean_transactions_are_made_once(spark, small_dir, job, scans):
    assert _transaction_scans(job(spark, small_dir)) == scans


def test_files_are_balanced_without_joining_lines(spark, small_dir):
    df = quality.file_balance(staging.conform_transactions(Feeds(spark, small_dir).transactions))
    assert _transaction_scans(df) == 2


def test_card_summaries_read_the_feed_once(spark, small_dir, monkeypatch):
    scans, frame = [], type(spark.range(1))
    write = frame.write.fget

    def counted(df):
        scans.append(_transaction_scans(df))
        return write(df)

    monkeypatch.setattr(frame, "write", property(counted))
    usage.active_cards_by_period_job(spark, small_dir)
    assert sum(scans) == 1


def test_risk_scores_read_the_feed_once(spark, small_dir):
    # The stored versions serve both the features and what came later.
    assert _transaction_scans(risk.card_risk_score_job(spark, small_dir)) == 0


def test_cards_of_a_terminal_hour_are_counted_in_one_shuffle(spark):
    rows = [("T", "2025-09-01 10:05:00", "a", "APPROVED"), ("T", "2025-09-01 10:59:59", "a", "DECLINED"),
            ("T", "2025-09-01 10:30:00", "b", "APPROVED"), ("T", "2025-09-01 11:00:00", "a", "DECLINED")]
    fact = spark.createDataFrame(rows, "terminal_id string, t string, card_no string, result string").selectExpr(
        "*", "CAST(t AS timestamp_ntz) AS txn_ts", "CAST(t AS date) AS txn_date", "CAST(2 AS decimal(18,2)) AS amount")
    hours = ingest.terminal_hours(fact)
    assert _plan(hours).count("Exchange hashpartitioning") == 1
    assert sorted((r.hour_start.hour, r.txns, r.cards, r.approved_amount) for r in hours.collect()) == [(10, 3, 2, 4), (11, 1, 1, 0)]


def test_versions_of_a_period_are_compared_in_one_shuffle(spark, small_dir):
    lines = catchup.staged_lines(Feeds(spark, small_dir).transactions)
    fact = spark.createDataFrame([], schemas.TRANSACTIONS).select(*staging.LATEST_COLUMNS)
    assert _plan(catchup.delivered_versions(lines, fact)).count("Exchange hashpartitioning") == 1


def test_full_build_sorts_lines_by_operation_once(spark, small_dir):
    lines = etl.Sources(Feeds(spark, small_dir)).conformed_lines()
    assert _plan(staging.latest_from_conformed(lines)).count("Sort [txn_id") == 1
