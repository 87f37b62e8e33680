"""Boundary cases of the per-card rules, on hand-made rows (invented for the test), and the
equivalence of the time-sliced evaluation with a plain per-card window."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardledger.plans.fraud import FraudRules, card_velocity, with_sequence_flags

SCHEMA = ("txn_id long, txn_ts timestamp_ntz, card_no string, amount decimal(18,2), "
          "result string, city string")


def _flags(spark, rows, rule, rules=FraudRules()):
    base = dt.datetime(2025, 9, 10)
    data = []
    for i, (t, city, res, amt) in enumerate(rows, start=1):
        ts = base + dt.timedelta(seconds=t) if isinstance(t, (int, float)) else t
        data.append((i, ts, "1111222233334444", Decimal(amt), res, city))
    df = spark.createDataFrame(data, SCHEMA)
    out = with_sequence_flags(df, rules).where(F.col(rule)).select("txn_id")
    return sorted(r.txn_id for r in out.collect())


M = 60  # seconds per minute


@pytest.mark.parametrize("rows,flagged", [
    ([(0, "A"), (60 * M, "B")], [2]),                         # exactly 60 minutes
    ([(0, "A"), (60 * M + 0.000001, "B")], []),               # one microsecond over
    ([(0, "A"), (10 * M, "B"), (20 * M, "B")], [2, 3]),       # not adjacent
    ([(0, "A"), (10 * M, None), (20 * M, "B")], [3]),         # unknown city between
    ([(0, "A"), (0, "B")], [1, 2]),                           # same instant
])
def test_city_change_cases(spark, rows, flagged):
    full = [(t, c, "APPROVED", "10.00") for t, c in rows]
    assert _flags(spark, full, "city_change") == flagged


def test_city_change_across_midnight(spark):
    rows = [(dt.datetime(2025, 9, 10, 23, 50), "A", "APPROVED", "1.00"),
            (dt.datetime(2025, 9, 11, 0, 10), "B", "APPROVED", "1.00")]
    assert _flags(spark, rows, "city_change") == [2]


D, A = "DECLINED", "APPROVED"


@pytest.mark.parametrize("rows,flagged", [
    ([(0, D, 900), (5 * M, D, 800), (10 * M, D, 700), (20 * M, A, 600)], [4]),
    ([(0, D, 900), (5 * M, D, 800), (10 * M, D, 700), (20 * M + 1, A, 600)], []),
    ([(0, D, 900), (M, D, 800), (2 * M, D, 800), (3 * M, A, 600)], []),
    ([(0, D, 900), (M, D, 800), (2 * M, A, 700)], []),
    ([(0, D, 900), (M, D, 800), (2 * M, D, 700), (3 * M, A, 600), (4 * M, A, 500)], [4]),
    ([(0, D, 900), (M, A, 850), (2 * M, D, 800), (3 * M, D, 700), (4 * M, A, 600)], []),
    ([(-60 * M, D, 950), (0, D, 900), (M, D, 800), (2 * M, D, 700), (3 * M, A, 600)], [5]),
])
def test_amount_probing_cases(spark, rows, flagged):
    full = [(t, "X", res, str(amt)) for t, res, amt in rows]
    assert _flags(spark, full, "amount_probing") == flagged


def test_slicing_matches_plain_windows(spark, small_dir):
    """Narrow slices (many slice edges) give the flags of one window over each whole card."""
    from cardledger.operators.timeslice import MICROS_PER_MINUTE, epoch_micros
    from cardledger.plans.enrich import Warehouse, with_terminal_city
    wh = Warehouse.of(spark, small_dir)
    t = with_terminal_city(wh.latest(), wh.terminal_history())
    sliced = with_sequence_flags(t, FraudRules(slice_minutes=60)).select(
        "txn_id", "city_change", "amount_probing")
    base = t.withColumn("_us", epoch_micros("txn_ts"))
    wr = Window.partitionBy("card_no").orderBy("_us").rangeBetween(-60 * MICROS_PER_MINUTE, 0)
    wo = Window.partitionBy("card_no").orderBy("_us", "txn_id")
    city = F.coalesce(F.col("city").isNotNull()
                      & (F.min("city").over(wr) != F.max("city").over(wr)), F.lit(False))
    probe = F.coalesce(
        (F.col("result") == "APPROVED")
        & (F.lag("result", 1).over(wo) == "DECLINED") & (F.lag("result", 2).over(wo) == "DECLINED")
        & (F.lag("result", 3).over(wo) == "DECLINED")
        & (F.lag("amount", 3).over(wo) > F.lag("amount", 2).over(wo))
        & (F.lag("amount", 2).over(wo) > F.lag("amount", 1).over(wo))
        & (F.lag("amount", 1).over(wo) > F.col("amount"))
        & (F.col("_us") - F.lag("_us", 3).over(wo) <= 20 * MICROS_PER_MINUTE), F.lit(False))
    plain = base.select("txn_id", city.alias("city_change"), probe.alias("amount_probing"))
    assert sorted(sliced.collect()) == sorted(plain.collect())


@pytest.mark.parametrize("seconds,counts", [
    ([0, 60, 120, 180, 3600], {5: 5}),               # the fifth use exactly an hour after the first
    ([0, 60, 120, 180, 3601], {}),                   # one second later
    ([7, 7, 7, 7, 7], {i: 5 for i in range(1, 6)}),  # all in the same second
    ([0, 1, 2, 3, 4, 5], {5: 5, 6: 6}),
])
def test_card_velocity_cases(spark, seconds, counts):
    start = dt.datetime(2025, 9, 10, 23, 30)
    rows = [(i, start + dt.timedelta(seconds=s), "1111222233334444", start.date()) for i, s in enumerate(seconds, 1)]
    latest = spark.createDataFrame(rows, "txn_id long, txn_ts timestamp_ntz, card_no string, txn_date date")
    assert {r.txn_id: r.txns_1h for r in card_velocity(latest).collect()} == counts
