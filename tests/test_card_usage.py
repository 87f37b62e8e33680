"""Daily card summaries, regular payments and stale report days on made-up rows."""

import datetime as dt
from decimal import Decimal

from cardledger.plans.staging import conform_transactions
from cardledger.plans.usage import (
    ACTIVE_CARDS_BY_PERIOD_SQL,
    DailyCardSummaries,
    active_cards_by_period_job,
    recurring_payments,
)
from cardledger.session import new_work_dir
from tests.support import duck_rows, spark_rows

SEPTEMBER = dt.date(2025, 9, 1)


def payments(spark, *rows):
    return spark.createDataFrame([(c, t, dt.date(2025, 9, d), "PAYMENT", r, Decimal(a)) for c, t, d, r, a in rows],
                                 "card_no string, terminal_id string, txn_date date, op_type string, result string, amount decimal(18,2)")


def test_regular_payments(spark):
    ok, no = "APPROVED", "DECLINED"
    rows = [("a", "P", d, ok, 5) for d in (1, 8, 16, 16)] + [("a", "P", 17, no, 5)]  # gaps of 7 and 8 days
    rows += [("b", "P", d, ok, 5) for d in (1, 8, 16, 17)]  # a gap of one day
    rows += [("c", "P", d, ok, 5) for d in (1, 6, 14)] + [("d", "P", d, ok, 5) for d in (1, 8)]
    got = recurring_payments(payments(spark, *rows)).collect()
    assert [tuple(r) for r in got] == [("a", "P", 3, SEPTEMBER, dt.date(2025, 9, 16), 8, dt.date(2025, 9, 24), Decimal(20))]


def test_only_changed_days_get_new_summaries(spark):
    summaries = DailyCardSummaries(spark, new_work_dir(spark, "summaries-test"))
    fact = payments(spark, *[(f"c{i}", "P", 1 + i % 3, "APPROVED", 1) for i in range(3000)])
    summaries.refresh(fact, [dt.date(2025, 9, d) for d in (1, 2, 3)])
    less = fact.where("card_no = 'c0'")
    summaries.refresh(less.union(less), [dt.date(2025, 9, d) for d in (1, 2)])  # the second day loses all its rows
    got = {(r.first_day.day, r.last_day.day): (r.cards_estimate, r.txns) for r in summaries.periods(SEPTEMBER, dt.date(2025, 9, 4)).collect()}
    assert len(got) == 10 and got[1, 1] == (1, 2) and got[2, 2] == (0, 0) and got[4, 4] == (0, 0)
    assert got[1, 4][1] == 1002 and abs(got[1, 4][0] - 1001) < 50


def test_estimates_are_near_the_exact_counts(spark, small_dir):
    columns, got = spark_rows(active_cards_by_period_job(spark, small_dir))
    exact_columns, exact = duck_rows(small_dir, ACTIVE_CARDS_BY_PERIOD_SQL)
    assert columns == exact_columns and [(r[0], r[1], r[3]) for r in got] == [(r[0], r[1], r[3]) for r in exact]
    assert all(abs(a[2] - b[2]) <= 0.05 * b[2] for a, b in zip(got, exact, strict=True))
