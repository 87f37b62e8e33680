"""Conforming of feed values, with hand-made dirty lines (invented for the test)."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from cardledger.plans.etl import Sources
from cardledger.plans.staging import conform_transactions, latest_transactions
from cardledger.sources.feeds import TRANSACTIONS_SCHEMA

TS = dt.datetime(2025, 9, 3, 12, 0, 0)


def _line(i, amount, card="2299000011112222", op="PAYMENT", res="APPROVED", term="P1",
          file="txn_pc00_20250903.csv", ts=TS, txn_id=None):
    return (txn_id or i, ts, amount, card, op, res, term, file, i)


def test_amounts_and_reasons(spark):
    rows = [_line(1, " 1046,40 "), _line(2, "1 046,40"), _line(3, "1046,4"),
            _line(4, "1046"), _line(5, "abc"), _line(6, "12,3,4"), _line(7, "1.046,40"),
            _line(8, ""), _line(9, None), _line(10, "12345678901234567"),
            _line(11, "5,00", card="2299 0000 1111 2222", op=" payment", res="Approved "),
            _line(12, "5,00", card="123", op="REFUND", res="OK", term="  ", ts=None)]
    out = {r.line_no: r for r in conform_transactions(
        spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)).collect()}
    assert out[1].amount == Decimal("1046.40") and out[1].reasons == []
    assert out[2].amount == Decimal("1046.40")
    assert out[3].amount == Decimal("1046.40")
    assert out[4].amount == Decimal("1046.00")
    for i in (5, 6, 7, 8, 9, 10):
        assert out[i].amount is None and out[i].reasons == ["bad_amount"]
    assert (out[11].card_no, out[11].op_type, out[11].result) == (
        "2299000011112222", "PAYMENT", "APPROVED")
    assert out[12].reasons == ["bad_ts", "bad_card", "bad_op_type", "bad_result", "bad_terminal"]


def test_values_that_only_look_plain(spark):
    cards = ["0299000011112222", "+299000011112222", "229900001111222.", " 29900001111222 ", "2299000011112222\n"]
    amounts = ["1.5\n", "5.", ",50", "+5", "1e5"]
    names = ["txn_pc00_02250903.csv", "txn_pc00_+0250903.csv", "txn_pc00_20250903.csv\n", "x20250903.csv", "txn_pc00_20250931.csv"]
    rows = [_line(i, a, card=c, file=f) for i, (c, a, f) in enumerate(zip(cards, amounts, names))]
    out = sorted(conform_transactions(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)).collect(), key=lambda r: r.line_no)
    assert [r.card_no for r in out] == [cards[0], None, None, None, "2299000011112222"]
    assert [r.amount for r in out] == [Decimal("1.50"), None, None, None, None]
    assert [r.file_date for r in out] == [dt.date(225, 9, 3), None, dt.date(2025, 9, 3), None, None]


def test_a_build_for_a_day_checks_only_lines_delivered_by_then(spark):
    rows = [_line(1, "5,00"), _line(2, "5,00", file="txn_pc00_20250904.csv"), _line(3, "5,00", file="other.csv")]
    feeds = SimpleNamespace(transactions=spark.createDataFrame(rows, TRANSACTIONS_SCHEMA))
    known = Sources(feeds, dt.date(2025, 9, 3))
    assert sorted(r.line_no for r in known.transactions().collect()) == [1, 3]
    assert [r.line_no for r in known.conformed_lines().collect()] == [1]


def test_later_file_corrects_earlier(spark):
    rows = [_line(1, "10,00", txn_id=7, file="txn_pc00_20250903.csv"),
            _line(2, "20,00", txn_id=7, file="txn_pc00_20250904.csv"),
            _line(3, "30,00", txn_id=7, file="txn_pc00_20250902.csv"),
            _line(4, "abc", txn_id=7, file="txn_pc00_20250905.csv")]
    out = latest_transactions(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)).collect()
    assert len(out) == 1 and out[0].amount == Decimal("20.00")
    assert out[0].file_name == "txn_pc00_20250904.csv"
