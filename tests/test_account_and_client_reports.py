"""Turnover sheet, linked clients, compromised terminals, feed profile and dimension marks on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from cardledger.plans.dimensions import customer_dimension
from cardledger.plans.investigation import compromised_terminals, linked_clients
from cardledger.plans.profiling import profile_columns
from cardledger.plans.sync import SOURCES, DimensionSync
from cardledger.plans.turnover import turnover_sheet
from cardledger.session import new_work_dir, use_checkpoints
from cardledger.sources import feeds
from tests.support import ts

LATEST = ("txn_id long, txn_ts timestamp_ntz, txn_date date, amount decimal(18,2), card_no string, op_type string, "
          "result string, terminal_id string, file_name string")


def transactions(spark, *rows):
    return spark.createDataFrame([(i, ts(t), ts(t).date(), Decimal(a), c, o, r, p, "f") for i, (t, a, c, o, r, p) in enumerate(rows)], LATEST)


def test_balances_are_carried_over_empty_days(spark):
    latest = transactions(
        spark, ("2025-08-20 10:00", 100, "c1", "DEPOSIT", "APPROVED", "P"), ("2025-08-31 10:00", 30, "c2", "PAYMENT", "APPROVED", "P"),
        ("2025-09-02 10:00", 5, "c1", "WITHDRAW", "APPROVED", "P"), ("2025-09-02 11:00", 9, "c1", "DEPOSIT", "DECLINED", "P"),
        ("2025-09-02 12:00", 200, "c2", "DEPOSIT", "APPROVED", "P"), ("2025-09-04 12:00", 1, "c2", "DEPOSIT", "APPROVED", "P"),
        ("2025-09-02 12:00", 7, "unknown", "DEPOSIT", "APPROVED", "P"), ("2025-09-02 12:00", 7, "c3", "DEPOSIT", "APPROVED", "P"))
    cards = spark.createDataFrame([("c1", "A"), ("c2", "A"), ("c3", "missing")], "card_no string, account_no string")
    accounts = spark.createDataFrame([("A",), ("B",)], "account_no string")
    got = turnover_sheet(latest, cards, accounts, dt.date(2025, 9, 1), dt.date(2025, 9, 3)).orderBy("account_no", "txn_date").collect()
    assert [(r.account_no, r.txn_date.day, *map(int, r[2:])) for r in got] == [
        ("A", 1, 70, 0, 0, 70), ("A", 2, 70, 200, 5, 265), ("A", 3, 265, 0, 0, 265),
        ("B", 1, 0, 0, 0, 0), ("B", 2, 0, 0, 0, 0), ("B", 3, 0, 0, 0, 0)]


def test_clients_are_linked_through_old_versions_and_others(spark):
    use_checkpoints(spark)
    t = ts("2025-01-01")

    def client(i, document, phone):
        return (i, "Doe", "Jo", None, None, document, None, phone, t, t)

    customers = spark.createDataFrame(
        [client(5, "11 11", "8 900 111-22-33"), client(3, "1111", None), client(3, "3333", "x"), client(9, "9999", "+7 (900) 1112233 Jo"),
         client(8, "8888", ""), client(7, "7777", "x"), client(6, "6666", None), client(4, "", None), client(2, " ", None)],
        feeds.CUSTOMERS_SCHEMA)
    accounts = spark.createDataFrame([("A", 8, None, t, t), ("B ", 7, None, t, t), ("C", 404, None, t, t)], feeds.ACCOUNTS_SCHEMA)
    cards = spark.createDataFrame([("12 ", "A", t, t), ("1 2", " B", t, t), ("12", "C", t, t)], feeds.CARDS_SCHEMA)
    got = linked_clients(customers, accounts, cards)
    assert sorted(map(tuple, got.collect())) == [(3, 3, 3), (5, 3, 3), (7, 7, 2), (8, 7, 2), (9, 3, 3)]
    assert linked_clients(customers.where("false"), accounts, cards).count() == 0


def test_terminals_count_visits_before_the_misuse_only(spark):
    declines = [(f"2025-09-02 10:0{i}", 50 - i, "bad", "PAYMENT", "DECLINED" if i < 3 else "APPROVED", "SHOP") for i in range(4)]
    latest = transactions(
        spark, ("2025-09-01 10:00", 5, "bad", "PAYMENT", "DECLINED", "ATM"), ("2025-09-01 11:00", 5, "bad", "PAYMENT", "APPROVED", "ATM"),
        *declines, ("2025-09-03 10:00", 5, "bad", "PAYMENT", "APPROVED", "LATER"), ("2025-09-03 10:00", 5, "good", "PAYMENT", "APPROVED", "ATM"),
        ("2025-09-02 10:03", 1, "bad2", "PAYMENT", "APPROVED", "LATER"))
    history = spark.createDataFrame([], "terminal_id string, city string, address string, valid_from date, valid_to date")
    got = compromised_terminals(latest, history).orderBy("terminal_id").collect()
    assert [(r.terminal_id, r.cards, r.misused_later, r.share) for r in got] == [("ATM", 2, 1, 0.5), ("SHOP", 1, 1, 1.0)]
    assert [round(r.lift, 6) for r in got] == [1.5, 3.0]


def test_profile_of_every_kind_of_column(spark):
    table = spark.createDataFrame(
        [("a", 9, ts("2025-09-01"), None), (" a", 10, ts("2025-09-01 00:00:00.5"), None), ("a ", 10, None, None), ("", -2, None, None), (None, None, None, None)],
        "t string, n long, at timestamp_ntz, nothing date")
    got = {r[1]: tuple(r[2:]) for r in profile_columns({"x": table, "empty": table.where("false").select("n")}).collect() if r[0] == "x"}
    assert got == {"t": (5, 1, 4, 2, 1, "", "a "), "n": (5, 1, 3, 0, 2, "-2", "10"), "nothing": (5, 5, 0, 0, 0, None, None),
                   "at": (5, 3, 2, 0, 1, "2025-09-01 00:00:00", "2025-09-01 00:00:00.5")}
    assert profile_columns({"empty": table.where("false").select("n")}).collect() == [("empty", "n", 0, 0, 0, 0, 0, None, None)]


def test_marks_move_only_after_the_rows_are_written(spark, monkeypatch):
    clients = SOURCES[0]
    days = [(1, "2025-01-01"), (1, "2025-01-01"), (2, "2025-01-02"), (1, "2025-01-03"), (3, "2025-01-04")]
    versions = spark.createDataFrame([(i, "Doe", f"Jo{t}", None, None, "1", None, None, ts(t), ts(t)) for i, t in days], feeds.CUSTOMERS_SCHEMA)
    sync = DimensionSync(spark, new_work_dir(spark, "sync-test"))
    sync.run(clients, versions, ts("2025-01-02"))
    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "parquet", lambda *a, **k: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError, match="disk full"):
            sync.run(clients, versions)
    assert sync.last_run(clients).mark_after == ts("2025-01-02")
    sync.run(clients, versions)
    sync.run(clients, versions)
    assert [tuple(r)[1:7] for r in sync.runs().orderBy("run").collect()] == [
        (1, None, ts("2025-01-02"), 2, 2, 0), (2, ts("2025-01-02"), ts("2025-01-04"), 2, 1, 1), (3, ts("2025-01-04"), ts("2025-01-04"), 0, 0, 0)]
    assert sorted(sync.current(clients).collect()) == sorted(customer_dimension(versions).collect())
