"""Enrichment of clean transactions with card, account, client, blocklist and terminal data.

The dimensions are first joined among themselves into one profile per card number (the
dimension chain card -> account -> client -> blocklist is far smaller than the facts), so the
facts meet it in a single join on ``card_no``. The terminal version in force on the
transaction day comes from an as-of join on ``terminal_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.plans.dimensions import (
    ACCOUNT_DIMENSION_STEP,
    BLOCKLIST_DIMENSION_STEP,
    CARD_DIMENSION_STEP,
    CUSTOMER_DIMENSION_STEP,
    account_dimension,
    blocklist_dimension,
    card_dimension,
    customer_dimension,
)
from cardledger.plans.sqlsteps import SqlStep, with_steps
from cardledger.plans.staging import LATEST_TRANSACTIONS_STEP, latest_transactions
from cardledger.plans.terminals import TERMINAL_HISTORY_STEP, terminal_history
from cardledger.sources.feeds import Feeds

ENRICHED_COLUMNS = ("txn_id", "txn_ts", "txn_date", "amount", "card_no", "op_type", "result",
                    "terminal_id", "account_no", "account_valid_to", "client_id", "full_name",
                    "document_no", "document_valid_to", "listed_on", "city")

PROFILE_COLUMNS = ("card_no", "account_no", "account_valid_to", "client_id", "full_name",
                   "document_no", "document_valid_to", "listed_on")


class Warehouse:
    """The conformed tables derived from one set of feeds, built lazily."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls(Feeds(spark, source_dir))

    def latest(self) -> DataFrame:
        return latest_transactions(self.feeds.transactions)

    def customers(self) -> DataFrame:
        return customer_dimension(self.feeds.customers)

    def accounts(self) -> DataFrame:
        return account_dimension(self.feeds.accounts)

    def cards(self) -> DataFrame:
        return card_dimension(self.feeds.cards)

    def blocklist(self) -> DataFrame:
        return blocklist_dimension(self.feeds.blocklist)

    def terminal_history(self) -> DataFrame:
        return terminal_history(self.feeds.terminals)

    def card_profiles(self) -> DataFrame:
        return card_profiles(self.cards(), self.accounts(), self.customers(), self.blocklist())


def card_profiles(cards: DataFrame, accounts: DataFrame, customers: DataFrame,
                  blocklist: DataFrame) -> DataFrame:
    """One row per current card: its account, the account's client and the client's passport."""
    acc = accounts.select("account_no", F.col("valid_to").alias("account_valid_to"), "client_id")
    cli = customers.select("client_id", "full_name", "document_no", "document_valid_to")
    blk = blocklist.select("document_no", "listed_on")
    return (cards.select("card_no", "account_no")
            .join(acc, "account_no", "left")
            .join(cli, "client_id", "left")
            .join(blk, "document_no", "left")
            .select(*PROFILE_COLUMNS))


def with_terminal_city(txns: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``city`` of the terminal version with ``valid_from <= txn_date < valid_to``.

    An equi-join on ``terminal_id`` with the interval as an extra condition; versions never
    overlap, so at most one matches and the row count is kept.
    """
    h = history.select(F.col("terminal_id").alias("_h_terminal"), F.col("city"),
                       F.col("valid_from").alias("_h_from"), F.col("valid_to").alias("_h_to"))
    cond = ((txns.terminal_id == h._h_terminal) & (h._h_from <= txns.txn_date)
            & (txns.txn_date < h._h_to))
    return txns.join(h, cond, "left").drop("_h_terminal", "_h_from", "_h_to")


def with_profile(txns: DataFrame, profiles: DataFrame) -> DataFrame:
    return txns.join(profiles, "card_no", "left")


def txn_enrich(latest: DataFrame, profiles: DataFrame, history: DataFrame) -> DataFrame:
    """Every clean transaction with its card profile and the terminal's city at the time."""
    return with_profile(with_terminal_city(latest, history), profiles).select(*ENRICHED_COLUMNS)


def enriched(wh: Warehouse) -> DataFrame:
    return txn_enrich(wh.latest(), wh.card_profiles(), wh.terminal_history())


def located(wh: Warehouse) -> DataFrame:
    """Every clean transaction with its terminal's city; reads no card, account or client."""
    return with_terminal_city(wh.latest(), wh.terminal_history())


def txn_enrich_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return enriched(Warehouse.of(spark, source_dir))


# DuckDB formulation.
TXN_ENRICH_STEP = SqlStep("txn_enrich", """
SELECT t.txn_id, t.txn_ts, t.txn_date, t.amount, t.card_no, t.op_type, t.result, t.terminal_id,
       c.account_no, a.valid_to AS account_valid_to, a.client_id, cu.full_name, cu.document_no,
       cu.document_valid_to, b.listed_on, h.city
FROM latest_transactions t
LEFT JOIN card_dimension c ON c.card_no = t.card_no
LEFT JOIN account_dimension a ON a.account_no = c.account_no
LEFT JOIN customer_dimension cu ON cu.client_id = a.client_id
LEFT JOIN blocklist_dimension b ON b.document_no = cu.document_no
LEFT JOIN terminal_history h ON h.terminal_id = t.terminal_id
     AND h.valid_from <= t.txn_date AND t.txn_date < h.valid_to
""", (LATEST_TRANSACTIONS_STEP, CARD_DIMENSION_STEP, ACCOUNT_DIMENSION_STEP,
      CUSTOMER_DIMENSION_STEP, BLOCKLIST_DIMENSION_STEP, TERMINAL_HISTORY_STEP))

TXN_ENRICH_SQL = with_steps("SELECT * FROM txn_enrich", TXN_ENRICH_STEP)
