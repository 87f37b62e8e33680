"""The six raw feeds of the card warehouse, read with declared schemas (no inference)."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("amount", T.StringType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("op_type", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("patronymic", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("document_no", T.StringType()),
    T.StructField("document_valid_to", T.DateType()),
    T.StructField("phone", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_no", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

CARDS_SCHEMA = T.StructType([
    T.StructField("card_no", T.StringType()),
    T.StructField("account_no", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

TERMINALS_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("terminal_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("address", T.StringType()),
])

BLOCKLIST_SCHEMA = T.StructType([
    T.StructField("document_no", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("file_date", T.DateType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

FEED_SCHEMAS = {
    "src_transactions": TRANSACTIONS_SCHEMA,
    "src_customers": CUSTOMERS_SCHEMA,
    "src_accounts": ACCOUNTS_SCHEMA,
    "src_cards": CARDS_SCHEMA,
    "src_terminals": TERMINALS_SCHEMA,
    "src_blocklist": BLOCKLIST_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one feed, stored as ``<source_dir>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def files_of_day(transactions: DataFrame, day: dt.date) -> DataFrame:
    """The feed lines delivered on ``day``, by a condition that the Parquet scan can apply."""
    return transactions.where(F.col("file_name").endswith(f"_{day:%Y%m%d}.csv"))


class Feeds:
    """Lazy access to every feed of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def _read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, name)

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read("src_transactions")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("src_customers")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("src_accounts")

    @cached_property
    def cards(self) -> DataFrame:
        return self._read("src_cards")

    @cached_property
    def terminals(self) -> DataFrame:
        return self._read("src_terminals")

    @cached_property
    def blocklist(self) -> DataFrame:
        return self._read("src_blocklist")

    @cached_property
    def events(self) -> DataFrame:
        return self._read("events")
