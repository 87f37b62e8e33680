"""Declared schemas of the warehouse tables, used when tables are read back."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("card_no", T.StringType()),
    T.StructField("op_type", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("txn_date", T.DateType()),
])

FRAUD_REPORT = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("document_no", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("rule", T.StringType()),
    T.StructField("report_date", T.DateType()),
])

REJECTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("amount", T.StringType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("op_type", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])

TERMINAL_HISTORY = T.StructType([
    T.StructField("terminal_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])
