"""A copy of the warehouse for developers in which no person, card or account can be recognised.

Every table gets the same replacements, so the copy joins and the fraud rules flag the same operations.
They depend on a secret alone: the same secret gives the same copy, and later deliveries fit in.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.pseudonyms import invented_word, keyed, replaced_id, replaced_number
from cardledger.plans.enrich import card_profiles, txn_enrich
from cardledger.plans.etl import DIM_SCHEMAS, Sources, WarehouseRoot, build_warehouse
from cardledger.session import new_work_dir, shared_root
from cardledger.sources.feeds import Feeds
from cardledger.sources.tables import write_partitioned

COPY_COLUMNS = ("txn_id", "txn_ts", "amount", "op_type", "result", "terminal_id", "card_no", "account_no", "account_valid_to",
                "client_id", "full_name", "document_no", "document_valid_to", "listed_on", "city")
NAMES = {"last_name": 1, "first_name": 7, "patronymic": 13}


def _person(secret: Column) -> Column:
    return keyed(secret, F.lit("person"), F.col("client_id").cast("string"))


def _full_name(secret: Column) -> Column:
    return F.concat(invented_word(_person(secret), 1), F.lit(" "), invented_word(_person(secret), 7), F.lit(" (invented)"))


# How each column that could tell who is meant is replaced, in whatever table it stands.
REPLACEMENTS: dict[str, Callable[[Column], Column]] = {
    "card_no": lambda secret: replaced_number(F.col("card_no"), 16, "card", secret),
    "account_no": lambda secret: replaced_number(F.col("account_no"), 20, "account", secret),
    "document_no": lambda secret: replaced_number(F.col("document_no"), 10, "document", secret),
    "client_id": lambda secret: replaced_id(F.col("client_id"), "client", secret),
    "full_name": _full_name,
    # Equal phones stay equal, as links between clients rest on them.
    "phone": lambda secret: F.concat(F.lit("+0"), F.lpad(F.pmod(F.conv(F.substring(keyed(
        secret, F.lit("phone"), F.regexp_replace("phone", "[^0-9]", "")), 1, 15), 16, 10).cast("long"), F.lit(10**10)).cast("string"), 10, "0")),
    "birth_date": lambda secret: F.date_sub("birth_date", (F.pmod(F.conv(F.substring(_person(secret), 20, 8), 16, 10).cast("long"), F.lit(1500)) + 1).cast("int")),
} | {name: (lambda secret, at=at: F.concat(invented_word(_person(secret), at), F.lit(" (invented)"))) for name, at in NAMES.items()}


def anonymised(table: DataFrame, secret: DataFrame) -> DataFrame:
    """``table`` with all columns named in ``REPLACEMENTS`` replaced; NULL stays NULL.

    ``secret`` is a table of one text value. It is read while the job runs and so stands in no plan or log.
    """
    found = [c for c in table.columns if c in REPLACEMENTS]
    if not found:
        return table
    key = F.col("_secret")
    return table.withColumn("_secret", secret.scalar()).withColumns(
        {c: F.when(F.col(c).isNotNull(), REPLACEMENTS[c](key)) for c in found}).drop("_secret")


def anonymised_rows(table: DataFrame, secret: DataFrame) -> DataFrame:
    """The rows of ``anonymised``, for tables in which the same cards and clients stand in many rows.

    Enciphering costs far more than a join, so each combination of values is replaced once.
    """
    found = [c for c in table.columns if c in REPLACEMENTS]
    values = table.select(*found).distinct().withColumns({f"_old_{c}": F.col(c) for c in found})
    new = anonymised(values, secret).withColumnsRenamed({c: f"_new_{c}" for c in found})
    same = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in found]
    return table.join(new, same).select(*[F.col(f"_new_{c}").alias(c) if c in found else c for c in table.columns])


def copy_warehouse(wr: WarehouseRoot, load: str, target: str, secret: DataFrame) -> WarehouseRoot:
    """Write anonymised copies of the dimensions as of ``load``, the fact and the fraud report below ``target``.

    Rejected lines are left out: what is wrong in them may stand in any column.
    """
    copy = WarehouseRoot(wr.spark, target)
    for name, schema in DIM_SCHEMAS.items():
        anonymised(wr.dimension(name, load, schema), secret).write.parquet(copy.dim_path(name, load))
    write_partitioned(anonymised_rows(wr.fact(), secret), copy.path("transactions"), "txn_date", cluster_by="txn_id")
    write_partitioned(anonymised_rows(wr.report(), secret), copy.path("fraud_report"), "report_date")
    return copy


def stored_secret(spark: SparkSession, path: str) -> DataFrame:
    """The secret kept at ``path``; a new random one is written there if there is none."""
    try:
        return spark.read.schema("secret string").parquet(path)
    except AnalysisException:
        spark.createDataFrame([(secrets.token_hex(32),)], "secret string").coalesce(1).write.parquet(path)
        return spark.read.schema("secret string").parquet(path)


def anonymised_copy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, copy it, and enrich the copy's transactions from its own tables."""
    root, load = new_work_dir(spark, "original"), "full"
    build_warehouse(spark, Sources(Feeds(spark, source_dir)), root, load)
    secret = stored_secret(spark, f"{shared_root(spark)}/cardledger/copy-secret")
    copy = copy_warehouse(WarehouseRoot(spark, root), load, new_work_dir(spark, "anonymised"), secret)
    tables = {n: copy.dimension(n, load, schema) for n, schema in DIM_SCHEMAS.items()}
    profiles = card_profiles(*[tables[n] for n in ("cards", "accounts", "customers", "blocklist")])
    return txn_enrich(copy.fact(), profiles, tables["terminal_history"]).select(*COPY_COLUMNS)
