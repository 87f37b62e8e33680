"""Current dimensions kept up to date over many runs, each resuming from a stored mark.

A run takes a source's versions after the mark, writes the dimension with them applied to a new
folder, and then records the new mark together with that folder in one row. Until that row is
written the run has not happened: the next one starts from the old mark and the old dimension.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.upsert import upsert
from cardledger.plans.dimensions import account_dimension, card_dimension, customer_dimension
from cardledger.session import new_work_dir
from cardledger.sources.feeds import read_feed

RUN_SCHEMA = ("source string, run int, mark_before timestamp_ntz, mark_after timestamp_ntz, versions bigint, "
              "inserted bigint, updated bigint, folder string")
RUN_COLUMNS = [c.split()[0] for c in RUN_SCHEMA.split(", ")][:-1]


@dataclass(frozen=True)
class SyncedSource:
    """A versioned extract, the key of its dimension and the function that builds one from the other."""

    name: str
    key: str
    dimension: Callable[[DataFrame], DataFrame]


SOURCES = (SyncedSource("src_customers", "client_id", customer_dimension),
           SyncedSource("src_accounts", "account_no", account_dimension),
           SyncedSource("src_cards", "card_no", card_dimension))


class DimensionSync:
    """Dimensions and marks under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def runs(self) -> DataFrame:
        """One row per source and completed run."""
        try:
            return self.spark.read.schema(RUN_SCHEMA).parquet(f"{self.root}/runs")
        except AnalysisException:
            return self.spark.createDataFrame([], RUN_SCHEMA)

    def last_run(self, source: SyncedSource) -> Row | None:
        return self.runs().where(F.col("source") == source.name).orderBy(F.desc("run")).first()

    def current(self, source: SyncedSource) -> DataFrame | None:
        """The dimension as the last completed run left it, or None before the first."""
        last = self.last_run(source)
        return self.spark.read.parquet(last.folder) if last else None

    def run(self, source: SyncedSource, versions: DataFrame, upto: dt.datetime | None = None) -> None:
        """Apply the versions changed after the source's mark, up to and including ``upto``."""
        last, stored = self.last_run(source), self.current(source)
        mark = last.mark_after if last else None
        taken = versions
        if mark is not None:
            taken = taken.where(F.col("updated_at") > F.lit(mark))
        if upto is not None:
            taken = taken.where(F.col("updated_at") <= F.lit(upto))
        changes = source.dimension(taken)
        if stored is None:
            stored = changes.where(F.lit(False))
        folder = f"{self.root}/{source.name}/{uuid.uuid4().hex}"
        upsert(stored, changes, [source.key]).write.parquet(folder)

        known = stored.select(source.key, F.lit(True).alias("known"))
        keys = changes.select(source.key).join(known, source.key, "left").agg(
            F.count_if(F.col("known").isNull()).alias("inserted"), F.count("known").alias("updated")).first()
        rows = taken.distinct().agg(F.count("*").alias("versions"), F.max("updated_at").alias("mark")).first()
        done = (source.name, last.run + 1 if last else 1, mark, rows.mark or mark, rows.versions, keys.inserted, keys.updated, folder)
        self.spark.createDataFrame([done], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")


CUT_OFFS = (dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 11), dt.datetime(2025, 9, 21), None)


def dimension_sync_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring clients, accounts and cards up to date in four runs, the last without a cut-off."""
    sync = DimensionSync(spark, new_work_dir(spark, "dimension-sync"))
    for upto in CUT_OFFS:
        for source in SOURCES:
            sync.run(source, read_feed(spark, source_dir, source.name), upto)
    return sync.runs().select(*RUN_COLUMNS)


def _source_sql(table: str, key: str) -> str:
    runs = ", ".join(f"({i + 1}, TIMESTAMP '{upto or '9999-12-31 00:00:00'}')" for i, upto in enumerate(CUT_OFFS))
    return f"""
SELECT '{table}' AS source, CAST(r.run AS INTEGER) AS run,
       (SELECT max(updated_at) FROM {table} WHERE updated_at <= r.since) AS mark_before,
       (SELECT max(updated_at) FROM {table} WHERE updated_at <= r.upto) AS mark_after,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} WHERE updated_at <= r.upto AND (r.since IS NULL OR updated_at > r.since)) v)
         AS versions,
       count(k.first_at) FILTER (r.since IS NULL OR k.first_at > r.since) AS inserted,
       count(k.first_at) FILTER (k.first_at <= r.since) AS updated
FROM (SELECT run, upto, lag(upto) OVER (ORDER BY run) AS since FROM (VALUES {runs}) x(run, upto)) r
LEFT JOIN (SELECT {key} AS k, min(updated_at) AS first_at, list(updated_at) AS times FROM {table} GROUP BY 1) k
  ON len(list_filter(k.times, lambda t: t <= r.upto AND (r.since IS NULL OR t > r.since))) > 0
GROUP BY r.run, r.since, r.upto"""


DIMENSION_SYNC_SQL = "\nUNION ALL".join([
    _source_sql("src_customers", "client_id"), _source_sql("src_accounts", "trim(account_no)"),
    _source_sql("src_cards", r"regexp_replace(card_no, '[\t\n\x0B\f\r\p{Z}]', '', 'g')")])
