"""Warehouse tables as Parquet folders, partitioned by day where they are appended by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.session import new_work_dir

# Tables written and read again soon: packed tightly, in row groups small enough for a scan to share
# them out. A group of Spark's default size holds millions of transactions, and only one task can read it.
PACKED = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def write_partitioned(df: DataFrame, path: str, partition: str, mode: str = "overwrite",
                      cluster_by: str | None = None) -> None:
    """Write ``df`` partitioned by ``partition`` without moving rows between tasks.

    Each task sorts its rows by the partition column (then ``cluster_by``), so it keeps one file
    open at a time and, with ``cluster_by``, writes row groups with narrow min/max statistics
    on that column; a busy day is written by many tasks in parallel rather than funnelled into
    one. Days are rewritten often, so the files are packed more tightly than by default.
    """
    order = [partition] + ([cluster_by] if cluster_by else [])
    (df.sortWithinPartitions(*order).write.mode(mode)
     .options(partitionOverwriteMode="dynamic", **PACKED).partitionBy(partition).parquet(path))


def stored(df: DataFrame, label: str, codec: str = "snappy") -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, which ends its lineage.

    A result that several later steps read is thus made once; Spark would plan each use of it anew.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partition(rows: DataFrame, path: str, partition: str, value: dt.date) -> None:
    """Replace exactly one partition folder with ``rows`` (without the partition column).

    The folder is written even when ``rows`` is empty, so a day whose content fell to nothing
    loses its old rows. Other partitions are untouched.
    """
    rows.write.mode("overwrite").parquet(f"{path}/{partition}={value.isoformat()}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema; partition columns are typed by the schema."""
    return spark.read.schema(schema).parquet(path)


def replace_partitions(spark: SparkSession, staged_path: str, schema: T.StructType, path: str,
                       partition: str, values, cluster_by: str | None = None) -> None:
    """Replace the partitions ``values`` of the table at ``path`` with the rows staged at
    ``staged_path`` (a table partitioned the same way, written by an earlier job).

    Partitions with staged rows are replaced in one dynamic-overwrite write; the others among
    ``values`` are emptied. Partitions outside ``values`` are untouched.
    """
    staged = read_table(spark, staged_path, schema)
    present = {r[0] for r in staged.select(partition).distinct().collect()} & set(values)
    if present:
        write_partitioned(staged.where(F.col(partition).isin(sorted(present))), path, partition,
                          cluster_by=cluster_by)
    empty = staged.where(F.lit(False)).drop(partition)
    for value in sorted(set(values) - present):
        overwrite_partition(empty, path, partition, value)
