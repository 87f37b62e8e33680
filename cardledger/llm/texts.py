"""Shared steps of the text operators: reading documents, Arrow batches, kept columns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.session import shared_root

# Rows per Arrow batch sent to a Python worker: whole texts are long, so batches are short.
ROWS_PER_BATCH = 2000


def prepare(spark: SparkSession) -> None:
    """Bound the Arrow batches of the session and make sure that it has a checkpoint folder."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def arrow_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type)
         for c, f in zip(columns, schema, strict=True)], schema=schema)


def signed(hashes) -> pa.Array:
    """Unsigned 64-bit hashes as the longs that Spark has."""
    return pa.array(np.asarray(hashes, np.uint64).view(np.int64))


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, even where a lambda uses it for each element."""
    return F.transform(F.array(value), then)[0]


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole row as one struct ``record`` beside new ``columns``.

    Steps can then add columns of any name without a clash with those of the input.
    """
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("record"),
                     *[c.alias(name) for name, c in columns.items()])


def unpacked(df: DataFrame, names: list[str], *added: str) -> DataFrame:
    """The columns ``names`` of ``record`` and the ``added`` ones, which replace namesakes."""
    new = {a.lower() for a in added}
    return df.select(*[F.col("record").getField(n).alias(n) for n in names if n.lower() not in new],
                     *added)
