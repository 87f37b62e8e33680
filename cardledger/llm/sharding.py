"""Sharding by weighted rendezvous hashing.

Every (record key, shard) pair gets a pseudo-random score; the record goes to the shard with the
best one. A new shard can only win records for itself, so growing from n to n + 1 shards moves
about one record in n + 1 and none between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.texts import packed, read_documents, unpacked

SHARDS = 8
# Rows of a shard are numbered in so many blocks, each ordered by one task.
SLOT_BLOCKS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard 0..len(weights)-1 of a record key.

    A shard's share of the records is proportional to its weight; a weight of 0 closes it. The
    score -ln(u) / weight is exponentially distributed, and the smallest wins. Keys of any type
    are hashed as text. Records with a null key share one shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0])

    def scored(s: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), s["shard"]), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / s["weight"]).alias("score"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, scored))["shard"]


def shard_records(df: DataFrame, key: str, weights: Sequence[float] = (1.0,) * SHARDS,
                  blocks: int = SLOT_BLOCKS) -> DataFrame:
    """``df`` with ``shard`` and ``slot``, the gapless position (from 0) within the shard.

    Positions follow blocks of hashed keys, then keys. Only the number of rows per (shard,
    block) is summed up across blocks, at most ``len(weights) * blocks`` rows, so no task
    orders a whole shard. Rows that share a key are numbered, and the number is hashed with the
    key, so that the uses of a repeated record are spread over its shard. Input columns named
    ``shard`` or ``slot`` are replaced. An empty input gives an empty result.
    """
    use = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    rows = packed(df, _key=F.col(key)).withColumn("_use", use).select(
        "record", "_key", rendezvous_shard(F.col("_key"), weights).alias("shard"),
        F.pmod(F.xxhash64("_use", F.col("_key").cast("string")), F.lit(blocks)).alias("_block"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
              .select("shard", "_block",
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_key"))
    placed = (rows.withColumn("_place", place - 1)
              .join(F.broadcast(starts), ["shard", "_block"])
              .withColumn("slot", F.col("_start") + F.col("_place")))
    return unpacked(placed, df.columns, "shard", "slot")


def shard_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight equal shards by ``doc_id``, and their shard if there were nine."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = read_documents(spark, source_dir).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return shard_records(slim, "doc_id").withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), (1.0,) * (SHARDS + 1)))
