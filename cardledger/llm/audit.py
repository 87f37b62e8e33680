"""How a set of text filters interact: what each removes in every order of application.

The files of a collection are taken in by a stream, in micro-batches. A text that more than one
document has is an original in the document with the smallest id and a copy in all others. For
each text the state keeps its original so far. If a later batch brings a smaller id, the earlier
original's filter failures are taken out of the counters and put back in as those of a copy. So
the counters are right after each batch, and files that arrive later cost no second pass.

The state holds about 100 bytes per distinct text and the counters one row per part, set of
failed filters and label, whatever the size of the collection.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.texts import prepare
from cardledger.session import new_work_dir

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
# Words are parted by blanks, tabs and line ends.
GAP = r"[\x20\x09-\x0D]+"

ORIGINAL = "struct<no_id:boolean,id:bigint,part:string,failed:int,good:boolean,toxic:boolean>"
ORIGINALS = f"text_key binary, original {ORIGINAL}, replaced {ORIGINAL}, batch bigint"
COUNTERS = "part string, failed int, good boolean, toxic boolean, documents bigint, batch bigint"


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, one bit each.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: more than 3 % of the
    characters are A-Z. D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, GAP), "")
    fails = [F.size(words) < 200,
             100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
             text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


class FilterAudit:
    """Counters of filter failures under ``root``, kept by a stream of document files."""

    def __init__(self, spark: SparkSession, root: str, labels: DataFrame):
        self.spark, self.root = spark, root
        self.labels = labels.groupBy(F.col("doc_id").alias("id")).agg(
            F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))

    def take_in(self, path: str, batches: int = 4) -> None:
        """Process the Parquet files at ``path`` that no earlier call has seen.

        They are dealt over about ``batches`` micro-batches. Each reads the state once, so their
        number should stay small. A batch that is repeated after a failure writes the same again.
        """
        files = self.spark.read.parquet(path)
        per_batch = max(1, math.ceil(len(files.inputFiles()) / batches))
        # A plain path must be a folder for a stream; as a pattern it may also be a single file.
        pattern = f"{path[:-1]}[{path[-1]}]"
        stream = self.spark.readStream.schema(files.schema).option("maxFilesPerTrigger", per_batch).parquet(pattern)
        (stream.writeStream.foreachBatch(self._count).option("checkpointLocation", f"{self.root}/progress")
         .trigger(availableNow=True).start().awaitTermination())

    def _write(self, df: DataFrame, table: str, batch: int) -> DataFrame:
        path = f"{self.root}/{table}/batch={batch}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _count(self, docs: DataFrame, batch: int) -> None:
        text = F.coalesce("text", F.lit(""))
        rows = docs.select(F.unhex(F.sha2(text, 256)).alias("text_key"), F.col("doc_id").alias("id"),
                           F.coalesce("lang", F.lit("")).alias("part"), failed_filters(text).alias("failed"))
        rows = rows.join(self.labels, "id", "left").withColumns(
            {c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
        # Copies are combined before anything is moved, so that a frequent text is a few rows only.
        alike = self._write(rows.groupBy("text_key", "part", "failed", "good", "toxic").agg(
            F.count("*").alias("documents"), F.min(F.struct(F.isnull("id").alias("no_id"), "id")).alias("first")), "texts", batch)

        candidate = F.struct("first.no_id", "first.id", "part", "failed", "good", "toxic").cast(ORIGINAL)
        nothing = F.lit(None).cast(ORIGINAL)
        known = alike.select("text_key", candidate.alias("new"), nothing.alias("old"))
        if batch:
            earlier = self.spark.read.schema(ORIGINALS).parquet(f"{self.root}/originals").where(F.col("batch") < batch)
            known = known.union(earlier.select("text_key", nothing, "original"))
        # Originals only ever get smaller ids, so the smallest of all earlier entries is the present one.
        latest = known.groupBy("text_key").agg(F.min("new").alias("original"), F.min("old").alias("replaced"))
        changed = self._write(latest.where("original IS NOT NULL AND (replaced IS NULL OR original < replaced)"),
                              "originals", batch)

        def tally(rows: DataFrame, who: str, failed: Column, times: int) -> DataFrame:
            return rows.where(f"{who} IS NOT NULL").select(
                f"{who}.part", failed.alias("failed"), f"{who}.good", f"{who}.toxic", F.lit(times).cast("long").alias("documents"))

        every = alike.select("part", F.col("failed").bitwiseOR(COPY).alias("failed"), "good", "toxic", "documents")
        for who, sign in (("original", 1), ("replaced", -1)):
            failed = F.col(f"{who}.failed")
            every = every.union(tally(changed, who, failed, sign)).union(tally(changed, who, failed.bitwiseOR(COPY), -sign))
        self._write(every.groupBy("part", "failed", "good", "toxic").agg(F.sum("documents").alias("documents")), "counters", batch)

    def report(self) -> DataFrame:
        """What each filter does at each step of every order, by part, from the counters."""
        return order_effects(self.spark.read.schema(COUNTERS).parquet(f"{self.root}/counters").drop("batch"))


def order_effects(counters: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step.

    A filter removes the same documents whichever way the filters before it are ordered, so the
    counts are made per filter and set of earlier filters, and then given to each order.
    """
    bits = range(len(FILTERS))
    cases = [(before, 1 << f) for f in bits for before in range(1 << len(FILTERS)) if not before >> f & 1]
    case = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter")) for b, f in cases]))
    rows = counters.groupBy("part", "failed", "good", "toxic").agg(F.sum("documents").alias("n")).withColumn("case", case)
    rows = rows.select("part", "failed", "good", "toxic", "n", "case.*")
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    effects = rows.groupBy("part", "before", "filter").agg(
        total("kept", ~fails & ~gone), total("removed", fails & ~gone), total("redundant", fails & gone),
        total("unique_fails", F.col("failed") == F.col("filter")),
        total("good_lost", fails & ~gone & F.col("good")), total("toxic_lost", fails & ~gone & F.col("toxic")))
    steps = [("".join(order), step + 1, sum(1 << FILTERS.index(f) for f in order[:step]), 1 << FILTERS.index(order[step]))
             for order in itertools.permutations(FILTERS) for step in bits]
    orders = counters.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    placed = effects.join(F.broadcast(orders), ["before", "filter"])
    shares = placed.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return placed.join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All orders of the five filters over the whole collection, by language.

    A null text is an empty one and a null language the part with an empty name. A row without an
    id comes after all rows with one. Of rows that share a text's smallest id, one is the original.
    """
    prepare(spark)
    audit = FilterAudit(spark, new_work_dir(spark, "filter-audit"), spark.read.parquet(f"{source_dir}/labels.parquet"))
    audit.take_in(f"{source_dir}/documents.parquet")
    return audit.report()
