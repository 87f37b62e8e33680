"""Search for benchmark passages in documents by spaced-seed hashing.

A seed is a mask over neighbouring words: some positions are hashed, the others are ignored. Equal
hashes of a document and a benchmark item give a hit, even if ignored words were replaced. Around
each hit the words are then compared one by one. Items shorter than a mask are looked up by all of
their words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.texts import let, packed, prepare, read_documents, unpacked

# Five words each; a replaced word spoils few of the seeds around it.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 5, 8))
# A passage is found if this share of so many neighbouring words agrees (or of the whole item).
PASSAGE_WORDS = 20
SIMILARITY = 0.8
SMALL_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _seeds(df: DataFrame, words: Column, masks: Sequence[Sequence[int]], *keep: str) -> DataFrame:
    """One row per mask and word position with ``mask`` (its number), ``seed`` and ``at``.

    Words are hashed once. Each position then gets the hashes that the masks look at side by side,
    so the seeds are computed on plain columns.
    """
    ahead = sorted({m for mask in masks for m in mask})
    hashed = df.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("h"))
    beside = F.arrays_zip(*[F.slice("h", F.lit(m + 1), F.size("h")).alias(f"w{m}") for m in ahead])
    rows = hashed.where(F.size("h") > 0).select(*keep, F.posexplode(beside).alias("at", "w"))
    seeds = F.array(*[F.when(F.col(f"w.w{max(mask)}").isNotNull(), F.xxhash64(F.lit(n), *[F.col(f"w.w{m}") for m in mask]))
                      for n, mask in enumerate(masks)])
    return rows.select(*keep, "at", F.posexplode(seeds).alias("mask", "seed")).where("seed IS NOT NULL")


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", masks: Sequence[Sequence[int]] = MASKS,
                  passage_words: int = PASSAGE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``similarity`` of each item found in a document.

    Words are compared without case and punctuation. A passage counts if, somewhere on it,
    ``similarity`` of ``passage_words`` neighbouring words agree (of all words, if the item is
    shorter); the best such place is returned, once per document and item. Items with fewer
    words than the longest mask count only where all of their words agree, so an item of one word
    is found wherever that word stands. Null texts hold no words. Rows with a null id are left out.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    tests = (items.select(F.col(item_id).alias("item_id"), words_of(F.col(item_text)).alias("item"))
             .where(F.col("item_id").isNotNull() & (F.size("item") > 0)).distinct())
    longest = max(map(max, masks)) + 1
    short = sorted(r[0] for r in tests.select(F.size("item")).distinct().collect() if r[0] < longest)
    masks = [*masks, *(range(n) for n in short)]
    # A short item has one seed, that of the mask over all of its words.
    widths = F.array(*[F.lit(len(m) if isinstance(m, range) else longest) for m in masks])
    wanted = (_seeds(tests.withColumn("width", F.least(F.size("item"), F.lit(longest))), F.col("item"), masks, "item_id", "width")
              .where(widths[F.col("mask")] == F.col("width")).select("item_id", "seed", F.col("at").alias("item_at")))
    if wanted.count() <= SMALL_ROWS:
        wanted = F.broadcast(wanted)
    hits = (_seeds(docs, words_of(F.col("text")), masks, "doc_id")
            .join(wanted, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
            .distinct())
    near = hits.join(tests, "item_id").join(docs, "doc_id")
    padded = F.concat(F.array_repeat(F.lit(""), F.greatest(-F.col("shift"), F.lit(0))), words_of(F.col("text")))
    beside = F.slice(padded, F.greatest("shift", F.lit(0)) + 1, F.size("item"))
    equal = F.zip_with("item", beside, lambda a, b: F.when(a == b, 1).otherwise(0))
    size = F.least(F.size("item"), F.lit(passage_words))

    def best_place(flags: Column) -> Column:
        return F.array_max(F.transform(F.sequence(F.lit(0), F.size("item") - size), lambda i: F.struct(
            (F.aggregate(F.slice(flags, i + 1, size), F.lit(0), lambda a, x: a + x) / size).alias("similarity"),
            (-(F.col("shift") + i)).alias("back"))))

    best = near.select("doc_id", "item_id", let(equal, best_place).alias("best"))
    return (best.where(F.col("best.similarity") >= similarity).groupBy("doc_id", "item_id")
            .agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", F.greatest(-F.col("best.back"), F.lit(0)).alias("first_word"), "best.similarity"))


def without_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage; those without an id go by their text."""
    own = F.concat(F.lit("id "), F.col(doc_id).cast("string"))
    rows = packed(docs, _id=F.coalesce(own, F.concat(F.lit("text "), F.xxhash64(text).cast("string"))), _text=F.col(text))
    found = find_passages(rows, items, "_id", "_text").select(F.col("doc_id").alias("_found")).distinct()
    return unpacked(rows.join(found, rows["_id"] == found["_found"], "left_anti"), docs.columns)


def read_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/benchmark.parquet")


def benchmark_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the place and the share of equal words."""
    prepare(spark)
    return find_passages(read_documents(spark, source_dir), read_benchmark(spark, source_dir))
