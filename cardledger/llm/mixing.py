"""Mixing of sources by temperature.

A source with token share q gets the weight q^a / sum(q^a). The exponent a = 1 keeps the natural
shares and a = 0 makes all sources equal. It is found by bisection, so that the mixture meets a
target entropy or a limit on repetition. The weights are then realised row by row: each source is
permuted in blocks of hashed keys, as often as its token budget allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.texts import let, packed, read_documents, unpacked
from cardledger.sources.tables import stored

MAX_REPEATS = 2.0
BLOCKS = 1024
_HALVINGS = 50
_UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
# Sources or blocks of sources are sent to all tasks up to this many rows.
SMALL_ROWS = 1_000_000


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def mixture(sizes: DataFrame, entropy: float | None = None, max_repeats: float | None = MAX_REPEATS,
            budget: float | None = None) -> DataFrame:
    """``source``, ``tokens``, ``weight`` and ``repeats`` from the ``tokens`` of each ``source``.

    Give either the mixture's ``entropy`` in nats or the largest number of times a source may be
    repeated. The flattest mixture that keeps to it is taken; if even natural shares don't, they
    are used. ``budget`` is the number of tokens to draw. Without it, the smallest one is taken
    that uses every source once at least. Sources without tokens have weight 0 and are used once.
    """
    filled = sizes.where("tokens > 0")
    one = filled.agg(F.collect_list(F.struct("source", F.col("tokens").cast("double").alias("tokens"))).alias("s"))
    total = _total(F.transform("s", lambda x: x["tokens"]))
    one = one.select("s", total.alias("total")).withColumn("q", F.transform("s", lambda x: x["tokens"] / F.col("total")))

    def weights(power: Column) -> Column:
        raised = F.transform("q", lambda q: F.pow(q, power))
        return let(_total(raised), lambda total: F.transform(raised, lambda x: x / total))

    def too_flat(power: Column) -> Column:
        if entropy is not None:
            return _total(F.transform(weights(power), lambda w: -w * F.ln(w))) > entropy
        uses = F.transform("q", lambda q: F.pow(q, power - 1))
        if budget is None:
            return F.array_max(uses) / F.array_min(uses) > max_repeats
        raised = _total(F.transform("q", lambda q: F.pow(q, power)))
        return F.array_max(uses) / raised * budget / F.col("total") > max_repeats

    low, high = F.lit(0.0), F.lit(1.0)
    start = F.struct(low.alias("low"), high.alias("high"))

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        flat = too_flat(middle)
        return F.struct(F.when(flat, middle).otherwise(range_["low"]).alias("low"),
                        F.when(flat, range_["high"]).otherwise(middle).alias("high"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), start, halve)["high"]
    one = one.withColumn("power", F.when(too_flat(F.lit(0.0)), found).otherwise(0.0))
    shares = one.select("total", F.explode(F.arrays_zip("s", weights(F.col("power")).alias("w"))).alias("z")).select(
        F.col("z.s.source").alias("source"), F.col("z.s.tokens").alias("tokens"), F.col("z.w").alias("weight"), "total")
    drawn = F.lit(float(budget)) if budget is not None else F.max(F.col("tokens") / F.col("weight")).over(
        Window.partitionBy("total"))
    mixed = shares.select("source", "tokens", "weight", (F.col("weight") * drawn / F.col("tokens")).alias("repeats"))
    return mixed.union(sizes.where("tokens <= 0").selectExpr("source", "0D", "0D", "1D"))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def mix_sources(df: DataFrame, key: str, source: str, tokens: Column, entropy: float | None = None,
                max_repeats: float | None = MAX_REPEATS, budget: float | None = None,
                blocks: int = BLOCKS, seed: int = 0) -> DataFrame:
    """``df`` with its rows repeated or left out so that sources meet their mixture's weights.

    Adds ``epoch``, which counts a row's uses from 0, and ``block``, its place in the mixed order
    of ``blocks`` blocks. Each block holds about the same number of tokens in the same mixture.
    The last, partial pass over a source takes whole blocks of its permutation, then single rows
    of the next block, until the budget is met; the row that crosses the budget is the last one.

    A null source is a source of its own, and null tokens count as 0. Rows with equal keys are
    used in the same epochs. Input columns named ``epoch`` or ``block`` are replaced. An empty
    input gives an empty result.
    """
    rows = packed(df, _key=F.col(key).cast("string"), _source=F.struct(F.col(source).alias("s")),
                  _tokens=F.coalesce(tokens, F.lit(0)).cast("double"))
    plan = mixture(rows.groupBy(F.col("_source").alias("source")).agg(F.sum("_tokens").alias("tokens")),
                   entropy, max_repeats, budget)
    # 1e-9: repeats that miss a whole number by rounding alone count as it.
    plan = plan.select(F.col("source").alias("_source"), "repeats", F.floor(F.col("repeats") + 1e-9).alias("_whole"),
                       (F.greatest(F.col("repeats") - F.floor(F.col("repeats") + 1e-9), F.lit(0.0)) * F.col("tokens")).alias("_rest")
                       ).checkpoint()
    rows = rows.join(_small(plan), "_source")

    def place(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col("_key"))

    rows = (rows.withColumn("_place", place(F.col("_whole")))
            .withColumn("_block", F.pmod("_place", F.lit(blocks))))
    before = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.where("_rest > 0").groupBy("_source", "_block", "_rest").agg(F.sum("_tokens").alias("_in_block"))
              .withColumn("_left", F.col("_rest") - F.coalesce(F.sum("_in_block").over(before), F.lit(0.0)))
              .select("_source", "_block", "_in_block", "_left").checkpoint())
    # The budget of a source ends in one block; only that block's rows are put in order.
    ends = "_left > 0 AND _left < _in_block"
    rows = rows.join(_small(starts), ["_source", "_block"], "left").withColumn("_last", F.expr(f"coalesce({ends}, false)"))
    so_far = Window.partitionBy("_source", "_block").orderBy("_place", "_key").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["record", "_key", "repeats", "_whole", "_extra"]
    settled = rows.where("NOT _last").withColumn("_extra", F.expr("coalesce(_left > 0, false)")).select(columns)
    cut = rows.where("_last").withColumn(
        "_extra", F.coalesce(F.sum("_tokens").over(so_far), F.lit(0.0)) < F.col("_left")).select(columns)
    uses = F.expr("CAST(_whole AS int) + CAST(_extra AS int)")
    drawn = (settled.union(cut).withColumn("_uses", uses).where("_uses > 0")
             .withColumn("epoch", F.explode(F.expr("sequence(0, _uses - 1)"))))
    share = (F.col("epoch") + F.pmod(place(F.col("epoch").cast("long")), F.lit(blocks)) / F.lit(blocks)) / F.col("repeats")
    drawn = drawn.withColumn("block", F.least(F.floor(share * blocks), F.lit(blocks - 1)).cast("int"))
    return unpacked(drawn, df.columns, "epoch", "block")


def word_count(text: Column) -> Column:
    """Runs without white space, and single characters of scripts that put none between words."""
    # The plain ranges come first, so that most characters are settled without a look at their script.
    word = rf"[!-~\x{{a1}}-\x{{dff}}[^{_UNSPACED}\s\p{{Z}}]]++"
    return F.regexp_count(text, F.lit(rf"{word}|[\x{{e00}}-\x{{10ffff}}&&[{_UNSPACED}]]"))


def mix_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, in 1,024 blocks of equal mixture."""
    docs = read_documents(spark, source_dir).select("doc_id", "source", word_count(F.col("text")).alias("tokens"))
    return mix_sources(stored(docs, "document-sizes"), "doc_id", "source", F.col("tokens"))
