"""Exact continuous percentiles without gathering a group's rows in one task.

``percentile`` keeps every value of a group in one aggregation buffer, which does not scale
when a group holds a large share of the rows. Here values are first counted per distinct value
(a partial, map-side aggregation), running counts over the distinct values locate the two
ranks around each requested position, and the percentile is interpolated between them. Running
counts are taken within bands of values and then moved up by the totals of the bands below, so
no task puts all values of a group in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      quantiles: dict[str, float], band: float = 1000) -> DataFrame:
    """One row per group with a column per named quantile (linear interpolation between the
    nearest ranks, as ``percentile_cont``). ``value`` must be numeric and finite; NULLs are ignored.
    ``band`` is the width of the value ranges that tasks put in order separately."""
    vals = df.where(F.col(value).isNotNull())
    counts = vals.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_band", F.floor(F.col(value) / F.lit(band)))
    below = Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy(*keys, "_band").agg(F.sum("_n").alias("_in_band")).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_band").alias("_of_band"),
        F.coalesce(F.sum("_in_band").over(below), F.lit(0)).alias("_below"))
    w = Window.partitionBy(*keys, "_band").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    same_band = [counts[k].eqNullSafe(bands[f"_of_{k}"]) for k in keys] + [F.col("_band") == F.col("_of_band")]
    cum = (counts.withColumn("_hi", F.sum("_n").over(w)).join(bands, same_band)
           .withColumn("_hi", F.col("_hi") + F.col("_below")).withColumn("_lo", F.col("_hi") - F.col("_n")))
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    targets = totals.select(
        *keys, F.explode(F.array(*[F.struct(F.lit(name).alias("q"), F.lit(q).alias("p"))
                                   for name, q in quantiles.items()])).alias("t"), "_total")
    targets = targets.select(*keys, "t.q", (F.col("t.p") * (F.col("_total") - 1)).alias("_pos"))
    targets = targets.select(*keys, "q", "_pos", F.floor("_pos").alias("_r0"),
                             F.ceil("_pos").alias("_r1"))

    def value_at(rank_col: str, alias: str) -> DataFrame:
        t = targets.alias("t")
        c = cum.alias("c")
        cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
        cond += [F.col("c._lo") <= F.col(f"t.{rank_col}"), F.col(f"t.{rank_col}") < F.col("c._hi")]
        return t.join(c, cond).select(*[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.q"),
                                      F.col("t._pos"), F.col(f"t.{rank_col}").alias("_r"),
                                      F.col(f"c.{value}").cast("double").alias(alias))

    v0 = value_at("_r0", "_v0")
    v1 = value_at("_r1", "_v1").drop("_pos", "_r")
    both = v0.join(v1, [*keys, "q"])
    interp = both.select(*keys, "q", (F.col("_v0") + (F.col("_pos") - F.col("_r"))
                                      * (F.col("_v1") - F.col("_v0"))).alias("_v"))
    return interp.groupBy(*keys).pivot("q", list(quantiles)).agg(F.first("_v"))
