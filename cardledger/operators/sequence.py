"""Per-key ordered windows (previous/next row, running sums, last known value) computed in two
levels, so that no task ever has to order all rows of one key.

Rows are cut into (key, time slice) partitions and the window runs inside each slice. A
summary of one row per active (key, slice) - its first and last row, its totals, its last
known values - is then ordered per key, which is cheap because a key has at most one summary
row per slice. The summary supplies what a slice's edge rows need from earlier or later
slices, and is joined back on (key, slice). Results equal a single window over the whole key.

The summary is read off the last row of each slice, under the same windows as the rows themselves.
Both then need the same columns of the same rows, so Spark makes and shuffles these only once. The
join drops rows without a key or a time; they go at the start, or the two sides would differ in them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.timeslice import MICROS_PER_MINUTE

# Wide enough that a card has few summary rows, and still several slices a month for a busy one.
SLICE_MINUTES = 5 * 24 * 60


def with_neighbours(df: DataFrame, key: str, ts_us: str, tiebreak: str,
                    prev: Sequence[str] = (), nxt: Sequence[str] = (),
                    last_known: Sequence[str] = (), running_sum: Sequence[str] = (),
                    key_total: Sequence[str] = (), key_first: Sequence[str] = (),
                    trailing: tuple[str, int] | None = None,
                    slice_minutes: int = SLICE_MINUTES) -> DataFrame:
    """Add, in the order ``(ts_us, tiebreak)`` within ``key``:

    * ``prev_<c>`` - ``c`` of the row before (NULL for the first row);
    * ``next_<c>`` - ``c`` of the row after (NULL for the last row);
    * ``last_known_<c>`` - the latest non-NULL ``c`` up to and including this row;
    * ``running_<c>`` - the sum of ``c`` from the key's first row to this one;
    * ``total_<c>`` - the sum of ``c`` over the key;
    * ``first_<c>`` - ``c`` of the key's first row;
    * ``trailing=(c, n)`` adds ``trail_<c>``, the sum of ``c`` over this row and up to ``n - 1``
      rows directly before it, and ``trail_rows``, their number. ``c`` must not be NULL.
    """
    slice_us = slice_minutes * MICROS_PER_MINUTE
    rows = df.withColumn("_slice", F.floor(F.col(ts_us) / F.lit(slice_us))).where(
        F.col(key).isNotNull() & F.col("_slice").isNotNull())
    w = Window.partitionBy(key, "_slice").orderBy(ts_us, tiebreak)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = {"_first_in_slice": F.lag(F.lit(1)).over(w).isNull(),
             "_last_in_slice": F.lead(F.lit(1)).over(w).isNull()}
    local.update({f"_lp_{c}": F.lag(c).over(w) for c in prev})
    local.update({f"_ln_{c}": F.lead(c).over(w) for c in nxt})
    local.update({f"_lk_{c}": F.last(c, ignorenulls=True).over(upto) for c in last_known})
    local.update({f"_rs_{c}": F.sum(c).over(upto) for c in (*running_sum, *key_total)})
    if nxt or key_first:
        local["_head"] = F.first(F.struct(*dict.fromkeys((*nxt, *key_first)))).over(upto)
    if trailing:
        value, held = trailing[0], trailing[1] - 1
        local["_pos"] = F.row_number().over(w)
        local["_ts"] = F.sum(value).over(w.rowsBetween(-held, 0))
        local.update({f"_back{k}": F.lag(value, k).over(w) for k in range(1, held)})
    rows = rows.withColumns(local)

    ends = {"_tail": F.struct(*prev)} if prev else {}
    if trailing:  # the slice's last values, newest first
        ends |= {f"_end{k}": F.col(f"_back{k}" if k else value) for k in range(held)}
    summary = rows.where("_last_in_slice").withColumns(ends) if ends else rows.where("_last_in_slice")
    ws = Window.partitionBy(key).orderBy("_slice")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    carried = [key, "_slice"]
    if prev:
        carried.append(F.lag("_tail").over(ws).alias("_prev_tail"))
    if nxt:
        carried.append(F.lead("_head").over(ws).alias("_next_head"))
    if key_first:
        carried.append(F.first("_head").over(
            ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("_key_head"))
    carried += [F.last(f"_lk_{c}", ignorenulls=True).over(before).alias(f"_plk_{c}")
                for c in last_known]
    carried += [F.sum(f"_rs_{c}").over(before).alias(f"_prs_{c}") for c in running_sum]
    carried += [F.sum(f"_rs_{c}").over(whole).alias(f"_tot_{c}") for c in key_total]
    if trailing:
        # Every active slice has a row, so the ``held`` slices before this one hold enough.
        ends = F.array_compact(F.array(*[F.col(f"_end{k}") for k in reversed(range(held))]))
        carried.append(F.flatten(F.collect_list(ends).over(ws.rowsBetween(-held, -1))).alias("_ends"))
    summary = summary.select(*carried)

    rows = rows.join(summary, [key, "_slice"])
    out = {}
    for c in prev:
        out[f"prev_{c}"] = F.when(F.col("_first_in_slice"), F.col("_prev_tail").getField(c)
                                  ).otherwise(F.col(f"_lp_{c}"))
    for c in nxt:
        out[f"next_{c}"] = F.when(F.col("_last_in_slice"), F.col("_next_head").getField(c)
                                  ).otherwise(F.col(f"_ln_{c}"))
    for c in last_known:
        out[f"last_known_{c}"] = F.coalesce(F.col(f"_lk_{c}"), F.col(f"_plk_{c}"))
    for c in running_sum:
        out[f"running_{c}"] = F.col(f"_rs_{c}") + F.coalesce(F.col(f"_prs_{c}"), F.lit(0))
    for c in key_total:
        out[f"total_{c}"] = F.col(f"_tot_{c}")
    for c in key_first:
        out[f"first_{c}"] = F.col("_key_head").getField(c)
    if trailing:
        lacking = F.greatest(F.lit(0), F.least(F.lit(held + 1) - F.col("_pos"), F.size("_ends")))
        out[f"trail_{value}"] = F.aggregate(
            F.slice("_ends", F.size("_ends") - lacking + 1, lacking), F.col("_ts"),
            lambda total, v: (total + v).cast(rows.schema["_ts"].dataType))
        out["trail_rows"] = F.least(F.col("_pos"), F.lit(held + 1)) + lacking
    rows = rows.withColumns(out)
    return rows.drop(*[c for c in rows.columns if c.startswith("_") and c not in df.columns])

