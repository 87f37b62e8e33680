"""Type-2 (versioned) history from full daily snapshots, and snapshot comparison.

A version is a maximal run of consecutive snapshot days on which a key is listed with the same
tracked values (NULL equal to NULL). Intervals are half-open ``[valid_from, valid_to)``; a
version reaching the last snapshot stays open until ``OPEN_END``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)


def snapshot_calendar(snapshots: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """The snapshot days present, numbered in order, each with the next snapshot day.

    One row per distinct day: its size is bounded by the days covered, not by the data.
    """
    days = snapshots.select(F.col(date_col).alias("day")).distinct()
    w = Window.orderBy("day")
    return days.select("day", F.row_number().over(w).alias("day_no"),
                       F.lead("day").over(w).alias("next_day"))


def history_rebuild(snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                    date_col: str = "snapshot_date") -> DataFrame:
    """Versions of ``keys`` rebuilt from all snapshots at once (gaps and islands).

    Within one (key, tracked values) group, ``day_no - row_number`` is constant exactly over
    runs of consecutive snapshot days, so one window and one aggregate find every version.
    Repeated rows of a day count once.
    """
    cal = snapshot_calendar(snapshots, date_col)
    rows = snapshots.select(*keys, *tracked, F.col(date_col).alias("day")).dropDuplicates(
        [*keys, "day"])
    rows = rows.join(F.broadcast(cal.select("day", "day_no")), "day")
    run_w = Window.partitionBy(*keys, *tracked).orderBy("day_no")
    rows = rows.withColumn("run", F.col("day_no") - F.row_number().over(run_w))
    versions = rows.groupBy(*keys, *tracked, "run").agg(
        F.min("day").alias("valid_from"), F.max("day_no").alias("last_no"))
    ends = cal.select(F.col("day_no").alias("last_no"), F.col("next_day"))
    return versions.join(F.broadcast(ends), "last_no").select(
        *keys, *tracked, "valid_from",
        F.coalesce("next_day", F.lit(OPEN_END)).alias("valid_to"))


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str],
                  tracked: Sequence[str]) -> DataFrame:
    """Label each key of either snapshot inserted, deleted, updated or unchanged.

    Tracked values compare with NULL equal to NULL; ``old_*``/``new_*`` columns carry both
    sides, NULL where the key is absent.
    """
    o = old.select(*keys, *[F.col(c).alias(f"old_{c}") for c in tracked],
                   F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"new_{c}") for c in tracked],
                   F.lit(True).alias("_in_new"))
    j = o.join(n, list(keys), "full")
    same = None
    for c in tracked:
        eq = F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_in_old").isNull(), "inserted")
              .when(F.col("_in_new").isNull(), "deleted")
              .when(~same, "updated").otherwise("unchanged"))
    cols = [c for t in tracked for c in (f"old_{t}", f"new_{t}")]
    return j.select(*keys, change.alias("change"), *cols)


def history_apply(history: DataFrame, snapshot: DataFrame, day, keys: Sequence[str],
                  tracked: Sequence[str]) -> DataFrame:
    """Apply one full snapshot taken on ``day`` to a history (type-2 maintenance).

    Open versions of keys missing from the snapshot, or whose tracked values changed, close at
    ``day``; new, changed and returning keys open a version from ``day``. Closed versions are
    kept. Applying the same snapshot twice changes nothing.
    """
    day = F.lit(day).cast("date") if not isinstance(day, F.Column) else day
    is_open = F.col("valid_to") == F.lit(OPEN_END)
    closed = history.where(~is_open)
    open_v = history.where(is_open)
    snap = snapshot.select(*keys, *tracked).dropDuplicates(list(keys))
    o = open_v.alias("o")
    s = snap.alias("s")
    cond = [F.col(f"o.{k}") == F.col(f"s.{k}") for k in keys]
    j = o.join(s, cond, "full")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
    in_open = F.col(f"o.{keys[0]}").isNotNull()
    in_snap = F.col(f"s.{keys[0]}").isNotNull()
    # A version opened on this very day that the snapshot no longer confirms is removed
    # rather than closed to an empty interval, which keeps a re-application idempotent.
    keep_open = j.where(in_open & in_snap & same).select(
        *[F.col(f"o.{c}").alias(c) for c in [*keys, *tracked, "valid_from", "valid_to"]])
    to_close = j.where(in_open & ~(in_snap & same) & (F.col("o.valid_from") < day)).select(
        *[F.col(f"o.{c}").alias(c) for c in [*keys, *tracked, "valid_from"]],
        day.alias("valid_to"))
    to_open = j.where(in_snap & ~(in_open & same)).select(
        *[F.col(f"s.{c}").alias(c) for c in [*keys, *tracked]],
        day.alias("valid_from"), F.lit(OPEN_END).alias("valid_to"))
    return closed.unionByName(keep_open).unionByName(to_close).unionByName(to_open)


def history_extend(history: DataFrame, snapshots: DataFrame, keys: Sequence[str],
                   tracked: Sequence[str], date_col: str = "snapshot_date") -> DataFrame:
    """Apply all ``snapshots``, each later than those in ``history``, in one step.

    The open versions stand for the last snapshot applied, so only they and the new snapshots are
    compared; closed versions are kept. The result equals ``history_apply`` snapshot by snapshot.
    """
    seed = F.lit(dt.date(1000, 1, 1))
    is_open = F.col("valid_to") == F.lit(OPEN_END)
    open_v = history.where(is_open)
    versions = history_rebuild(
        open_v.select(*keys, *tracked, seed.alias(date_col)).unionByName(
            snapshots.select(*keys, *tracked, date_col)), keys, tracked, date_col)
    since = open_v.select(*keys, F.col("valid_from").alias("_since"), seed.alias("valid_from"))
    versions = versions.join(since, [*keys, "valid_from"], "left").withColumn(
        "valid_from", F.coalesce("_since", "valid_from"))
    return history.where(~is_open).unionByName(versions.select(*history.columns))
