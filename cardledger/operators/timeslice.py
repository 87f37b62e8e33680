"""Skew-safe layout for per-key windows that look back a bounded time.

A rule such as "another transaction of the same card within the last hour" only needs rows in
``[ts - lookback, ts]``. Partitioning by the key alone puts a hot key (one card, one terminal)
in a single task. Instead, time is cut into slices of ``slice_us`` microseconds; each row is
owned by its own slice, and rows in the last ``lookback_us`` of a slice are also copied into the
next slice as context. A window partitioned by ``(key, _slice)`` then sees, for every owned row,
every row of its look-back, and the largest task holds one key's rows of one slice plus one
look-back. Results are exact: only owned rows are kept afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
MICROS_PER_MINUTE = 60_000_000


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def time_sliced(df: DataFrame, ts_us: str, lookback_us: int, slice_us: int) -> DataFrame:
    """Rows with ``_slice`` and ``_own``: every row once as owner, plus context copies.

    ``lookback_us`` must not exceed ``slice_us``. About ``lookback_us / slice_us`` of the rows
    are copied.
    """
    if lookback_us > slice_us:
        raise ValueError("the look-back must fit in one slice")
    slice_no = F.floor(F.col(ts_us) / F.lit(slice_us))
    in_tail = F.col(ts_us) >= (slice_no + 1) * F.lit(slice_us) - F.lit(lookback_us)
    slices = F.when(in_tail, F.array(slice_no, slice_no + 1)).otherwise(F.array(slice_no))
    # One pass: a row in the tail of its slice is generated twice, with no second scan.
    return (df.withColumn("_home", slice_no).withColumn("_slice", F.explode(slices))
            .withColumn("_own", F.col("_slice") == F.col("_home")).drop("_home"))
