"""User-supplied Python logic run by Spark: a vectorised column function (Luhn checksum) and a
per-group burst rule (card activity bursts).

Both run on Arrow batches. The burst rule walks each partition's (card, time slice) groups in
sorted order, one batch at a time, each slice with a bounded look-back
(``operators.timeslice``); no group is ever materialised whole, so a card with a very large
number of transactions cannot overload one Python worker.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.operators.timeslice import MICROS_PER_MINUTE, epoch_micros, time_sliced
from cardledger.plans.dimensions import CARD_DIMENSION_STEP
from cardledger.plans.enrich import Warehouse
from cardledger.plans.sqlsteps import with_steps
from cardledger.plans.staging import LATEST_TRANSACTIONS_STEP


def luhn_valid(numbers: pd.Series) -> pd.Series:
    """Luhn checksum of digit strings; anything that is not all digits fails."""
    s = numbers.fillna("").astype(str)
    ok = s.str.fullmatch(r"[0-9]+")
    out = np.zeros(len(s), dtype=bool)
    for length, idx in s[ok].groupby(s[ok].str.len()).groups.items():
        digits = np.frombuffer("".join(s[idx]).encode("ascii"), dtype=np.uint8).reshape(
            len(idx), length) - 48
        doubled = digits[:, ::-1].astype(np.int64)
        doubled[:, 1::2] *= 2
        doubled[doubled > 9] -= 9
        out[s.index.get_indexer(idx)] = doubled.sum(axis=1) % 10 == 0
    return pd.Series(out, index=numbers.index)


# The functions of this module travel to the Python workers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

luhn_udf = F.pandas_udf(luhn_valid, T.BooleanType())


def card_luhn(wh: Warehouse) -> DataFrame:
    numbers = wh.latest().select("card_no").union(wh.cards().select("card_no")).distinct()
    return numbers.select("card_no", luhn_udf("card_no").alias("luhn_ok"))


BURST_GAP_MINUTES = 30
BURST_SLICE_MINUTES = 24 * 60


BURST_COLUMNS = "card_no string, _slice long, txn_id long, txn_ts timestamp_ntz, " \
    "amount decimal(18,2), result string, _local int"
_BURST_KEEP = ["card_no", "_slice", "txn_id", "txn_ts", "amount", "result"]


def burst_starts(batches, gap_minutes: int = BURST_GAP_MINUTES):
    """Number the bursts that start within each (card, time slice), over a sorted partition.

    Receives the partition's rows as pandas batches, ordered by card, slice, time and id; a
    slice's rows are preceded by look-back rows of the previous slice (``_own`` false). A row
    starts a burst when it is the first of its (card, slice) or more than ``gap_minutes`` after
    the row before it. Yields the owned rows with ``_local``, the running count of starts among
    the owned rows of their (card, slice). State is carried across batch edges, so a (card,
    slice) of any size streams through without being held whole.
    """
    gap_us = gap_minutes * MICROS_PER_MINUTE
    last_key, last_ts, last_local = None, 0, 0
    for pdf in batches:
        if pdf.empty:
            continue
        card = pdf["card_no"].to_numpy(dtype=object)
        slc = pdf["_slice"].to_numpy(dtype=np.int64)
        ts = pdf["_ts_us"].to_numpy(dtype=np.int64)
        own = pdf["_own"].to_numpy(dtype=bool)
        same = np.zeros(len(pdf), dtype=bool)
        same[1:] = (card[1:] == card[:-1]) & (slc[1:] == slc[:-1])
        same[0] = last_key == (card[0], slc[0])
        prev_ts = np.empty(len(pdf), dtype=np.int64)
        prev_ts[1:] = ts[:-1]
        prev_ts[0] = last_ts
        start = ~same | (ts - prev_ts > gap_us)
        group = np.cumsum(~same)
        local = pd.Series((start & own).astype(np.int64)).groupby(group).cumsum().to_numpy()
        if same[0]:
            local[group == 0] += last_local
        last_key, last_ts, last_local = (card[-1], slc[-1]), ts[-1], int(local[-1])
        out = pdf.loc[own, _BURST_KEEP].copy()
        out["_local"] = local[own].astype(np.int32)
        yield out


def card_bursts(latest: DataFrame, gap_minutes: int = BURST_GAP_MINUTES,
                slice_minutes: int = BURST_SLICE_MINUTES) -> DataFrame:
    """Bursts of each card's activity separated by quiet gaps.

    1. Rows are clustered by (card, time slice) with a look-back of one gap copied from the
       previous slice, sorted, and ``burst_starts`` numbers the bursts starting inside each
       slice in one streaming pass per partition.
    2. The rows of each slice are summed up per burst, with a partial, map-side aggregation.
    3. A running count of starts numbers the bursts, and a burst that crosses slice edges is put
       together. Bursts lie more than a gap apart, so a card has few of them, however busy it is.
    """
    base = latest.select("txn_id", "card_no", "txn_ts", "amount", "result").withColumn(
        "_ts_us", epoch_micros("txn_ts"))
    sliced = time_sliced(base, "_ts_us", gap_minutes * MICROS_PER_MINUTE,
                         slice_minutes * MICROS_PER_MINUTE)
    ordered = sliced.repartition("card_no", "_slice").sortWithinPartitions(
        "card_no", "_slice", "_ts_us", "txn_id")
    rows = ordered.mapInPandas(lambda it: burst_starts(it, gap_minutes), BURST_COLUMNS)
    parts = rows.groupBy("card_no", "_slice", "_local").agg(
        F.min("txn_ts").alias("start"), F.max("txn_ts").alias("end"), F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"), F.count_if(F.col("result") == "DECLINED").alias("refused"))
    # Rows before a slice's first start (``_local`` 0) go on with the burst of an earlier slice.
    upto = Window.partitionBy("card_no").orderBy("_slice", "_local").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("burst_no", F.sum((F.col("_local") > 0).cast("int")).over(upto).cast("int"))
    return parts.groupBy("card_no", "burst_no").agg(
        F.min("start").alias("burst_start"), F.max("end").alias("burst_end"),
        F.sum("n").alias("txns"), F.sum("total").cast("decimal(28,2)").alias("amount"),
        F.sum("refused").alias("declined"))


def udf_scalar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_luhn(Warehouse.of(spark, source_dir))


def udf_grouped_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_bursts(Warehouse.of(spark, source_dir).latest())


UDF_SCALAR_SQL = with_steps("""
SELECT card_no,
       regexp_full_match(card_no, '[0-9]+') AND (
         SELECT sum(CASE WHEN i % 2 = 1 THEN CASE WHEN 2 * dg > 9 THEN 2 * dg - 9 ELSE 2 * dg END
                         ELSE dg END) % 10 = 0
         FROM (SELECT i, CAST(substr(reverse(card_no), i + 1, 1) AS INTEGER) AS dg
               FROM range(length(card_no)) r(i)) x) AS luhn_ok
FROM (SELECT card_no FROM latest_transactions UNION SELECT card_no FROM card_dimension) c
""", LATEST_TRANSACTIONS_STEP, CARD_DIMENSION_STEP)

UDF_GROUPED_SQL = with_steps("""
SELECT card_no, CAST(burst_no AS INTEGER) AS burst_no, min(txn_ts) AS burst_start,
       max(txn_ts) AS burst_end, count(*) AS txns, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       count(*) FILTER (WHERE result = 'DECLINED') AS declined
FROM (SELECT *, sum(s) OVER (PARTITION BY card_no ORDER BY txn_ts, txn_id) AS burst_no
      FROM (SELECT *, CASE WHEN lag(txn_ts) OVER w IS NULL
                             OR txn_ts - lag(txn_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
            FROM latest_transactions WINDOW w AS (PARTITION BY card_no ORDER BY txn_ts, txn_id)) a) b
GROUP BY card_no, burst_no
""", LATEST_TRANSACTIONS_STEP)
