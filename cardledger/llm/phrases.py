"""Lempel-Ziv phrase fingerprints.

A text is parsed into dictionary phrases: each phrase is the shortest piece not seen before in
the same text. The phrases are hashed, and the smallest hashes form a signature. Texts that would
compress each other well share many phrases, so the share of common smallest hashes estimates
their compression-like similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.llm.texts import read_documents, shuffle_partitions

# Hashes per signature; the similarity's standard error is at most 0.5 / sqrt(SIGNATURE).
SIGNATURE = 128
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def parse(text: str, begin: int, seen: set[str], ends: list[int]) -> None:
    """Parse ``text`` from ``begin`` on, adding new phrases to ``seen`` and their ends to ``ends``.

    A last piece that is a repetition of an earlier phrase adds nothing.
    """
    start, end, size = begin, begin + 1, len(text)
    add, ended = seen.add, ends.append
    while end <= size:
        piece = text[start:end]
        if piece in seen:
            end += 1
        else:
            add(piece)
            ended(end)
            start = end
            end += 1


class PhraseHasher:
    """Hashes pieces of a text from prefix sums, so that a piece costs the same at any length."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) <= size:
            size = max(size + 1, 2 * len(self.powers))
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def hashes(self, text: str, ends: list[int]) -> np.ndarray:
        """32-bit hashes of the adjoining pieces of ``text`` that end at ``ends``."""
        self._grow(len(text))
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        codes = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        codes ^= codes >> np.uint64(32)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes * self.powers[: len(text)], out=sums[1:])
        stops = np.array(ends, np.int64)
        starts = np.concatenate(([0], stops[:-1]))
        h = (sums[stops] - sums[starts]) * self.inverses[starts]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        return h.astype(np.uint32)


def signature(hashes: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """The ``size`` smallest distinct hashes in ascending order."""
    if len(hashes) > 4 * size:
        hashes = np.partition(hashes, 2 * size)[: 2 * size + 1]
    return np.unique(hashes)[:size]


def likeness(a: np.ndarray, b: np.ndarray, size: int = SIGNATURE) -> float:
    """Estimated share of common phrases: 1 for equal signatures, two empty ones included."""
    both = np.union1d(a, b)[:size]
    if not len(both):
        return 1.0
    return float(np.mean(np.isin(both, a) & np.isin(both, b)))


def as_text(sig: np.ndarray) -> str:
    return sig.astype(">u4").tobytes().hex()


def fingerprints_with_edit(text: str, following: str, hasher: PhraseHasher):
    """Signatures of ``text`` and of its edited form, and the edited form.

    The edited form keeps the first half and goes on with the beginning of ``following``.
    Phrases that end within the kept half are the same in both, so they are parsed once.
    """
    half = len(text) // 2
    kept = len(text) - half
    edited = text[:kept] + following[:half]
    seen: set[str] = set()
    ends: list[int] = []
    parse(text[:kept], 0, seen, ends)
    begin = ends[-1] if ends else 0
    edited_ends = ends.copy()
    parse(edited, begin, seen.copy(), edited_ends)
    parse(text, begin, seen, ends)
    return signature(hasher.hashes(text, ends)), signature(hasher.hashes(edited, edited_ends)), edited


RESULT = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n_chars", T.LongType()),
    T.StructField("edited_sha256", T.StringType()), T.StructField("fingerprint", T.StringType()),
    T.StructField("edited_fingerprint", T.StringType()), T.StructField("near_edited", T.DoubleType()),
    T.StructField("near_next", T.DoubleType())])


def _compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the row after it.

    Rows are sorted by part, guest and id. The first guest of a part stands for the row after the
    part's last own row.
    """
    hasher = PhraseHasher()
    names = [f.name for f in RESULT.fields]
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(n, pa.string()) for n in names[2:5]],
                        *[(n, pa.float64()) for n in names[5:]]])
    before = None  # part, guest, id, text of the row that waits for its successor
    waiting = None  # what is known of the row before that one: its result without near_next

    def ready(row, following):
        nonlocal waiting
        own, changed, edited = fingerprints_with_edit(row[3], following, hasher)
        done = []
        if waiting is not None:
            done.append((*waiting[1], likeness(waiting[0], own)))
        waiting = (own, (row[2], len(row[3]), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                         as_text(own), as_text(changed), likeness(own, changed)))
        return done

    for batch in batches:
        out = []
        columns = [c.to_pylist() for c in batch.columns]
        for part, guest, key, text in zip(*columns, strict=True):
            row = (part, guest, key, text or "")
            if before is not None and not before[1]:
                out += ready(before, row[3])
                if guest:
                    ends: list[int] = []
                    parse(row[3], 0, set(), ends)
                    out.append((*waiting[1], likeness(waiting[0], signature(hasher.hashes(row[3], ends)))))
                    waiting = None
            before = row
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)],
                                             schema=schema)


def phrase_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and compare it with its edited form and with the next document.

    The next document is the one with the next larger id; the first follows the last. Ids are
    whole numbers. Rows without an id have no place in the order and are left out; of rows with
    one id each counts. A null text is an empty one. Only the two named columns are read.

    The texts are shuffled once, into ranges of ids of about equal row count. The first row of
    each range is also sent to the range before it.
    """
    spark = docs.sparkSession
    parts = shuffle_partitions(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    marks = rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 20 * parts)).first()[0]
    splits = np.unique(np.array(marks or [], np.int64))

    @F.pandas_udf("int")
    def part_of(ids):
        import pandas as pd
        return pd.Series(np.searchsorted(splits, ids.to_numpy(), side="left").astype(np.int32))

    firsts = {r.part: r.id for r in rows.select("id").groupBy(part_of("id").alias("part"))
              .agg(F.min("id").alias("id")).collect()}
    order = sorted(firsts)
    follows = [(firsts[p], order[i - 1]) for i, p in enumerate(order)]  # the first id of a part, the part before
    guests = F.create_map(*[F.lit(x) for pair in follows for x in pair]) if follows else F.lit(None).cast("map<bigint,int>")
    first_ids = [f for f, _ in follows]
    own = F.struct(F.col("part"), F.lit(False).alias("guest"))
    also = F.struct(guests[F.col("id")].alias("part"), F.lit(True).alias("guest"))
    routed = (rows.withColumn("part", part_of("id"))
              .withColumn("to", F.explode(F.when(F.col("id").isin(first_ids), F.array(own, also)).otherwise(F.array(own))))
              .select(F.col("to.part").alias("part"), F.col("to.guest").alias("guest"), "id", "text"))
    return (routed.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "guest", "id")
            .mapInArrow(_compare_partition, RESULT))


def document_phrases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return phrase_fingerprints(read_documents(spark, source_dir))
