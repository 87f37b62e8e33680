"""Reversible removal of lines that many documents share.

Three tables hold the state, all spread by line key:

* occurrences: which document has which long line, one row each;
* counts: the exact number of documents per line, and the largest id among them;
* filters: one cuckoo filter per shard of keys, with the lines found in many documents.
  Documents are tested against the filters, so only lines that are probably shared meet the
  exact counts.

Deleting documents lowers counts and takes lines out of the filters again (``change_documents``),
so later runs keep lines that are no longer shared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.cuckoo import CuckooFilter
from cardledger.llm.texts import arrow_batch, read_documents, signed
from cardledger.sources.tables import stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARD_KEYS = 20_000  # keys per filter shard, about 60 KB
FILTER_BYTES = 64 << 20  # filters are sent to all tasks up to this size together
_BLANK = b" \t\n\v\f\r"
KEYS = "id long, key long, check long"
FILTERS = "shard int, tables array<binary>"


def line_key(line: bytes, min_chars: int) -> int | None:
    """A 128-bit hash of a UTF-8 line without outer white space and ASCII case, if long enough."""
    line = line.strip(_BLANK)
    if len(line) < min_chars or (not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_intdigest(line.lower())


@dataclass(frozen=True)
class LineIndex:
    """Which lines the documents of a collection share."""

    occurrences: DataFrame  # id, key, check
    counts: DataFrame  # key, check, documents, last_id
    filters: DataFrame  # shard, tables
    shards: int
    min_chars: int = MIN_CHARS
    min_documents: int = MIN_DOCUMENTS

    def shared(self) -> DataFrame:
        return self.counts.where(F.col("documents") >= self.min_documents)


def _keys(min_chars: int, shards: int = 0, filters=None):
    """Distinct line keys of each text; with ``filters``, only those that are probably shared."""
    schema = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("check", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {s: CuckooFilter.from_bytes(t) for s, t in (filters.value if filters else {}).items()}
        for batch in batches:
            ids, found = [], []
            for key, data in zip(*[c.to_pylist() for c in batch.columns[:2]], strict=True):
                own = {k for line in data.split(b"\n") if (k := line_key(line, min_chars)) is not None}
                ids += [key] * len(own)
                found += own
            out = pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), signed([k >> 64 for k in found]),
                 signed([k & 0xFFFFFFFFFFFFFFFF for k in found])], schema=schema)
            if filters:
                keys, shard = out["key"].to_numpy(), np.mod(out["check"].to_numpy(), shards)
                likely = np.zeros(len(keys), bool)
                for s, cuckoo in held.items():
                    mine = np.flatnonzero(shard == s)
                    likely[mine] = cuckoo.contains(keys[mine])
                out = out.filter(pa.array(likely))
            yield out
    return run


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("id"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))


def _counted(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("key", "check").agg(F.count(F.lit(1)).alias("documents"),
                                                   F.max("id").alias("last_id"))


def _built(pdf: pd.DataFrame) -> pd.DataFrame:
    cuckoo = CuckooFilter(len(pdf))
    cuckoo.add(pdf["key"].drop_duplicates().to_numpy())
    return pd.DataFrame({"shard": [pdf["shard"].iloc[0]], "tables": [cuckoo.to_bytes()]})


def _changed(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    cuckoo = CuckooFilter.from_bytes(old["tables"].iloc[0]) if len(old) else CuckooFilter(len(changes))
    cuckoo.remove(changes.loc[~changes["now"], "key"].to_numpy())
    cuckoo.add(changes.loc[changes["now"], "key"].to_numpy())
    return pd.DataFrame({"shard": [(old if len(old) else changes)["shard"].iloc[0]], "tables": [cuckoo.to_bytes()]})


def index_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
    """The line index of a whole collection."""
    occurrences = _texts(docs, doc_id, text).mapInArrow(_keys(min_chars), KEYS)
    counts = stored(_counted(occurrences), "line-counts")
    index = LineIndex(occurrences, counts, counts, 1, min_chars, min_documents)
    shards = max(1, math.ceil(index.shared().count() / SHARD_KEYS))
    by_shard = index.shared().select("key", F.expr(f"pmod(check, {shards})").cast("int").alias("shard"))
    return replace(index, filters=by_shard.groupBy("shard").applyInPandas(_built, FILTERS), shards=shards)


def change_documents(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None,
                     doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    """The index after documents came and went; ``removed`` needs only the id column.

    Counts and filters are changed for the lines of those documents alone. The result equals an
    index built anew from the documents that are left.
    """
    line = ["key", "check"]
    none = index.occurrences.where(F.lit(False))
    ids = none.select("id") if removed is None else removed.select(F.col(doc_id).cast("long").alias("id"))
    new = none if added is None else _texts(added, doc_id, text).mapInArrow(_keys(index.min_chars), KEYS)
    gone = index.occurrences.join(ids, "id", "left_semi")
    occurrences = index.occurrences.join(ids, "id", "left_anti").union(new)
    touched = gone.union(new).select(*line).distinct()
    recounted = _counted(occurrences.join(touched, line, "left_semi"))
    many = F.col("documents") >= index.min_documents
    before = index.counts.join(touched, line, "left_semi").where(many).select(*line, F.lit(True).alias("was"))
    after = recounted.where(many).select(*line, F.lit(True).alias("now"))
    changes = (before.join(after, line, "full").where("was IS NULL OR now IS NULL")
               .select("key", F.expr(f"pmod(check, {index.shards})").cast("int").alias("shard"),
                       F.col("now").isNotNull().alias("now")))
    filters = (index.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
               .applyInPandas(_changed, FILTERS))
    counts = index.counts.join(touched, line, "left_anti").unionByName(recounted)
    return replace(index, occurrences=occurrences, counts=counts, filters=filters)


def _without(min_chars: int):
    schema = pa.schema([("id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("kept", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], []]
            for data, drops in zip(*[c.to_pylist() for c in batch.columns[1:]], strict=True):
                lines = data.split(b"\n")
                kept = lines
                if drops:
                    shared = {((d["key"] & 0xFFFFFFFFFFFFFFFF) << 64) | (d["check"] & 0xFFFFFFFFFFFFFFFF) for d in drops}
                    kept = [x for x in lines if line_key(x, min_chars) not in shared]
                out[0].append(len(lines))
                out[1].append(len(lines) - len(kept))
                out[2].append(b"\n".join(kept).decode("utf-8", "replace"))
            yield arrow_batch(schema, [batch.column(0), *out])
    return run


def drop_shared_lines(docs: DataFrame, index: LineIndex, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Drop long lines found in many documents, except from the document with the largest id.

    Lines are compared without outer white space and ASCII case. Returns ``id``, ``n_lines``
    (before), ``n_dropped`` and ``kept``, one row per input row. A null text is one empty line.
    Rows that share an id count as several documents but keep or lose a line together; a null id
    is smaller than any other. Only the two named columns are read.
    """
    spark, texts = docs.sparkSession, _texts(docs, doc_id, text)
    size = index.filters.agg(F.sum(F.expr("aggregate(tables, 0L, (n, t) -> n + octet_length(t))"))).first()[0] or 0
    test = None
    if size <= FILTER_BYTES:  # beyond it, all lines meet the exact counts, with the same result
        test = spark.sparkContext.broadcast({r.shard: [bytes(t) for t in r.tables] for r in index.filters.collect()})
    likely = texts.mapInArrow(_keys(index.min_chars, index.shards, test), KEYS)
    drops = (likely.join(index.shared(), ["key", "check"]).where(~F.col("id").eqNullSafe(F.col("last_id")))
             .groupBy("id").agg(F.collect_set(F.struct("key", "check")).alias("drops")))
    return (texts.join(drops, texts["id"].eqNullSafe(drops["id"]), "left").select(texts["id"], "data", "drops")
            .mapInArrow(_without(index.min_chars), "id long, n_lines long, n_dropped long, kept string"))


def shared_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that five or more of them share."""
    docs = read_documents(spark, source_dir)
    return drop_shared_lines(docs, index_lines(docs)).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
