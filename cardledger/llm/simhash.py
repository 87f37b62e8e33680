"""SimHash near-duplicates found by multi-index hashing.

A fingerprint is cut into segments, and each segment value is an entry of a table. If two
fingerprints differ in few bits, one segment at least differs in very few. So each fingerprint
looks up all values in a small Hamming ball around its segments, and the full distance is checked
for what the tables return.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.texts import arrow_batch, read_documents, signed
from cardledger.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
# Three segments suit up to about a billion different fingerprints; take two beyond.
SEGMENTS = 3
_CHUNK = 1 << 16


def fingerprint(data: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space. A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    tokens = data.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(tokens) - words + 1)
    stops = (ends[min(words, len(tokens)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:count].tolist(), stops, strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, _CHUNK):
        part = hashes[i : i + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > count).tolist()))


def _fingerprints(words: int):
    schema = pa.schema([("id", pa.int64()), ("print", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield arrow_batch(schema, [batch.column(0), signed([fingerprint(t, words) for t in batch.column(1).to_pylist()])])
    return run


def lookups(segments: int, max_bits: int) -> list[tuple[int, int, int]]:
    """(segment, mask of its bits, bits to flip) of every table lookup of a fingerprint.

    The radii r of the segments satisfy sum(r + 1) = max_bits + 1. If every segment differed in
    more than r bits, the whole would differ in more than ``max_bits``. So one segment always
    lies within its radius.
    """
    radii = [(max_bits + 1) // segments + (i < (max_bits + 1) % segments) - 1 for i in range(segments)]
    edges = [round(i * 64 / segments) for i in range(segments + 1)]
    found = []
    for i, radius in enumerate(radii):
        bits = range(edges[i], edges[i + 1])
        mask = sum(1 << b for b in bits)
        found += [(i, mask, sum(1 << b for b in flip)) for r in range(radius + 1) for flip in combinations(bits, r)]
    return found


def _long(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def similar_prints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has ``print`` and ``documents``, one row per fingerprint. In every table entry the
    most frequent fingerprint is the hub. Two members that are both close to the hub are linked
    through it and not to each other, so a large group gives about one link per member. No join
    broadcasts a side: all of them grow with the number of fingerprints.
    """
    probes = lookups(segments, max_bits)

    def looked_up(rows: list[tuple[int, int, int]]) -> DataFrame:
        table = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(_long(m)).alias("mask"), F.lit(_long(f)).alias("flip"))
                          for s, m, f in rows])
        return (prints.select("print", "documents", F.explode(table).alias("t"))
                .select("print", "documents", F.col("t.segment").alias("segment"),
                        F.col("print").bitwiseAND(F.col("t.mask")).bitwiseXOR(F.col("t.flip")).alias("value")))

    entry = ["segment", "value"]
    members = looked_up([p for p in probes if not p[2]])
    hubs = members.groupBy(*entry).agg(F.max(F.struct("documents", "print"))["print"].alias("hub"))
    members = members.join(hubs.hint("merge"), entry).select(*entry, F.col("print").alias("b"), "hub")
    close = "bit_count({0} ^ {1}) <= " + str(max_bits)
    by_hub = f"({close.format('a', 'hub')} AND {close.format('b', 'hub')})"
    return (looked_up(probes).select(*entry, F.col("print").alias("a")).join(members.hint("merge"), entry)
            .where(f"a <> b AND {close.format('a', 'b')} AND (b = hub OR NOT {by_hub})").select("a", "b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """``id``, ``print`` and ``component`` (the smallest id of the group) of every document.

    A group holds all documents that links of at most ``max_bits`` differing bits connect. Ids are
    whole numbers. A null text is an empty one, and empty texts have fingerprint 0. Rows with a
    null id take part, but name a group only if it has no other id. Only the two named columns
    are read.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    found = (docs.select(F.col(doc_id).cast("long").alias("id"), data.alias("data"))
             .mapInArrow(_fingerprints(words), "id long, print long").checkpoint())
    prints = found.groupBy("print").agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("first"))
    groups = connected_components(similar_prints(prints, max_bits, segments))
    named = prints.join(groups.withColumnRenamed("node", "print").hint("merge"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    owners = named.join(smallest.hint("merge"), "component").select("print", F.col("smallest").alias("component"))
    return found.join(owners.hint("merge"), "print").select("id", "print", "component")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their fingerprint and the group of near copies they belong to."""
    return near_duplicates(read_documents(spark, source_dir)).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
