"""Removal of repeated byte windows by grouping them on hashes of their content.

Windows of ``length`` bytes are split into ever smaller groups. A group with a single member is
dropped after each pass; what is equal after the last one is exactly the set of repeated windows.
Windows are not ordered by their leading bytes, so most of them need not be listed one by one.
They are told apart by:

1. the window's anchor (``windows.anchor_runs``), for whole runs of neighbouring windows;
2. all bytes of the run, which settles runs that lie inside a longer repetition;
3. for the runs left, at the edges of repetitions: the core that the windows of ``STEP``
   neighbouring anchor offsets have in common;
4. the few bytes before and after the core, which complete the window.

Parts of more than eight bytes are compared as 64-bit hashes; a window has passed two of them at
least, so 128 bits agree before it counts as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.texts import arrow_batch, read_documents, signed
from cardledger.llm.windows import ANCHOR, anchor_runs
from cardledger.sources.tables import stored

LENGTH = 200
# Neighbouring anchor offsets whose windows share a core.
STEP = 16
HOT = 100_000

# ``place`` packs a run's first start, its windows less 1 and the distance to its anchor, to keep
# the longest tables of the job narrow.
RUNS = "anchor long, span long, id long, mark int, place long"
CORES = "core long, id long, mark int, first long, low int, high int, before binary, after binary"
TEXTS = "id long, mark int, named boolean, n_bytes long, pressed binary"
KEPT = "id long, named boolean, n_bytes long, kept binary, spans array<struct<start:long,stop:long>>"


def _unpacked(place: int) -> tuple[int, int, int]:
    """First start, number of windows and distance to the anchor."""
    return place >> 16, (place >> 8 & 255) + 1, place & 255


def _runs(length: int):
    schema = pa.schema([("anchor", pa.int64()), ("span", pa.int64()), ("id", pa.int64()), ("mark", pa.int32()),
                        ("place", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, mark, data in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                starts, counts, places, anchors = anchor_runs(data, length)
                if not len(starts):
                    continue
                spans = [xxhash.xxh3_64_intdigest(data[a : a + n + length - 1])
                         for a, n in zip(starts.tolist(), counts.tolist(), strict=True)]
                yield arrow_batch(schema, [
                    signed(anchors), signed(spans), [key] * len(spans), np.full(len(spans), mark, np.int32),
                    starts << 16 | (counts - 1) << 8 | (places - starts)])
    return run


def _pressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts packed better than the shuffle would pack them."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = batch.column(3).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([len(t) for t in texts], pa.int64()),
             pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())],
            names=["id", "mark", "named", "n_bytes", "pressed"])


def _cores(length: int):
    """The cores of a text's unsettled runs.

    ``first`` is the earliest start that the core's windows could have, ``low`` to ``high`` are
    the starts, counted from there, that the run has.
    """
    schema = pa.schema([("core", pa.int64()), ("id", pa.int64()), ("mark", pa.int32()),
                        ("first", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("before", pa.binary()),
                        ("after", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            out = []
            for key, mark, _, size, pressed, runs in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                data = codec.decompress(pressed, size, asbytes=True)
                for start, windows, lead in map(_unpacked, runs):
                    last, place = start + windows - 1, start + lead
                    for block in range((place - last) // STEP, (place - start) // STEP + 1):
                        first = place - block * STEP - STEP + 1
                        inner = first + STEP - 1
                        out.append((xxhash.xxh3_64_intdigest(data[inner : first + length], block), key,
                                    mark, first, max(start - first, 0), min(last - first, STEP - 1),
                                    data[max(first, 0) : inner].rjust(STEP - 1, b"\0"),
                                    data[first + length : inner + length]))
            if out:
                columns = [list(c) for c in zip(*out, strict=True)]
                columns[0] = signed(columns[0])
                yield arrow_batch(schema, columns)
    return run


def _cut(length: int):
    schema = pa.schema([("id", pa.int64()), ("named", pa.bool_()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            kept, spans = [], []
            for size, pressed, runs in zip(*[c.to_pylist() for c in batch.columns[2:]], strict=True):
                data = codec.decompress(pressed, size, asbytes=True)
                merged: list[list[int]] = []
                for start, windows, _ in map(_unpacked, sorted(runs or [])):
                    stop = start + windows + length - 1
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], stop)
                    else:
                        merged.append([start, stop])
                edges = [0, *[x for span in merged for x in span], size]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": a, "stop": b} for a, b in merged])
            yield arrow_batch(schema, [*batch.columns[:3], kept, spans])
    return run


def _beside(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Texts with the list ``runs`` of their places."""
    per_text = places.groupBy("id", "mark").agg(F.collect_list("place").alias("runs"))
    return texts.join(per_text, ["id", "mark"], how)


def _windows(cores: DataFrame) -> DataFrame:
    """Each window of the cores. What it has around its core becomes one number, ``rim``."""
    rim = F.expr("xxhash64(i, concat(substring(before, i + 1), substring(after, 1, i)))")
    return cores.withColumn("i", F.explode(F.sequence("low", "high"))).select(
        "core", rim.alias("rim"), "id", "mark", F.expr("shiftleft(first + i, 16)").alias("place"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH, hot: int = HOT) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string found at another place as well.

    Places in the same text count, overlapping ones too, and strings are judged on the input.
    Returns one row per input row: ``id``, ``n_bytes``, ``kept`` (the bytes left, which may cut a
    character) and ``spans`` (maximal cut runs, end exclusive). Ids are whole numbers; rows with a
    null or a repeated id are texts of their own, so equal rows repeat each other. A null text is
    an empty one and keeps nothing; texts shorter than ``length`` stay whole. Only the two named
    columns are read. ``length`` must be 64 to 280. Places that share most of a window are compared
    in one task, but for groups of more than ``hot`` of them, which are dealt over all tasks.
    """
    if not ANCHOR + 2 * STEP <= length <= 280:
        raise ValueError("length must be 64 to 280")
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    key = F.col(doc_id).cast("long")
    # A row without an id is told apart by 96 bits of hashes of its text.
    rows = docs.select(F.coalesce(key, F.xxhash64(data)).alias("id"), F.hash(data).alias("mark"),
                       key.isNotNull().alias("named"), data.alias("data"))
    runs = rows.drop("named").mapInArrow(_runs(length), RUNS)
    anchors = (runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("a"), F.max("span").alias("b"))
               .where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("settled")))
    shared = stored(runs.join(anchors, "anchor"), "repeat-runs", "zstd")

    open_runs = shared.where(~F.col("settled"))
    spans = open_runs.groupBy("anchor", "span").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("id", "mark", "place")).alias("one"))
    whole = shared.where("settled").select("id", "mark", "place").union(
        open_runs.join(spans.where("n > 1"), ["anchor", "span"], "left_semi").select("id", "mark", "place"))

    texts = rows.mapInArrow(_pressed, TEXTS)
    cores = stored(_beside(texts, spans.select("one.*"), "inner").mapInArrow(_cores(length), CORES), "repeat-cores", "zstd")
    frequent = cores.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hot).select("core")
    calm = cores.join(frequent, "core", "left_anti").repartition("core")
    calm = _windows(calm.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("core"))).where("n > 1"))
    calm = calm.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("core", "rim"))).where("n > 1")
    busy = _windows(cores.join(frequent, "core", "left_semi"))
    equal = busy.groupBy("core", "rim").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    busy = busy.join(equal, ["core", "rim"], "left_semi")
    single = calm.select("id", "mark", "place").union(busy.select("id", "mark", "place"))
    kept = _beside(texts, whole.union(single), "left").drop("mark").mapInArrow(_cut(length), KEPT)
    return kept.select(F.when(F.col("named"), F.col("id")).alias("id"), "n_bytes", "kept", "spans")


def repeated_windows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the 200-byte strings that occur more than once."""
    return remove_repeats(read_documents(spark, source_dir)).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
