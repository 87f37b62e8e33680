"""Ranked word search over a whole collection, for a stated set of query texts.

The documents are indexed in blocks: for each query term the documents of the block that hold it,
with an impact for each. A range-maximum table over these lists gives the greatest impact of a term
in any interval of documents at once. Their weighted sum bounds every score in the interval, so
the search takes the most promising intervals first, splits each at the document of greatest
impact, and ends when no interval can hold a better document than those found.

The collection's statistics count all documents, and every document is indexed. Tasks pass on at
most as many documents per query as the result may have.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.texts import read_documents
from cardledger.sources.tables import stored

# Terms are runs of digits, letters and all characters beyond ASCII; only A-Z lose their case.
# In UTF-8 this can be told byte by byte.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
PIECE = 1 << 22

BLOCK_DOCS = 4096
BLOCK_POSTINGS = 1 << 19
# An interval of so few documents is scored document by document, which costs less than more bounds.
SMALL_INTERVAL = 64
INTERVALS_AT_ONCE = 256
QUERIES_PER_PASS = 5000

INDEX = ("documents long, terms long, ids array<long>, lengths array<long>, "
         "term array<int>, holders array<int>, doc array<int>, tf array<int>")
_INDEX_ARROW = pa.schema([("documents", pa.int64()), ("terms", pa.int64()), ("ids", pa.list_(pa.int64())),
                          ("lengths", pa.list_(pa.int64())), *[(n, pa.list_(pa.int32())) for n in ("term", "holders", "doc", "tf")]])
_FOUND_ARROW = pa.schema([("query", pa.int32()), ("score", pa.int64()), ("doc_id", pa.int64())])


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, a few megabytes at a time."""
    text = text.translate(TERM_BYTES)
    start = 0
    while len(text) - start > PIECE:
        end = text.find(b" ", start + PIECE)
        if end < 0:
            break
        yield text[start:end].split()
        start = end
    yield text[start:].split()


def index_blocks(vocabulary: dict[bytes, int]):
    """A function for ``mapInArrow`` that turns rows of id and text into blocks of the index."""

    def block(seen: int, total: int, docs: list) -> pa.RecordBatch:
        # Documents of like length stand together, so that an interval's bound is near its scores.
        docs.sort(key=lambda d: (d[1], d[0]))
        sizes = np.array([len(d[2]) for d in docs], np.int64)
        doc = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
        term = np.array([t for d in docs for t in d[2]], np.int32)
        tf = np.array([c for d in docs for c in d[2].values()], np.int32)
        order = np.argsort(term, kind="stable")
        terms, holders = np.unique(term, return_counts=True)
        row = [seen, total, [d[0] for d in docs], [d[1] for d in docs], terms, holders.astype(np.int32), doc[order], tf[order]]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _INDEX_ARROW, strict=True)],
                                          schema=_INDEX_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = total = postings = 0
        docs: list = []
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts: Counter = Counter()
                length = 0
                for words in pieces(text.as_py() or b""):
                    length += len(words)
                    counts.update(map(vocabulary.get, words))
                seen += length > 0
                total += length
                counts.pop(None, None)
                if counts:
                    docs.append((key, length, counts))
                    postings += len(counts)
                if len(docs) >= BLOCK_DOCS or postings >= BLOCK_POSTINGS:
                    yield block(seen, total, docs)
                    seen = total = postings = 0
                    docs = []
        if seen:
            yield block(seen, total, docs)

    return run


class IndexBlock:
    """One block of the index with the range-maximum table over its impacts."""

    def __init__(self, row: dict, documents: int, terms: int):
        self.ids = np.array(row["ids"], np.int64)
        self.terms = np.array(row["term"], np.int64)
        self.ends = np.cumsum(np.array(row["holders"], np.int64))
        self.doc = np.array(row["doc"], np.int64)
        tf = np.array(row["tf"], np.int64)
        norm = 100 - 25 + 25 * np.array(row["lengths"], np.int64) * documents // terms
        self.impact = 1_000_000_000 * tf // (1000 * tf + 12 * norm[self.doc])
        # A place in all lists put together, so that one search finds a document in any of them.
        self.width = len(self.ids) + 1
        self.place = np.repeat(np.arange(len(self.terms)), row["holders"]) * self.width + self.doc
        # Impact and position in one number: the greatest tells where it stands.
        packed = self.impact << 32 | np.arange(len(self.doc))
        self.maxima = [packed]
        longest = max(row["holders"], default=0)
        while 2 << (len(self.maxima) - 1) <= longest:
            half = 1 << (len(self.maxima) - 1)
            last = self.maxima[-1]
            level = last.copy()
            np.maximum(last[:-half], last[half:], out=level[:-half])
            self.maxima.append(level)
        self.maxima = np.stack(self.maxima)

    def greatest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Impact and position of the greatest impact between positions, -1 where there is none."""
        size = end - begin
        level = np.frexp(np.maximum(size, 1))[1] - 1
        last = len(self.doc) - 1
        best = np.maximum(self.maxima[level, np.minimum(begin, last)], self.maxima[level, np.maximum(end - (1 << level), 0)])
        return np.where(size > 0, best, -1)


class Best:
    """The ``k`` best documents of one query so far; of equal scores those with smaller ids."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def search_block(block: IndexBlock, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add to ``best`` the documents of ``block`` that belong there, by intervals in order of their bounds."""
    at = np.searchsorted(block.terms, terms)
    held = at < len(block.terms)
    held[held] = block.terms[at[held]] == terms[held]
    at, weights = at[held], weights[held]
    if not len(at):
        return
    # Rows are intervals, columns terms; each cell is a range of the term's list.
    begin = np.where(at > 0, block.ends[at - 1], 0)[None, :]
    end = block.ends[at][None, :]
    low, high = np.zeros(1, np.int64), np.full(1, len(block.ids), np.int64)
    top = block.greatest(begin, end)
    bound = (np.maximum(top >> 32, 0) * weights).sum(1)
    while True:
        hopeful = np.flatnonzero(bound >= best.least)
        if not len(hopeful):
            return
        if len(hopeful) > INTERVALS_AT_ONCE:
            hopeful = hopeful[np.argpartition(-bound[hopeful], INTERVALS_AT_ONCE)]
        taken, rest = hopeful[:INTERVALS_AT_ONCE], hopeful[INTERVALS_AT_ONCE:]
        small = high[taken] - low[taken] <= SMALL_INTERVAL
        few, large = taken[small], taken[~small]
        if len(few):
            sizes = (end[few] - begin[few]).ravel()
            offsets = np.cumsum(sizes) - sizes
            where = np.arange(sizes.sum()) + np.repeat(begin[few].ravel() - offsets, sizes)
            gain = block.impact[where] * np.repeat(np.tile(weights, len(few)), sizes)
            scores = np.bincount(block.doc[where], gain, len(block.ids)).astype(np.int64)
            found = np.flatnonzero(scores)
            best.add(scores[found], block.ids[found])
        # The document of greatest impact becomes an interval of its own between the two sides.
        gains = np.maximum(top[large] >> 32, 0) * weights
        strongest = top[large, gains.argmax(1)] & 0xFFFFFFFF
        split = block.doc[strongest]
        sought = at * block.width + split[:, None]
        left = np.searchsorted(block.place, sought)
        right = left + (block.place[np.minimum(left, len(block.place) - 1)] == sought)
        new_begin, new_end = np.concatenate((begin[large], left, right)), np.concatenate((left, right, end[large]))
        new_top = block.greatest(new_begin, new_end)
        begin, end, top = (np.concatenate((old[rest], new)) for old, new in ((begin, new_begin), (end, new_end), (top, new_top)))
        low = np.concatenate((low[rest], low[large], split, split + 1))
        high = np.concatenate((high[rest], split, split + 1, high[large]))
        bound = np.concatenate((bound[rest], (np.maximum(new_top >> 32, 0) * weights).sum(1)))


def best_documents(queries: list[tuple[np.ndarray, np.ndarray]], documents: int, terms: int, k: int):
    """A function for ``mapInArrow`` that searches blocks of the index for all ``queries``.

    What one block gives a query already bounds the search in the next block of the same task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            for i in range(len(batch)):
                block = IndexBlock({n: batch.column(n)[i].values.to_numpy() for n in _INDEX_ARROW.names[2:]}, documents, terms)
                if len(block.doc):
                    for (wanted, weights), found in zip(queries, best, strict=True):
                        search_block(block, wanted, weights, found)
        for number, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.ids), number), pa.int32()), pa.array(found.scores), pa.array(found.ids)],
                    schema=_FOUND_ARROW)

    return run


def _search(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """``query`` (a position in ``texts``), ``score`` and ``doc_id``: at most ``k`` per query and task."""
    asked = [Counter(w for words in pieces(t.encode("utf-8", "surrogatepass")) for w in words) for t in texts]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*asked)))}
    index = stored(docs.mapInArrow(index_blocks(vocabulary), INDEX), "term-index")
    documents, terms = index.agg(F.sum("documents"), F.sum("terms")).first()
    holders = dict(index.select(F.explode(F.arrays_zip("term", "holders")).alias("t"))
                   .groupBy("t.term").agg(F.sum("t.holders")).collect())
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holders.items()}
    queries = []
    for counts in asked:
        wanted = sorted((vocabulary[w], n * weight.get(vocabulary[w], 0)) for w, n in counts.items())
        wanted = [(t, w) for t, w in wanted if w > 0]
        queries.append((np.array([t for t, _ in wanted], np.int64), np.array([w for _, w in wanted], np.int64)))
    return index.mapInArrow(best_documents(queries, documents or 0, terms or 0, k), "query int, score long, doc_id long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each query text: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. Documents that hold no
    term of the query are never returned. Rows without an id are left out, a null text has no
    terms, and repeated documents each count. Item rows that are repeated count once;
    texts that share an item's id are ranked together, a document by its best score.

    Queries are handled in passes of about ``QUERIES_PER_PASS``, which bounds what a task holds.
    """
    items = items.select("item_id", "text").distinct()
    passes = math.ceil(items.count() / QUERIES_PER_PASS)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = rows.where("doc_id IS NOT NULL")
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, score long, doc_id long")
    for turn in range(passes):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], "query int, item_id long")
        hits = _search(rows, [r.text or "" for r in asked], k)
        found = found.union(hits.join(F.broadcast(names), "query").select("item_id", "score", "doc_id"))
    w = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, out of the whole collection."""
    return rank_documents(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
