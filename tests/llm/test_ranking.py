"""Ranked word search against scores of all documents, computed one by one."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardledger.llm import ranking
from cardledger.llm.ranking import Best, rank_documents

DOCS = "doc_id long, text string, score long"


def terms(text):
    folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def scored(docs, items, k=20):
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        wanted = Counter(terms(text))
        found = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // total if total else 0
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                        for w, n in wanted.items() if w in c)
            if score > 0:
                found.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(found)[:k])]
    return sorted(out)


def made_up_documents(count: int, seed: int = 5) -> list:
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    docs = [(i, " ".join(r.choices(words, weights, k=r.randint(1, 120))), None) for i in range(count)]
    return docs + [(count + i, docs[7][1], None) for i in range(30)]  # equal scores


def test_matches_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_DOCS", 300)
    docs = made_up_documents(1500)
    docs += [(90001, None, 1), (90002, "", 1), (90003, "...", 1), (None, "w3 w4", 1), (90004, "W3\u00e9 w3_W4-\u4e2d\u6587 w399 " * 3, 1),
             (90005, "w1 " * 2_000_000, 1), (90006, "w398 w397", 1), (90006, "w398 w397", 1)]
    items = [(1, "w3 w250 W399 w399"), (2, docs[7][1]), (3, "unknown words"), (4, None), (5, "w0"), (6, "w398 w397 \u4e2d\u6587"),
             (7, " ".join(f"w{i}" for i in range(0, 400, 7)))]
    got = rank_documents(spark.createDataFrame(docs, DOCS).repartition(3),
                         spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == scored(docs, items)


def test_bounds_spare_most_documents_a_score():
    """A rare word in a few documents: the search scores those and leaves most others alone."""
    r = random.Random(1)
    docs = [{0: 1 + i % 3, 1: r.randint(1, 4)} | ({2: 5} if i % 200 == 7 else {}) for i in range(4000)]
    lists = {t: [i for i, d in enumerate(docs) if t in d] for t in range(3)}
    row = {"ids": np.arange(4000), "lengths": np.full(4000, 50), "term": np.arange(3), "holders": np.array([len(x) for x in lists.values()]),
           "doc": np.concatenate(list(lists.values())), "tf": np.array([docs[i][t] for t, x in lists.items() for i in x])}
    scored_ids = []

    class Watched(Best):
        def add(self, scores, ids):
            scored_ids.extend(ids)
            super().add(scores, ids)

    best = Watched(10)
    block = ranking.IndexBlock(row, 4000, 200_000)
    ranking.search_block(block, np.arange(3), np.array([1, 1, 9000]), best)
    whole = np.bincount(block.doc, block.impact * np.repeat([1, 1, 9000], row["holders"]))
    assert list(best.ids) == list(np.lexsort((np.arange(4000), -whole))[:10])
    assert len(scored_ids) < 2500


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b", None)], []), ([(1, None, None)], [(1, "a")])])
def test_empty_tables(spark, docs, items):
    assert rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).count() == 0
