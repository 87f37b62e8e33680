"""The filter audit against a plain replay of every order, over files that arrive one after another."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from cardledger.llm.audit import FILTERS, FilterAudit, failed_filters, filter_interactions_job
from cardledger.session import new_work_dir

LONG = " ".join(f"w{i}" for i in range(220))
# Made-up documents: id, text, language. The same text stands under several ids and languages.
FILES = [
    [(50, LONG, "en"), (51, "Short TEXT", "en"), (52, None, None), (53, "a " * 300, "de"), (54, LONG + " #1", "de")],
    [(20, LONG, "de"), (21, "Short TEXT", None), (22, "", "en"), (23, "\u00dcber\u2003alles\tgut\x0b|", "de")],
    [(1, LONG, "en"), (2, "Short TEXT", "en"), (60, LONG, "en"), (61, "X" * 1_500_000, "en"), (None, LONG, "en")],
]
LABELS = [(50, 1, 0), (20, 1, 1), (1, 1, 0), (2, 0, 1), (53, 0, 1), (61, None, None)]


def failures(text: str, copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
             100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)), copy)
    return "".join(f for f, failed in zip(FILTERS, fails, strict=True) if failed)


def replayed(rows):
    """Every order applied filter by filter to the documents themselves."""
    first: dict = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    labels = {i: (q == 1, t == 1) for i, q, t in LABELS}
    docs = [(lang or "", failures(text or "", i is None or i > first[text or ""]), *labels.get(i, (False, False)))
            for i, text, lang in rows]
    out = {}
    for part in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == part]
        removals = dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left, gone = mine, []
            for step, f in enumerate(order):
                removed = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                out[part, "".join(order), step + 1] = [
                    len(left), len(removed), sum(f in d[1] for d in gone), sum(d[1] == f for d in mine),
                    sum(d[2] for d in removed), sum(d[3] for d in removed)]
                gone = gone + removed
                removals[f] += len(removed)
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def test_later_files_retract_what_earlier_originals_counted(spark, labels):
    root = new_work_dir(spark, "audit-test")
    audit, rows = FilterAudit(spark, root, labels), []
    for file in FILES:
        spark.createDataFrame(file, "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(f"{root}/docs")
        rows += file
        audit.take_in(f"{root}/docs")
        assert {tuple(r[:3]): tuple(r[3:]) for r in audit.report().collect()} == replayed(rows)
    retracted = spark.read.parquet(f"{root}/originals").where("replaced IS NOT NULL")
    assert retracted.groupBy("batch").count().orderBy("batch").collect() == [(1, 3), (2, 2)]


def test_all_files_in_a_few_batches(spark, labels):
    root = new_work_dir(spark, "audit-test")
    rows = [r for file in FILES for r in file]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("part", F.lit("clash"))
    docs.repartition(5).write.parquet(f"{root}/documents.parquet")
    labels.write.parquet(f"{root}/labels.parquet")
    got = filter_interactions_job(spark, root)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == replayed(rows)


def test_empty_collection(spark, labels):
    root = new_work_dir(spark, "audit-test")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{root}/documents.parquet")
    labels.write.parquet(f"{root}/labels.parquet")
    assert filter_interactions_job(spark, root).count() == 0


def test_limits_of_the_filters(spark):
    exact = [" ".join(["w"] * 100 + [f"w{i}" for i in range(99)] + ["x"]), "AAA" + "a" * 97, "AAAA" + "a" * 96]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in exact], "t string").select(failed_filters(F.col("t"))).collect()]
    assert got == [sum(1 << FILTERS.index(f) for f in failures(t, False)) for t in exact]
