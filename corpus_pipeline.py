"""Preparation of a text collection for training: filter, deduplicate, decontaminate, mix, shard.

Each stage takes the documents that the one before it kept. ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.decontamination import read_benchmark, without_passages
from cardledger.llm.language import UNKNOWN, identify_languages, learn_languages
from cardledger.llm.mixing import mix_sources, word_count
from cardledger.llm.sharding import shard_records
from cardledger.llm.simhash import near_duplicates
from cardledger.llm.texts import prepare, read_documents
from cardledger.sources.tables import stored

# A text is rejected if its best language has fewer of its n-grams; a shorter one has too few of them.
MIN_LANGUAGE_SCORE = 0.3
MIN_JUDGED_CHARS = 50


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one struct, so that columns of any name pass through a stage unchanged."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the collection's own labels teach.

    Texts that are null or without letters go, and so do texts unlike every language.
    """
    prepare(spark)
    guessed = identify_languages(_whole(docs), learn_languages(docs), "document.text")
    likely = (F.col("score") >= MIN_LANGUAGE_SCORE) | (F.length("document.text") < MIN_JUDGED_CHARS)
    return guessed.where((F.col("lang_pred") != UNKNOWN) & likely).select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that share an id are one document; rows without an id cannot be chosen from and stay.
    """
    prepare(spark)
    copies = near_duplicates(docs).where("id <> component").select(F.col("id").alias("copy")).distinct()
    whole = _whole(docs)
    return whole.join(copies.hint("merge"), whole["document.doc_id"] == copies["copy"], "left_anti").select("document.*")


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    prepare(spark)
    return without_passages(docs, read_benchmark(spark, sf_dir))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with those of small sources up to twice, so that no source dominates."""
    prepare(spark)
    rows = mix_sources(_whole(docs), "document.doc_id", "document.source", word_count(F.col("document.text")))
    return rows.select("document.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their position in it."""
    return shard_records(docs, "doc_id")


STAGES = [
    ("language_id", identified),
    ("near_duplicates", without_near_copies),
    ("decontamination", decontaminated),
    ("source_mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The collection after all stages. Each stage is written to the cluster's shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
