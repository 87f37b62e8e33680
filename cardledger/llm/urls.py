"""URL filters: a short list of rules, and for all other URLs a logistic regression on hashed
character n-grams of host and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.texts import packed, unpacked

GRAM_SIZES = (3, 4, 5)
# Hash buckets for the n-grams.
BUCKETS = 1 << 17
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What stands between the host and ``?``, ``#`` or the end; empty for text without ``://``."""
    return _part(url, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``, or null.

    Of equally long ones the later in alphabetical order counts. The rules become part of the
    query, so they should be few.
    """
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.name)).alias("size"), F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
            for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,name:string,verdict:string>")


def _with_features(urls: DataFrame) -> DataFrame:
    """Add ``features`` to rows with ``host`` and ``path``: which n-grams either of them holds.

    Both are marked at their ends, so that the n-grams tell a beginning from a middle, and those
    of the path are told apart from the host's.
    """
    rows = urls
    for part in ("host", "path"):
        rows = rows.withColumn(f"{part}_chars", F.split(F.concat(F.lit("^"), part, F.lit("$")), ""))
        for n in GRAM_SIZES:
            rows = NGram(n=n, inputCol=f"{part}_chars", outputCol=f"{part}_{n}").transform(rows)
    of_host, of_path = (F.concat(*[f"{part}_{n}" for n in GRAM_SIZES]) for part in ("host", "path"))
    rows = rows.withColumn("grams", F.concat(of_host, F.transform(of_path, lambda g: F.concat(F.lit("path "), g))))
    rows = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features").transform(rows)
    return rows.select(*urls.columns, "features")


def learn_url_model(labelled: DataFrame, url: str = "url", blocked: str = "blocked",
                    penalty: float = 0.01) -> LogisticRegressionModel | None:
    """A model of the URLs to block, from a table of URLs with a true or false ``blocked``.

    Rows where either is null teach nothing. Without both kinds of row there is no model.
    """
    known = labelled.select(F.col(url).alias("url"), F.col(blocked).cast("double").alias("label")).dropna()
    if known.select("label").distinct().count() < 2:
        return None
    rows = known.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "label")
    rows = _with_features(rows).cache()
    try:
        return LogisticRegression(regParam=penalty, standardization=False, maxIter=50).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], model: LogisticRegressionModel | None,
               url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides and is named in ``rule``. Else a URL is blocked from a
    ``score`` (the model's probability) of ``threshold`` on. A null URL, one without ``://`` and,
    without a model, every URL that no rule fits is allowed with score 0. Rows are kept as they
    are, repeated ones too; the new columns replace others of their names.
    """
    address = F.coalesce(pages[url], F.lit(""))
    rows = packed(pages, host=host_of(address), path=path_of(address))
    if model is None:
        rows = rows.withColumn("likely", F.lit(0.0))
    else:
        rows = model.transform(_with_features(rows)).withColumn("likely", vector_to_array("probability")[1])
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    score = F.when(F.col("host") == "", 0.0).otherwise(F.col("likely"))
    rows = rows.select("record", "host", "path", rule.alias("fitting"), score.alias("score"))
    by_score = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return unpacked(rows.select("*", F.col("fitting.name").alias("rule"),
                                F.coalesce("fitting.verdict", by_score).alias("verdict")),
                    pages.columns, "host", "path", "rule", "verdict", "score")
