"""Language identification with language-bitmask n-gram filters.

The filter is a bit-sliced Bloom filter: every table entry holds one bit per language. One lookup
of an n-gram therefore tells all languages that have it. A text's counts per language, corrected
for the chance that a bit is set by other n-grams, decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.texts import arrow_batch, read_documents

NGRAM = 5
# The filter is learned from at most so many texts and n-grams of each language.
TEXTS_PER_LANGUAGE = 1000
NGRAMS_PER_LANGUAGE = 20_000
TABLE_BITS = 19
UNKNOWN = "und"
_BLOCK = 1 << 20
_LETTER = re.compile(rb"[A-Za-z]")
# ASCII letters are lower-cased, other ASCII bytes are blanks, and bytes beyond ASCII stay.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def ngrams(data: bytes) -> np.ndarray:
    """Each ``NGRAM`` bytes of a UTF-8 text, as numbers, after folding case and punctuation."""
    folded = np.frombuffer(b" " + data.translate(_FOLD) + b" ", np.uint8)
    size = len(folded) - NGRAM + 1
    grams = np.zeros(max(size, 0), np.uint64)
    for i in range(NGRAM if size > 0 else 0):
        grams |= folded[i : i + size].astype(np.uint64) << np.uint64(8 * i)
    return grams


class LanguageFilter(NamedTuple):
    languages: list[str]
    tables: np.ndarray  # one row of 64-bit masks per 64 languages

    @staticmethod
    def places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = grams * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        keep = np.uint64((1 << TABLE_BITS) - 1)
        return (h >> np.uint64(64 - TABLE_BITS)).astype(np.int64), ((h >> np.uint64(8)) & keep).astype(np.int64)

    @classmethod
    def learned(cls, grams_by_language: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams_by_language)
        tables = np.zeros((max(1, -(-len(languages) // 64)), 1 << TABLE_BITS), np.uint64)
        for i, name in enumerate(languages):
            for place in cls.places(grams_by_language[name]):
                tables[i // 64, place] |= np.uint64(1 << i % 64)
        return cls(languages, tables)

    def chances(self) -> np.ndarray:
        """The chance per language that an n-gram which it lacks is found."""
        return self._bits(self.tables).astype(float).reshape(-1)[: len(self.languages)] ** 2 / 4.0 ** TABLE_BITS

    @staticmethod
    def _bits(masks: np.ndarray) -> np.ndarray:
        """How many masks have each bit; one row per slice of 64 languages."""
        counts = np.zeros((len(masks), 64), np.int64)
        for row, out in zip(masks, counts, strict=True):
            used = 8 if len(masks) > 1 else max(1, (int(np.bitwise_or.reduce(row, initial=0)).bit_length() + 7) // 8)
            bits = np.unpackbits(row.view(np.uint8).reshape(-1, 8)[:, :used], axis=1, bitorder="little")
            out[: 8 * used] = bits.sum(0, dtype=np.int64)
        return counts

    def predict(self, data: bytes, chances: np.ndarray) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it has."""
        if not self.languages or not (_LETTER.search(data) or any(c.isalpha() for c in data.decode("utf-8", "replace"))):
            return UNKNOWN, 0.0
        found, total = np.zeros(len(self.languages)), 0
        for at in range(0, len(data), _BLOCK):
            grams = ngrams(data[at : at + _BLOCK])
            first, second = self.places(grams)
            found += self._bits(self.tables[:, first] & self.tables[:, second]).reshape(-1)[: len(found)]
            total += len(grams)
        shares = (found / max(total, 1) - chances) / np.maximum(1 - chances, 1e-9)
        best = int(np.argmax(shares))
        return self.languages[best], float(np.clip(shares[best], 0, 1))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
    for batch in batches:
        by: dict[str, list[np.ndarray]] = {}
        for lang, data in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            by.setdefault(lang, []).append(ngrams(data))
        for lang, parts in by.items():
            grams, n = np.unique(np.concatenate(parts), return_counts=True)
            yield arrow_batch(schema, [[lang] * len(grams), grams.view(np.int64), n])


def learn_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    texts: int = TEXTS_PER_LANGUAGE, grams: int = NGRAMS_PER_LANGUAGE) -> LanguageFilter:
    """A filter with the most frequent n-grams of each language.

    It learns from the ``texts`` documents of each language whose ids have the smallest hashes.
    Rows without id, text or language are not learned from.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    sample = rows.select("id", "lang").withColumn("r", F.row_number().over(first)).where(F.col("r") <= texts)
    chosen = rows.join(F.broadcast(sample.select("id", "lang")), ["id", "lang"], "left_semi")
    counts = (chosen.select("lang", F.col("text").cast("binary")).mapInArrow(_counted, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counts.withColumn("r", F.row_number().over(top)).where(F.col("r") <= grams).select("lang", "gram").toPandas()
    return LanguageFilter.learned({k: g["gram"].to_numpy(np.int64).view(np.uint64) for k, g in best.groupby("lang")})


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of n-grams that the language has.

    A text that is null or has no letter gets ``und`` and 0; equal scores go to the language
    first in the alphabet. Input columns named like the new ones are replaced.
    """
    # Plain values travel: a broadcast object would need its class on the executors.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(data):
        import pandas as pd
        known = LanguageFilter(*shared.value)
        chances = known.chances()
        return pd.DataFrame([known.predict(d, chances) for d in data], columns=["lang_pred", "score"])

    names = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    guess = predicted(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return docs.select(F.struct(*names).alias("record"), guess.alias("guess")).select("record.*", "guess.*")


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of all documents, learned from four fifths of them."""
    docs = read_documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
