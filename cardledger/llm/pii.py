"""Personal data in texts: patterns, and terms that give a protected value away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Sanitising these
alone can leave words in the text that reveal the same value. How much a term reveals is estimated
from the corpus: the pointwise mutual information of term and value, as a share of the value's own
information. At 1 the term occurs with that value only. Terms above one threshold are removed, and
those above a lower one are generalised.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.texts import read_documents
from cardledger.sources.tables import stored

# Kinds in reporting order. Each match starts where its run of characters does (or where the
# match before it ended) and takes all it can, so no text is scanned twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TOO_LARGE = "^0*(25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[1-9][0-9]{3,})$"  # a number above 255
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
WORD = r"[\p{L}\p{N}]+"
MIN_TEXTS = 3  # different texts that must hold both a term and a value
REMOVE, GENERALISE = 0.9, 0.7
SMALL_ROWS = 1_000_000


def located(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """``start``, ``stop`` (exclusive) and ``value`` of each match; positions are code points.

    With ``wanted``, only the matches whose value it accepts are listed.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:long,stop:long,value:string>>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        stop = begin + F.length(pair["value"])
        longer = F.array_append(done["spans"], F.struct(begin.alias("start"), stop.alias("stop"), pair["value"].alias("value")))
        spans = F.when(wanted(pair["value"]), longer).otherwise(done["spans"]) if wanted else longer
        return F.struct(stop.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.aggregate(pairs, start, add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def protected_spans(text: Column) -> Column:
    """All pattern matches of a text that pass their checks, by start and then by kind.

    IP parts are at most 255, card numbers have 14 to 19 digits and a valid check digit, phone
    numbers have 10 to 15 digits. Matches of one kind do not overlap; those of two kinds may.
    """
    checks = {
        "email": lambda v: F.lit(True),
        "ip": lambda v: ~F.exists(F.split(v, r"\."), lambda part: part.rlike(TOO_LARGE)),
        "card": lambda v: F.length(_digits(v)).between(14, 19) & F.call_function("luhn_check", _digits(v)),
        "phone": lambda v: F.length(_digits(v)).between(10, 15),
    }
    none = F.array().cast("array<struct<start:long,rank:int,stop:long,kind:string,value:string>>")
    parts = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        passed = F.filter(located(text, pattern), lambda s: checks[kind](s["value"]))
        spans = F.transform(passed, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["stop"].alias("stop"), F.lit(kind).alias("kind"), s["value"].alias("value")))
        parts.append(F.when(F.contains(text, F.lit(_HINTS[kind])), spans).otherwise(none) if kind in _HINTS else spans)
    return F.array_sort(F.concat(*parts))


def _terms(texts: DataFrame, *keep: str) -> DataFrame:
    """Each different ``term`` of the column ``text``, in lower case, beside the columns ``keep``."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    return texts.select(*keep, F.explode(F.array_distinct(F.transform(words, F.lower))).alias("term"))


def _places(text: Column, spans: Column, told: Column, remove: float) -> Column:
    """Spans of the terms in the map ``told`` wherever they stand in ``text`` outside of ``spans``."""
    places = located(text, WORD, lambda w: F.map_contains_key(told, F.lower(w)))
    clear = F.filter(places, lambda w: ~F.exists(spans, lambda o: (w["start"] < o["stop"]) & (o["start"] < w["stop"])))
    return F.transform(clear, lambda w: F.struct(
        w["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), w["stop"].alias("stop"),
        F.when(told[F.lower(w["value"])] >= remove, "term").otherwise("hint").alias("kind"), F.lower(w["value"]).alias("value")))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_texts: int = MIN_TEXTS,
                       remove: float = REMOVE, generalise: float = GENERALISE) -> DataFrame:
    """``id``, ``text`` and ``spans`` of every row, with pattern matches and revealing terms.

    A span has ``start``, ``stop`` (code points, end exclusive), ``kind`` and ``value``. Kinds are
    those of ``PATTERNS`` (their spans always stay), ``term`` for a word to remove and ``hint`` for
    one to generalise. Every word of a text is judged against every value in it, however far apart
    they stand, and a revealing word is marked at all its places in the texts that hold the value.
    Both must occur together in ``min_texts`` different texts at least: in a single text, each
    word of its own would seem to reveal the value. Copies of a text are no new evidence.

    A null text has no spans. Rows with null or repeated ids are handled row by row. Only the two
    named columns are read.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    body = F.coalesce("text", F.lit(""))
    base = rows.select("id", F.xxhash64("text").alias("mark"), body.alias("text"), protected_spans(body).alias("spans"))
    entities = F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))))
    held = stored(base.where(F.size("spans") > 0).select("mark", F.explode(entities).alias("entity")).distinct(), "values-in-texts")

    # A value in fewer texts cannot share enough of them with any term.
    values = held.groupBy("entity").agg(F.count(F.lit(1)).alias("with_value")).where(F.col("with_value") >= min_texts)
    recurring = held.join(values, "entity").checkpoint()
    texts = rows.select(F.xxhash64("text").alias("mark"), "text")
    asked = recurring.select("mark").distinct()
    together = stored(_terms(texts.join(_small(asked), "mark", "left_semi"), "mark").distinct().join(recurring, "mark"), "terms-with-values")
    pairs = (together.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"), F.first("with_value").alias("with_value"))
             .where(F.col("both") >= min_texts).checkpoint())
    # Each of n copies of a text counts as 1/n, so words are summed without bringing copies together.
    copies = texts.groupBy("mark").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").checkpoint()
    weighted = texts.join(_small(copies), "mark", "left").select("text", (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    spread = (_terms(weighted, "weight").join(_small(pairs.select("term").distinct()), "term", "left_semi")
              .groupBy("term").agg(F.round(F.sum("weight")).alias("with_term")))
    total = float(rows.agg(F.approx_count_distinct("text")).first()[0])
    shared = F.ln(F.lit(total) * F.col("both") / F.col("with_value") / F.col("with_term"))
    # A value that all texts hold has no information to give away.
    revealing = (pairs.where(F.col("with_value") < total).join(spread, "term")
                 .withColumn("told", F.try_divide(shared, F.ln(F.lit(total) / F.col("with_value"))))
                 .where(F.col("told") >= generalise).select("entity", "term", "told"))
    told = (together.join(revealing, ["entity", "term"]).groupBy("mark", "term").agg(F.max("told").alias("told"))
            .groupBy("mark").agg(F.map_from_entries(F.collect_list(F.struct("term", "told"))).alias("told"))).checkpoint()
    added = _places(F.col("text"), F.col("spans"), F.col("told"), remove)
    all_spans = F.when(F.col("told").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", added)))
    if (told.agg(F.sum(F.size("told"))).first()[0] or 0) <= SMALL_ROWS:
        told = F.broadcast(told)
    return base.join(told, "mark", "left").select("id", "text", all_spans.alias("spans"))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced: terms go, hints become ``[WORD]``, values their kind.

    Of overlapping spans the first one counts, and the rest of the others goes with it.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        label = F.when(s["kind"] == "term", "").when(s["kind"] == "hint", "[WORD]").otherwise(
            F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"),
                        F.concat(done["out"], gap, F.when(s["start"] >= done["at"], label).otherwise("")).alias("out"))

    return F.aggregate(spans, start, add, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of all documents: counts per kind and the places of all spans."""
    found = find_personal_data(read_documents(spark, source_dir))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
