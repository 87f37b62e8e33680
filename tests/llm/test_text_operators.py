"""Text operators against brute-force versions on small, made-up documents."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cardledger.llm import decontamination, language, lines, maxent, mixing, phrases, pii, sharding, simhash, suffixes
from cardledger.llm.cuckoo import CuckooFilter
from cardledger.llm.texts import prepare

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tre", "vu") for b in ("na", "ro", "shi") for c in ("l", "x", "ndo", "")]


def sentence(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


PASSAGE, ITEM = sentence(1, 60), sentence(2, 30)
COMMON = "All of this text was made up for a test of shared lines."
# Includes a null, empty and blank texts, repeated rows, a null id, ties and non-ASCII characters.
TEXTS = [None, "", " \n", sentence(3, 200), sentence(3, 200), sentence(3, 199) + " changed",
         *[f"{sentence(10 + i, 25)}\n{COMMON}\n{sentence(30 + i, 9)}" for i in range(6)],
         sentence(50, 40) + " " + PASSAGE + " " + sentence(51, 20), PASSAGE + "éß" + sentence(52, 9),
         sentence(53, 30) + " " + ITEM + " " + sentence(54, 30), "a" * 900, "1.2.3.4 x@y.zz"]
ROWS = [(i, t, "xx", f"s{i % 3}", i) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, lang string, source string, shard long"


@pytest.fixture(scope="module")
def docs(spark):
    prepare(spark)
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def odd(spark, docs):
    """A repeated row and a row without values, beside the others."""
    return docs.union(spark.createDataFrame([ROWS[3], (None, None, None, None, None), (None, PASSAGE, None, None, None)], SCHEMA))


def test_sharding_fills_slots_and_grows_into_the_new_shard_only(spark, odd, none):
    many = spark.range(4000).withColumn("slot", F.lit("old"))
    got = sharding.shard_records(many, "id", [1.0] * 4).withColumn(
        "more", sharding.rendezvous_shard(F.col("id"), [1.0] * 5)).collect()
    assert all(r.more in (r.shard, 4) for r in got)
    for s in range(4):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots))) and 850 < len(slots) < 1150
    weighted = Counter(r[0] for r in many.select(sharding.rendezvous_shard(F.col("id"), [3.0, 1.0, 0.0])).collect())
    assert 2800 < weighted[0] < 3200 and 2 not in weighted
    assert sharding.shard_records(odd, "doc_id").count() == len(TEXTS) + 3
    assert sharding.shard_records(none, "doc_id").count() == 0


def test_repeated_records_are_spread_over_their_shard(spark):
    twice = spark.range(2000).union(spark.range(2000))
    got = sharding.shard_records(twice, "id", [1.0, 1.0]).groupBy("shard", "id").agg(
        F.count("*").alias("n"), (F.max("slot") - F.min("slot")).alias("apart")).collect()
    assert len(got) == 2000 and all(r.n == 2 for r in got)
    assert sum(r.apart > 100 for r in got) > 1600  # two random places of 2,000 are 667 apart on average


def _phrases(text):
    seen, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen:
            seen.add(text[start:end])
            start = end
    return seen


def test_phrase_fingerprints_follow_the_phrase_sets(docs, odd, none):
    got = {r.doc_id: r for r in phrases.phrase_fingerprints(docs).collect()}
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        after = texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, got[i].near_edited), (after, got[i].near_next)):
            a, b = _phrases(text), _phrases(other)
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 0.17
    assert got[3].fingerprint == got[4].fingerprint and got[3].near_next == 1
    assert phrases.phrase_fingerprints(odd).count() == len(TEXTS) + 1  # rows without an id are left out
    assert phrases.phrase_fingerprints(none).count() == 0


def test_cuckoo_filter_keeps_all_keys_through_growth_and_deletion():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 3000)
    cuckoo = CuckooFilter(100)
    cuckoo.add(keys)
    assert cuckoo.contains(keys).all()
    cuckoo.remove(keys[:1500])
    assert cuckoo.contains(keys[1500:]).all() and cuckoo.contains(keys[:1500]).mean() < 0.02


def test_deleting_many_keys_from_a_grown_filter_loses_no_other():
    keys = np.unique(np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 60_000))
    cuckoo = CuckooFilter(4000)
    cuckoo.add(keys)
    cuckoo.remove(keys[::2])
    assert CuckooFilter.from_bytes(cuckoo.to_bytes()).contains(keys[1::2]).all()
    assert cuckoo.contains(keys[::2]).mean() < 0.02


def test_shared_lines_go_and_come_back_when_documents_are_deleted(docs, none):
    index = lines.index_lines(docs)
    got = {r.id: r for r in lines.drop_shared_lines(docs, index).collect()}
    assert {i for i, r in got.items() if r.n_dropped} == {6, 7, 8, 9, 10}
    assert got[6].kept == TEXTS[6].replace(COMMON + "\n", "") and got[0].n_lines == 1
    fewer = lines.change_documents(index, removed=docs.where("doc_id IN (10, 11)"))
    left = docs.where("doc_id NOT IN (10, 11)")
    assert lines.drop_shared_lines(left, fewer).where("n_dropped > 0").count() == 0
    again = lines.change_documents(fewer, added=docs.where("doc_id = 10"))
    kept = lines.drop_shared_lines(docs.where("doc_id <> 11"), again).where("n_dropped > 0").collect()
    assert {r.id for r in kept} == {6, 7, 8, 9}
    assert lines.drop_shared_lines(none, lines.index_lines(none)).count() == 0


def test_near_duplicates_match_all_pairs(docs, odd, none):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i].component for i in range(len(prints))] == group
    assert [got[i].print % 2**64 for i in range(len(prints))] == prints
    assert simhash.near_duplicates(odd).count() == len(TEXTS) + 3 and simhash.near_duplicates(none).count() == 0


def test_near_duplicates_broadcast_no_table(spark, docs):
    before = {r.id: r.component for r in simhash.near_duplicates(docs).collect()}
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert {r.id: r.component for r in simhash.near_duplicates(docs).collect()} == before
        assert corpus_pipeline.without_near_copies(spark, docs, "").count() == len(set(before.values()))
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


@pytest.mark.parametrize(("segments", "bits"), [(2, 4), (3, 4), (4, 3), (5, 4)])
def test_some_lookup_always_reaches_a_close_fingerprint(segments, bits):
    rng = random.Random(segments)
    table = simhash.lookups(segments, bits)
    for _ in range(200):
        difference = sum(1 << b for b in rng.sample(range(64), bits))
        assert any(difference & mask == flip for _, mask, flip in table)


def test_repeated_windows_match_brute_force(odd, none):
    texts = [*((i, t or "") for i, t in enumerate(TEXTS)), (3, TEXTS[3]), (None, ""), (None, PASSAGE)]
    size = 200
    data = [t.encode() for _, t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    want = []
    for (key, _), d in zip(texts, data, strict=True):
        cut = {j for i in range(len(d) - size + 1) if seen[d[i : i + size]] > 1 for j in range(i, i + size)}
        want.append((key, len(d), bytes(b for i, b in enumerate(d) if i not in cut)))
    for hot in (suffixes.HOT, 2):  # also with most groups taken for large ones
        got = [(r.id, r.n_bytes, bytes(r.kept)) for r in suffixes.remove_repeats(odd, hot=hot).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
    assert suffixes.remove_repeats(none).count() == 0


def test_personal_data_and_the_terms_that_reveal_it(spark, none):
    # Addresses and numbers are made up. "zorblax" stands beside one address only.
    rows = [(i, f"{sentence(i, 12)} zorblax bo@ex.org {sentence(100 + i, 12)}") for i in range(4)]
    rows += [(i, sentence(i, 30)) for i in range(10, 40)] + [(50, None), (51, "ip 1.2.3.4 or 1.2.3.999, +1 (555) 010-9999 a@b.c_d@e.f")]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.id: r for r in found.withColumn("clean", pii.sanitised(F.col("text"), F.col("spans"))).collect()}
    assert [(s.kind, s.value) for s in got[0].spans if s.kind in ("email", "term")] == [("term", "zorblax"), ("email", "bo@ex.org")]
    assert "zorblax" not in got[0].clean and "[EMAIL]" in got[0].clean
    assert [(s.kind, s.value) for s in got[51].spans] == [
        ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-9999"), ("email", "a@b.c"), ("email", "_d@e.f")]
    assert got[50].spans == [] and all(not got[i].spans for i in range(10, 40))
    assert pii.find_personal_data(none).count() == 0


def test_revealing_terms_are_found_far_from_the_value_and_at_all_places(spark):
    # The name and the address are made up. They stand over 200 characters apart.
    rows = [(i, f"Quillon {sentence(i, 50)} bo@ex.org quillon, {sentence(100 + i, 50)} QUILLON") for i in range(4)]
    rows += [(0, rows[0][1]), (None, rows[1][1])] + [(i, sentence(i, 100)) for i in range(10, 60)]
    got = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        terms = [(s.start, s.stop) for s in r.spans if s.kind == "term"]
        assert terms == [m.span() for m in re.finditer("quillon", r.text.lower())]


def test_benchmark_passages_survive_replaced_words(spark, docs, odd, none):
    items = spark.createDataFrame([(7, ITEM), (8, sentence(99, 30)), (9, None), (None, ITEM)], "item_id int, text string")
    changed = ITEM.split()
    changed[4], changed[15], changed[25] = "other", "other", "other"
    more = docs.union(spark.createDataFrame([(90, "Before it. " + ", ".join(changed).upper(), None, None, None)], SCHEMA))
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(more, items).collect()} == {(14, 7), (90, 7)}
    assert decontamination.without_passages(odd, items).count() == len(TEXTS) + 2
    assert decontamination.find_passages(none, items).count() == 0 == decontamination.find_passages(docs, items.where("false")).count()


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "one two three four five six seven eight"), (3, ITEM)], "item_id int, text string")
    rows = [(1, f"{PASSAGE} who WROTE it {PASSAGE}"), (2, "who never wrote it"), (3, "one two three four five six seven eight"),
            (4, "one two three four five six seven nine"), (5, ITEM), (6, "who wrote")]
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.similarity) for r in found} == {(1, 1, 60, 1), (3, 2, 0, 1), (5, 3, 0, 1)}


def test_benchmark_passages_go_from_rows_without_an_id(spark):
    items = spark.createDataFrame([(7, ITEM)], "item_id int, text string")
    rows = [(None, PASSAGE), (None, f"{PASSAGE} {ITEM}"), (None, None), (1, ITEM), (2, PASSAGE)]
    kept = decontamination.without_passages(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([rows[0], rows[2], rows[4]], key=repr)


def test_language_filter_on_held_out_texts(spark, none):
    letters = {"aa": "bcdeio", "bb": "fghaeu"}

    def text(lang, seed):
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(rng.choices(letters[lang], k=3)) for _ in range(80))

    train = spark.createDataFrame([(i, text(k, i), k) for i in range(40) for k in letters] + [(None, None, None)],
                                  "doc_id long, text string, lang string")
    model = language.learn_languages(train)
    tests = [(text(k, 1000 + i), k) for i in range(10) for k in letters] + [(None, "und"), ("12 !", "und"), ("", "und")]
    got = language.identify_languages(spark.createDataFrame(tests, "text string, score string"), model).collect()
    guesses = language.identify_languages(spark.createDataFrame(tests, "text string, want string"), model)
    assert guesses.where("want <> lang_pred OR score NOT BETWEEN 0 AND 1").count() == 0 and len(got) == len(tests)
    assert language.identify_languages(none, language.learn_languages(none)).count() == 0


def test_model_beats_single_token_counts_on_held_out_texts(spark, none):
    def text(seed):
        rng, word, out = random.Random(seed), 0, []
        for _ in range(60):
            word = (word * 2 + rng.randrange(2)) % 25  # each word has two successors
            out.append(WORDS[word])
        return " ".join(out)

    train = spark.createDataFrame([(text(i).encode(),) for i in range(200)], "data binary")
    model, counts = maxent.train(train)
    tests = spark.createDataFrame([(i, text(1000 + i)) for i in range(20)] + [(None, None), (99, "unseen")], "doc_id long, text string")
    got = maxent.score_texts(tests, model, counts).collect()
    known = [r for r in got if r.id is not None and r.id < 20]
    assert sum(r.score for r in known) > 0.9 * sum(r.base_score for r in known)
    assert {(r.id, r.n_tokens, r.n_known) for r in got if r.id in (None, 99)} == {(None, 1, 1), (99, 2, 1)}
    assert maxent.score_texts(none, model, counts).count() == 0


def test_words_are_counted_across_any_white_space_and_without_it(spark):
    want = {"one two": 2, " one\ttwo\n\nthree\u00a0four ": 4, "": 0, "漢字 かな": 4, "see 漢字x": 4, "ไทย": 3, "don't": 1}
    got = spark.createDataFrame([(t,) for t in want], "text string").select("text", mixing.word_count(F.col("text")))
    assert dict(map(tuple, got.collect())) == want


def test_mixture_meets_its_limit_and_draws_its_weights(spark, odd, none):
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id < 2400 THEN 'a' WHEN id < 2900 THEN 'b' END AS source", "10 AS epoch")
    sizes = rows.groupBy("source").agg(F.sum("epoch").alias("tokens"))
    plan = {r.source: r for r in mixing.mixture(sizes).collect()}
    assert plan["a"].repeats == pytest.approx(1) and plan[None].repeats == pytest.approx(2, abs=1e-6)
    flat = mixing.mixture(sizes, entropy=0.9, max_repeats=None).collect()
    assert -sum(r.weight * np.log(r.weight) for r in flat) == pytest.approx(0.9, abs=1e-6)
    got = mixing.mix_sources(rows, "id", "source", F.lit(10)).groupBy("source").agg(F.count("*").alias("n"), F.count_distinct("id").alias("d"))
    for r in got.collect():
        assert r.n == pytest.approx(plan[r.source].repeats * plan[r.source].tokens / 10, abs=1.01)
        assert r.d == plan[r.source].tokens / 10
    assert mixing.mix_sources(odd, "doc_id", "source", F.length("text")).select("doc_id").distinct().count() == len(TEXTS) + 1
    assert mixing.mix_sources(none, "doc_id", "source", F.length("text")).count() == 0
