"""Language-model scores from a hashed maximum-entropy model.

A token's probability is factored twice: into that of its class, given the tokens before it, that of
its group within the class, given the same, and its share of the group. Class and group each follow a
softmax over hashed features: the last token, the last two, and the second and third last alone
(skips). Within a group, tokens follow their exact counts in the training texts. Weights are trained by
batch updates: every task sums the observed and expected feature counts of its texts, and their
differences move the weights.

Texts are split into tokens once and stored as numbers, which training and scoring read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.texts import arrow_batch, read_documents
from cardledger.sources.tables import stored

CLASSES = 32
OWN_CLASSES = 12  # the most frequent tokens, each alone in its class
GROUPS = 16  # of each other class
CLASS_BITS = 14  # of a feature's bucket, for classes
GROUP_BITS = (8, 11)  # the same for the groups of one class, growing with the vocabulary
FEATURES = 4
ROUNDS = 2
# Counts of the most frequent tokens go to all tasks; those of all others are joined.
FREQUENT = 200_000
_CHUNK = 1 << 13
_SMOOTH = 5.0


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each token of all texts in a row, and the tokens per text.

    Words are lower-cased in ASCII and end at ASCII white space; each text closes with an end token, a
    line feed, which no word holds. A number's lowest five bits tell the class, which goes by the token's
    ending, and the next four the group; all others are a hash.
    """
    words = [t.lower().split() + [b"\n"] for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = [w for ws in words for w in ws]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, flat), np.uint64, len(flat)).view(np.int64)
    ends = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)) + 1)
    data = np.frombuffer(b" " + b" ".join(flat), np.uint8)
    endings = (data[ends - 1].astype(np.int64) * 7 + data[ends - 2] * 3) % (CLASSES - OWN_CLASSES)
    return hashes & ~(CLASSES - 1) | (endings + OWN_CLASSES), sizes


class Counts(NamedTuple):
    """What the whole training set says about single tokens."""

    total: int
    distinct: int
    frequent: np.ndarray  # sorted numbers
    counts: np.ndarray  # of the frequent ones
    own: np.ndarray  # the tokens with classes 0, 1, ...
    cell_tokens: np.ndarray  # per group and class
    cell_distinct: np.ndarray

    def cells(self, ids: np.ndarray) -> np.ndarray:
        """``group * CLASSES + class`` of each token."""
        cells = ids & (CLASSES * GROUPS - 1)
        for i, token in enumerate(self.own):
            cells[ids == token] = i
        return cells


def contexts(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the ``FEATURES`` features of each token; texts do not see each other."""
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    past = []
    for back in (1, 2, 3):
        h = np.zeros(len(ids), np.uint64)
        h[back:] = ids[:-back].view(np.uint64)
        h[place < back] = 0
        past.append(h)
    mixed = [past[0], past[0] * np.uint64(3) + past[1] * np.uint64(0x9E3779B97F4A7C15), past[1], past[2]]
    return np.stack([(h + np.uint64(i + 1)) * np.uint64(0xBF58476D1CE4E5B9) for i, h in enumerate(mixed)])


class Softmax(NamedTuple):
    """Labels given hashed features. Each block of buckets has its own labels' shares as a bias."""

    bits: int  # of a bucket within its block
    bias: np.ndarray  # blocks x labels, log shares
    weights: np.ndarray  # buckets of all blocks x labels

    @classmethod
    def untrained(cls, bits: int, tokens_per_label: np.ndarray) -> Softmax:
        shares = tokens_per_label + 1.0
        shares /= shares.sum(1, keepdims=True)
        return cls(bits, np.log(shares).astype(np.float32), np.zeros((len(shares) << bits, shares.shape[1]), np.float32))

    def buckets(self, found: np.ndarray, block: np.ndarray | int) -> np.ndarray:
        return (found >> np.uint64(64 - self.bits)).astype(np.int64) + (block << self.bits)

    def logits(self, buckets: np.ndarray, block: np.ndarray | int) -> np.ndarray:
        z = self.weights[buckets[0]]
        for b in buckets[1:]:
            z += self.weights[b]
        z += self.bias[block]
        z -= z.max(1, keepdims=True)
        return z

    def log_chance(self, found: np.ndarray, block: np.ndarray | int, labels: np.ndarray) -> np.ndarray:
        """Natural log probability of each token's label."""
        z = self.logits(self.buckets(found, block), block)
        return z[np.arange(len(z)), labels] - np.log(np.exp(z).sum(1))

    def add_observed(self, sums: np.ndarray, found: np.ndarray, block: np.ndarray | int, labels: np.ndarray) -> None:
        """Add each token to ``sums`` (labels x buckets) at its own label."""
        for b in self.buckets(found, block):
            sums += np.bincount(labels * sums.shape[1] + b, minlength=sums.size).reshape(sums.shape)

    def add_expected(self, sums: np.ndarray, found: np.ndarray, block: np.ndarray | int, labels: np.ndarray) -> None:
        """Add each token to ``sums`` at all labels, by their probabilities."""
        buckets = self.buckets(found, block)
        chances = np.exp(self.logits(buckets, block))
        chances /= chances.sum(1, keepdims=True)
        places = buckets.ravel()
        for total, chance in zip(sums, chances.T.astype(np.float64), strict=True):
            total += np.bincount(places, np.tile(chance, FEATURES), len(total))

    def moved(self, observed: np.ndarray, expected: np.ndarray | None) -> Softmax:
        """After one update by counts (buckets x labels); without weights yet, the expected ones follow from the shares."""
        shares = np.repeat(np.exp(self.bias), 1 << self.bits, axis=0)
        if expected is None:
            expected = observed.sum(1, keepdims=True) * shares
        prior = _SMOOTH * shares
        step = np.log((observed + prior) / (expected + prior)) / FEATURES
        return self._replace(weights=(self.weights + step).astype(np.float32))


class Model(NamedTuple):
    counts: Counts
    classes: Softmax  # one block
    groups: Softmax  # a block for each class of several tokens


def _sent(spark: SparkSession, model: Model) -> Broadcast:
    """The model's plain values: a broadcast object would need its class on the executors."""
    return spark.sparkContext.broadcast(tuple(map(tuple, model)))


def _received(shared: Broadcast) -> Model:
    counts, classes, groups = shared.value
    return Model(Counts(*counts), Softmax(*classes), Softmax(*groups))


def _parts(model: Model, ids: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
    """The two decisions on each token, in chunks: softmax, places, features, block and label."""
    found, cells = contexts(ids, sizes), model.counts.cells(ids)
    for i in range(0, len(ids), _CHUNK):
        cell, features = cells[i : i + _CHUNK], found[:, i : i + _CHUNK]
        yield 0, i + np.arange(len(cell)), features, 0, cell % CLASSES
        shared = np.flatnonzero(cell % CLASSES >= OWN_CLASSES)
        yield 1, i + shared, features[:, shared], cell[shared] % CLASSES - OWN_CLASSES, cell[shared] // CLASSES


def _numbers(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy()).astype(np.int64)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes = tokens(batch.column(1).to_pylist())
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(ids))], names=["id", "tokens"])


def tokenised(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``tokens`` of every text, stored; a null text is an empty one."""
    data = F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary"))
    return stored(docs.select(F.col(doc_id).cast("long"), data).mapInArrow(_split, "id long, tokens array<long>"), "text-tokens")


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(_numbers(batch.column(0))[0], return_counts=True))), names=["token", "n"])


def _feature_counts(shared: Broadcast, expected: bool):
    """Observed or expected tokens per feature bucket and label, summed over a task's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _received(shared)
        sums = [np.zeros(m.weights.T.shape) for m in model[1:]]
        for batch in batches:
            ids, sizes = _numbers(batch.column(0))
            if expected:
                for which, _, *part in _parts(model, ids, sizes):
                    model[1 + which].add_expected(sums[which], *part)
                continue
            found, cells = contexts(ids, sizes), model.counts.cells(ids)
            model.classes.add_observed(sums[0], found, 0, cells % CLASSES)
            many = cells % CLASSES >= OWN_CLASSES
            model.groups.add_observed(sums[1], found[:, many], cells[many] % CLASSES - OWN_CLASSES, cells[many] // CLASSES)
        flat = np.concatenate([s.ravel() for s in sums])
        cells = np.flatnonzero(flat)
        for i in range(0, len(cells), 1 << 18):
            part = cells[i : i + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(flat[part].astype(np.float32))], names=["cell", "n"])
    return run


def _summed(token_lists: DataFrame, model: Model, expected: bool) -> list[np.ndarray]:
    shared = _sent(token_lists.sparkSession, model)
    cells = token_lists.mapInArrow(_feature_counts(shared, expected), "cell int, n float").groupBy("cell").agg(
        F.sum("n").cast("float").alias("n"))
    found = cells.toArrow()  # at most one row for each weight
    shapes = [m.weights.T.shape for m in model[1:]]
    out = np.zeros(sum(a * b for a, b in shapes))
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    shared.destroy()
    return [part.reshape(shape).T for part, shape in zip(np.split(out, [shapes[0][0] * shapes[0][1]]), shapes, strict=True)]


def _frequent(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and counts of the most frequent tokens, ``FREQUENT`` at most, in order of their numbers.

    A histogram of the counts gives the least one to take, so nothing is sorted as a whole.
    """
    level = F.floor(F.log2("n") * 16)
    least, taken = None, 0
    for r in table.groupBy(level.alias("level")).agg(F.count("*").alias("tokens")).orderBy(F.desc("level")).collect():
        taken += r.tokens
        if taken > FREQUENT:
            break
        least = r.level
    top = table.where(level >= F.lit(least)).toArrow()
    order = np.argsort(top["token"].to_numpy())
    return top["token"].to_numpy()[order], top["n"].to_numpy()[order]


def train_on_tokens(token_lists: DataFrame, rounds: int = ROUNDS) -> tuple[Model, DataFrame]:
    """The model and the exact counts (``token``, ``n``) of the one column of ``token_lists``."""
    table = stored(token_lists.mapInArrow(_token_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "token-counts")
    frequent, occurrences = _frequent(table)
    first = np.lexsort((frequent, -occurrences))[:OWN_CLASSES]
    own = frequent[first]
    in_cell = np.zeros((2, CLASSES * GROUPS))
    cell = F.col("token").bitwiseAND(CLASSES * GROUPS - 1)
    for r in table.where(~F.col("token").isin(own.tolist())).groupBy(cell).agg(F.sum("n"), F.count("n")).collect():
        in_cell[:, r[0]] = r[1], r[2]
    in_cell[0, : len(own)], in_cell[1, : len(own)] = occurrences[first], 1
    total, distinct = map(int, in_cell.sum(1))
    per_cell = in_cell[0].reshape(GROUPS, CLASSES)
    model = Model(Counts(total, distinct, frequent, occurrences, own, *in_cell),
                  Softmax.untrained(CLASS_BITS, per_cell.sum(0, keepdims=True)),
                  Softmax.untrained(int(np.clip(distinct.bit_length() - 3, *GROUP_BITS)), per_cell[:, OWN_CLASSES:].T))
    observed = _summed(token_lists, model, False)
    for turn in range(rounds):
        expected = _summed(token_lists, model, True) if turn else [None, None]
        model = Model(model.counts, *[m.moved(o, e) for m, o, e in zip(model[1:], observed, expected, strict=True)])
    return model, table


def train(texts: DataFrame, rounds: int = ROUNDS) -> tuple[Model, DataFrame]:
    """The model and the exact token counts of the one binary column of ``texts``."""
    named = texts.toDF("text").withColumn("id", F.lit(0))
    return train_on_tokens(tokenised(named, "id").select("tokens"), rounds)


def _scored(shared: Broadcast):
    schema = pa.schema([("id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("known_log", pa.float64()),
                        ("model_log", pa.float64()), ("rare", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _received(shared)
        counts = model.counts
        within = np.log10(counts.cell_tokens + counts.cell_distinct + 1)
        for batch in batches:
            ids, sizes = _numbers(batch.column(1))
            if not len(sizes):
                continue
            spot = np.minimum(np.searchsorted(counts.frequent, ids), max(len(counts.frequent) - 1, 0))
            common = counts.frequent[spot] == ids if len(counts.frequent) else np.zeros(len(ids), bool)
            logs = np.zeros(len(ids))
            logs[common] = np.log10(counts.counts[spot[common]] + 1)
            chance = np.zeros(len(ids))
            for which, places, *part in _parts(model, ids, sizes):
                chance[places] += model[1 + which].log_chance(*part)
            chance = chance / np.log(10) - within[counts.cells(ids)]
            starts = np.cumsum(sizes) - sizes
            rare = np.concatenate([[0], np.cumsum(~common)])
            offsets = pa.array(np.append(rare[starts], rare[-1]).astype(np.int32))
            yield arrow_batch(schema, [batch.column(0), sizes, np.add.reduceat(common.astype(np.int64), starts),
                                       np.add.reduceat(logs, starts), np.add.reduceat(chance, starts),
                                       pa.ListArray.from_arrays(offsets, pa.array(ids[~common]))])
    return run


SCORED = "id long, n_tokens long, n_known long, known_log double, model_log double, rare array<long>"


def score_tokens(token_lists: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """The result of ``score_texts`` for texts that are ``tokenised``."""
    shared = _sent(token_lists.sparkSession, model)
    rows = stored(token_lists.select("id", "tokens").mapInArrow(_scored(shared), SCORED)
                  .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (rows.select("row", F.explode("rare").alias("token")).join(counts, "token").groupBy("row")
            .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count(F.lit(1)).alias("rare_known")))
    known_log = F.col("known_log") + F.coalesce("rare_log", F.lit(0.0))
    each = float(np.log10(model.counts.total + model.counts.distinct + 1))
    return rows.drop("rare").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (known_log - F.col("n_tokens") * each).alias("base_score"), (known_log + F.col("model_log")).alias("score"))


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every text.

    ``score`` is the model's log10 probability of the text. ``base_score`` is that of independent
    tokens with add-one counts, and ``n_known`` says how many tokens the training texts hold. A
    null text is an empty one, with its end token alone. Each row is scored by itself, also if its
    id is null or repeated. Only the two named columns are read.
    """
    return score_tokens(tokenised(docs, doc_id, text), model, counts)


def document_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents from a model of six sevenths of them."""
    token_lists = tokenised(read_documents(spark, source_dir))

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2

    model, counts = train_on_tokens(token_lists.where(~held_out("id")).select("tokens"))
    return score_tokens(token_lists, model, counts).withColumnRenamed("id", "doc_id").withColumns(
        {"held_out": held_out("doc_id"), "train_tokens": F.lit(model.counts.total).cast("long")})
