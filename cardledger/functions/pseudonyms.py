"""Keyed replacements that keep a value's form, as column expressions.

A number of fixed length is enciphered by a Feistel network over its two decimal halves, whose round
values come from SHA-256 of a secret. Enciphering is one-to-one, so replacements join like the originals
do, without a stored table of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8


def keyed(secret: Column, *parts: Column) -> Column:
    """A SHA-256 value in hexadecimal digits that only who knows the secret can compute."""
    return F.sha2(F.concat_ws("|", F.sha2(F.concat_ws("|", secret, *parts), 256), secret), 256)


def _number(digest: Column, below: int) -> Column:
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.lit(below))


def _halves(state: Column, kind: str, half: int, forward: bool) -> Column:
    """All rounds over a struct of ``left``, ``right`` and ``secret``, or back from their result."""
    def turn(acc: Column, i: Column) -> Column:
        source = acc["right"] if forward else acc["left"]
        mixed = _number(keyed(acc["secret"], F.lit(kind), i.cast("string"), source.cast("string")), half)
        new = (F.pmod(acc["left"] + mixed, F.lit(half)) if forward else F.pmod(acc["right"] - mixed, F.lit(half)))
        left, right = (source, new) if forward else (new, source)
        return F.struct(left.alias("left"), right.alias("right"), acc["secret"].alias("secret"))
    order = range(ROUNDS) if forward else reversed(range(ROUNDS))
    return F.aggregate(F.array(*map(F.lit, order)), state, turn)


def replaced_number(value: Column, digits: int, kind: str, secret: Column) -> Column:
    """Another number of ``digits`` digits (an even count, 36 at most) for the text ``value``.

    Different values get different numbers and none gets itself: the value is enciphered, moved on by one
    and deciphered. Each ``kind`` has replacements of its own. NULL stays NULL. Text of another form
    becomes a keyed hash, which no number equals.
    """
    size, half = digits // 2, 10 ** (digits // 2)

    def state(left: Column, right: Column, key: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"), key.alias("secret"))

    def moved(s: Column) -> Column:
        last = s["right"] == half - 1
        return state(F.when(last, F.pmod(s["left"] + 1, F.lit(half))).otherwise(s["left"]),
                     F.when(last, F.lit(0).cast("long")).otherwise(s["right"] + 1), s["secret"])

    start = state(F.substring(value, 1, size).cast("long"), F.substring(value, size + 1, size).cast("long"), secret)
    there = F.transform(F.array(_halves(start, kind, half, True)), moved)
    back = F.transform(there, lambda s: _halves(s, kind, half, False))[0]
    text = F.transform(F.array(back), lambda s: F.concat(*[F.lpad(s[c].cast("string"), size, "0") for c in ("left", "right")]))[0]
    return F.when(value.rlike(f"^[0-9]{{{digits}}}$"), text).otherwise(F.when(value.isNotNull(), keyed(secret, F.lit(kind), value)))


def replaced_id(value: Column, kind: str, secret: Column) -> Column:
    """Another positive number for an id from 1 to 10^18; NULL for any other id."""
    text = F.lpad((value - 1).cast("string"), 18, "0")
    return F.when(value.between(1, 10**18), replaced_number(text, 18, kind, secret).cast("long") + 1)


def invented_word(digest: Column, start: int) -> Column:
    """A capitalised word of three syllables chosen by the hexadecimal digits from ``start`` on."""
    consonants, vowels = "bdfgklmnprstvzhj", "aeiouaeiouaeioua"
    at = [F.substring(digest, start + i, 1) for i in range(6)]
    return F.initcap(F.concat(*[F.translate(c, "0123456789abcdef", vowels if i % 2 else consonants) for i, c in enumerate(at)]))
