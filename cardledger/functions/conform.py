"""Conforming expressions shared by staging, dimensions and the SQL checks.

Every function takes and returns a ``Column`` and stays inside Spark's expression engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when a value must lose all of it: ASCII controls
# tab, line feed, vertical tab, form feed, carriage return, and every Unicode space
# separator (plain space, no-break space, thin spaces and the like).
WHITESPACE = r"[\t\n\x0B\f\r\p{Z}]"

# An amount after white space is removed and ',' is read as the decimal point:
# 1 to 16 integer digits, optionally a point and one or two decimals.
AMOUNT_PATTERN = r"^[0-9]{1,16}(\.[0-9]{1,2})?$"

# An amount that is valid as delivered, but for a decimal comma.
PLAIN_AMOUNT_PATTERN = r"\A[0-9]{1,16}([.,][0-9]{1,2})?\z"

CARD_PATTERN = r"^[0-9]{16}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove every white-space character, wherever it stands."""
    return F.regexp_replace(_col(c), WHITESPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def nfc(c: Column | str) -> Column:
    """Unicode canonical composition (NFC), through the ICU library bundled with Spark."""
    c = _col(c)
    return F.when(c.isNotNull(), F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)))


def clean_text(c: Column | str) -> Column:
    """Trimmed, NFC text; empty becomes NULL. Case is kept."""
    return blank_to_null(F.trim(nfc(c)))


def city_case(c: Column | str) -> Column:
    """First letter upper case, the rest lower case (not per word)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def code_upper(c: Column | str) -> Column:
    """A code compared without case or surrounding spaces."""
    return F.upper(F.trim(_col(c)))


def is_plain_card(c: Column) -> Column:
    """Whether a card number is surely 16 digits, told without a pattern: a number of 16 digits in 16
    bytes leaves no room for anything else. Numbers that start with 0 are not told this way."""
    return (F.octet_length(c) == 16) & (c.try_cast("long") >= 10**15)


def amount_text(c: Column | str) -> Column:
    """The amount text with white space removed and a decimal comma read as a point."""
    return F.replace(strip_whitespace(c), F.lit(","), F.lit("."))


def amount_value(c: Column | str) -> tuple[Column, Column]:
    """``(value, valid)`` for an amount written as text; invalid or NULL gives a NULL value.

    ``valid`` is never NULL. The value is exact, as ``decimal(18,2)``.
    """
    text = amount_text(c)
    valid = F.coalesce(text.rlike(AMOUNT_PATTERN), F.lit(False))
    return F.when(valid, text.cast("decimal(18,2)")), valid
