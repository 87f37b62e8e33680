"""Column expressions that conform dirty feed values; all run JVM-side."""

from cardledger.functions.conform import (
    WHITESPACE,
    amount_text,
    amount_value,
    blank_to_null,
    city_case,
    clean_text,
    code_upper,
    nfc,
    strip_whitespace,
)
