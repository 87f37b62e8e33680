"""Validation with every failed check listed, and the split into kept and quarantined rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reasons_of(checks: Sequence[tuple[Column, str]]) -> Column:
    """The labels of the failed checks, in the given order; a NULL check counts as failed."""
    return F.array_remove(F.array(*[F.when(ok, F.lit("")).otherwise(F.lit(label)) for ok, label in checks]), "")


def quality_split(df: DataFrame, checks: Sequence[tuple[Column, str]],
                  column: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """``(good, rejects)``: rows passing every check, and the others with their reasons."""
    marked = df.withColumn(column, reasons_of(checks))
    return (marked.where(F.size(column) == 0).drop(column), marked.where(F.size(column) > 0))
