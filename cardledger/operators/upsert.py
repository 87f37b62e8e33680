"""Type-1 dimension maintenance: changed rows replace stored ones by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str],
           deletes: DataFrame | None = None) -> DataFrame:
    """Rows of ``changes`` insert or overwrite ``stored`` rows with the same keys; keys listed in
    ``deletes`` are removed; every other stored row stays as it was. ``changes`` must hold one
    row per key (the newest version)."""
    keys = list(keys)
    kept = stored.join(changes.select(*keys), keys, "left_anti")
    if deletes is not None:
        kept = kept.join(deletes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*stored.columns))
