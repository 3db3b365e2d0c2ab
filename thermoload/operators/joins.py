"""Joins against lookup tables, broadcasting only sides of a checked size.

A lookup side is broadcast only after counting it against a row bound; a
larger side falls back to a shuffled sort-merge join, where adaptive query
execution can still split skewed keys.  The counted side is cached first so
the check does not scan its input a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default row bound for broadcasting a lookup table.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Lookup tables cached by maybe_broadcast and not yet released.
_CACHED: list[DataFrame] = []


def release_cached() -> None:
    """Drop the cached copies of lookup tables (results stay correct; they are recomputed if needed)."""
    while _CACHED:
        _CACHED.pop().unpersist()


def bounded_count(df: DataFrame, max_rows: int) -> int:
    """Count rows, stopping after ``max_rows + 1``."""
    return df.limit(max_rows + 1).count()


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The table is persisted before counting, so the join that follows reads
    the cached rows instead of recomputing them.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    _CACHED.append(cached)
    if bounded_count(cached, max_rows) <= max_rows:
        return F.broadcast(cached)
    return cached


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Equality of column pairs in which NULL matches NULL."""
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on same-named ``keys``; keys appear once.

    With ``null_safe`` a missing key matches a missing key, as the lookups of
    the load model require.  The lookup is broadcast only when it fits the
    row bound.
    """
    if not null_safe:
        return df.join(maybe_broadcast(lookup, max_broadcast_rows), list(keys), how)
    renamed = lookup
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__lookup_{k}")
    renamed = maybe_broadcast(renamed, max_broadcast_rows)
    cond = null_safe_condition(df, renamed, [(k, f"__lookup_{k}") for k in keys])
    out = df.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return out
    return out.drop(*[f"__lookup_{k}" for k in keys])
