"""Top-k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets a group is spread over before its first top-k pass.
DEFAULT_SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``.

    Two passes: the top ``k`` of each (group, hash bucket) first, then the
    top ``k`` among those at most ``k * salt_buckets`` candidates per group.
    A group holding most of the rows is thus ranked by many tasks.  ``order``
    should be a total order for a deterministic result.
    """
    salt = F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("__salt", salt)
    first = Window.partitionBy(*keys, "__salt").orderBy(*order)
    candidates = salted.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k).drop("__r", "__salt")
    final = Window.partitionBy(*keys).orderBy(*order)
    return candidates.withColumn(rank, F.row_number().over(final).cast("int")).where(F.col(rank) <= k)
