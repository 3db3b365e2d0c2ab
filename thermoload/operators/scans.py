"""Running aggregates along an ordered key, split into bounded chunks.

A running aggregate over one partition key sorts the whole key in one task,
so a key holding a large share of the rows would stall a stage.  Here the
ordering column is cut into fixed-size chunks: each chunk is scanned in its
own window partition, chunk totals form a small table whose prefix is taken
per key, and the two are combined with a join on (key, chunk) that reuses
the window's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 4096


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    output: str = "prior_max",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Greatest ``value`` among rows of the same key with a smaller ``order``.

    ``order`` is an integer column (such as a line number).  Rows with an equal
    ``order`` are not "before" each other.  NULL values are ignored; the
    result is NULL when no earlier row has a value.
    """
    chunk = F.floor(F.col(order) / F.lit(chunk_rows)).alias("__chunk")
    base = df.withColumn("__chunk", chunk)
    within = Window.partitionBy(*keys, "__chunk").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn("__within", F.max(value).over(within))
    totals = base.groupBy(*keys, "__chunk").agg(F.max(value).alias("__chunk_max"))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "__chunk", F.max("__chunk_max").over(before).alias("__carry"))
    out = rows.join(carry, [*keys, "__chunk"], "left")
    return out.withColumn(output, F.greatest("__within", "__carry")).drop("__chunk", "__within", "__carry")
