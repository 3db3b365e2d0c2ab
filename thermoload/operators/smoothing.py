"""Exponentially weighted means along ordered series, computed in chunks.

For a series (rows of one key ordered by ``order``) let ``pos`` be the dense
rank of the order columns, so rows with equal order share a position.  The
weighted mean of ``x`` with decay ``d`` and validity ``m`` at row ``r`` is::

    y(r) = sum_j m_j x_j d^(pos_r - pos_j) / sum_j m_j d^(pos_r - pos_j),  pos_j <= pos_r

and NULL while no valid row has been seen.  Decay counts rows, not calendar
days; an invalid row ages the history but adds nothing.  With ``d = 1`` it is
the plain running mean.  It equals pandas
``ewm(alpha=1-d, adjust=True, ignore_na=False).mean()`` on a series without
ties.

Raw weights ``d^-pos`` overflow a double after 775 rows for ``d = 0.4``, so
the computation never forms them.  It is also built so that no series has
to be sorted in one task:

1. Rows are partitioned by (key, chunk), where ``chunk`` is a caller-given
   column that never decreases along the order (a calendar month, say), and
   split further into sub-chunks of at most ``SUB_CHUNK`` positions.  Within
   a sub-chunk, weights ``d^-(local position - 1)`` stay below about 1e25 and
   running sums come from one window.
2. Sub-chunk totals form a small table.  Their start offsets are a running
   count per key, and the history carried into each sub-chunk is a sum of
   totals weighted by ``d^(offset gap)``, evaluated block-wise: blocks of
   ``B = floor(100 ln 10 / -ln d)`` positions keep every factor between
   1e-100 and 1e100, and blocks older than the previous one weigh below
   1e-75 relative to any valid row and are dropped.
3. The carried sums are joined back on (key, chunk), which reuses the rows'
   partitioning, and each row divides its running sums, so only the
   (key, chunk) exchange moves full rows.

The rows with their running sums are checkpointed once (eagerly), since
both the totals and the final join read them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.arithmetic import nan_to_null
from thermoload.storage import work_root

# Positions per sub-chunk: keeps d^-63 <= 1e25 for d >= 0.4.
SUB_CHUNK = 64
# Block size when there is no decay (d = 1): every chunk is in block 0.
_NO_DECAY_BLOCK = 1 << 50


@dataclass(frozen=True)
class MeanSpec:
    """One weighted mean: output name, value, validity and decay."""

    name: str
    value: Column
    valid: Column
    decay: float
    weight_sum: str | None = None  # optional output: the denominator

    def block(self) -> int:
        if self.decay >= 1.0:
            return _NO_DECAY_BLOCK
        if not 0.0 < self.decay < 1.0:
            raise ValueError("decay must lie in (0, 1]")
        b = math.floor(100 * math.log(10) / -math.log(self.decay))
        if b <= SUB_CHUNK:
            raise ValueError("decay too strong for the sub-chunk size")
        return b


def block_size(decay: float) -> int:
    """Positions per rescaling block for a decay (251 for 0.40, 45,936 for 0.995)."""
    return MeanSpec("_", F.lit(0), F.lit(True), decay).block()


def series_means(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    specs: Sequence[MeanSpec] = (),
    position: str | None = "pos",
) -> DataFrame:
    """Add the weighted means of ``specs`` (and the series position) to ``df``.

    ``chunk`` must be non-NULL and non-decreasing along ``order`` within a
    key; it bounds how many rows one window partition holds.  Rows whose
    order columns are equal share a position and a value.
    """
    keys, order = list(keys), list(order)
    d = [float(s.decay) for s in specs]
    cols0 = df.columns

    # 1. Local positions and sub-chunks, then running sums within sub-chunks.
    rows = df.withColumn("__chunk", chunk)
    w_rank = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    rows = rows.withColumn("__local", F.dense_rank().over(w_rank))
    rows = rows.withColumn("__sub", F.floor((F.col("__local") - 1) / SUB_CHUNK))
    rows = rows.withColumn("__lpos", F.col("__local") - F.col("__sub") * SUB_CHUNK)
    weights = {}
    for i, s in enumerate(specs):
        weight = F.pow(F.lit(d[i]), -(F.col("__lpos") - 1))
        weights[f"__wt{i}"] = F.when(s.valid, weight).otherwise(F.lit(0.0))
        weights[f"__wx{i}"] = F.when(s.valid, weight * s.value.cast("double"))
    w_run = (
        Window.partitionBy(*keys, "__chunk", "__sub").orderBy(*order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = [f"__run{part}{i}" for i in range(len(specs)) for part in "aw"]
    sums = {c: F.sum(c.replace("__runa", "__wx").replace("__runw", "__wt")).over(w_run) for c in running}
    rows = (rows.withColumns(weights).withColumns(sums) if specs else rows).select(*cols0, "__chunk", "__sub", "__lpos", *running)
    # The rows feed both the sub-chunk totals and the final join; a reliable
    # checkpoint (in the session's checkpoint folder) computes them once and
    # keeps their (key, chunk) partitioning for the join.  It is not compressed,
    # so it holds the running sums only, not what they were made of.
    work_root(df.sparkSession)
    rows = rows.checkpoint(eager=True)

    # 2. Sub-chunk totals, the running sums at the last position (same partitioning, no exchange), and carried history.
    ends = rows.groupBy(*keys, "__chunk", "__sub").agg(F.max(F.struct("__lpos", *running)).alias("__end"))
    totals = ends.select(*keys, "__chunk", "__sub", "__end.*").withColumnRenamed("__lpos", "__n")
    w_prev = Window.partitionBy(*keys).orderBy("__chunk", "__sub").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__offset", F.coalesce(F.sum("__n").over(w_prev), F.lit(0)))
    carried = [*keys, "__chunk", "__sub", "__offset"]
    # Specs with the same block size share their block column, so their
    # windows below have one specification and run as one operator.
    blocks = {f"__beta{s.block()}": F.floor(F.col("__offset") / s.block()) for s in specs}
    carries, lasts, before = {}, {}, {}
    for i, s in enumerate(specs):
        B = s.block()
        dd = F.lit(d[i])
        beta_col = f"__beta{B}"
        for part in ("a", "w"):
            tot = F.coalesce(F.col(f"__run{part}{i}"), F.lit(0.0))
            same = F.pow(dd, F.col(beta_col) * B - F.col("__offset")) * tot
            prev = F.pow(dd, (F.col(beta_col) + 1) * B - F.col("__offset")) * tot
            w_same = (
                Window.partitionBy(*keys, beta_col).orderBy("__chunk", "__sub")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            w_block = Window.partitionBy(*keys).orderBy(beta_col).rangeBetween(-1, -1)
            s1 = F.coalesce(F.sum(same).over(w_same), F.lit(0.0))
            s2 = F.coalesce(F.sum(prev).over(w_block), F.lit(0.0))
            carries[f"__carry{part}{i}"] = F.pow(dd, F.col("__offset") - F.col(beta_col) * B) * (s1 + s2)
        lasts[f"__last{i}"] = F.when(
            F.col(f"__runw{i}") > 0,
            (F.col(f"__runa{i}") + F.col(f"__carrya{i}")) / (F.col(f"__runw{i}") + F.col(f"__carryw{i}")),
        )
        before[f"__lastin{i}"] = F.last(f"__last{i}", ignorenulls=True).over(w_prev)
        carried += [f"__carrya{i}", f"__carryw{i}", f"__lastin{i}"]
    if specs:
        totals = totals.withColumns(blocks).withColumns(carries).withColumns(lasts).withColumns(before)

    # 3. Pack the carried values per (key, chunk) so the join reuses the rows'
    # partitioning, then finish each row.
    packed = totals.select(*carried).groupBy(*keys, "__chunk").agg(
        F.array_sort(F.collect_list(F.struct(*[c for c in carried if c not in keys and c != "__chunk"]))).alias(
            "__carry"
        )
    )
    out = rows.join(packed, [*keys, "__chunk"], "inner")
    out = out.withColumn("__c", F.element_at("__carry", (F.col("__sub") + 1).cast("int")))
    result = [F.col(c) for c in cols0]
    if position:
        result.append((F.col("__c.__offset") + F.col("__lpos")).cast("long").alias(position))
    for i, s in enumerate(specs):
        A, W = F.col(f"__runa{i}"), F.col(f"__runw{i}")
        KA, KW, Lin = F.col(f"__c.__carrya{i}"), F.col(f"__c.__carryw{i}"), F.col(f"__c.__lastin{i}")
        value = F.when(W > 0, (A + KA) / (W + KW)).otherwise(Lin)
        result.append(value.alias(s.name))
        if s.weight_sum:
            result.append((W + KW).alias(s.weight_sum))
    return out.select(*result)


def month_chunk(date: Column | str) -> Column:
    """Chunk key for daily series: the calendar month of a date, as one integer."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d) * 12 + F.month(d) - 1


def decay_weights(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                  decays: dict[str, float]) -> DataFrame:
    """Series position and the natural log of each weight ``d^-pos``.

    The log form, ``pos * ln(1/d)``, never overflows.
    """
    out = series_means(df, keys, order, chunk, [], position="pos")
    for name, d in decays.items():
        out = out.withColumn(name, F.col("pos") * F.lit(-math.log(d)))
    return out


def ewma(df: DataFrame, value: str, keys: Sequence[str], order: Sequence[str], decay: float,
         chunk: Column, output: str | None = None, valid: Column | None = None) -> DataFrame:
    """Exponentially weighted mean of ``value`` that tolerates gaps and any length.

    A row counts when ``valid`` holds (default: the value is present).
    """
    v = F.col(value)
    spec = MeanSpec(output or f"{value}_ewma", v, valid if valid is not None else v.isNotNull(), decay)
    return series_means(df, keys, order, chunk, [spec], position=None)


def cumulative_weighted_mean(df: DataFrame, value: str, weight: str, keys: Sequence[str], order: Sequence[str],
                             chunk: Column, output: str = "weighted_mean", weight_sum: str | None = None) -> DataFrame:
    """Running sum(w*x) / sum(w) from the first row to the current one, for weights taken from the data.

    A row counts when its value is present and its weight is positive; other
    rows keep the mean so far, NULL while no row has counted.  The sums run in
    chunks like all means here: both are means over the same rows, so their
    ratio is the weighted mean.  ``weight_sum`` names an optional column for
    sum(w), 0 while no row has counted.
    """
    x, w = nan_to_null(F.col(value)), nan_to_null(F.col(weight))
    counts = x.isNotNull() & (w > 0)
    specs = [MeanSpec("__mean_wx", w * x, counts, 1.0), MeanSpec("__mean_w", w, counts, 1.0, weight_sum="__rows")]
    out = series_means(df, keys, order, chunk, specs, position=None)
    out = out.withColumn(output, F.col("__mean_wx") / F.col("__mean_w"))
    if weight_sum:
        out = out.withColumn(weight_sum, F.coalesce(F.col("__mean_w") * F.col("__rows"), F.lit(0.0)))
    return out.drop("__mean_wx", "__mean_w", "__rows")
