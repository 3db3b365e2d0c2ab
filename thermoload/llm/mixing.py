"""Mix the sources of a corpus to target weights.

Entropy balancing: every document gets a rate (its expected number of
copies) that departs as little as possible, in relative entropy, from one
copy each, while every source yields its target number of words and keeps
its mean document length.  The dual of that problem is convex; Newton steps
solve it from sums per source.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.llm.words import word_count
from thermoload.storage import read_table, work_root

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
# Roundings tried per source; the one whose words come nearest to the target is used.
ROUNDINGS = 16
# Documents of one source and size are ranked in this many parts, so that many equal copies do not meet in one task.
RANK_PARTS = 256
# The table of sources goes to every task up to this size; beyond it, each source's documents meet it in parts.
BROADCAST_BYTES = 16_000_000
SOURCE_PARTS = 64


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share all words among the sources by weight, none above ``max_copies`` times its own.

    ``sources`` has one row per source: ``source`` (may be null) and ``source_size``.
    Weights repeat over the sources in code-point order, null last.  Raising
    every uncapped source to a common level per unit of weight is what
    repeated resharing of the excess ends in.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)).withColumn(
        "cap", max_copies * F.col("source_size").cast("double")
    )
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    # The first source that its level does not fill to the brim sets the level; later ones would set a lower one.
    leveled = ranked.withColumn("level", level).withColumn("open", F.col("level") <= F.col("cap") / F.col("weight"))
    final = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.col("weight") * F.coalesce(final, F.lit(0.0)))
    return leveled.select("source", "source_size", target.alias("target"))


def _rate(a: Column, b: Column, x: Column, most: int) -> Column:
    """Exponentially tilted rate between 0 and ``most``; 1 where the tilt is 0."""
    return most / (1 + F.exp(math.log(most - 1) - a - b * x))


def balance(cells: DataFrame, targets: DataFrame, most: int = MAX_COPIES, steps: int = 60) -> DataFrame:
    """Tilt of every source: columns ``source_key``, ``a``, ``b``, ``mean_size``, ``full``.

    ``cells`` counts documents per ``source_key`` and ``size``.  A source whose
    target is all it may give is ``full`` and needs no tilt.
    """
    state = (
        cells.groupBy("source_key")
        .agg(F.sum("n").alias("docs"), (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"))
        .join(targets, "source_key")
        .select(
            "source_key", "docs", "mean_size", "target",
            (F.col("target") >= most * F.col("source_size") * (1 - 1e-12)).alias("full"),
            F.lit(0.0).alias("a"), F.lit(0.0).alias("b"),
        )
        .checkpoint()
    )
    for _ in range(steps):
        x = F.col("size") / F.col("mean_size")
        w = _rate(F.col("a"), F.col("b"), x, most)
        slope = w * (1 - w / most) * F.col("n")
        share = F.col("target") / F.col("mean_size")
        sums = (
            cells.join(state.where("not full and mean_size > 0"), "source_key")
            .groupBy("source_key", "docs", "mean_size", "target", "full", "a", "b")
            .agg(
                F.sum(F.col("n") * w).alias("g0"), F.sum(F.col("n") * w * x).alias("g1"),
                F.sum(slope).alias("h00"), F.sum(slope * x).alias("h01"), F.sum(slope * x * x).alias("h11"),
            )
            .withColumns({"g0": share - F.col("g0"), "g1": share - F.col("g1")})
            # Sources whose documents are all of one size leave the second direction undetermined.
            .withColumns({"h00": F.col("h00") * (1 + 1e-9) + 1e-300, "h11": F.col("h11") * (1 + 1e-9) + 1e-300})
            .withColumn("det", F.col("h00") * F.col("h11") - F.col("h01") * F.col("h01"))
        )
        da = (F.col("h11") * F.col("g0") - F.col("h01") * F.col("g1")) / F.col("det")
        db = (F.col("h00") * F.col("g1") - F.col("h01") * F.col("g0")) / F.col("det")
        # Long steps are cut so that a flat end of the curve cannot throw the tilt away.
        cut = F.least(F.lit(1.0), 2 / F.greatest(F.abs(da), F.abs(db), F.lit(1e-300)))
        moved = sums.select(
            "source_key", "docs", "mean_size", "target", "full",
            (F.col("a") + da * cut).alias("a"), (F.col("b") + db * cut).alias("b"),
            (F.abs("g1") / share).alias("error"),
        ).checkpoint()
        worst = moved.agg(F.max("error")).first()[0]
        state = moved.drop("error").unionByName(state.where("full or mean_size <= 0"))
        if worst is None or worst < 1e-9:
            break
    return state.select("source_key", "a", "b", "mean_size", "full")


def _with_source(docs: DataFrame, sources: DataFrame, small: bool) -> DataFrame:
    """Join documents (``source_key``, ``row``) with a table of one row per source; a hot source fills no single task."""
    if small:
        return docs.join(F.broadcast(sources), "source_key")
    part = F.pmod(F.xxhash64("row"), F.lit(SOURCE_PARTS)).cast("int")
    repeated = sources.withColumn("source_part", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))))
    return docs.withColumn("source_part", part).join(repeated, ["source_key", "source_part"]).drop("source_part")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per row of ``docs`` (``doc_id``, ``source``, ``text``):
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    the source should give), ``rate``, ``copies`` and ``taken`` (words taken,
    repeats counted).  A null text has size 0, a null source is a source of
    its own, repeated rows count each, and an empty table gives no rows.
    Equal inputs give equal mixes.
    """
    work_root(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(RANK_PARTS)).alias("part")
    sized = docs.select("doc_id", "source", key, word_count(F.col("text")).alias("size"), part).checkpoint()
    parts = sized.groupBy("source_key", "source", "size", "part").agg(F.count("*").alias("n")).checkpoint()
    cells = parts.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    sources = parts.groupBy("source_key", "source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = sources.select("source_key", "source").join(
        source_targets(sources.select("source", "source_size"), weights, max_copies).withColumnRenamed("source", "s"),
        F.col("source").eqNullSafe(F.col("s")),
    ).select("source_key", "source_size", "target").checkpoint()
    small = (targets.agg(F.sum(F.octet_length("source_key") + 64)).first()[0] or 0) <= BROADCAST_BYTES
    tilt = balance(cells, targets, max_copies)

    # Copies follow the running sum of rates along each source's documents in order of size: where the
    # sum passes a whole number, a copy is taken. Neighbours are of like size, so words stay near the target.
    rate = F.when(F.col("full"), F.lit(float(max_copies))).when(F.col("mean_size") <= 0, F.lit(0.0)).otherwise(
        _rate(F.col("a"), F.col("b"), F.col("size") / F.col("mean_size"), max_copies)
    )
    rated = cells.join(tilt, "source_key").select("source_key", "size", "n", rate.alias("rate"))
    along = Window.partitionBy("source_key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    starts = rated.select(
        "source_key", "size", "rate",
        F.coalesce(F.sum(F.col("n") * F.col("rate")).over(along), F.lit(0.0)).alias("cell_start"),
    )
    within = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "source_key", "size", "part", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("before")
    ).join(starts, ["source_key", "size"])
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy("doc_id")) - 1
    placed = (
        sized.withColumn("rank", rank)
        .join(offsets, ["source_key", "size", "part"])
        .withColumn("at", F.col("cell_start") + (F.col("before") + F.col("rank")) * F.col("rate"))
        .select("doc_id", "source", "source_key", "size", "rate", "at", F.monotonically_increasing_id().alias("row"))
        .checkpoint()
    )

    def copies(shift: Column) -> Column:
        taken = F.floor(F.col("at") + F.col("rate") + shift) - F.floor(F.col("at") + shift)
        return F.least(taken, F.lit(max_copies)).cast("long")

    tries = [(i + 0.5) / ROUNDINGS for i in range(ROUNDINGS)]
    totals = placed.groupBy("source_key").agg(
        *[F.sum(copies(F.lit(u)) * F.col("size")).alias(f"t{i}") for i, u in enumerate(tries)]
    )
    best = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"t{i}") - F.col("target")).alias("gap"), F.lit(u).alias("shift")) for i, u in enumerate(tries)])
    )
    chosen = totals.join(targets, "source_key").select("source_key", "source_size", "target", best["shift"].alias("shift")).checkpoint()
    rounded = _with_source(placed, chosen, small).withColumn("copies", copies(F.col("shift")))

    # What still parts a source from its target is mended by one copy more or less of the document that fits best.
    steps = F.explode(F.array(F.lit(0), F.lit(1), F.lit(-1)))
    missing = F.col("target") - F.col("words")
    words = rounded.groupBy("source_key").agg(F.sum(F.col("copies") * F.col("size")).alias("words"))
    mends = (
        _with_source(rounded, words, small)
        .select("source_key", "row", "copies", "size", missing.alias("missing"), steps.alias("step"))
        .where((F.col("copies") + F.col("step")).between(0, max_copies))
        .groupBy("source_key")
        .agg(F.min(F.struct(F.abs(F.col("missing") - F.col("step") * F.col("size")), "row", "step")).alias("best"))
        .select("source_key", F.col("best.row").alias("mended"), F.col("best.step").alias("step"))
    )
    mended = F.col("copies") + F.when(F.col("row") == F.col("mended"), F.col("step")).otherwise(0)
    return (
        _with_source(rounded, mends, small)
        .withColumn("copies", mended)
        .select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when the sources of ``documents`` are mixed 5 : 2 : 1."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
