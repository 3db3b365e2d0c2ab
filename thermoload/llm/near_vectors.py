"""Near-duplicate embeddings from a neighbour graph refined by NN-descent.

Vectors that lie close around one of them form a ball, small enough that all
its members link with each other; one vector stands for it.  So a group of
copies costs no pairs, however large.  The neighbour graph over these
vectors starts from random hyperplane tables and is refined by comparing
neighbours of neighbours.  A list holds the nearest vectors and, beyond its
usual length, all within reach of a link, so it grows where it would
saturate.  An audit compares a sample with all vectors; while it misses links,
more tables and rounds follow.  Links are settled in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.llm.components import components
from thermoload.llm.vectors import is_finite, matrix
from thermoload.session import ship_package
from thermoload.storage import read_table, work_root

NEIGHBOURS = 8
TABLES = 6
BUCKET = 1_024
AUDIT = 256
RECALL = 0.995
MAX_ROUNDS = 6


def _unit(column, width: int) -> np.ndarray:
    values = matrix(column, width)
    # Scaling by the largest component first keeps the squares of very large and very small numbers finite.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def _bucketed(nodes: DataFrame, width: int, n: int, seed: int) -> DataFrame:
    """Add ``bucket`` and ``part``: vectors on the same side of random hyperplanes, at most about ``BUCKET`` together."""
    bits = max(0, math.ceil(math.log2(max(n, 1) / BUCKET)))
    planes = np.random.default_rng(seed).standard_normal((width, bits))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            side = _unit(batch.column("vector"), width) @ planes > 0
            yield batch.append_column("bucket", pa.array(side @ (1 << np.arange(bits, dtype=np.int64)), pa.int64()))

    placed = nodes.mapInArrow(place, nodes.schema.__class__(list(nodes.schema.fields)).add("bucket", "long"))
    parts = placed.groupBy("bucket").agg(F.ceil(F.count("*") / (2 * BUCKET)).alias("parts"))
    return placed.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("node", F.lit(seed)), F.col("parts"))).drop("parts")


def _balls(vectors: DataFrame, width: int, n: int, radius: float) -> DataFrame:
    """``node``, ``vector``, ``centre`` and ``angle`` to it: every vector with the ball it belongs to."""

    def gather(table: pa.Table) -> pa.Table:
        order = np.argsort(table["node"].to_numpy())
        ids, points = table["node"].to_numpy()[order], _unit(table["vector"], width)[order]
        near = _angles(points, points) <= radius
        centre = np.full(len(ids), -1)
        for i in range(len(ids)):
            if centre[i] < 0:
                centre[near[i] & (centre < 0)] = i
                centre[i] = i
        return pa.table({"node": pa.array(ids), "centre": pa.array(ids[centre])})

    nodes, member = vectors, vectors.select("node", F.col("node").alias("centre"))
    for seed in range(3):
        groups = _bucketed(nodes, width, n, seed).groupBy("bucket", "part")
        step = groups.applyInArrow(gather, "node long, centre long").select(F.col("node").alias("centre"), F.col("centre").alias("next"))
        member = member.join(step, "centre").select("node", F.col("next").alias("centre")).checkpoint()
        nodes = vectors.join(member.select(F.col("centre").alias("node")).distinct(), "node").checkpoint()
    centres = nodes.select(F.col("node").alias("centre"), F.col("vector").alias("middle"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _unit(batch.column("vector"), width), _unit(batch.column("middle"), width)
            angle = np.arccos(np.clip((a * b).sum(axis=1), -1, 1))
            # Centres moved in three steps; who is now too far from the last one stands alone.
            far = angle > radius
            ids, centre = batch.column("node").to_numpy(), batch.column("centre").to_numpy()
            angle[far | (ids == centre)] = 0.0
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("node"), "vector": batch.column("vector"),
                "centre": pa.array(np.where(far, ids, centre)), "angle": pa.array(angle),
            })

    joined = vectors.join(member, "node").join(centres, "centre").select("node", "vector", "centre", "middle")
    kind = vectors.schema["vector"].dataType.simpleString()
    return joined.mapInArrow(measure, f"node long, vector {kind}, centre long, angle double").checkpoint()


def _nearest(ids: np.ndarray, points: np.ndarray, radii: np.ndarray, reach: float) -> tuple[np.ndarray, ...]:
    """Edges from each point to its nearest others and to all within reach."""
    angle = _angles(points, points)
    np.fill_diagonal(angle, np.inf)
    keep = angle <= reach + radii[:, None] + radii[None, :]
    k = min(NEIGHBOURS, len(ids) - 1)
    if k > 0:
        keep[np.arange(len(ids))[:, None], np.argpartition(angle, k - 1, axis=1)[:, :k]] = True
    np.fill_diagonal(keep, False)
    a, b = np.nonzero(keep)
    return ids[a], ids[b], angle[a, b], angle[a, b] <= reach + radii[a] + radii[b]


def _edges(columns: tuple[np.ndarray, ...]) -> pa.Table:
    return pa.table(dict(zip(("a", "b", "angle", "link"), map(pa.array, columns))))


_EDGE = "a long, b long, angle double, link boolean"


def _shorten(edges: DataFrame) -> DataFrame:
    """Each node's nearest neighbours and all within reach."""
    order = Window.partitionBy("a").orderBy("angle", "b")
    return edges.distinct().withColumn("rank", F.row_number().over(order)).where(f"link or rank <= {NEIGHBOURS}").drop("rank")


def _tables(nodes: DataFrame, width: int, n: int, reach: float, seeds: range) -> DataFrame:
    def search(table: pa.Table) -> pa.Table:
        return _edges(_nearest(table["node"].to_numpy(), _unit(table["vector"], width), table["radius"].to_numpy(), reach))

    found = [_bucketed(nodes, width, n, seed).groupBy("bucket", "part").applyInArrow(search, _EDGE) for seed in seeds]
    edges = found[0]
    for more in found[1:]:
        edges = edges.union(more)
    return edges


def _descend(edges: DataFrame, nodes: DataFrame, width: int, n: int, reach: float) -> DataFrame:
    """Compare the neighbours of every node with each other."""
    both = edges.select("a", "b").union(edges.select("b", "a")).union(nodes.select("node", "node")).distinct()
    lists = both.join(nodes.withColumnRenamed("node", "b"), "b")
    blocks = max(1, n // BUCKET)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("a")
        owner, ids = table["a"].to_numpy(), table["b"].to_numpy()
        points, radii = _unit(table["vector"], width), table["radius"].to_numpy()
        cuts = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1, append=owner[-1] + 1))
        found = [_nearest(ids[lo:hi], points[lo:hi], radii[lo:hi], reach) for lo, hi in zip(cuts, cuts[1:])]
        return _edges(tuple(map(np.concatenate, zip(*found)))).group_by(["a", "b"]).aggregate(
            [("angle", "min"), ("link", "max")]
        ).rename_columns(["a", "b", "angle", "link"])

    block = F.pmod(F.xxhash64("a"), F.lit(blocks)).alias("block")
    return edges.union(lists.select("a", "b", "vector", "radius", block).groupBy("block").applyInArrow(compare, _EDGE))


def _missed(nodes: DataFrame, edges: DataFrame, width: int, reach: float) -> tuple[DataFrame, float]:
    """Links of a sample of nodes that the graph lacks, found by comparing it with all nodes; and the recall."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit(99)), "node").limit(AUDIT).toArrow()
    shared = nodes.sparkSession.sparkContext.broadcast((sample["node"].to_numpy(), _unit(sample["vector"], width), sample["radius"].to_numpy()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points, radii = shared.value
        for batch in batches:
            own = batch.column("node").to_numpy()
            angle = _angles(points, _unit(batch.column("vector"), width))
            close = (angle <= reach + radii[:, None] + batch.column("radius").to_numpy()) & (ids[:, None] != own)
            a, b = np.nonzero(close)
            yield pa.RecordBatch.from_pydict({"a": pa.array(ids[a]), "b": pa.array(own[b]), "angle": pa.array(angle[a, b]), "link": pa.array(np.ones(len(a), dtype=bool))})

    true = nodes.mapInArrow(compare, _EDGE).checkpoint()
    missed = true.join(edges.select("a", "b"), ["a", "b"], "left_anti")
    total = true.count()
    return missed, 1 - missed.count() / max(total, 1)


def link_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group what is linked.

    ``vectors`` has ``vec_id`` (long, unique) and ``vector``.  One row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` reachable) and ``kept`` (the one of its group with that
    id).  Null, empty and zero vectors and those with null or non-finite
    components link with nothing; shorter vectors are filled with zeros.  Rows
    that repeat an id share the result of one of them.
    """
    spark = vectors.sparkSession
    work_root(spark)
    ship_package(spark)
    whole = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    usable = vectors.where(whole & F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").alias("node")).agg(F.min("vector").alias("vector")).checkpoint()
    n, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    everyone = vectors.select("vec_id")
    if not n:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    reach = math.acos(min_cosine)
    members = _balls(usable, width, n, reach / 2 - 1e-7)
    balls = members.groupBy("centre").agg(F.max("angle").alias("radius"), F.count("*").alias("size"))
    nodes = usable.join(balls, F.col("node") == F.col("centre")).select("node", "vector", "radius").checkpoint()

    edges = _shorten(_tables(nodes, width, n, reach + 1e-7, range(10, 10 + TABLES))).checkpoint()
    for turn in range(MAX_ROUNDS):
        edges = _shorten(_descend(edges, nodes, width, n, reach + 1e-7)).checkpoint()
        missed, recall = _missed(nodes, edges, width, reach + 1e-7)
        if recall >= RECALL:
            break
        seeds = range(100 * (turn + 1), 100 * (turn + 1) + TABLES)
        edges = _shorten(edges.union(missed).union(_tables(nodes, width, n, reach + 1e-7, seeds))).checkpoint()

    # Balls within reach of each other are compared member by member, in tiles.
    pairs = edges.where("link").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    parts = balls.select("centre", F.ceil(F.col("size") / BUCKET).alias("parts"))
    pairs = pairs.join(parts.toDF("a", "a_parts"), "a").join(parts.toDF("b", "b_parts"), "b").checkpoint()
    spread = F.xxhash64("node")
    sides = []
    for side, other in (("a", "b"), ("b", "a")):
        own = members.withColumnRenamed("centre", side).join(pairs, side)
        sides.append(own.select(
            "a", "b", F.lit(side == "a").alias("first"), "node", "vector",
            F.pmod(spread, f"{side}_parts").alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"),
        ))
    tile = F.xxhash64("a", "b", "a_part", "b_part").alias("tile")
    rows = sides[0].unionByName(sides[1]).select(tile, "first", "node", "vector")
    blocks = max(1, n // BUCKET)

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("first", "ascending")])
        tiles, first, ids = table["tile"].to_numpy(), table["first"].to_numpy(), table["node"].to_numpy()
        points = _unit(table["vector"], width)
        cuts = np.flatnonzero(np.diff(tiles, prepend=tiles[0] ^ 1, append=tiles[-1] ^ 1))
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        for lo, hi in zip(cuts, cuts[1:]):
            mid = lo + int((~first[lo:hi]).sum())
            linked = points[lo:mid] @ points[mid:hi].T >= min_cosine
            if linked.any():
                # One row per vector: how many it links with, and one of them.
                for own, other, hits in ((ids[lo:mid], ids[mid:hi], linked), (ids[mid:hi], ids[lo:mid], linked.T)):
                    some = hits.any(axis=1)
                    found.append((own[some], other[hits.argmax(axis=1)[some]], hits.sum(axis=1)[some]))
        return pa.table(dict(zip(("node", "other", "n"), (pa.array(np.concatenate(x)) for x in zip(*found)))))

    met = rows.groupBy(F.pmod("tile", F.lit(blocks)).alias("block")).applyInArrow(count, "node long, other long, n long").checkpoint()
    inside = members.select("node", "centre")
    groups = components(inside.toDF("a", "b").union(met.select("node", "other")))
    outside = met.groupBy("node").agg(F.sum("n").alias("outside"))
    sizes = balls.select("centre", (F.col("size") - 1).alias("inside"))
    linked = inside.join(sizes, "centre").join(outside, "node", "left").join(groups, "node", "left").select(
        F.col("node").alias("vec_id"), (F.col("inside") + F.coalesce("outside", F.lit(0))).alias("n_links"), "root"
    )
    found = everyone.join(linked, "vec_id", "left").withColumn("component_id", F.coalesce("root", "vec_id"))
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` at a cosine of 0.9."""
    return link_vectors(read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
