"""Exact search for the vectors with the highest inner products.

Queries and data share one cover tree.  A node has a centre and a covering
radius; its children are centres picked farthest-first from a sample of its
vectors, the first one being its own centre again, so levels are nested.  Nodes
split until they hold few vectors, so the tree grows with the data.  The search
descends query nodes and data nodes together: a pair is followed only if centres
and radii allow a score as high as the worst k-th score that the node's queries
are sure of.  Every query leaf searches its most promising data leaf first,
which raises that score before the rest is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.llm.vectors import is_finite, matrix
from thermoload.session import ship_package
from thermoload.storage import read_table, stored, work_root

# Vectors that give every query its first k scores.
KNOWN = 2_048
# Vectors that a node's children are chosen from.
SAMPLE = 512
# A node has up to 2**CHILD_BITS children, about one for each leaf it could fill; their numbers follow from its own.
CHILD_BITS = 5
MAX_LEVELS = 11
LEAF_ROWS = 4_096
TILE_ROWS = 4_096

ROW = "vec_id long, vector array<long>, query boolean, worst double, node long, gap double"


def _pivots(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` points in farthest-first order: any first part covers all points best for its size, within a factor of two."""
    chosen = [0]
    gap = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < min(n, len(points)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; beyond 2**53 in exact arithmetic, cut to the range of a long."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Positions of each row's ``k`` best candidates, ties to smaller ids."""
    for row in scores:
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            at = np.flatnonzero(row >= least)
        else:
            at = np.arange(len(row))
        yield at[np.lexsort((ids[at], -row[at]))][:k]


def _nodes(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Size, covering radii and worst sure score of each node, beside its ``centre``.

    ``above`` is the parent's size: a node is ``open`` to a split if it is
    large, not all one point, and the last split took something away.
    """
    asked = F.col("query")
    found = rows.groupBy("node").agg(
        F.count("*").alias("n"), F.max("gap").alias("radius"), F.count(F.when(asked, 1)).alias("n_queries"),
        F.max(F.when(asked, F.col("gap"))).alias("query_radius"), F.min("worst").alias("worst"),
    )
    open_ = (F.col("n") > 2 * LEAF_ROWS) & (F.col("radius") > 0) & (F.col("n") < F.col("above"))
    return stored(found.join(centres, "node").withColumn("open", open_).drop("above"))


def _split(rows: DataFrame, nodes: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """One level more: rows under their nearest child, and the new level's nodes."""
    first_child = F.shiftleft("node", CHILD_BITS)
    opened = nodes.where("open").select("node", "centre", "n", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("parts"))
    spread = F.xxhash64("vec_id")
    leaf_rows = LEAF_ROWS

    def pick(sample: pa.Table, parent: pa.Table) -> pa.Table:
        points = np.concatenate([matrix(parent["centre"], width), matrix(sample["vector"], width)])
        node, size = parent["parent"][0].as_py(), parent["n"][0].as_py()
        chosen = _pivots(points, min(2**CHILD_BITS, max(2, size // leaf_rows)))
        return pa.table({
            "parent": pa.array([node] * len(chosen), pa.int64()), "child": (node << CHILD_BITS) + np.arange(len(chosen)),
            "centre": pa.array(list(chosen), pa.list_(pa.float64())), "above": pa.array([size] * len(chosen), pa.int64()),
        })

    order = Window.partitionBy("node").orderBy("order", "vec_id")
    sample = (
        rows.join(opened.select("node"), "node", "left_semi").select("node", "vec_id", "vector", spread.alias("order"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE).select("node", "vector")
    )
    children = stored(
        sample.groupBy("node").cogroup(opened.select(F.col("node").alias("parent"), "centre", "n").groupBy("parent"))
        .applyInArrow(pick, "parent long, child long, centre array<double>, above long")
    )

    def place(members: pa.Table, below: pa.Table) -> pa.Table:
        if not members.num_rows:
            return members.select(["vec_id", "vector", "query", "worst", "node", "gap"])
        points, centres = matrix(members["vector"], width, np.int64).astype(np.float64), matrix(below["centre"], width)
        gaps = np.stack([np.linalg.norm(points - c, axis=1) for c in centres], axis=1)
        nearest = gaps.argmin(axis=1)
        kept = members.select(["vec_id", "vector", "query", "worst"])
        return kept.append_column("node", pa.array(below["child"].to_numpy()[nearest])).append_column("gap", pa.array(gaps.min(axis=1)))

    parts = opened.select("node", "parts")
    members = rows.join(parts, "node").withColumn("part", F.pmod(spread, "parts").cast("int")).drop("parts")
    below = children.join(parts.withColumnRenamed("node", "parent"), "parent").select(
        "parent", "child", "centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("parent_part")
    )
    moved = members.groupBy("node", "part").cogroup(below.groupBy("parent", "parent_part")).applyInArrow(place, ROW)
    stayed = rows.join(parts, "node", "left_anti").withColumn("node", first_child).select(*moved.columns)
    centres = children.select(F.col("child").alias("node"), "centre", "above").union(
        nodes.where("not open").select(first_child, "centre", F.lit(0).cast("long"))
    )
    rows = stored(moved.union(stayed))
    return rows, _nodes(rows, centres)


def _norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def _descend(levels: list[DataFrame]) -> DataFrame:
    """Pairs of leaves, query side ``q`` and data side ``d``, that may hold a result, with the highest score possible."""
    pairs = levels[0].where("n_queries > 0").select(F.col("node").alias("q"), F.col("node").alias("d"), F.lit(float("inf")).alias("most"))
    for nodes in levels[1:]:
        parent = F.shiftright("node", CHILD_BITS)
        asking = nodes.where("n_queries > 0").select(
            parent.alias("q"), F.col("node").alias("q_child"), F.col("centre").alias("a"), _norm("centre").alias("a_norm"),
            F.col("query_radius").alias("a_radius"), "worst",
        )
        data = nodes.select(
            parent.alias("d"), F.col("node").alias("d_child"), F.col("centre").alias("b"), _norm("centre").alias("b_norm"),
            F.col("radius").alias("b_radius"),
        )
        product = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
        around = F.expr("a_radius * b_norm + b_radius * a_norm + a_radius * b_radius")
        # Far above the rounding errors of centres, radii and product.
        slack = F.expr("1e-9 * (a_norm + a_radius) * (b_norm + b_radius) + 1e-6")
        pairs = (
            pairs.drop("most").join(asking, "q").join(data, "d").withColumn("most", product + around + slack)
            .where("most >= worst").select(F.col("q_child").alias("q"), F.col("d_child").alias("d"), "most")
        )
    return stored(pairs)


def _search(rows: DataFrame, leaves: DataFrame, pairs: DataFrame, width: int, k: int) -> DataFrame:
    """Best scores in each tile of a data leaf's vectors and the queries that must see them."""
    asked = leaves.select(F.col("node").alias("q"), "n_queries")
    held = leaves.select(F.col("node").alias("d"), "n")
    tiles = pairs.join(asked, "q").groupBy("d").agg(F.sum("n_queries").alias("asked")).join(held, "d").select(
        "d", F.ceil(F.col("asked") / TILE_ROWS).cast("int").alias("query_parts"), F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("data_parts")
    )
    spread = F.xxhash64("vec_id")
    data = rows.select("vec_id", "vector", F.col("node").alias("d")).join(tiles, "d").select(
        "vec_id", "vector", "d", F.pmod(spread, "data_parts").cast("int").alias("data_part"),
        F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("query_part"),
    )
    queries = rows.where("query").select("vec_id", "vector", F.col("node").alias("q")).join(pairs.join(tiles, "d"), "q").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), "d", F.pmod(spread, "query_parts").cast("int").alias("query_part"),
        F.explode(F.sequence(F.lit(0), F.col("data_parts") - 1)).alias("data_part"),
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            points, ids = matrix(left["vector"], width, np.int64), left["vec_id"].to_numpy()
            asked, asked_ids = matrix(right["asked"], width, np.int64), right["query_id"].to_numpy()
            for lo in range(0, len(asked), 256):
                scores = _products(asked[lo : lo + 256], points)
                # One candidate more than asked for makes up for the query itself.
                for i, at in enumerate(_best(scores, ids, k + 1), start=lo):
                    at = at[ids[at] != asked_ids[i]][:k]
                    found["query_id"].append(np.full(len(at), asked_ids[i]))
                    found["vec_id"].append(ids[at])
                    found["score"].append(scores[i - lo, at])
        return pa.table({c: pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *x])) for c, x in found.items()})

    tile = ["d", "query_part", "data_part"]
    return data.groupBy(*tile).cogroup(queries.groupBy(*tile)).applyInArrow(search, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long).  Rows with
    a null id or vector or a null component take no part; rows that repeat an
    id count once (the smallest vector); missing trailing components count as
    zero.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties
    to smaller ids; fewer rows where there are fewer candidates.
    """
    spark = vectors.sparkSession
    work_root(spark)
    ship_package(spark)
    whole = F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    asks = F.coalesce(is_query, F.lit(False))
    rows = stored(vectors.where(whole).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("query", asks))
    n_queries, width = rows.agg(F.count(F.when(F.col("query"), 1)), F.max(F.size("vector"))).first()
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(KNOWN).toArrow()
    known, known_ids = matrix(sample["vector"], width, np.int64), sample["vec_id"].to_numpy()
    root = known[0].astype(np.float64)
    shared = spark.sparkContext.broadcast((known, known_ids))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_ids = shared.value
        for batch in batches:
            points, ids = matrix(batch.column("vector"), width, np.int64), batch.column("vec_id").to_numpy()
            worst = [None] * len(ids)
            for i in np.flatnonzero(batch.column("query").to_numpy(zero_copy_only=False)):
                scores = _products(points[i : i + 1], known)[0][known_ids != ids[i]]
                worst[i] = float(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else -np.inf
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "query": batch.column("query"),
                "worst": pa.array(worst, pa.float64()), "node": pa.array(np.ones(len(ids), dtype=np.int64)),
                "gap": pa.array(np.linalg.norm(points - root, axis=1)),
            })

    rows = stored(rows.mapInArrow(start, ROW))
    top = spark.createDataFrame([(1, root.tolist(), 2**62)], "node long, centre array<double>, above long")
    levels = [_nodes(rows, top)]
    while len(levels) <= MAX_LEVELS and levels[-1].where("open").head(1):
        rows, nodes = _split(rows, levels[-1], width)
        levels.append(nodes)
    leaves = levels[-1]
    pairs = _descend(levels)
    if len(levels) == 1:
        return _ranked(_search(rows, leaves, pairs, width, k), k)

    first = stored(pairs.groupBy("q").agg(F.max(F.struct("most", "d")).alias("best")).select("q", "best.d"))
    found = stored(_ranked(_search(rows, leaves, first, width, k), k))
    sure = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
    worst = (
        rows.where("query").select("vec_id", F.col("node").alias("q"), "worst").join(sure, "vec_id", "left")
        .groupBy("q").agg(F.min(F.greatest("worst", F.col("score").cast("double"))).alias("worst"))
    )
    rest = stored(pairs.join(first, ["q", "d"], "left_anti").join(worst, "q").where("most >= worst").select("q", "d"))
    others = _search(rows, leaves, rest, width, k)
    return _ranked(found.select("query_id", "vec_id", "score").union(others), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, by inner product of components in 64ths."""
    table = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_products(table.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 20 == 0)
