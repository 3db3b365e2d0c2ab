"""Vector operators against brute force."""

import re

import numpy as np
import pytest

from thermoload.llm import near_vectors, top_k


def test_links_of_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((300, 16))
    points[100:200] = points[100] + 0.15 * rng.standard_normal((100, 16))
    points[200:260] = points[:60] + 0.3 * rng.standard_normal((60, 16))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.arange(300)
    for _ in range(300):
        root = np.array([root[linked[i]].min() for i in range(300)])
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.link_vectors(vectors).collect()}
    assert got == {i: (int(linked[i].sum()) - 1, int(root[i])) for i in range(300)} | {i: (0, i) for i, _ in odd}
    assert near_vectors.link_vectors(vectors.limit(0)).count() == 0


def _expected_products(points, k, step=20):
    expected = set()
    for q in range(0, len(points), step):
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(len(points)), -scores)) if i != q][:k]
        expected |= {(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)}
    return expected


def test_top_products_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (400, 5))
    rows = [(i, [int(x) for x in p]) for i, p in enumerate(points)] + [(990, None), (991, [None, 1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k.top_products(vectors, top_k.F.col("vec_id") % 20 == 0, k=7).collect()
    assert {tuple(r) for r in got} == _expected_products(points, 7)
    assert top_k.top_products(vectors.limit(0), top_k.F.col("vec_id") % 20 == 0).count() == 0


@pytest.fixture
def clusters():
    """Far clusters of different sizes, and one point that a third of the rows repeat."""
    rng = np.random.default_rng(4)
    centres = rng.integers(-2_000, 2_000, (12, 6))
    points = centres[rng.integers(0, 12, 900) // rng.integers(1, 4, 900)] + rng.integers(-9, 10, (900, 6))
    points[::3] = points[0]
    return points


def test_nested_levels_prune_and_lose_nothing(spark, clusters, monkeypatch):
    monkeypatch.setattr(top_k, "LEAF_ROWS", 40)
    monkeypatch.setattr(top_k, "TILE_ROWS", 64)
    depth, followed = [], []
    descend = top_k._descend

    def watched(levels):
        pairs = descend(levels)
        depth.append(len(levels))
        followed.append((pairs.count(), levels[-1].count() * levels[-1].where("n_queries > 0").count()))
        return pairs

    monkeypatch.setattr(top_k, "_descend", watched)
    rows = [(i, [int(x) for x in p]) for i, p in enumerate(clusters)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k.top_products(vectors, top_k.F.col("vec_id") % 20 == 0, k=5).collect()
    assert {tuple(r) for r in got} == _expected_products(clusters, 5)
    assert depth[0] > 1 and followed[0][0] < 0.7 * followed[0][1]


def test_size_estimates_do_not_multiply_from_level_to_level(spark, clusters, monkeypatch, capsys):
    monkeypatch.setattr(top_k, "LEAF_ROWS", 8)
    monkeypatch.setattr(top_k, "CHILD_BITS", 1)
    monkeypatch.setattr(top_k, "MAX_LEVELS", 5)
    descend = top_k._descend

    def watched(levels):
        assert len(levels) == 6
        levels[-1].explain("cost")
        return descend(levels)

    monkeypatch.setattr(top_k, "_descend", watched)
    rows = [(i, [int(x) for x in p]) for i, p in enumerate(clusters)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k.top_products(vectors, top_k.F.col("vec_id") % 20 == 0, k=5).collect()
    assert {tuple(r) for r in got} == _expected_products(clusters, 5)
    sizes = re.findall(r"sizeInBytes=([0-9.E+]+) (\w+)", capsys.readouterr().out)
    assert sizes and all(unit in ("B", "KiB", "MiB") and "E" not in size for size, unit in sizes)
