"""Packing, whitening, resampling and personal-data counts against brute force."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from thermoload.llm import importance, packing, personal_data, whitening


def _fewest(lengths, capacity):
    """Fewest sequences by trying every assignment."""
    best = [len(lengths)]

    def place(at, filled):
        if len(filled) >= best[0]:
            return
        if at == len(lengths):
            best[0] = len(filled)
            return
        for i, f in enumerate(filled):
            if f + lengths[at] <= capacity:
                place(at + 1, [*filled[:i], f + lengths[at], *filled[i + 1 :]])
        place(at + 1, [*filled, lengths[at]])

    place(0, [])
    return best[0]


def test_bounds_and_packings_enclose_the_optimum():
    rng = np.random.default_rng(1)
    for _ in range(150):
        capacity = int(rng.integers(5, 40))
        lengths = rng.integers(1, capacity + 1, int(rng.integers(1, 8)))
        sequence, offset = packing.best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths)
        assert filled.max() <= capacity and filled.min() > 0
        bound = packing.least_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        assert bound <= _fewest(sorted(lengths.tolist(), reverse=True), capacity) <= len(filled)


def test_pieces_hold_all_ids_and_lie_without_gaps(spark):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = packing.vocabulary_text()
    coder = tokenizers.Tokenizer.from_str(vocabulary)
    rng = np.random.default_rng(2)
    texts = [None, "", "One  two\nÉ  ", "a<|endoftext|>b", "same", "same"]
    texts += [" ".join(rng.choice(["one", "two", "Three!"], n)) for n in rng.integers(1, 60, 300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    cut = packing.cut_documents(docs, vocabulary, capacity=32)
    rows = packing.pack(cut, capacity=32, part_pieces=200).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.token_ids) == r.length and r.start == 32 * r.piece and r.row == "x"
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, dtype="<u4").tobytes())
        ids[r.doc_id] = [*ids.get(r.doc_id, []), *r.token_ids]
    assert ids == {i: [*coder.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 32
    bound = packing.least_sequences(np.bincount([r.length for r in rows], minlength=33), 32)
    assert bound <= len(ends) <= 1.02 * bound, (bound, len(ends))
    assert packing.pack(cut.limit(0), capacity=32).count() == 0


@pytest.mark.parametrize("values", [np.ones(6), [1e6, 3, 3 + 1e-12, 1e-6, 0, 0], [1, 1 + 1e-9, 1 + 2e-9, 2, 5, 9]])
def test_eigenvectors_are_exact_even_in_clusters(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0]
    matrix = (turn * np.array(values)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 2e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-15 * np.abs(matrix).max()


def test_whitening_equals_a_dense_calculation(spark, tmp_path):
    rng = np.random.default_rng(4)
    data = [[float(v) for v in row] for row in rng.normal(size=(200, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5])]
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6]
    rows = list(enumerate([*data, data[0], *odd]))
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {(r.vec_id, r.component): r for r in whitening.whitened_embeddings(spark, str(tmp_path)).collect()}
    x = np.floor(256 * np.array([*data, data[0]])).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert set(got) == {(i, c) for i in range(201) for c in (1, 2, 3, 4)}
    for component in (1, 2, 3, 4):
        expected = (x - sums / n) @ vectors[:, -component] / math.sqrt(values[-component])
        found = np.array([got[i, component].whitened for i in range(201)])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-10
        assert got[0, component].explained == pytest.approx(values[-component] / values.sum())
    assert all(got[i, 1].deviation == int(((n * x[i] - sums) ** 2).sum()) for i in range(201))
    assert got[0, 1].n == n and got[0, 1].identity_error < 1e-12
    spark.createDataFrame(rows[-4:], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0


def _grams(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, longest):
    rng = np.random.default_rng(5)
    vocabulary = ["one", "two", "Three", "é", "x" * 40, "x" * 39 + "y", "4", "five-six"]
    texts = [None, "", "ÀB, c  d"] + [" ".join(rng.choice(vocabulary, n)) for n in rng.integers(0, 60, 200)]
    target = ["one é é", None, "five six one two"]
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)], "doc_id long, text string, count int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    rows = importance.resample(docs, goal, longest=longest, buckets=50, min_words=10, percent=30).collect()

    def counts(some):
        return Counter(zlib.crc32(g.encode()) % 50 for t in some for g in _grams(t, longest)[1])

    source, wanted = counts(texts), counts(target)
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 50) / ((source[b] + 1) * (wanted.total() + 50))))
        for b in range(50)
    ]
    expected = {}
    for i, text in enumerate(texts):
        words, grams = _grams(text, longest)
        weight = sum(gain[zlib.crc32(g.encode()) % 50] for g in grams) // max(len(grams), 1)
        share = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(words), len(grams), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    able = sorted((i for i in expected if expected[i][0] >= 10), key=lambda i: (-expected[i][3], i))
    for rank, i in enumerate(able[: 30 * len(able) // 100], 1):
        expected[i][4] = rank
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r.rank] for r in rows} == expected
    assert all(r["count"] == r.doc_id % 3 for r in rows)
    assert importance.resample(docs.limit(0), goal).count() == 0


def test_counts_of_personal_data_follow_the_plain_patterns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    rows = personal_data.documents_personal_data(spark, folder).collect()
    assert {r.doc_id: r.n_email for r in rows} == {i: len(email.findall(t)) for i, t in texts.items()}
    assert {r.doc_id: r.n_phone for r in rows} == {
        i: sum(10 <= len(re.sub("[^0-9]", "", m[0])) <= 15 for m in phone.finditer(t)) for i, t in texts.items()
    }
    assert personal_data.known_spans(f"{'0' * 5000}1.2.3.4") == [(0, 1, 5007)]
