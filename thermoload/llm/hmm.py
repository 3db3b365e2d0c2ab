"""Language-model scores from a hidden Markov model over word classes.

Words fall into a fixed number of classes by hash.  A text is scored as the
probability of its class sequence under a hidden Markov model times that of
each word within its class, which is its smoothed share of the class's
training tokens; so every word counts, seen or not.  Baum-Welch counts are
gathered from all training texts in every step and summed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.llm.words import pieces
from thermoload.session import ship_package
from thermoload.storage import read_table, work_root

STATES = 8
CLASSES = 8_192  # the last one is the end of a text
STEPS = 4
# Counts of the most frequent words go to the tasks; all others are joined.
COMMON_WORDS = 65_536
# Baum-Welch runs over stretches of this many tokens.
STRETCH = 128
END = np.uint64(1)


def _classes(words: np.ndarray) -> np.ndarray:
    classes = ((words >> np.uint64(20)) % np.uint64(CLASSES - 1)).astype(np.int32)
    classes[words == END] = CLASSES - 1
    return classes


def _token_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of several texts, each closed by ``END``, and the offsets of the texts."""
    for piece in pieces(texts):
        n = len(piece.first) - 1
        tokens = np.insert(piece.hashes, piece.first[1:], END)
        yield tokens, piece.first + np.arange(n + 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``c`` and ``class`` over all rows of ``docs``, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(tokens, return_counts=True) for tokens, _ in _token_rows(batch.column("text"))]
            words = np.concatenate([np.zeros(0, dtype=np.uint64), *[p[0] for p in parts]])
            words, at = np.unique(words, return_inverse=True)
            counts = np.bincount(at, np.concatenate([np.zeros(0), *[p[1] for p in parts]]), len(words))
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(words.view(np.int64)), "class": pa.array(_classes(words)), "c": pa.array(counts.astype(np.int64)),
            })

    found = docs.select("text").mapInArrow(count, "word long, class int, c long")
    return found.groupBy("word").agg(F.sum("c").alias("c"), F.min("class").alias("class"))


class Model:
    """Start (K), transition (K x K) and class emission (classes x K) probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def first(cls, totals: np.ndarray) -> Model:
        """States that differ a little from the overall class shares and mostly persist."""
        noise = np.exp(0.7 * np.random.default_rng(5).standard_normal((CLASSES, STATES)))
        emit = (totals[:, None] + 0.1) * noise
        move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))

    def counts(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over rows of equal length; class -1 fills up short rows."""
        rows, length = tokens.shape
        seen = np.vstack([self.emit, np.ones(STATES)])[tokens.T]
        ahead = np.empty((length, rows, STATES))
        alpha = np.broadcast_to(self.start, (rows, STATES))
        for t in range(length):
            alpha = (alpha @ self.move if t else alpha) * seen[t]
            alpha = alpha / alpha.sum(axis=1, keepdims=True)
            ahead[t] = alpha
        moves, beta = np.zeros((STATES, STATES)), np.ones((rows, STATES))
        for t in range(length - 1, -1, -1):
            state = ahead[t] * beta
            total = state.sum(axis=1, keepdims=True)
            if t:
                back = seen[t] * beta
                into = back @ self.move.T
                weight = (tokens[:, t] >= 0)[:, None] / (ahead[t - 1] * into).sum(axis=1, keepdims=True)
                moves += self.move * ((ahead[t - 1] * weight).T @ back)
                beta = into / into.sum(axis=1, keepdims=True)
            ahead[t] = state / total
        flat = tokens.T.ravel()
        emitted = np.stack([np.bincount(flat + 1, ahead[:, :, s].ravel(), CLASSES + 1)[1:] for s in range(STATES)], axis=1)
        return ahead[0].sum(axis=0), moves, emitted

    def score(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural log probability of each whole class sequence, by the scaled forward recursion."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = offsets[:-1][order], lengths[order]
        result = np.zeros(len(order))
        alpha = np.broadcast_to(self.start, (len(order), STATES))
        for t in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -t, "left"))
            alpha = (alpha[:n] @ self.move if t else alpha[:n]) * self.emit[classes[begins[:n] + t]]
            total = alpha.sum(axis=1)
            result[:n] += np.log(total)
            alpha = alpha / total[:, None]
        out = np.empty(len(order))
        out[order] = result
        return out


def _improve(docs: DataFrame, model: Model) -> Model:
    """One Baum-Welch step over all rows of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, totals = shared.value, np.zeros((CLASSES + STATES + 1, STATES))
        for batch in batches:
            for tokens, offsets in _token_rows(batch.column("text")):
                # Texts are laid out in stretches; the last one of a text is filled up.
                lengths = np.diff(offsets)
                stretches = -(-lengths // STRETCH)
                line = np.concatenate([[0], np.cumsum(stretches)])[:-1]
                table = np.full((int(stretches.sum()), STRETCH), -1, dtype=np.int64)
                at = np.arange(len(tokens)) - np.repeat(offsets[:-1], lengths) + np.repeat(line * STRETCH, lengths)
                table.ravel()[at] = _classes(tokens)
                for lo in range(0, len(table), 2048):
                    start, moves, emitted = model.counts(table[lo : lo + 2048])
                    totals[:CLASSES] += emitted
                    totals[CLASSES : CLASSES + STATES] += moves
                    totals[-1] += start
        rows = np.flatnonzero(totals.any(axis=1))
        values = {f"s{i}": pa.array(totals[rows, i]) for i in range(STATES)}
        yield pa.RecordBatch.from_pydict({"row": pa.array(rows.astype(np.int32)), **values})

    names = [f"s{i}" for i in range(STATES)]
    found = docs.select("text").mapInArrow(expect, "row int, " + ", ".join(f"{n} double" for n in names))
    sums = found.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    totals = np.zeros((CLASSES + STATES + 1, STATES))
    totals[sums["row"].to_numpy()] = sums[names].to_numpy()
    emit, move, start = totals[:CLASSES] + 1e-2, totals[CLASSES:-1] + 1.0, totals[-1] + 1.0
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _common_words(counts: DataFrame) -> DataFrame:
    """The most frequent words, as many whole steps of frequency as ``COMMON_WORDS`` has room for."""
    step = F.floor(F.log2("c") * 4)
    room, least = COMMON_WORDS, None
    for n, words in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= words
        if room < 0:
            break
        least = n
    return counts.where(F.lit(False) if least is None else step >= least)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text under a model of the ``training`` texts.

    Both tables have ``text``; null texts are empty and score the end of a text
    alone.  Adds to the other columns of ``docs``: ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed single
    words) and ``score`` (the hidden Markov model).  With no training texts all
    words are unseen.  Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    work_root(spark)
    ship_package(spark)
    counts = word_counts(training).checkpoint()
    sums = counts.groupBy("class").agg(F.sum("c").alias("c"), F.count("*").alias("v")).toPandas()
    tokens, distinct = int(sums["c"].sum()), int(sums["v"].sum())
    totals, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    totals[sums["class"]], kinds[sums["class"]] = sums["c"], sums["v"]
    model = Model.first(totals)
    for _ in range(STEPS):
        model = _improve(training, model)
    # A word's share of its class is (c + 1) / (class tokens + class words + 1); the divisor joins the emission.
    model.emit = model.emit / (totals + kinds + 1)[:, None]
    common = _common_words(counts).select("word", "c").toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((model, common["word"].to_numpy(np.int64), common["c"].to_numpy(np.int64)))
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c not in (*added, "text")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common, seen = shared.value
        for batch in batches:
            parts = list(_token_rows(batch.column("text")))
            words = np.concatenate([np.zeros(0, dtype=np.uint64), *[p[0] for p in parts]])
            lengths = np.concatenate([np.zeros(0, dtype=np.int64), *[np.diff(p[1]) for p in parts]])
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            likelihood = model.score(_classes(words), offsets) / np.log(10)
            words = words.view(np.int64)
            at = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
            hit = common[at] == words if len(common) else np.zeros(len(words), dtype=bool)
            weight = np.where(hit, np.log10(seen[at] + 1.0), 0.0) if len(common) else np.zeros(len(words))
            rare = np.concatenate([[0], np.cumsum(~hit)])[offsets].astype(np.int32)
            columns = {"row": pa.StructArray.from_arrays([batch.column(c) for c in kept], kept)}
            columns["n_tokens"] = pa.array(lengths)
            columns["n_known"] = pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[offsets]).astype(np.int64))
            columns["known"] = pa.array([float(weight[a:b].sum()) for a, b in zip(offsets, offsets[1:])], pa.float64())
            columns["classes"] = pa.array(likelihood)
            columns["rare"] = pa.ListArray.from_arrays(rare, words[~hit])
            yield pa.RecordBatch.from_pydict(columns)

    packed = docs.select(*[F.col(f"`{c}`") for c in kept], "text")
    plain = packed.drop("text").schema
    schema = docs.select(F.lit(0).alias("x")).schema.__class__().add("row", plain)
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("known", "double"), ("classes", "double")):
        schema = schema.add(name, kind)
    schema = schema.add("rare", counts.select(F.array("word").alias("w")).schema["w"].dataType)
    scored = packed.mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("_row", F.explode("rare").alias("word")).join(counts.select("word", "c"), "word")
    rare = rare.groupBy("_row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("c") + 1.0)).alias("weight"))
    weight = F.col("known") + F.coalesce("weight", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (weight + F.col("classes")).alias("score"),
    )


def _held_out(doc_id: str) -> Column:
    """Texts that the model does not learn from: a seventh, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", _held_out("doc_id").alias("held_out"), "text")
    return score_texts(docs, docs.where("not held_out"))
