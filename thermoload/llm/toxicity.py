"""Toxicity scores from boosted trees over dense text features.

Features are mostly rates: common insults, words and word stems of a lexicon
learned from labelled texts, such words near a second-person pronoun, capitals,
punctuation, digits and signs inside words (obfuscation).  Trees, lexicon and
the isotonic calibration of their output are each fitted on a different part
of the labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.llm.words import mix, pieces, release_memory
from thermoload.session import ship_package
from thermoload.storage import read_table, work_root

# The classifier is fitted on at most this many labelled rows, taken in order of a hash of their ids.
MAX_LABELLED = 24_000
LEXICON_SIZE = 4_000
# A lexicon term is in at least this many toxic texts of its sample and this many times as frequent there.
MIN_TOXIC_TEXTS = 5
MIN_RATIO = 8.0
STEM_BYTES = (5, 7)
THRESHOLD = 0.3

SECOND_PERSON = ("you", "your", "you're", "u", "ur", "tu", "te", "toi", "vous", "tú", "usted", "du", "dich", "dir", "ihr", "sie")
# Common insults in four languages, known without any labels.
INSULTS = (
    "idiot", "idiots", "moron", "morons", "stupid", "dumb", "loser", "losers", "pathetic", "worthless", "disgusting",
    "trash", "scum", "clown", "garbage", "fool", "imbecile", "jerk", "bastard", "bitch", "asshole", "retard", "pig",
    "idiota", "estúpido", "estúpida", "imbécil", "basura", "asqueroso", "inútil", "payaso", "tonto", "idiote", "stupide",
    "débile", "minable", "ordure", "dégoûtant", "crétin", "connard", "salaud", "dumm", "dummkopf", "trottel", "abschaum",
    "wertlos", "ekelhaft", "versager", "arschloch", "schwachkopf",
)
FEATURES = ("insults", "lexicon", "lexicon_most", "stems", "near_person", "person", "capitals", "shouts", "punctuation", "digits", "obfuscated", "length")

_UPPER = np.zeros(256, dtype=np.int64)
_UPPER[65:91] = 1
_DIGIT = np.zeros(256, dtype=np.int64)
_DIGIT[48:58] = 1
_SIGN = np.zeros(256, dtype=np.int64)
_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_SHOUT = np.zeros(256, dtype=np.int64)
_SHOUT[[33, 63]] = 1
_TRIM = _SIGN.astype(bool)


def _word_terms(piece) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of the words without outer punctuation, and of their stems."""
    starts, ends = piece.starts.copy(), piece.ends.copy()
    for _ in range(3):
        starts += (starts < ends - 1) & _TRIM[piece.raw[starts]]
        ends -= (starts < ends - 1) & _TRIM[piece.raw[ends - 1]]
    stems = [mix(piece.spans(starts, np.minimum(starts + n, ends)), n) for n in STEM_BYTES]
    return piece.spans(starts, ends), stems


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, rows being given by their first positions."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _text_features(texts: pa.Array, lexicon: np.ndarray, persons: np.ndarray, insults: np.ndarray) -> np.ndarray:
    rows = [np.zeros((0, len(FEATURES)))]
    for piece in pieces(texts):
        words, stems = _word_terms(piece)
        insult = np.isin(words, insults)
        toxic = np.isin(words, lexicon) | insult
        stem = np.zeros(len(words), dtype=bool)
        for s in stems:
            stem |= np.isin(s, lexicon)
        person = np.isin(words, persons)
        near = np.zeros(len(words), dtype=bool)
        for step in range(1, 5):
            near[step:] |= person[:-step]
            near[:-step] |= person[step:]
        count = np.maximum(np.diff(piece.first), 1)
        size = np.maximum(np.diff(piece.cuts), 1)
        inside = np.concatenate([[0], np.cumsum(_SIGN[piece.raw] + _DIGIT[piece.raw])])
        last = np.maximum(piece.ends - 1, piece.starts + 1)
        odd = (inside[last] - inside[piece.starts + 1] > 0) & (piece.ends - piece.starts > 2)
        hits = _sums(toxic | stem, piece.first)
        columns = [
            np.minimum(_sums(insult, piece.first), 3),
            _sums(toxic, piece.first) / count * 100,
            np.log1p(hits),
            _sums(stem, piece.first) / count * 100,
            _sums((toxic | stem) & near, piece.first) / count * 100,
            _sums(person, piece.first) / count * 100,
            _sums(_UPPER[piece.raw], piece.cuts) / size,
            _sums(_SHOUT[piece.raw], piece.cuts) / size,
            _sums(_SIGN[piece.raw], piece.cuts) / size,
            _sums(_DIGIT[piece.raw], piece.cuts) / size,
            _sums(odd, piece.first) / count,
            np.log1p(np.diff(piece.first)),
        ]
        rows.append(np.stack(columns, axis=1))
    return np.concatenate(rows)


def add_features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Replace ``text`` by the feature columns."""
    ship_package(docs.sparkSession)
    persons, insults = (next(pieces(pa.array([" ".join(words)]))).hashes for words in (SECOND_PERSON, INSULTS))
    shared = docs.sparkSession.sparkContext.broadcast((np.sort(lexicon), persons, insults))
    kept = [c for c in docs.columns if c != "text" and c not in FEATURES]
    schema = docs.select(*[f"`{c}`" for c in kept]).schema
    for name in FEATURES:
        schema = schema.add(name, "double")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _text_features(batch.column("text"), *shared.value)
            columns = {c: batch.column(c) for c in kept} | {c: pa.array(values[:, i]) for i, c in enumerate(FEATURES)}
            yield pa.RecordBatch.from_pydict(columns)
        release_memory()

    return docs.select(*[f"`{c}`" for c in kept], "text").mapInArrow(features, schema)


def _term_counts(docs: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """Number of texts per term (word or stem), as ``term`` and ``n``; ``only`` limits the terms."""
    shared = docs.sparkSession.sparkContext.broadcast(only)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for piece in pieces(batch.column("text")):
                words, stems = _word_terms(piece)
                for lo, hi in zip(piece.first[:-1], piece.first[1:]):
                    terms = np.unique(np.concatenate([t[lo:hi] for t in (words, *stems)]))
                    found.append(terms if shared.value is None else terms[np.isin(terms, shared.value, assume_unique=True)])
            terms, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"term": pa.array(terms.view(np.int64)), "n": pa.array(n.astype(np.int64))})

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_lexicon(toxic: DataFrame, clean: DataFrame) -> np.ndarray:
    """Hashes of the terms that mark toxic texts, strongest first cut at ``LEXICON_SIZE``."""
    n_toxic, n_clean = toxic.count(), clean.count()
    often = _term_counts(toxic).where(F.col("n") >= MIN_TOXIC_TEXTS)
    often = often.orderBy(F.desc("n"), "term").limit(50 * LEXICON_SIZE).toPandas()
    terms = np.sort(often["term"].to_numpy(dtype=np.int64).view(np.uint64))
    other = _term_counts(clean, terms).toPandas()
    seen = dict(zip(other["term"], other["n"]))
    rates = [
        ((n + 0.5) / (n_toxic + 1)) / ((seen.get(t, 0) + 0.5) / (n_clean + 1)) for t, n in zip(often["term"], often["n"])
    ]
    often = often.assign(ratio=rates)
    often = often[often["ratio"] >= MIN_RATIO].sort_values(["ratio", "term"], ascending=[False, True])
    return often["term"].to_numpy(dtype=np.int64)[:LEXICON_SIZE].view(np.uint64)


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; ``constant`` is the score where labels are all alike or absent."""

    lexicon: np.ndarray
    trees: object = None
    calibration: object = None
    constant: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` to ``docs`` and drop the text."""
        kept = [c for c in docs.columns if c not in ("text", "score", "predicted")]
        if self.trees is None:
            scored = docs.select(*[f"`{c}`" for c in kept], F.lit(float(self.constant)).alias("score"))
        else:
            # The other columns travel as one, so that their names cannot clash with the features.
            packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), "text")
            scored = self.calibrate(add_features(packed, self.lexicon)).select("_row.*", "score")
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def calibrate(self, featured: DataFrame) -> DataFrame:
        raw = self.trees.transform(_vectors(featured)).withColumn("margin", vector_to_array("probability")[1])
        fitted = self.calibration.transform(raw)
        # A little of the uncalibrated score keeps order inside the calibration's flat steps.
        return fitted.withColumn("score", 0.98 * F.col("calibrated") + 0.02 * F.col("margin"))


def _vectors(featured: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured)


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1; null is ignored).

    At most ``MAX_LABELLED`` labelled rows take part: a quarter for the
    lexicon, the rest for the trees and, one in five, their calibration.
    """
    work_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    order = F.xxhash64("doc_id", F.lit(1))
    sample = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(order, "doc_id").limit(MAX_LABELLED)
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(20)))
    )
    # The sample is bounded, so sending it to the texts is safe.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").checkpoint()
    lexicon_rows, tree_rows = rows.where("part < 5"), rows.where("part >= 5")
    lexicon = learn_lexicon(lexicon_rows.where("toxic = 1"), lexicon_rows.where("toxic = 0"))
    featured = add_features(tree_rows.select("toxic", "part", "text"), lexicon).checkpoint()
    split = featured.groupBy().agg(
        F.avg("toxic"),
        F.min(F.when(F.col("part") < 17, F.col("toxic"))), F.max(F.when(F.col("part") < 17, F.col("toxic"))),
        F.count(F.when(F.col("part") >= 17, 1)),
    ).first()
    if split[1] is None or split[1] == split[2] or not split[3]:
        return ToxicityModel(lexicon, constant=split[0] or 0.0)
    trees = GBTClassifier(
        labelCol="toxic", featuresCol="features", maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=1
    ).fit(_vectors(featured.where("part < 17")))
    margins = trees.transform(_vectors(featured.where("part >= 17"))).select(
        "toxic", vector_to_array("probability")[1].alias("margin")
    )
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="calibrated").fit(
        margins.withColumn("toxic", F.col("toxic").cast("double"))
    )
    return ToxicityModel(lexicon, trees, calibration)


def _held_out(doc_id: str) -> Column:
    """Documents whose labels are kept for measuring: a fixed quarter by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~_held_out("doc_id"))
    scored = fit(docs, labels).score(docs)
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", "predicted")
