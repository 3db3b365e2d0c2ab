"""Drawing the documents that look most like a target collection.

N-grams of both collections are counted in hashed buckets.  How much more
frequent a bucket is in the target is its gain; a document's weight is the mean
gain of its n-grams.  Documents are drawn without replacement by weight plus
Gumbel noise, which favours likely documents and still keeps variety.

Each batch of texts interns its n-grams in an open-addressed table, so that a
distinct n-gram finds its bucket once, however often it occurs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.session import ship_package
from thermoload.storage import read_table, work_root

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10

# Texts are interned in groups of about this many characters; a longer text is a group of its own.
GROUP_CHARS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words are runs of letters a to z, digits and all characters beyond ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


class NGrams:
    """All runs of 1 to ``longest`` words of some texts, interned.

    The n-grams of text ``i`` are those with ``text == i``; ``slot`` holds the place of
    each in the table, where ``bucket`` and ``count`` belong to the distinct n-gram.
    """

    def __init__(self, texts: list[str], longest: int, buckets: int):
        joined = "\n".join([*texts, ""]).encode()
        raw = _LOWER[np.frombuffer(joined, dtype=np.uint8)]
        word = _IN_WORD[raw]
        after = np.zeros(len(raw), dtype=bool)
        after[1:] = word[:-1] & ~word[1:]
        # One text of all words, each followed by one space.
        data = np.where(word, raw, np.uint8(32))[word | after]
        stops = np.flatnonzero(data == 32)
        starts = np.concatenate([[0], stops[:-1] + 1]) if len(stops) else stops
        sizes = np.array([len(t.encode()) + 1 for t in texts] if not joined.isascii() else [len(t) + 1 for t in texts])
        first = np.searchsorted(np.flatnonzero(after), np.concatenate([[0], np.cumsum(sizes)]))
        self.n_words = np.diff(first)
        owner = np.repeat(np.arange(len(texts)), self.n_words)
        spans = []
        for n in range(1, longest + 1):
            at = np.flatnonzero(owner[: max(len(owner) - n + 1, 0)] == owner[n - 1 :])
            spans.append((starts[at], stops[at + n - 1], owner[at]))
        self._from, self._to, self.text = (np.concatenate(x) for x in zip(*spans))
        self._bytes = data.tobytes()
        # Readable as 8-byte numbers from every offset.
        padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
        self._lanes = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        self._intern(buckets)

    def _intern(self, buckets: int) -> None:
        digest, text = xxhash.xxh64_intdigest, self._bytes
        keys = np.fromiter((digest(text[a:b]) for a, b in zip(self._from.tolist(), self._to.tolist())), np.uint64, len(self._from))
        size = 1 << max(4, (2 * len(keys)).bit_length())
        holder = np.full(size, -1, dtype=np.int64)
        self.slot = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(keys))
        while len(waiting):
            at = self.slot[waiting]
            free = holder[at] < 0
            holder[at[free]] = waiting[free]
            found = holder[at]
            same = keys[found] == keys[waiting]
            same[same] = self._equal(found[same], waiting[same])
            waiting = waiting[~same]
            self.slot[waiting] = (self.slot[waiting] + 1) & (size - 1)
        self.count = np.bincount(self.slot, minlength=size)
        self.bucket = np.zeros(size, dtype=np.int64)
        used = np.flatnonzero(holder >= 0)
        a, b = self._from[holder[used]].tolist(), self._to[holder[used]].tolist()
        self.bucket[used] = [zlib.crc32(text[i:j]) % buckets for i, j in zip(a, b)]

    def _equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """True where two n-grams have the same bytes."""
        size = self._to[left] - self._from[left]
        same = size == self._to[right] - self._from[right]
        rest, at = np.flatnonzero(same & (left != right)), 0
        while len(rest):
            unused = np.maximum(8 - (size[rest] - at), 0).astype(np.uint64) * np.uint64(8)
            differ = self._lanes[self._from[left[rest]] + at] ^ self._lanes[self._from[right[rest]] + at]
            wrong = (differ << unused) != 0
            same[rest[wrong]] = False
            at += 8
            rest = rest[~wrong & (size[rest] > at)]
        return same

    def bucket_counts(self, buckets: int) -> np.ndarray:
        """Number of n-grams per bucket, repeats counted."""
        return np.bincount(self.bucket, weights=self.count, minlength=buckets).astype(np.int64)


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive rows of a batch with their texts; null texts are empty."""
    lo, chars, texts = 0, 0, []
    for text in batch.column("text"):
        texts.append(text.as_py() or "")
        chars += len(texts[-1])
        if chars >= GROUP_CHARS:
            yield batch.slice(lo, len(texts)), texts
            lo, chars, texts = lo + len(texts), 0, []
    if texts:
        yield batch.slice(lo, len(texts)), texts


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Number of n-grams of up to ``longest`` words per bucket, over all rows of column ``text``."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, group in _groups(batch):
                total += NGrams(group, longest, buckets).bucket_counts(buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used), "n": pa.array(total[used])})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in found.collect():
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed bucket shares of target and source, in thousandths, rounded down."""
    n, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n))))
        for s, t in zip(source.tolist(), target.tolist())
    ], dtype=np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (floored mean gain, 0 without words) to ``docs``, which loses its text."""
    ship_package(docs.sparkSession)
    added = ["n_words", "n_features", "weight"]
    kept = [c for c in docs.columns if c != "text" and c not in added]
    schema = docs.select(*[f"`{c}`" for c in kept]).schema
    for name in added:
        schema = schema.add(name, "long")
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, group in _groups(batch):
                grams = NGrams(group, longest, len(shared.value))
                total = np.zeros(len(group), dtype=np.int64)
                np.add.at(total, grams.text, shared.value[grams.bucket][grams.slot])
                n = np.bincount(grams.text, minlength=len(group))
                columns = {c: rows.column(c) for c in kept}
                columns |= {"n_words": pa.array(grams.n_words), "n_features": pa.array(n)}
                columns["weight"] = pa.array(total // np.maximum(n, 1))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(*[f"`{c}`" for c in kept], "text").mapInArrow(weights, schema)


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, which depends on seed and key only; a null key is an empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", longest: int = 1, buckets: int = BUCKETS,
    min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more by likeness to the texts of ``target``.

    All rows of ``docs`` come back without their text and with ``n_words``,
    ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3 and so on by falling
    score, then rising key, null for rows not drawn.  Null and empty texts have no
    features, weight 0 and no rank unless ``min_words`` is 0.  Repeated rows count and are
    drawn one by one.  Columns that bear the new names are replaced.
    """
    work_root(docs.sparkSession)
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    kept = [c for c in docs.columns if c not in ("text", "score", "rank")]
    scored = (
        weigh(docs.select(*[f"`{c}`" for c in kept], "text"), gain, longest)
        .withColumn("score", F.col("weight") + gumbel_noise(F.col(f"`{key}`"), seed)).checkpoint()
    )
    # Scores are whole thousandths within the reach of gains and noise, so their number is bounded.
    counts = scored.where(F.col("n_words") >= min_words).groupBy("score").count().collect()
    counts.sort(reverse=True)
    draws = percent * sum(n for _, n in counts) // 100
    ahead, before = [], 0
    for score, n in counts:
        if before >= draws:
            break
        ahead.append((score, before))
        before += n
    if not ahead:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    likely = (F.col("n_words") >= min_words) & (F.col("score") >= ahead[-1][0])
    places = F.broadcast(docs.sparkSession.createDataFrame(ahead, "score long, _ahead long"))
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col(f"`{key}`").asc_nulls_last())) + F.col("_ahead")
    ranked = scored.where(likely).join(places, "score").withColumn("rank", F.when(place <= draws, place).cast("long"))
    return scored.where(~likely).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked.drop("_ahead"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with their likeness to the ``benchmark`` texts and the rank of those drawn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    drawn = resample(docs, read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
