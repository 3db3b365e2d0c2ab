"""Packing documents into training sequences of fixed length, certified by lower bounds.

Documents become token ids with an end mark, and only those longer than a
sequence are cut.  The pieces are dealt over parts of bounded size, each packed
by best-fit decreasing.  Dual-feasible functions bound from below how many
sequences the pieces of a part need at all.  Parts that need no more keep their
sequences but the least filled one; the others keep only full ones.  What is
left is exchanged between the parts and packed again while that saves
sequences and the bound for all pieces is not reached.
"""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from thermoload.llm.bpe import vocabulary_text
from thermoload.session import ship_package
from thermoload.storage import read_table, work_root

CAPACITY = 2048
END = 0
# Pieces that one task packs together, on average.
PART_PIECES = 8192
# Exchanges go on while they save at least this share of the sequences they repack.
LEAST_GAIN = 0.001
# Encodings kept per Python worker; when full, the store starts anew.
KEPT_WORDS = 400_000


class WordStore:
    """Token ids of texts, each distinct word being encoded once.

    Words are what single spaces separate, so the vocabulary must be one that drops white space.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each worker one core
        from tokenizers import Tokenizer

        self._coder = Tokenizer.from_str(vocabulary)
        self._coder.no_truncation()
        self._coder.no_padding()
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words = [text.split(" ") for text in texts]
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        new = list(set().union(*words).difference(self._known))
        for word, found in zip(new, self._coder.encode_batch_fast(new, add_special_tokens=False)):
            self._known[word] = np.array(found.ids, dtype="<u4").tobytes()
        return [b"".join(map(self._known.__getitem__, w)) for w in words]


_STORES: dict[str, WordStore] = {}


def word_store(vocabulary: str) -> WordStore:
    """The worker's store of a vocabulary, made once."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _STORES:
        _STORES[key] = WordStore(vocabulary)
    return _STORES[key]


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Token ids of every row of ``docs`` (column ``text``) with an end mark, in pieces of up to ``capacity``.

    ``text`` gives way to ``piece`` (from 0), ``start`` (ids before it), ``length``,
    ``ids_crc32`` and, if asked for, ``token_ids``.  Other columns stay, unless they bear
    one of these names.  A null text is empty: one piece that holds the end mark only.
    """
    ship_package(docs.sparkSession)
    added = ["piece", "start", "length", "ids_crc32", *["token_ids"] * with_ids]
    kept = [c for c in docs.columns if c != "text" and c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = docs.select(*[f"`{c}`" for c in kept]).schema.add("piece", "integer")
    schema = schema.add("start", "long").add("length", "long").add("ids_crc32", "long")
    if with_ids:
        schema = schema.add("token_ids", ArrayType(IntegerType()))
    end = END.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = word_store(shared.value)
        for batch in batches:
            # Smaller runs of rows bound what long texts hold in memory at once.
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                rows, starts, pieces = [], [], []
                for row, ids in enumerate(store.encode([t or "" for t in part.column("text").to_pylist()])):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        rows.append(row)
                        starts.append(at // 4)
                        pieces.append(ids[at : at + 4 * capacity])
                starts = np.array(starts, dtype=np.int64)
                lengths = np.array([len(p) // 4 for p in pieces], dtype=np.int64)
                columns = {c: part.column(c).take(pa.array(rows)) for c in kept}
                columns["piece"] = pa.array((starts // capacity).astype(np.int32))
                columns |= {"start": pa.array(starts), "length": pa.array(lengths)}
                columns["ids_crc32"] = pa.array(list(map(zlib.crc32, pieces)), pa.int64())
                if with_ids:
                    cuts = np.cumsum([0, *lengths]).astype(np.int32)
                    columns["token_ids"] = pa.ListArray.from_arrays(cuts, np.frombuffer(b"".join(pieces), dtype="<i4"))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(*[f"`{c}`" for c in kept], "text").mapInArrow(cut, schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number (from 0) and offset of each piece.

    The longest piece goes first, each into the fullest sequence that still holds it.
    Pieces of one length are placed together: a sequence that is the best fit for the
    first of them stays so until none fits into it.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    rooms = np.zeros(capacity + 1, dtype=np.int64)  # number of sequences by free room
    members = [np.zeros(0, dtype=np.int64)] * (capacity + 1)
    made = 0

    def put(room: int, which: np.ndarray) -> None:
        members[room] = np.concatenate([members[room], which])
        rooms[room] = len(members[room])

    sizes, first = np.unique(-lengths[order], return_index=True)
    for size, at, stop in zip(-sizes, first, [*first[1:], len(order)]):
        while at < stop:
            fitting = np.flatnonzero(rooms[size:])
            room = int(size + fitting[0]) if len(fitting) else capacity
            each = room // size
            needed = -(-(stop - at) // each)
            if len(fitting):
                used = members[room][:needed]
                members[room] = members[room][needed:]
                rooms[room] = len(members[room])
            else:
                used = np.arange(made, made + needed)
                made += needed
            k = np.arange(min(stop - at, len(used) * each))
            placed = order[at : at + len(k)]
            sequence[placed] = used[k // each]
            offset[placed] = capacity - room + k % each * size
            whole, rest = divmod(len(k), each)
            put(room - each * size, used[:whole])
            if rest:
                put(room - rest * size, used[whole : whole + 1])
            at += len(k)
    return sequence, offset


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """Lower bound on the number of sequences for ``counts[s]`` pieces of each length ``s``.

    Two families of dual-feasible functions weigh the lengths so that no full sequence
    weighs more than 1: one rounds long pieces up and drops short ones, the other
    rounds lengths down to fractions of the capacity.
    """
    counts = np.asarray(counts, dtype=np.int64)
    size = np.arange(capacity + 1)
    number = np.concatenate([[0], np.cumsum(counts)])
    total = np.concatenate([[0], np.cumsum(counts * size)])
    short = np.arange(capacity // 2 + 1)
    long_ones = number[-1] - number[capacity - short + 1]
    weights = long_ones * capacity + total[capacity - short + 1] - total[short]
    bounds = [-(-int(weights.max()) // capacity)]
    for k in range(1, 20):
        scaled = (k + 1) * size
        weight = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        bounds.append(-(-int((counts * weight).sum()) // (k * capacity)))
    return max(bounds)


def pack(pieces: DataFrame, capacity: int = CAPACITY, part_pieces: int = PART_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Lengths in a sequence add up to ``capacity`` at most and follow each other without gaps.
    All rows are packed, repeated ones too.  Columns that bear the new names are replaced.
    """
    work_root(pieces.sparkSession)
    ship_package(pieces.sparkSession)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # The other columns travel as one, so that their names cannot clash.
    packed = pieces.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_item"))
    items = packed.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    waiting = items.select("row", F.col("_item.length").cast("long").alias("length"))
    # One count per possible length comes to the driver.
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in waiting.groupBy("length").count().collect():
        counts[length] = n
    bound, n_waiting = least_sequences(counts, capacity), int(counts.sum())
    settled: DataFrame | None = None
    before: DataFrame | None = None
    n_settled = n_before = turn = 0
    while n_waiting:
        now = _pack_parts(waiting, capacity, math.ceil(n_waiting / part_pieces), turn).checkpoint()
        # Each sequence has one piece at offset 0.
        first = F.col("offset") == 0
        n_now, n_kept, n_open = now.agg(
            F.count_if(first), F.count_if(first & F.col("keep")), F.count_if(~F.col("keep"))
        ).first()
        if before is not None and n_now >= n_before:
            break
        small_gain = before is not None and n_before - n_now < LEAST_GAIN * n_before
        if n_settled + n_now <= bound or small_gain or not n_open:
            before = now
            break
        kept = now.where("keep")
        settled = kept if settled is None else settled.union(kept)
        n_settled += n_kept
        before, n_before = now.where("not keep"), n_now - n_kept
        waiting, n_waiting, turn = before.select("row", "length"), n_open, turn + 1
    if before is None:
        placed = waiting.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    else:
        placed = (before if settled is None else settled.union(before)).select("row", "sequence_id", "offset")
    return items.join(placed, "row").select("_item.*", "sequence_id", "offset")


def _pack_parts(rows: DataFrame, capacity: int, parts: int, turn: int) -> DataFrame:
    """Deal ``row`` and ``length`` over parts and pack each; ``keep`` marks sequences that stay as they are."""

    def pack_part(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths).astype(np.int64)
        if len(filled) == least_sequences(np.bincount(lengths, minlength=capacity + 1), capacity):
            keep = np.arange(len(filled)) != filled.argmin()
            keep |= filled == capacity
        else:
            keep = filled == capacity
        part = table["part"][0].as_py()
        return pa.table({
            "row": table["row"], "length": table["length"], "offset": pa.array(offset),
            "sequence_id": pa.array(((turn << 32) + part << 24) + sequence), "keep": pa.array(keep[sequence]),
        })

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)))
    return dealt.groupBy("part").applyInArrow(
        pack_part, "row long, length long, offset long, sequence_id long, keep boolean"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of all ``documents`` in as few sequences as can be had."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = pack(cut_documents(docs, vocabulary_text(), with_ids=False))
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
