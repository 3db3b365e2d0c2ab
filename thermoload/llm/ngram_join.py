"""Join documents whose sets of word n-grams are nearly equal, and group what is linked.

Equal sets are one class.  Candidates are found without loss: the n-grams of a
set are dealt out to more parts than two sets that link can differ in, so such
sets have an equal part.  Sets with an equal part form families.  Of these,
sets with too few n-grams that other candidates hold too drop out.
Within a family sets are put in order of size, a set is compared only with the
band of sizes that can reach the threshold, bit counts of hashed bitmaps bound
the overlap from above, and what is left is settled by intersecting the sorted
sets.  Large families are cut into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.llm.components import components
from thermoload.llm.words import mix, pieces, release_memory, shingles
from thermoload.session import ship_package
from thermoload.storage import read_table, stored, work_root

BITMAP_WORDS = 32
# N-grams are looked up in blocks of about this many; tasks gather as many before they send them.
BLOCK_NGRAMS = 8_000_000
LEAST_BLOCKS = 64
CHUNK_NGRAMS = 2_000_000
# The list of candidates goes to every task up to this size; beyond it, texts and list are shuffled.
BROADCAST_BYTES = 16_000_000
# A tile holds about this many sets and n-grams; each tile of a cut family also holds the family's first sets.
TILE_SETS = 2_000
TILE_NGRAMS = 4_000_000
SHARED_SETS = 40
# Sets up to each of these sizes, a quarter apart, are dealt out to the same number of parts.
SIZES = [1]
while SIZES[-1] < 2**40:
    SIZES.append(max(SIZES[-1] + 1, SIZES[-1] * 5 // 4))


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for piece in pieces(texts):
        for lo, hi in zip(piece.first[:-1], piece.first[1:]):
            yield np.unique(shingles(piece.hashes[lo:hi], width))


def _set_id(grams: np.ndarray) -> int:
    """Identifier of a set of n-gram hashes."""
    total = np.array([np.bitwise_xor.reduce(mix(grams, 1)), np.add.reduce(mix(grams, 2)), len(grams)], dtype=np.uint64)
    return int(np.add.reduce(mix(total * np.array([1, 3, 5], dtype=np.uint64), 4)).view(np.int64))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for grams in _sets(batch.column("text"), width):
                sizes.append(len(grams))
                ids.append(_set_id(grams) if len(grams) else None)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(ids, pa.int64()),
            })
        release_memory()

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _blocks_of(sets: list[np.ndarray], blocks: int) -> pa.RecordBatch:
    """Deal the n-grams of some sets out to blocks.

    An n-gram that several of the sets hold is counted for them here
    (``known``) and sent once, without an owner, however frequent it is.
    """
    owners = np.repeat(np.array([_set_id(s) for s in sets], dtype=np.int64), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    first = np.concatenate([[True], grams[1:] != grams[:-1]])
    alone = first & np.concatenate([first[1:], [True]])
    known, times = np.unique(owners[~alone], return_counts=True)
    grams, owners = grams[first], np.where(alone, owners, 0)[first]
    block = (grams % np.uint64(blocks)).astype(np.int64)
    order = np.lexsort((owners, block))
    grams, owners, block = (grams[order] >> np.uint64(32)).astype(np.uint32), owners[order], block[order]
    rows = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    out = {name: [] for name in ("grams", "owners", "runs", "known", "times")}
    for lo, hi in zip(rows, np.append(rows[1:], len(grams))):
        part = owners[lo:hi]
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        out["grams"].append(grams[lo:hi].tobytes())
        out["owners"].append(part[starts].tobytes())
        out["runs"].append(np.diff(np.append(starts, hi - lo)).astype(np.uint32).tobytes())
        out["known"].append(known.tobytes() if lo == 0 else b"")
        out["times"].append(times.astype(np.int64).tobytes() if lo == 0 else b"")
    columns = {name: pa.array(values, pa.binary()) for name, values in out.items()}
    return pa.RecordBatch.from_pydict({"block": pa.array(block[rows], pa.int64())} | columns)


def _gram_arrays(column: pa.Array) -> list[np.ndarray]:
    values, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
    return [values[lo:hi] for lo, hi in zip(ends[:-1], ends[1:])]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _shared_in_block(table: pa.Table) -> pa.Table:
    """How many n-grams of a block each set has in common with any other row."""
    grams = _joined(table.column("grams"), np.uint32)
    owners = np.repeat(_joined(table.column("owners"), np.int64), _joined(table.column("runs"), np.uint32))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    same = grams[1:] == grams[:-1]
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    found, times = np.unique(owners[order][shared], return_counts=True)
    return pa.table({
        "set_id": np.concatenate([found, _joined(table.column("known"), np.int64)]),
        "shared": np.concatenate([times.astype(np.int64), _joined(table.column("times"), np.int64)]),
    })


def _shared_ngrams(sets: DataFrame, total: int) -> DataFrame:
    """``set_id`` and ``shared``, at least the number of its n-grams that other ``sets`` hold too.

    Blocks hold half of each hash, so a rare collision counts an n-gram too
    many, never one too few.
    """
    blocks = max(LEAST_BLOCKS, -(-total // BLOCK_NGRAMS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for grams in _gram_arrays(batch.column("grams")):
                held.append(grams)
                size += len(grams)
                if size >= CHUNK_NGRAMS:
                    yield _blocks_of(held, blocks)
                    held, size = [], 0
        if held:
            yield _blocks_of(held, blocks)
        release_memory()

    dealt = sets.select("grams").mapInArrow(deal, "block long, grams binary, owners binary, runs binary, known binary, times binary")
    counted = dealt.groupBy("block").applyInArrow(_shared_in_block, "set_id long, shared long")
    return counted.groupBy("set_id").agg(F.sum("shared").alias("shared"))


def link_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Join sets whose intersection is at least ``percent`` of their union.

    ``sets`` are sorted arrays, ``labels`` known groups.  Returns the group of
    each set, as the position of one of its members; pairs that are already in
    one group are not compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ordered = sizes[order]
    bits = np.zeros((n, BITMAP_WORDS), dtype=np.uint64)
    for row, i in enumerate(order):
        at = (sets[i] >> np.uint64(40)) % np.uint64(64 * BITMAP_WORDS)
        filled = np.zeros(64 * BITMAP_WORDS, dtype=np.uint8)
        filled[at.astype(np.int64)] = 1
        bits[row] = np.packbits(filled).view(np.uint64)
    group = np.unique(labels[order], return_inverse=True)[1]
    for i in range(1, n):
        lo = int(np.searchsorted(ordered[:i], -(-percent * int(ordered[i]) // 100)))
        others = np.flatnonzero(group[lo:i] != group[i]) + lo
        if not len(others):
            continue
        # Every bit that only one set has stands for a gram that the other lacks.
        only_i = np.bitwise_count(bits[i] & ~bits[others]).sum(axis=1, dtype=np.int64)
        only_j = np.bitwise_count(bits[others] & ~bits[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(ordered[i] - only_i, ordered[others] - only_j)
        open_ = 100 * most >= percent * (ordered[i] + ordered[others] - most)
        others, most = others[open_], most[open_]
        for j in others[np.argsort(-most, kind="stable")]:
            if group[j] == group[i]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            common = int((b[at] == a).sum())
            if 100 * common >= percent * (len(a) + len(b) - common):
                group[group == group[i]] = group[j]
    out = np.zeros(n, dtype=np.int64)
    _, first, back = np.unique(group, return_index=True, return_inverse=True)
    out[order] = order[first][back]
    return out


def _linked(tiles: DataFrame, percent: int) -> DataFrame:
    """Links found inside each ``tile`` of ``set_id``, ``label`` and ``grams``, as edges ``a``, ``b``."""

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        sets = _gram_arrays(table.column("grams").combine_chunks())
        group = link_sets(sets, table.column("label").to_numpy(), percent)
        return pa.table({"a": pa.array(ids), "b": pa.array(ids[group])})

    return tiles.groupBy("family", "tile").applyInArrow(link, "a long, b long")


def part_marks(grams: np.ndarray, percent: int) -> np.ndarray:
    """Marks of the parts of a set; sets that link have one in common.

    The larger set of a pair decides how many n-grams the two can differ in
    and so the number of parts.  A set therefore has marks for its own size
    and for those of larger partners.  Empty parts say little: there are some
    parts to spare, and only a set with more empty ones marks them too.
    """
    place, value = mix(grams, 11), mix(grams, 12)
    first, last = np.searchsorted(SIZES, [len(grams), len(grams) * 100 // percent])
    marks = [np.zeros(0, dtype=np.uint64)]
    for size in SIZES[first : last + 1]:
        apart = 2 * size * (100 - percent) // (100 + percent)
        if not apart:
            continue
        spare = 1 + (apart + 1) // 8
        parts = apart + 1 + spare
        part = (place % np.uint64(parts)).astype(np.int64)
        total = mix(np.arange(parts, dtype=np.uint64) + np.uint64(size << 20), 13)
        np.add.at(total, part, value)
        held = np.bincount(part, minlength=parts) > 0
        marks.append(mix(total[held] if parts - held.sum() <= spare else total, 14))
    return np.concatenate(marks)


def _families(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``set_id`` and ``family`` of sets that may link: they have an equal part."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            ids, marks = [], [np.zeros(0, dtype=np.uint64)]
            for grams in _sets(batch.column("text"), width):
                set_id = _set_id(grams) if len(grams) else None
                if set_id is not None and set_id not in seen:
                    seen.add(set_id)
                    ids.append(set_id)
                    marks.append(part_marks(grams, percent))
            owners = np.repeat(np.array(ids, dtype=np.int64), [len(m) for m in marks[1:]])
            yield pa.RecordBatch.from_pydict({"mark": np.concatenate(marks).view(np.int64), "set_id": owners})
        release_memory()

    marked = docs.select("text").mapInArrow(mark, "mark long, set_id long")
    edges = marked.select(F.col("set_id").alias("a"), F.min("set_id").over(Window.partitionBy("mark")).alias("b"))
    return components(edges).select(F.col("node").alias("set_id"), F.col("root").alias("family"))


def candidates(docs: DataFrame, width: int, percent: int, signed: DataFrame) -> DataFrame:
    """Every set that may link with another one: ``set_id``, size ``n``, sorted ``grams`` and ``family``.

    ``signed`` has the signatures of ``docs``.  Sets of different families never link.
    """
    families = _families(docs, width, percent)
    classes = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("_id"))
    open_ = stored(classes.join(families.select("set_id"), "set_id"))
    size = open_.agg(F.sum(F.coalesce(F.octet_length(F.col("_id").cast("string")), F.lit(0)) + 32)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        open_ = F.broadcast(open_)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = list(_sets(batch.column("text"), width))
            ends = np.cumsum([0] + [len(g) for g in grams]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *grams]).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "set_id": batch.column("set_id"),
                "found": pa.array([_set_id(g) if len(g) else None for g in grams], pa.int64()),
                "n": pa.array([len(g) for g in grams], pa.int64()),
                "grams": pa.ListArray.from_arrays(ends, values),
            })
        release_memory()

    # A doc_id may stand on several texts; the one that has the set is kept.
    texts = docs.select("doc_id", "text").join(open_, F.col("doc_id").eqNullSafe(F.col("_id"))).select("set_id", "text")
    sets = stored(
        texts.mapInArrow(sets_of, "set_id long, found long, n long, grams array<long>")
        .where("found = set_id").drop("found").dropDuplicates(["set_id"])
    )
    shared = _shared_ngrams(sets, sets.agg(F.sum("n")).first()[0] or 0)
    kept = sets.join(shared, "set_id").where(f"100 * shared >= {percent} * n").drop("shared")
    return kept.join(families, "set_id")


def join_ngrams(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their ``width``-word n-grams.

    Two documents link when the intersection of their sets is at least
    ``percent`` of the union.  ``docs`` has ``doc_id`` and ``text``; the result
    has one row per row of it: ``doc_id``, ``n_shingles``, ``set_id`` and
    ``component_id``, the smallest ``doc_id`` reachable by links.  Fewer words
    than ``width`` make one n-gram; texts without words, and null ones, have
    an empty set and link with nothing.
    """
    spark = docs.sparkSession
    work_root(spark)
    ship_package(spark)
    signed = signatures(docs, width).checkpoint()
    sets = stored(candidates(docs, width, percent, signed))
    parts = F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("n") / TILE_NGRAMS)).cast("int").alias("parts")
    sizes = sets.groupBy("family").agg(parts)
    # Sets in order of a hash: the first ones of a cut family go to all of its tiles and tie them together.
    spread = F.xxhash64("set_id")
    cut = sizes.where("parts > 1")
    shared = (
        sets.join(cut, "family").select("family", "set_id", spread.alias("h"))
        .groupBy("family").agg(F.slice(F.sort_array(F.collect_set(F.when(F.col("h") % 64 == 0, F.col("h")))), 1, SHARED_SETS).alias("shared"))
    )
    placed = sets.join(sizes, "family").join(shared, "family", "left").withColumn("label", F.col("set_id"))
    own = F.array(F.pmod(spread, F.col("parts")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    tile = F.explode(F.when(F.array_contains("shared", spread), everywhere).otherwise(own)).alias("tile")
    links = _linked(placed.select("family", "set_id", "label", "grams", tile), percent).checkpoint()

    roots = links.select(F.col("a").alias("set_id"), F.col("b").alias("root"))
    if cut.head(1):
        # Sets of a cut family that are not in its main group meet every tile; pairs inside the main group are linked.
        groups = components(links).withColumnRenamed("node", "set_id")
        known = sets.select("family", "set_id", "n", "grams").join(cut, "family").join(groups, "set_id", "left")
        known = known.withColumn("label", F.coalesce("root", "set_id")).drop("root")
        main = (
            known.groupBy("family", "label").agg(F.count("*").alias("size"))
            .groupBy("family").agg(F.max_by("label", F.struct("size", "label")).alias("main"))
        )
        known = known.join(main, "family")
        apart = known.where("label != main")
        blocks = apart.groupBy("family").agg(F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("n") / TILE_NGRAMS)).cast("int").alias("blocks"))
        block = F.pmod(spread, F.col("blocks")).cast("int")
        rest = apart.join(blocks, "family")
        left = known.join(blocks, "family").select(
            "family", "set_id", "label", "grams", F.pmod(spread, F.col("parts")).cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        )
        right = rest.select("family", "set_id", "label", "grams", F.explode(everywhere).alias("part"), block.alias("block"))
        tiles = left.union(right).withColumn("tile", F.struct("part", "block"))
        links = links.union(_linked(tiles, percent)).checkpoint()
        roots = components(links).withColumnRenamed("node", "set_id")

    grouped = signed.select("doc_id", "n_shingles", "set_id").join(roots, "set_id", "left")
    # Documents without a set stand alone; the others take the smallest id of their group.
    group = F.coalesce("root", "set_id")
    least = grouped.where("set_id is not null").groupBy(group.alias("group")).agg(F.min("doc_id").alias("least"))
    return grouped.withColumn("group", group).join(least, "group", "left").select(
        "doc_id", "n_shingles", "set_id", F.coalesce("least", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``docs`` without the near copies of a document that has a smaller ``doc_id``."""
    groups = join_ngrams(docs, width, percent)
    dropped = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def ngram_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` whose sets of three-word shingles overlap by 90 % or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return join_ngrams(docs, width=3, percent=90).select("doc_id", "n_shingles", "component_id")
