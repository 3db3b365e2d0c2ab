"""Personal data in texts: known formats, and identifiers found by their context.

Four formats are sure: e-mail addresses, IP addresses, payment cards and
phone numbers.  Their occurrences are seeds.  The two words before a seed
form a pattern; patterns and the number-like words they precede make a
graph.  Patterns that mostly precede personal data raise the score of other
words they precede, which in turn raise these patterns.  Words with a high
final score are personal data too, wherever they occur.  They become seeds, whose
contexts form further patterns, until no new words are found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from thermoload.session import ship_package
from thermoload.storage import read_table, work_root

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# A pattern counts once it precedes this many different seeds; a word is accepted from this score on.
MIN_SEEDS = 5
MIN_SCORE = 0.8
# Spaced groups of digits are read as one number up to this many digits, the most that a bank account number has.
MAX_DIGITS = 34

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            done = match.end()
            yield start, done
        # No address can start before an at sign that failed and reach beyond it.
        done = max(done, at + 1)
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the sure formats, by start and kind; ends are exclusive."""
    found = [(s, 0, e) for s, e in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.groups()]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _context(text: str, start: int) -> str:
    """The two words before a position, lower-cased, digits masked."""
    before = text[max(0, start - 60) : start].lower().split()[-2:]
    return " ".join(re.sub("[0-9]", "0", w[-24:]) for w in before)


def _candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Words and spaced numbers that could identify someone and that no sure format covers.

    A word needs an at sign or six digits, a number six digits in all its groups.
    Any group may be a number's first, as a year or a count can stand before it.
    """
    words, i = [], 0
    ends = sorted((s, e) for s, _, e in spans)
    for start, end, stop in _marked_words(text):
        while i < len(ends) and ends[i][1] <= start:
            i += 1
        if i == len(ends) or ends[i][0] >= end:
            word = text[start:end]
            words.append((start, end, stop, len(_NOT_DIGIT.sub("", word)), "@" in word, bool(_GROUP.fullmatch(word))))
    found = []
    for at, (start, end, stop, digits, address, group) in enumerate(words):
        if address or digits >= 6:
            found.append((start, end))
        last = at
        while group and last + 1 < len(words):
            following = words[last + 1]
            open_end = text[end:stop] in ("", ")") and text[stop : stop + 1] in (" ", "\t")
            if not (open_end and following[0] == stop + 1 and following[5] and digits + following[3] <= MAX_DIGITS):
                break
            last, end, stop, digits = last + 1, following[1], following[2], digits + following[3]
        if last > at and digits >= 6:
            found.append((start, end))
    return found


# From the first digit or at sign of a word to its end.
_MARKED = re.compile(r"[0-9@][^\x20\x09-\x0D]*")
_SPACES = " \t\n\x0b\x0c\r"
# A group of a spaced number; the first of an account number may begin with its country.
_GROUP = re.compile(r"[(+]*[A-Za-z]{0,2}[0-9][0-9()/.-]*")
_MARKS = re.compile(r"[\W_]+")


def _marked_words(text: str) -> Iterator[tuple[int, int, int]]:
    """Words with a digit or an at sign: start, end without closing marks, and end."""
    for m in _MARKED.finditer(text):
        start = m.start()
        while start and text[start - 1] not in _SPACES:
            start -= 1
        end = m.end()
        while end - 1 > start and text[end - 1] in ".,;:!?)":
            end -= 1
        yield start, end, m.end()


def _plain(word: str) -> str:
    """A candidate as it is compared: numbers are the same however they are grouped or enclosed."""
    return word.lower().lstrip("(<[\"'") if "@" in word else _MARKS.sub("", word.lower())


def mark_spans(docs: DataFrame) -> DataFrame:
    """Sure spans and further candidates of every row of ``docs``: ``known``, ``others``; the text is dropped."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("text", "known", "others")]
    span = ArrayType(StructType.fromDDL("start int, kind int, end int, value string, context string"))
    schema = docs.select(*[f"`{c}`" for c in kept]).schema.add("known", span).add("others", span)
    kinds = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("context", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, others = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = known_spans(text)
                known.append([(s, k, e, text[s:e].lower(), _context(text, s)) for s, k, e in spans])
                others.append([(s, -1, e, _plain(text[s:e]), _context(text, s)) for s, e in _candidates(text, spans)])
            columns = {c: batch.column(c) for c in kept}
            columns |= {"known": _structs(known, kinds), "others": _structs(others, kinds)}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(*[f"`{c}`" for c in kept], "text").mapInArrow(find, schema)


def _structs(rows: list[list[tuple]], kind: pa.DataType) -> pa.Array:
    names = [f.name for f in kind.value_type]
    return pa.array([[dict(zip(names, x)) for x in row] for row in rows], kind)


def learn_identifiers(marked: DataFrame) -> DataFrame:
    """Unseen identifiers: ``value``, ``kind`` and ``score``, from scored pattern graphs.

    Words accepted in one graph are seeds of the next, with all their contexts,
    until a graph accepts none.
    """
    known = marked.select(F.explode("known").alias("s")).select("s.context", "s.value", "s.kind")
    seeds = known.where("context != ''").distinct().checkpoint()
    others = (
        marked.select(F.explode("others").alias("s")).select("s.context", "s.value").where("context != ''").distinct().checkpoint()
    )
    accepted = None
    while True:
        fresh = _accepted_words(seeds, others).checkpoint()
        accepted = fresh if accepted is None else accepted.union(fresh)
        if fresh.isEmpty():
            return accepted
        seeds = seeds.union(others.join(fresh, "value").select("context", "value", "kind")).checkpoint()
        others = others.join(fresh, "value", "left_anti").checkpoint()


def _accepted_words(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """Words of ``others`` that patterns of the seeds mark as personal data.

    A pattern's score for a kind is the mean score of the different words it
    precedes, counted with one word of score 0 more; a word's score is that of its
    best pattern.  Seeds have score 1.
    """
    patterns = seeds.groupBy("context", "kind").agg(F.count("*").alias("n_seeds")).where(F.col("n_seeds") >= MIN_SEEDS)
    # Only words that follow a pattern take part.
    graph = others.join(patterns, "context").withColumn("score", F.lit(0.0)).checkpoint()
    wrong = seeds.groupBy("context").agg(F.count("*").alias("n_all"))
    sizes = patterns.join(wrong, "context").checkpoint()
    for _ in range(ROUNDS):
        found = graph.groupBy("context", "kind").agg(F.sum("score").alias("sum"), F.count("*").alias("n"))
        mean = (F.col("n_seeds") + F.coalesce("sum", F.lit(0.0))) / (F.col("n_all") + F.coalesce("n", F.lit(0)) + 1)
        scored = sizes.join(found, ["context", "kind"], "left").select("context", "kind", mean.alias("pattern_score"))
        values = graph.join(scored, ["context", "kind"]).groupBy("value", "kind").agg(F.max("pattern_score").alias("score"))
        graph = graph.drop("score").join(values, ["value", "kind"]).checkpoint()
    best = graph.where(F.col("score") >= MIN_SCORE).groupBy("value")
    return best.agg(F.max(F.struct("score", (-F.col("kind")).alias("order"))).alias("b")).select(
        "value", (-F.col("b.order")).alias("kind"), "b.score"
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data of every row of ``docs`` (column ``text``), which loses its text.

    Adds ``known`` (sure formats) and ``found`` (sure formats and identifiers
    found by context): arrays of (start, kind, end), by start, then kind,
    counted in characters, ends exclusive.  Null and empty texts have none;
    repeated rows are kept and treated alike.
    """
    work_root(docs.sparkSession)
    marked = mark_spans(docs).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    accepted = learn_identifiers(marked)
    extra = (
        marked.select("_row", F.explode("others").alias("s"))
        .select("_row", "s.start", "s.end", "s.value")
        .join(accepted, "value")
        .groupBy("_row", "start")
        .agg(F.max(F.struct("end", "kind")).alias("s"))
        .select("_row", "start", "s.kind", "s.end")
        .groupBy("_row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("extra"))
    )

    def plain(spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    all_spans = F.array_sort(F.concat(plain("known"), F.coalesce("extra", none)))
    return (
        marked.drop("others")
        .join(extra, "_row", "left")
        .withColumns({"known": plain("known"), "found": all_spans})
        .drop("_row", "extra")
    )


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[email]``; other columns stay.

    Where spans overlap, the one that starts first is replaced and the rest of the others with it.
    """
    key = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash")]
    spans = (
        find_personal_data(docs.select(*key, "text"))
        .where(F.size("found") > 0)
        .groupBy("_id", "_text_hash")
        .agg(F.first("found").alias("_found"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    joined = docs.join(spans, same, "left")
    tags = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(fresh, F.concat(state["done"], gap, tags[span["kind"]])).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    rest = lambda state: F.concat(state["done"], F.substr(text, state["at"] + 1, F.length(text)))
    redacted = F.when(F.col("_found").isNull(), text).otherwise(F.aggregate("_found", start, step, rest))
    return joined.withColumn("text", redacted).select(*[f"`{c}`" for c in docs.columns])


def _count(spans: str, kind: int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in all ``documents``."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [_count("known", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text("known"), 256).alias("base_sha256"), span_text("found").alias("spans"))
