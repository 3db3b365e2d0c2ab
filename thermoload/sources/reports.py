"""Weather-station report files: lines, headers, fields and typed readings.

A report file is a preamble, one ``;``-separated header line starting with
``Estacao;``, data lines and footers.  Every file names its own columns, so
fields are matched to names through the file's header.  The work is split in
two passes that scale with the number of lines:

* the header of each file is found by a grouped aggregation over header
  lines only (partial aggregation, one small row per file), and
* every line is joined to its file's header, broadcasting the header table
  when its row count is checked small, otherwise by a shuffled join on the
  file name.

Line order comes from the stored line number, never from row order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.functions.parsing import STATION_PATTERN, strip_blanks
from thermoload.operators.joins import maybe_broadcast

HEADER_MARKER = "Estacao;"
SEPARATOR = ";"

# Feeds: name, input table and the measure columns its files carry.
MAIN_FEED = "main"
TEMPERATURE_FEED = "temperature"
HUMIDITY_WIND_FEED = "humidity_wind"

FEED_TABLES = {
    MAIN_FEED: "daily_reports",
    TEMPERATURE_FEED: "temperature_reports",
    HUMIDITY_WIND_FEED: "humidity_wind_reports",
}

KEY_COLUMNS = ("data", "hora")
TEMPERATURE_MEASURES = ("tempmaxima", "tempminima", "temp_comp_media")
HUMIDITY_WIND_MEASURES = ("umidade_relativa_media", "velocidade_do_vento_media")
ALL_MEASURES = TEMPERATURE_MEASURES + HUMIDITY_WIND_MEASURES

FEED_MEASURES = {
    MAIN_FEED: ALL_MEASURES,
    TEMPERATURE_FEED: TEMPERATURE_MEASURES,
    HUMIDITY_WIND_FEED: HUMIDITY_WIND_MEASURES,
}

# Bound on the number of files whose headers are broadcast to every task.
HEADER_BROADCAST_ROWS = 500_000


def _file_keys(df: DataFrame) -> list[str]:
    return ["feed", "file_name"] if "feed" in df.columns else ["file_name"]


def scan_report_lines(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    pattern: str | None = None,
) -> DataFrame:
    """Read every report file below ``path`` as (file_name, line_no, line) rows.

    Each file is one binary record decoded on an executor and split into its
    lines there, so no shuffle is involved; ``line_no`` is the 1-based
    position of the line in its file.  ISO-8859-1 cannot fail to decode and
    keeps ASCII intact; pass "UTF-8" for files known to be UTF-8.
    ``file_name`` is the path relative to ``path``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(path)
    root = path.rstrip("/") + "/"
    text = F.decode(F.col("content"), encoding)
    lines = F.split(F.regexp_replace(text, r"\n$", ""), "\n", -1)
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _regex_quote(root.split("://")[-1]), "")
    return files.select(
        relative.alias("file_name"), F.posexplode(lines).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def file_texts(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", pattern: str | None = None) -> DataFrame:
    """Every report file below ``path`` as one row: (file_name, text), decoded on executors."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    root = path.rstrip("/") + "/"
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _regex_quote(root.split("://")[-1]), "")
    return reader.load(path).select(relative.alias("file_name"), F.decode(F.col("content"), encoding).alias("text"))


def parse_report_files(files: DataFrame, columns: Sequence[str], keep_source: bool = True) -> DataFrame:
    """Parse whole report files (file_name, text) into text readings in one pass.

    Each file is one row, so its header is found with array functions inside
    the row and its data lines are exploded from it: no join and no shuffle.
    The rules are those of :func:`read_station_reports` (first ``Estacao;``
    line, last header token dropped, station code required).
    """
    lines = F.split(F.regexp_replace("text", r"\n$", ""), "\n", -1)
    trimmed = F.transform(lines, strip_blanks)
    first = F.array_position(F.transform("trimmed", lambda t: t.startswith(HEADER_MARKER)), True)
    staged = files.select("file_name", trimmed.alias("trimmed")).withColumn("header_line_no", first.cast("int"))
    staged = staged.where(F.col("header_line_no") > 0)
    header = F.element_at("trimmed", F.col("header_line_no"))
    pieces = F.split(header, SEPARATOR, -1)
    tokens = F.slice(pieces, 1, F.size(pieces) - 1)
    staged = staged.withColumn("names", normalize_names(tokens))
    exploded = staged.select(
        "file_name", "header_line_no", "names", F.posexplode("trimmed").alias("p0", "text")
    ).withColumn("line_no", (F.col("p0") + 1).cast("int"))
    after = exploded.where((F.col("line_no") > F.col("header_line_no")) & (F.length("text") > 0))
    after = after.withColumn("pieces", F.split("text", SEPARATOR, -1))
    return parse_report_rows(after, columns, keep_source=keep_source)


def parse_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text readings of whole report files (``feed``, ``file_name``, ``text``), and the files that have no header.

    Like :func:`parse_report_files`, but a file without a header gives one row
    whose ``station`` is NULL, so both results come from one pass over the texts.
    """
    lines = F.transform(F.split("text", "\n", -1), strip_blanks)
    header_no = F.array_position(F.transform("lines", lambda t: t.startswith(HEADER_MARKER)), True).cast("int")
    staged = files.select("feed", "file_name", lines.alias("lines")).withColumn("header_no", header_no)
    tokens = F.split(F.get("lines", F.col("header_no") - 1), SEPARATOR, -1)
    body = F.slice("lines", F.col("header_no") + 1, F.greatest(F.size("lines") - F.col("header_no"), F.lit(0)))
    # The columns are found before the lines are dealt out: otherwise every line would carry its whole file along.
    named = staged.withColumn("names", normalize_names(F.slice(tokens, 1, F.size(tokens) - 1)))
    places = [_place(c) for c in columns]
    whole = named.select(
        "feed", "file_name", *[_position(c).alias(_place(c)) for c in columns],
        F.when(F.col("header_no") > 0, body).alias("body"), F.coalesce(F.col("header_no") > 0, F.lit(False)).alias("headed"),
    )
    rows = whole.select("feed", "file_name", *places, "headed", F.explode_outer("body").alias("line"))
    rows = rows.withColumn("pieces", F.split("line", SEPARATOR, -1))
    kept = rows.where(~F.col("headed") | station_field_ok(F.col("pieces")))
    station = strip_blanks(F.get("pieces", 0)).try_cast("long").alias("station")
    return kept.select("feed", "file_name", station, *[_field(c, F.col(_place(c))) for c in columns])


def _regex_quote(text: str) -> str:
    special = set(r".^$*+?{}[]\|()")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def tag_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Add the feed name to a table of report lines."""
    return lines.select(F.lit(feed).alias("feed"), "file_name", "line_no", "line")


def report_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines, trimmed of spaces, tabs and carriage returns.

    Output: the input keys, ``line_no`` and ``text`` (the trimmed line).
    """
    keys = _file_keys(lines)
    text = strip_blanks("line")
    return lines.select(*keys, "line_no", text.alias("text")).where(F.length("text") > 0)


def normalize_names(tokens: F.Column) -> F.Column:
    """Lower-case header names and replace every space with '_'."""
    return F.transform(tokens, lambda t: F.replace(F.lower(t), F.lit(" "), F.lit("_")))


def report_headers(text_lines: DataFrame) -> DataFrame:
    """Each file's first ``Estacao;`` line and its column names.

    ``text_lines`` is the output of :func:`report_lines`.  Returns one row per
    file that has a header: ``header_line_no``, ``tokens`` (the header split on
    ';' with the last piece dropped, as written), ``names`` (tokens lower-cased
    with spaces as '_') and ``header_lines`` (how many header lines the file
    has).  Files without a header have no row.
    """
    keys = _file_keys(text_lines)
    header = (
        text_lines.where(F.col("text").startswith(HEADER_MARKER))
        .groupBy(*keys)
        .agg(
            F.min("line_no").alias("header_line_no"),
            F.min_by("text", "line_no").alias("header_text"),
            F.count(F.lit(1)).alias("header_lines"),
        )
    )
    pieces = F.split("header_text", SEPARATOR, -1)
    tokens = F.slice(pieces, 1, F.size(pieces) - 1)
    return header.select(
        *keys,
        F.col("header_line_no").cast("int").alias("header_line_no"),
        tokens.alias("tokens"),
        normalize_names(tokens).alias("names"),
        "header_lines",
    )


def lines_after_header(text_lines: DataFrame, headers: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Trimmed lines that follow their file's header, with the header attached.

    Adds ``pieces`` (the line split on ';') and the header columns.  Lines of
    files without a header are dropped.  The ``columns`` to be read are looked
    up in each header once, not again for every line.
    """
    keys = _file_keys(text_lines)
    h = headers.withColumns({_place(c): _position(c) for c in columns})
    for k in keys:
        h = h.withColumnRenamed(k, f"__h_{k}")
    h = maybe_broadcast(h, HEADER_BROADCAST_ROWS)
    cond = None
    for k in keys:
        c = text_lines[k] == h[f"__h_{k}"]
        cond = c if cond is None else cond & c
    cond = cond & (text_lines["line_no"] > h["header_line_no"])
    joined = text_lines.join(h, cond, "inner").drop(*[f"__h_{k}" for k in keys])
    return joined.withColumn("pieces", F.split("text", SEPARATOR, -1))


def station_field_ok(pieces: F.Column) -> F.Column:
    """True when the first field of a line, trimmed, is a station code."""
    return strip_blanks(F.get(pieces, 0)).rlike(STATION_PATTERN)


def report_fields(after_header: DataFrame) -> DataFrame:
    """One row per (line, header position): the named text field of every line.

    ``value`` is the field at that position, '' when empty and NULL when the
    line has fewer fields; fields beyond the header are not output.  Footers
    and repeated headers are included, since no station check is made.
    """
    keys = _file_keys(after_header)
    exploded = after_header.select(
        *keys, "line_no", "pieces", F.posexplode("names").alias("p0", "column_name")
    )
    return exploded.select(
        *keys,
        "line_no",
        (F.col("p0") + 1).cast("int").alias("position"),
        "column_name",
        F.get("pieces", F.col("p0")).alias("value"),
    )


def _place(name: str) -> str:
    return f"__at_{name}"


def _position(name: str) -> F.Column:
    """Index of a column in its file's header, NULL where the header lacks it."""
    pos = F.array_position("names", name)
    return F.when(pos > 0, (pos - 1).cast("int"))


def _field(name: str, place: F.Column) -> F.Column:
    return F.get("pieces", place).alias(name)


def parse_report_rows(
    after_header: DataFrame, columns: Sequence[str], keep_source: bool = True
) -> DataFrame:
    """Data rows with a numeric station, one text column per requested name.

    Fields are matched to the file's normalized header names by position:
    missing trailing fields are NULL, extra fields are ignored and empty
    fields stay ''.  A requested column absent from a file's header is NULL.
    Lines whose first field is not a station code (footers, notes, repeated
    headers) are left out.
    """
    keys = _file_keys(after_header)
    # The first field is cut from the text: Spark checks it before it splits the line.
    kept = after_header.where(strip_blanks(F.substring_index("text", SEPARATOR, 1)).rlike(STATION_PATTERN))
    station = strip_blanks(F.get("pieces", 0)).try_cast("long").alias("station")
    source = [*keys, "line_no"] if keep_source else (["feed"] if "feed" in keys else [])
    places = {c: F.col(_place(c)) if _place(c) in after_header.columns else _position(c) for c in columns}
    return kept.select(*source, station, *[_field(c, place) for c, place in places.items()])


def rejected_rows(after_header: DataFrame) -> DataFrame:
    """Lines after a header whose first field is not a station code."""
    keys = _file_keys(after_header)
    return after_header.where(~station_field_ok(F.col("pieces"))).select(*keys, "line_no", "text")


def distinct_header_names(headers: DataFrame) -> list[str]:
    """Distinct normalized names over all headers, in order of first position.

    Collects one small row per distinct name (never lines or files).
    """
    rows = (
        headers.select(F.posexplode("names").alias("p", "name"))
        .groupBy("name")
        .agg(F.min("p").alias("p"))
        .orderBy("p", "name")
        .collect()
    )
    return [r["name"] for r in rows]


def read_station_reports(
    lines: DataFrame, columns: Iterable[str] | None = None, keep_source: bool = False
) -> DataFrame:
    """Load report lines with differing headers as one table of text rows.

    ``lines`` has (file_name, line_no, line), optionally with ``feed``.  With
    ``columns=None`` every name any header declares becomes a column; that
    needs one small job listing the distinct names.  ``station`` is a long;
    all other fields stay text.  With ``keep_source`` the file name and line
    number are kept.
    """
    text = report_lines(lines)
    headers = report_headers(text)
    if columns is None:
        columns = [c for c in distinct_header_names(headers) if c != "estacao"]
    columns = list(columns)
    after = lines_after_header(text, headers, columns)
    return parse_report_rows(after, columns, keep_source=keep_source)


def files_without_header(lines: DataFrame) -> DataFrame:
    """Files that have no ``Estacao;`` header line and so yield no rows."""
    headed = F.max(F.coalesce(strip_blanks("line").startswith(HEADER_MARKER), F.lit(False)))
    return lines.groupBy(*_file_keys(lines)).agg(headed.alias("headed")).where("not headed").drop("headed")
