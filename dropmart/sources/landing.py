"""Files in the landing area: format, charset and separator detection, header names, cells.

Input is a DataFrame shaped like Spark's ``binaryFile`` source — ``path``,
``modification_time`` (or ``modificationTime``), ``length``, ``content`` — one row per file.
Every file is judged on its own bytes, never on its name or neighbours, with built-in
expressions only (but for the cells of Parquet files): binary prefix tests, ``is_valid_utf8``, ``decode`` behind a CASE on the
detected charset (so it never sees bytes it cannot decode), and array higher-order
functions for line and field work. Nothing leaves the executors and nothing shuffles except
where files are grouped by folder or feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARQUET_MAGIC_HEX = "50415231"  # ASCII 'PAR1' at both ends of a Parquet file
UTF16_MARKS_HEX = ("FFFE", "FEFF")  # UTF-16 byte-order marks, little and big endian
UTF8_MARK_HEX = "EFBBBF"  # UTF-8 byte-order mark
SNIFF_CHARS = 2048  # characters of a file inspected to pick its separator
# Candidate separators, in order of preference on ties: semicolon, comma, tab, pipe.
CANDIDATES = [";", ",", "\t", "|"]

# Characters kept in a column name: letters and digits of any script, and underscore.
_NOT_NAME_CHAR = r"[^\p{L}\p{N}_]"


# ---------------------------------------------------------------- format and charset


def file_format(content: str = "content", length: str = "length") -> Column:
    """'parquet' when the bytes start and end with PAR1, 'empty' for length 0, else 'csv'."""
    c = F.col(content)
    head = F.hex(F.substring(c, 1, 4))
    tail = F.hex(F.substring(c, -4, 4))
    is_parquet = (F.length(c) >= 8) & (head == PARQUET_MAGIC_HEX) & (tail == PARQUET_MAGIC_HEX)
    return F.when(is_parquet, "parquet").when(F.col(length) == 0, "empty").otherwise("csv")


def _mark(content: str = "content") -> tuple[Column, Column]:
    c = F.col(content)
    return F.hex(F.substring(c, 1, 2)), F.hex(F.substring(c, 1, 3))


def has_mark(content: str = "content") -> Column:
    two, three = _mark(content)
    return two.isin(*UTF16_MARKS_HEX) | (three == UTF8_MARK_HEX)


def file_encoding(content: str = "content") -> Column:
    """'UTF-16' after a UTF-16 mark; 'UTF-8' after a UTF-8 mark or when every byte is valid
    UTF-8; otherwise 'ISO-8859-1'. The whole content is examined."""
    two, three = _mark(content)
    valid_utf8 = F.expr(f"is_valid_utf8(cast({content} as string))")
    return F.when(two.isin(*UTF16_MARKS_HEX), "UTF-16").when((three == UTF8_MARK_HEX) | valid_utf8, "UTF-8").otherwise("ISO-8859-1")


def fits_encoding(encoding: Column, content: str = "content") -> Column:
    """Whether a file's bytes can be text in ``encoding``: no byte is invalid, no mark says otherwise."""
    enc = F.upper(encoding)
    valid_utf8 = F.expr(f"is_valid_utf8(cast({content} as string))")
    fits = F.when(enc == "UTF-16", file_encoding(content) == "UTF-16").when(enc.isin("ISO-8859-1", "LATIN1"), ~has_mark(content)).otherwise(valid_utf8)
    return F.coalesce(fits, F.lit(False))


def decode_text(encoding: Column, content: str = "content") -> Column:
    """File text in ``encoding``, without a byte-order mark; never raises on bad bytes.

    UTF-16 input is cut to an even number of bytes, and UTF-8 input that is not valid is
    repaired (invalid sequences become U+FFFD) — only files read with options that do not
    fit them (a registry entry) need that.
    """
    c = F.col(content)
    even = F.expr(f"substring({content}, 1, cast(floor(length({content}) / 2) * 2 as int))")
    utf8 = F.expr(f"make_valid_utf8(cast({content} as string))")
    enc = F.upper(encoding)
    text = (
        F.when(enc == "UTF-16", F.decode(even, "UTF-16"))
        .when(enc.isin("ISO-8859-1", "LATIN1"), F.decode(c, "ISO-8859-1"))
        .otherwise(utf8)
    )
    return F.regexp_replace(text, "^\ufeff", "")


# ---------------------------------------------------------------- separator


def sniff_lines(text: Column, limit: int = SNIFF_CHARS) -> Column:
    """Non-empty lines of the first ``limit`` characters, minus a last line the cut left
    incomplete (unless it is the only one); CR before LF removed."""
    prefix = F.substring(text, 1, limit)
    parts = F.split(prefix, "\n")
    after = F.substring(text, limit + 1, 1)
    cut_inside_line = (F.length(text) > limit) & ~after.isin("\n", "\r") & (F.size(parts) > 1)
    kept = F.when(cut_inside_line, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    no_cr = F.transform(kept, lambda ln: F.regexp_replace(ln, "\r$", ""))
    return F.filter(no_cr, lambda ln: ln != "")


def pick_delimiter(lines: Column) -> Column:
    """The separator whose count is the same and non-zero on every line (greatest such count,
    earlier candidate on ties); else the one occurring most (earlier on ties); else NULL.
    Quoted spans are removed before counting."""
    unquoted = F.transform(lines, lambda ln: F.regexp_replace(ln, '"[^"]*"', ""))
    scored = []
    def occurrences(cand: str):
        return lambda ln: F.length(ln) - F.length(F.replace(ln, F.lit(cand), F.lit("")))

    for i, cand in enumerate(CANDIDATES):
        counts = F.transform(unquoted, occurrences(cand))
        lo, hi = F.array_min(counts), F.array_max(counts)
        total = F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)
        consistent = (F.size(counts) > 0) & (lo == hi) & (lo > 0)
        scored.append(
            F.struct(
                consistent.alias("ok"),
                hi.alias("per_line"),
                total.alias("total"),
                F.lit(-i).alias("rank"),
                F.lit(cand).alias("sep"),
            )
        )
    arr = F.array(*scored)
    best_consistent = F.array_max(
        F.transform(F.filter(arr, lambda s: s["ok"]), lambda s: F.struct(s["per_line"], s["rank"], s["sep"]))
    )
    best_total = F.array_max(
        F.transform(F.filter(arr, lambda s: s["total"] > 0), lambda s: F.struct(s["total"], s["rank"], s["sep"]))
    )
    return F.coalesce(best_consistent["sep"], best_total["sep"])


def profile_files(files: DataFrame) -> DataFrame:
    """Add ``format``, ``encoding``, ``has_mark``, ``delimiter`` and ``lines_seen`` to each file.

    Encoding and separator are NULL for Parquet and empty files. Each step is its own column
    so that the decoded text is computed once per file.
    """
    fmt = file_format()
    out = files.withColumn("format", fmt)
    is_text = F.col("format") == "csv"
    out = out.withColumn("encoding", F.when(is_text, file_encoding())).withColumn("has_mark", F.when(is_text, has_mark()))
    out = out.withColumn("_sniff", F.when(is_text, F.substring(decode_text(F.col("encoding")), 1, SNIFF_CHARS + 1)))
    out = out.withColumn("_lines", sniff_lines(F.col("_sniff")))
    return out.withColumn("delimiter", pick_delimiter(F.col("_lines"))).withColumn(
        "lines_seen", F.size("_lines").cast("int")
    ).drop("_lines", "_sniff")


# ---------------------------------------------------------------- fields and headers


def _field_pattern(sep: Column) -> Column:
    """Regex matching one separator-led field: a quoted field (doubled quotes inside) or a run
    of non-separator characters. Lines are parsed with the separator prepended, so every
    match consumes at least one character."""
    outside = F.when(sep == "|", F.lit("\\|")).otherwise(sep)
    inside = F.when(sep == "|", F.lit("|")).otherwise(sep)
    return F.concat(outside, F.lit('("(?:[^"]++|"")*+"|[^'), inside, F.lit("]*)"))


def split_fields(line: Column, sep: Column) -> Column:
    """Fields of a delimited line; quotes around a field are removed, '""' becomes '"'."""
    raw = F.regexp_extract_all(F.concat(sep, line), _field_pattern(sep), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def data_lines(text: Column) -> Column:
    """Non-empty lines of a text, split at LF or CRLF."""
    return F.filter(F.split(text, "\r?\n"), lambda ln: ln != "")


def clean_names(originals: Column) -> Column:
    """Usable column names for header fields.

    Characters other than letters, digits and underscore are deleted; an empty result
    becomes ``col_<position>``; a name equal, ignoring case, to an earlier one gets the
    smallest suffix ``_2``, ``_3``, ... that is unused so far.
    """
    stripped = F.transform(
        originals,
        lambda o, i: F.when(
            F.regexp_replace(o, _NOT_NAME_CHAR, "") == "", F.concat(F.lit("col_"), (i + 1).cast("string"))
        ).otherwise(F.regexp_replace(o, _NOT_NAME_CHAR, "")),
    )

    def add(acc: Column, name: Column) -> Column:
        used = F.transform(acc, lambda a: F.lower(a))
        suffixes = F.sequence(F.lit(2), F.size(acc) + 2)
        free = F.filter(
            suffixes, lambda k: ~F.array_contains(used, F.lower(F.concat(name, F.lit("_"), k.cast("string"))))
        )
        chosen = F.when(~F.array_contains(used, F.lower(name)), name).otherwise(
            F.concat(name, F.lit("_"), F.element_at(free, 1).cast("string"))
        )
        return F.concat(acc, F.array(chosen))

    return F.aggregate(stripped, F.array().cast("array<string>"), add)


def with_parsed_text(files: DataFrame, encoding: Column, sep: Column) -> DataFrame:
    """Add ``_sep``, ``_header`` (original fields), ``_names`` (cleaned) and ``_rows`` (data
    lines), each computed once from the decoded text."""
    # Without a separator a line is one field; no text holds the stand-in.
    out = files.withColumn("_sep", F.coalesce(sep, F.lit("\x00"))).withColumn("_lines", data_lines(decode_text(encoding)))
    out = out.withColumn("_header", split_fields(F.try_element_at("_lines", F.lit(1)), F.col("_sep")))
    out = out.withColumn("_names", clean_names(F.col("_header")))
    rows = F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    return out.withColumn("_rows", rows).drop("_lines")


def header_names(profiled: DataFrame) -> DataFrame:
    """One row per header field of each delimited file: position, original and cleaned name."""
    text_files = profiled.filter(F.col("format") == "csv")
    # A file without lines has a NULL header, which posexplode turns into no rows. (A filter
    # on the derived header would make the optimizer re-derive the whole parse expression.)
    parsed = with_parsed_text(text_files, F.col("encoding"), F.col("delimiter"))
    zipped = parsed.select("path", F.posexplode_outer(F.arrays_zip("_header", "_names")).alias("_p", "_z"))
    return zipped.filter(F.col("_p").isNotNull()).select(
        "path",
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_z._header").alias("original"),
        F.col("_z._names").alias("cleaned"),
    )


def cells(files: DataFrame, encoding: Column, sep: Column, keep: list[str] | None = None) -> DataFrame:
    """One row per data line and header column: row_no from 1, cleaned column name, value.

    A value is NULL when its field is empty or the line is short; fields beyond the header
    are dropped. ``files`` must hold ``path`` and ``content``.
    """
    keep = keep or []
    parsed = with_parsed_text(files, encoding, sep).select(*keep, "path", "_names", "_rows", "_sep")
    # Outer generators plus a filter on the generated position: an inner explode would make
    # the optimizer infer a size(array) > 0 filter over the whole parse expression.
    lines = parsed.select(*keep, "path", "_names", "_sep", F.posexplode_outer("_rows").alias("_i", "_line"))
    lines = lines.filter(F.col("_i").isNotNull())
    lines = lines.withColumn("_fields", split_fields(F.col("_line"), F.col("_sep")))
    exploded = lines.select(
        *keep,
        "path",
        (F.col("_i") + 1).cast("int").alias("row_no"),
        "_fields",
        F.posexplode_outer("_names").alias("_c", "column_name"),
    ).filter(F.col("_c").isNotNull())
    value = F.try_element_at(F.col("_fields"), (F.col("_c") + 1).cast("int"))
    return exploded.select(*keep, "path", "row_no", "column_name", F.when(value != "", value).alias("value"))


def parquet_cells(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The cells of Parquet files, as ``cells`` gives them for text, and ``unread``.

    Values are given as text. A damaged file has one row without a cell, and ``unread`` says so.
    """
    same = [*(keep or []), "path"]
    fields = files.select(*same).schema.add("row_no", "integer").add("column_name", "string").add("value", "string").add("unread", "string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                known = [batch.column(name)[row] for name in same]

                def rows(numbers: list, name: str | None, values: list, unread: str | None = None) -> pa.RecordBatch:
                    n = len(numbers)
                    texts = [pa.array(x, pa.string()) for x in ([name] * n, values, [unread] * n)]
                    return pa.RecordBatch.from_arrays([*[pa.repeat(x, n) for x in known], pa.array(numbers, pa.int32()), *texts], fields.names)

                try:
                    file = pq.ParquetFile(pa.BufferReader(batch.column("content")[row].as_buffer()))
                    names, done = clean_name_list(file.schema_arrow.names), 0
                    for part in file.iter_batches():
                        numbers = list(range(done + 1, done + part.num_rows + 1))
                        for name, column in zip(names, part.columns):
                            yield rows(numbers, name, [None if v is None or v == "" else str(v) for v in column.to_pylist()])
                        done += part.num_rows
                except (pa.ArrowException, OSError):
                    yield rows([None], None, [None], "damaged Parquet file")

    return files.select(*same, "content").mapInArrow(read, fields)


# ---------------------------------------------------------------- folders and feeds


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def feed_path_of(path: Column) -> Column:
    """Folder of the feed: the path before its ``/year/month/day/`` folders."""
    return F.regexp_extract(path, r"^(.*)/[0-9]+/[0-9]+/[0-9]+/[^/]*$", 1)


def feed_name_of(feed_path: Column) -> Column:
    return F.regexp_extract(feed_path, r"([^/]+)$", 1)


def folder_consistency(profiled: DataFrame) -> DataFrame:
    """Per folder: file counts and the distinct formats, charsets and separators of its
    non-empty files; consistent when they agree."""
    nonempty = F.col("length") > 0
    g = profiled.groupBy(folder_of(F.col("path")).alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(~nonempty, 1)).alias("empty_files"),
        F.array_sort(F.collect_set(F.when(nonempty, F.col("format")))).alias("formats"),
        F.array_sort(F.collect_set(F.when(nonempty, F.col("encoding")))).alias("encodings"),
        F.array_sort(F.collect_set(F.when(nonempty, F.col("delimiter")))).alias("delimiters"),
    )
    one_format = F.size("formats") == 1
    csv_ok = (F.element_at("formats", 1) != "csv") | ((F.size("encodings") == 1) & (F.size("delimiters") == 1))
    return g.withColumn("consistent", one_format & csv_ok)


def clean_name_list(originals: list[str]) -> list[str]:
    """The column-name rule of ``clean_names`` applied to a DataFrame's own column names
    (schema metadata on the driver, not data)."""
    import re

    out: list[str] = []
    for i, o in enumerate(originals):
        name = re.sub(r"[^\w]", "", o or "") or f"col_{i + 1}"
        used = {u.lower() for u in out}
        if name.lower() in used:
            k = 2
            while f"{name}_{k}".lower() in used:
                k += 1
            name = f"{name}_{k}"
        out.append(name)
    return out


def with_clean_names(df: DataFrame) -> DataFrame:
    """Rename columns by position to cleaned names, keeping each original name as the
    column comment ``original_name: <name>``."""
    from dropmart.sources.tables import with_comments

    originals = df.columns
    cleaned = clean_name_list(originals)
    renamed = df.toDF(*cleaned)
    return with_comments(renamed, {c: f"original_name: {o}" for c, o in zip(cleaned, originals)})
