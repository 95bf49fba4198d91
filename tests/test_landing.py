"""Landing-file jobs against a plain-Python reading of the same bytes, file by file."""

import csv
import datetime as dt
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from dropmart.plans import landing_jobs
from dropmart.sources import landing
from dropmart.sources.registry import misread_files, read_registered
from tests.conftest import data_dir

MARKS16 = (b"\xff\xfe", b"\xfe\xff")
MARK8 = b"\xef\xbb\xbf"


def py_format(content: bytes, length: int) -> str:
    if len(content) >= 8 and content[:4] == b"PAR1" and content[-4:] == b"PAR1":
        return "parquet"
    return "empty" if length == 0 else "csv"


def py_encoding(b: bytes) -> str:
    if b[:2] in MARKS16:
        return "UTF-16"
    if b[:3] == MARK8:
        return "UTF-8"
    try:
        b.decode("utf-8")
        return "UTF-8"
    except UnicodeDecodeError:
        return "ISO-8859-1"


def py_text(b: bytes, enc: str) -> str:
    if enc == "UTF-16":
        t = b[: len(b) // 2 * 2].decode("utf-16")
    elif enc == "UTF-8":
        t = b.decode("utf-8", errors="replace")
    else:
        t = b.decode("latin-1")
    return t[1:] if t.startswith("﻿") else t


def py_delimiter(text: str):
    prefix = text[:2048]
    parts = prefix.split("\n")
    if len(text) > 2048 and text[2048] not in "\n\r" and len(parts) > 1:
        parts = parts[:-1]
    lines = [p[:-1] if p.endswith("\r") else p for p in parts]
    lines = [ln for ln in lines if ln]
    unq = [re.sub(r'"[^"]*"', "", ln) for ln in lines]
    best = None
    for i, c in enumerate([";", ",", "\t", "|"]):
        counts = [u.count(c) for u in unq]
        if counts and min(counts) == max(counts) > 0:
            if best is None or counts[0] > best[0]:
                best = (counts[0], c)
    if best:
        return best[1], len(lines)
    totals = [(sum(u.count(c) for u in unq), c) for c in [";", ",", "\t", "|"]]
    top = max(t for t, _ in totals)
    return (next(c for t, c in totals if t == top) if top > 0 else None), len(lines)


def py_clean(originals):
    return landing.clean_name_list(originals)


def py_rows(text: str, sep: str):
    lines = [ln for ln in re.split(r"\r?\n", text) if ln]
    if not lines:
        return [], []
    parsed = list(csv.reader(io.StringIO("\n".join(lines)), delimiter=sep, quotechar='"', doublequote=True))
    return parsed[0], parsed[1:]


def files(folder):
    table = pq.read_table(f"{data_dir(folder)}/landing_files.parquet").to_pylist()
    return {r["path"]: r for r in table}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_format_encoding_delimiter(spark, folder):
    src = files(folder)
    fmt = {r["path"]: r["format"] for r in landing_jobs.detect_format(spark, data_dir(folder)).collect()}
    enc = {r["path"]: (r["encoding"], r["has_mark"]) for r in landing_jobs.detect_encoding(spark, data_dir(folder)).collect()}
    dl = {r["path"]: (r["delimiter"], r["lines_seen"]) for r in landing_jobs.detect_delimiter(spark, data_dir(folder)).collect()}
    for path, r in src.items():
        f = py_format(r["content"], r["length"])
        assert fmt[path] == f, path
        if f != "csv":
            assert path not in enc and path not in dl
            continue
        e = py_encoding(r["content"])
        marked = r["content"][:2] in MARKS16 or r["content"][:3] == MARK8
        assert enc[path] == (e, marked), path
        assert dl[path] == py_delimiter(py_text(r["content"], e)), path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_names_and_cells(spark, folder):
    src = files(folder)
    names = {}
    for r in landing_jobs.clean_column_names(spark, data_dir(folder)).collect():
        names.setdefault(r["path"], []).append((r["position"], r["original"], r["cleaned"]))
    cells = {}
    for r in landing_jobs.read_landing_files(spark, data_dir(folder)).collect():
        cells[(r["path"], r["row_no"], r["column_name"])] = r["value"]
    want_cells = {}
    for path, r in src.items():
        if py_format(r["content"], r["length"]) != "csv":
            continue
        text = py_text(r["content"], py_encoding(r["content"]))
        sep, _ = py_delimiter(text)
        if sep is None:
            continue
        header, rows = py_rows(text, sep)
        cleaned = py_clean(header)
        assert sorted(names.get(path, [])) == [(i + 1, h, c) for i, (h, c) in enumerate(zip(header, cleaned))], path
        for n, row in enumerate(rows, start=1):
            for i, col in enumerate(cleaned):
                v = row[i] if i < len(row) else None
                want_cells[(path, n, col)] = v if v != "" else None
    assert cells == want_cells


def test_clean_name_examples():
    assert landing.clean_name_list(["$ Volume", "a.b", "a b", "Preço", "%"]) == ["Volume", "ab", "ab_2", "Preço", "col_5"]


def test_consistency_and_registry(spark):
    d = data_dir("sf0.01")
    folders = landing_jobs.drop_file_consistency(spark, d).collect()
    assert all(r["files"] >= r["empty_files"] for r in folders)
    for r in folders:
        if r["consistent"]:
            assert len(r["formats"]) == 1
    reg = landing_jobs.register_sources(spark, d).collect()
    before = pq.read_table(f"{d}/source_registry.parquet").to_pylist()
    names_before = {r["name"] for r in before}
    added = reg[len(before):]
    assert [tuple(r.values()) for r in before] == [tuple(r) for r in reg[: len(before)]]
    assert all(r["name"] not in names_before for r in added)
    again = landing_jobs.register_sources(spark, d).collect()
    assert len(again) == len(reg)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registered_feeds_are_read_whole(spark, folder):
    """Every non-empty file of a registered feed has its cells, or a row that says why not."""
    options = {}
    for r in pq.read_table(f"{data_dir(folder)}/source_registry.parquet").to_pylist():
        options.setdefault(r["name"], []).append(r)
    cells, unread = {}, {}
    for r in landing_jobs.scan_registered(spark, data_dir(folder)).collect():
        if r["unread"]:
            unread[r["path"]] = r["unread"]
        else:
            cells.setdefault(r["path"], []).append((r["row_no"], r["column_name"], r["value"]))
    wanted = {p: r for p, r in files(folder).items() if r["length"] and re.sub(r"(/[0-9]+){3}/[^/]*$", "", p).split("/")[-1] in options}
    assert set(cells) | set(unread) == set(wanted) and not set(cells) & set(unread)
    assert not any("\ufffd" in (value or "") for found in cells.values() for _, _, value in found)
    parquet = {p for p, r in wanted.items() if py_format(r["content"], r["length"]) == "parquet"}
    assert parquet and not parquet & set(unread)
    for path in parquet:
        table = pq.read_table(io.BytesIO(wanted[path]["content"]))
        names = py_clean(table.column_names)
        want = {(n, name): v for name, column in zip(names, table.columns) for n, v in enumerate(column.to_pylist(), start=1)}
        assert {(n, name): v for n, name, v in cells[path]} == {k: None if v in (None, "") else str(v) for k, v in want.items()}


def test_damaged_parquet_is_reported(spark):
    # Deliberately broken bytes, made up for this test.
    broken = spark.createDataFrame([("x/a", bytearray(b"PAR1 nothing PAR1"))], "path string, content binary")
    assert [tuple(r) for r in landing.parquet_cells(broken).collect()] == [("x/a", None, None, None, "damaged Parquet file")]


def test_options_that_misread_a_file(spark):
    # Made-up files of one feed that is registered with three sets of options.
    folder = "/landing/a/b/feed/2024/1/1/"
    rows = [("ascii", b"a;b\n1;2\n"), ("utf8", "a;b\né;2\n".encode()), ("latin", "a;b\né;2\n".encode("latin-1")), ("wide", "a;b\né;2\n".encode("utf-16")), ("commas", b"a,b\n1,2\n"), ("empty", b"")]
    landed = spark.createDataFrame([(folder + n, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for n, c in rows], "path string, modification_time timestamp, length bigint, content binary")
    registry = spark.createDataFrame([("feed", "csv", ";", None), ("feed", "csv", ";", "iso-8859-1"), ("feed", "csv", ";", "klingon"), ("feed", "parquet", "", "")], "name string, type string, sep string, encoding string")
    got = {(r["path"].removeprefix(folder), r["type"], r["encoding"]): r["problem"] for r in misread_files(registry, landing.profile_files(landed)).collect()}
    assert len(got) == 20 and {v for k, v in got.items() if k[1] == "parquet"} == {"format"} and {v for k, v in got.items() if k[2] == "klingon"} == {"encoding"}
    assert {n: (got[n, "csv", None], got[n, "csv", "iso-8859-1"]) for n, _ in rows[:-1]} == {
        "ascii": (None, None), "utf8": (None, "encoding"), "latin": ("encoding", None), "wide": ("encoding", "encoding"), "commas": ("separator", "separator")}


def test_registered_files_are_read_with_their_options(spark, scratch_dir):
    # Made-up deliveries of two feeds: text in ISO-8859-1 over two drops, and Parquet.
    for drop, rows in (("2024/1/31", "café;1\n\"a;b\";2\n"), ("2024/02/29", "tea;3\n")):
        os.makedirs(f"{scratch_dir}/text/{drop}")
        with open(f"{scratch_dir}/text/{drop}/f.csv", "w", encoding="latin-1") as f:
            f.write("name;n\n" + rows)
    spark.range(4).write.parquet(f"{scratch_dir}/numbers/2024/1/31")
    rows = [("text", f"{scratch_dir}/text", "csv", ";", "ISO-8859-1"), ("numbers", f"{scratch_dir}/numbers/", "parquet", "", "")]
    registry = spark.createDataFrame(rows, "name string, path string, type string, sep string, encoding string")
    assert sorted(map(tuple, read_registered(spark, registry, "text").collect())) == [("a;b", "2"), ("café", "1"), ("tea", "3")]
    assert [tuple(r) for r in read_registered(spark, registry, "text", "2024/02/29").collect()] == [("tea", "3")]
    assert read_registered(spark, registry, "numbers").count() == 4
    with pytest.raises(KeyError, match="not registered"):
        read_registered(spark, registry, "other")
