"""Tables made of whole landing files, against a plain reading of each file."""

import io
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dropmart.plans import jobs, landing_jobs
from dropmart.sources import archive, landing
from dropmart.sources.tables import Warehouse, column_comments
from tests.conftest import data_dir

FILES = "path string, modification_time timestamp, length bigint, content binary"


def parquet_bytes(**columns) -> bytes:
    out = io.BytesIO()
    pq.write_table(pa.table(columns), out)
    return out.getvalue()


def as_files(spark, contents: dict[str, bytes]):
    return landing.profile_files(spark.createDataFrame([(path, None, len(c), c) for path, c in contents.items()], FILES))


def test_files_with_different_headers_form_one_table(spark, scratch_dir):
    # Made-up files: clashing and differing names, a header alone, short lines, numbers of two types.
    files = as_files(spark, {
        "/in/csv/full/stock/2023/9/30/a.csv": b"Item;drop_date;Price $\nbolt;x;1.50\nnut;;\n",
        "/in/csv/full/stock/2023/10/1/b.csv": b"ITEM,Colour\nscrew,red\nscrew\n",
        "/in/csv/full/stock/2023/10/02/c.csv": b"item;weight\n",
        "/in/csv/full/scale/2023/10/1/d": parquet_bytes(n=pa.array([1, None, 3]), w=pa.array([0.5, 2.0, 2.0]), s=["", "b", None]),
        "/in/csv/full/scale/2023/10/2/e.csv": parquet_bytes(N=pa.array([1.0, 4.0])),
        "/in/undated.csv": b"a;b\n1;2\n",
    })
    wh = Warehouse(spark, scratch_dir, "feeds_")
    archive.store_feeds(wh, files, "bronze", "_all")
    stock = wh.read("bronze", "stock_all")
    assert stock.columns == ["src_file", "drop_date", "item", "colour", "drop_date_2", "weight", "price"]
    assert sorted((tuple(r)[2:] for r in stock.collect()), key=repr) == sorted(
        [("bolt", None, "x", None, "1.50"), ("nut", None, None, None, None), ("screw", "red", None, None, None), ("screw", None, None, None, None)], key=repr)
    assert column_comments(stock)["price"] == "original_name: Price $"
    assert column_comments(stock)["item"] == "original_name: item"
    scale = wh.read("bronze", "scale_all")
    assert dict(scale.dtypes) == {"src_file": "string", "drop_date": "date", "n": "string", "w": "double", "s": "string"}
    assert sorted((tuple(r)[2:] for r in scale.collect()), key=repr) == sorted([("1", 0.5, ""), (None, 2.0, "b"), ("3", 2.0, None), ("1", None, None), ("4", None, None)], key=repr)


def test_damaged_parquet_file_is_named(spark, scratch_dir):
    files = as_files(spark, {"/in/csv/full/stock/2023/9/30/bad": b"PAR1 made up for the test PAR1"})
    with pytest.raises(Exception, match="damaged Parquet file /in/csv/full/stock/2023/9/30/bad"):
        archive.store_feeds(Warehouse(spark, scratch_dir, "damaged_"), files, "bronze")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_holds_every_cell(spark, folder):
    cells, files = defaultdict(list), defaultdict(set)
    feed = lambda path: re.search(r"([^/]+)/\d+/\d+/\d+/[^/]*$", path)[1]
    profiled = landing_jobs.profiled_files(spark, data_dir(folder))
    for r in landing.header_names(profiled).collect():
        files[feed(r["path"]), "csv", r["cleaned"].lower()].add(r["path"])
    for r in landing_jobs.read_landing_files(spark, data_dir(folder)).collect():
        cells[feed(r["path"]), "csv", r["column_name"].lower()].append(r["value"])
    for r in profiled.filter("format = 'parquet'").select("path", "content").collect():
        table = pq.read_table(io.BytesIO(r["content"]))
        for name in table.column_names:
            files[feed(r["path"]), "parquet", name.lower()].add(r["path"])
            cells[feed(r["path"]), "parquet", name.lower()] += table[name].to_pylist()
    want = {(*k, len(paths), len(cells[k]), sum(v is not None for v in cells[k]), len(set(cells[k]) - {None})) for k, paths in files.items()}
    assert {tuple(r) for r in landing_jobs.archive_landing_feeds(spark, data_dir(folder)).collect()} == want


def test_newest_files_reach_bronze(spark):
    folder = data_dir("sf0.01")
    found = {r["path"]: r for r in landing_jobs.bronze_ingest_landing_files(spark, folder).collect()}
    wh = jobs.mart_warehouse(spark, folder)
    dated = archive.with_feed(landing_jobs.landing_files(spark, folder).filter("length > 0")).select("path", "feed", "drop_date").collect()
    newest = {}
    for r in dated:
        newest[r["feed"]] = max(newest.get(r["feed"], r["drop_date"]), r["drop_date"])
    assert set(found) == {r["path"] for r in dated if r["drop_date"] == newest[r["feed"]]}
    aside = {r["path"] for r in wh.read("bronze", "files_set_aside").filter("problem IS NOT NULL").collect()}
    assert aside == {path for path, r in found.items() if not r["loaded"]}
    assert all(found[path]["rows"] is None and found[path]["columns"] is None for path in aside)
    for feed in {r["feed"] for r in found.values() if r["loaded"]}:
        loaded = {r["path"]: r["rows"] for r in found.values() if r["feed"] == feed and r["loaded"] and r["rows"]}
        assert dict(map(tuple, wh.read("bronze", feed).groupBy("src_file").agg(F.count("*")).collect())) == loaded
