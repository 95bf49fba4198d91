"""Tables made of whole landing files: one per feed, whatever format and header each file has.

The files of a feed differ in format, charset, separator and columns. Every row is read once into a map
from column to text and staged by feed, and each feed's table is then written from its own part. Only
the names of feeds and columns reach the driver. Columns are matched by their cleaned names in lower
case; where a file lacks one, its rows are NULL there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dropmart.functions import drop_date
from dropmart.sources import landing
from dropmart.sources.tables import Warehouse, with_comments

#: Types of Parquet columns that a feed's table keeps where all files agree; others become text.
KEPT_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double", "boolean", "date"}
#: Where each row came from; feed columns of these names get a suffix.
ORIGIN_COLUMNS = ["src_file", "drop_date"]
ROWS_PER_BATCH = 4096


def with_feed(files: DataFrame) -> DataFrame:
    """Add ``feed`` and ``drop_date`` from each path; files outside dated folders are left out."""
    folders = r"/([0-9]+)/([0-9]+)/([0-9]+)/[^/]*$"
    parts = {name: F.regexp_extract("path", folders, i) for i, name in enumerate(["_year", "_month", "_day"], 1)}
    found = files.withColumn("feed", landing.feed_name_of(landing.feed_path_of(F.col("path")))).withColumns(parts)
    return found.withColumn("drop_date", drop_date(*parts)).drop(*parts).filter("feed != ''")


def _open(path: str, content: pa.Scalar) -> pq.ParquetFile:
    try:
        return pq.ParquetFile(pa.BufferReader(content.as_buffer()))
    except (pa.ArrowException, OSError) as e:
        raise ValueError(f"damaged Parquet file {path}: {e}") from e


def _plain_text(value: object) -> str | None:
    """A Parquet value as text; equal numbers give equal texts, whatever their types."""
    if isinstance(value, float) and math.isfinite(value) and value.is_integer():
        return str(int(value))
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value else "0"
    return None if value is None else str(value)


def _parquet_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            fields = list(_open(path, content).schema_arrow)
            names = [f.name for f in fields]
            types = [from_arrow_type(f.type).simpleString() for f in fields]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(fields), pa.string()), pa.array(range(1, len(fields) + 1), pa.int32()), pa.array(names, pa.string()),
                 pa.array(landing.clean_name_list(names), pa.string()), pa.array(types, pa.string())],
                ["path", "position", "original", "cleaned", "data_type"])


def file_columns(profiled: DataFrame) -> DataFrame:
    """Every column of every file: path, position, original and cleaned name, and type."""
    text = landing.header_names(profiled).withColumn("data_type", F.lit("string"))
    parquet = profiled.filter("format = 'parquet'").select("path", "content")
    return text.unionByName(parquet.mapInArrow(_parquet_columns, text.schema))


def _parquet_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            file = _open(path, content)
            names = [name.lower() for name in landing.clean_name_list(file.schema_arrow.names)]
            for part in file.iter_batches(ROWS_PER_BATCH):
                n, width = part.num_rows, len(names)
                texts = pa.concat_arrays([pa.array(map(_plain_text, column.to_pylist()), pa.string()) for column in part.columns])
                by_row = texts.take(pa.array(np.arange(n * width).reshape(width, n).T.ravel()))
                starts = pa.array(np.arange(n + 1) * width, pa.int32())
                values = pa.MapArray.from_arrays(starts, pa.array(names * n, pa.string()), by_row)
                yield pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), values], ["path", "values"])


def file_rows(profiled: DataFrame) -> DataFrame:
    """Every row of every file as a map from column, in lower case, to text.

    Empty and missing fields of text files are NULL. A damaged Parquet file raises an error that names it.
    """
    parsed = landing.with_parsed_text(profiled.filter("format = 'csv'"), F.col("encoding"), F.col("delimiter"))
    lines = parsed.select("path", "_names", "_sep", F.posexplode_outer("_rows").alias("_i", "_line")).filter("_i IS NOT NULL")
    lines = lines.withColumn("_fields", landing.split_fields(F.col("_line"), F.col("_sep")))
    values = F.transform("_names", lambda _, i: F.nullif(F.try_element_at("_fields", i + 1), F.lit("")))
    text = lines.select("path", F.map_from_arrays(F.transform("_names", F.lower), values).alias("values"))
    parquet = profiled.filter("format = 'parquet'").select("path", "content")
    return text.unionByName(parquet.mapInArrow(_parquet_rows, "path string, values map<string,string>"))


def store_feeds(wh: Warehouse, profiled: DataFrame, layer: str, suffix: str = "") -> tuple[DataFrame, DataFrame]:
    """Replace the table ``<feed><suffix>`` of every feed in ``profiled`` by the rows of its files.

    Beside its columns a table has ``src_file`` and ``drop_date``, and each column's comment names the
    source column, that of the newest file where they differ. Returns the columns and the rows of all
    files, each with its feed; a feed whose files have only headers gets an empty table.
    """
    spark = wh.spark
    columns = with_feed(file_columns(profiled)).withColumn("column_name", F.lower("cleaned"))
    columns = spark.read.parquet(wh.store(columns, "staging", f"{layer}{suffix}_columns"))
    rows = with_feed(file_rows(profiled))
    rows = spark.read.schema(rows.schema).parquet(wh.store(rows, "staging", f"{layer}{suffix}_rows", partition_by=["feed"]))
    merged = columns.groupBy("feed", "column_name").agg(
        F.min("position").alias("position"), F.collect_set("data_type").alias("types"), F.max(F.struct("drop_date", "path", "original"))["original"].alias("original"))
    feeds: dict[str, list] = {}
    for column in merged.orderBy("feed", "position", "column_name").collect():
        feeds.setdefault(column["feed"], []).append(column)
    for feed, found in feeds.items():
        names = landing.clean_name_list([*ORIGIN_COLUMNS, *(c["column_name"] for c in found)])[len(ORIGIN_COLUMNS):]
        typed = []
        for name, column in zip(names, found):
            value = F.col("values")[column["column_name"]]
            kept = len(column["types"]) == 1 and column["types"][0] in KEPT_TYPES
            typed.append((value.cast(column["types"][0]) if kept else value).alias(name))
        table = rows.filter(F.col("feed") == feed).select(F.col("path").alias("src_file"), "drop_date", *typed)
        comments = {name: f"original_name: {column['original']}" for name, column in zip(names, found)}
        wh.write(with_comments(table, comments), layer, f"{feed}{suffix}", comment=f"Rows of the delivered files of feed {feed}")
    return columns, rows
