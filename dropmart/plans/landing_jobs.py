"""Jobs over the landing area: detection, headers, cells and the source registry.

``landing_files`` holds one row per delivered file (path, modification time, length, bytes),
the shape of Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.plans.jobs import mart_warehouse, read_table
from dropmart.sources import archive, landing
from dropmart.sources.registry import misread_files, register_new_feeds, registered_options


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def profiled_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.profile_files(landing_files(spark, tables_dir))


def detect_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_files(spark, tables_dir).select("path", "length", landing.file_format().alias("format"))


def detect_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = landing_files(spark, tables_dir).filter(landing.file_format() == "csv")
    return files.select("path", landing.file_encoding().alias("encoding"), landing.has_mark().alias("has_mark"))


def detect_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiled_files(spark, tables_dir).filter(F.col("format") == "csv").select("path", "delimiter", "lines_seen")


def drop_file_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.folder_consistency(profiled_files(spark, tables_dir))


def clean_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.header_names(profiled_files(spark, tables_dir))


def read_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = profiled_files(spark, tables_dir).filter(F.col("format") == "csv")
    return landing.cells(text, F.col("encoding"), F.col("delimiter"))


def register_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append feeds first seen in the landing area to the stored source registry."""
    wh = mart_warehouse(spark, tables_dir)
    current = wh.read("meta", "source_registry") if wh.exists("meta", "source_registry") else read_table(spark, tables_dir, "source_registry")
    updated = register_new_feeds(current, profiled_files(spark, tables_dir))
    return wh.write(updated, "meta", "source_registry", comment="How each known feed is read")


def check_registry_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landing files the reader options stored for their feed would misread, and why."""
    return misread_files(read_table(spark, tables_dir, "source_registry"), profiled_files(spark, tables_dir))


def scan_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the landing files of every registered feed, read with the registry's charset and
    separator instead of detecting them; Parquet files describe themselves.

    A file that its feed's options can't read has one row without a cell, and ``unread`` says why.
    Empty marker files have no rows.
    """
    files = landing_files(spark, tables_dir).withColumn("feed", landing.feed_name_of(landing.feed_path_of(F.col("path"))))
    options = registered_options(read_table(spark, tables_dir, "source_registry")).drop("path")
    files = files.filter("length > 0").join(options, files["feed"] == options["name"])
    is_text = landing.file_format() == "csv"
    unread = F.when(is_text & (F.col("type") != "csv"), "text in a feed registered as Parquet").when(
        is_text & ~landing.fits_encoding(F.col("encoding")), F.concat(F.lit("not text in "), "encoding"))
    files = files.withColumn("unread", unread)
    readable = files.filter("unread IS NULL")
    text = landing.cells(readable.filter(is_text), F.col("encoding"), F.col("sep"), keep=["feed"]).withColumn("unread", F.lit(None).cast("string"))
    parquet = landing.parquet_cells(readable.filter(~is_text), keep=["feed"])
    others = files.filter("unread IS NOT NULL").select("feed", "path", "unread")
    return text.unionByName(parquet).unionByName(others, allowMissingColumns=True)


def archive_landing_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all files of each feed as one table, ``bronze.<feed>_archive``, and say how well each column is filled."""
    profiled = landing.profile_files(landing_files(spark, tables_dir).filter("length > 0"))
    columns, rows = archive.store_feeds(mart_warehouse(spark, tables_dir), profiled, "bronze", "_archive")
    formats = profiled.select("path", "format")
    files = columns.join(formats, "path").groupBy("feed", "format", "column_name").agg(F.count("*").alias("files"))
    cells = rows.join(formats, "path").select("feed", "format", F.explode("values").alias("column_name", "value"))
    filled = cells.groupBy("feed", "format", "column_name").agg(
        F.count("*").alias("rows"), F.count("value").alias("filled"), F.countDistinct("value").alias("distinct_values"))
    counts = ["rows", "filled", "distinct_values"]
    return files.join(filled, ["feed", "format", "column_name"], "left").fillna(0, counts).select("feed", "format", "column_name", "files", *counts)


def bronze_ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the newest drop of every feed in bronze, straight from its files.

    Feeds seen for the first time are registered. Files that the options stored for their feed would
    misread are set aside in ``bronze.files_set_aside`` with the reason; a feed that has no other file in
    its newest drop keeps the table it had. Returns each file of these drops with what was read from it.
    """
    wh = mart_warehouse(spark, tables_dir)
    files = archive.with_feed(landing_files(spark, tables_dir).filter("length > 0"))
    newest = files.groupBy("feed").agg(F.max("drop_date").alias("drop_date"))
    profiled = landing.profile_files(files.join(newest, ["feed", "drop_date"], "left_semi"))
    checked = misread_files(register_sources(spark, tables_dir), profiled).groupBy("path").agg(
        F.bool_or(F.col("problem").isNull()).alias("loaded"), F.min("problem").alias("problem"))
    checked = archive.with_feed(checked).withColumn("problem", F.when(~F.col("loaded"), F.col("problem")))
    checked = spark.read.parquet(wh.store(checked, "staging", "checked_files"))
    wh.write(checked.filter("NOT loaded").select("path", "feed", "drop_date", "problem"), "bronze", "files_set_aside",
             comment="Files of the newest drops that their feed's stored options would misread")
    columns, rows = archive.store_feeds(wh, profiled.drop("feed", "drop_date").join(checked.filter("loaded"), "path", "left_semi"), "bronze")
    names = columns.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("position", "cleaned")))["cleaned"].alias("columns"))
    values = F.size(F.filter(F.map_values("values"), lambda v: v.isNotNull()))
    counts = rows.groupBy("path").agg(F.count("*").alias("rows"), F.sum(values).alias("filled"))
    found = checked.join(names, "path", "left").join(counts, "path", "left")
    return found.select("path", "feed", "loaded", *[F.when(F.col("loaded"), F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("rows", "filled")], "columns")
