"""The source registry: how each known feed is read (format, separator, charset).

A feed is registered on first sight with options detected from its newest file; later
loads read it with the stored options and skip detection.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.sources import landing

REGISTRY_COLUMNS = ["name", "path", "type", "sep", "encoding"]


def unescape_sep(sep):
    """Separators may be stored escaped ('\\t' for tab)."""
    return F.when(sep == "\\t", F.lit("\t")).otherwise(sep)


def registered_options(registry: DataFrame) -> DataFrame:
    """One row of reader options per feed name; NULL charset means the reader default UTF-8.
    A feed registered twice keeps its greatest option tuple."""
    best = registry.groupBy("name").agg(F.max(F.struct("type", "sep", "encoding", "path")).alias("o"))
    return best.select(
        "name",
        F.col("o.path").alias("path"),
        F.col("o.type").alias("type"),
        unescape_sep(F.col("o.sep")).alias("sep"),
        F.coalesce(F.nullif(F.col("o.encoding"), F.lit("")), F.lit("UTF-8")).alias("encoding"),
    )


def register_new_feeds(registry: DataFrame, profiled: DataFrame) -> DataFrame:
    """Registry rows unchanged (repeats kept), plus one row per feed name not registered yet,
    detected from the feed's newest non-empty file (latest modification time, then path)."""
    files = profiled.filter(F.col("length") > 0).withColumn("_feed_path", landing.feed_path_of(F.col("path")))
    files = files.filter(F.col("_feed_path") != "").withColumn("_name", landing.feed_name_of(F.col("_feed_path")))
    newest = files.groupBy("_name").agg(
        F.max(F.struct("modification_time", "path", "_feed_path", "format", "delimiter", "encoding")).alias("f")
    )
    is_csv = F.col("f.format") == "csv"
    fresh = newest.select(
        F.col("_name").alias("name"),
        F.col("f._feed_path").alias("path"),
        F.col("f.format").alias("type"),
        F.when(is_csv, F.col("f.delimiter")).otherwise(F.lit("")).alias("sep"),
        F.when(is_csv, F.col("f.encoding")).otherwise(F.lit("")).alias("encoding"),
    ).join(registry.select("name").distinct(), "name", "left_anti")
    return registry.select(*REGISTRY_COLUMNS).unionByName(fresh)


def _same_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each file reads the same, strictly decoded, in the stored charset and in its own."""

    def text(content: bytes, charset: str) -> str:
        return content.decode(charset).removeprefix("\ufeff")

    for batch in batches:
        same = []
        for content, stored, own in zip(*(batch.column(c).to_pylist() for c in ("content", "stored", "own"))):
            try:
                same.append(own is None or text(content, stored) == text(content, own))
            except (LookupError, UnicodeError):  # an unknown charset, or bytes that it doesn't have
                same.append(False)
        kept = [c for c in batch.schema.names if c not in ("content", "stored", "own")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(same, type=pa.bool_())], [*kept, "same_text"])


def misread_files(registry: DataFrame, profiled: DataFrame) -> DataFrame:
    """Each non-empty file of a registered feed with the options stored for it, and the ``problem`` that they would cause.

    ``profiled`` holds the files with their detected format, encoding and delimiter. Problems are
    'format', 'encoding' (it can't decode the file or gives other text) and 'separator', the first
    that applies; null means that the file reads right.
    """
    options = registry.select("name", "type", "sep", "encoding").distinct()
    files = profiled.filter("length > 0").withColumnsRenamed({"format": "found_format", "encoding": "found_encoding"})
    files = files.withColumn("feed", landing.feed_name_of(landing.feed_path_of(F.col("path"))))
    pairs = files.join(options, files["feed"] == options["name"]).select(
        "path", *options.columns, "found_format", "delimiter", "content", F.coalesce(F.nullif("encoding", F.lit("")), F.lit("UTF-8")).alias("stored"), F.col("found_encoding").alias("own"))
    shape = "path string, name string, type string, sep string, encoding string, found_format string, delimiter string, same_text boolean"
    is_text = F.col("found_format") == "csv"
    problem = (F.when(~F.col("type").eqNullSafe(F.col("found_format")), "format").when(is_text & ~F.col("same_text"), "encoding")
               .when(is_text & F.col("delimiter").isNotNull() & ~unescape_sep(F.col("sep")).eqNullSafe(F.col("delimiter")), "separator"))
    return pairs.mapInArrow(_same_text, shape).select("path", *options.columns, problem.alias("problem"))


def read_registered(spark: SparkSession, registry: DataFrame, feed: str, drop_folder: str | None = None) -> DataFrame:
    """Read a registered feed's files with its stored options through Spark's own readers.

    ``drop_folder`` (``yyyy/mm/dd`` as delivered) narrows the read to one drop; otherwise
    every drop of the feed is read. CSV columns are all text, with the header as names.
    """
    opts = registered_options(registry.filter(F.col("name") == feed)).first()
    if opts is None:
        raise KeyError(f"feed {feed!r} is not registered")
    base = opts["path"].rstrip("/")
    target = f"{base}/{drop_folder}" if drop_folder else f"{base}/*/*/*"
    if opts["type"] == "parquet":
        return spark.read.parquet(target)
    return (
        spark.read.option("header", True)
        .option("sep", opts["sep"])
        .option("encoding", opts["encoding"])
        .option("multiLine", True)
        .option("inferSchema", False)
        .csv(target)
    )
