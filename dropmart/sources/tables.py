"""Warehouse tables stored as Parquet, replaced without overwriting what is being read.

Every write makes a folder of its own, ``<root>/<layer>/<name>/<version>``, and then points the table
``<prefix><layer>.<name>`` in Spark's catalog to it. So a job can read a table while it writes the next
version, readers never see a half-written one, and of several writers the last one to finish wins.
Comment and properties of a table lie in the schema of its files, which makes them change together
with the rows; the catalog shows a copy of them. Where the catalog doesn't know a table, because it
lives no longer than the session, the newest version on storage is registered again. Old versions
are kept; removing them is left to the storage's own retention.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Key of the column metadata that holds a table's comment and properties.
TABLE_INFO = "table"


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments (kept in the Parquet schema, so they survive a round trip)."""
    return df.select(
        *[
            F.col(f"`{c}`").alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def table_info(df: DataFrame) -> dict:
    """``comment`` and ``properties`` of the table that ``df`` was read from, as of the version it reads."""
    return next((json.loads(f.metadata[TABLE_INFO]) for f in df.schema.fields if TABLE_INFO in f.metadata), {"comment": None, "properties": {}})


def column_comments(df: DataFrame) -> dict[str, str]:
    return {f.name: f.metadata["comment"] for f in df.schema.fields if "comment" in (f.metadata or {})}


class Warehouse:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = catalog_prefix

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.prefix}{layer}`.`{name}`"

    # ------------------------------------------------------------ reads
    def location(self, layer: str, name: str) -> str | None:
        """Folder of the table's current version, or None when there is no such table."""
        if not self.spark.catalog.tableExists(self.qualified(layer, name)):
            newest = self._newest_version(layer, name)
            if newest is None:
                return None
            self._register(layer, name, newest)
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}")
        return details.filter("col_name = 'Location'").first()["data_type"]

    def _newest_version(self, layer: str, name: str) -> str | None:
        """Newest version on storage; files appear there only when their job has committed them."""
        try:
            files = self._files(f"{self.root}/{layer}/{name}")
        except AnalysisException:
            return None
        version = F.regexp_extract("path", f"^(.*/{layer}/{name}/[^/]+)/", 1)
        return files.agg(F.max(F.struct("modificationTime", version.alias("version")))["version"]).first()[0]

    def _files(self, folder: str) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
        return reader.load(folder).select("path", "length", "modificationTime")

    def exists(self, layer: str, name: str) -> bool:
        return self.location(layer, name) is not None

    def tables(self) -> dict[str, str]:
        """The current version's folder of each table in the catalog, by ``<layer>.<name>``."""
        layers = [d.name.removeprefix(self.prefix) for d in self.spark.catalog.listDatabases(f"{self.prefix}*")]
        return {f"{layer}.{t.name}": self.location(layer, t.name) for layer in layers for t in self.spark.catalog.listTables(f"`{self.prefix}{layer}`") if not t.isTemporary}

    def read(self, layer: str, name: str) -> DataFrame:
        location = self.location(layer, name)
        if location is None:
            raise KeyError(f"table {layer}.{name} does not exist under {self.root}")
        return self.spark.read.parquet(location)

    def properties(self, layer: str, name: str) -> dict[str, str]:
        return table_info(self.read(layer, name))["properties"] if self.exists(layer, name) else {}

    def table_comment(self, layer: str, name: str) -> str | None:
        return table_info(self.read(layer, name))["comment"] if self.exists(layer, name) else None

    # ------------------------------------------------------------ writes
    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        comment: str | None = None,
        properties: dict[str, str] | None = None,
    ) -> DataFrame:
        """Replace a table with ``df``; returns the table as stored."""
        info = json.dumps({"comment": comment, "properties": properties or {}}, sort_keys=True)
        first = df.schema.fields[0]
        df = df.withMetadata(first.name, {**first.metadata, TABLE_INFO: info})
        location = self.store(df, layer, name)
        self._register(layer, name, location)
        return self.spark.read.schema(df.schema).parquet(location)

    def store(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new folder of the table, which no table points to yet."""
        location = f"{self.root}/{layer}/{name}/{uuid.uuid4().hex}"
        df.write.partitionBy(*(partition_by or [])).parquet(location)
        return location

    def _register(self, layer: str, name: str, location: str) -> None:
        """Point the table in the catalog to ``location``, making it first where it is new or has other columns."""
        table, stored = self.qualified(layer, name), self.spark.read.parquet(location)
        info = table_info(stored)
        shown = {"comment": info["comment"] or "", **info["properties"]}
        listed = ", ".join(f"{_sql_str(k)} = {_sql_str(str(v))}" for k, v in shown.items())
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}`")
        if self.spark.catalog.tableExists(table) and self.spark.table(table).dtypes != stored.dtypes:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION {_sql_str(location)}")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_str(location)}")
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({listed})")
        self.spark.catalog.refreshTable(table)

    # ------------------------------------------------------------ upkeep
    def stored_bytes(self, layer: str, name: str) -> int:
        """Bytes of the current version's data files (file listing only, no data read)."""
        return int(self._files(self.location(layer, name)).agg(F.sum("length")).first()[0] or 0)

    def stored_files(self, layer: str, name: str) -> int:
        return self._files(self.location(layer, name)).select("path").count()

    def compact(self, layer: str, name: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
        """Rewrite a table into files of about ``target_bytes``; same rows, fewer files.

        The number of files is the stored size over the target. Merging uses ``coalesce``
        (no shuffle: each output file concatenates neighbouring input splits) when reducing
        the split count, else a round-robin ``repartition``. The new version becomes current
        only once all its files are written.
        """
        n = max(1, math.ceil(self.stored_bytes(layer, name) / max(1, target_bytes)))
        df = self.read(layer, name)
        packed = df.coalesce(n) if n <= df.rdd.getNumPartitions() else df.repartition(n)
        properties = {**self.properties(layer, name), "compacted_target_bytes": str(target_bytes)}
        return self.write(packed, layer, name, comment=self.table_comment(layer, name), properties=properties)


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
