"""Dated drops of a feed.

A feed is delivered as drops in folders ``<feed>/<year>/<month>/<day>/``. Folder names are
zero-padded in some drops and not in others, so a drop is identified by its date (the three
folder names read as integers), never by comparing folder text: '2023/10/1' is later than
'2023/9/30', and '2023/9/4' is the same drop as '2023/09/04'.

Drop tables carry ``src_file, drop_year, drop_month, drop_day`` next to the feed columns.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions import drop_date

FOLDER_COLUMNS = ["drop_year", "drop_month", "drop_day"]
DROP_COLUMNS = ["src_file", *FOLDER_COLUMNS]

# Feed columns of the sales feed, in delivery order.
SALES_COLUMNS = [
    "DATE",
    "Btlr_Org_LVL_C_Desc",
    "CE_BRAND_FLVR",
    "BRAND_NM",
    "CHNL_GROUP",
    "TRADE_CHNL_DESC",
    "PKG_CAT",
    "Pkg_Cat_Desc",
    "TSR_PCKG_NM",
    "Volume",
]

# Feed columns of the trade-channel lookup feed.
LOOKUP_COLUMNS = ["TRADE_CHNL_DESC", "TRADE_GROUP_DESC", "TRADE_TYPE_DESC"]

SALES_FEED = "beverage_sales"
LOOKUP_FEED = "beverage_channel_group"


def with_drop_date(df: DataFrame, name: str = "drop_date") -> DataFrame:
    """Add the drop's date as a column."""
    return df.withColumn(name, drop_date())


class Drop(NamedTuple):
    """What was delivered for one date: the folders, by their names, a mark that another file changes, and the number of rows."""

    folders: list[str]
    files: str
    rows: int


def folder_path() -> Column:
    """The three folder names as one text, which is cheaper to group rows by than three."""
    return F.concat_ws("/", *FOLDER_COLUMNS)


def _with_names(folders: DataFrame) -> DataFrame:
    return folders.withColumns({c: F.split_part("folder", F.lit("/"), F.lit(i)) for i, c in enumerate(FOLDER_COLUMNS, 1)})


def delivered(df: DataFrame) -> dict[str, Drop]:
    """The drops of a feed by their dates (``yyyy-MM-dd``), in order. One small row per drop reaches the driver.

    Rows are first reduced to one for each file, so that dates are computed for files, not for rows.
    """
    files = _with_names(df.groupBy(folder_path().alias("folder"), "src_file").agg(F.count("*").alias("rows")))
    dated = files.groupBy(drop_date().alias("day"), "src_file").agg(F.collect_set("folder").alias("folders"), F.sum("rows").alias("rows"))
    mark = F.concat_ws(":", F.count("*"), F.hex(F.bit_xor(F.xxhash64("src_file"))))
    days = dated.groupBy("day").agg(F.array_distinct(F.flatten(F.collect_set("folders"))).alias("folders"), mark.alias("files"), F.sum("rows").alias("rows"))
    return {r["day"].isoformat(): Drop(r["folders"], r["files"], r["rows"]) for r in sorted(r for r in days.collect() if r["day"])}


def in_folders(df: DataFrame, folders: list[str]) -> DataFrame:
    """Every row of the drops in ``folders``, columns unchanged, repeats kept.

    Names are compared as they are, one by one too, so the storage skips files, row groups or
    partitions of other drops.
    """
    if not folders:
        return df.filter(F.lit(False))
    names = zip(FOLDER_COLUMNS, zip(*[f.split("/") for f in folders]))
    for column, chosen in names:
        df = df.filter(F.col(column).isin(sorted(set(chosen))))
    return df.filter(folder_path().isin(sorted(folders)))


def drop_folders(df: DataFrame) -> dict[_dt.date, list[str]]:
    """The folders of each drop."""
    folders = _with_names(df.select(folder_path().alias("folder")).distinct())
    found = folders.select(drop_date().alias("day"), "folder").collect()
    return {day: [r["folder"] for r in found if r["day"] == day] for day in {r["day"] for r in found} - {None}}


def _nth_latest_drop(df: DataFrame, n: int) -> DataFrame:
    folders = drop_folders(df)
    day = sorted(folders, reverse=True)[n - 1:n]
    return in_folders(df, folders[day[0]] if day else [])


def latest_drop(df: DataFrame) -> DataFrame:
    """Every row of the newest drop, columns unchanged, repeats kept."""
    return _nth_latest_drop(df, 1)


def dated_drop(df: DataFrame, day: str | _dt.date) -> DataFrame:
    """Every row of the drop dated ``day`` (``yyyy-MM-dd``); empty when there is none."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return in_folders(df, drop_folders(df).get(day, []))


def second_latest_drop(df: DataFrame) -> DataFrame:
    """Rows of the drop just before the newest one."""
    return _nth_latest_drop(df, 2)


def list_drops(feeds: dict[str, DataFrame]) -> DataFrame:
    """Inventory of drops per feed: date, rows, files, first and last file, latest flag.

    ``feeds`` maps a feed name to its drop table. One aggregation per feed (partial
    aggregation keeps the shuffle to one row per drop and task), then a window over the few
    resulting rows marks the newest drop of each feed.
    """
    parts = []
    for feed, df in feeds.items():
        parts.append(
            df.groupBy(drop_date().alias("drop_date"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct("src_file").alias("files"),
                F.min("src_file").alias("first_file"),
                F.max("src_file").alias("last_file"),
            )
            .withColumn("feed", F.lit(feed))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    newest = F.max("drop_date").over(Window.partitionBy("feed"))
    return out.select(
        "feed",
        "drop_date",
        "rows",
        "files",
        "first_file",
        "last_file",
        (F.col("drop_date") == newest).alias("is_latest"),
    )
