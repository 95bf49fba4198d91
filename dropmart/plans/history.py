"""Whole-history loads: every drop of a feed, resumably.

A fact over the whole history is kept in two steps. Each drop's totals are stored on their own, with
a mark of the files that they came from. The fact is made of them: every combination of keys takes its
total from the latest drop that holds it, which is what upserting drop after drop gives. So a drop can
arrive late, grow by a file, be reloaded or be taken back, and only its own totals are summed anew.
The fact's properties say which drops it holds, so a stopped load goes on with those that are missing.

Dimensions merge all missing drops at once: a member keeps its key, takes the attributes of the latest
drop that holds it, and new members are numbered in the order of their first drop.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions import blank_to_null, drop_date, strip_spaces
from dropmart.operators.dimension import with_unknown
from dropmart.operators.keys import assign_keys, high_water_mark
from dropmart.operators.parts import gathered, parts_for
from dropmart.plans import sales
from dropmart.sources.drops import Drop, delivered, in_folders
from dropmart.sources.tables import Warehouse, table_info, with_comments

LOADED = "loaded_drops"
#: Set on a stored fact that a repair has changed, so that it no longer equals its drops' totals.
REPAIRED = "repaired"


class Dimension(NamedTuple):
    """A keyed dimension and the feed columns that it comes from."""

    name: str
    ident: str
    key_source: str
    key: str
    attributes: dict[str, str]


BRAND = Dimension("brand", "brand_id", sales.BRAND_KEY, "brand_code", {"BRAND_NM": "brand_name"})
TRADE_CHANNEL = Dimension("trade_channel", "trade_channel_id", sales.TRADE_CHANNEL_KEY, "trade_channel_desc",
                          {"TRADE_GROUP_DESC": "trade_group_desc", "TRADE_TYPE_DESC": "trade_type_desc"})
SALES_DIMENSIONS = [
    Dimension("bottler_origin", "bottler_origin_id", sales.ORIGIN_KEY, "bottler_origin_name", {}),
    BRAND,
    Dimension("package", "package_id", sales.PACKAGE_KEY, "package_code", {"PKG_CAT": "package_category_code", "Pkg_Cat_Desc": "package_desc"}),
    Dimension("channel_group", "channel_group_id", sales.CHANNEL_GROUP_KEY, "channel_group_desc", {}),
]


# ---------------------------------------------------------------- set-based states


def drop_members(rows: DataFrame, dim: Dimension) -> DataFrame:
    """One row per drop and natural key, with the greatest attribute tuple the drop has for it."""
    key, names = dim.key, list(dim.attributes.values())
    typed = rows.select(
        drop_date().alias("drop_date"),
        blank_to_null(dim.key_source).alias(key),
        *[strip_spaces(src).alias(n) for src, n in dim.attributes.items()],
    ).filter(F.col(key).isNotNull())
    if not names:
        return typed.distinct()
    return typed.groupBy("drop_date", key).agg(F.max(F.struct(*names)).alias("_t")).select("drop_date", key, "_t.*")


def latest_members(rows: DataFrame, dim: Dimension) -> DataFrame:
    """One row per natural key: its first and last drop, and the greatest attribute tuple of the last one.

    Rows are first reduced to one for each different text, with its first and last drop, so that
    tasks hold no more than the members.
    """
    names = list(dim.attributes.values())
    texts = rows.groupBy(dim.key_source, *dim.attributes).agg(F.min(drop_date()).alias("first"), F.max(drop_date()).alias("drop_date"))
    typed = texts.select("first", "drop_date", blank_to_null(dim.key_source).alias(dim.key), *[strip_spaces(src).alias(n) for src, n in dim.attributes.items()])
    per_key = typed.filter(F.col(dim.key).isNotNull()).groupBy(dim.key).agg(F.min("first").alias("first_drop_date"), F.max(F.struct("drop_date", *names)).alias("last"))
    return per_key.select(dim.key, *[F.col(f"last.{n}").alias(n) for n in names], "first_drop_date", F.col("last.drop_date").alias("last_drop_date"))


def _dimension_state(rows: DataFrame, dim: Dimension) -> DataFrame:
    """Final state of merging every drop in date order into a dimension holding only -1.

    Per drop and key the greatest attribute tuple; per key, the tuple of the latest drop
    (type 1) and the first drop (creation). Keys are issued in order of first drop, then
    natural key, which is what numbering each drop's new keys from the running maximum does.
    """
    key, id_col, names = dim.key, dim.ident, list(dim.attributes.values())
    keyed = assign_keys(latest_members(rows, dim), ["first_drop_date", key], id_col, start=0)
    return with_unknown(keyed.select(id_col, key, *names, "first_drop_date"), id_col)


def brand_dimension_state(rows: DataFrame) -> DataFrame:
    return _dimension_state(rows, BRAND)


def trade_channel_dimension_state(rows: DataFrame) -> DataFrame:
    return _dimension_state(rows, TRADE_CHANNEL)


# ---------------------------------------------------------------- stored dimensions


def merge_drops(wh: Warehouse, rows: DataFrame, dim: Dimension, stop_after: int | None = None, drops: dict[str, Drop] | None = None) -> DataFrame:
    """Merge all drops into the stored dimension ``dim_<name>_history`` that it doesn't hold yet.

    It starts with only the unknown member. A drop that has got another file since is merged again.
    ``stop_after`` merges only so many drops, the earliest ones. ``drops`` are those of ``rows``, where
    they are known already.
    """
    drops = delivered(rows) if drops is None else drops
    table = f"dim_{dim.name}_history"
    stored = wh.read("silver", table) if wh.exists("silver", table) else None
    loaded = json.loads(table_info(stored)["properties"].get(LOADED, "{}")) if stored is not None else {}
    pending = _pending(drops, loaded, stop_after)
    names = list(dim.attributes.values())
    columns = [dim.ident, dim.key, *names, "first_drop_date"]
    if stored is not None and not pending:
        return stored.select(*columns)
    fresh = latest_members(_rows_of(rows, drops, pending), dim)
    if stored is None:
        merged = with_unknown(assign_keys(fresh, ["first_drop_date", dim.key], dim.ident).select(*columns, "last_drop_date"), dim.ident)
    else:
        source = fresh.select(dim.key, F.struct("last_drop_date", *names).alias("new"))
        newer = F.coalesce(F.col("new.last_drop_date") >= F.col("last_drop_date"), F.lit(False))
        kept = stored.join(source, dim.key, "left").withColumns({n: F.when(newer, F.col(f"new.{n}")).otherwise(F.col(n)) for n in [*names, "last_drop_date"]})
        added = assign_keys(fresh.join(stored.select(dim.key), dim.key, "left_anti"), ["first_drop_date", dim.key], dim.ident, start=high_water_mark(stored, dim.ident))
        merged = kept.select(*columns, "last_drop_date").unionByName(added.select(*columns, "last_drop_date"))
    sources = {dim.key: dim.key_source} | {n: source for source, n in dim.attributes.items()}
    return wh.write(with_comments(merged, sources), "silver", table, comment=f"Members of {dim.name} over the whole history",
                    properties={LOADED: json.dumps(loaded | pending, sort_keys=True)}).select(*columns)


def _pending(drops: dict[str, Drop], loaded: dict, stop_after: int | None = None) -> dict[str, str]:
    """Drops whose files differ from those loaded, in the order of their dates."""
    return dict([(d, drop.files) for d, drop in sorted(drops.items()) if loaded.get(d) != drop.files][:stop_after])


def _rows_of(rows: DataFrame, drops: dict[str, Drop], days: Iterable[str]) -> DataFrame:
    """The rows of the drops in ``days``. For all drops a date is enough, which costs less than comparing each row's folder with every name."""
    days = set(days)
    if days and days >= drops.keys():
        return rows.filter(drop_date().isNotNull())
    return in_folders(rows, [folder for d in days if d in drops for folder in drops[d].folders])


# ---------------------------------------------------------------- stored facts


class FactHistory:
    """A fact over all drops, stored as ``silver.<name>``, with the totals of each drop beside it.

    ``totals`` sums raw rows, in a given number of parts, to one row for each drop_date and combination of ``keys``.
    """

    def __init__(self, wh: Warehouse, name: str, keys: list[str], totals: Callable[[DataFrame, int | None], DataFrame]):
        self.wh, self.name, self.keys, self.totals = wh, name, keys, totals
        self.columns = [*keys, "volume", "last_drop_date"]

    def _stored(self) -> DataFrame | None:
        return self.wh.read("silver", self.name) if self.wh.exists("silver", self.name) else None

    @staticmethod
    def _loaded(stored: DataFrame | None) -> dict[str, dict[str, str]]:
        """For each drop: the mark of its ``files``, the folder (``at``) of its totals and how many drops (``of``) that folder was made for."""
        return json.loads(table_info(stored)["properties"].get(LOADED, "{}")) if stored is not None else {}

    def loaded(self) -> dict[str, dict[str, str]]:
        return self._loaded(self._stored())

    def sum_drops(self, rows: DataFrame, marks: dict[str, str], drops: dict[str, Drop]) -> dict[str, dict[str, str]]:
        """Store the totals of the drops in ``marks`` together, in one file for each part, however many drops there are."""
        chosen = _rows_of(rows, drops, marks)
        parts = parts_for(chosen, sum(drops[d].rows for d in marks if d in drops))
        folder = self.wh.store(self.totals(chosen, parts), "silver", f"{self.name}_totals")
        return {d: {"files": mark, "at": folder, "of": len(marks)} for d, mark in marks.items()}

    def _totals_of(self, loaded: dict[str, dict[str, str]]) -> DataFrame:
        """Stored totals of the given drops. Folders that hold others too, replaced or taken back since, are filtered."""
        days = defaultdict(list)
        for day, drop in loaded.items():
            days[drop["at"]].append(day)
        whole = [at for at, found in days.items() if len(found) == loaded[found[0]].get("of", 1)]
        read = self.wh.spark.read.parquet
        found = [read(*whole)] if whole else []
        found += [read(at).filter(F.col("drop_date").isin([date.fromisoformat(d) for d in days[at]])) for at in days.keys() - set(whole)]
        return reduce(DataFrame.unionByName, [totals.select("drop_date", *self.keys, "volume") for totals in found])

    def state(self, loaded: dict[str, dict[str, str]]) -> DataFrame:
        """The fact that the given drops make."""
        return sales.latest_totals(gathered(self._totals_of(loaded), self.keys), self.keys)

    def replace(self, state: DataFrame, loaded: dict[str, dict[str, str]], repaired: str = "") -> DataFrame:
        properties = {LOADED: json.dumps(loaded, sort_keys=True)} | ({REPAIRED: repaired} if repaired else {})
        return self.wh.write(state, "silver", self.name, comment="Sales fact over the whole history", properties=properties)

    def load(self, rows: DataFrame, stop_after: int | None = None, drops: dict[str, Drop] | None = None) -> DataFrame:
        """Load the drops that are missing or have got another file; without any, nothing is written."""
        drops = delivered(rows) if drops is None else drops
        stored = self._stored()
        loaded = self._loaded(stored)
        marks = _pending(drops, {d: drop["files"] for d, drop in loaded.items()}, stop_after)
        if marks:
            loaded |= self.sum_drops(rows, marks, drops)
        elif stored is not None and REPAIRED not in table_info(stored)["properties"]:
            return stored
        if not loaded:
            return self.totals(rows, None).select(*self.keys, "volume", F.col("drop_date").alias("last_drop_date"))
        return self.replace(self.state(loaded), loaded)

    def reload(self, rows: DataFrame, day: str) -> DataFrame:
        """Load one drop again over all others: its totals replace even those of later drops."""
        stored = self.load(rows)
        loaded = self._loaded(stored)
        if day not in loaded:
            return stored
        source = self._totals_of({day: loaded[day]}).select(*self.keys, "volume", F.col("drop_date").alias("last_drop_date"))
        same = [stored[k].eqNullSafe(source[k]) for k in self.keys]
        return self.replace(stored.join(source.select(*self.keys), same, "left_anti").unionByName(source), loaded, repaired=f"drop {day} reloaded")

    def roll_back(self, day: str) -> DataFrame:
        """Take a drop out again: what it replaced comes back. The next load brings it in anew if it is still delivered."""
        stored = self._stored()
        loaded = self._loaded(stored)
        if loaded.pop(day, None) is None:
            return stored
        return self.replace(self.state(loaded) if loaded else stored.limit(0), loaded)


def sales_history(wh: Warehouse, name: str = "fact_sales_history") -> FactHistory:
    """The fact on natural keys."""
    return FactHistory(wh, name, sales.GRAIN, sales.drop_totals_by_grain)
