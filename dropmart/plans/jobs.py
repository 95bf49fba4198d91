"""Runnable jobs of the beverage-sales mart.

Each job takes a SparkSession and the folder holding the delivered tables
(``beverage_sales_drop``, ``channel_lookup_drop``, ``source_registry``, ``brand_members``,
``landing_files``, each as ``<name>.parquet``) and returns a DataFrame. Jobs that store
tables write them to a warehouse (see ``mart_warehouse``) and return what they stored.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.functions import drop_date
from dropmart.operators.dimension import first_load, merge_dimension, snapshot_changes, upsert
from dropmart.operators.keys import assign_keys, key_stats, missing_keys, require_checkpoint_dir
from dropmart.operators.parts import spread
from dropmart.plans import audits, calendars, history, monitoring, reports, sales
from dropmart.plans.history import SALES_DIMENSIONS, TRADE_CHANNEL
from dropmart.sources import drops
from dropmart.sources.tables import Warehouse, table_info, with_comments

WAREHOUSE_CONF = "dropmart.warehouse.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sales_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "beverage_sales_drop")


def lookup_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channel_lookup_drop")


def mart_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse of the mart fed from ``tables_dir``.

    Its root is ``dropmart.warehouse.dir`` when set, else the session's
    ``spark.sql.warehouse.dir``, with one sub-folder (and catalog prefix) per input folder so
    that marts fed from different folders never overwrite each other.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1((tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)).encode()).hexdigest()[:10]
    root = f"{base.rstrip('/')}/dropmart_{tag}"
    return Warehouse(spark, root, catalog_prefix=f"m{tag}_")


# ---------------------------------------------------------------- drops


def scan_latest_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the newest sales drop, unchanged."""
    return drops.latest_drop(sales_drops(spark, tables_dir))


def first_drop_date(df: DataFrame) -> _dt.date:
    return df.select(F.min(drop_date())).first()[0]


def scan_dated_drop(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Every row of the sales drop dated ``day`` (default: the first drop), unchanged."""
    rows = sales_drops(spark, tables_dir)
    return drops.dated_drop(rows, day or first_drop_date(rows))


def list_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drops.list_drops(
        {drops.SALES_FEED: sales_drops(spark, tables_dir), drops.LOOKUP_FEED: lookup_drops(spark, tables_dir)}
    )


# ---------------------------------------------------------------- typed rows


def standardize_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.standardize(sales_drops(spark, tables_dir))


def quarantine_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing validation, with the reason, stored in silver.sales_quarantine."""
    wh = mart_warehouse(spark, tables_dir)
    bad = sales.quarantine(sales_drops(spark, tables_dir))
    return wh.write(bad, "silver", "sales_quarantine", comment="Sales rows set aside by validation, with the reason")


# ---------------------------------------------------------------- dimensions


def _latest_sales(spark, tables_dir):
    return drops.latest_drop(sales_drops(spark, tables_dir))


def _latest_lookup(spark, tables_dir):
    return drops.latest_drop(lookup_drops(spark, tables_dir))


#: Feed column that each dimension attribute comes from, stored as the attribute's comment.
SOURCE_COLUMNS = {column: source for dim in [*SALES_DIMENSIONS, TRADE_CHANNEL] for source, column in {dim.key_source: dim.key, **dim.attributes}.items()}


def _files(drop: DataFrame) -> str:
    """A text that tells the date and the files of a drop; another file changes it."""
    return json.dumps({day: found.files for day, found in drops.delivered(drop).items()})


def _load_dimension(wh: Warehouse, name: str, drop: DataFrame, members: Callable[[DataFrame], DataFrame], key: str, id_col: str) -> DataFrame:
    """Load a drop's members: keys are issued on the first load and kept when a later drop, or more files of this one, are merged."""
    files = _files(drop)
    stored = wh.read("silver", name) if wh.exists("silver", name) else None
    if stored is not None and table_info(stored)["properties"].get("drop") == files:
        return stored
    fresh = members(drop)
    table = merge_dimension(stored, fresh, key, id_col) if stored is not None else first_load(fresh, key, id_col)
    return wh.write(with_comments(table, SOURCE_COLUMNS), "silver", name, comment=f"Dimension {name}, keys issued when a member first arrives", properties={"drop": files})


def load_dim_bottler_origin(spark: SparkSession, tables_dir: str, latest: DataFrame | None = None) -> DataFrame:
    return _load_dimension(mart_warehouse(spark, tables_dir), "dim_bottler_origin", latest or _latest_sales(spark, tables_dir), sales.origin_members, "bottler_origin_name", "bottler_origin_id")


def load_dim_channel_group(spark: SparkSession, tables_dir: str, latest: DataFrame | None = None) -> DataFrame:
    return _load_dimension(mart_warehouse(spark, tables_dir), "dim_channel_group", latest or _latest_sales(spark, tables_dir), sales.channel_group_members, "channel_group_desc", "channel_group_id")


def load_dim_package(spark: SparkSession, tables_dir: str, latest: DataFrame | None = None) -> DataFrame:
    return _load_dimension(mart_warehouse(spark, tables_dir), "dim_package", latest or _latest_sales(spark, tables_dir), sales.package_members, "package_code", "package_id")


def load_dim_trade_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_dimension(mart_warehouse(spark, tables_dir), "dim_trade_channel", _latest_lookup(spark, tables_dir), sales.trade_channel_members, "trade_channel_desc", "trade_channel_id")


def merged_brand_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """brand_members merged with the newest sales drop (not stored)."""
    return sales.dim_brand_merged(read_table(spark, tables_dir, "brand_members"), _latest_sales(spark, tables_dir))


def load_dim_brand(spark: SparkSession, tables_dir: str, latest: DataFrame | None = None) -> DataFrame:
    """Merge the newest drop into the brand dimension and replace silver.dim_brand.

    The merge starts from the stored dimension when there is one, else from the delivered
    brand_members; merging the same drop again changes nothing.
    """
    wh = mart_warehouse(spark, tables_dir)
    current = wh.read("silver", "dim_brand") if wh.exists("silver", "dim_brand") else read_table(spark, tables_dir, "brand_members")
    merged = sales.dim_brand_merged(current, latest or _latest_sales(spark, tables_dir))
    return wh.write(with_comments(merged, SOURCE_COLUMNS), "silver", "dim_brand", comment="Brand dimension, type 1 names, stable keys")


def surrogate_keys(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Gap-free keys from ``start + 1`` for every distinct brand code of the whole feed."""
    codes = sales.brand_members(sales_drops(spark, tables_dir)).select("brand_code")
    return assign_keys(codes, ["brand_code"], "brand_key", start=start).select("brand_code", "brand_key")


def new_member_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dropmart.functions import blank_to_null

    latest = _latest_sales(spark, tables_dir)
    codes = latest.select(blank_to_null("CE_BRAND_FLVR").alias("brand_code")).filter(F.col("brand_code").isNotNull())
    counted = codes.groupBy("brand_code").agg(F.count(F.lit(1)).alias("rows"))
    known = read_table(spark, tables_dir, "brand_members").select("brand_code").filter(F.col("brand_code").isNotNull())
    return counted.join(known.distinct(), "brand_code", "left_anti")


def brand_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_stats(read_table(spark, tables_dir, "brand_members"), "brand_id", "max_brand_id")


def brand_member_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand keys that were skipped or whose member is gone."""
    return missing_keys(read_table(spark, tables_dir, "brand_members"), "brand_id")


def dim_member_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest_sales(spark, tables_dir)
    lookup = _latest_lookup(spark, tables_dir)
    return (
        monitoring.member_conflicts(latest, "brand", "CE_BRAND_FLVR", ["BRAND_NM"])
        .unionByName(monitoring.member_conflicts(latest, "package", "TSR_PCKG_NM", ["PKG_CAT", "Pkg_Cat_Desc"]))
        .unionByName(
            monitoring.member_conflicts(lookup, "trade_channel", "TRADE_CHNL_DESC", ["TRADE_GROUP_DESC", "TRADE_TYPE_DESC"])
        )
    )


def change_feed_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    before = read_table(spark, tables_dir, "brand_members")
    after = merged_brand_dim(spark, tables_dir)
    return snapshot_changes(before, after, "brand_id", ["brand_code", "brand_name"]).select(
        "change_type", "brand_id", "brand_code", "brand_name"
    )


# ---------------------------------------------------------------- facts


def staged_latest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest sales drop, read once and checkpointed to the shared checkpoint folder.

    The dimensions and the fact all start from the newest drop; staging it means the feed is
    scanned once, not once per dimension and check. Its rows are spread over all tasks first,
    wherever they lie in the feed, so that no later step is left to one task.
    """
    return staged(spread(_latest_sales(spark, tables_dir)))


def staged(drop: DataFrame) -> DataFrame:
    require_checkpoint_dir(drop)
    return drop.checkpoint(eager=True)


def newest_dims(spark: SparkSession, tables_dir: str, latest: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five keyed dimensions as loaded from the newest drops (computed, not stored)."""
    latest = latest if latest is not None else staged_latest_sales(spark, tables_dir)
    return {
        "bottler_origin": sales.dim_bottler_origin(latest),
        "brand": sales.dim_brand_merged(read_table(spark, tables_dir, "brand_members"), latest),
        "package": sales.dim_package(latest),
        "trade_channel": sales.dim_trade_channel(_latest_lookup(spark, tables_dir)),
        "channel_group": sales.dim_channel_group(latest),
    }


def resolve_fact_keys(spark: SparkSession, tables_dir: str, latest: DataFrame | None = None) -> DataFrame:
    latest = latest if latest is not None else staged_latest_sales(spark, tables_dir)
    return sales.resolve_keys(latest, newest_dims(spark, tables_dir, latest))


def daily_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_fact(resolve_fact_keys(spark, tables_dir))


def stored_dims(spark: SparkSession, tables_dir: str, latest: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five stored dimensions, with the newest drops merged in; ``latest`` is that of the sales feed, where it is known already."""
    latest = latest or staged_latest_sales(spark, tables_dir)
    return {
        "bottler_origin": load_dim_bottler_origin(spark, tables_dir, latest),
        "brand": load_dim_brand(spark, tables_dir, latest),
        "package": load_dim_package(spark, tables_dir, latest),
        "trade_channel": load_dim_trade_channel(spark, tables_dir),
        "channel_group": load_dim_channel_group(spark, tables_dir, latest),
    }


def _missing_keys(daily: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Keys of the daily fact that no dimension or calendar has."""
    spark = daily.sparkSession
    checks = {
        "calendar": (calendars.day_calendar(spark), "calendar_id", "calendar_id"),
        "monthly_calendar": (calendars.month_calendar(spark), "montly_calendar_id", "montly_calendar_id"),
    }
    for name, (_, _, ident) in sales.LOOKUPS.items():
        checks[name] = (dims[name], ident, ident)
    return monitoring.fact_integrity(daily, checks)


def load_fact_sales(spark: SparkSession, tables_dir: str, latest: DataFrame | None = None) -> DataFrame:
    """Load the newest drop into silver.fact_beverage_sales, again only when it has got more files.

    The first load writes the drop's totals; later drops are upserted on the seven keys, so that
    restated totals are replaced. Nothing is written when a key has no member.
    """
    wh = mart_warehouse(spark, tables_dir)
    latest = latest or staged_latest_sales(spark, tables_dir)
    files = _files(latest)
    loaded = wh.exists("silver", "fact_beverage_sales")
    if not loaded or wh.properties("silver", "fact_beverage_sales").get("drop") != files:
        dims = stored_dims(spark, tables_dir, latest)
        daily = staged(sales.daily_fact(sales.resolve_keys(latest, dims)))
        monitoring.assert_no_rows(_missing_keys(daily, dims), "daily sales fact, keys without a member")
        if loaded:
            daily = upsert(wh.read("silver", "fact_beverage_sales"), daily, sales.DAILY_KEYS)
        wh.write(daily, "silver", "fact_beverage_sales", comment="Daily sales fact", properties={"drop": files})
    return wh.read("silver", "fact_beverage_sales")


def build_fact_monthly_sales(spark: SparkSession, tables_dir: str, latest: DataFrame | None = None) -> DataFrame:
    """Monthly rollup of the stored daily fact, overwriting gold.fact_montly_beverage_sales."""
    wh = mart_warehouse(spark, tables_dir)
    monthly = sales.monthly_fact(load_fact_sales(spark, tables_dir, latest))
    loaded = {"drop": wh.properties("silver", "fact_beverage_sales").get("drop", "")}
    return wh.write(monthly, "gold", "fact_montly_beverage_sales", comment="Monthly sales fact", properties=loaded)


def reconcile_daily_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the stored daily and monthly facts month by month; fail when a month differs.

    A monthly fact that is missing or older than the daily one is built first.
    """
    wh = mart_warehouse(spark, tables_dir)
    latest = staged_latest_sales(spark, tables_dir)
    daily = load_fact_sales(spark, tables_dir, latest)
    drop = wh.properties("silver", "fact_beverage_sales").get("drop", "")
    built = wh.exists("gold", "fact_montly_beverage_sales") and wh.properties("gold", "fact_montly_beverage_sales").get("drop") == drop
    monthly = wh.read("gold", "fact_montly_beverage_sales") if built else build_fact_monthly_sales(spark, tables_dir, latest)
    months = monitoring.reconcile(daily, monthly)
    monitoring.assert_no_rows(months.filter("NOT matches"), "monthly sales fact, months that differ from the daily fact")
    return months


def check_fact_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the stored daily fact that no dimension or calendar has; fail when there are any."""
    latest = staged_latest_sales(spark, tables_dir)
    missing = _missing_keys(load_fact_sales(spark, tables_dir, latest), stored_dims(spark, tables_dir, latest))
    monitoring.assert_no_rows(missing, "daily sales fact, keys without a member")
    return missing


def unknown_member_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.unknown_member_share(daily_fact(spark, tables_dir))


# ---------------------------------------------------------------- history and reports


def history_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact history over all drops (set-based; equal to replaying every drop)."""
    return sales.history_state(sales_drops(spark, tables_dir))


def history_brand_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.brand_dimension_state(sales_drops(spark, tables_dir))


def report_top_trade_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_trade_groups(history_state(spark, tables_dir), lookup_drops(spark, tables_dir))


def report_monthly_brand_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_brand_volume(history_state(spark, tables_dir), history_brand_dim(spark, tables_dir))


def report_lowest_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lowest_brand(history_state(spark, tables_dir), history_brand_dim(spark, tables_dir))


def top_n_brands_per_origin(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports.top_brands_per_origin(history_state(spark, tables_dir), n)


def bottom_n_brands_per_channel_group(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return reports.bottom_brands_per_channel_group(history_state(spark, tables_dir), n)


def volume_by_origin_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.volume_by_origin_brand(history_state(spark, tables_dir))


def running_brand_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.running_brand_volume(history_state(spark, tables_dir))


def brand_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_month_over_month(history_state(spark, tables_dir))


def quarterly_origin_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarterly_origin_volume(history_state(spark, tables_dir))


def weekly_channel_group_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_channel_group_volume(history_state(spark, tables_dir), calendars.day_calendar(spark))


def build_dim_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day calendar, stored as silver.dim_calendar."""
    wh = mart_warehouse(spark, tables_dir)
    return wh.write(calendars.day_calendar(spark), "silver", "dim_calendar", comment="Day calendar 2006-2100")


def build_dim_monthly_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month calendar, stored as silver.dim_montly_calendar."""
    wh = mart_warehouse(spark, tables_dir)
    return wh.write(calendars.month_calendar(spark), "silver", "dim_montly_calendar", comment="Month calendar 2006-2100")


# ---------------------------------------------------------------- monitoring


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.feed_profile(_latest_sales(spark, tables_dir), drops.SALES_COLUMNS)


def approx_feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = sales_drops(spark, tables_dir)
    return monitoring.approx_feed_profile(rows, rows.columns)


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_volume_quantiles(sales_drops(spark, tables_dir))


def approx_brand_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_brand_reach(sales_drops(spark, tables_dir))


def late_rows_by_drop(spark: SparkSession, tables_dir: str, max_age_days: int = 62) -> DataFrame:
    return monitoring.late_rows_by_drop(sales_drops(spark, tables_dir), max_age_days)


def duplicate_rows_by_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.duplicate_rows_by_drop(sales_drops(spark, tables_dir))


def brand_rename_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.value_history(
        sales_drops(spark, tables_dir), "CE_BRAND_FLVR", "BRAND_NM", "brand_code", "brand_name", with_rows=True
    )


def channel_regroup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.value_history(
        lookup_drops(spark, tables_dir),
        "TRADE_CHNL_DESC",
        "TRADE_GROUP_DESC",
        "trade_channel_desc",
        "trade_group_desc",
        with_rows=False,
    )


def orphan_trade_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.orphan_trade_channels(sales_drops(spark, tables_dir), lookup_drops(spark, tables_dir))


# ---------------------------------------------------------------- audits


def monthly_volume_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each sale month's volume grew and was corrected from drop to drop."""
    return audits.monthly_volume_vintages(sales_drops(spark, tables_dir))


def trace_volume_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered files that each month's reported volume rests on."""
    return audits.trace_volume_to_files(sales_drops(spark, tables_dir))


def trade_group_volume_as_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade groups' yearly volume, grouped as at the time of sale and as today."""
    return audits.trade_group_volume_as_sold(history_state(spark, tables_dir), lookup_drops(spark, tables_dir))
