"""Jobs that maintain stored warehouse tables: bronze ingestion, fact upserts and replays,
backfills, compaction, promotion to gold and the full refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.functions import drop_date
from dropmart.operators.parts import gathered, spread
from dropmart.plans import history, jobs, landing_jobs, reports, sales, star
from dropmart.plans.jobs import lookup_drops, mart_warehouse, read_table, sales_drops
from dropmart.sources import drops, landing
from dropmart.sources.registry import register_new_feeds, registered_options
from dropmart.sources.tables import Warehouse, column_comments, with_comments

HISTORY_COLUMNS = sales.GRAIN + ["volume", "last_drop_date"]


# ---------------------------------------------------------------- bronze


def current_registry(wh: Warehouse, spark: SparkSession, tables_dir: str) -> DataFrame:
    if wh.exists("meta", "source_registry"):
        return wh.read("meta", "source_registry")
    return read_table(spark, tables_dir, "source_registry")


def ingest_drop(
    wh: Warehouse,
    registry: DataFrame,
    feed: str,
    rows: DataFrame,
    feed_columns: list[str],
    profiled_files: DataFrame | None = None,
    day: str | None = None,
) -> DataFrame:
    """Land the newest drop of ``feed``, or that of ``day``, in bronze, replacing the previous drop.

    Without a drop of that day an error is raised and bronze stays as it was.

    The feed's reader options come from the registry; a feed seen for the first time is
    detected from its landing files and registered first. Columns keep their text; names are
    cleaned, and each keeps its source name as the comment ``original_name: <name>``. The
    table comment names the source type and extraction method taken from the feed's folder.
    """
    known = registered_options(registry.filter(F.col("name") == feed)).first()
    if known is None and profiled_files is not None:
        updated = register_new_feeds(registry, profiled_files.filter(
            landing.feed_name_of(landing.feed_path_of(F.col("path"))) == feed))
        wh.write(updated, "meta", "source_registry", comment="How each known feed is read")
        known = registered_options(updated.filter(F.col("name") == feed)).first()
    if known is None:
        raise KeyError(f"feed {feed!r} is neither registered nor present in the landing area")
    parts = known["path"].rstrip("/").split("/")
    source_type, method = (parts[-3], parts[-2]) if len(parts) >= 3 else ("", "")
    chosen = drops.dated_drop(rows, day) if day else drops.latest_drop(rows)
    if chosen.isEmpty():
        raise ValueError(f"feed {feed!r} has no drop" + (f" dated {day}" if day else ""))
    bronze = landing.with_clean_names(chosen.select(*feed_columns))
    comment = f"{f'Drop of {day}' if day else 'Newest drop'} of feed {feed}; source type {source_type}, extraction method {method}"
    props = {"source_type": source_type, "extraction_method": method, "format": known["type"],
             "sep": known["sep"] or "", "encoding": known["encoding"] or ""}
    return wh.write(bronze, "bronze", feed, comment=comment, properties=props)


def bronze_ingest_sales(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Land the newest sales drop, or the one dated ``day`` for a reload, in bronze."""
    wh = mart_warehouse(spark, tables_dir)
    return ingest_drop(
        wh, current_registry(wh, spark, tables_dir), drops.SALES_FEED, sales_drops(spark, tables_dir),
        drops.SALES_COLUMNS, landing_jobs.profiled_files(spark, tables_dir), day,
    )


def bronze_ingest_second_latest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the sales drop before the newest one again, as a reload does."""
    return bronze_ingest_sales(spark, tables_dir, second_latest_day(spark, tables_dir))


def second_latest_day(spark: SparkSession, tables_dir: str) -> str | None:
    days = sorted(drops.drop_folders(sales_drops(spark, tables_dir)))
    return days[-2].isoformat() if len(days) > 1 else None


def bronze_ingest_channel_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = mart_warehouse(spark, tables_dir)
    return ingest_drop(
        wh, current_registry(wh, spark, tables_dir), drops.LOOKUP_FEED, lookup_drops(spark, tables_dir),
        drops.LOOKUP_COLUMNS, landing_jobs.profiled_files(spark, tables_dir),
    )


# ---------------------------------------------------------------- fact history


def upsert_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the second-newest drop's totals as the fact, then upsert the newest drop's."""
    wh = mart_warehouse(spark, tables_dir)
    rows = sales_drops(spark, tables_dir)
    target = sales.latest_totals(sales.drop_totals(drops.second_latest_drop(rows)))
    stored = wh.write(target, "silver", "fact_sales_upserted", comment="Sales totals by grain, upserted per drop")
    source = sales.drop_totals(drops.latest_drop(rows))
    result = wh.write(sales.upsert_totals(stored, source), "silver", "fact_sales_upserted",
                      comment="Sales totals by grain, upserted per drop")
    return result.select(*sales.GRAIN, "volume")


def replay_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact over all drops; loads those that the stored fact lacks."""
    return history.sales_history(mart_warehouse(spark, tables_dir)).load(sales_drops(spark, tables_dir)).select(*HISTORY_COLUMNS)


def backfill_dated_drop(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Reload the drop dated ``day`` (default: the first drop) onto the full-history fact."""
    rows = sales_drops(spark, tables_dir)
    day = day or str(jobs.first_drop_date(rows))
    return history.sales_history(mart_warehouse(spark, tables_dir)).reload(rows, day).select(*HISTORY_COLUMNS)


def backfill_second_latest_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the drop before the newest one, some of whose totals the newest one restated."""
    return backfill_dated_drop(spark, tables_dir, second_latest_day(spark, tables_dir))


def roll_back_drop(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Take the drop dated ``day`` (default: the one before the newest) back out of the full-history fact."""
    fact = history.sales_history(mart_warehouse(spark, tables_dir))
    fact.load(sales_drops(spark, tables_dir))
    return fact.roll_back(day or second_latest_day(spark, tables_dir) or "").select(*HISTORY_COLUMNS)


#: How the names of files end that a feed delivers after the others of their drop.
LATE_FILES = "_2.csv"


def absorb_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring late files into a fact that was loaded without them; every total that they correct, before and after."""
    rows = sales_drops(spark, tables_dir)
    fact = history.sales_history(mart_warehouse(spark, tables_dir), "fact_sales_late_files")
    before = fact.load(rows.filter(~F.col("src_file").endswith(LATE_FILES)))
    after = fact.load(rows)
    same = [after[k].eqNullSafe(before[k]) for k in sales.GRAIN]
    changed = ~(after["volume"].eqNullSafe(before["volume"]) & after["last_drop_date"].eqNullSafe(before["last_drop_date"]))
    return after.join(before, same, "left").filter(changed).select(
        *[after[k] for k in sales.GRAIN], before["volume"].alias("volume_before"), after["volume"].alias("volume_after"),
        before["last_drop_date"].alias("before_drop_date"), after["last_drop_date"].alias("after_drop_date"))


def restated_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grains the newest drop restates: the total before (from earlier drops) and after."""
    rows = sales_drops(spark, tables_dir)
    totals = sales.drop_totals_by_grain(rows).filter("drop_date IS NOT NULL")
    newest = F.col("drop_date") == F.lit(max(drops.drop_folders(rows), default=None)).cast("date")
    earlier = F.when(~newest, F.col("drop_date"))
    both = totals.groupBy(*sales.GRAIN).agg(
        F.max_by("volume", F.unix_date(earlier)).alias("volume_before"), F.max(F.when(newest, F.col("volume"))).alias("volume_after"),
        F.max(earlier).alias("before_drop_date"), F.max(newest).alias("delivered"))
    return both.filter("delivered AND before_drop_date IS NOT NULL AND NOT volume_before <=> volume_after").select(*sales.GRAIN, "volume_before", "volume_after", "before_drop_date")


def replay_dim_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.merge_drops(mart_warehouse(spark, tables_dir), sales_drops(spark, tables_dir), history.BRAND)


def replay_dim_trade_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.merge_drops(mart_warehouse(spark, tables_dir), lookup_drops(spark, tables_dir), history.TRADE_CHANNEL)


# ---------------------------------------------------------------- star schema over the whole history


def _star_schema(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The fact and the dimensions, with all drops loaded."""
    wh, rows = mart_warehouse(spark, tables_dir), sales_drops(spark, tables_dir)
    found = drops.delivered(rows)
    dims = star.load_dimensions(wh, rows, lookup_drops(spark, tables_dir), found)
    fact = star.star_history(wh, dims)
    return fact.load(rows, drops=found).select(*fact.columns), dims


def replay_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact over all drops, on keys of dimensions that grew drop by drop."""
    return _star_schema(spark, tables_dir)[0]


def repair_late_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact after sales of channels that were described late have got their keys."""
    repaired = star.repair_late_channels(mart_warehouse(spark, tables_dir), sales_drops(spark, tables_dir), lookup_drops(spark, tables_dir))
    return repaired.select(*sales.DAILY_KEYS, "volume", "last_drop_date")


def merge_duplicate_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact over all drops with one key for the spellings of each bottler origin."""
    wh, rows = mart_warehouse(spark, tables_dir), sales_drops(spark, tables_dir)
    found = drops.delivered(rows)
    merged = star.merge_duplicate_origins(wh, rows, star.load_dimensions(wh, rows, lookup_drops(spark, tables_dir), found), found)
    return merged.select(*sales.DAILY_KEYS, "volume", "last_drop_date")


def publish_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales of the whole history with readable attributes, stored in gold beside the fact that they come from."""
    wh = mart_warehouse(spark, tables_dir)
    fact, dims = _star_schema(spark, tables_dir)
    monthly = gathered(fact, sales.MONTHLY_KEYS).groupBy(*sales.MONTHLY_KEYS).agg(F.sum("volume").cast("decimal(28,4)").alias("volume"))
    monthly = wh.write(monthly, "gold", "fact_monthly_sales_history", comment="Monthly sales fact over the whole history")
    return wh.write(star.sales_mart(monthly, dims), "gold", "sales_mart", comment="Monthly sales with the names behind their keys")


# ---------------------------------------------------------------- storage upkeep


def compact_table(spark: SparkSession, tables_dir: str, target_bytes: int = 134_217_728) -> DataFrame:
    """Store the sales feed in bronze one file per drop folder, then compact it."""
    wh = mart_warehouse(spark, tables_dir)
    rows = sales_drops(spark, tables_dir)
    per_drop = rows.repartition(drop_date())
    wh.write(per_drop, "bronze", "beverage_sales_drop", comment="Every delivered sales row")
    return wh.compact("bronze", "beverage_sales_drop", target_bytes)


DIMENSIONS = ["dim_bottler_origin", "dim_brand", "dim_channel_group", "dim_package", "dim_trade_channel"]
CALENDARS = ["dim_calendar", "dim_montly_calendar"]


def promote(wh: Warehouse, names: list[str]) -> DataFrame:
    """Copy silver tables to gold unchanged (rows, columns, column and table comments)."""
    spark = wh.spark
    counts = []
    for name in names:
        silver = wh.read("silver", name)
        gold = wh.write(with_comments(silver, column_comments(silver)), "gold", name,
                        comment=wh.table_comment("silver", name), properties=wh.properties("silver", name))
        counts.append((name, gold.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def _ensure_silver(spark: SparkSession, tables_dir: str, wh: Warehouse, latest: DataFrame | None = None) -> None:
    jobs.stored_dims(spark, tables_dir, latest)
    if not wh.exists("silver", "dim_calendar"):
        jobs.build_dim_calendar(spark, tables_dir)
    if not wh.exists("silver", "dim_montly_calendar"):
        jobs.build_dim_monthly_calendar(spark, tables_dir)


def promote_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = mart_warehouse(spark, tables_dir)
    _ensure_silver(spark, tables_dir, wh)
    return promote(wh, DIMENSIONS + CALENDARS)


def dimension_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the silver dimensions: its type, the feed column it comes from and how well it is filled."""
    wh = mart_warehouse(spark, tables_dir)
    jobs.stored_dims(spark, tables_dir)
    found = []
    for table in DIMENSIONS:
        dim = wh.read("silver", table)
        sources = column_comments(dim)
        given = {c: F.when(F.col(c).cast("string") != "", F.col(c)) for c in dim.columns}
        sums = dim.agg(*[F.struct(F.count(v).alias("filled"), F.countDistinct(v).alias("distinct_values")).alias(c) for c, v in given.items()])
        about = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.lit(sources.get(c)).cast("string").alias("source_column"), F.col(f"{c}.filled"), F.col(f"{c}.distinct_values")) for c, t in dim.dtypes]
        found.append(sums.select(F.lit(table).alias("table_name"), F.inline(F.array(*about))))
    return reduce(DataFrame.unionByName, found)


# ---------------------------------------------------------------- full refresh


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the warehouse for the newest drops: landing to bronze, silver, gold and reports.

    1. register feeds first seen in the landing area, land both feeds' newest drops in bronze;
    2. load or merge the five dimensions, build the calendars once;
    3. resolve the newest drop against the stored dimensions and upsert the daily fact on its
       seven keys (replacing restated totals), or write it on the first run;
    4. rebuild the monthly fact, copy dimensions and calendars to gold, write the reports.

    Rerunning with no new drop leaves every table as it was. Returns the gold monthly fact.
    """
    wh = mart_warehouse(spark, tables_dir)
    profiled = landing_jobs.profiled_files(spark, tables_dir)
    registry = register_new_feeds(current_registry(wh, spark, tables_dir), profiled)
    registry = wh.write(registry, "meta", "source_registry", comment="How each known feed is read")
    rows = sales_drops(spark, tables_dir)
    found = drops.delivered(rows)
    latest = jobs.staged(spread(drops.in_folders(rows, found[max(found)].folders if found else [])))
    ingest_drop(wh, registry, drops.SALES_FEED, latest, drops.SALES_COLUMNS)
    ingest_drop(wh, registry, drops.LOOKUP_FEED, lookup_drops(spark, tables_dir), drops.LOOKUP_COLUMNS)

    monthly = jobs.build_fact_monthly_sales(spark, tables_dir, latest)
    _ensure_silver(spark, tables_dir, wh, latest)
    promote(wh, DIMENSIONS + CALENDARS)
    state = history.sales_history(wh).load(rows, drops=found).select(*HISTORY_COLUMNS)
    brands = history.merge_drops(wh, rows, history.BRAND, drops=found)
    wh.write(reports.top_trade_groups(state, lookup_drops(spark, tables_dir)), "gold", "report_top_trade_groups")
    wh.write(reports.monthly_brand_volume(state, brands), "gold", "report_monthly_brand_volume")
    wh.write(reports.lowest_brand(state, brands), "gold", "report_lowest_brand")
    return monthly


def warehouse_refresh_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the warehouse twice and raise an error if the second run changes any table.

    Returns the gold monthly fact as the second run leaves it.
    """
    wh = mart_warehouse(spark, tables_dir)
    warehouse_refresh(spark, tables_dir)
    before = wh.tables()
    monthly = warehouse_refresh(spark, tables_dir)
    after = wh.tables()
    changed = [name for name in sorted(before | after) if name not in before or name not in after or not same_rows(spark, before[name], after[name])]
    if changed:
        raise ValueError(f"a refresh without a new drop changed {', '.join(changed)}")
    return monthly


def same_rows(spark: SparkSession, one: str, other: str) -> bool:
    """Whether two stored versions of a table have the same columns and rows, with the same repeats."""
    if one == other:
        return True
    old, new = spark.read.parquet(one), spark.read.parquet(other)
    if old.dtypes != new.dtypes:
        return False
    both = old.withColumn("_times", F.lit(1)).unionByName(new.withColumn("_times", F.lit(-1)))
    return both.groupBy(*[F.col(f"`{c}`") for c in old.columns]).agg(F.sum("_times").alias("_times")).filter("_times != 0").isEmpty()
