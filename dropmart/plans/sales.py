"""The sales star schema: typed rows, dimension members, key resolution and facts.

Inputs are drop tables as delivered (all text). Grain rules:

* The daily fact is keyed by calendar day, month and five dimension keys; unmatched natural
  keys resolve to the unknown member -1, sale dates that do not parse or fall outside the
  calendar resolve to NULL.
* The fact history is keyed by the sale date and the five natural-key texts (stripped, NULL
  or blank written as ''); every drop replaces the totals of the grains it holds, so each
  grain carries the total of the latest drop that delivered it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.functions import (
    blank_to_null,
    drop_date,
    in_calendar_range,
    parse_sale_date,
    parse_volume,
    strip_spaces,
    text_key,
)
from dropmart.operators.dimension import first_load, members, merge_dimension
from dropmart.operators.parts import parts_for

# Natural-key columns of the sales feed and the dimension attribute each becomes.
ORIGIN_KEY = "Btlr_Org_LVL_C_Desc"
BRAND_KEY = "CE_BRAND_FLVR"
CHANNEL_GROUP_KEY = "CHNL_GROUP"
TRADE_CHANNEL_KEY = "TRADE_CHNL_DESC"
PACKAGE_KEY = "TSR_PCKG_NM"

GRAIN = [
    "sale_date",
    "bottler_origin_name",
    "brand_code",
    "package_code",
    "trade_channel_desc",
    "channel_group_desc",
]

DAILY_KEYS = [
    "calendar_id",
    "montly_calendar_id",
    "bottler_origin_id",
    "brand_id",
    "package_id",
    "trade_channel_id",
    "channel_group_id",
]
MONTHLY_KEYS = DAILY_KEYS[1:]

MEASURE_TYPE = "decimal(18,4)"


# ---------------------------------------------------------------- typed rows


def standardize(rows: DataFrame) -> DataFrame:
    """One typed row per raw row: drop date, parsed sale date and volume, stripped texts."""
    return rows.select(
        "src_file",
        drop_date().alias("drop_date"),
        parse_sale_date("DATE").alias("sale_date"),
        blank_to_null(ORIGIN_KEY).alias("bottler_origin_name"),
        blank_to_null(BRAND_KEY).alias("brand_code"),
        blank_to_null("BRAND_NM").alias("brand_name"),
        blank_to_null(CHANNEL_GROUP_KEY).alias("channel_group_desc"),
        blank_to_null(TRADE_CHANNEL_KEY).alias("trade_channel_desc"),
        blank_to_null("PKG_CAT").alias("package_category_code"),
        blank_to_null("Pkg_Cat_Desc").alias("package_desc"),
        blank_to_null(PACKAGE_KEY).alias("package_code"),
        parse_volume("Volume").alias("volume"),
    )


def quarantine_reason(rows: DataFrame) -> Column:
    """First failing check of a raw row, or NULL when the row is valid."""
    sale = parse_sale_date("DATE")
    missing = F.lit(False)
    for k in (ORIGIN_KEY, BRAND_KEY, CHANNEL_GROUP_KEY, TRADE_CHANNEL_KEY, PACKAGE_KEY):
        missing = missing | blank_to_null(k).isNull()
    return (
        F.when(sale.isNull() | ~in_calendar_range(sale), "bad_date")
        .when(parse_volume("Volume").isNull(), "bad_volume")
        .when(missing, "missing_key")
    )


def quarantine(rows: DataFrame) -> DataFrame:
    """Raw rows that fail a check, unchanged, with the reason; a filter in the scan stage."""
    return rows.withColumn("reason", quarantine_reason(rows)).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- dimensions


def origin_members(drop: DataFrame) -> DataFrame:
    return members(drop, ORIGIN_KEY, "bottler_origin_name")


def channel_group_members(drop: DataFrame) -> DataFrame:
    return members(drop, CHANNEL_GROUP_KEY, "channel_group_desc")


def package_members(drop: DataFrame) -> DataFrame:
    return members(
        drop, PACKAGE_KEY, "package_code", {"PKG_CAT": "package_category_code", "Pkg_Cat_Desc": "package_desc"}
    )


def trade_channel_members(lookup_drop: DataFrame) -> DataFrame:
    return members(
        lookup_drop,
        TRADE_CHANNEL_KEY,
        "trade_channel_desc",
        {"TRADE_GROUP_DESC": "trade_group_desc", "TRADE_TYPE_DESC": "trade_type_desc"},
    )


def brand_members(drop: DataFrame) -> DataFrame:
    return members(drop, BRAND_KEY, "brand_code", {"BRAND_NM": "brand_name"})


def dim_bottler_origin(drop: DataFrame) -> DataFrame:
    return first_load(origin_members(drop), "bottler_origin_name", "bottler_origin_id")


def dim_channel_group(drop: DataFrame) -> DataFrame:
    return first_load(channel_group_members(drop), "channel_group_desc", "channel_group_id")


def dim_package(drop: DataFrame) -> DataFrame:
    return first_load(package_members(drop), "package_code", "package_id")


def dim_trade_channel(lookup_drop: DataFrame) -> DataFrame:
    return first_load(trade_channel_members(lookup_drop), "trade_channel_desc", "trade_channel_id")


def dim_brand_merged(current: DataFrame, drop: DataFrame) -> DataFrame:
    """The brand dimension after merging one drop: stable keys, names overwritten."""
    return merge_dimension(current.select("brand_id", "brand_code", "brand_name"), brand_members(drop), "brand_code", "brand_id")


# ---------------------------------------------------------------- facts

# Each lookup: (fact column holding the feed text, dimension key column, dimension id column).
LOOKUPS = {
    "bottler_origin": (ORIGIN_KEY, "bottler_origin_name", "bottler_origin_id"),
    "brand": (BRAND_KEY, "brand_code", "brand_id"),
    "package": (PACKAGE_KEY, "package_code", "package_id"),
    "trade_channel": (TRADE_CHANNEL_KEY, "trade_channel_desc", "trade_channel_id"),
    "channel_group": (CHANNEL_GROUP_KEY, "channel_group_desc", "channel_group_id"),
}


def resolve_keys(drop: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Replace natural keys by surrogate keys, one output row per input row.

    Calendar keys are computed from the parsed date (a date is its own calendar key, so no
    join is needed); the five dimensions are left-joined on the stripped feed text. The
    dimensions are small, so adaptive execution turns these joins into broadcast joins from
    their measured size and keeps sort-merge joins when a dimension is large.
    """
    sale = parse_sale_date("DATE")
    dated = F.when(in_calendar_range(sale), sale)
    fact = drop.select(
        F.date_format(dated, "yyyyMMdd").alias("calendar_id"),
        F.date_format(dated, "yyyyMM").alias("montly_calendar_id"),
        *[strip_spaces(src).alias(f"_nk_{name}") for name, (src, _, _) in LOOKUPS.items()],
        parse_volume("Volume").alias("volume"),
    )
    for name, (_, key, ident) in LOOKUPS.items():
        dim = dims[name].select(F.col(key).alias(f"_dk_{name}"), F.col(ident).alias(f"_id_{name}"))
        fact = fact.join(dim, fact[f"_nk_{name}"] == dim[f"_dk_{name}"], "left")
    return fact.select(
        "calendar_id",
        "montly_calendar_id",
        *[F.coalesce(F.col(f"_id_{name}"), F.lit(-1)).cast("bigint").alias(ident) for name, (_, _, ident) in LOOKUPS.items()],
        "volume",
    )


def daily_fact(resolved: DataFrame) -> DataFrame:
    """Sum resolved rows to the seven-key grain (partial aggregation before the shuffle)."""
    return resolved.groupBy(*DAILY_KEYS).agg(F.sum("volume").cast(MEASURE_TYPE).alias("volume"))


def monthly_fact(daily: DataFrame) -> DataFrame:
    """Roll the daily fact up to month grain."""
    return daily.groupBy(*MONTHLY_KEYS).agg(F.sum("volume").cast(MEASURE_TYPE).alias("volume"))


# ---------------------------------------------------------------- fact history


def grain_columns() -> list[Column]:
    """Grain of the fact history from raw sales text."""
    return [
        parse_sale_date("DATE").alias("sale_date"),
        text_key(ORIGIN_KEY).alias("bottler_origin_name"),
        text_key(BRAND_KEY).alias("brand_code"),
        text_key(PACKAGE_KEY).alias("package_code"),
        text_key(TRADE_CHANNEL_KEY).alias("trade_channel_desc"),
        text_key(CHANNEL_GROUP_KEY).alias("channel_group_desc"),
    ]


def drop_totals(rows: DataFrame) -> DataFrame:
    """Per drop and grain, the exact sum of parsed volumes (NULL when none parse)."""
    typed = rows.select(drop_date().alias("drop_date"), *grain_columns(), parse_volume("Volume").alias("volume"))
    return _sum_by_drop(typed)


def drop_totals_by_grain(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """``drop_totals`` with all drops of a grain in one place, so that comparing them moves no row again.

    The number of places grows with the rows, so that their sums fit in memory and nothing is spilled.
    """
    typed = rows.select(drop_date().alias("drop_date"), *grain_columns(), parse_volume("Volume").alias("volume"))
    return _sum_by_drop(typed.repartition(parts or parts_for(rows), *GRAIN))


def _sum_by_drop(typed: DataFrame) -> DataFrame:
    return typed.groupBy("drop_date", *GRAIN).agg(F.sum("volume").cast(MEASURE_TYPE).alias("volume"))


def latest_totals(totals: DataFrame, keys: list[str] = GRAIN) -> DataFrame:
    """For every combination of ``keys``, the total of the latest drop holding it and that drop's date.

    ``totals`` has one row per drop and combination. Days are compared as numbers, undated drops
    before all others, which lets tasks aggregate by hash; structs would have to be sorted first.
    """
    day = F.coalesce(F.unix_date("drop_date"), F.lit(-(2**31)))
    return totals.groupBy(*keys).agg(F.max_by("volume", day).alias("volume"), F.max("drop_date").alias("last_drop_date"))


def history_state(rows: DataFrame) -> DataFrame:
    """Final fact history over all drops, set-based.

    Equal to loading every drop in date order as an upsert (each drop replaces the totals of
    the grains it holds), because the surviving total of a grain is the one from the latest
    drop that delivered it.
    """
    return latest_totals(drop_totals_by_grain(rows))


def upsert_totals(state: DataFrame, totals: DataFrame) -> DataFrame:
    """Upsert one drop's totals (with ``drop_date``) onto a history state."""
    source = totals.select(*GRAIN, "volume", F.col("drop_date").alias("last_drop_date"))
    cond = [state[k].eqNullSafe(source[k]) for k in GRAIN]
    survivors = state.join(source.select(*GRAIN), cond, "left_anti")
    return survivors.unionByName(source)


def merge_totals(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold per-drop partial totals into a history state, whatever the batch boundaries.

    A batch total from a later drop than the state's replaces it; one from the same drop is
    added (the rest of that drop's files); one from an earlier drop is ignored. Folding the
    files of a drop in any grouping therefore ends in the same state as one upsert per drop.
    """
    b = batch.groupBy("drop_date", *GRAIN).agg(F.sum("volume").alias("_bv"))
    s = state.select(*GRAIN, F.col("volume").alias("_sv"), F.col("last_drop_date").alias("_sd"))
    # One batch may hold several drops: keep, per grain, the latest one.
    b = b.groupBy(*GRAIN).agg(F.max(F.struct("drop_date", "_bv")).alias("_b")).select(
        *GRAIN, F.col("_b.drop_date").alias("_bd"), F.col("_b._bv").alias("_bv")
    )
    # Null-safe full outer join on the grain; NULL sale dates are carried by a stand-in key.
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_dk", F.coalesce(F.col("sale_date"), F.lit("0001-01-01").cast("date"))).withColumn(
            "_dn", F.col("sale_date").isNull()
        )

    keys = ["_dk", "_dn"] + GRAIN[1:]
    j = keyed(s).drop("sale_date").join(keyed(b).drop("sale_date"), keys, "full_outer")
    later = F.col("_sd").isNull() | (F.col("_bd") > F.col("_sd"))
    same = F.col("_bd") == F.col("_sd")
    added = F.when(F.col("_sv").isNull() & F.col("_bv").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_sv"), F.lit(0)) + F.coalesce(F.col("_bv"), F.lit(0))
    )
    volume = (
        F.when(F.col("_bd").isNull(), F.col("_sv"))
        .when(later, F.col("_bv"))
        .when(same, added)
        .otherwise(F.col("_sv"))
    )
    last = F.when(F.col("_bd").isNull(), F.col("_sd")).when(later, F.col("_bd")).otherwise(F.col("_sd"))
    return j.select(
        F.when(~F.col("_dn"), F.col("_dk")).alias("sale_date"),
        *GRAIN[1:],
        volume.cast(MEASURE_TYPE).alias("volume"),
        last.alias("last_drop_date"),
    )
