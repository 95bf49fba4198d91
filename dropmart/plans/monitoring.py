"""Health checks and profiles of the feeds and the loaded facts.

All of them are single aggregations over the drop tables (one shuffle of partially
aggregated rows) followed by work on the aggregated rows only. Column profiles unpivot the
feed into (column, value) pairs with ``stack`` so that one aggregation covers every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions import blank_to_null, drop_date, parse_sale_date, parse_volume, strip_spaces

TOTAL_TYPE = "decimal(28,4)"


def _stack(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)")


def feed_profile(drop: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, NULLs, blanks, padded values, exact distinct values, longest value.

    First aggregate per (column, value) — a hot value collapses map-side — then per column.
    """
    pairs = _stack(drop, columns)
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(v.isNotNull() & (strip_spaces(v) == ""), F.col("n")).otherwise(0)).alias("blanks"),
        F.sum(F.when(v.startswith(" ") | v.endswith(" "), F.col("n")).otherwise(0)).alias("padded"),
        F.count(v).alias("distinct_values"),
        F.max(F.length(v)).cast("int").alias("max_length"),
    )
    return prof.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("blanks").cast("bigint"),
        F.col("padded").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
        "max_length",
    )


def approx_feed_profile(rows: DataFrame, columns: list[str], rsd: float = 0.02) -> DataFrame:
    """Exact rows and NULLs, approximate distinct values (HyperLogLog++), in one pass.

    ``rsd`` 0.02 gives 4,096 registers per column (about 1.6% standard error, so a 5% bound
    is about three standard errors); 0.01 doubles the registers and, measured, costs about
    four times the time.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n{i}"))
        aggs.append(F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"d{i}"))
    one = rows.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}, d{i}" for i, c in enumerate(columns))
    return one.selectExpr(
        "rows",
        f"stack({len(columns)}, {pairs}) as (column_name, nulls, distinct_estimate)",
    ).select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("distinct_estimate").cast("double"),
    )


def approx_volume_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of row volumes per origin (rank error about 1/accuracy)."""
    typed = rows.select(
        blank_to_null("Btlr_Org_LVL_C_Desc").alias("bottler_origin_name"),
        parse_volume("Volume").cast("double").alias("v"),
    ).filter(F.col("bottler_origin_name").isNotNull() & F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    out = typed.groupBy("bottler_origin_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(
        "bottler_origin_name",
        "rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_brand_reach(rows: DataFrame, registers_log2: int = 14) -> DataFrame:
    """Approximate distinct brand codes per origin and sale month."""
    sale = parse_sale_date("DATE")
    typed = rows.select(
        blank_to_null("Btlr_Org_LVL_C_Desc").alias("bottler_origin_name"),
        F.date_format(sale, "yyyyMM").alias("montly_calendar_id"),
        blank_to_null("CE_BRAND_FLVR").alias("brand_code"),
    ).filter(
        F.col("bottler_origin_name").isNotNull() & F.col("brand_code").isNotNull() & F.col("montly_calendar_id").isNotNull()
    )
    return typed.groupBy("bottler_origin_name", "montly_calendar_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("brand_code", registers_log2)).cast("double").alias("brands")
    )


def late_rows_by_drop(rows: DataFrame, max_age_days: int = 62) -> DataFrame:
    """Per drop: rows, dated rows, rows older than ``max_age_days``, future rows, oldest date."""
    d = drop_date()
    sale = parse_sale_date("DATE")
    typed = rows.select(d.alias("drop_date"), sale.alias("s"))
    return typed.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("s").alias("dated"),
        F.count(F.when(F.datediff("drop_date", "s") > max_age_days, 1)).alias("late"),
        F.count(F.when(F.col("s") > F.col("drop_date"), 1)).alias("future"),
        F.min("s").alias("oldest_sale_date"),
    )


def duplicate_rows_by_drop(rows: DataFrame) -> DataFrame:
    """Per drop: rows, distinct rows over all columns (NULL equal to NULL), repeats, files.

    Rows are compared by a 128-bit digest of all their columns, so that only digests are shuffled.
    """
    whole = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), {"ignoreNullFields": "false"})
    counted = rows.groupBy(drop_date().alias("drop_date"), F.unhex(F.md5(whole)).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("drop_date").agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    names = rows.select("drop_year", "drop_month", "drop_day", "src_file").distinct()
    files = names.groupBy(drop_date().alias("day")).agg(F.countDistinct("src_file").alias("files"))
    return totals.join(files, F.col("drop_date").eqNullSafe(F.col("day"))).select(
        "drop_date", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "files")


def value_history(df: DataFrame, key_src: str, value_src: str, key: str, value: str, with_rows: bool) -> DataFrame:
    """For keys seen with more than one value across drops: first and last drop of each value."""
    typed = df.select(
        blank_to_null(key_src).alias(key), blank_to_null(value_src).alias(value), drop_date().alias("d")
    ).filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    aggs = [F.min("d").alias("first_drop_date"), F.max("d").alias("last_drop_date")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    per_value = typed.groupBy(key, value).agg(*aggs)
    n_values = F.count(F.lit(1)).over(Window.partitionBy(key))
    return per_value.withColumn("_n", n_values).filter(F.col("_n") > 1).drop("_n")


def orphan_trade_channels(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sales channels that no lookup drop describes, with rows, exact volume and drop span."""
    known = lookup.select(blank_to_null("TRADE_CHNL_DESC").alias("trade_channel_desc")).filter(
        F.col("trade_channel_desc").isNotNull()
    )
    typed = sales.select(
        blank_to_null("TRADE_CHNL_DESC").alias("trade_channel_desc"),
        parse_volume("Volume").alias("v"),
        drop_date().alias("d"),
    ).filter(F.col("trade_channel_desc").isNotNull())
    per_channel = typed.groupBy("trade_channel_desc").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("v").cast(TOTAL_TYPE).alias("volume"),
        F.min("d").alias("first_drop_date"),
        F.max("d").alias("last_drop_date"),
    )
    return per_channel.join(known.distinct(), "trade_channel_desc", "left_anti")


def member_conflicts(df: DataFrame, dimension: str, key_src: str, attr_srcs: list[str]) -> DataFrame:
    """Natural keys arriving with several attribute tuples in one drop, and the tuple kept."""
    attrs = [strip_spaces(a).alias(f"a{i}") for i, a in enumerate(attr_srcs)]
    typed = df.select(blank_to_null(key_src).alias("natural_key"), *attrs).filter(F.col("natural_key").isNotNull())
    tuples = typed.distinct()
    names = [f"a{i}" for i in range(len(attr_srcs))]
    per_key = tuples.groupBy("natural_key").agg(
        F.count(F.lit(1)).alias("variants"), F.max(F.struct(*names)).alias("_k")
    )
    kept = F.concat_ws(" | ", *[F.coalesce(F.col(f"_k.{n}"), F.lit("")) for n in names])
    return per_key.filter(F.col("variants") > 1).select(
        F.lit(dimension).alias("dimension"), "natural_key", "variants", kept.alias("kept")
    )


def unknown_member_share(daily: DataFrame) -> DataFrame:
    """Rows and volume of the daily fact on unknown members, per dimension, in one pass."""
    dims = ["calendar", "bottler_origin", "brand", "package", "trade_channel", "channel_group"]
    conds = {
        "calendar": F.col("calendar_id").isNull(),
        "bottler_origin": F.col("bottler_origin_id") == -1,
        "brand": F.col("brand_id") == -1,
        "package": F.col("package_id") == -1,
        "trade_channel": F.col("trade_channel_id") == -1,
        "channel_group": F.col("channel_group_id") == -1,
    }
    aggs = [F.sum("volume").cast(TOTAL_TYPE).alias("total")]
    for i, d in enumerate(dims):
        aggs.append(F.count(F.when(conds[d], 1)).alias(f"r{i}"))
        aggs.append(F.coalesce(F.sum(F.when(conds[d], F.col("volume"))), F.lit(0)).cast(TOTAL_TYPE).alias(f"v{i}"))
    one = daily.agg(*aggs)
    pairs = ", ".join(f"'{d}', r{i}, v{i}" for i, d in enumerate(dims))
    out = one.selectExpr("total", f"stack({len(dims)}, {pairs}) as (dimension, rows, volume)")
    total = F.coalesce(F.col("total"), F.lit(0))
    share = F.when(total != 0, F.col("volume").cast("double") / total.cast("double"))
    return out.select("dimension", F.col("rows").cast("bigint"), "volume", share.alias("share"))


def fact_integrity(daily: DataFrame, dims: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Fact key values that match no member of their dimension, with the rows carrying them.

    ``dims`` maps a dimension name to (dimension, fact key column, dimension key column).
    The fact is first reduced to distinct key values per dimension, so each anti-join sees
    one row per value.
    """
    parts = []
    for name, (dim, fact_col, dim_col) in dims.items():
        used = (
            daily.filter(F.col(fact_col).isNotNull())
            .groupBy(F.col(fact_col).cast("string").alias("missing_key"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        members_ = dim.select(F.col(dim_col).cast("string").alias("missing_key"))
        parts.append(used.join(members_, "missing_key", "left_anti").withColumn("dimension", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "missing_key", "rows")


def reconcile(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per month, rows and exact volume in the daily and monthly facts, and whether they agree."""
    d = daily.groupBy(F.col("montly_calendar_id").alias("_dm")).agg(
        F.count(F.lit(1)).alias("daily_rows"), F.sum("volume").cast(TOTAL_TYPE).alias("daily_volume")
    )
    m = monthly.groupBy(F.col("montly_calendar_id").alias("_mm")).agg(
        F.count(F.lit(1)).alias("monthly_rows"), F.sum("volume").cast(TOTAL_TYPE).alias("monthly_volume")
    )
    j = d.join(m, F.col("_dm").eqNullSafe(F.col("_mm")), "full_outer")
    return j.select(
        F.coalesce("_dm", "_mm").alias("montly_calendar_id"),
        F.coalesce("daily_rows", F.lit(0)).alias("daily_rows"),
        F.coalesce("monthly_rows", F.lit(0)).alias("monthly_rows"),
        "daily_volume",
        "monthly_volume",
        F.col("daily_volume").eqNullSafe(F.col("monthly_volume")).alias("matches"),
    )


def assert_no_rows(df: DataFrame, what: str) -> None:
    """Fail when ``df`` has any row (used to stop a load before publishing)."""
    bad = df.limit(5).collect()
    if bad:
        raise ValueError(f"{what}: {len(bad)}+ violations, e.g. {bad[0].asDict()}")

