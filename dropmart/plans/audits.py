"""How reported sales came about: when months became final, which files they rest on, and what
regrouped channels do to comparisons between years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions import drop_date, in_calendar_range, parse_volume
from dropmart.operators.parts import parts_for
from dropmart.plans import sales
from dropmart.plans.history import TRADE_CHANNEL, drop_members

SUM_TYPE = "decimal(28,4)"


def monthly_volume_vintages(rows: DataFrame) -> DataFrame:
    """Each sale month's volume as it stood after every drop, and what that drop changed.

    Every total is turned into its difference to the one that it replaces, so differences can be
    summed by month first and then added up over the drops; no past state is built.
    """
    totals = sales.drop_totals_by_grain(rows).filter(in_calendar_range(F.col("sale_date")))
    versions = Window.partitionBy(*sales.GRAIN).orderBy("drop_date")
    known, zero = F.col("volume").isNotNull().cast("int"), F.lit(0)
    steps = totals.select(
        "drop_date", F.date_format("sale_date", "yyyyMM").alias("montly_calendar_id"),
        (F.row_number().over(versions) == 1).cast("int").alias("grains"),
        (known - F.lag(known, 1, 0).over(versions)).alias("known"),
        (F.coalesce("volume", zero) - F.coalesce(F.lag("volume").over(versions), zero)).alias("change"))
    changes = steps.groupBy("montly_calendar_id", "drop_date").agg(*[F.sum(c).alias(c) for c in ("grains", "known", "change")])
    month = Window.partitionBy("montly_calendar_id").orderBy("drop_date")
    states = changes.select(
        "montly_calendar_id", F.col("drop_date").alias("changed"), F.lead("drop_date").over(month).alias("until"), "change",
        *[F.sum(c).over(month).alias(name) for c, name in (("grains", "grains"), ("known", "with_volume"), ("change", "volume"))])
    # A month keeps its state through the drops that don't touch it.
    drops = rows.select(F.array_sort(F.collect_set(drop_date()))).scalar()
    first, end = F.array_position(drops, F.col("changed")), F.coalesce(F.array_position(drops, F.col("until")), F.size(drops) + 1)
    lasting = F.slice(drops, first.cast("int"), (end - first).cast("int"))
    return states.withColumn("drop_date", F.explode(lasting)).select(
        "drop_date", "montly_calendar_id", "grains", F.when(F.col("with_volume") > 0, F.col("volume")).cast(SUM_TYPE).alias("volume"),
        F.when(F.col("drop_date") == F.col("changed"), F.col("change")).otherwise(0).cast(SUM_TYPE).alias("volume_change"))


def trace_volume_to_files(rows: DataFrame) -> DataFrame:
    """For each delivered file and sale month: rows and volume in force, and what later drops replaced."""
    typed = rows.select("src_file", drop_date().alias("drop_date"), *sales.grain_columns(), parse_volume("Volume").alias("volume"))
    parts = typed.repartition(parts_for(rows), *sales.GRAIN).groupBy("src_file", "drop_date", *sales.GRAIN).agg(F.count("*").alias("rows"), F.sum("volume").alias("volume"))
    newest = F.max("drop_date").over(Window.partitionBy(*sales.GRAIN))
    parts = parts.withColumn("in_force", F.col("drop_date").eqNullSafe(newest))
    month = F.when(in_calendar_range(F.col("sale_date")), F.date_format("sale_date", "yyyyMM"))
    return parts.groupBy("src_file", month.alias("montly_calendar_id")).agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("in_force"), F.col("rows")).otherwise(0)).alias("rows_in_force"),
        F.sum(F.when(F.col("in_force"), F.col("volume"))).cast(SUM_TYPE).alias("volume_in_force"),
        F.sum(F.when(~F.col("in_force"), F.col("volume"))).cast(SUM_TYPE).alias("volume_replaced"))


def trade_group_volume_as_sold(state: DataFrame, lookup_rows: DataFrame) -> DataFrame:
    """Yearly volume of each origin's trade groups, by the grouping at the time of sale and by today's.

    ``state`` is the fact over all drops. Sales from before a channel's first description use that one.
    """
    known = drop_members(lookup_rows, TRADE_CHANNEL).groupBy(TRADE_CHANNEL.key).agg(
        F.array_sort(F.collect_list(F.struct("drop_date", "trade_group_desc"))).alias("groups"))  # one for each lookup drop at most
    sold = state.filter(in_calendar_range(F.col("sale_date")) & (F.col("bottler_origin_name") != ""))
    sold = sold.groupBy("bottler_origin_name", "sale_date", TRADE_CHANNEL.key).agg(F.sum("volume").alias("volume")).join(known, TRADE_CHANNEL.key)
    earlier = F.filter("groups", lambda g: g["drop_date"] <= F.col("sale_date"))
    as_sold = F.coalesce(F.try_element_at(earlier, F.lit(-1)), F.element_at("groups", 1))["trade_group_desc"]
    today = F.element_at("groups", -1)["trade_group_desc"]
    unknown = F.lit(None).cast(SUM_TYPE)
    both = F.inline(F.array(
        F.struct(as_sold.alias("trade_group_desc"), F.col("volume").cast(SUM_TYPE).alias("as_sold"), unknown.alias("today")),
        F.struct(today.alias("trade_group_desc"), unknown.alias("as_sold"), F.col("volume").cast(SUM_TYPE).alias("today"))))
    return sold.select("bottler_origin_name", F.year("sale_date").alias("calendar_year"), both).groupBy(
        "bottler_origin_name", "calendar_year", "trade_group_desc").agg(
        F.sum("as_sold").cast(SUM_TYPE).alias("volume_as_sold"), F.sum("today").cast(SUM_TYPE).alias("volume_today"))
