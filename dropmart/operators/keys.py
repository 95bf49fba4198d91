"""Surrogate keys.

``assign_keys`` numbers rows ``start + 1 .. start + n`` in the order of some columns without
funnelling them through one task, which a global ``row_number()`` window would do:

1. range-partition the rows on the order columns and sort each partition;
2. tag each row with its partition and position (``monotonically_increasing_id``), and
   checkpoint, so that the sampled range bounds cannot change between the two uses below;
3. count rows per partition, turn the counts into offsets with a running sum over the few
   count rows, and broadcast the offsets (one row per partition, a proven bound);
4. key = start + offset of the partition + position within it + 1.

The result is gap-free and does not depend on how the input is split or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def require_checkpoint_dir(df: DataFrame) -> None:
    """Use the session's ``spark.checkpoint.dir``; fail with a clear message when none is set."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            return
        raise RuntimeError(
            "dropmart needs a shared checkpoint folder: set spark.checkpoint.dir "
            "or call SparkContext.setCheckpointDir before loading dimensions"
        )


def assign_keys(
    df: DataFrame,
    order_by: list[str],
    key_col: str,
    start: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = start + rank of the row in ``order_by`` order (first row start + 1).

    The order tuples must be unique (callers pass distinct members). ``start`` may be a
    column, such as a scalar subquery holding a dimension's high-water mark.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    require_checkpoint_dir(df)
    # Without an explicit count, adaptive execution may merge neighbouring ranges of a small
    # input; merged ranges stay in order, so numbering is unaffected.
    ranged = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    tagged = (
        ranged
        .sortWithinPartitions(*order_by)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    tagged = tagged.withColumn("_part", part).withColumn(
        "_pos", F.col("_row_tag") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        key_col, (start_col + F.col("_offset") + F.col("_pos") + 1).cast("bigint")
    )
    return keyed.drop("_row_tag", "_part", "_pos", "_offset")


def high_water_mark(dim: DataFrame, id_col: str) -> Column:
    """Greatest key issued so far, floored at 0, as a scalar-subquery column."""
    return dim.select(F.greatest(F.coalesce(F.max(id_col), F.lit(0)), F.lit(0)).cast("bigint")).scalar()


def key_stats(dim: DataFrame, id_col: str, max_name: str = "max_id") -> DataFrame:
    """One row: high-water mark, number of members with a positive key, and unused keys below it."""
    return dim.agg(
        F.greatest(F.coalesce(F.max(id_col), F.lit(0)), F.lit(0)).cast("bigint").alias(max_name),
        F.count(F.when(F.col(id_col) > 0, True)).alias("members"),
        F.countDistinct(F.when(F.col(id_col) > 0, F.col(id_col))).alias("_used"),
    ).select(
        max_name,
        "members",
        (F.col(max_name) - F.col("_used")).cast("bigint").alias("gaps"),
    )


def missing_keys(dim: DataFrame, id_col: str, span: int = 1 << 16) -> DataFrame:
    """Every key from 1 to the greatest one issued that no member has.

    Keys are split into spans of equal length, each with a mark before and after it, so that gaps
    show between neighbours inside a span and no task holds all keys.
    """
    top = dim.agg(F.max(id_col)).first()[0] or 0
    used = dim.filter(f"{id_col} > 0").select(F.expr(f"{id_col} DIV {span}").alias("span"), F.col(id_col).cast("bigint").alias("at"))
    marks = dim.sparkSession.range(top // span + 1 if top > 0 else 0).select(
        F.col("id").alias("span"), F.explode(F.array(F.greatest(F.lit(0), F.col("id") * span - 1), F.least(F.lit(top + 1), (F.col("id") + 1) * span))).alias("at"))
    following = F.lead("at").over(Window.partitionBy("span").orderBy("at"))
    gaps = used.union(marks).withColumn("next", following).filter("next > at + 1")
    return gaps.select(F.explode(F.expr("sequence(at + 1, next - 1)")).alias(id_col))
