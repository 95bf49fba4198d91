"""Keyed dimensions with type 1 attributes.

A dimension has an integer surrogate key, a natural key and attributes. Attributes are
overwritten when a member arrives again (slowly changing dimension, type 1); keys never
change once issued. One extra member with key -1 stands for "unknown" so that fact rows whose
natural key is missing or unmatched still join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropmart.functions import blank_to_null, strip_spaces
from dropmart.operators.keys import assign_keys, high_water_mark

UNKNOWN_KEY = -1


def members(
    df: DataFrame,
    key: str,
    key_name: str,
    attrs: dict[str, str] | None = None,
) -> DataFrame:
    """One row per natural key: stripped of spaces at both ends, NULL and blank keys dropped.

    ``attrs`` maps source columns to attribute names. When a key arrives with several
    attribute tuples, the greatest tuple wins, compared attribute by attribute by code point
    with NULL lowest. This is a ``max(struct)`` aggregate, so the shuffle carries one row per
    key and task after partial aggregation, however skewed the keys are.
    """
    attrs = attrs or {}
    cols = [blank_to_null(key).alias(key_name)] + [strip_spaces(src).alias(name) for src, name in attrs.items()]
    keyed = df.select(*cols).filter(F.col(key_name).isNotNull())
    if not attrs:
        return keyed.distinct()
    best = F.max(F.struct(*[F.col(n) for n in attrs.values()])).alias("_best")
    return keyed.groupBy(key_name).agg(best).select(key_name, *[F.col(f"_best.{n}").alias(n) for n in attrs.values()])


def unknown_member(schema: T.StructType, id_col: str) -> list[Column]:
    """Literal columns of the unknown member: key -1, '' for text, NULL for other types."""
    cols = []
    for f in schema.fields:
        if f.name == id_col:
            cols.append(F.lit(UNKNOWN_KEY).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.lit("").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return cols


def with_unknown(dim: DataFrame, id_col: str) -> DataFrame:
    """Add the unknown member (key -1) to a dimension."""
    spark = dim.sparkSession
    row = spark.range(1).select(*unknown_member(dim.schema, id_col))
    return dim.unionByName(row)


def first_load(members_df: DataFrame, key_name: str, id_col: str) -> DataFrame:
    """Number the members 1..n in natural-key order and add the unknown member."""
    keyed = assign_keys(members_df, [key_name], id_col)
    ordered = keyed.select(id_col, *[c for c in members_df.columns])
    return with_unknown(ordered, id_col)


def merge_dimension(
    target: DataFrame,
    source: DataFrame,
    key_name: str,
    id_col: str,
    on_insert: dict[str, Column] | None = None,
) -> DataFrame:
    """Merge fresh members into a dimension (type 1).

    Target rows whose natural key is in ``source`` keep their key and take the source
    attributes; other target rows, the unknown member included, stay as they are. Keys new
    to the target are numbered from the target's high-water mark (at least 0), in natural-key
    order. Nothing is deleted. ``source`` must hold one row per natural key. ``on_insert``
    gives values of target columns that only new members set (such as the drop that
    created them).
    """
    attr_cols = [c for c in source.columns if c != key_name]
    src = source.select(F.col(key_name).alias("_src_key"), *[F.col(c).alias(f"_src_{c}") for c in attr_cols])
    matched = target.join(src, target[key_name] == src["_src_key"], "left")
    hit = F.col("_src_key").isNotNull()
    kept = matched.select(
        *[
            (F.when(hit, F.col(f"_src_{c}")).otherwise(F.col(c)) if c in attr_cols else F.col(c)).alias(c)
            for c in target.columns
        ]
    )
    fresh = source.join(target.select(key_name), key_name, "left_anti")
    numbered = assign_keys(fresh, [key_name], id_col, start=high_water_mark(target, id_col))
    for c, value in (on_insert or {}).items():
        numbered = numbered.withColumn(c, value)
    return kept.unionByName(numbered.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows matching ``source`` on ``keys`` (NULL equal to NULL) and add the rest.

    Nothing is deleted. The anti-join is an equi-join on null-safe keys, so Spark plans it as
    a hash or sort-merge join (broadcast when the source is small enough at run time).
    """
    cond = [target[k].eqNullSafe(source[k]) for k in keys]
    survivors = target.join(source.select(*keys), cond, "left_anti")
    return survivors.unionByName(source.select(*target.columns))


def snapshot_changes(before: DataFrame, after: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Row changes between two snapshots keyed by ``key``.

    Inserts and deletes carry the row that exists; an update gives two rows, the before
    image ('update_preimage') and the after image ('update_postimage'). Values compare with
    NULL equal to NULL. One full outer join, then ``explode`` of the change images.
    """
    cols = [key] + compare
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in cols])
    a = after.select(*[F.col(c).alias(f"_a_{c}") for c in cols])
    joined = b.join(a, b[f"_b_{key}"] == a[f"_a_{key}"], "full_outer")
    in_b = F.col(f"_b_{key}").isNotNull()
    in_a = F.col(f"_a_{key}").isNotNull()
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))

    def image(kind: str, prefix: str) -> Column:
        return F.struct(F.lit(kind).alias("change_type"), *[F.col(f"{prefix}{c}").alias(c) for c in cols])

    changes = (
        F.when(in_b & ~in_a, F.array(image("delete", "_b_")))
        .when(~in_b & in_a, F.array(image("insert", "_a_")))
        .when(differs, F.array(image("update_preimage", "_b_"), image("update_postimage", "_a_")))
    )
    return joined.select(F.explode(changes).alias("_c")).select("_c.*")
