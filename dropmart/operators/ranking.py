"""Top and bottom N rows per group.

Both use ``row_number()`` over a window partitioned by the group and filter on a literal N,
which Spark turns into a ``WindowGroupLimit`` that trims each partition before the shuffle.
Ties never add rows; the caller passes explicit tie-breakers so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, by: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..n of each group ``by`` in the order ``order``; adds ``rank_col``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
