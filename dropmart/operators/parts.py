"""Dealing rows out to tasks, so that a task's share doesn't grow with the table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows that a task can group by long keys within a few hundred megabytes.
ROWS_PER_PART = 500_000


def parts_for(rows: DataFrame, count: int | None = None) -> int:
    """How many parts ``rows`` need: enough for all cores, with about ``ROWS_PER_PART`` rows in each at most.

    Adaptive execution sizes parts by their compressed bytes, which say little about the memory that
    grouping takes. Rows of stored tables are counted without reading any column; pass their ``count``
    where it is known.
    """
    count = rows.count() if count is None else count
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / ROWS_PER_PART))


def gathered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with equal ``keys`` in one part, for sums where few rows share their keys.

    Summing before rows are moved would then only fill the memory of the tasks that read them.
    """
    return rows.repartition(parts_for(rows), *keys)


def spread(rows: DataFrame) -> DataFrame:
    """Deal rows out evenly. Those of one drop lie next to each other in a feed, where one task would read them all."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
