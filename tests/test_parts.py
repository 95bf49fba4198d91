"""Rows are dealt out so that no task is left with most of them."""

import datetime as dt

from dropmart.functions import drop_date
from dropmart.operators import parts
from dropmart.plans import jobs, sales
from tests.test_operators import _sales_rows


def _made_up_rows(spark, drops, rows):
    """Made-up sales rows: ``rows`` for each of the monthly drops, each of another brand and day."""
    days = [("f", "2006", str(d + 1), "1") for d in range(drops)]
    return _sales_rows(spark, [(*day, f"1/{i % 28 + 1}/2006", "NORTH", str(i), "LIME", "RETAIL", "MARKET", "C1", "Can", "CAN 350", "1") for day in days for i in range(rows)])


def _rows_by_part(df):
    return sorted(df.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect())


def test_all_tasks_share_the_newest_drop(spark, scratch_dir):
    _made_up_rows(spark, 2, 400).coalesce(1).write.parquet(f"{scratch_dir}/beverage_sales_drop.parquet")
    staged = _rows_by_part(jobs.staged_latest_sales(spark, scratch_dir))
    assert len(staged) == spark.sparkContext.defaultParallelism > 1 and sum(staged) == 400 and staged[-1] <= 2 * staged[0]


def test_fact_history_is_summed_in_more_places_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 50)
    summed = _rows_by_part(sales.history_state(_made_up_rows(spark, 2, 400)))
    assert len(summed) == 16 and sum(summed) == 400 and summed[-1] <= 50


def test_drop_dates_are_days_of_the_calendar(spark):
    # Made-up folder names, some of which are no date.
    names = [("2024", "02", "29"), ("2023", "2", "29"), ("2023", "4", "31"), ("2023", "13", "1"), ("2023", "0", "1"), ("2023", "1", "0"), ("1", "1", "1"), ("12345", "1", "1"), (None, "1", "1"), ("x", "1", "1"), ("2023", "-1", "1")]
    rows = spark.createDataFrame(names, "drop_year string, drop_month string, drop_day string").select(drop_date().alias("d")).collect()
    assert [r["d"] for r in rows] == [dt.date(2024, 2, 29), *[None] * 5, dt.date(1, 1, 1), *[None] * 4]
