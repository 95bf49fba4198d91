"""A second refresh of the warehouse leaves every table as it was."""

from dropmart.plans import jobs, warehouse_jobs
from tests.conftest import data_dir


def test_second_refresh_changes_nothing(spark):
    folder = data_dir("sf0.001")
    wh = jobs.mart_warehouse(spark, folder)
    rows = warehouse_jobs.warehouse_refresh_rerun(spark, folder)
    assert rows.exceptAll(jobs.build_fact_monthly_sales(spark, folder)).isEmpty() and not rows.isEmpty()
    assert {"bronze.beverage_sales", "silver.dim_brand", "gold.dim_brand", "gold.report_lowest_brand", "meta.source_registry"} <= set(wh.tables())


def test_changed_tables_are_told_apart(spark, scratch_dir):
    def stored(name, rows):
        spark.createDataFrame(rows, "a string, b int").write.parquet(f"{scratch_dir}/{name}")
        return f"{scratch_dir}/{name}"

    one = stored("one", [("x", 1), ("x", 1), (None, None)])
    assert warehouse_jobs.same_rows(spark, one, stored("reordered", [(None, None), ("x", 1), ("x", 1)]))
    assert not warehouse_jobs.same_rows(spark, one, stored("fewer_repeats", [("x", 1), (None, None)]))
    assert not warehouse_jobs.same_rows(spark, one, stored("other_value", [("x", 1), ("x", 2), (None, None)]))
