"""Physical plans: no Python UDFs on the hot path, filters and columns pushed to the scan."""

from dropmart.plans import jobs, landing_jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark):
    d = data_dir("sf0.001")
    for df in (
        jobs.report_top_trade_groups(spark, d),
        jobs.standardize_sales_rows(spark, d),
        jobs.feed_profile(spark, d),
        landing_jobs.read_landing_files(spark, d),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_history_scan_reads_only_needed_columns(spark):
    d = data_dir("sf0.001")
    plan = _plan(jobs.volume_by_origin_brand(spark, d))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "BRAND_NM" not in scan and "src_file" not in scan and "PKG_CAT," not in scan


def test_repeated_rows_are_counted_by_digests(spark):
    plan = _plan(jobs.duplicate_rows_by_drop(spark, data_dir("sf0.001")))
    moved = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    assert moved and not any("Volume" in ln for ln in moved)


def test_fact_history_moves_rows_once_and_never_sorts(spark):
    plan = _plan(jobs.history_state(spark, data_dir("sf0.001")))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("Exchange") == 1 and "SortAggregate" not in final


def test_month_vintages_move_sales_rows_once(spark):
    plan = _plan(jobs.monthly_volume_vintages(spark, data_dir("sf0.001"))).split("== Initial Plan ==")[0]
    assert len([ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln and "brand_code" in ln]) == 1


def test_newest_drop_is_chosen_by_folder_names_in_the_scan(spark):
    scan = [ln for ln in _plan(jobs.scan_latest_drop(spark, data_dir("sf0.001"))).splitlines() if "PushedFilters" in ln or "FileScan parquet" in ln]
    pushed = " ".join(scan).split("PushedFilters: ")[1]
    assert all(f"drop_{part}" in pushed for part in ("year", "month", "day"))
