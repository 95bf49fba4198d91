"""Each job against a DuckDB statement of the same result over the same tables."""

import pytest

from dropmart.plans import duckdb_sql, history, jobs, warehouse_jobs
from tests import oracle
from tests.conftest import data_dir

CASES = {
    "scan_latest_drop": jobs.scan_latest_drop,
    "scan_dated_drop": jobs.scan_dated_drop,
    "list_drops": jobs.list_drops,
    "standardize_sales_rows": jobs.standardize_sales_rows,
    "quarantine_sales_rows": jobs.quarantine_sales_rows,
    "load_dim_bottler_origin": jobs.load_dim_bottler_origin,
    "load_dim_channel_group": jobs.load_dim_channel_group,
    "load_dim_package": jobs.load_dim_package,
    "load_dim_trade_channel": jobs.load_dim_trade_channel,
    "load_dim_brand": jobs.load_dim_brand,
    "surrogate_keys": jobs.surrogate_keys,
    "new_member_codes": jobs.new_member_codes,
    "brand_high_water_mark": jobs.brand_high_water_mark,
    "dim_member_conflicts": jobs.dim_member_conflicts,
    "change_feed_brand": jobs.change_feed_brand,
    "resolve_fact_keys": jobs.resolve_fact_keys,
    "load_fact_sales": jobs.load_fact_sales,
    "build_fact_monthly_sales": jobs.build_fact_monthly_sales,
    "unknown_member_share": jobs.unknown_member_share,
    "report_top_trade_groups": jobs.report_top_trade_groups,
    "report_monthly_brand_volume": jobs.report_monthly_brand_volume,
    "report_lowest_brand": jobs.report_lowest_brand,
    "top_n_brands_per_origin": jobs.top_n_brands_per_origin,
    "bottom_n_brands_per_channel_group": jobs.bottom_n_brands_per_channel_group,
    "volume_by_origin_brand": jobs.volume_by_origin_brand,
    "running_brand_volume": jobs.running_brand_volume,
    "brand_month_over_month": jobs.brand_month_over_month,
    "quarterly_origin_volume": jobs.quarterly_origin_volume,
    "weekly_channel_group_volume": jobs.weekly_channel_group_volume,
    "late_rows_by_drop": jobs.late_rows_by_drop,
    "duplicate_rows_by_drop": jobs.duplicate_rows_by_drop,
    "brand_rename_history": jobs.brand_rename_history,
    "channel_regroup_history": jobs.channel_regroup_history,
    "orphan_trade_channels": jobs.orphan_trade_channels,
    "feed_profile": jobs.feed_profile,
    "replay_fact_sales": jobs.history_state,
    "monthly_volume_vintages": jobs.monthly_volume_vintages,
    "trace_volume_to_files": jobs.trace_volume_to_files,
    "trade_group_volume_as_sold": jobs.trade_group_volume_as_sold,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, folder, name):
    d = data_dir(folder)
    df = CASES[name](spark, d)
    sql = getattr(duckdb_sql, name.upper() + "_SQL")
    got = oracle.rows_of_spark(df)
    want = oracle.rows_of_duck(oracle.duck(d), sql, df.columns)
    assert got == want, oracle.diff(got, want)


def test_stored_history_equals_set_based_state(spark):
    d = data_dir("sf0.001")
    wh = jobs.mart_warehouse(spark, d)
    stored = warehouse_jobs.replay_fact_sales(spark, d)
    want = oracle.rows_of_duck(oracle.duck(d), duckdb_sql.REPLAY_FACT_SALES_SQL, stored.columns)
    assert oracle.rows_of_spark(stored) == want
    newest = jobs.scan_latest_drop(spark, d).select("drop_year", "drop_month", "drop_day").first()
    want_date = "%04d-%02d-%02d" % tuple(int(x) for x in newest)
    assert max(history.sales_history(wh).loaded()) == want_date
