"""Loads after the first one, and values that once broke the parsers."""

import pytest
from pyspark.sql import functions as F

from dropmart.functions.parsing import parse_volume
from dropmart.plans import jobs, monitoring, sales, warehouse_jobs
from dropmart.sources import landing
from tests.conftest import data_dir
from tests.test_history import _drops


def test_dimension_merges_a_later_drop(spark, scratch_dir):
    rows = _drops(spark)
    path = f"{scratch_dir}/beverage_sales_drop.parquet"
    rows.filter("src_file = 'a'").write.parquet(path)
    first = {r["bottler_origin_name"]: r["bottler_origin_id"] for r in jobs.load_dim_bottler_origin(spark, scratch_dir).collect()}
    more = rows.filter("src_file = 'd'").withColumn("Btlr_Org_LVL_C_Desc", F.lit("EAST"))
    more.write.mode("append").parquet(path)
    later = {r["bottler_origin_name"]: r["bottler_origin_id"] for r in jobs.load_dim_bottler_origin(spark, scratch_dir).collect()}
    assert later == first | {"EAST": max(first.values()) + 1}
    again = {r["bottler_origin_name"]: r["bottler_origin_id"] for r in jobs.load_dim_bottler_origin(spark, scratch_dir).collect()}
    assert again == later


def test_fact_takes_later_drops_and_damage_is_found(spark, scratch_dir):
    folder = scratch_dir
    for name in ("beverage_sales_drop", "channel_lookup_drop", "brand_members"):
        jobs.read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    wh = jobs.mart_warehouse(spark, folder)
    first = {tuple(r)[:-1]: r["volume"] for r in jobs.load_fact_sales(spark, folder).collect()}

    one = jobs.scan_latest_drop(spark, folder).filter("Volume = '0' OR Volume RLIKE '^[1-9][0-9]*$'").limit(1)
    restated = one.withColumns({"drop_year": F.lit("2030"), "Volume": F.lit("987654")})
    restated.union(restated.withColumn("Btlr_Org_LVL_C_Desc", F.lit("A NEW ORIGIN"))).write.mode("append").parquet(f"{folder}/beverage_sales_drop.parquet")
    later = {tuple(r)[:-1]: r["volume"] for r in jobs.load_fact_sales(spark, folder).collect()}
    changed = {k: v for k, v in later.items() if first.get(k, -1) != v}
    assert len(later) == len(first) + 1
    assert list(changed.values()) == [987654, 987654]
    assert {tuple(r)[:-1]: r["volume"] for r in jobs.load_fact_sales(spark, folder).collect()} == later

    assert jobs.check_fact_integrity(spark, folder).count() == 0
    assert jobs.reconcile_daily_monthly(spark, folder).filter("NOT matches").count() == 0
    damaged = wh.read("silver", "fact_beverage_sales").withColumns({"brand_id": F.lit(10**9).cast("bigint"), "volume": (F.col("volume") + 1).cast("decimal(18,4)")})
    wh.write(damaged, "silver", "fact_beverage_sales", properties=wh.properties("silver", "fact_beverage_sales"))
    with pytest.raises(ValueError, match="without a member"):
        jobs.check_fact_integrity(spark, folder)
    with pytest.raises(ValueError, match="months that differ"):
        jobs.reconcile_daily_monthly(spark, folder)


@pytest.mark.parametrize("job", [jobs.load_fact_sales, warehouse_jobs.promote_to_gold, warehouse_jobs.warehouse_refresh])
def test_newest_drop_is_read_once_from_the_feed(spark, scratch_dir, monkeypatch, job):
    for name in ("beverage_sales_drop", "channel_lookup_drop", "brand_members", "source_registry", "landing_files"):
        jobs.read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{scratch_dir}/{name}.parquet")
    members, given = sales.package_members, []
    monkeypatch.setattr(sales, "package_members", lambda drop: given.append(drop) or members(drop))
    job(spark, scratch_dir)
    assert given and not any(drop.inputFiles() for drop in given)


def test_volume_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("1.5",), ("1.5\n",)], "v string")
    assert [r[0] is None for r in df.select(parse_volume("v")).collect()] == [False, True]


def test_one_column_files_and_long_quoted_fields(spark):
    long = "x" * 60_000 + '""' + "y" * 60_000
    files = spark.createDataFrame([("one", bytearray(b"name\nfig\nplum\n"), None), ("long", bytearray(f'a;b\n"{long}";2\n'.encode()), ";")], "path string, content binary, sep string")
    got = {(r["path"], r[1], r[2]): r[3] for r in landing.cells(files, F.lit("UTF-8"), F.col("sep")).collect()}
    values = sorted((k[0], v) for k, v in got.items())
    assert values == [("long", "2"), ("long", long.replace('""', '"')), ("one", "fig"), ("one", "plum")]


def test_approximate_brand_reach_is_within_five_percent(spark):
    rows = jobs.sales_drops(spark, data_dir("sf0.01"))
    got = monitoring.approx_brand_reach(rows)
    exact = monitoring.approx_brand_reach(rows, registers_log2=20)
    pairs = got.join(exact.withColumnRenamed("brands", "exact"), ["bottler_origin_name", "montly_calendar_id"])
    assert pairs.filter("abs(brands - exact) > 0.05 * exact").count() == 0
