"""The star schema over the whole history against a plain drop-by-drop load."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from dropmart.functions import drop_date
from dropmart.plans import jobs, sales, warehouse_jobs
from tests.conftest import data_dir

SALES_KEYS = {"bottler_origin": sales.ORIGIN_KEY, "brand": sales.BRAND_KEY, "package": sales.PACKAGE_KEY, "channel_group": sales.CHANNEL_GROUP_KEY}


def plain_star(spark, folder, channels_known=False, one_origin=False):
    """Load drop after drop into dictionaries; with ``channels_known`` all lookup drops come first.

    With ``one_origin`` all spellings of an origin share the smallest of their keys.
    """
    keyed = lambda rows: rows.withColumn("day", drop_date()).filter("day IS NOT NULL").collect()
    typed = jobs.sales_drops(spark, folder).withColumns({"sold": sales.parse_sale_date("DATE"), "sum": sales.parse_volume("Volume")})
    days, lookups = defaultdict(list), defaultdict(list)
    for r in keyed(typed):
        days[r["day"]].append(r)
    for r in keyed(jobs.lookup_drops(spark, folder)):
        lookups[dt.date.min if channels_known else r["day"]].append((r["TRADE_CHNL_DESC"] or "").strip(" "))
    if channels_known:
        order = defaultdict(list)
        for r in keyed(jobs.lookup_drops(spark, folder)):
            order[r["day"]].append((r["TRADE_CHNL_DESC"] or "").strip(" "))
    dims, fact = {name: {} for name in [*SALES_KEYS, "trade_channel"]}, {}

    def merge(name, keys):
        for key in sorted(set(keys) - set(dims[name]) - {""}, key=str.encode):
            dims[name][key] = len(dims[name]) + 1

    if channels_known:
        for day in sorted(order):
            merge("trade_channel", order[day])
    for day in sorted(set(days) | set(lookups)):
        merge("trade_channel", lookups.get(day, []) if not channels_known else [])
        for name, column in SALES_KEYS.items():
            merge(name, [(r[column] or "").strip(" ") for r in days[day]])
        totals = {}
        for r in days[day]:
            sold = r["sold"] if r["sold"] and 2006 <= r["sold"].year <= 2100 else None
            ids = {name: dims[name].get((r[column] or "").strip(" "), -1) for name, column in {**SALES_KEYS, "trade_channel": sales.TRADE_CHANNEL_KEY}.items()}
            if one_origin and ids["bottler_origin"] != -1:
                name = r[sales.ORIGIN_KEY].strip(" ").lower()
                ids["bottler_origin"] = min(i for spelling, i in dims["bottler_origin"].items() if spelling.lower() == name)
            key = (sold and f"{sold:%Y%m%d}", sold and f"{sold:%Y%m}", *(ids[name] for name in sales.LOOKUPS))
            totals.setdefault(key, None)
            if r["sum"] is not None:
                totals[key] = (totals[key] or Decimal(0)) + r["sum"]
        fact |= {key: (total, day) for key, total in totals.items()}
    return {(*key, *value) for key, value in fact.items()}


def test_star_schema_repair_and_mart(spark):
    folder = data_dir("sf0.001")
    rows = lambda df: {tuple(r) for r in df.collect()}
    want, repaired = plain_star(spark, folder), plain_star(spark, folder, channels_known=True)
    assert want != repaired
    assert rows(warehouse_jobs.replay_star_schema(spark, folder)) == want
    assert rows(warehouse_jobs.repair_late_channels(spark, folder)) == repaired
    assert rows(warehouse_jobs.repair_late_channels(spark, folder)) == repaired
    assert rows(warehouse_jobs.replay_star_schema(spark, folder)) == want

    mart = warehouse_jobs.publish_sales_mart(spark, folder)
    assert mart.agg(F.sum("volume")).first()[0] == sum(r[-2] for r in want if r[-2] is not None)
    grain = ["montly_calendar_id", "bottler_origin_name", "brand_code", "package_code", "trade_channel_desc", "channel_group_desc"]
    assert mart.select(*grain).distinct().count() == mart.count() == len({r[1:7] for r in want})
    names = {r["brand_code"]: r["brand_name"] for r in warehouse_jobs.replay_dim_brand(spark, folder).collect()}
    assert all(names[r["brand_code"]] == r["brand_name"] for r in mart.select("brand_code", "brand_name").distinct().collect())


def test_spellings_of_an_origin_share_a_key(spark):
    folder = data_dir("sf0.001")
    want = plain_star(spark, folder, one_origin=True)
    assert want != plain_star(spark, folder)
    for _ in range(2):
        assert {tuple(r) for r in warehouse_jobs.merge_duplicate_origins(spark, folder).collect()} == want
    merges = jobs.mart_warehouse(spark, folder).read("silver", "bottler_origin_merges")
    kept = {r[2] for r in want}
    assert merges.count() > 0 and all(r["replaced_by"] in kept and r["bottler_origin_id"] not in kept for r in merges.collect())


def test_dimension_dictionary(spark):
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in warehouse_jobs.dimension_dictionary(spark, data_dir("sf0.001")).collect()}
    assert len(found) == 15
    assert found["dim_brand", "brand_code"][:2] == ("string", "CE_BRAND_FLVR")
    assert found["dim_brand", "brand_id"][:2] == ("bigint", None)
    dim = jobs.load_dim_package(spark, data_dir("sf0.001"))
    filled = dim.filter("package_desc != ''")
    assert found["dim_package", "package_desc"] == ("string", "Pkg_Cat_Desc", filled.count(), filled.select("package_desc").distinct().count())


def test_second_latest_drop_jobs(spark):
    folder = data_dir("sf0.001")
    rows, day = jobs.sales_drops(spark, folder), warehouse_jobs.second_latest_day(spark, folder)
    landed = warehouse_jobs.bronze_ingest_second_latest_sales(spark, folder)
    assert landed.count() == jobs.scan_dated_drop(spark, folder, day).count() > 0
    state = lambda df: {tuple(r) for r in df.select(*warehouse_jobs.HISTORY_COLUMNS).collect()}
    assert state(warehouse_jobs.roll_back_drop(spark, folder)) == state(sales.history_state(rows.filter(drop_date() != day)))

    before, after = state(sales.history_state(rows.filter("src_file NOT LIKE '%\\_2.csv'"))), state(sales.history_state(rows))
    for _ in range(2):
        changes = warehouse_jobs.absorb_late_files(spark, folder)
        assert state(changes.withColumnsRenamed({"volume_after": "volume", "after_drop_date": "last_drop_date"})) == after - before != set()
