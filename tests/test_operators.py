"""Generic operators on small hand-made rows, including odd ones (NULLs, padding, repeats)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dropmart.operators.dimension import merge_dimension, members, snapshot_changes, upsert, with_unknown
from dropmart.operators.keys import assign_keys, key_stats, missing_keys
from dropmart.plans import sales


def test_keys_are_gap_free_and_independent_of_partitioning(spark):
    codes = [f"{i:04d}" for i in range(0, 500, 7)] + ["42", "0042", "é", "Z", "a"]
    want = {c: 100 + i + 1 for i, c in enumerate(sorted(codes))}
    for parts in (1, 3, 8, 20):
        df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(parts)
        got = {r["code"]: r["k"] for r in assign_keys(df, ["code"], "k", start=100, num_partitions=parts).collect()}
        assert got == want
        assert {r["code"]: r["k"] for r in assign_keys(df, ["code"], "k", start=100).collect()} == want


def test_keys_for_three_rows_in_eight_partitions_and_for_none(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "code string").repartition(8)
    got = sorted((r["code"], r["k"]) for r in assign_keys(df, ["code"], "k", start=100).collect())
    assert got == [("a", 101), ("b", 102), ("c", 103)]
    empty = spark.createDataFrame([], "code string")
    assert assign_keys(empty, ["code"], "k", start=100).count() == 0


def test_members_strip_keys_and_keep_greatest_tuple(spark):
    # Made-up feed rows: a padded key, a NULL key, a blank key, two names for one key.
    rows = [(" 10 ", "LIME"), ("10", "LIME ZERO"), (None, "X"), ("   ", "Y"), ("20", None), ("20", "PLUM")]
    df = spark.createDataFrame(rows, "code string, name string")
    got = sorted(tuple(r) for r in members(df, "code", "brand_code", {"name": "brand_name"}).collect())
    assert got == [("10", "LIME ZERO"), ("20", "PLUM")]


def test_merge_dimension_keeps_keys_and_numbers_new_members(spark):
    target = spark.createDataFrame(
        [(-1, "", ""), (1, "10", "LIME"), (2, "20", "PLUM"), (5, "30", "MINT")], "brand_id bigint, brand_code string, brand_name string"
    )
    source = spark.createDataFrame([("10", "LIME ZERO"), ("05", "FIG"), ("40", "KIWI")], "brand_code string, brand_name string")
    got = sorted(tuple(r) for r in merge_dimension(target, source, "brand_code", "brand_id").collect())
    assert got == [(-1, "", ""), (1, "10", "LIME ZERO"), (2, "20", "PLUM"), (5, "30", "MINT"), (6, "05", "FIG"), (7, "40", "KIWI")]
    again = merge_dimension(spark.createDataFrame(got, target.schema), source, "brand_code", "brand_id")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_high_water_mark_is_floored_at_zero(spark):
    only_unknown = spark.createDataFrame([(-1, "", "")], "brand_id bigint, brand_code string, brand_name string")
    assert tuple(key_stats(only_unknown, "brand_id", "max_brand_id").first()) == (0, 0, 0)
    gappy = spark.createDataFrame([(-1,), (1,), (4,)], "brand_id bigint")
    assert tuple(key_stats(gappy, "brand_id", "max_brand_id").first()) == (4, 2, 2)


def test_unknown_member_has_empty_text_and_null_other_types(spark):
    dim = spark.createDataFrame([(1, "a", 3)], "id bigint, name string, n int")
    row = with_unknown(dim, "id").filter("id = -1").first()
    assert tuple(row) == (-1, "", None)


def test_upsert_is_null_safe_and_idempotent(spark):
    target = spark.createDataFrame([(None, "a", 1), ("x", "b", 2)], "k1 string, k2 string, v int")
    source = spark.createDataFrame([(None, "a", 10), ("y", "c", 3)], "k1 string, k2 string, v int")
    once = upsert(target, source, ["k1", "k2"])
    twice = upsert(once, source, ["k1", "k2"])
    want = [(None, "a", 10), ("x", "b", 2), ("y", "c", 3)]

    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    assert sorted(map(tuple, once.collect()), key=key) == sorted(want, key=key)
    assert sorted(map(tuple, twice.collect()), key=key) == sorted(want, key=key)


def test_snapshot_changes(spark):
    before = spark.createDataFrame([(1, "10", "LIME"), (2, "20", None)], "id bigint, code string, name string")
    after = spark.createDataFrame([(1, "10", "LIME ZERO"), (2, "20", None), (3, "05", "FIG")], before.schema)
    got = sorted(tuple(r) for r in snapshot_changes(before, after, "id", ["code", "name"]).collect())
    assert got == [("insert", 3, "05", "FIG"), ("update_postimage", 1, "10", "LIME ZERO"), ("update_preimage", 1, "10", "LIME")]


def _sales_rows(spark, rows):
    cols = ["src_file", "drop_year", "drop_month", "drop_day", "DATE", "Btlr_Org_LVL_C_Desc", "CE_BRAND_FLVR",
            "BRAND_NM", "CHNL_GROUP", "TRADE_CHNL_DESC", "PKG_CAT", "Pkg_Cat_Desc", "TSR_PCKG_NM", "Volume"]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))


def test_merge_totals_matches_one_upsert_per_drop_for_any_batching(spark):
    # Made-up drops: drop 2 restates a grain of drop 1, and drop 2 is split over two files.
    r = [
        ("f1", "2006", "1", "9", "1/1/2006", "NORTH", "10", "LIME", "RETAIL", "MARKET", "C1", "Can", "CAN 350", "10.00"),
        ("f1", "2006", "1", "9", "1/1/2006", "NORTH", "10", "LIME", "RETAIL", "MARKET", "C1", "Can", "CAN 350", "5.00"),
        ("f1", "2006", "01", "09", "2/30/2006", " SOUTH", "20", "PLUM", "RETAIL", "MARKET", "C1", "Can", "CAN 350", "n/a"),
        ("f2", "2006", "2", "1", "1/1/2006", "NORTH", "10", "LIME", "RETAIL", "MARKET", "C1", "Can", "CAN 350", "20.00"),
        ("f3", "2006", "02", "01", "1/1/2006", "NORTH ", "10", "LIME", "RETAIL", "MARKET", "C1", "Can", "CAN 350", " 1.5"),
        ("f3", "2006", "02", "01", "3/1/2006", "SOUTH", "05", "FIG", "RETAIL", "MARKET", "C1", "Can", "CAN 350", "1.00"),
    ]
    rows = _sales_rows(spark, r)
    want = sorted((tuple(x) for x in sales.history_state(rows).collect()), key=repr)
    assert (dt.date(2006, 1, 1), "NORTH", "10", "CAN 350", "MARKET", "RETAIL", Decimal("21.5000"), dt.date(2006, 2, 1)) in want
    empty = sales.history_state(rows.limit(0))
    for batches in ([r], [r[:3], r[3:]], [r[3:4], r[4:], r[:3]], [[x] for x in r]):
        state = empty
        for b in batches:
            state = sales.merge_totals(state, sales.drop_totals(_sales_rows(spark, b)))
        assert sorted((tuple(x) for x in state.collect()), key=repr) == want


def test_quarantine_reasons_in_order(spark):
    r = [
        ("f", "2020", "1", "1", "2/30/2021", "N", "1", "B", "G", "T", "P", "D", "K", "1"),
        ("f", "2020", "1", "1", "1/1/2005", "N", "1", "B", "G", "T", "P", "D", "K", "1"),
        ("f", "2020", "1", "1", "1/1/2020", "N", "1", "B", "G", "T", "P", "D", "K", "1.234,56"),
        ("f", "2020", "1", "1", "1/1/2020", " ", "1", "B", "G", "T", "P", "D", "K", "1"),
        ("f", "2020", "1", "1", "1/1/2020", "N", "1", "B", "G", "T", "P", "D", "K", " -2.5"),
    ]
    got = [x["reason"] for x in sales.quarantine(_sales_rows(spark, r)).orderBy(F.monotonically_increasing_id()).collect()]
    assert got == ["bad_date", "bad_date", "bad_volume", "missing_key"]


def test_reconcile_daily_and_monthly(spark):
    from dropmart.plans import monitoring

    daily = spark.createDataFrame(
        [("20060101", "200601", 1, Decimal("1.5")), ("20060102", "200601", 2, None), (None, None, 3, Decimal("2"))],
        "calendar_id string, montly_calendar_id string, k int, volume decimal(18,4)",
    )
    monthly = sales.monthly_fact(daily.withColumn("bottler_origin_id", F.lit(1)).withColumn("brand_id", F.lit(1))
                                 .withColumn("package_id", F.lit(1)).withColumn("trade_channel_id", F.lit(1))
                                 .withColumn("channel_group_id", F.lit(1)))
    got = sorted((tuple(r) for r in monitoring.reconcile(daily, monthly).collect()), key=repr)
    assert got == sorted([("200601", 2, 1, Decimal("1.5000"), Decimal("1.5000"), True),
                          (None, 1, 1, Decimal("2.0000"), Decimal("2.0000"), True)], key=repr)


def test_missing_keys(spark):
    ids = [-1, 0, 1, 2, 5, 9, 10, 10, 31]
    dim = spark.createDataFrame([(i,) for i in ids], "brand_id bigint")
    for span in (4, 10, 1 << 16):
        assert sorted(r[0] for r in missing_keys(dim, "brand_id", span).collect()) == sorted(set(range(1, 32)) - set(ids))
    assert missing_keys(dim.filter("brand_id < 1"), "brand_id").count() == 0
    assert missing_keys(dim.limit(0), "brand_id").count() == 0
