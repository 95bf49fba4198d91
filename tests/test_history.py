"""Resumable drop-by-drop loads equal the set-based final states; restarts and reloads."""

import datetime as dt

from pyspark.sql import functions as F

from dropmart.plans import history, sales
from dropmart.sources.tables import Warehouse
from tests.test_operators import _sales_rows


def _drops(spark):
    # Made-up drops over four dates, with a restatement, a rename, a padded key, a NULL key,
    # a new brand that sorts first, and folder names with and without zero padding.
    rows = [
        ("a", "2006", "1", "9", "1/1/2006", "NORTH", "10", "LIME", "RETAIL", "MARKET", "C1", "Can", "CAN 350", "10.00"),
        ("a", "2006", "1", "9", "1/8/2006", " NORTH ", "20", "PLUM", "RETAIL", "GYM", "C1", "Can", "CAN 350", "7"),
        ("a", "2006", "1", "9", "1/9/2006", "SOUTH", None, "X", "RETAIL", "GYM", "C1", "Can", "CAN 350", "1"),
        ("b", "2006", "02", "01", "1/1/2006", "NORTH", "10", "LIME ZERO", "RETAIL", "MARKET", "C1", "Can", "CAN 350", "20.00"),
        ("b", "2006", "02", "01", "1/20/2006", "NORTH", "30", "MINT", "RETAIL", "MARKET", "C1", "Can", "CAN 350", "2"),
        ("c", "2006", "3", "1", "3/1/2006", "SOUTH", "05", "FIG", "RETAIL", "MARKET", "C1", "Can", "CAN 350", "1.00"),
        ("c", "2006", "3", "1", "1/8/2006", "NORTH", "20", "PLUM", "RETAIL", "GYM", "C1", "Can", "CAN 350", "n/a"),
        ("d", "2006", "10", "1", "9/30/2006", "SOUTH", "10", None, "RETAIL", "MARKET", "C1", "Can", "CAN 350", "4"),
    ]
    return _sales_rows(spark, rows)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fact_resumes_reloads_and_rolls_back(spark, scratch_dir):
    rows = _drops(spark)
    want = _sorted(sales.history_state(rows))
    fact = history.sales_history(Warehouse(spark, f"{scratch_dir}/a", "a_"))
    fact.load(rows, stop_after=2)
    assert list(fact.loaded()) == ["2006-01-09", "2006-02-01"]
    assert _sorted(fact.load(rows)) == want
    version = fact.wh.location("silver", fact.name)
    assert _sorted(fact.load(rows)) == want and fact.wh.location("silver", fact.name) == version

    assert _sorted(fact.reload(rows, "2006-10-01")) == want
    north = [r for r in _sorted(fact.reload(rows, "2006-01-09")) if r[0] == dt.date(2006, 1, 1) and r[1] == "NORTH"]
    assert [(r[6], r[7]) for r in north] == [(sales_decimal("10.0000"), dt.date(2006, 1, 9))]
    assert _sorted(fact.load(rows)) == want  # a reload changes the stored fact, not the drops' totals

    without = fact.roll_back("2006-02-01")
    assert _sorted(without) == _sorted(sales.history_state(rows.filter("src_file != 'b'")))
    assert "2006-02-01" not in fact.loaded()
    assert _sorted(fact.roll_back("1999-01-01")) == _sorted(without)
    assert _sorted(fact.load(rows)) == want


def test_drops_loaded_together_share_their_files(spark, scratch_dir):
    rows = _drops(spark)
    fact = history.sales_history(Warehouse(spark, f"{scratch_dir}/files", "files_"))
    fact.load(rows)
    (folder,) = {drop["at"] for drop in fact.loaded().values()}  # so their number doesn't grow with that of the drops
    assert len(spark.read.parquet(folder).inputFiles()) <= spark.sparkContext.defaultParallelism
    fact.roll_back("2006-03-01")
    assert _sorted(fact.load(rows)) == _sorted(sales.history_state(rows))
    assert len({drop["at"] for drop in fact.loaded().values()}) == 2


def test_late_drops_and_files_enter_the_history(spark, scratch_dir):
    rows = _drops(spark)
    wh = Warehouse(spark, f"{scratch_dir}/late", "late_")
    early = rows.filter("src_file != 'b'").filter("brand_nm IS NULL OR brand_nm != 'FIG'")  # without the drop of February
    history.sales_history(wh).load(early)
    more = rows.union(rows.filter("src_file = 'c'").withColumns({"src_file": F.lit("c2"), "Volume": F.lit("5")}))  # and another file for March
    assert _sorted(history.sales_history(wh).load(more)) == _sorted(sales.history_state(more))


def test_a_late_drop_renames_what_no_later_one_holds(spark, scratch_dir):
    rows = _drops(spark).filter("CE_BRAND_FLVR = '10'")
    named = lambda file, name, month: rows.filter("src_file = 'a'").withColumns({"src_file": F.lit(file), "BRAND_NM": F.lit(name), "drop_month": F.lit(month)})
    january, february, march = named("a", "OLD", "1"), named("b", "NEW", "2"), named("c", "OTHER", "3").withColumn("CE_BRAND_FLVR", F.lit("11"))
    wh = Warehouse(spark, f"{scratch_dir}/names", "names_")
    history.merge_drops(wh, january.union(march), history.BRAND)
    merged = history.merge_drops(wh, january.union(february).union(march), history.BRAND)
    assert {r["brand_code"]: r["brand_name"] for r in merged.collect()} == {"": "", "10": "NEW", "11": "OTHER"}


def sales_decimal(s):
    from decimal import Decimal

    return Decimal(s)


def test_brand_dimension_replay_equals_set_based_state(spark, scratch_dir):
    rows = _drops(spark)
    want = _sorted(history.brand_dimension_state(rows))
    assert (4, "05", "FIG", dt.date(2006, 3, 1)) in want
    assert (1, "10", None, dt.date(2006, 1, 9)) in want
    wh = Warehouse(spark, f"{scratch_dir}/b", "b_")
    history.merge_drops(wh, rows, history.BRAND, stop_after=1)
    assert _sorted(history.merge_drops(wh, rows, history.BRAND)) == want
