"""Calendars, the warehouse table store and compaction."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F
from dropmart.sources.tables import Warehouse, column_comments, with_comments

# Hand-worked days: (date, day of week, weekday flag, month end, week, period)
SPOT_CHECKS = [
    (dt.date(2006, 1, 1), 1, "N", "N", 1, 1),
    (dt.date(2008, 2, 29), 6, "Y", "Y", 9, 5),
    (dt.date(2008, 12, 1), 2, "Y", "N", 49, 2),
    (dt.date(2008, 12, 28), 1, "N", "N", 1, 1),
    (dt.date(2010, 1, 1), 6, "Y", "N", 53, 6),
    (dt.date(2010, 1, 3), 1, "N", "N", 1, 1),
]


def test_table_versions_comments_and_rediscovery(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", catalog_prefix="t_")
    df = with_comments(spark.range(5).withColumnRenamed("id", "n"), {"n": "original_name: N"})
    wh.write(df, "silver", "numbers", comment="first", properties={"k": "v"})
    prev = wh.read("silver", "numbers")
    doubled = with_comments(prev.withColumn("n", F.col("n") * 2), column_comments(prev))
    wh.write(doubled, "silver", "numbers", comment="second")
    spark.sql("DROP TABLE t_silver.numbers")  # as in a new session whose catalog starts empty
    fresh = Warehouse(spark, f"{scratch_dir}/wh", catalog_prefix="t_")
    back = fresh.read("silver", "numbers")
    assert sorted(r["n"] for r in back.collect()) == [0, 2, 4, 6, 8]
    assert column_comments(back) == {"n": "original_name: N"}
    assert fresh.table_comment("silver", "numbers") == "second"
    assert spark.table("t_silver.numbers").count() == 5


def test_compaction_keeps_rows(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    rows = spark.range(2000).select((F.col("id") % 17).alias("k"), F.col("id").cast("string").alias("v"))
    wh.write(rows.repartition(40), "bronze", "many_files")
    assert wh.stored_files("bronze", "many_files") == 40
    out = wh.compact("bronze", "many_files", target_bytes=1 << 30)
    assert wh.stored_files("bronze", "many_files") == 1
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, rows.collect()))


def test_writers_at_once(spark, scratch_dir):
    write = lambda i: Warehouse(spark, f"{scratch_dir}/wh", "w_").write(spark.range(i + 1), "silver", "numbers", properties={"n": str(i)}).count()
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(write, range(12))) == list(range(1, 13))
    wh = Warehouse(spark, f"{scratch_dir}/wh", "w_")
    assert wh.read("silver", "numbers").count() == int(wh.properties("silver", "numbers")["n"]) + 1
