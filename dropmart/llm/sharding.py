"""Shuffle documents into shards in two passes, with memory for one bucket at a time.

Pass one scatters the rows over buckets by seeded hashes. Each shard has as many buckets as its
bytes need, so a bucket fits in memory whatever the size of the table. Pass two puts the rows of
each bucket in random order (Fisher-Yates, seeded) and numbers them through the shard.

The shard follows from the key and the number of shards alone (jump hashing), so with one more
shard rows move only into the new one. Everything is a DataFrame function, and every random
choice is a hash or seeded, so a task that runs again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.staging import stage

#: Bytes of text in a bucket, on average.
BUCKET_BYTES = 8 << 20
#: Jumps of the hash that picks a shard; a million shards take 14 on average.
JUMPS = 64


def shard_of(key: Column, n_shards: int, seed: int = 0) -> Column:
    """Shard of a key: uniform, and only ever changed to the new shard when one is added.

    The k-th jump of a key leads from shard b to a random shard above b; the last one below
    ``n_shards`` is its shard.
    """
    def jump(state: Column, step: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, state["next"], F.lit(seed)), 11) + 1) / F.lit(float(1 << 53))
        ahead = F.floor(F.least((state["next"] + 1) / u, F.lit(1e15))).cast("long")
        more = state["next"] < n_shards
        return F.struct(F.when(more, state["next"]).otherwise(state["shard"]).alias("shard"), F.when(more, ahead).otherwise(state["next"]).alias("next"))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(JUMPS)), start, jump, lambda state: state["shard"].cast("int"))


def shuffle_into_shards(docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text", seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its ``slot``, gapless from 0 in the shard.

    Rows with the same key share a shard, null keys too. Repeated rows each get a slot of their
    own. An empty table gives no rows. Columns named shard or slot are replaced; columns must be
    sortable, which maps are not.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    placed = docs.select(F.struct(*columns).alias("row"), shard_of(F.col(key), n_shards, seed).alias("shard"),
                         F.xxhash64(key, text, F.lit(seed + 1)).alias("spread"),
                         (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long").alias("size"))
    sizes = stage(placed.select("shard", "spread", "size"), "row-sizes")
    shards = sizes.groupBy("shard").agg(F.ceil(F.sum("size") / bucket_bytes).alias("n_buckets"))
    shards = stage(shards, "shard-sizes")  # a row for each shard
    scatter = lambda rows: rows.join(shards, "shard").withColumn("bucket", F.pmod("spread", "n_buckets"))
    before = "OVER (PARTITION BY shard ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = stage(scatter(sizes).groupBy("shard", "bucket").agg(F.count("*").alias("n"))
                    .selectExpr("shard", "bucket", f"coalesce(sum(n) {before}, 0) AS first_slot"), "bucket-offsets")
    buckets = scatter(placed).groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # The order of the buckets in a task is fixed, and with it the seeded permutation of each.
    shuffled = (buckets.join(offsets, ["shard", "bucket"]).sortWithinPartitions("shard", "bucket")
                .select("shard", "first_slot", F.shuffle("rows", F.lit(seed)).alias("rows")))
    return (shuffled.select("shard", "first_slot", F.posexplode("rows").alias("at", "row"))
            .select("row.*", "shard", (F.col("first_slot") + F.col("at")).alias("slot")))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N``, a file for each bucket's task."""
    shuffled.write.partitionBy("shard").parquet(path)


def shard_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 16 shuffled shards, and its shard if there were 17."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return shuffle_into_shards(docs, 16).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shard_of(F.col("doc_id"), 17).alias("grown_shard"))
