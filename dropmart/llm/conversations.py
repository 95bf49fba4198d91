"""Keep the longest logged form of each conversation and render it for training.

Chat services log a conversation again after every turn, so most logged ones are beginnings of
longer ones. A hash over the turns so far identifies every beginning. An anti-join drops the
conversations whose whole is a beginning of another; of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.staging import stage

#: Turns in a part. Longer conversations are hashed and rendered in parts, so that no task holds a whole one.
PART_TURNS = 1024


def _said() -> Column:
    """Hash of a turn's role and text; a null differs from every text and counts for its own column."""
    return F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias("said")


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns without their texts: the place of each (``at``, from 1) and the hash of all turns up to it."""
    turns = conversations.select("conv_id", "turn", F.floor(F.coalesce("turn", F.lit(-1)) / PART_TURNS).alias("part"), _said()).distinct()
    parts = stage(turns.groupBy("conv_id", "part").agg(F.count("*").alias("n")), "conversation-parts")
    before = "OVER (PARTITION BY conv_id ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = parts.selectExpr("conv_id AS c", "part AS p", f"coalesce(sum(n) {before}, 0) AS first")
    same_part = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))
    numbered = turns.join(offsets, same_part).selectExpr("conv_id", "part", "turn", "said", "first + row_number() OVER (PARTITION BY conv_id, part ORDER BY turn, said) AS at")
    # Each turn is hashed with its number, so the combined hash depends on their order.
    hashed = stage(numbered.withColumn("h", F.xxhash64("said", "at")), "hashed-turns")
    sums = hashed.groupBy("conv_id", "part").agg(F.bit_xor("h").alias("h")).selectExpr("conv_id AS c", "part AS p", f"coalesce(bit_xor(h) {before}, 0) AS earlier")
    within = "OVER (PARTITION BY conv_id, part ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return hashed.join(sums, same_part).selectExpr("conv_id", "turn", "said", "at", f"earlier ^ bit_xor(h) {within} AS so_far")


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that are no beginning of another."""
    return _maximal(stage(_turns(conversations), "turn-prefixes"))


def _maximal(turns: DataFrame) -> DataFrame:
    whole = turns.groupBy("conv_id").agg(F.max(F.struct("at", "so_far")).alias("last")).select("conv_id", "last.*")
    whole = stage(whole.groupBy("at", "so_far").agg(F.min("conv_id").alias("conv_id")), "whole-conversations")
    ends = turns.groupBy("conv_id").agg(F.max("at").alias("n")).withColumnRenamed("conv_id", "c")
    beginnings = turns.join(ends, F.col("conv_id").eqNullSafe(F.col("c"))).filter("at < n").select("at", "so_far").distinct()
    return whole.join(beginnings, ["at", "so_far"], "left_anti").select("conv_id", F.col("at").alias("n_turns"))


def chat_turn(role: Column, text: Column) -> Column:
    """A turn in ChatML. Marks inside the text are broken up, so that no text can end its turn."""
    safe = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), safe, F.lit("<|im_end|>\n"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as text: conv_id, part, n_turns of the whole and ``text``.

    ``conversations`` has conv_id, turn, role and text. A repeated turn counts once; turns with the
    same number are ordered by a hash. A null role is rendered as unknown, a null text as empty; a null
    turn number comes first. Rows with a null conv_id are one conversation. Only conversations of
    over PART_TURNS turns have more than part 0; their texts are joined in the order of ``part``.
    """
    turns = stage(_turns(conversations), "turn-prefixes")
    kept = stage(_maximal(turns), "maximal-conversations").withColumnRenamed("conv_id", "c")
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    said = conversations.select("conv_id", "turn", _said(), chat_turn(F.col("role"), F.col("text")).alias("text")).join(kept, same).drop("c")
    short, long = said.filter(F.col("n_turns") <= PART_TURNS), said.filter(F.col("n_turns") > PART_TURNS)
    # Turn numbers can have gaps, so the parts of long conversations follow the places of their turns.
    places = turns.join(kept.filter(F.col("n_turns") > PART_TURNS), same).select(
        "c", F.col("turn").alias("t"), F.col("said").alias("s"), F.floor((F.col("at") - 1) / PART_TURNS).alias("part"))
    short = short.withColumn("part", F.lit(0).cast("bigint"))
    long = long.join(places, same & F.col("turn").eqNullSafe(F.col("t")) & (F.col("said") == F.col("s")))
    columns = ["conv_id", "part", "n_turns", F.struct("turn", "said", "text").alias("t")]
    return (short.select(*columns).union(long.select(*columns)).groupBy("conv_id", "part", "n_turns").agg(F.array_sort(F.collect_set("t")).alias("t"))
            .select("conv_id", "part", "n_turns", F.array_join("t.text", "").alias("text")))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of all maximal conversations."""
    return render_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
