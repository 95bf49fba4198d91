"""The trie of all conversations: what they have in common from their first turn on.

Conversations that start alike share the work on their common turns, when their answers are computed
or trained on. Each distinct beginning is a node of the trie. A conversation becomes a row with one
column for each of its first turns, and ROLLUP over these columns sums up all beginnings at once;
``grouping_id`` tells how many turns a sum stands for. Further turns follow in further rows, each
keyed by the node that the turns before it lead to. A second ROLLUP over the nodes adds up what lies
below each of them. The totals of later rows reach earlier ones by doubling steps, so that a
conversation of n turns takes about log2(n / 8) of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.llm.staging import stage

#: Turns in a row.
COLUMNS = 8
#: Turn numbers, or rows of a conversation, that a task numbers at a time.
PART = 1024
#: Parents of more than this part of all nodes; no more parents than its inverse can have so many.
MANY_CHILDREN = 1 / 1000
#: Conversation ids that are listed at a time for a digest.
LISTED = 4096

_TURNS = [f"t{i}" for i in range(1, COLUMNS + 1)]
_ROW = ["block", "before_a", "before_b"]


class Trie(NamedTuple):
    """``nodes`` of the trie, and the node at which each conversation ends (``conv_id``, ``node``)."""

    nodes: DataFrame
    ends: DataFrame


def _with_earlier(rows: DataFrame, part: str, order: str, function: str, *names: str) -> DataFrame:
    """Add, as ``earlier_<name>``, the sum or XOR of a column over the earlier rows of the same conversation.

    A long conversation is worked through in parts, so that no task holds a whole one.
    """
    combine = {"sum": "+", "bit_xor": "^"}[function]
    over = lambda by, order: f"OVER (PARTITION BY {by} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    rows = stage(rows.withColumn("part", F.expr(part)), "conversation-rows")
    parts = rows.groupBy("conv_id", "part").agg(*[F.expr(f"{function}({n})").alias(n) for n in names])
    parts = parts.selectExpr("conv_id", "part", *[f"{function}({n}) {over('conv_id', 'part')} AS part_{n}" for n in names]).filter(f"part_{names[0]} IS NOT NULL")
    within = rows.selectExpr("*", *[f"{function}({n}) {over('conv_id, part', order)} AS within_{n}" for n in names])
    return within.join(parts, ["conv_id", "part"], "left").selectExpr(
        *[c for c in rows.columns if c != "part"], *[f"coalesce(within_{n}, 0L) {combine} coalesce(part_{n}, 0L) AS earlier_{n}" for n in names])


def _rows_of_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for every COLUMNS turns of a conversation: their ids ``t``, and the node ``before`` them.

    A turn's id holds two hashes of what was said and its place. The XOR of all ids up to a turn is its node.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    said = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.char_length(text).alias("chars"), F.lit(1).cast("long").alias("one"))
    numbered = _with_earlier(said, f"floor(coalesce(turn, -1) / {PART})", "turn, a, b", "sum", "one")
    placed = numbered.selectExpr("conv_id", "earlier_one AS at", "struct(xxhash64(a, earlier_one) AS a, xxhash64(earlier_one, b) AS b, chars) AS t")
    rows = placed.groupBy("conv_id", F.expr(f"at DIV {COLUMNS}").alias("block")).agg(
        F.expr("transform(array_sort(collect_list(struct(at, t))), x -> x.t)").alias("t"), F.expr("bit_xor(t.a)").alias("a"), F.expr("bit_xor(t.b)").alias("b"))
    rows = _with_earlier(rows, f"block DIV {PART}", "block", "bit_xor", "a", "b").withColumnsRenamed({"earlier_a": "before_a", "earlier_b": "before_b"})
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(said.select("conv_id"), "conv_id", "left_anti")
        rows = rows.unionByName(silent.selectExpr("conv_id", "0L AS block", "slice(array(struct(0L AS a, 0L AS b, 0 AS chars)), 1, 0) AS t", "0L AS a", "0L AS b", "0L AS before_a", "0L AS before_b"))
    return stage(rows, "turn-columns")


def _beginnings(rows: DataFrame, **sums: str) -> DataFrame:
    """Sums over all rows that begin alike, for each beginning; ``turns`` is its length in this row."""
    # grouping_id has a bit for each turn column that is summed over. Only the first row's beginning of no turns is a node, the root.
    exists = " ".join(f"WHEN {(1 << (COLUMNS - i)) - 1} THEN t{i} IS NOT NULL" for i in range(1, COLUMNS + 1))
    return rows.sparkSession.sql(
        f"SELECT {', '.join([*_ROW, *_TURNS])}, {COLUMNS} - bit_count(grouping_id()) AS turns, {', '.join(f'{v} AS {k}' for k, v in sums.items())} FROM {{rows}} "
        f"GROUP BY {', '.join(_ROW)}, ROLLUP ({', '.join(_TURNS)}) HAVING CASE grouping_id() {exists} ELSE block = 0 END", rows=rows)


def _below_rows(nodes: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of everything in later rows, for each node (``before_a``, ``before_b``) that such rows follow."""
    own = nodes.groupBy("before_a", "before_b", "block").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")).filter("block > 0").drop("block")
    up = nodes.filter("block > 0").select(F.col("a").alias("before_a"), F.col("b").alias("before_b"), F.struct(F.col("before_a").alias("a"), F.col("before_b").alias("b")).alias("up"))
    state = stage(own.join(up, ["before_a", "before_b"], "left"), "later-rows")
    while not state.filter("up IS NOT NULL").isEmpty():
        passed = state.filter("up IS NOT NULL").groupBy("up.a", "up.b").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")).withColumnsRenamed({"a": "before_a", "b": "before_b"})
        further = state.select(F.struct(F.col("before_a").alias("a"), F.col("before_b").alias("b")).alias("up"), F.col("up").alias("next"))
        state = stage(state.join(passed, ["before_a", "before_b"], "left").join(further, "up", "left").selectExpr(
            "before_a", "before_b", "leaves + coalesce(more_leaves, 0) AS leaves", "saved + coalesce(more_saved, 0) AS saved", "next AS up"), "later-rows")
    return state.drop("up")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """All distinct beginnings of conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list ids of conversations, which
    belong to the root if they have no turns. Turns are ordered by number, null first, those with the
    same number by a hash of what they say; a repeated turn counts again. Null roles and texts are
    empty ones. Rows without a conv_id belong to no conversation and are left out.

    Each node has ``node`` and ``parent`` (null for the root), ``depth``, ``conv_id`` and ``parent_conv_id``
    (the smallest conversation of each), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children
    from it on) and ``saved_chars``: characters from it on that need no second look, since an earlier
    conversation has them in the same place.
    """
    rows = _rows_of_turns(turns, conversations)
    columns = rows.select("conv_id", *_ROW, F.size("t").alias("n"), *[F.expr(f"get(t, {i})").alias(name) for i, name in enumerate(_TURNS)])
    counted = _beginnings(columns, conv_id="min(conv_id)", n_convs="count(*)", most="max(n)")
    node = lambda x: f"before_{x} ^ " + " ^ ".join(f"coalesce({t}.{x}, 0L)" for t in _TURNS)
    last = f"coalesce({', '.join(reversed(_TURNS))})"
    nodes = stage(counted.selectExpr("*", f"{node('a')} AS a", f"{node('b')} AS b", f"(n_convs - 1) * coalesce({last}.chars, 0) AS saved", "int(most = turns) AS leaf"), "trie-nodes")
    if not nodes.filter("block > 0").isEmpty():
        followed = nodes.filter("block > 0").select(F.col("before_a").alias("a"), F.col("before_b").alias("b"), F.lit(0).alias("end")).distinct()
        nodes = stage(nodes.join(followed, ["a", "b"], "left").withColumn("leaf", F.coalesce("end", "leaf")).drop("end"), "trie-nodes")
        below = _below_rows(nodes).withColumnsRenamed({"before_a": "a", "before_b": "b", "saved": "more"})
        nodes = nodes.join(below, ["a", "b"], "left").withColumns({"leaf": F.expr("leaf + coalesce(leaves, 0)"), "saved": F.expr("saved + coalesce(more, 0)")})
    summed = _beginnings(nodes, conv_id="min(conv_id)", n_convs="max(n_convs)", n_leaves="sum(leaf)", saved_chars="sum(saved)")
    summed = summed.selectExpr(f"struct({node('a')} AS a, {node('b')} AS b) AS node", f"{last} AS t", f"block * {COLUMNS} + turns AS depth", "conv_id", "n_convs", "n_leaves", "saved_chars")
    summed = stage(summed.withColumn("parent", F.expr("CASE WHEN t IS NOT NULL THEN struct(node.a ^ t.a AS a, node.b ^ t.b AS b) END")).drop("t"), "trie-sums")
    children = summed.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stage(summed.join(children, "node", "left").fillna(0, ["n_children"]), "trie-children")

    # A third of all nodes may have the same parent, so the few parents with many children are looked up apart.
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") > MANY_CHILDREN * nodes.count()
    common = parents.filter(many).drop("n_children").withColumnRenamed("parent_conv_id", "common_conv_id")
    others = parents.filter(~many).drop("n_children").withColumnRenamed("parent", "looked_up")
    found = nodes.join(F.broadcast(common), "parent", "left").withColumn("looked_up", F.when(F.col("common_conv_id").isNull(), F.col("parent")).otherwise(F.col("node")))
    found = found.join(others, "looked_up", "left").withColumn("parent_conv_id", F.coalesce("common_conv_id", "parent_conv_id"))
    ends = rows.groupBy("conv_id").agg(F.expr("struct(bit_xor(a) AS a, bit_xor(b) AS b)").alias("node"))
    return Trie(found.select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's lists, which arrive in order; only the current one is held."""
    node, digest = None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([x]) for x in (node["a"], node["b"], digest.hexdigest())], ["a", "b", "ends_sha256"])
    for batch in batches:
        for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if at != node:
                if node is not None:
                    yield done()
                node, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
    if node is not None:
        yield done()


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids, ascending and comma-joined."""
    lists = ends.groupBy("node", F.expr(f"floor(conv_id / {LISTED})").alias("at")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = lists.repartition("node").sortWithinPartitions("node", "at").select("node", "ids").mapInArrow(_digest, "a bigint, b bigint, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie with a digest of the conversations that end there."""
    trie = conversation_trie(turns, conversations)
    return trie.nodes.join(end_digests(trie.ends), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
