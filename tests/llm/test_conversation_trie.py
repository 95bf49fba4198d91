"""The conversation trie against a plain one."""

import random
from hashlib import sha256

from dropmart.llm import conversation_trie
from tests.llm import plain

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def check(spark, convs, ids=None):
    rows = [(c, i, *t) for c, turns in convs.items() for i, t in enumerate(turns)]
    ids = ids if ids is None else spark.createDataFrame([(c,) for c in ids], "conv_id bigint")
    got = sorted(tuple(r) for r in conversation_trie.trie_digests(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).fillna(-1).collect())
    want = ((*r[:-1], sha256(",".join(map(str, r[-1])).encode()).hexdigest()) for r in plain.trie(convs))
    assert got == sorted((c, d, -1 if p is None else p, *more) for c, d, p, *more in want)


def test_conversations_of_all_lengths(spark, monkeypatch):
    # Made-up turns of few different texts; some conversations go on for several rows of turns.
    monkeypatch.setattr(conversation_trie, "PART", 4)
    monkeypatch.setattr(conversation_trie, "LISTED", 16)
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "bé", "c" * 50]))
    trunk = [turn() for _ in range(90)]
    convs = {c: trunk[:rng.choice([0, 1, 3, 8, 9, 16, 40, 90])] + [turn() for _ in range(rng.choice([0, 0, 1, 2, 20]))] for c in range(150)}
    check(spark, convs, ids=convs)


def test_short_conversations(spark):
    hi, yes = ("user", "hi"), ("assistant", "yes")
    check(spark, {9: [hi], 10: [hi, yes], 11: [hi, yes], 12: [("system", "hi")]})


def test_odd_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 5, "", ""), (2, 6, "user", "b"), (2, 6, "user", "b"), (None, 1, "user", "b")]
    nodes = conversation_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).nodes
    assert sorted((r["depth"], r["conv_id"], r["n_convs"], r["n_leaves"]) for r in nodes.collect()) == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 2, 1), (3, 2, 1, 1)]
    assert conversation_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).nodes.count() == 0
