"""Removal of repeated passages against a plain version."""

import random

import pytest

from dropmart.llm import passages
from tests.conftest import data_dir
from tests.llm import plain


def kept(docs):
    return sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in passages.without_repeated_passages(docs).collect())


def test_delivered_documents(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text")
    assert kept(docs) == sorted(plain.without_repeats([tuple(r) for r in docs.collect()]))


def test_spliced_documents(spark):
    # Made-up texts: pieces of one text of few different words, so windows repeat within and between documents.
    rng = random.Random(3)
    source = [rng.choice(["a", "b", "é", "long" * 3000]) for _ in range(400)]
    rows = {-5: None, 5 * 10**12: "", 7: " \n"}
    for _ in range(200):
        words = []
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(380)
            words += [*source[at:at + rng.randint(1, 40)], f"u{rng.randrange(9999)}"]
        rows[rng.randrange(10**12)] = rng.choice(["", " "]) + rng.choice([" ", "\n\t"]).join(words) + rng.choice(["", " "])
    docs = spark.createDataFrame(list(rows.items()), "doc_id bigint, text string").repartition(5)
    assert kept(docs) == sorted(plain.without_repeats(list(rows.items())))


def test_passages_are_maximal_and_keys_decide(spark):
    shared = [f"s{i}" for i in range(20)]
    text = lambda *words: " ".join(words)
    rows = [(2, text("a", *shared, "b"), "x"), (1, text(*shared, "c"), "x"), (1, text("d", *shared), "x"), (None, text(*shared[:13]), "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words string")
    got = {(r["doc_id"], r["kept"], *(tuple(x) for x in r["removed"])) for r in passages.without_repeated_passages(docs).collect()}
    # The null key comes first and has 13 of the words; the rows with key 1 don't take from each other.
    assert got == {(None, text(*shared[:13])), (1, text(*shared[13:], "c"), (0, 12)), (1, text("d", *shared[13:]), (1, 13)), (2, "a b", (1, 20))}
    assert passages.without_repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="integer"):
        passages.without_repeated_passages(docs, key="n_words")
