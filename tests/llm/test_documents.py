"""Document operators against plain versions, on odd rows and on tables without rows."""

import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dropmart.llm import decontamination, language_model, licences, mixing, quality, sharding, similarity
from tests.conftest import data_dir
from tests.llm import plain

WORDS = [f"w{i}" for i in range(60)]
# Made-up texts: nulls, empty ones, ties, repeated rows, a copy with one changed word, a long word.
ROWS = [(1, " ".join(WORDS)), (2, " ".join(WORDS)), (3, " ".join([*WORDS[:-1], "changed"])), (4, None), (5, ""), (6, "one two"), (7, "ONE two"), (8, "two one"),
        (9, "same " * 70), (10, "x" * 5000 + " end"), (10, "x" * 5000 + " end"), (11, " \n\t "), (12, "é ü\n" * 4)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "en", "clash") for r in ROWS], "doc_id bigint, text string, lang string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/labels.parquet")


def test_similar_groups(spark, docs):
    rows = similarity.similar_groups(docs).collect()
    least = {}
    for r in rows:
        if r["component"] is not None:
            least[r["component"]] = min(r["doc_id"], least.get(r["component"], r["doc_id"]))
    assert sorted((r["doc_id"], r["n"], least.get(r["component"], r["doc_id"])) for r in rows) == plain.similar(ROWS)
    odd = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    got = sorted(map(tuple, similarity.similar_documents(spark, data_dir("odd")).collect()))
    assert got == plain.similar([tuple(r) for r in odd.select("doc_id", "text").collect()])


def test_long_sets_with_parity_maps_of_different_lengths(spark):
    # Made-up texts of about 1,024 words, where maps double in length: near copies on both sides, one just too far away, and unlike ones.
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a", 1000)), (2, text("a", 1060)), (3, text("a", 1180)), (4, text("a", 900) + " " + text("b", 150)), (5, text("c", 1000)), (6, text("a", 60) + " " + text("c", 1000))]
    sizes = {len(similarity._parity(np.arange(n, dtype=np.uint64))) for n in (998, 1058)}
    assert len(sizes) == 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = similarity.similar_groups(docs).collect()
    least = {}
    for r in found:
        least[r["component"]] = min(r["doc_id"], least.get(r["component"], r["doc_id"]))
    assert sorted((r["doc_id"], r["n"], least[r["component"]]) for r in found) == plain.similar(rows)


def test_similar_groups_by_other_limits(spark):
    odd = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text")
    # Made-up texts: each has ten words more than the one before, so similarities cross the limit.
    longer = [(-n, " ".join(f"v{i}" for i in range(n))) for n in range(20, 120, 10)]
    docs = odd.union(spark.createDataFrame(longer, odd.schema))
    rows = similarity.similar_groups(docs, shingle=5, similarity=0.8).collect()
    least = {}
    for r in rows:
        if r["component"] is not None:
            least[r["component"]] = min(r["doc_id"], least.get(r["component"], r["doc_id"]))
    assert sorted((r["doc_id"], r["n"], least.get(r["component"], r["doc_id"])) for r in rows) == plain.similar([tuple(r) for r in docs.collect()], 5, 80)


def test_pipeline_drops_a_copy_with_text_added(spark):
    # Made-up texts: 30 words added to 200 leave a similarity of 0.87.
    words = [f"u{i}" for i in range(230)]
    docs = spark.createDataFrame([(1, " ".join(words[:200])), (2, " ".join(words))], "doc_id bigint, text string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()] == [1]


def test_one_of_each_group_stays(docs):
    kept = similarity.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 8, 9, 10, 11, 12]


def test_benchmark_text(spark, docs):
    items = [(1, "w3"), (2, " ".join(WORDS[5:15])), (3, " ".join(WORDS[50:])), (4, None), (5, ""), (6, "same " * 12), (7, "Two ONE"), (7, "end")]
    found = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect())
    assert got == sorted(plain.benchmark_hits(ROWS, items))


def test_quality_counts_and_guarantee(spark, docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = Counter((r["doc_id"], *(r[n] for n in names)) for r in quality.text_counts(docs).collect())
    assert got == Counter((key, *plain.quality_counts(text)) for key, text in ROWS)
    # 1,000 good documents and a share of 1 %: up to 3 may lie beyond the cut-off at an error of 2 %.
    allowed = spark.range(1).select(quality._allowed_rejections(F.lit(1000).cast("long"), 0.01, F.log(F.lit(0.02)))).first()[0]
    assert allowed == 3


def test_shards(docs):
    rows = sharding.shuffle_into_shards(docs, 4, bucket_bytes=300).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(ROWS)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_a_new_shard_only_takes_rows(spark):
    moved = spark.range(3000).select(sharding.shard_of(F.col("id"), 16).alias("old"), sharding.shard_of(F.col("id"), 17).alias("new")).filter("old != new")
    assert {r["new"] for r in moved.collect()} == {16}


def test_mixing_meets_its_targets(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labelled = mixing.labelled_domains(spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet"))
    rates = mixing.mixing_rates(docs, labelled, {"good": 0.9, "junk": 0.08, "toxic": 0.02}).selectExpr("rate", "rate * tokens AS used", "posterior")
    sums = rates.selectExpr("min(rate)", *[f"sum(used * posterior[{i}]) / sum(used)" for i in range(3)]).first()
    assert sums[0] >= 0
    assert [round(x, 2) for x in sums[1:]] == [0.9, 0.08, 0.02]


def test_small_domains_reach_their_targets(spark):
    # Made-up posteriors: the second domain has 0.1 % of the tokens and the first nearly all others.
    rows = [(989, [1.0, 0.0, 0.0])] * 100 + [(100, [0.0, 1.0, 0.0])] + [(1000, [0.0, 0.0, 1.0])]
    posteriors = spark.createDataFrame(rows, "tokens bigint, posterior array<double>")
    targets, most = np.array([0.96, 0.02, 0.02]) * 100_000, np.full(3, np.inf)
    steps, tokens = mixing.fit_rates(posteriors, targets, most)
    used = sum(n * mixing._rates(np.array([p]), steps, most)[0] * np.array(p) for n, p in rows)
    assert used == pytest.approx(targets, rel=0.01) and used == pytest.approx(tokens)
    # Nothing can stand for a domain without documents; the others still get their tokens.
    _, tokens = mixing.fit_rates(posteriors.filter("posterior[1] = 0"), targets, most)
    assert tokens == pytest.approx(targets * [1, 0, 1], rel=0.01)


def test_rates_are_the_nearest_that_there_are(spark):
    # Made-up posteriors: every document of the second domain is half of the third, so no rates give it more tokens.
    rows = [(100, [1.0, 0.0, 0.0])] * 9 + [(100, [0.0, 0.5, 0.5])]
    posteriors = spark.createDataFrame(rows, "tokens bigint, posterior array<double>")
    steps, tokens = mixing.fit_rates(posteriors, np.array([900.0, 80.0, 20.0]), np.full(3, np.inf))
    assert tokens == pytest.approx([900, 50, 50], rel=0.01)
    with pytest.warns(UserWarning, match="no rates give"):
        mixing.mixed_documents(spark, data_dir("sf0.001")).count()


def test_pipeline_repeats_no_junk_and_drops_toxic_text(spark):
    # Made-up texts: three kinds with words of their own; junk has far less than its share.
    kinds = ["good"] * 600 + ["junk"] * 30 + ["toxic"] * 60
    rows = [(i, " ".join(f"{kind}{(i * j) % 7}" for j in range(200 if kind == "good" else 10))) for i, kind in enumerate(kinds)]
    folder = tempfile.mkdtemp(prefix="dropmart-labels-")
    labels = [(i, int(kind == "good"), int(kind == "toxic")) for i, kind in enumerate(kinds)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.mix_domains(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), folder)
    copies = Counter(r["doc_id"] for r in kept.select("doc_id").collect())
    assert all(copies[i] >= 1 for i in range(600))
    assert [copies[i] for i in range(600, 690)] == [1] * 30 + [0] * 60


def test_scores_leave_the_document_out(spark):
    docs = spark.createDataFrame([(1, "a b a b"), (2, "a b"), (3, None), (4, "")], "doc_id bigint, text string")
    got = {r["doc_id"]: r["log_score"] for r in language_model.score_documents(docs, part_grams=2).collect()}
    # Document 2: "a" occurs 2 times in the 4 other words, and "b" always follows "a" there.
    assert got[2] == pytest.approx(-0.6931472, abs=1e-6)
    assert (got[3], got[4]) == (0, 0)
    named = spark.createDataFrame([("x", "a b a b"), (None, "a b"), (None, "c")], "name string, text string")
    assert {(r["name"], r["n_words"]) for r in language_model.score_documents(named, key="name").collect()} == {("x", 4), (None, 2), (None, 1)}


def test_scores_equal_a_plain_model(spark):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()]
    got = {r["doc_id"]: r["log_score"] for r in language_model.document_scores(spark, data_dir("odd")).collect()}
    assert got == pytest.approx(dict(plain.backoff_scores(docs)), rel=1e-6)


def test_licences(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs).collect()}
    named = {"Released under the MIT License.": "mit", "Licensed under CC BY-NC 4.0.": "creative-commons", "Licensed under the Apache License, Version 2.0.": "apache",
             "This work is licensed under the GNU General Public License, version 3.": "gpl"}
    for r in docs.collect():
        assert got[r["doc_id"]] == sorted(family for notice, family in named.items() if notice in (r["text"] or ""))


def test_licences_that_only_sound_like_known_ones(spark):
    # Made-up notices beside delivered documents: one family worded like another, and two licences that don't exist.
    notices = [(-1, "Licensed under the Eclipse Public License 2.0."), (-2, "Licensed under the Mozilla Public License 2.0."),
               (-3, "Licensed under the Teapot Public License 2.0."), (-4, "Released under the Teapot License."), (-5, "Released under the MIT License.")]
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(notices, docs.schema))
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs).filter("doc_id < 0").collect()}
    assert got == {-1: ["eclipse"], -2: ["mozilla"], -3: [], -4: [], -5: ["mit"]}


def test_wrapped_licences(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    wrapped = ["Some code.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\nMore.",
               " * This program is free software: you can redistribute\n * it and/or modify it under the terms of the GNU\n * General Public License as published.\n *\n * More.",
               "Redistribution and use in source and binary forms, with or without\n\nany other text that follows after a blank line"]
    docs = docs.union(spark.createDataFrame([(-i, text) for i, text in enumerate(wrapped, 1)], docs.schema))
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs).filter("doc_id < 0").collect()}
    assert got == {-1: ["bsd"], -2: ["gpl"], -3: []}


def test_tables_without_rows(spark, docs, labels):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert similarity.one_of_each_group(none).count() == 0
    assert decontamination.without_benchmark_text(docs, items).count() == len(ROWS)
    assert quality.good_documents(none, labels.limit(0)).count() == 0
    assert sharding.shuffle_into_shards(none, 4).count() == 0
    assert language_model.score_documents(none).count() == 0
    assert mixing.mix(none, mixing.labelled_domains(labels.limit(0)), {"good": 1.0, "junk": 1.0}).count() == 0
