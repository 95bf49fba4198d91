"""Collocations against a plain count of all phrases."""

import pytest

from dropmart.llm import phrases
from tests.conftest import data_dir
from tests.llm import plain


def test_delivered_documents(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("lang", "text")
    want = sorted(plain.collocations([tuple(r) for r in docs.collect()], 100))
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == want and want
    ranked = [tuple(r) for r in phrases.top_collocations(spark, data_dir("odd"), n=20).orderBy("lang", "rank").collect()]
    best = {}
    for row in sorted(want, key=lambda r: (r[0], -r[6], -r[2], r[1].encode())):
        best.setdefault(row[0], []).append(row)
    assert ranked == [(r[0], i, *r[1:]) for lang in sorted(best) for i, r in enumerate(best[lang][:20], 1)]


def test_phrases_that_the_sample_misses(spark, monkeypatch):
    # Made-up texts; the sample holds no sentence, so every phrase comes from a pass over the border.
    rows = [("en", "New York City is big, new york city. a new york\tminute"), (None, "x y z\ny z x y z"), ("en", None), ("en", ""), ("", "é é é é é é é")] * 30
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int").repartition(3)
    monkeypatch.setattr(phrases, "SAMPLE", 0)
    assert sorted(map(tuple, phrases.collocations(docs, min_count=20).collect())) == sorted(plain.collocations(rows, 20))
    assert phrases.collocations(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="two to seven"):
        phrases.collocations(docs, longest=8)
