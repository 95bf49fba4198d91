"""Score documents by a stupid-backoff language model of all other documents.

The words of the corpus are stored once, in slices of a few megabytes of text. The distinct n-grams
of each slice go to the part of the count table that their hash belongs to, which sums them and
answers with the totals. A slice then takes each document's own n-grams off the totals, so that no
document is scored by itself, and sums the scores per document. A frequent n-gram is sent once for
each slice and not for each time it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.staging import stage
from dropmart.llm.wordhash import SPACED, hash_words, mix, text_slices

#: Factor for each step back to a shorter n-gram.
BACKOFF = 0.4
#: N-grams in a part of the count table, about.
PART_GRAMS = 1_000_000

_HALF = np.uint64(32)


def _pack(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compress far better."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each slice: its documents' keys and lengths and their words as 32-bit hashes."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column("text")):
            words, begins = hash_words(data, offsets, SPACED)
            values = (np.diff(begins), (words >> _HALF).astype(np.uint32))
            keys = pa.ListArray.from_arrays(pa.array([0, end - first], type=pa.int32()), batch.column("id").slice(first, end - first))
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(words)]), keys, *(pa.array([v.tobytes()], type=pa.binary()) for v in values)],
                                             ["slice", "n_words", "keys", "lengths", "words"])
            number += 1


def _grams(lengths: bytes, words: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document of each word, unigrams, and bigrams (with 0 before a document's first word)."""
    n = np.frombuffer(lengths, dtype=np.int64)
    unigrams = np.frombuffer(words, dtype=np.uint32).astype(np.uint64)
    before = np.concatenate([np.zeros(1, np.uint64), unigrams[:-1]])[:len(unigrams)]
    starts = np.cumsum(n) - n
    before[starts[n > 0]] = 0
    return np.repeat(np.arange(len(n)), n), unigrams, (before << _HALF) | unigrams


def _distinct(lengths: bytes, words: bytes, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each part of the table, the slice's n-grams in a fixed order, and how often they occur."""
    _, unigrams, bigrams = _grams(lengths, words)
    for kind, grams in enumerate((unigrams, bigrams)):
        found, n = np.unique(grams, return_counts=True)
        part = ((mix(found) >> _HALF) * np.uint64(parts)) >> _HALF
        order = np.argsort(part, kind="stable")
        splits = np.searchsorted(part[order], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(splits)):
            chosen = order[splits[p]:splits[p + 1]]
            yield 2 * int(p) + kind, found[chosen], n[chosen]


def _send(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # a slice at a time, since a batch may hold many
                number, lengths, words = (batch.column(c)[i].as_py() for c in ("slice", "lengths", "words"))
                rows = [(part, number, _pack(grams), _pack(n.astype(np.uint32))) for part, grams, n in _distinct(lengths, words, parts)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["part", "slice", "grams", "n"])

    return send


def _total(part: pa.Table) -> pa.Table:
    """Totals of a part's n-grams, in the order in which each slice sent them."""
    sent = [_unpack(g, np.uint64) for g in part.column("grams").to_pylist()]
    n = np.concatenate([_unpack(x, np.uint32) for x in part.column("n").to_pylist()])
    _, place = np.unique(np.concatenate(sent), return_inverse=True)
    totals = np.bincount(place, weights=n)[place].astype(np.int64)
    answers = [_pack(x) for x in np.split(totals, np.cumsum([len(x) for x in sent])[:-1])]
    return pa.table({"slice": part.column("slice"), "part": part.column("part"), "totals": pa.array(answers, type=pa.binary())})


def _score(parts: int, corpus_words: int):
    def log_scores(totals: dict[int, bytes], lengths: bytes, words: bytes) -> tuple[np.ndarray, np.ndarray]:
        doc, unigrams, bigrams = _grams(lengths, words)
        known = [(part % 2, grams, _unpack(totals[part], np.int64)) for part, grams, _ in _distinct(lengths, words, parts)]

        def elsewhere(kind: int, grams: np.ndarray) -> np.ndarray:
            """How often each n-gram occurs outside its document."""
            keys, counts = (np.concatenate([k[i] for k in known if k[0] == kind]) for i in (1, 2))
            order = np.argsort(keys)
            place = np.searchsorted(keys[order], grams)
            _, own, times = np.unique(doc * len(keys) + place, return_inverse=True, return_counts=True)
            return counts[order][place] - times[own]

        single, double = elsewhere(0, unigrams), elsewhere(1, bigrams)
        first = bigrams >> _HALF == 0
        context = np.concatenate([np.zeros(1, np.int64), single[:-1]])
        others = np.maximum(1, corpus_words - np.bincount(doc, minlength=len(lengths) // 8))[doc]
        alone = np.where(first, 1.0, BACKOFF) * np.maximum(single, 0.5) / others  # an unseen word counts as half of one
        follows = np.where(first, 0, double) / np.maximum(1, context)
        return doc, np.log(np.where(follows > 0, np.minimum(follows, 1.0), alone))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths, words, answers = (batch.column(c)[i].as_py() for c in ("lengths", "words", "answers"))
                n = np.frombuffer(lengths, dtype=np.int64)
                total = np.zeros(len(n))
                if words:
                    doc, logs = log_scores({a["part"]: a["totals"] for a in answers}, lengths, words)
                    total = np.bincount(doc, weights=logs, minlength=len(n))
                yield pa.RecordBatch.from_arrays([batch.column("keys")[i].values, pa.array(n), pa.array(total)], ["id", "n_words", "log_score"])

    return score


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", part_grams: int = PART_GRAMS) -> DataFrame:
    """Every document row's key, ``n_words``, ``log_score`` (sum over its words) and ``mean_log_score``.

    A word scores by how often it follows the word before it in the other documents, or, if it never
    does, by its own frequency there times BACKOFF; the first word has none before it and no such factor.
    Words end at white space, and ASCII case is ignored. Null and empty texts score 0 with a null mean.
    Copies of a document count as other documents. Keys may be of any type, null or repeated.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    slices = stage(rows.mapInArrow(_store_words, f"slice bigint, n_words bigint, keys array<{kind}>, lengths binary, words binary"), "corpus-words")
    words = slices.agg(F.sum("n_words")).first()[0] or 0
    parts = 1 + words // part_grams
    sent = slices.select("slice", "lengths", "words").mapInArrow(_send(parts), "part bigint, slice bigint, grams binary, n binary")
    answers = sent.groupBy("part").applyInArrow(_total, "slice bigint, part bigint, totals binary")
    answers = answers.groupBy("slice").agg(F.collect_list(F.struct("part", "totals")).alias("answers"))  # as long as the slice
    scored = slices.join(answers, "slice", "left").select("keys", "lengths", "words", "answers").mapInArrow(_score(parts, words), f"id {kind}, n_words bigint, log_score double")
    return scored.select(F.col("id").alias(key), "n_words", "log_score", F.expr("try_divide(log_score, n_words)").alias("mean_log_score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
