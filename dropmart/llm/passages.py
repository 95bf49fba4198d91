"""Remove passages that an earlier document already has.

A passage counts from 13 words on. Every document is a reference: its words are cut into blocks of
seven, one after the other, and any span of 13 words holds one of them whole. The blocks are the
anchors of an index, which every rolling window of seven words of every document looks up. Around
the hits, the windows of 13 words are compared by value, and the first document of each keeps it.
Windows that overlap make up the maximal exact repeats, which are removed from all other documents.

The index is spread over parts by hash. Documents travel in slices of a few megabytes, and a slice
sends each different window once, so that a passage found everywhere costs each slice one entry.
Answers come back as one bit for each entry, in the order in which the slice sent them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropmart.llm.staging import stage
from dropmart.llm.wordhash import SPACED, hash_grams, hash_ranges, text_slices, word_bounds

WINDOW = 13
#: The longest block of which every window holds a whole one.
BLOCK = (WINDOW + 1) // 2
#: Bytes of text whose windows share a part of the index, about.
PART_BYTES = 16 << 20

_HALF = np.uint64(32)
_CODEC = "zstd"


def _store_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each slice: keys and compressed texts of its documents."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        keys = batch.column("doc").to_numpy()
        for first, end, data, offsets in text_slices(batch.column("text")):
            packed = pa.compress(data.tobytes(), codec=_CODEC, asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(data)]), *(pa.array([x], type=pa.binary()) for x in (keys[first:end].tobytes(), offsets.tobytes(), packed))],
                                             ["slice", "n_bytes", "docs", "offsets", "texts"])
            number += 1


class _Slice:
    """The words of a slice and its windows, built alike whenever the slice is read."""

    def __init__(self, n_bytes: int, docs: bytes, offsets: bytes, texts: bytes, parts: int):
        self.parts = parts
        self.docs = np.frombuffer(docs, dtype=np.int64)
        self.offsets = np.frombuffer(offsets, dtype=np.int64)
        self.data = np.frombuffer(pa.decompress(texts, decompressed_size=n_bytes, codec=_CODEC, asbytes=True), dtype=np.uint8) if n_bytes else np.zeros(0, np.uint8)
        self.starts, self.ends, self.begins = word_bounds(self.data, self.offsets, SPACED)
        self.words = hash_ranges(self.data, self.starts, self.ends)
        lengths = np.diff(self.begins)
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        #: Number of the word in its document, and of words from it to the document's end.
        self.at = np.arange(len(self.words)) - self.begins[self.doc]
        self.left = lengths[self.doc] - self.at

    def part_of(self, hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> _HALF) * np.uint64(self.parts)) >> _HALF).astype(np.int64)

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where rolling windows of a block's length start; their distinct hashes, marks and places among these.

        Mark 1: it occurs twice in the slice. Mark 2: it is a block of a document here.
        """
        at = np.flatnonzero(self.left >= BLOCK)
        found, place, n = np.unique(hash_grams(self.words, BLOCK)[at], return_inverse=True, return_counts=True)
        block = np.zeros(len(found), dtype=bool)
        block[place[self.at[at] % BLOCK == 0]] = True
        return at, found, (n > 1) + 2 * block.astype(np.uint32), place

    def suspects(self, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows around a repeated block: where they start, their place among the distinct ones, and of these hash and first document.

        The distinct ones are ordered by part, document and hash.
        """
        at, found, _, place = self.probes()
        repeated = np.zeros(len(self.words) + WINDOW, dtype=np.int32)
        repeated[at] = _bits(answers, self.part_of(found))[place]
        before = np.concatenate([[0], np.cumsum(repeated)])
        windows = np.flatnonzero((before[BLOCK:len(self.words) + BLOCK] > before[:len(self.words)]) & (self.left >= WINDOW))
        hashes, place = np.unique(hash_grams(self.words, WINDOW)[windows], return_inverse=True)
        first = np.full(len(hashes), np.iinfo(np.int64).max)
        np.minimum.at(first, place, self.docs[self.doc[windows]])
        order = np.lexsort((hashes, first, self.part_of(hashes)))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return windows, rank[place], hashes[order], first[order]


def _bits(answers: dict[int, bytes], part: np.ndarray) -> np.ndarray:
    """One answer for each entry; ``part`` is the ascending part of each."""
    bits = np.zeros(len(part), dtype=bool)
    for p, answer in answers.items():
        a, b = np.searchsorted(part, [p, p + 1])
        bits[a:b] = np.unpackbits(np.frombuffer(answer, dtype=np.uint8), count=b - a)
    return bits


def _slices(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, dict, _Slice]]:
    """Number, answers by kind and part, and contents of each slice."""
    for i in range(batch.num_rows):
        row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
        answers = {kind: {a["part"]: a["bits"] for a in row.get("answers") or [] if a["kind"] == kind} for kind in ("blocks", "windows")}
        yield row["slice"], answers, _Slice(row["n_bytes"], row["docs"], row["offsets"], row["texts"], parts)


def _messages(number: int, part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each part that the slice has entries for."""
    used, first = np.unique(part, return_index=True)
    split = lambda values: pa.array([x.tobytes() for x in np.split(values, first[1:])][:len(used)], type=pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), number)), *(split(v) for v in columns.values())], ["part", "slice", *columns])


def _look_up_blocks(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, _, s in _slices(batch, parts):
                _, found, marks, _ = s.probes()
                # The part takes the upper half of the hash, so 30 bits of the lower one tell its entries apart; a rare false hit only costs a comparison.
                yield _messages(number, s.part_of(found), entries=((found & np.uint64((1 << 30) - 1)).astype(np.uint32) << 2) | marks.astype(np.uint32))

    return send


def _repeated_blocks(part: pa.Table) -> pa.Table:
    """Which entries are a block of one document and occur more than once."""
    sent = [np.frombuffer(x, dtype=np.uint32) for x in part.column("entries").to_pylist()]
    entries = np.concatenate(sent)
    found, place, n = np.unique(entries >> 2, return_inverse=True, return_counts=True)
    twice, block = n > 1, np.zeros(len(found), dtype=bool)
    twice[place[entries & 1 > 0]] = True
    block[place[entries & 2 > 0]] = True
    return _answer(part, sent, (twice & block)[place], "blocks")


def _compare_windows(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, answers, s in _slices(batch, parts):
                _, _, hashes, first = s.suspects(answers["blocks"])
                yield _messages(number, s.part_of(hashes), entries=hashes, docs=first)

    return send


def _known_windows(part: pa.Table) -> pa.Table:
    """Which windows an earlier document has."""
    sent = [np.frombuffer(x, dtype=np.uint64) for x in part.column("entries").to_pylist()]
    docs = np.frombuffer(b"".join(part.column("docs").to_pylist()), dtype=np.int64)
    found, place = np.unique(np.concatenate(sent), return_inverse=True)
    first = np.full(len(found), np.iinfo(np.int64).max)
    np.minimum.at(first, place, docs)
    return _answer(part, sent, docs > first[place], "windows")


def _answer(part: pa.Table, sent: list[np.ndarray], bits: np.ndarray, kind: str) -> pa.Table:
    answers = [np.packbits(x).tobytes() for x in np.split(bits, np.cumsum([len(x) for x in sent])[:-1])]
    return pa.table({"slice": part.column("slice"), "part": part.column("part"), "kind": pa.array([kind] * len(sent)), "bits": pa.array(answers, type=pa.binary())})


def _runs(removed: np.ndarray, begins: np.ndarray) -> pa.Array:
    """First and last word of each removed passage, for each text."""
    opens, closes = removed.copy(), removed.copy()
    opens[1:] &= ~removed[:-1]
    closes[:-1] &= ~removed[1:]
    inner = begins[(begins > 0) & (begins < len(removed))]
    opens[inner] = removed[inner]
    closes[inner - 1] = removed[inner - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    splits = np.searchsorted(first, begins)
    start = np.repeat(begins[:-1], np.diff(splits))
    return pa.ListArray.from_arrays(pa.array(splits.astype(np.int32)), pa.StructArray.from_arrays([pa.array(first - start), pa.array(last - start)], ["first", "last"]))


def _remove(parts: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, answers, s in _slices(batch, parts):
                windows, place, hashes, first = s.suspects(answers["blocks"])
                known = _bits(answers["windows"], s.part_of(hashes))[place] | (s.docs[s.doc[windows]] > first[place])
                change = np.zeros(len(s.words) + WINDOW + 1, dtype=np.int64)
                np.add.at(change, windows[known], 1)
                np.add.at(change, windows[known] + WINDOW, -1)
                removed = np.cumsum(change)[:len(s.words)] > 0
                n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[s.begins])
                kept = np.flatnonzero(~removed)
                ends = s.ends[kept] + (np.append(s.doc[kept][1:], -1) == s.doc[kept])  # with the byte after the word, but for the last one
                change = np.zeros(len(s.data) + 2, dtype=np.int8)
                change[s.starts[kept]] += 1
                np.add.at(change, ends, -1)
                inside = np.cumsum(change[:len(s.data)], dtype=np.int8) > 0
                text = np.append(s.data, np.uint8(0))
                text[s.ends[kept]] = 32
                # A word that a text's end cuts off is followed by the next text, which must stay as it is.
                cut = s.offsets[(s.offsets > 0) & (s.offsets < len(s.data))]
                text[cut] = s.data[cut]
                offsets = np.concatenate([[0], np.cumsum(inside)])[s.offsets]
                texts = pa.LargeStringArray.from_buffers(len(s.docs), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[:-1][inside].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(s.docs), pa.array(np.diff(s.begins).astype(np.int64)), pa.array(n_removed.astype(np.int64)), _runs(removed, s.begins), texts.cast(pa.string())],
                                                 ["doc", "n_words", "n_removed", "removed", "kept"])

    return remove


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document row without the passages of 13 words or more that a document with a smaller key has.

    Returns the key, ``n_words``, ``n_removed``, ``removed`` (first and last word of each passage, from
    0) and ``kept``, the other words joined by spaces. Words end at ASCII white space and are compared
    as they are. Passages are looked for in the given texts, not in what is left of them, so of three
    equal documents the first stays whole. Null and empty texts have no words. Rows with the same key
    don't remove each other's passages. The key must be an integer; null counts as the smallest one.
    """
    if not isinstance(docs.schema[key].dataType, T.IntegralType):
        raise ValueError(f"{key} must be an integer column, since it says which document comes first")
    least = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(least)).alias("doc"), F.col(text).cast("string").alias("text"))
    slices = stage(rows.mapInArrow(_store_slices, "slice bigint, n_bytes bigint, docs binary, offsets binary, texts binary"), "text-slices")
    parts = 1 + (slices.agg(F.sum("n_bytes")).first()[0] or 0) // PART_BYTES
    answer = "slice bigint, part bigint, kind string, bits binary"

    def answered(*answers: DataFrame) -> DataFrame:
        every = answers[0] if len(answers) == 1 else answers[0].union(answers[1])
        of_slice = every.groupBy("slice").agg(F.collect_list(F.struct("kind", "part", "bits")).alias("answers"))  # a bit for each window of the slice
        return slices.join(of_slice, "slice", "left")

    blocks = stage(slices.mapInArrow(_look_up_blocks(parts), "part bigint, slice bigint, entries binary").groupBy("part").applyInArrow(_repeated_blocks, answer), "repeated-blocks")
    windows = stage(answered(blocks).mapInArrow(_compare_windows(parts), "part bigint, slice bigint, entries binary, docs binary").groupBy("part").applyInArrow(_known_windows, answer), "known-windows")
    kept = answered(blocks, windows).mapInArrow(_remove(parts), "doc bigint, n_words bigint, n_removed bigint, removed array<struct<first: bigint, last: bigint>>, kept string")
    return kept.select(F.when(F.col("doc") != least, F.col("doc")).cast(docs.schema[key].dataType).alias(key), "n_words", "n_removed", "removed", "kept")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what it keeps."""
    kept = without_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
