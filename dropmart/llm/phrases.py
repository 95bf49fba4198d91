"""Find word pairs and longer phrases that stand together more often than chance would have it.

Frequent phrases are mined as Toivonen proposed for frequent sets. A sample of the sentences proposes
phrases, with a bar lowered so that few frequent ones are missed. One pass over all texts then counts
them exactly, and with them their negative border: phrases that the sample didn't propose though it
proposed both phrases that are one word shorter. Where a phrase of the border turns out frequent,
longer ones may have been missed. Each of those holds such a phrase, so a further pass that counts all
phrases around them leaves none out.

The proposed phrases travel to the tasks as a bit table of limited size. An entry that the table
holds by chance makes a pass count more phrases and changes no result, so a table that is too small
costs time and disk but nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.staging import stage
from dropmart.llm.wordhash import growing_grams, hash_ranges, lower_case, mix, text_slices, word_bounds
from dropmart.operators.ranking import top_n

#: Share of the sentences in the sample, and of the count expected there from which on a phrase is proposed.
SAMPLE, LOWERED = 1 / 16, 0.5
#: Bits of the table for each phrase in it, and 2 ** of the most bits that it may have.
TABLE_BITS_EACH, MOST_TABLE_BITS = 16, 28
#: Bits for each phrase in the table of the documents that phrases are read from.
PLACE_BITS_EACH = 256

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[32, 9]] = False
_BITMAP = 1 << 15  # bits in one of Spark's bitmaps


class _Table:
    """A set of phrase hashes as bits; it may hold others by chance, but never lacks one."""

    def __init__(self, bits: int, data: np.ndarray):
        self.bits, self.data = bits, data

    @classmethod
    def of(cls, phrases: DataFrame, bits_each: int = TABLE_BITS_EACH) -> "_Table":
        """Table of the column ``phrase``; a map of 4 KB for every 32,768 bits reaches the driver, 32 MB at most."""
        bits = min(MOST_TABLE_BITS, max(15, (bits_each * phrases.count()).bit_length()))
        slot = F.shiftrightunsigned("phrase", 64 - bits)
        maps = phrases.groupBy(F.floor(slot / _BITMAP).alias("at")).agg(F.bitmap_construct_agg(slot % _BITMAP).alias("map")).collect()
        data = np.zeros((1 << bits) // _BITMAP * (_BITMAP // 8), dtype=np.uint8)
        for r in maps:
            data[r["at"] * (_BITMAP // 8):(r["at"] + 1) * (_BITMAP // 8)] = np.frombuffer(r["map"], dtype=np.uint8)
        return cls(bits, data)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - self.bits)
        return (self.data[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


class _Pieces:
    """Words of a slice, with their language and the number of words from each to the end of its piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, docs: np.ndarray):
        self.data = lower_case(data)
        self.starts, self.ends, self.begins = word_bounds(self.data, offsets, _IN_WORD)
        self.words = hash_ranges(self.data, self.starts, self.ends)
        self.lang, self.doc = (np.repeat(x, np.diff(self.begins)) for x in (langs, docs))
        breaks = np.cumsum(np.take(_ENDS_PIECE, self.data), dtype=np.int64)[self.starts] if len(self.starts) else np.zeros(0, np.int64)
        new = np.ones(len(self.words), dtype=bool)
        new[1:] = breaks[1:] != breaks[:-1]
        new[self.begins[self.begins < len(new)]] = True
        self.piece = np.cumsum(new) - 1
        self.left = np.append(np.flatnonzero(new), len(new))[self.piece + 1] - np.arange(len(new))

    def keep(self, chosen: np.ndarray) -> None:
        """Leave only the words of the chosen pieces."""
        stays = chosen[self.piece]
        self.words, self.lang, self.doc, self.left = (x[stays] for x in (self.words, self.lang, self.doc, self.left))


def _phrase_hash(grams: np.ndarray, langs: np.ndarray, k: int) -> np.ndarray:
    """Identifies a phrase of k words in a language; without words it stands for the language itself.

    The last three bits hold k.
    """
    return (mix(grams ^ mix(langs + np.uint64(k))) & ~np.uint64(7)) | np.uint64(k)


def _lang_codes(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(codes, dtype=np.uint64)[coded.indices.to_numpy()]


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, _Pieces]]:
    langs = _lang_codes(batch.column("lang")) if batch.num_rows else np.zeros(0, np.uint64)
    docs = batch.column("doc").to_numpy()
    for first, end, data, offsets in text_slices(batch.column("text")):
        yield first, _Pieces(data, offsets, langs[first:end], docs[first:end])


def _admitted(pieces: _Pieces, table: _Table, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and hashes of the phrases whose both shorter phrases are in the table."""
    inside = np.ones(len(pieces.words) + 1, dtype=bool)
    for k, grams in enumerate(growing_grams(pieces.words, longest), 1):
        at = np.flatnonzero((pieces.left[:len(grams)] >= k) & inside[:len(grams)] & (inside[1:len(grams) + 1] | (k == 1)))
        hashes = _phrase_hash(grams[at], pieces.lang[at], k)
        yield k, at, hashes
        inside = np.zeros(len(pieces.words) + 1, dtype=bool)
        inside[at] = table.has(hashes)


def _counted(hashes: list[np.ndarray], docs: list[np.ndarray]) -> pa.RecordBatch:
    """How often each phrase occurs in the slice, and a document that has it."""
    found, one, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(np.concatenate(docs)[one])], ["phrase", "n", "doc"])


def _in_document(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Identifies a phrase in a certain document."""
    return mix(hashes ^ mix(docs.view(np.uint64)))


def _found_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _in_document(batch.column("phrase").to_numpy().view(np.uint64), batch.column("doc").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["phrase"])


def _count_sample(longest: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for _, pieces in _pieces(batch):
                pieces.keep(draw.random(pieces.piece[-1] + 1 if len(pieces.piece) else 0) < SAMPLE)
                places = [np.flatnonzero(pieces.left >= k) for k in range(1, longest + 1)]
                yield _counted([_phrase_hash(g[at], pieces.lang[at], k) for k, (g, at) in enumerate(zip(growing_grams(pieces.words, longest), places), 1)], [pieces.doc[at] for at in places])

    return scan


def _count_all(table: _Table, longest: int):
    """Words of each language, and the phrases that the table admits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, pieces in _pieces(batch):
                yield _counted([_phrase_hash(np.zeros(len(pieces.words), np.uint64), pieces.lang, 0)], [pieces.doc])
                found = list(_admitted(pieces, table, longest))
                yield _counted([hashes for _, _, hashes in found], [pieces.doc[at] for _, at, _ in found])

    return scan


def _count_around(missed: _Table, table: _Table, longest: int):
    """All phrases that hold a shorter one that was missed."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, pieces in _pieces(batch):
                around = np.zeros((longest + 1, len(pieces.words)), dtype=bool)
                for k, at, hashes in _admitted(pieces, table, longest - 1):
                    hits = at[missed.has(hashes)]
                    for longer in range(k + 1, longest + 1):
                        for before in range(longer - k + 1):
                            around[longer, hits[hits >= before] - before] = True
                starts = [np.flatnonzero(around[k] & (pieces.left >= k)) for k in range(1, longest + 1)]
                yield _counted([_phrase_hash(grams[at], pieces.lang[at], k) for k, (grams, at) in enumerate(zip(growing_grams(pieces.words, longest), starts), 1)], [pieces.doc[at] for at in starts])

    return scan


def _not_in(table: _Table):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~table.has(batch.column("phrase").to_numpy().view(np.uint64))))

    return scan


def _texts(frequent: _Table, places: _Table, longest: int):
    """Text of each phrase of two words and more that may be frequent, from the document chosen for it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for first, pieces in _pieces(batch):
                for k, at, hashes in _admitted(pieces, frequent, longest):
                    if k > 1:
                        hit = np.flatnonzero(frequent.has(hashes))
                        hit = hit[places.has(_in_document(hashes[hit], pieces.doc[at[hit]]))]
                        found, one = np.unique(hashes[hit], return_index=True)
                        at = at[hit[one]]
                        doc = np.searchsorted(pieces.begins, at, side="right") - 1
                        texts = [b" ".join(pieces.data[pieces.starts[j]:pieces.ends[j]].tobytes() for j in range(i, i + k)).decode("utf-8", "replace") for i in at]
                        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), langs.take(pa.array(first + doc)), pa.array(texts, type=pa.string())], ["phrase", "lang", "text"])

    return scan


def _cuts(longest: int):
    """Every way to cut each phrase in two, with the hashes of both parts and of its language."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, pieces in _pieces(batch):
                grams = list(growing_grams(pieces.words, longest))
                begins, m = pieces.begins[:-1], np.diff(pieces.begins)
                for length in range(2, longest + 1):
                    rows = np.flatnonzero(m == length)
                    lang, at = pieces.lang[begins[rows]], begins[rows]
                    every = _phrase_hash(np.zeros(len(rows), np.uint64), lang, 0)
                    for k in range(1, length):
                        left, right = _phrase_hash(grams[k - 1][at], lang, k), _phrase_hash(grams[length - k - 1][at + k], lang, length - k)
                        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(first + rows)) for c in ("phrase", "lang", "text", "count")), pa.array(np.full(len(rows), length, np.int32)),
                                                          pa.array(np.full(len(rows), k, np.int32)), *(pa.array(h.view(np.int64)) for h in (left, right, every))],
                                                         ["phrase", "lang", "text", "count", "length", "k", "left", "right", "every"])

    return scan


def frequent_phrases(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """Hash, exact count and a document of every phrase of up to ``longest`` words that occurs ``min_count`` times or more.

    ``docs`` has text, lang and doc, a number for each text. The phrase without words stands for each language and counts its words.
    """
    shape = "phrase bigint, n bigint, doc bigint"
    total = lambda scanned, least: scanned.groupBy("phrase").agg(F.sum("n").alias("count"), F.min("doc").alias("doc")).filter(F.col("count") >= least)
    proposed = total(docs.mapInArrow(_count_sample(longest), shape), max(1, int(min_count * SAMPLE * LOWERED)))
    table = _Table.of(stage(proposed.select("phrase"), "proposed-phrases"))
    # A language without enough words for a phrase plays no part, so its words need no count.
    found = stage(total(docs.mapInArrow(_count_all(table, longest), shape), min_count), "frequent-phrases")
    missed = stage(found.select("phrase").filter(f"phrase & 7 BETWEEN 1 AND {longest - 1}").mapInArrow(_not_in(table), "phrase bigint"), "missed-phrases")
    if missed.isEmpty():
        return found
    around = total(docs.mapInArrow(_count_around(_Table.of(missed), table, longest), shape), min_count)
    return stage(found.union(around).dropDuplicates(["phrase"]), "frequent-phrases")  # both count all of a phrase


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 100, longest: int = 5) -> DataFrame:
    """Phrases of two words and more that occur ``min_count`` times or more, scored within their language.

    Pieces end at ``.,;:!?`` and line ends, words at spaces and tabs; ASCII case is ignored. Returns
    lang, phrase, count, and for the cut that scores lowest (of ties the first) left_count and
    right_count of its parts, words (of the language) and score: 1000 * count * words / (left_count *
    right_count), rounded down. Phrases that only occur inside a longer one are left out. A null
    language is ``und``; null and empty texts have no words. Repeated rows count each time.
    ``longest`` is 7 at most.
    """
    if not 2 <= longest <= 7:
        raise ValueError("phrases have two to seven words")
    docs = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    docs = docs.withColumn("doc", F.xxhash64("text"))
    found = frequent_phrases(docs, min_count, longest)
    counts = found.drop("doc")
    places = _Table.of(found.filter("phrase & 7 > 1").mapInArrow(_found_in, "phrase bigint"), bits_each=PLACE_BITS_EACH)
    texts = docs.mapInArrow(_texts(_Table.of(counts), places, longest), "phrase bigint, lang string, text string").dropDuplicates(["phrase"])
    phrases = stage(texts.join(counts, "phrase"), "phrase-texts")
    cuts = stage(phrases.withColumn("doc", F.lit(0).cast("long")).mapInArrow(_cuts(longest), "phrase bigint, lang string, text string, count bigint, length int, k int, left bigint, right bigint, every bigint"), "phrase-cuts")
    for part, name in (("left", "left_count"), ("right", "right_count"), ("every", "words")):
        cuts = cuts.join(counts.toDF(part, name), part)
    score = F.expr("CAST(1000 AS DECIMAL(4, 0)) * CAST(count AS DECIMAL(16, 0)) * CAST(words AS DECIMAL(16, 0)) DIV (CAST(left_count AS DECIMAL(16, 0)) * CAST(right_count AS DECIMAL(16, 0)))")
    cuts = cuts.withColumn("score", score)
    lowest = cuts.groupBy("phrase", "lang", "text", "count").agg(F.min(F.struct("score", "k", "left_count", "right_count", "words")).alias("cut"))
    # A phrase that always has the same word before or after it occurs only inside a longer one.
    shorter = cuts.filter("length > 2").selectExpr("count AS c", "explode(array_compact(array(if(k = length - 1, left, NULL), if(k = 1, right, NULL)))) AS inner")
    inside = shorter.join(counts.toDF("inner", "c"), ["inner", "c"]).select(F.col("inner").alias("phrase")).distinct()
    return lowest.join(inside, "phrase", "left_anti").select("lang", F.col("text").alias("phrase"), "count", "cut.left_count", "cut.right_count", "cut.words", "cut.score")


def top_collocations(spark: SparkSession, tables_dir: str, n: int = 2000) -> DataFrame:
    """The ``n`` phrases of each language that stand together most strongly."""
    found = collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    ranked = top_n(found, ["lang"], [F.desc("score"), F.desc("count"), F.asc("phrase")], n)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), F.col("left_count").alias("l"), F.col("right_count").alias("r"), F.col("words").alias("n"), "score")
