"""Find benchmark text in training documents by winnowed fingerprints.

Of every window of six neighbouring five-word grams the one with the smallest hash is kept. A
passage of ten words makes one such window, and it keeps the same gram wherever it occurs, so
every shared passage of ten words or more has a fingerprint in common. Fingerprints of documents
and benchmark items are joined, and each hit is extended over its neighbours word by word; only
spans of ten equal words count. Items of fewer than ten words are looked up whole.

Documents don't send all their fingerprints to the join: a bit table of fixed size, built from
the benchmark, drops most of those that no item has. It never drops a true one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.staging import stage
from dropmart.llm.wordhash import ALPHANUMERIC, hash_grams, hash_words, mix, text_slices

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1
#: Words around a fingerprint that a span of ten words through it can reach.
BEFORE, AROUND = SPAN - GRAM, 2 * SPAN - GRAM
#: The bit table has 2 ** FILTER_BITS entries, whatever the size of the benchmark.
FILTER_BITS = 22


def _winnow(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept grams; of equal hashes in a window the last one is kept."""
    n = len(words) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = hash_grams(words, GRAM)
    least, at = grams[:n].copy(), np.arange(n)
    for i in range(1, WINDOW):
        lower = grams[i:i + n] <= least
        least[lower] = grams[i:i + n][lower]
        at[lower] = np.flatnonzero(lower) + i
    whole = np.ones(n, dtype=bool)  # windows that don't run into the next text
    for i in range(1, SPAN):
        border = begins[1:-1] - i
        whole[border[(border >= 0) & (border < n)]] = False
    kept = np.zeros(len(words), dtype=bool)
    kept[at[whole]] = True
    kept = np.flatnonzero(kept)
    return kept, grams[kept]


def _context(words: np.ndarray, at: np.ndarray, first: np.ndarray, end: np.ndarray, outside: int) -> np.ndarray:
    """Hashes of the words around each gram; ``outside`` where the text has no word."""
    places = at[:, None] + np.arange(-BEFORE, AROUND - BEFORE)[None, :]
    inside = (places >= first[:, None]) & (places < end[:, None])
    return np.where(inside, words[np.clip(places, 0, max(0, len(words) - 1))], np.uint64(outside))


def _short(words: np.ndarray, k: int) -> np.ndarray:
    return mix(hash_grams(words, k) + np.uint64(k))


def _long(a: np.ndarray) -> pa.Array:
    return pa.array(a.view(np.int64))


def _fixed(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * AROUND), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of long items (k = 0), whole short items (k = their words)."""
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column("text")):
            words, begins = hash_words(data, offsets, ALPHANUMERIC)
            lengths = np.diff(begins)
            at, grams = _winnow(words, begins)
            item = np.searchsorted(begins, at, side="right") - 1
            rows, hashes, ks = [item], [grams], [np.zeros(len(at), np.int32)]
            contexts = [_context(words, at, begins[item], begins[item + 1], 1)]
            for i in np.flatnonzero((lengths > 0) & (lengths < SPAN)):
                rows.append(np.array([i]))
                hashes.append(_short(words[begins[i]:begins[i + 1]], int(lengths[i])))
                ks.append(lengths[i:i + 1].astype(np.int32))
                contexts.append(np.zeros((1, AROUND), np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(np.concatenate(rows) + first)), _long(np.concatenate(hashes)),
                                              pa.array(np.concatenate(ks)), _fixed(np.concatenate(contexts))], ["item_id", "h", "k", "item_words"])


def _document_prints(known: np.ndarray, short_lengths: list[int]):
    """Words of each document and those of its fingerprints that an item may have."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - FILTER_BITS)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                words, begins = hash_words(data, offsets, ALPHANUMERIC)
                at, grams = _winnow(words, begins)
                hit = known[(grams >> shift).astype(np.int64)]
                at, grams = at[hit], grams[hit]
                doc = np.searchsorted(begins, at, side="right") - 1
                found = [(doc, at, grams, np.zeros(len(at), np.int32), _context(words, at, begins[doc], begins[doc + 1], 2))]
                for k in short_lengths:
                    grams = _short(words, k)
                    at = np.flatnonzero(known[(grams >> shift).astype(np.int64)])
                    doc = np.searchsorted(begins, at, side="right") - 1
                    whole = at + k <= begins[doc + 1]
                    at, doc = at[whole], doc[whole]
                    found.append((doc, at, grams[at], np.full(len(at), k, np.int32), np.zeros((len(at), AROUND), np.uint64)))
                doc, at, grams, ks, context = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(doc, kind="stable")
                prints = pa.StructArray.from_arrays([_long(grams[order]), pa.array(ks[order]), pa.array((at - begins[doc])[order]), _fixed(context[order])], ["h", "k", "at", "words"])
                splits = np.searchsorted(doc[order], np.arange(end - first + 1)).astype(np.int32)
                same_rows = [batch.column(name).slice(first, end - first) for name in ("doc_key", "id")]
                yield pa.RecordBatch.from_arrays([*same_rows, pa.array(np.diff(begins).astype(np.int64)),
                                                  pa.ListArray.from_arrays(pa.array(splits), prints)], ["doc_key", "id", "n_words", "prints"])

    return scan


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the hits that lie in ten equal words, with the equal words' range."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        numbers = lambda name: table.column(name).combine_chunks().to_numpy(zero_copy_only=False)
        words = lambda name: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=np.uint64).reshape(-1, AROUND)
        k, at = numbers("k"), numbers("at")
        same = words("words") == words("item_words")
        left = np.cumprod(same[:, BEFORE - 1::-1], axis=1).sum(axis=1)
        right = np.cumprod(same[:, BEFORE + GRAM:], axis=1).sum(axis=1)
        ok = (k > 0) | (same[:, BEFORE:BEFORE + GRAM].all(axis=1) & (left + GRAM + right >= SPAN))
        first, end = np.where(k > 0, at, at - left), np.where(k > 0, at + k, at + GRAM + right)
        yield pa.RecordBatch.from_arrays([batch.column("doc_key"), batch.column("item_id"), pa.array(first), pa.array(end - 1)],
                                         ["doc_key", "item_id", "first", "last"]).filter(pa.array(ok))


def doc_key(key: str, text: str) -> Column:
    """Identifies a document by its key and text; equal rows have equal results."""
    return F.xxhash64(key, text)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document row: doc_key, its key, n_words, n_hit (words inside benchmark text) and items.

    ``benchmark`` has item_id and text. Words are runs of ASCII letters (case ignored), digits and
    non-ASCII characters. Null and empty texts have no words and no hits, in documents and items
    alike. ``items`` holds the distinct ids as sorted strings; an item with a null id marks words
    but isn't listed. Whole texts are read, and repeated rows have equal results.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    prints = stage(benchmark.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _item_prints, f"item_id {item_type}, h bigint, k int, item_words binary"), "benchmark-prints")
    known = np.zeros(1 << FILTER_BITS, dtype=bool)
    slots = prints.select(F.shiftrightunsigned("h", 64 - FILTER_BITS).cast("int").alias("slot")).distinct()  # as many as the table has entries, at most
    known[slots.toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    lengths = sorted(r.k for r in prints.filter("k > 0").select("k").distinct().collect())  # nine at most
    key_type = docs.schema[key].dataType.simpleString()
    scanned = stage(docs.select(doc_key(key, text).alias("doc_key"), F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _document_prints(known, lengths), f"doc_key bigint, id {key_type}, n_words bigint, prints array<struct<h: bigint, k: int, at: bigint, words: binary>>"), "document-prints")
    hits = (scanned.select("doc_key", F.explode("prints").alias("p")).select("doc_key", "p.*").join(prints, ["h", "k"])
            .select("doc_key", "item_id", "k", "at", "words", "item_words")
            .mapInArrow(_extend, f"doc_key bigint, item_id {item_type}, first bigint, last bigint"))
    words = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    found = stage(hits.groupBy("doc_key").agg(F.size(words).cast("long").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")), "benchmark-hits")
    return scanned.select("doc_key", "id", "n_words").join(found, "doc_key", "left").select(
        "doc_key", F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents in which no word lies inside benchmark text, unchanged."""
    hit = stage(find_benchmark_text(docs, benchmark, key, text).filter("n_hit > 0").select(F.col("doc_key").alias("_hit")).distinct(), "contaminated")
    return docs.join(hit, doc_key(key, text) == F.col("_hit"), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_benchmark_text(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
