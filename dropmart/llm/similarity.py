"""Exact Jaccard join of documents on word shingles, skipping work by relations between sets.

Every distinct shingle set is listed under its first shingles, rarest first, as many as it may lack
in a similar set and one more: two similar sets have one of those in common. At a similarity of 90 %
that is a tenth. The lists are not joined with themselves. Instead

1. each list's set with the earliest position, the one nearest to the texts that all others were
   copied from, is compared with the others;
2. sets found alike form components, and a list whose sets all lie in one component is skipped;
3. what remains of a list is split into blocks by component. Two blocks are skipped whole when
   their positions and sizes leave too few shingles to share;
4. for pairs in the remaining blocks, the answers of step 1 are used first: two sets that were
   compared with the same third set differ by no less than the difference of their distances to it
   and by no more than the sum. Only pairs that this leaves open are compared.

Before whole sets are compared, short parity maps rule out pairs that differ too much.

So a group of near copies costs a comparison for each member and not for each pair, and no link
between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.components import connected_components
from dropmart.llm.staging import stage
from dropmart.llm.wordhash import SPACED, hash_grams, hash_words, mix, text_slices

#: Shingles are counted in 2 ** SLOT_BITS slots; the order of the slots is what ranks shingles.
SLOT_BITS = 18
#: Size of the bit table that picks the documents whose sets are compared.
FILTER_BITS = 22

#: Bits of a set's parity map, at least: each shingle flips one. Larger sets have at least half as many bits as shingles.
PARITY_BITS = 512

_SLOT_SHIFT = np.uint64(64 - SLOT_BITS)
_REST = np.uint64((1 << (64 - SLOT_BITS)) - 1)


def _count_slots(shingle: int):
    """Number of shingles in each slot."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                shingles = hash_grams(hash_words(data, offsets, SPACED)[0], shingle)
                counts += np.bincount((shingles >> _SLOT_SHIFT).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["slot", "n"])

    return scan


def _slot_ranks(docs: DataFrame, shingle: int) -> np.ndarray:
    """Rank of each slot by its number of shingles in all documents, fewest first."""
    counts = docs.select("text").mapInArrow(_count_slots(shingle), "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()  # 2 ** SLOT_BITS rows at most
    n = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    n[counts["slot"].to_numpy(dtype=np.int64)] = counts["n"]
    ranks = np.empty(len(n), dtype=np.uint64)
    ranks[np.argsort(n, kind="stable")] = np.arange(len(n), dtype=np.uint64)
    return ranks


def _shingle_sets(texts: pa.Array, ranks: np.ndarray, shingle: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row of each slice and its texts' sets: sorted arrays, rare shingles first."""
    for first, end, data, offsets in text_slices(texts):
        words, begins = hash_words(data, offsets, SPACED)
        ranked = lambda h: (ranks[(h >> _SLOT_SHIFT).astype(np.int64)] << _SLOT_SHIFT) | (h & _REST)
        shingles = ranked(hash_grams(words, shingle))
        sets = []
        for a, b in zip(begins[:-1], begins[1:]):
            if b - a >= shingle:
                sets.append(np.unique(shingles[a:b - shingle + 1]))
            else:
                sets.append(ranked(mix(hash_grams(words[a:b], int(b - a)) + np.uint64(b - a))) if b > a else words[:0])
        yield first, sets


def _identity(shingles: np.ndarray) -> np.uint64:
    return mix(shingles).sum(dtype=np.uint64)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Parity map: two sets differ in at least as many shingles as their maps differ in bits.

    Its length is a power of two, so the halves of a map give the map of half the length.
    """
    bits = max(PARITY_BITS, 1 << (len(shingles) // 2).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(bool)).view(np.int64)


def _index_sets(ranks: np.ndarray, shingle: int, least: Fraction):
    """Size, identity and first shingles of each document's set; a similar set has one of them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column("text"), ranks, shingle):
                same_rows = [batch.column(name).slice(first, len(sets)) for name in ("doc_key", "id")]
                sizes = np.array([len(x) for x in sets], dtype=np.int64)
                keys = np.array([_identity(x) for x in sets], dtype=np.uint64).view(np.int64)
                heads = [x[:len(x) - ceil(least * len(x)) + 1] for x in sets]
                splits = np.concatenate([[0], np.cumsum([len(x) for x in heads])]).astype(np.int32)
                heads = pa.ListArray.from_arrays(pa.array(splits), pa.array(np.concatenate(heads).view(np.int64)))
                maps = [_parity(x) for x in sets]
                splits = np.concatenate([[0], np.cumsum([len(x) for x in maps])]).astype(np.int32)
                parity = pa.ListArray.from_arrays(pa.array(splits), pa.array(np.concatenate(maps)))
                yield pa.RecordBatch.from_arrays([*same_rows, pa.array(sizes), pa.array(keys), heads, parity], ["doc_key", "id", "n", "set_key", "head", "parity"])

    return scan


def _whole_sets(ranks: np.ndarray, shingle: int, wanted: np.ndarray):
    """Whole sets of the documents that may be wanted."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("doc_key").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            batch = batch.filter(pa.array(wanted[slots.astype(np.int64)]))
            for first, sets in _shingle_sets(batch.column("text"), ranks, shingle):
                keys = np.array([_identity(x) for x in sets], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([x.tobytes() for x in sets], type=pa.binary())], ["set_key", "shingles"])

    return scan


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles that only one set of the pair has."""
    for batch in batches:
        found = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = np.frombuffer(x.as_buffer(), dtype=np.uint64), np.frombuffer(y.as_buffer(), dtype=np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            found.append(len(both) - 2 * int(np.count_nonzero(both[1:] == both[:-1])))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("both"), pa.array(found, type=pa.int64())], ["a", "b", "both", "difference"])


def _allowed(difference: str, least: Fraction) -> str:
    """Condition that two sets of ``both`` shingles together are similar if ``difference`` are in one only."""
    p, q = least.as_integer_ratio()
    return f"({q + p} * {difference} <= {q - p} * both)"


def _flipped(a: str, b: str) -> Column:
    """Number of bits in which two parity maps differ; 0 if one is over twice as long, which rules nothing out."""
    differing = lambda x, y: F.aggregate(F.zip_with(x, y, lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0), lambda total, n: total + n)

    def halved(x: str) -> Column:
        half = (F.size(x) / 2).cast("int")
        return F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda v, w: v.bitwiseXOR(w))

    return (F.when(F.size(a) == F.size(b), differing(a, b)).when(F.size(a) == 2 * F.size(b), differing(halved(a), b))
            .when(2 * F.size(a) == F.size(b), differing(a, halved(b))).otherwise(0))


def _compare(pairs: DataFrame, sets: DataFrame, docs: DataFrame, ranks: np.ndarray, shingle: int, least: Fraction) -> DataFrame:
    """Those pairs (a, b) of set keys whose parity maps allow a link: exact difference and ``both`` sizes."""
    side = lambda key, x: sets.select(F.col("set_key").alias(key), F.col("n").alias("n_" + x), F.col("parity").alias("parity_" + x), F.col("doc_key").alias("doc_" + x))
    pairs = pairs.join(side("a", "a"), "a").join(side("b", "b"), "b").withColumns({"both": F.col("n_a") + F.col("n_b"), "flipped": _flipped("parity_a", "parity_b")}).filter(_allowed("flipped", least))
    pairs = stage(pairs.select("a", "b", "both", "doc_a", "doc_b"), "possible-pairs")
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    slots = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc")).select(F.shiftrightunsigned("doc", 64 - FILTER_BITS).cast("int").alias("slot")).distinct()  # no more than the table has entries
    wanted[slots.toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    # Not stored: the shuffle that drops repeated sets also serves both joins.
    whole = docs.select("doc_key", "text").mapInArrow(_whole_sets(ranks, shingle, wanted), "set_key bigint, shingles binary").groupBy("set_key").agg(F.first("shingles").alias("shingles"))
    shingles = lambda key, name: whole.select(F.col("set_key").alias(key), F.col("shingles").alias(name))
    found = pairs.select("a", "b", "both").join(shingles("a", "x"), "a").join(shingles("b", "y"), "b").select("a", "b", "both", "x", "y")
    return stage(found.mapInArrow(_differences, "a bigint, b bigint, both bigint, difference bigint"), "compared-pairs")


def _may_link(least: Fraction, left: str, n: str, other_left: str, other_n: str) -> Column:
    """Whether the shingles from a common one on are enough for similar sets."""
    p, q = least.as_integer_ratio()
    return F.expr(f"{q + p} * least({left}, {other_left}) >= {p} * ({n} + {other_n})")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, similarity: float = 0.9) -> DataFrame:
    """For each document row: doc_key, its key, ``n`` (set size) and ``component``.

    Documents link when shared shingles >= ``similarity`` * all shingles of both, and a component
    holds all that links reach; it is null where the text has no words (null and empty texts), which
    links with nothing. Shingles are ``shingle`` words, ASCII case ignored; a shorter text is one
    shingle. Repeated rows and equal texts share a component. ``doc_key`` is a hash of key and text.
    ``similarity`` lies between 0 and 1 and is taken to three digits.
    """
    least = Fraction(round(1000 * similarity), 1000)
    if shingle < 1 or not 0 < least < 1:
        raise ValueError("shingle must be at least 1 and similarity between 0 and 1")
    p, q = least.as_integer_ratio()
    docs = docs.select(F.xxhash64(key, text).alias("doc_key"), F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    ranks = _slot_ranks(docs, shingle)
    rows = stage(docs.mapInArrow(_index_sets(ranks, shingle, least), f"doc_key bigint, id {docs.schema['id'].dataType.simpleString()}, n bigint, set_key bigint, head array<bigint>, parity array<bigint>"), "shingle-heads")
    sets = stage(rows.filter("n > 0").groupBy("set_key").agg(F.min("doc_key").alias("doc_key"), F.first("n").alias("n"), F.first("head").alias("head"), F.first("parity").alias("parity")), "distinct-sets")

    # Most shingles are in one set only. left: shingles from this one on.
    heads = sets.select("set_key", "n", F.posexplode("head").alias("at", "shingle"))
    shared = heads.groupBy("shingle").agg(F.count("*").alias("members")).filter("members > 1").select("shingle")
    lists = stage(heads.join(shared, "shingle").withColumn("left", F.col("n") - F.col("at")), "shingle-lists")
    size_class = F.floor(F.log("n") / F.log(F.lit(q / p)))
    by_size = lists.withColumn("size_class", size_class)
    centres = (by_size.groupBy("shingle", "size_class").agg(F.min(F.struct("at", "set_key", "n", "left")).alias("c"), F.count("*").alias("members"))
               .filter("members > 1").select("shingle", "size_class", "c.*"))
    centres = centres.toDF("shingle", "size_class", "c_at", "b", "c_n", "c_left")
    pairs = (by_size.join(centres, ["shingle", "size_class"]).filter(F.col("set_key") != F.col("b")).filter(_may_link(least, "left", "n", "c_left", "c_n"))
             .select(F.col("set_key").alias("a"), "b").distinct())
    compared = _compare(stage(pairs, "centre-pairs"), sets, docs, ranks, shingle, least)
    linked = _allowed("difference", least)
    links = stage(compared.filter(linked).select("a", "b"), "centre-links")

    found = connected_components(links)
    placed = stage(lists.join(found, F.col("set_key") == F.col("node"), "left").select("shingle", "set_key", "n", "left", F.coalesce("component", "set_key").alias("component")), "placed-lists")
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("shingle")
    lists = stage(placed.join(mixed, "shingle"), "mixed-lists")
    blocks = lists.groupBy("shingle", "component").agg(F.max("left").alias("left"), F.min("n").alias("least"), F.max("n").alias("most"))
    other = blocks.toDF("shingle", "component_b", "left_b", "least_b", "most_b")
    near = (F.col("component") < F.col("component_b")) & F.expr(f"{q} * most >= {p} * least_b AND {q} * most_b >= {p} * least")
    open_blocks = blocks.join(other, "shingle").filter(near & _may_link(least, "left", "least", "left_b", "least_b")).select("shingle", "component", "component_b")
    side = lambda x: lists.select("shingle", F.col("component").alias("component" + x), F.col("set_key").alias("b" if x else "a"), F.col("n").alias("n" + x), F.col("left").alias("left" + x))
    pairs = (open_blocks.join(side(""), ["shingle", "component"]).join(side("_b"), ["shingle", "component_b"])
             .filter(_may_link(least, "left", "n", "left_b", "n_b")).select("a", "b", (F.col("n") + F.col("n_b")).alias("both")).distinct())
    pairs = stage(pairs, "open-pairs")

    known = compared.select("a", "b", "difference").union(compared.select("b", "b", F.lit(0).cast("long")).distinct())
    known_a, known_b = known.toDF("a", "centre", "to_a"), known.toDF("b", "centre", "to_b")
    bounds = (pairs.join(known_a, "a").join(known_b, ["b", "centre"]).groupBy("a", "b")
              .agg(F.max(F.abs(F.col("to_a") - F.col("to_b"))).alias("least"), F.min(F.col("to_a") + F.col("to_b")).alias("most")))
    bounded = stage(pairs.join(bounds, ["a", "b"], "left"), "bounded-pairs")
    unsure = bounded.filter(f"least IS NULL OR ({_allowed('least', least)} AND NOT {_allowed('most', least)})").select("a", "b")
    more = _compare(unsure, sets, docs, ranks, shingle, least).filter(linked).select("a", "b")
    links = links.union(bounded.filter(_allowed("most", least)).select("a", "b")).union(more)

    found = stage(connected_components(links), "components")
    return rows.join(found, F.col("set_key") == F.col("node"), "left").select(
        "doc_key", F.col("id").alias(key), "n", F.when(F.col("n") > 0, F.coalesce("component", "set_key")).alias("component"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, similarity: float = 0.9) -> DataFrame:
    """The documents without near copies: of each component the row with the smallest key stays.

    Documents without words all stay. Of repeated rows one stays. ``shingle`` and ``similarity`` are
    those of ``similar_groups``.
    """
    groups = stage(similar_groups(docs, key, text, shingle, similarity).filter("component IS NOT NULL"), "similar-groups")
    chosen = groups.groupBy("component").agg(F.min(F.struct(F.col(key).isNull(), key, "doc_key"))["doc_key"].alias("chosen"))
    counted = groups.groupBy("component", "doc_key").agg(F.count("*").alias("rows")).join(chosen, "component")
    gone = stage(counted.filter("doc_key != chosen OR rows > 1").select(F.col("doc_key").alias("_key"), (F.col("doc_key") == F.col("chosen")).alias("_repeated")), "near-copies")
    hashed = docs.withColumn("_doc", F.xxhash64(key, text))
    single = hashed.join(gone, F.col("_doc") == F.col("_key"), "left_anti")
    repeated = hashed.join(gone.filter("_repeated"), F.col("_doc") == F.col("_key"), "left_semi").dropDuplicates(["_doc"])
    return single.union(repeated).drop("_doc")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy component of every document: the smallest doc_id that links of 90 % reach."""
    groups = stage(similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=3, similarity=0.9), "similar-groups")
    least = groups.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least"))
    return groups.join(least, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
