"""Mix documents to target domain weights when each document belongs to several domains a little.

A logistic regression, fitted to a bounded sample of labelled documents, gives every document a
probability for each domain. Projected gradient steps then find a nonnegative rate for each document,
so that the expected tokens of each domain come as near to its share as they can. A step sends only
the domains' totals to the driver, and the tasks rebuild the rates from the steps made so far.
"""

from __future__ import annotations

import warnings
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.staging import stage
from dropmart.llm.wordhash import ALPHANUMERIC, SPACED, distinct, hash_words, text_slices

#: Labelled documents that the classifier is trained and calibrated on, at most.
SAMPLE_ROWS = 20_000
#: Words are counted in 2 ** SLOT_BITS slots.
SLOT_BITS = 16
#: Passes over the sample that fit the classifier.
PASSES = 200
MAX_STEPS = 60
#: Stop when no domain's tokens are off by more than this share of its own target.
TOLERANCE = 1e-3


def _shape(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Slots for what a text looks like: its shares of symbols, capitals and different words, in eighths."""
    size, text = np.maximum(1, np.diff(offsets)), np.arange(len(lengths))
    kinds = np.zeros((2, len(data) + 1), dtype=np.int64)
    for kind, (a, b) in zip(kinds, ((33, 48), (65, 91))):
        np.cumsum((data >= a) & (data < b), out=kind[1:])
    different = np.bincount(distinct(words) >> SLOT_BITS, minlength=len(lengths)) / np.maximum(1, lengths)
    shares = [*((kind[offsets[1:]] - kind[offsets[:-1]]) / size for kind in kinds), different]
    for i, share in enumerate(shares):
        yield (text << SLOT_BITS) | (8 * i + np.minimum(7, (8 * share).astype(np.int64)))


def _features(texts: pa.Array, telling: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, words of each text, and the distinct pairs of text and slot (only ``telling`` ones) in each slice."""
    for first, end, data, offsets in text_slices(texts):
        seen = []
        for salt, word_bytes in enumerate((SPACED, ALPHANUMERIC)):  # with and without the marks around a word
            words, begins = hash_words(data, offsets, word_bytes)
            text = np.repeat(np.arange(end - first), np.diff(begins))
            seen.append((text << SLOT_BITS) | ((words >> np.uint64(64 - SLOT_BITS)).astype(np.int64) ^ (salt * 0x5555)))
            if not salt:
                lengths = np.diff(begins)
        seen = [*seen, *_shape(data, offsets, seen[0], lengths)]
        if telling is not None:
            seen = [x[telling[x & ((1 << SLOT_BITS) - 1)]] for x in seen]
        seen = distinct(np.concatenate(seen))
        yield first, lengths, seen >> SLOT_BITS, seen & ((1 << SLOT_BITS) - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        domains = batch.column("domain").to_numpy()
        for first, _, text, slot in _features(batch.column("text")):
            keys, n = np.unique((domains[first + text].astype(np.int64) << SLOT_BITS) | slot, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])


def _scores(texts: pa.Array, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Score of each domain; its last weight is the intercept."""
    for first, lengths, text, slot in _features(texts, (weights[:, :-1] != 0).any(axis=0)):
        yield first, lengths, np.stack([np.bincount(text, weights=w[slot], minlength=len(lengths)) + w[-1] for w in weights], axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _telling(present: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Slots whose share of documents differs clearly (z over 5) between a domain and the rest."""
    rest, others = present.sum(axis=0) - present, (sizes.sum() - sizes)[:, None]
    mean = (present.sum(axis=0) + 1) / (sizes.sum() + 2)
    z = (present / sizes[:, None] - rest / others) / np.sqrt(mean * (1 - mean) * (1 / sizes[:, None] + 1 / others))
    return (np.abs(z) > 5).any(axis=0)


def _fit(text: np.ndarray, slot: np.ndarray, domain: np.ndarray, k: int, slots: int) -> np.ndarray:
    """Multinomial logistic regression on present slots: weights by domain, the last is the intercept."""
    n = len(domain)
    text, slot = np.concatenate([text, np.arange(n)]), np.concatenate([slot, np.full(n, slots)])
    weights = np.zeros((k, slots + 1))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, PASSES + 1):
        scores = np.stack([np.bincount(text, weights=w[slot], minlength=n) for w in weights], axis=1)
        error = _softmax(scores)
        error[np.arange(n), domain] -= 1
        gradient = np.stack([np.bincount(slot, weights=e[text], minlength=slots + 1) for e in error.T]) / n + 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        weights -= 0.1 * mean / (1 - 0.9 ** t) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-8)
    return weights


def train_classifier(docs: DataFrame, labelled: DataFrame, domains: list[str], key: str, text: str) -> np.ndarray:
    """Weights of each domain, fitted to at most SAMPLE_ROWS of ``labelled``."""
    numbers = F.create_map(*[F.lit(x) for i, d in enumerate(domains) for x in (d, i)])
    sample = labelled.select(F.col(key).alias("_key"), numbers[F.col("domain")].alias("domain")).dropna().dropDuplicates(["_key"])
    sample = stage(sample.orderBy(F.xxhash64("_key")).limit(SAMPLE_ROWS), "labelled-sample")
    known = stage(docs.select(F.col(key).alias("_id"), F.col(text).cast("string").alias("text")).join(sample, F.col("_id") == F.col("_key"))
                  .dropDuplicates(["_key"]).select("domain", "text"), "labelled-texts")
    k = len(domains)
    sizes = np.ones(k)
    for row in known.groupBy("domain").count().collect():  # a row for each domain
        sizes[row["domain"]] += row["count"]
    counted = known.mapInArrow(_count_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toPandas()  # k * 2 ** SLOT_BITS rows at most
    present = np.zeros((k, 1 << SLOT_BITS))
    present.reshape(-1)[counted["key"].to_numpy(dtype=np.int64)] = counted["n"]
    telling = _telling(present, sizes)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, lengths, text, slot in _features(batch.column("text"), telling):
                splits = np.searchsorted(text, np.arange(len(lengths) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("domain").slice(first, len(lengths)), pa.ListArray.from_arrays(pa.array(splits), pa.array(slot.astype(np.int32)))], ["domain", "slots"])

    rows = known.mapInArrow(told, "domain int, slots array<int>").toPandas()  # SAMPLE_ROWS at most
    weights = np.zeros((k, (1 << SLOT_BITS) + 1))
    if len(rows):
        numbered = np.cumsum(telling) - 1
        slots = np.concatenate([np.asarray(x, dtype=np.int64) for x in rows["slots"]])
        texts = np.repeat(np.arange(len(rows)), [len(x) for x in rows["slots"]])
        weights[:, np.append(telling, True)] = _fit(texts, numbered[slots], rows["domain"].to_numpy(dtype=np.int64), k, int(telling.sum()))
    return weights


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_key, key, ``tokens`` and ``posterior`` (a probability for each of ``domains``)."""
    weights = train_classifier(docs, labelled, domains, key, text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, lengths, scores in _scores(batch.column("text"), weights):
                p = _softmax(scores)
                same_rows = [batch.column(name).slice(first, len(lengths)) for name in ("doc_key", "id")]
                splits = pa.array(np.arange(0, p.size + 1, p.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays([*same_rows, pa.array(lengths.astype(np.int64)), pa.ListArray.from_arrays(splits, pa.array(p.reshape(-1)))],
                                                 ["doc_key", "id", "tokens", "posterior"])

    rows = docs.select(F.xxhash64(key, text).alias("doc_key"), F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(predict, f"doc_key bigint, id {docs.schema[key].dataType.simpleString()}, tokens bigint, posterior array<double>").withColumnRenamed("id", key)


def _rates(p: np.ndarray, steps: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """Rates of documents after all steps, each followed by the way back into the allowed range.

    A step moves each domain's documents up or down; ``most`` is the highest rate of a domain's own.
    """
    highest = most[p.argmax(axis=1)]
    rate = np.minimum(1.0, highest)
    for step in steps:
        rate = np.clip(rate + p @ step, 0.0, highest)
    return rate


def _matrix(batch: pa.RecordBatch, k: int) -> np.ndarray:
    return batch.column("posterior").flatten().to_numpy().reshape(-1, k)


def fit_rates(posteriors: DataFrame, targets: np.ndarray, most: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Steps to the rates whose expected tokens come nearest to ``targets``, and the tokens that they give.

    Projected gradient descent on the squared error, over the rates of all documents at once. They
    follow from the few steps made, so none are stored. The error is measured in units that each
    domain can be moved by, so small domains move as fast as large ones. ``most`` is the highest rate
    of each domain's documents. Where it is finite, the target is a limit and the domain is never
    pulled up; where it is 0, its documents go.
    """
    k = len(targets)
    limited, left_out = np.isfinite(most), most == 0

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Domains' tokens, and how they change when the documents move that are not at the end of their range."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(k + k * k)
            for batch in batches:
                p, n = _matrix(batch, k), batch.column("tokens").to_numpy()
                rate = _rates(p, steps, most)
                free = n * (rate > 0) * ((rate < most[p.argmax(axis=1)]) | (not steps))
                total += np.concatenate([(rate * n) @ p, ((p * free[:, None]).T @ p).reshape(-1)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "x"])

        found = np.zeros(k + k * k)
        for row in posteriors.select("tokens", "posterior").mapInArrow(sums, "i bigint, x double").groupBy("i").agg(F.sum("x").alias("x")).collect():
            found[row["i"]] = row["x"]
        return found[:k], found[k:].reshape(k, k)

    steps, best = [], np.inf
    for _ in range(MAX_STEPS):
        tokens, matrix = totals(steps)
        error = np.where(left_out | limited & (tokens <= targets), 0.0, targets - tokens)
        size = ((error / np.maximum(1, targets)) ** 2).sum()
        if size > best:  # too far
            steps[-1] = steps[-1] / 2
            continue
        if (np.abs(error) <= TOLERANCE * targets).all() or size > 0.999 * best:
            break
        best = size
        steps.append(np.linalg.solve(matrix + max(1e-9, 1e-6 * np.trace(matrix)) * np.eye(k), error))
    return steps, tokens


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], total: float | None = None, key: str = "doc_id", text: str = "text", at_most: Collection[str] = ()) -> DataFrame:
    """doc_key, key, tokens, posterior, ``rate`` and ``copies`` of every document row.

    ``labelled`` has the key and ``domain``, ``weights`` the wanted share of each domain. ``total``
    is the wanted number of tokens; without it, the most wanted domain is used 1.02 times, so that
    its documents all stay. Documents whose likeliest domain has a weight of 0 are left out. The weights
    of the domains ``at_most`` are limits: their documents are never repeated. ``copies`` is the rate rounded up or down at random, by a hash of the
    document. Null and empty texts have no tokens and a posterior of their own kind. With no labels all
    domains are equally likely. Repeated rows have equal rates. Where no rates meet the targets, as with a
    domain without documents, the nearest are taken, and a warning says how many tokens each domain gets.
    """
    domains = list(weights)
    share = np.array([weights[d] for d in domains]) / sum(weights.values())
    posteriors = stage(domain_posteriors(docs, labelled, domains, key, text), "posteriors")
    if total is None:
        top = int(share.argmax())
        total = 1.02 * (posteriors.agg(F.sum(F.col("tokens") * F.col("posterior")[top])).first()[0] or 0.0) / share[top]
    most = np.array([0.0 if not weights[d] else 1.0 if d in at_most else np.inf for d in domains])
    steps, tokens = fit_rates(posteriors, share * total, most)
    k = len(domains)
    off = {d: f"{got:.0f} of {wanted:.0f}" for d, got, wanted, limit in zip(domains, tokens, share * total, most) if limit and (got - wanted > 0.01 * wanted or limit == np.inf and wanted - got > 0.01 * wanted)}
    if off:
        warnings.warn(f"no rates give these domains their tokens: {off}", stacklevel=2)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(_matrix(batch, k), steps, most))], [*batch.schema.names, "rate"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in posteriors.schema)
    chance = F.shiftrightunsigned(F.xxhash64("doc_key", F.lit(7)), 11) / F.lit(float(1 << 53))
    return posteriors.mapInArrow(rate, schema + ", rate double").withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], total: float | None = None, key: str = "doc_id", text: str = "text", at_most: Collection[str] = ()) -> DataFrame:
    """The documents, each as often as ``mixing_rates`` says."""
    rates = mixing_rates(docs, labelled, weights, total, key, text, at_most)
    changed = stage(rates.filter("copies != 1").select(F.col("doc_key").alias("_key"), F.col("copies").alias("_copies")).distinct(), "copies")
    rows = docs.join(changed, F.xxhash64(key, text) == F.col("_key"), "left").withColumn("_copies", F.coalesce("_copies", F.lit(1))).filter("_copies > 0")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[F.col(f"`{c}`") for c in docs.columns])


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: toxic, else junk or good by its quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "good").alias("domain"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate of every document in a mix of 90 % good, 8 % junk and 2 % toxic tokens."""
    labelled = labelled_domains(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    rates = mixing_rates(spark.read.parquet(f"{tables_dir}/documents.parquet"), labelled, {"good": 0.90, "junk": 0.08, "toxic": 0.02})
    return rates.select("doc_id", "tokens", F.col("posterior")[0].alias("p_good"), F.col("posterior")[1].alias("p_junk"), F.col("posterior")[2].alias("p_toxic"), "rate", "copies")
