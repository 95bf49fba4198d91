"""Quality rules whose cut-offs carry a guarantee: few good documents are rejected.

Each rule measures one kind of junk. Documents with a quality label are the holdout. For every
stratum (language) and rule, only cut-offs are open for which an exact binomial bound says,
with the wanted confidence, that at most the allowed share of good documents lies beyond them. The allowed share is split over the rules and the error probability over all rules
and strata (Bonferroni), so the guarantee holds for all of them together.

Everything is made of DataFrame functions: words are handled as arrays within a row, and the
only shuffles are small counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.staging import stage

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Junk measures: name and SQL over the counts of ``text_counts``. Larger is worse.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "long_words": "try_divide(word_chars, 50 * n_words)",
}
#: What ``text_counts`` adds.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
#: Cut-offs are multiples of one STEPS-th; measures are capped at 1 (the highest step).
STEPS = 1000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once for the row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text."""

    def covered(starts: Column) -> Column:
        n = F.size(starts)
        gaps = F.transform(starts, lambda s, i: F.when(i + 1 < n, F.least(F.lit(3), F.get(starts, i + 1) - s)).otherwise(3))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def again(windows: Column) -> Column:
        same = lambda i, j: F.get(windows, i)["h"] == F.get(windows, j)["h"]
        hits = F.filter(windows, lambda w, i: F.coalesce(same(i, i + 1), F.lit(False)) | F.coalesce(same(i, i - 1), F.lit(False)))
        return _let(F.sort_array(F.transform(hits, lambda w: w["i"])), covered)

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.sort_array(F.transform(starts, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(windows(words), again))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use, over the whole text. A null text has no words.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines and n_capitals
    (all bigint); columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))

    def counts(words: Column) -> Column:
        return F.struct(F.when(F.length(trimmed) == 0, 0).otherwise(F.size(words)).alias("n"), _repeated_words(words).alias("repeated"))

    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    kept = F.length(F.translate(body, SPACES, ""))
    found = docs.withColumns({
        "_words": _let(F.split(trimmed, SPACE + "+"), counts),
        "_lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
    })
    return found.withColumns({
        "n_words": F.col("_words.n").cast("long"),
        "word_chars": kept.cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.col("_lines.n") - F.col("_lines.distinct")).cast("long"),
        "n_repeat_words": F.col("_words.repeated").cast("long"),
        "n_lines": F.col("_lines.n").cast("long"),
        "n_capitals": (F.length(body) - F.length(F.translate(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long"),
    }).drop("_words", "_lines")


def base_failed() -> Column:
    """Too short (under 50 words), or more than half of the words repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _measures() -> Column:
    """Map from rule to its measure in steps, rounded up."""
    steps = lambda sql: F.least(F.lit(STEPS), F.ceil(F.coalesce(F.expr(sql), F.lit(0)) * STEPS)).cast("int")
    return F.array(*[F.struct(F.lit(name).alias("rule"), steps(sql).alias("step")) for name, sql in RULES.items()])


def _allowed_rejections(n: Column, share: float, log_error: Column) -> Column:
    """Largest k with P(Binomial(n, share) <= k) <= exp(log_error), or -1.

    The terms are added in logarithms from k = 0 on, so they don't underflow.
    """
    odds = F.lit(share / (1 - share))
    zero = F.struct((n * F.log1p(F.lit(-share))).alias("term"), (n * F.log1p(F.lit(-share))).alias("total"), F.lit(-1).cast("long").alias("k"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((n - k) / (k + 1) * odds)
        ok = state["total"] <= log_error
        total = F.greatest(state["total"], term) + F.log1p(F.exp(-F.abs(state["total"] - term)))
        return F.struct(F.when(ok, term).otherwise(state["term"]).alias("term"), F.when(ok, total).otherwise(state["total"]).alias("total"), F.when(ok, k).otherwise(state["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * F.lit(share))), zero, step, lambda state: state["k"])


def select_cutoffs(holdout: DataFrame, stratum: str, max_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """Cut-offs (stratum, rule, cutoff in steps) from labelled documents with ``text_counts``.

    With probability 1 - error, in every stratum at most ``max_rejected`` of the good documents
    lie beyond any cut-off. Among the cut-offs for which this is shown, the one is taken that
    parts junk (quality 0) from good documents best, a good document weighing ten times its share.
    A stratum with too few good documents to show anything gets no cut-off.
    """
    levels = (holdout.select(F.col(stratum).alias("stratum"), "quality", F.explode(_measures()).alias("m"))
              .groupBy("stratum", "m.rule", "m.step")
              .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("junk")))
    levels = stage(levels, "rule-levels")
    tests = levels.select("stratum", "rule").distinct().agg(F.greatest(F.count("*"), F.lit(1)).alias("n_tests"))
    bounds = levels.groupBy("stratum", "rule").agg(F.sum("good").alias("n_good"), F.sum("junk").alias("n_junk"))
    bounds = bounds.crossJoin(F.broadcast(tests)).select(  # tests is one row
        F.col("stratum").alias("s"), F.col("rule").alias("r"), "n_good", "n_junk",
        _allowed_rejections(F.col("n_good"), max_rejected / len(RULES), F.log(F.lit(error) / F.col("n_tests"))).alias("allowed"))
    worse = "OVER (PARTITION BY stratum, rule ORDER BY step DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    beyond = levels.selectExpr("stratum", "rule", "step", f"coalesce(sum(good) {worse}, 0) AS good", f"coalesce(sum(junk) {worse}, 0) AS junk")
    gain = F.expr("coalesce(try_divide(junk, n_junk), 0) - 10 * coalesce(try_divide(good, n_good), 0)")
    return (beyond.join(bounds, F.col("stratum").eqNullSafe(F.col("s")) & (F.col("rule") == F.col("r")))
            .filter("good <= allowed").groupBy("stratum", "rule").agg(F.max_by("step", F.struct(gain, "step")).alias("cutoff")))


def judge(counted: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang",
          max_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to documents with their ``text_counts``.

    ``counted`` is read twice, so store it first. ``labels`` has the key and ``quality`` (1 good,
    0 junk; the lowest counts if a key is repeated). Labelled documents that fail the base rules
    are no holdout, since no cut-off decides them.
    Null and empty texts have no words and fail the base rules. A null stratum is a stratum of its
    own. Repeated rows are judged alike. Where no cut-off could be selected, as with no labels,
    ``kept`` follows the base rules alone.
    """
    checked = counted.withColumn("base_failed", base_failed())
    known = labels.groupBy(F.col(key).alias("_key")).agg(F.min("quality").alias("quality"))
    holdout = checked.filter("not base_failed").select(F.col(key).alias("_doc"), stratum, *COUNTS).join(known, F.col("_doc") == F.col("_key"))
    cutoffs = select_cutoffs(holdout, stratum, max_rejected, error).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    cutoffs = stage(cutoffs.withColumnRenamed("stratum", "_stratum"), "rule-cutoffs")
    failed = F.transform(F.filter(_measures(), lambda m: m["step"] > F.col("_cutoffs")[m["rule"]]), lambda m: m["rule"])
    return (checked.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn("failed_rules", F.coalesce(failed, F.array().cast("array<string>")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("_stratum", "_cutoffs"))


def good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """The documents that the rules keep, unchanged."""
    counted = stage(text_counts(docs.select(F.struct("*").alias("_row"), F.col(key).alias("_id"), F.col(text).alias("_text"), F.col(stratum).alias("_lang")), "_text").drop("_text"), "counted")
    labels = labels.withColumnRenamed(key, "_id")
    return judge(counted, labels, "_id", "_lang").filter("kept").select("_row.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    counted = stage(text_counts(docs).drop("text"), "text-counts")
    return judge(counted, spark.read.parquet(f"{tables_dir}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
