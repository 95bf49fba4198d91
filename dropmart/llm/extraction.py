"""Main text of web pages as the maximum-scoring run of words and tags.

A word scores 1 and a tag zero or less. The weights are learned from labelled pages, which are those
whose markup tells where the article is. A tag starts with a loss by how often it stands outside
articles; whenever the best run of such a page is not its article, the tags that were wrongly inside
lose and those wrongly outside gain. Names of elements that only ever stand outside articles are
learned too: such elements, and those that are usually named so (menus, adverts, comments), are no
part of the run. One linear scan then finds the best run. On a page that marks its article, words
outside of it lose and tags inside cost nothing; on others the learned weights decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.markup import Token, element_ends, marked_text, text_blocks, tokens, without_asides, words_before

#: Labelled pages that the weights are learned from, at most.
LABELLED_PAGES = 300
PASSES = 5
#: Weight of an opening tag that no labelled page has.
UNSEEN = -1.0
#: First weight of a tag that only stands outside articles.
OUTSIDE = -10.0
#: Elements of a name that must stand outside articles, and none inside or around one, until the name is learned.
LEAST_OUTSIDE = 3
#: Tags that tell where the article is; they label pages and don't score.
LABELS = frozenset(("article", "main"))


def _tag(token: Token) -> str:
    return f"{token[1]} {token[2]}".strip() if token[0] == "open" else f"/{token[1]}"


def _score(token: Token, weights: dict[str, float]) -> float:
    kind, value, _ = token
    if kind == "text":
        return float(len(value.split()))
    if value in LABELS:
        return 0.0
    return weights.get(_tag(token), UNSEEN if kind == "open" else 0.0)


def best_run(page: list[Token], weights: dict[str, float], marked: tuple[int, int] | None = None) -> tuple[int, int]:
    """First and end token of the run with the highest sum; of equal ones the longest.

    ``marked`` are the tokens of the page's article, if it tells them.
    """
    best, run, total, first = 0.0, (0, 0), 0.0, 0
    for i, token in enumerate(page):
        if total < 0 or run == (0, 0) and total <= 0:
            total, first = 0.0, i
        if marked is None:
            total += _score(token, weights)
        elif token[0] == "text":
            total += len(token[1].split()) * (1 if marked[0] <= i < marked[1] else -1)
        if total >= best and total > 0:
            best, run = total, (first, i + 1)
    return run


def _article(page: list[Token]) -> tuple[int, int] | None:
    """Tokens between the tags of the page's only article, if it has one."""
    for name in ("article", "main"):
        starts = [i for i, t in enumerate(page) if t[:2] == ("open", name)]
        ends = [i for i, t in enumerate(page) if t[:2] == ("close", name)]
        if len(starts) == len(ends) == 1 and starts[0] < ends[0]:
            return starts[0] + 1, ends[0]
    return None


def _tags(page: list[Token]) -> Counter[str]:
    return Counter(_tag(t) for t in page if t[0] != "text" and t[1] not in LABELS)


def learn_outside_names(pages: list[str]) -> frozenset[str]:
    """Names of elements that labelled pages only have outside their articles, and not around them."""
    outside, inside = Counter(), Counter()
    for page in map(tokens, pages):
        if span := _article(page):
            ends = element_ends(page)
            for i, (kind, _, names) in enumerate(page):
                if kind == "open" and names:
                    beside = i >= span[1] or ends.get(i, i) < span[0] - 1
                    (outside if beside else inside).update(set(names.split()))
    return frozenset(name for name, n in outside.items() if n >= LEAST_OUTSIDE and name not in inside)


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Tag weights from labelled pages; pages without a label teach nothing."""
    names = learn_outside_names(pages)
    labelled = [(page, span) for page in (without_asides(tokens(p), names) for p in pages) if (span := _article(page))]
    everywhere, inside = Counter(), Counter()
    for page, (a, b) in labelled:
        everywhere.update(_tags(page))
        inside.update(_tags(page[a:b]))
    weights = {tag: OUTSIDE * (n - inside[tag]) / n for tag, n in everywhere.items()}
    for _ in range(PASSES):
        for page, (a, b) in labelled:
            first, end = best_run(page, weights)
            change = _tags(page[a:b])
            change.subtract(_tags(page[first:end]))
            for tag, n in change.items():
                weights[tag] = min(0.0, weights[tag] + n)
    return weights


def main_text(page: str | None, weights: dict[str, float], outside_names: frozenset[str] = frozenset()) -> str:
    """Blocks of the best run, one a line; what is named as menu, advert or the like is left out."""
    kept = without_asides(tokens(page or ""), outside_names)
    first, end = best_run(kept, weights, marked_text(kept, element_ends(kept), words_before(kept)))
    return "\n".join(text_blocks(kept[first:end]))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every page row with its ``text``; other columns stay, ``html`` and an older ``text`` go.

    Null and empty pages, and pages without words, have an empty text. The whole page is read.
    """
    labelled = pages.filter(F.col(html).rlike("(?i)<(article|main)[ >]")).select(F.xxhash64(html).alias("h"), F.col(html).alias("html"))
    chosen = [r["h"] for r in labelled.select("h").distinct().orderBy("h").limit(LABELLED_PAGES).collect()]
    examples = labelled.filter(F.col("h").isin(chosen)).dropDuplicates(["h"]).orderBy("h").collect()  # as many as were chosen
    examples = [r["html"] for r in examples]
    weights, outside_names = learn_weights(examples), learn_outside_names(examples)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), weights, outside_names) for page in batch.column("_html")], type=pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])

    kept = pages.select(*[c for c in pages.columns if c not in (html, "text")], F.col(html).alias("_html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])
    return kept.mapInArrow(extract, f"{schema}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
