"""The article text of web pages.

Gradient-boosted trees score every block element by the density of its subtree, its marks
(words in tag names and attributes), depth and siblings. A page's elements are then kept or
dropped together: below a dropped element everything is dropped, and dropping part of a kept
element has a price, so one odd paragraph does not fall out of an article.

Pages have no labels to learn from. Elements of a sample of pages are labelled by the nearest
mark around them, and each is learned from twice, once with its marks hidden, so that pages
without telling names are judged by their other features.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.html_tree import FEATURES, MARKS, Page, element_features, parse_page

#: What it costs to drop an element whose parent is kept.
DROP_PRICE = 1.0

#: Elements with less text than this count for less.
TELLING_CHARACTERS = 30

_PAGES_AT_ONCE = 500


@dataclass
class Trees:
    """Boosted trees as arrays; a leaf is its own successor."""
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: list[int]
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """For each row, the log odds that an element belongs to the article."""
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for root in self.roots:
            at = np.full(len(features), root)
            for _ in range(self.depth):
                less = features[rows, self.feature[at]] <= self.threshold[at]
                at = np.where(less, self.below[at], self.above[at])
            total += self.value[at]
        return 2 * total


def _weak_labels(page: Page, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Elements with marked text in them, and whether any of it is in the article."""
    article, marked = np.zeros(len(page.tags)), np.zeros(len(page.tags))
    for element, text, _ in page.blocks:
        article[element] += (features[element, 0] > 0) * len(text)
        marked[element] += abs(features[element, 0]) * len(text)
    for i in range(len(page.tags) - 1, 0, -1):
        article[page.parents[i]] += article[i]
        marked[page.parents[i]] += marked[i]
    elements = np.flatnonzero(marked)
    return elements, article[elements] > 0


def fit_trees(pages: DataFrame, key: str, html: str = "html", sample_pages: int = 500,
              trees: int = 10, depth: int = 4) -> Trees | None:
    """Fit boosted trees on the elements of about sample_pages pages, chosen by their key.

    Returns None if the sample does not have both article and other elements.
    """
    pages = pages.where(F.col(html).isNotNull())
    share = min(1.0, sample_pages / max(1, pages.count()))
    sample = pages.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))

    @F.arrow_udf("array<struct<features:array<double>,label:double>>")
    def examples(values: pa.Array) -> pa.Array:
        found = []
        for value in values:
            page = parse_page(value.as_py())
            features = element_features(page)
            elements, labels = _weak_labels(page, features)
            shown = features[elements]
            hidden = shown.copy()
            hidden[:, :MARKS] = 0
            found.append([{"features": row, "label": float(label)} for rows in (shown, hidden)
                          for row, label in zip(rows.tolist(), labels)])
        return pa.array(found, pa.list_(pa.struct(
            [("features", pa.list_(pa.float64())), ("label", pa.float64())])))

    rows = sample.select(F.explode(examples(html)).alias("e")).select(
        array_to_vector("e.features").alias("features"), "e.label").cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return _as_arrays(GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(rows), depth)
    finally:
        rows.unpersist()


def _as_arrays(model, depth: int) -> Trees:
    nodes: list[list[float]] = []

    def add(node, weight: float) -> int:
        place = len(nodes)
        nodes.append([0, 0.0, place, place, weight * node.prediction()])
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            nodes[place][:4] = [split.featureIndex(), split.threshold(),
                                add(node.leftChild(), weight), add(node.rightChild(), weight)]
        return place

    roots = [add(tree._call_java("rootNode"), weight)
             for tree, weight in zip(model.trees, model.treeWeights)]
    feature, threshold, below, above, value = zip(*nodes)
    return Trees(np.array(feature), np.array(threshold), np.array(below), np.array(above),
                 np.array(value), roots, depth)


def kept_elements(parents: list[int], scores: np.ndarray, price: float = DROP_PRICE) -> list[bool]:
    """The best consistent choice: nothing below a dropped element is kept."""
    keep, drop = scores.tolist(), [0.0] * len(parents)
    for i in range(len(parents) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i] - price)
    kept = [True] * len(parents)
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and keep[i] >= drop[i] - price
    return kept


def article_texts(pages: list[Page], trees: Trees | None) -> list[str]:
    """The kept blocks of each page, joined by spaces. Without trees, marks alone decide."""
    features = [element_features(page) for page in pages]
    every = np.concatenate(features)
    scores = trees.log_odds(every) if trees else np.where(every[:, 0] < 0, -9.0, 1.0)
    # A word or two say little about an element, unless a mark does.
    characters = np.expm1(every[:, FEATURES.index("text")])
    scores *= np.where(every[:, 0] < 0, 1.0, np.minimum(1.0, characters / TELLING_CHARACTERS))
    texts, at = [], 0
    for page in pages:
        kept = kept_elements(page.parents, scores[at:at + len(page.tags)])
        at += len(page.tags)
        texts.append(" ".join(text for element, text, _ in page.blocks if kept[element]))
    return texts


def with_main_text(pages: DataFrame, trees: Trees | None, html: str = "html") -> DataFrame:
    """Add columns main_text (never null) and n_chars, its length in characters.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined in page order by one space. Null and empty pages have an empty text.
    Columns of the pages with one of the new names are replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("string")
    def main_text(values: pa.Array) -> pa.Array:
        texts: list[str] = []
        for begin in range(0, len(values), _PAGES_AT_ONCE):
            part = values[begin:begin + _PAGES_AT_ONCE].to_pylist()
            texts += article_texts([parse_page(html or "") for html in part], sent.value)
        return pa.array(texts, pa.string())

    found = f"_{uuid.uuid4().hex}"
    return pages.withColumn(found, main_text(F.col(html))).withColumns({
        "main_text": F.col(found), "n_chars": F.length(found).cast("long")}).drop(found)
