"""Quality scores of texts by a factorisation machine.

A text is described by its words (hashed), its structure (how much of it is capitals, symbols,
repeated words and lines and so on) and numeric columns that come with it. Besides a weight,
each feature has a short vector, and the product of two features' vectors says what their
meeting in one text adds. All pairs are added up in linear time, since twice the sum over pairs
is the square of the sum less the sum of squares.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import folded_words

WORD_SLOTS = 1 << 13

#: Bytes whose shares of a text are features of their own.
MARKS = b"#*$%&|<>!?.,;:{}[]()\"'-_/\\=+~^@"

_CAPITALS, _SMALL, _DIGITS = (range(65, 91), range(97, 123), range(48, 58))

#: Features of the text's structure: the marks' shares and those of structure() below.
STRUCTURE = len(MARKS) + 9


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Shares of marks, capitals, digits and repeats, and typical lengths, each around 0 to 1."""
    size = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    capitals, small = counts[_CAPITALS].sum(), counts[_SMALL].sum()
    return [
        *(10 * counts[list(MARKS)] / size).tolist(),
        capitals / max(1, capitals + small),
        counts[_DIGITS].sum() / size,
        counts[10] / size * 10,
        counts[128:].sum() / size,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        1 - len(set(words)) / n_words,
        1 - len(set(lines)) / n_lines,
        min(2.0, sum(map(len, words)) / n_words / 10),
        math.log1p(len(words)) / 10]


def text_features(text: str | None, numbers: Sequence[float | None]
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the features that are not zero, and their values.

    Hashed words have the square roots of their shares, so they form a vector of length 1
    however long the text is.
    """
    data = (text or "").encode("utf-8", "replace")
    words = folded_words(data)
    found = Counter(words)
    slots = np.fromiter(map(crc32, found), np.int64, len(found)) % WORD_SLOTS
    shares = np.bincount(slots, list(found.values()), WORD_SLOTS) / max(1, len(words))
    other = structure(data, words)
    for number in numbers:
        known = number is not None and math.isfinite(number)
        other += [math.copysign(math.log1p(abs(number)), number) / 10 if known else 0.0,
                  0.0 if known else 1.0]
    values = np.concatenate((np.sqrt(shares), other))
    place = np.flatnonzero(values)
    return place, values[place]


@dataclass
class FactorisationMachine:
    intercept: float
    weights: np.ndarray
    #: One row for each feature.
    factors: np.ndarray

    def probability(self, place: np.ndarray, values: np.ndarray) -> float:
        """Chance of label 1 for a text with these features."""
        together = values @ self.factors[place]
        alone = values ** 2 @ self.factors[place] ** 2
        total = self.intercept + values @ self.weights[place] + (together ** 2 - alone).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _numbers(numeric: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in numeric]).cast("array<double>")


def _train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int,
           factors: int, epochs: int) -> FactorisationMachine:
    """Least log loss over the rows, both labels counting alike, by Adam in small batches."""
    rng = np.random.default_rng(42)
    # First the linear weights, then the factors.
    table = np.concatenate((np.zeros((size, 1)), rng.normal(0, 0.05, (size, factors))), axis=1)
    step, spread = np.zeros_like(table), np.zeros_like(table)
    shares = np.bincount(labels, minlength=2) / len(labels)
    importance = 0.5 / shares[labels]
    intercept, updates = 0.0, 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(rows)), -(-len(rows) // 128)):
            values = np.zeros((len(some), size))
            for i, row in enumerate(some):
                values[i, rows[row][0]] = rows[row][1]
            weights, pairs = table[:, 0], table[:, 1:]
            together, squares = values @ pairs, values ** 2
            total = intercept + values @ weights + (
                together ** 2 - squares @ pairs ** 2).sum(axis=1) / 2
            off = importance[some] * (1 / (1 + np.exp(-total.clip(-50, 50))) - labels[some])
            slope = np.concatenate((
                (values.T @ off)[:, None],
                values.T @ (off[:, None] * together) - pairs * (squares.T @ off)[:, None]),
                axis=1) / len(some) + 1e-5 * table
            updates += 1
            step = 0.9 * step + 0.1 * slope
            spread = 0.999 * spread + 0.001 * slope ** 2
            table -= 0.02 * (step / (1 - 0.9 ** updates)) / (
                np.sqrt(spread / (1 - 0.999 ** updates)) + 1e-8)
            intercept -= 0.02 * off.mean()
    return FactorisationMachine(intercept, table[:, 0].copy(), table[:, 1:].copy())


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                text: str = "text", numeric: Sequence[str] = ("n_chars",), per_label: int = 3000,
                factors: int = 4, epochs: int = 20) -> FactorisationMachine:
    """Learn from about per_label whole texts with label 0 and as many with label 1.

    Only their features reach the driver, at most WORD_SLOTS numbers for each text. Labels other
    than 0 and 1 and those of unknown documents are left out. If one label is missing
    altogether, every text gets the same score, which follows from the counts.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).distinct()
    counts = dict(known.groupBy("_label").count().collect())
    chance = F.when(F.col("_label") == 1, per_label / max(1, counts.get(1, 0))).otherwise(
        per_label / max(1, counts.get(0, 0)))
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) < chance * (1 << 20))

    @F.arrow_udf("struct<place:array<int>,value:array<double>>")
    def features(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        found = [text_features(value.as_py(), given.as_py())
                 for value, given in zip(texts, numbers)]
        return pa.array([{"place": place, "value": value} for place, value in found],
                        pa.struct([("place", pa.list_(pa.int32())),
                                   ("value", pa.list_(pa.float64()))]))

    # The chosen labels are bounded by per_label, so they can go to every task.
    sample = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        "_key", "_label", features(F.col(text), _numbers(numeric)).alias("f")).select(
        "_key", "_label", "f.*").toArrow().sort_by([("_key", "ascending"), ("_label", "ascending")])
    found = sample["_label"].to_numpy().astype(int)
    size = WORD_SLOTS + STRUCTURE + 2 * len(numeric)
    if len(set(found)) < 2:
        share = (counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)
        return FactorisationMachine(math.log(share), np.zeros(size), np.zeros((size, factors)))
    rows = [(place.values.to_numpy(), value.values.to_numpy())
            for place, value in zip(sample["place"], sample["value"])]
    return _train(rows, found, size, factors, epochs)


def with_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text",
                 numeric: Sequence[str] = ("n_chars",)) -> DataFrame:
    """Add column quality, the chance of label 1 from 0 to 1; one of that name is replaced.

    Null texts count as empty ones, which get a score too. Null or non-finite numbers have a
    feature of their own.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([sent.value.probability(*text_features(value.as_py(), given.as_py()))
                         for value, given in zip(texts, numbers)], pa.float64())

    return docs.withColumn("quality", score(F.col(text), _numbers(numeric)))
