"""Quality scores: held-out accuracy, and pairs of features against adding them up one by one."""

import itertools
import random

import numpy as np
import pytest

from lapse.llm.quality_model import (STRUCTURE, WORD_SLOTS, FactorisationMachine, fit_quality,
                                     text_features, with_quality)

WORDS = "river stone lamp winter garden paper quiet morning travel answer window little".split()


def made_up_text(rng, good):
    words = rng.choices(WORDS, k=rng.randrange(5, 80))
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" | ".join(words), " ".join(w.upper() + "!!" for w in words),
                       " ".join(w for w in words for _ in range(4))])


def test_pairs_are_added_up():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 3)))
    place, values = np.array([1, 4, 5, 8]), rng.normal(size=4)
    total = 0.3 + sum(v * model.weights[i] for i, v in zip(place, values))
    for (i, x), (j, y) in itertools.combinations(zip(place, values), 2):
        total += x * y * (model.factors[i] @ model.factors[j])
    assert model.probability(place, values) == pytest.approx(1 / (1 + np.exp(-total)))


def test_features_of_odd_texts():
    size = WORD_SLOTS + STRUCTURE + 2
    for text in (None, "", "\x00", "é" * 1000, "A\n\nA\nb", "word " * 200_000, "\ud800"):
        place, values = text_features(text, [None])
        assert place.max() < size and np.isfinite(values).all()
        words = values[place < WORD_SLOTS]
        assert not len(words) or (words ** 2).sum() == pytest.approx(1)


def test_held_out_accuracy(spark):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, i % 2), i % 2) for i in range(600)]
    docs = spark.createDataFrame([(i, text, len(text), 5) for i, text, _ in rows],
                                 "doc_id long, text string, n_chars long, quality int")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i < 400]
                                   + [(1, 1), (None, 1), (3, None), (9999, 0), (5, 7)],
                                   "doc_id long, quality int")
    scored = with_quality(docs, fit_quality(docs, labels)).where("doc_id >= 400").collect()
    right = [(row.quality >= 0.5) == bool(row.doc_id % 2) for row in scored]
    assert len(right) == 200 and sum(right) >= 190


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", 0), (2, "text", 4)],
                                 "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(2, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = [row.quality for row in with_quality(docs, fit_quality(docs, known)).collect()]
        assert len(scores) == 3 and len(set(scores)) == 1 and 0 < scores[0] < 1
    none = docs.limit(0)
    assert with_quality(none, fit_quality(none, labels)).count() == 0
