"""Language labels: held-out accuracy, and the best path against trying all paths."""

import itertools
import random

import numpy as np
import pytest

from lapse.llm import language
from lapse.llm.language import (UNKNOWN, LanguageModel, fit_languages, held_out, letter_slots,
                                with_language)

SYLLABLES = {"aa": "ka lo mi tu ren", "bb": "sch ein ver heit pf", "cc": "щу ра не ли до"}


def text(rng, name, n):
    return " ".join("".join(rng.choices(SYLLABLES[name].split(), k=rng.randrange(1, 4)))
                    for _ in range(n)).capitalize()


def test_held_out_accuracy_and_spans(spark):
    rng = random.Random(13)
    rows = [(i, text(rng, lang := rng.choice(list(SYLLABLES)), rng.randrange(3, 60)), lang)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where(~held_out("doc_id")), "doc_id")
    assert model.languages == sorted(SYLLABLES)
    tested = with_language(docs.where(held_out("doc_id")), model).collect()
    assert len(tested) > 40
    assert np.mean([r.language == r.lang for r in tested]) > 0.98

    first, second = text(rng, "aa", 30), text(rng, "bb", 20)
    odd = [(1, f"{first} {second}", "x"), (2, None, "x"), (3, "", "x"), (4, "12 + !?", "x"),
           (5, "中文", "x"), (6, text(rng, "cc", 20_000), "x"), (None, "İ" + first, "x")]
    got = with_language(spark.createDataFrame(
        odd, "doc_id long, text string, language string"), model).orderBy("doc_id").collect()
    mixed = got[1]
    assert [s.language for s in mixed.language_spans] == ["aa", "bb"]
    assert mixed.language_spans[1].start == len(first) + 1
    assert mixed.language_spans[1].end == len(mixed.text)
    assert 0.4 < mixed.language_share < 1
    assert [(r.language, r.language_share) for r in got[2:5]] == [(UNKNOWN, 0.0)] * 3
    assert got[5].language in SYLLABLES and got[6].language == "cc" and got[0].language == "aa"


@pytest.mark.parametrize("block", [2, 3, 256])
def test_best_path_equals_trying_all(monkeypatch, block):
    monkeypatch.setattr(language, "_BLOCK", block)
    rng = np.random.default_rng(3)
    model = LanguageModel(["a", "b", "c"], np.zeros((1, 3)), np.zeros((1, 3)), penalty=1.5)
    scores = [rng.normal(size=(n, 3)).astype(np.float32) for n in (5, 0, 1, 7, 3)]

    def value(own, path):
        changes = sum(a != b for a, b in itertools.pairwise(path))
        return sum(own[i, x] for i, x in enumerate(path)) - 1.5 * changes

    for own, path in zip(scores, model.best_paths(scores)):
        best = max(value(own, p) for p in itertools.product(range(3), repeat=len(own)))
        assert abs(value(own, path) - best) < 1e-4


def test_letters_keep_their_offsets():
    assert letter_slots("aİ1é")[0].tolist() == [0, 1, 3]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert with_language(docs, fit_languages(docs, "doc_id")).first().language == UNKNOWN
    assert with_language(docs.limit(0), fit_languages(docs.limit(0), "doc_id")).count() == 0
