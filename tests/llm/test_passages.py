"""Shared passages against a comparison of every pair of texts."""

import random

from lapse.llm.passages import repeated_passages


def shared_words(a: list[str], b: list[str], least: int) -> int:
    """Words of the longest common passage, or 0 if it is shorter than asked for."""
    best, before = 0, [0] * (len(b) + 1)
    for word in a:
        now = [0] * (len(b) + 1)
        for j, other in enumerate(b):
            if word == other:
                now[j + 1] = before[j] + 1
        best, before = max(best, *now), now
    return best if best >= least else 0


def test_finds_every_planted_passage(spark):
    rng = random.Random(3)
    word = [f"w{i}" for i in range(5000)]
    texts = [rng.choices(word, k=rng.randrange(1, 300)) for _ in range(60)]
    for length in (49, 50, 51, 75, 120):
        passage = rng.choices(word, k=length)
        for text in rng.sample(texts, 4):
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    best = {}
    for r in found:
        a, b = texts[r.doc_id], texts[r.first_doc_id]
        assert a[r.start_word:r.start_word + r.n_words] == (
            b[r.first_start_word:r.first_start_word + r.n_words])
        assert rows[r.doc_id][1][r.start:r.end].split() == (
            a[r.start_word:r.start_word + r.n_words])
        best[r.doc_id] = max(best.get(r.doc_id, 0), r.n_words)
    expected = {i: max([0, *(shared_words(texts[i], texts[j], 50) for j in range(i))])
                for i in range(len(texts))}
    assert best == {i: n for i, n in expected.items() if n}


def test_meets_the_earliest_holder_of_any_50_words(spark):
    rng = random.Random(8)
    word = [f"w{i}" for i in range(5000)]
    texts = []
    for _ in range(40):
        passage = rng.choices(word, k=rng.choice([50, 60, 90]))
        # Earlier texts hold only a part of what the later ones share.
        for part in (passage[:rng.randrange(33, 50)], passage[-rng.randrange(33, 70):],
                     passage, passage):
            texts.append([*rng.choices(word, k=30), *part, *rng.choices(word, k=30)])
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = {(r.doc_id, r.first_doc_id, at)
             for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
             for at in range(r.start_word, r.start_word + r.n_words - 49)}
    holders, expected = {}, set()
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            first = holders.setdefault(tuple(text[at:at + 50]), i)
            if first < i:
                expected.add((i, first, at))
    assert expected and expected <= found


def test_odd_rows(spark):
    text = " ".join(f"Wörd-{i}," for i in range(60))
    rows = [(1, text, 0), (1, text, 0), (2, text.lower(), 1), (3, None, 1), (None, text, 1),
            (4, "", 1), (5, "same " * 5000, 1), (6, "SAME " * 70, 1)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, start int"))
    assert sorted(map(tuple, found.drop("first_start_word", "start_word").collect())) == [
        (2, 1, 120, 0, len(text) - 1), (6, 5, 70, 0, 349)]


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
