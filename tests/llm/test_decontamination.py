"""Benchmark passages in documents against a direct search for every window."""

import random
import re

from lapse.llm.decontamination import contamination_report, find_contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item_words = words(item)
        for i in range(max(1, len(item_words) - window + 1) if item_words else 0):
            part = item_words[i:i + window]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_equals_direct_search(spark):
    rng = random.Random(1)
    word = ["Ab", "cd", "ÉE", "x1", "ß", "don't", "Q"]
    items = [(i, " ".join(rng.choices(word, k=rng.choice([1, 3, 9, 10, 11, 14, 25]))))
             for i in range(40)] + [(7, None), (8, ""), (None, "Q Q Q"), (12, "...")]
    docs = []
    for i in range(150):
        parts = rng.choices(word, k=rng.randrange(30))
        for _ in range(rng.randrange(3)):
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(items)[1] or "-")
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts), "kept"))
    docs += [(900, None, "kept"), (901, "", "kept")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for slice_bytes in (2_000_000, 100):  # one automaton, then several
        found = find_contamination(frame, benchmark, slice_bytes=slice_bytes)
        for row in found.collect():
            n_words, n_hit, ids = expected(row.text, items)
            assert (row.n_words, row.n_hit) == (n_words, n_hit)
            assert sorted({str(h.item_id) for h in row.hits}) == ids
            for h in row.hits:
                assert words(row.text[h.start:h.end]) == words(row.text)[h.first_word:h.last_word + 1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    report = contamination_report(find_contamination(docs, none)).first()
    assert (report.n_words, report.n_hit, report.n_items, report.contaminated) == (2, 0, 0, False)
    assert find_contamination(docs.limit(0), none).count() == 0
