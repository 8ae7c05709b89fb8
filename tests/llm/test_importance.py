"""Drawn documents against a direct computation from the definition."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from lapse.llm import importance
from lapse.llm.importance import draw_documents, run_buckets


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(run.encode()) % 10_000 for run in runs)


def expected(docs, target):
    found = [(key, *features(text)) for key, text in docs]
    s = sum((f for _, _, f in found), Counter())
    t = sum((features(text)[1] for text in target), Counter())
    gain = {b: math.floor(1000 * math.log(
        (t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for key, words, counts in found:
        weight = sum(gain[b] * n for b, n in counts.items())
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((key, words, counts.total(), weight, weight + noise))
    order = sorted((-row[4], row[0]) for row in rows if row[1] >= 20)
    ranks = {key: i for i, (_, key) in enumerate(order[:5 * len(order) // 100], 1)}
    return [(*row, ranks.get(row[0])) for row in rows]


def test_draws_equal_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(importance, "_BYTES_AT_ONCE", 40)
    rng = random.Random(3)
    words = "Alpha beta, GAMMA; délta -- épsilon\t中文 x9 İota kappa. lambda\x00".split(" ")
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(40)] + [(400, None), (401, ""), (402, "!?"),
                                                          (403, "word" * 5000)]
    target = [" ".join(rng.choices(words[:4], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(*doc, 1, "a") for doc in docs],
                                  "doc_id long, text string, weight int, rank string")
    got = draw_documents(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect())) == expected(docs, target)


def test_parts_of_a_text_give_the_same_runs(monkeypatch):
    text = ("one two  three,four " * 50).encode()
    whole = [found for _, found in run_buckets(text, 1000)]
    monkeypatch.setattr(importance, "_BYTES_AT_ONCE", 7)
    parts = [found for _, found in run_buckets(text, 1000)]
    assert len(whole) == 1 < len(parts)
    assert sorted(whole[0]) == sorted(x for part in parts for x in part)


def test_odd_keys_and_empty_tables(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v w"
    docs = spark.createDataFrame([(None, text)] * 30 + [(1, text)] * 30, "doc_id long, text string")
    drawn = draw_documents(docs, docs.limit(0)).where("rank is not null").collect()
    assert sorted(row["rank"] for row in drawn) == [1, 2, 3]
    assert draw_documents(docs.limit(0), docs).count() == 0
