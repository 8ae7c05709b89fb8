"""Quality measures and policies against direct computation."""

import random
import re
from collections import Counter

from lapse.llm.quality import POLICIES, RULES, passes, rule_ablation, rule_ledger


def expected(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1
                for k in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_measures(spark):
    rng = random.Random(8)
    texts = [None, "", "\n \n", "É x # |"]
    for _ in range(200):
        words = rng.choices(["a", "bé", "C#", "|", "d\n", "e\n\n", "\t"], k=rng.randrange(120))
        if rng.random() < 0.5:
            words += words[:rng.randrange(30)]
        texts.append(" ".join(words))
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    ledger = rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, n_words string"))
    for r in ledger.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            expected(r.text))


def test_policies_and_ablation(spark):
    rng = random.Random(9)
    clean = [" ".join("".join(rng.choices("abcde", k=5)) for _ in range(60)) for _ in range(5)]
    texts = clean + ["too short", "SHOUTING! " * 40, "one two three four five six seven eight " * 9,
                     clean[0].replace(" ", " ### "), None]
    ledger = rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = [r.doc_id for r in ledger.where(passes("v1")).collect()]
    assert sorted(kept) == [0, 1, 2, 3, 4]
    names = list(RULES)
    failed = [{names[b] for b in range(len(names)) if r.failed_rules >> b & 1}
              for r in ledger.collect()]
    for row in rule_ablation(ledger, "v1").collect():
        assert row.rule in POLICIES["v1"]
        assert row.n_failed == sum(row.rule in f for f in failed)
        assert row.n_kept_without_it == sum(f == {row.rule} for f in failed)
    assert rule_ledger(ledger.limit(0)).count() == 0
