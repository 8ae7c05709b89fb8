"""Quality rules kept as a ledger: measurements and one failure bit per rule.

Rules are evaluated once for each text. Policies are versioned sets of rules, so a policy
is applied, changed or compared later from the stored bits alone, without the texts.
"""

from __future__ import annotations

from functools import reduce
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import CONTINUATION

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = CAPITALS + CAPITALS.lower() + bytes(range(0xC0, 0x100))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_letters", "n_capitals", "n_letter_words", "n_echoes")

#: What each rule rejects. A rule's bit is its place in this list; add new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "capitals": "2 * n_capitals > n_letters",
    "words_without_letters": "10 * n_letter_words < 7 * n_words",
    "echoes": "5 * n_echoes > n_words",
}

#: Rules that a text must pass, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}

_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words inside windows that occur more than once, all occurrences included.

    Windows are compared by 64-bit hashes.
    """
    total = len(words) - window + 1
    if total < 2:
        return 0
    values = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(total, np.uint64)
    for i in range(window):
        windows += values[i:i + total] * _FACTORS[i]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    begins = np.isin(windows, repeated).astype(np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    change[:total] += begins
    change[window:window + total] -= begins
    return int((np.cumsum(change)[:-1] > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = len(text) - len(text.translate(None, LETTERS))
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        letters,
        len(text) - len(text.translate(None, CAPITALS)),
        sum(1 for word in words if len(word.translate(None, LETTERS)) < len(word)),
        sum(map(eq, words, words[1:])),
    )


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of MEASURES and failed_rules, a bit for each rule that a text fails.

    A null or empty text has no words and fails the rules that ask for them. Columns of
    the documents with one of the new names are replaced.
    """
    @F.arrow_udf(f"struct<{','.join(f'{name}:long' for name in MEASURES)}>")
    def measures(texts: pa.Array) -> pa.Array:
        values = np.array([measure(text.as_py() or b"") for text in texts], np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in values.reshape(-1, len(MEASURES)).T], list(MEASURES))

    marked = docs.withColumn("failed_rules", measures(F.col(text).cast("binary")))
    marked = marked.withColumns({name: F.col("failed_rules")[name] for name in MEASURES})
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0))
            for bit, rule in enumerate(RULES.values())]
    return marked.withColumn("failed_rules", reduce(Column.__add__, bits).cast("long"))


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy uses."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def passes(version: str) -> Column:
    """Whether a ledger row meets the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0


def rule_ablation(ledger: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: texts failing it, and texts kept only if it is left out.

    Rows are first counted by their failure bits, of which there are few combinations.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version)))
    counts = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    names = list(RULES)
    rules = F.explode(F.array(*[F.struct(
        F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
        for rule in POLICIES[version]])).alias("r")
    return counts.select("failed", "n", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))
              .otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))
              .otherwise(0)).alias("n_kept_without_it"))
