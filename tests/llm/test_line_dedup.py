"""Line removal against a comparison of every pair of lines."""

import random

from lapse.llm.line_dedup import MIN_CHARACTERS, drop_repeated_lines


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    rests = a[start:], b[start:]
    return any(x == y for x in (rests[0], rests[0][1:]) for y in (rests[1], rests[1][1:]))


def expected(rows):
    """Texts after removal, by comparing each line with all earlier ones."""
    earlier, out = [], {}
    for doc, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            content = line.strip(" \t\r")
            if not content or not any(content == e or min(len(content), len(e)) >= MIN_CHARACTERS
                                      and one_edit(content, e) for e in earlier):
                kept.append(line)
            earlier.append(content)
        out[doc] = "\n".join(kept)
    return out


def changed(rng: random.Random, line: str) -> str:
    at = rng.randrange(len(line) + 1)
    return rng.choice([
        line[:at] + rng.choice("abé") + line[at:], line[:at] + line[at + 1:],
        line[:at] + rng.choice("abé😀") + line[at + 1:], line, f" {line}\r"])


def test_equals_pairwise_comparison(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choice("ab c") for _ in range(n)).strip() + "x"
             for n in [1, 2, 9, *range(16, 36), 47, 48, 49, 63, 64, 65, 95, 96, 97, 128, 200, 321]]
    rows = []
    for doc in range(120):
        text = [changed(rng, changed(rng, rng.choice(lines)) if doc % 3 else rng.choice(lines))
                for _ in range(rng.randrange(1, 6))]
        rows.append((doc, "\n".join(text)))
    rng.shuffle(rows)
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected(rows)


def test_odd_rows(spark):
    line = "a line that is long enough to count"
    rows = [(1, line, 9), (1, line, 9), (2, None, 9), (3, "", 9), (None, line, 9),
            (4, f"{line}!\nshort\nshort", 9), (5, "y" * 100_000, 9), (6, "y" * 100_001, 9)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int"))
    assert found.columns == ["doc_id", "text", "n_lines", "n_removed"]
    got = sorted(((r[0] or 0, r[1], r[2], r[3]) for r in found.collect()), key=str)
    assert got == sorted([
        (0, line, 1, 0), (1, "", 1, 1), (1, "", 1, 1), (2, None, 0, 0), (3, "", 1, 0),
        (4, "short", 3, 2), (5, "y" * 100_000, 1, 0), (6, "", 1, 1)], key=str)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
