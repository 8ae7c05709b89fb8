"""Vector codes against a search over all entries, computed apart from Spark."""

import hashlib
import math

import numpy as np

from lapse.llm.vector_codes import Codebook, compression_report, fit_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, code int, error string"


def nearest(book, part):
    return min((sum((a - b) ** 2 for a, b in zip(entry, part)), i) for i, entry in enumerate(book))


def test_search_equals_trying_all_entries():
    rng = np.random.default_rng(5)
    for spread, width in ((3, 2), (40, 4), (1, 1)):
        entries = rng.integers(-spread, spread + 1, (64, width))
        parts = rng.integers(-2 * spread, 2 * spread + 1, (500, width))
        best, distance = Codebook(entries).nearest(parts)
        assert list(zip(distance, best)) == [nearest(entries, part) for part in parts]


def expected(rows, parts=4, entries=8, rounds=2):
    kept = sorted((row[0], [math.floor(256 * x) for x in row[1]], row[2]) for row in rows
                  if row[1] and None not in row[1] and all(map(math.isfinite, row[1])))
    width = len(kept[0][1]) // parts
    cut = [[v[i * width:(i + 1) * width] for i in range(parts)] for _, v, _ in kept]
    books = [[v[i] for v in cut[:entries]] for i in range(parts)]
    for _ in range(rounds):
        for i, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(book, v[i])[1], []).append(v[i])
            for number, group in groups.items():
                book[number] = [sum(column) // len(group) for column in zip(*group)]
    digest = hashlib.sha256(",".join(
        str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    out = []
    for (key, _, label), v in zip(kept, cut):
        found = [nearest(book, part) for book, part in zip(books, v)]
        out.append((key, "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), label))
    sums = {}
    for _, _, error, label in out:
        sums[label] = sums.get(label, 0) + error
    return sorted((key, code, error, sums[label], digest) for key, code, error, label in out)


def test_codes_and_errors(spark):
    rng = np.random.default_rng(11)
    rows = [(i, np.float32(rng.normal(size=8)).tolist(), [None, 1, 2][i % 3], 7, "x")
            for i in range(300)]
    rows += [(300 + i, rows[5][1], 2, 7, "x") for i in range(40)]
    rows += [(400, None, 1, 7, "x"), (401, [math.nan] * 8, 1, 7, "x"), (402, [None] * 8, 1, 7, "x"),
             (403, [math.inf] + [0.0] * 7, 1, 7, "x"), (404, [], 1, 7, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = fit_codebooks(vectors, parts=4, entries=8)
    got = compression_report(vectors, books).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [1e30] * 16, 1, 7, "x"), (2, [0.5] * 3, 1, 7, "x")], SCHEMA)
    got = compression_report(one, fit_codebooks(one)).collect()
    assert [(row.vec_id, row.code, row.error) for row in got] == [(1, "00" * 16, 0)]
    assert compression_report(one.limit(0), fit_codebooks(one.limit(0))).count() == 0
