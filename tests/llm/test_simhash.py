"""Near-duplicate groups against a comparison of all fingerprints."""

import random

import numpy as np
import xxhash

from lapse.llm.components import connected_components
from lapse.llm.golay import nearby_codewords
from lapse.llm.simhash import linked_fingerprints, near_duplicate_groups, text_fingerprint


def components(nodes, linked):
    """The smallest node reachable from each."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42)
              for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 2000)
    for flips in (0b1, 0b11, 0b101 << 20, 1 << 22 | 1):
        a, b = nearby_codewords(words), nearby_codewords(words ^ flips)
        assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).all()


def test_links_equal_all_pairs(spark):
    rng = random.Random(2)
    values = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                value ^= 1 << bit
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    expected = components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    for block in (1024, 2):  # whole groups, then groups cut into parts
        edges = linked_fingerprints(frame, block=block).collect()
        found = components(signed, lambda a, b, e={frozenset(x) for x in edges}: frozenset((a, b)) in e)
        assert found == expected


def test_keys_are_never_sent_to_every_worker(spark):
    """Fingerprints are few bytes but have many keys, which no single machine should hold."""
    found = linked_fingerprints(spark.range(200).selectExpr("xxhash64(id) fingerprint").distinct())
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_groups_and_odd_rows(spark):
    rng = random.Random(4)
    base = [rng.choice("One two THREE four, five six seven é ß".split()) for _ in range(400)]
    texts = [" ".join(base), " ".join(base[:-1] + ["x"]), "\n".join(base), None, "", " \t", "a B",
             "A b", "other words that stand alone here", "a b c d e"]
    rows = [(10 - i, text, "f") for i, text in enumerate(texts)] + [(10, texts[0], "f")]
    found = near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {doc: plain_fingerprint(text or "") for doc, text, _ in rows}
    expected = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert sorted(map(tuple, found)) == sorted(
        (doc, f"{prints[doc]:016x}", expected[doc]) for doc, _, _ in rows)
    assert expected[6] == expected[5] == 5 and expected[10] == 8


def test_long_text_is_hashed_in_parts():
    text = " ".join(str(i % 977) for i in range(45_000))
    assert text_fingerprint(text.encode()) & (1 << 64) - 1 == plain_fingerprint(text)


def test_components_of_a_long_path_and_empty_input(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (5, 5), (None, 3)]
    frame = spark.createDataFrame(edges, "x long, y long")
    found = {r.node: r.root for r in connected_components(frame, "x", "y").collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 100: 90}
    assert near_duplicate_groups(
        spark.createDataFrame([], "doc_id long, text string")).count() == 0
