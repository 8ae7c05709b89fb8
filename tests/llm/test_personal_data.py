"""Personal data spans against plain regular expressions. All data here are made up."""

import random
import re

import pytest

from lapse.llm.personal_data import find_personal_data, passes_mod_97, span_list


def luhn(digits):
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def test_equals_plain_expressions(spark):
    rng = random.Random(11)
    parts = ["a@b.c", "x.y+z@mail-1.example.com", "_", "@", ".", "1.2.3.4", "255.0.256.1", "001.2.3.4",
             "4111 1111 1111 1111", "4111111111111112", "+1 (234) 555-0100", "+12", " ", "é😀", "-", "7",
             "0000000000000000", "word", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(600)] + [
        None, "", "a" * 50_000, "1" * 50_000, "1." * 20_000, "+" + "1 " * 20_000]
    rows = [(i, text, 0) for i, text in enumerate(texts)]
    found = find_personal_data(spark.createDataFrame(
        rows, "doc_id long, text string, personal_data int"))
    for r in found.collect():
        expected = [(kind, m.start(), m.end()) for kind, (pattern, confirmed) in PLAIN.items()
                    for m in re.finditer(pattern, r.text or "") if confirmed(m[0])]
        assert [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in PLAIN] == expected


@pytest.mark.parametrize("text, spans", [
    ("Pay to GB82 WEST 1234 5698 7654 32 now", "iban:7:34"),
    ("DE89370400440532013000 Please pay", "iban:0:22"),
    ("GB82 WEST 1234 5698 7654 32 The", "iban:0:27"),
    ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "iban:0:27"),
    ("DE89370400440532013000 GB82WEST12345698765432 NOW", "iban:0:22,iban:23:45"),
    ("Pay to GB83 WEST 1234 5698 7654 32 now", ""),
    ("token = 0123456789abcdef0123456789abcdef", "secret:8:40"),
    ("commit 0123456789abcdef0123456789abcdef", ""),
])
def test_checks_and_context(spark, text, spans):
    frame = find_personal_data(spark.createDataFrame([(text,)], "text string"))
    assert frame.select(span_list(frame.personal_data)).first()[0] == spans


def test_mod_97(spark):
    frame = spark.createDataFrame([("DE89370400440532013000",), ("DE88370400440532013000",)], "a string")
    assert [r[0] for r in frame.select(passes_mod_97(frame.a)).collect()] == [True, False]
    assert find_personal_data(frame.limit(0), "a").count() == 0
