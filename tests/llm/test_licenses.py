"""License phrases and template lines against direct word comparison."""

import random
import re
import textwrap

from lapse.llm.licenses import NAMES, PHRASES, TEMPLATES, UNLIKE, license_report, template_lines

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def texts():
    rng = random.Random(12)
    parts = [*PHRASES.values(), *TEMPLATES.values(), "CC-BY", "All rights\nreserved", "acc by", "cc byé",
             "General  Public, License", "é", "!", "reserved"]
    made = []
    for _ in range(300):
        chosen = [p.split(" ") for p in rng.choices(parts, k=rng.randrange(5))]
        for part in chosen:
            if len(part) > 4 and rng.random() < 0.6:
                del part[:rng.randrange(len(part) // 3 + 1)]
        made.append(rng.choice([" ", "\n", ", "]).join(" ".join(p) for p in chosen))
    return [*made, None, "", "all rights reserved" * 2]


def test_phrases(spark):
    rows = [(i, text, 3) for i, text in enumerate(texts())]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    report = {r.doc_id: r for r in license_report(frame).collect()}
    assert len(report) == len(rows)
    for doc, text, _ in rows:
        own = words(text)
        places = [(i, label) for label, phrase in PHRASES.items() for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split()]
        r, at = report[doc], [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(own), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_template_join_finds_every_pair(spark):
    rows = list(enumerate(texts()))
    found = template_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = {(doc, line, label) for doc, text in rows if text
                for line, content in enumerate(text.split("\n"))
                for label, template in TEMPLATES.items()
                if len(set(words(content)) & set(template.split())) >= 0.8 * len(set(template.split()))
                and not set(words(content)) & set(UNLIKE.get(label, "").split())}
    assert {(r.doc_id, r.line, r.label) for r in found.collect()} == expected
    assert expected


def test_wrapped_sentences(spark):
    rows = [(f"{label} {width} {before}", "\n * ".join(textwrap.wrap(
        "Copyright " * before + template + " and so on" * 20, width)))
        for label, template in TEMPLATES.items() for width in (30, 72, 80) for before in (0, 7, 40)]
    found = license_report(spark.createDataFrame(rows, "doc_id string, text string"))
    for r in found.collect():
        assert r.doc_id.split()[0] in r.labels.split(",") and r.score >= 0.8


def test_names_in_plain_sentences(spark):
    rows = [(label, f"Released under the {name.title()}.") for label, name in NAMES.items()]
    rows += [("mit-name", "Released under the MIT License."), ("", "Permit licenses, submit license")]
    found = license_report(spark.createDataFrame(
        [(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string"))
    for r in found.collect():
        label = rows[r.doc_id][0]
        assert label in r.labels.split(",") and r.score == (1 if label else 0)


def test_licenses_that_differ_in_a_word(spark):
    texts = {
        "This text is licensed under CC BY 4.0.": "cc-by",
        "This text is licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa-name",
        "This text is licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-name",
        "This work is licensed under the GNU Lesser General Public License, version 3.":
            "gpl,lgpl-name",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-work",
    }
    found = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(texts.values())


def test_empty_table(spark):
    assert license_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
