"""License statements in texts, found with built-in expressions only.

Two things count: short phrases that stand in a text word for word, and lines or runs of words
across lines that hold most words of a license template. The second is an exact set-similarity join. Template words are
ordered by their frequency in the whole corpus, rarest first. A line or run that reaches the
threshold must hold one of a template's first words in this order, so they and the templates
are joined on these; lengths and places then rule out pairs before the words are compared.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that are reported wherever their words stand in a row, by label.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Names of licenses, by label. They count word for word, as those of two licenses differ in one.
NAMES = {
    "agpl-name": "affero general public license",
    "apache-name": "apache license",
    "boost-name": "boost software license",
    "bsd-2-name": "bsd 2 clause license",
    "bsd-3-name": "bsd 3 clause license",
    "bsd-name": "bsd license",
    "cc-by-nc-name": "cc by nc",
    "cc-by-nd-name": "cc by nd",
    "cc-by-sa-name": "cc by sa",
    "cc0-name": "cc0",
    "epl-name": "eclipse public license",
    "isc-name": "isc license",
    "lgpl-name": "lesser general public license",
    "mit-name": "mit license",
    "mpl-name": "mozilla public license",
    "unlicense-name": "unlicense",
}

#: Sentences of public licenses, by label.
TEMPLATES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "bsd-conditions": "redistribution and use in source and binary forms with or without "
                      "modification are permitted provided that the following conditions are met",
    "cc-notice": "this work is licensed under a creative commons attribution license",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under "
                  "the terms of the gnu general public license",
    "gpl-work": "this work is licensed under the gnu general public license version 3",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with "
                 "or without fee is hereby granted",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of "
                 "this software and associated documentation files",
    "no-warranty": "the software is provided as is without warranty of any kind express or implied",
}

#: Words that make a line or run something else than the template of this label.
UNLIKE = {
    "cc-notice": "noncommercial sharealike noderivatives noderivs",
    "gpl-notice": "affero lesser library",
    "gpl-work": "affero lesser library",
}

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _phrase_pattern(phrase: str) -> str:
    return f"(?i)(?<![^{_BETWEEN[1:]})" + f"{_BETWEEN}+".join(phrase.split()) + (
        f"(?![^{_BETWEEN[1:]})")


def _phrase_starts(text: Column, phrase: str) -> Column:
    """Numbers, from 0, of the words at which a phrase begins."""
    pattern, length = _phrase_pattern(phrase), len(phrase.split())

    def add(state: Column, gap: Column) -> Column:
        start = state["at"] + F.regexp_count(gap, F.lit(_WORD))
        return F.struct((start + length).alias("at"),
                        F.concat(state["starts"], F.array(start)).alias("starts"))

    empty = F.expr("struct(0 as at, cast(array() as array<int>) as starts)")
    # The text behind the last match begins no phrase.
    starts = F.aggregate(F.split(text, pattern, -1), empty, add, lambda state: F.slice(
        state["starts"], F.lit(1), F.size(state["starts"]) - 1))
    # Searching for one plain word first spares most texts the pattern.
    possible = F.contains(F.lower(text), F.lit(max(phrase.split(), key=len)))
    return F.when(possible & text.rlike(pattern), starts).otherwise(
        F.expr("cast(array() as array<int>)"))


def with_phrases(docs: DataFrame, text: str = "text",
                 phrases: dict[str, str] | None = None) -> DataFrame:
    """Add n_words and license_phrases: for each phrase, its label and where it begins.

    A null text has no words. Columns with one of the new names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.array(*[F.struct(F.lit(label).alias("label"),
                               _phrase_starts(whole, phrase).alias("words"))
                      for label, phrase in (phrases or PHRASES).items()])
    return docs.withColumns({
        "n_words": F.regexp_count(whole, F.lit(_WORD)).cast("long"),
        "license_phrases": F.filter(found, lambda phrase: F.size(phrase["words"]) > 0)})


def _license_names(text: Column) -> Column:
    """Labels of the licenses that a text names."""
    named = F.array(*[F.when(text.rlike(_phrase_pattern(name)), F.lit(label))
                      for label, name in NAMES.items()])
    lower = F.lower(text)
    # Searching for plain words first spares most texts the patterns.
    return F.when(F.contains(lower, F.lit("license")) | lower.rlike(f"cc(0|{_BETWEEN}+by)"),
                  F.array_compact(named)).otherwise(F.expr("cast(array() as array<string>)"))


def by_frequency(docs: DataFrame, text: str, words: set[str]) -> list[str]:
    """These words, those in the fewest documents first; ties in alphabetical order."""
    known = F.array(*[F.lit(word) for word in sorted(words)])
    counts = docs.select(F.explode(F.array_intersect(
        known, _words(F.lower(text)))).alias("word")).groupBy("word").count()
    seen = {row["word"]: row["count"] for row in counts.collect()}  # at most one row a word
    return sorted(words, key=lambda word: (seen.get(word, 0), word))


def _runs(text: Column, known: Column, length: int) -> Column:
    """The known words in runs of twice this length, each beginning in the middle of the last."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(length))
        return F.transform(starts, lambda at: F.struct(
            F.lit(None).cast("int").alias("line"),
            F.array_intersect(known, F.slice(words, at, F.lit(2 * length))).alias("held")))

    # As an element of an array, the words are taken from the text only once.
    return F.flatten(F.transform(F.array(_words(F.lower(text))), runs))


def template_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   templates: dict[str, str] | None = None,
                   containment: float = 0.8, across_lines: bool = False) -> DataFrame:
    """Lines that hold at least the given share of a template's distinct words.

    Lines with a word in UNLIKE for that template are left out.

    One row per line and template: the document's id, line (from 0), label and containment.
    Null texts have no lines. Sentences may be wrapped: across_lines also compares overlapping
    runs of words, long enough for any template wherever lines end. Their line is null.
    """
    templates = templates or TEMPLATES
    sets = {label: set(words.split()) for label, words in templates.items()}
    unlike = {label: UNLIKE.get(label, "").split() for label in templates}
    order = by_frequency(docs, text, set().union(*sets.values(), *unlike.values()))
    first_words = []
    for label, words in sets.items():
        ordered = [word for word in order if word in words]
        needed = ceil(containment * len(ordered) - 1e-9)
        first_words += [(word, place, label, ordered, needed, unlike[label])
                        for place, word in enumerate(ordered[:len(ordered) - needed + 1])]
    # As many rows as the templates have first words.
    index = docs.sparkSession.createDataFrame(
        first_words, "word string, place int, label string, template array<string>, needed int, "
        "unlike array<string>")
    known = F.array(*[F.lit(word) for word in order])
    # Most texts hold none of the first words, so neither does any part of them.
    possible_docs = docs.where(F.arrays_overlap(
        _words(F.lower(text)), F.array(*[F.lit(word) for word in sorted({r[0] for r in first_words})])))
    blocks = F.transform(F.split(text, "\n"), lambda content, line: F.struct(
        line.alias("line"), F.array_intersect(known, _words(F.lower(content))).alias("held")))
    if across_lines:
        blocks = F.concat(blocks, _runs(F.col(text), known, max(
            len(words.split()) for words in templates.values())))
    held = possible_docs.select(doc_id, F.explode(blocks).alias("block")).select(
        doc_id, "block.*").where(F.size("held") >= min(row[4] for row in first_words))
    pairs = held.select(doc_id, "line", "held", F.posexplode("held").alias("at", "word")).join(
        F.broadcast(index), "word")
    possible = F.least(F.size("template") - F.col("place"), F.size("held") - F.col("at"))
    shared = F.size(F.array_intersect("template", "held"))
    return pairs.where((F.size("held") >= F.col("needed")) & (possible >= F.col("needed"))).where(
        (shared >= F.col("needed")) & ~F.arrays_overlap("held", "unlike")).select(
        doc_id, "line", "label", (shared / F.size("template")).alias("containment")).distinct()


def license_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its phrases, and the labels of phrases, license names and
    template lines.

    The score is 1 with a phrase or name, else the best containment of a template, else 0. Documents
    with a null id are taken together for template lines.
    """
    best = template_lines(docs, doc_id, text, across_lines=True).groupBy(F.col(doc_id).alias("_id")).agg(
        F.collect_set("label").alias("_labels"), F.max("containment").alias("_best"))
    phrases = with_phrases(docs.select(doc_id, text), text).withColumn(
        "_names", _license_names(F.coalesce(F.col(text), F.lit("")))).drop(text)
    starts = F.flatten(F.transform("license_phrases", lambda phrase: phrase["words"]))
    labels = F.transform("license_phrases", lambda phrase: phrase["label"])
    none = F.expr("cast(array() as array<string>)")
    joined = phrases.join(best, F.col(doc_id).eqNullSafe(F.col("_id")), "left")
    return joined.select(
        doc_id, "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(
            labels, "_names", F.coalesce("_labels", none)))), ",").alias("labels"),
        F.when((F.size(starts) > 0) | (F.size("_names") > 0), 1.0).otherwise(F.coalesce("_best", F.lit(0.0))).alias("score"))
