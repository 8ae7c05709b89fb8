"""Remove lines that repeat an earlier line of the corpus, up to one changed character.

Two lines are one edit apart (a character replaced, added or left out) if they become equal
by leaving out at most one character at the same place. Such variants are hashed and joined.
As a line has as many variants as characters, they are made in steps, each only for lines
that still share a key with another one:

1. Half of a line: an edit leaves its first or its last part intact.
2. All but a stretch of up to 64 characters, for every such stretch.
3. The stretch without one of its characters.

Lines that share a variant at the same place are all one edit apart, so each is linked to
the earliest alone, whatever the size of the group. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm.keys import SENT_KEYS, sent_if_small
from lapse.operators.ranking import materialize

#: Shorter lines go only if they repeat exactly: one character makes them another statement.
MIN_CHARACTERS = 20

_STRETCH = 32
_HALF_STEP = 16

_AT = ("doc", "text_hash", "line")


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The lines to compare: place (at) and content without white space around it."""
    split = docs.select(F.col(doc_id).alias("doc"), _text_hash(text).alias("text_hash"),
                        F.posexplode(F.split(text, "\n")).alias("line", "content"))
    return split.select(F.struct(*_AT).alias("at"),
                        F.btrim("content", F.lit(" \t\r")).alias("content")).where(
        F.length("content") > 0)


def _halves() -> Column:
    """Hashes of the first and the last part of a line; none if it is too short for edits.

    Part lengths go in steps. Right at a step the next shorter length is used as well, so
    lines whose lengths differ by one have a length in common.
    """
    length = F.length("content")
    size = F.floor(length / _HALF_STEP).cast("int") * (_HALF_STEP // 2)
    sizes = F.when(length % _HALF_STEP == 0, F.array(size, size - _HALF_STEP // 2)).otherwise(
        F.array(size))
    sizes = F.when(length >= MIN_CHARACTERS, sizes).otherwise(F.expr("cast(array() as array<int>)"))
    return F.flatten(F.transform(F.filter(sizes, lambda n: n > 0), lambda n: F.array(
        F.xxhash64(F.lit("first"), F.substring("content", F.lit(1), n)),
        F.xxhash64(F.lit("last"), F.substring("content", length - n + 1, n)))))


def _stretches() -> Column:
    """For each stretch of a line: a hash of all around it, and the stretch itself."""
    length = F.length("content")

    def around(begin: Column) -> Column:
        behind = F.floor(F.greatest(length - begin - _STRETCH, F.lit(0)) / _STRETCH).cast(
            "int") * _STRETCH
        at_step = (behind > 0) & ((length - begin) % _STRETCH == 0)
        kept = F.when(at_step, F.array(behind, behind - _STRETCH)).otherwise(F.array(behind))
        return F.transform(kept, lambda n: F.struct(
            F.xxhash64(begin, n, F.substring("content", F.lit(1), begin),
                       F.substring("content", length - n + 1, n)).alias("around"),
            F.substring("content", begin + 1, length - n - begin).alias("stretch")))

    return F.flatten(F.transform(F.sequence(F.lit(0), length, F.lit(_STRETCH)), around))


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Keys held by at least two different contents, given their hashes in column id."""
    return rows.groupBy(key).agg(F.min("id").alias("low"), F.max("id").alias("high")).where(
        "low <> high").select(key)


def _where(rows: DataFrame) -> DataFrame:
    """The lines (at) as one row for each document; sent to all workers if they are few."""
    rows = materialize(rows.select("at").distinct(), "lines")
    by_document = rows.groupBy(F.col("at.doc").alias("_doc"), F.col("at.text_hash").alias(
        "_text_hash")).agg(F.collect_set("at.line").alias("_lines"))
    return F.broadcast(by_document) if rows.count() <= SENT_KEYS else by_document


def _of_document(doc: Column, text_hash: Column) -> Column:
    return doc.eqNullSafe(F.col("_doc")) & (text_hash == F.col("_text_hash"))


def near_repeats(lines: DataFrame, halves: DataFrame) -> DataFrame:
    """First places (at) of lines that are one edit from an earlier line.

    `halves` has the places (at), hashes (id) and half hashes (half) of all lines.
    """
    wanted = _where(halves.join(sent_if_small(_shared(halves, "half")), "half", "left_semi"))
    candidates = materialize(lines.join(
        wanted, _of_document(F.col("at.doc"), F.col("at.text_hash"))).where(
        F.array_contains("_lines", F.col("at.line"))).groupBy("content").agg(
        F.min("at").alias("at")), "candidates")

    stretches = materialize(candidates.select("at", F.xxhash64("content").alias("id"), F.explode(
        _stretches()).alias("s")).select("at", "id", "s.*"), "stretches")
    stretches = stretches.join(_shared(stretches, "around"), "around")
    # Place 0 is the whole stretch: it equals a longer one without its extra character.
    left_out = F.explode(F.transform(
        F.sequence(F.lit(0), F.length("stretch")), lambda i: F.struct(
            i.alias("place"), F.when(i == 0, F.xxhash64("around", "stretch")).otherwise(
                F.xxhash64("around", F.concat(
                    F.substring("stretch", F.lit(1), i - 1),
                    F.substring("stretch", i + 1, F.length("stretch"))))).alias("variant"))))
    variants = stretches.select("at", left_out.alias("v")).select("at", "v.*")

    # Only one character differs within a variant, so these groups stay small.
    whole, longer = (F.min(F.when(condition, F.col("at"))).over(Window.partitionBy("variant"))
                     for condition in (F.col("place") == 0, F.col("place") > 0))
    same_place = F.min("at").over(Window.partitionBy("variant", "place"))
    links = variants.select("at", F.when(F.col("place") == 0, longer).otherwise(
        F.least(whole, same_place)).alias("first")).where("first < at").distinct()

    other = candidates.select(F.col("at").alias("first"), F.col("content").alias("earlier"))
    return links.join(candidates, "at").join(other, "first").where(
        F.levenshtein("content", "earlier", 1).between(0, 1)).select("at")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Take lines out of the text that repeat an earlier one; add n_lines and n_removed.

    Earlier means a smaller document id, then a smaller line number. A line goes if any
    earlier line equals it or is one edit away, also if that line goes too. White space
    around a line does not count. Lines under 20 characters must be equal, and empty ones
    stay. All documents stay,
    if need be with an empty text; null texts stay null with 0 lines. Null ids come first.
    Rows that are copies of each other count as one. Columns of the documents named n_lines
    or n_removed are replaced.
    """
    lines = _lines(docs, doc_id, text)
    marks = materialize(lines.select(
        "at", F.xxhash64("content").alias("id"), F.xxhash64(F.lit(1), "content").alias("id2"),
        _halves().alias("halves")), "line-marks")
    firsts = marks.groupBy("id", "id2").agg(
        F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    repeats = marks.join(sent_if_small(firsts.drop("last")), ["id", "id2"]).where("first < at")
    near = near_repeats(lines, marks.select("at", "id", F.explode("halves").alias("half")))
    removed = _where(repeats.select("at").union(near))

    split = F.split(text, "\n")
    kept = F.filter(split, lambda _, i: ~F.array_contains("_lines", i))
    return docs.drop("n_lines", "n_removed").join(
        removed, _of_document(F.col(doc_id), _text_hash(text)), "left").withColumns({
            "n_lines": F.coalesce(F.size(split), F.lit(0)),
            "n_removed": F.coalesce(F.size("_lines"), F.lit(0)),
            text: F.when(F.col("_lines").isNull(), F.col(text)).otherwise(
                F.array_join(kept, "\n")),
        }).drop("_doc", "_text_hash", "_lines")
