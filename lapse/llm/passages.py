"""Passages that documents share, found at a sparse choice of suffixes.

Of all suffixes of a text, counted in words, only those are kept that begin at a minimiser:
the word whose next 32 words have the lowest hash among neighbouring ones. The choice
depends on content alone, so a passage of 50 words has the same starts wherever it occurs.
Suffixes with the same first 32 words form a run. An earlier text can share these words and
differ around them, so within a run every 50 words around a suffix are looked up as well.
Each text thus meets the earliest holder of any 50 of its words, and the match is extended
in both directions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.keys import sent_if_small
from lapse.llm.words import characters_before, folded_word_spans, folded_words
from lapse.operators.ranking import materialize
from lapse.session import checkpoint_dir

MIN_WORDS = 50
PREFIX = 32

_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, modulo 2^64."""
    inverse = pow(_FACTOR, -1, 1 << 64)
    bases = np.full((2, length), [[_FACTOR], [inverse]], np.uint64)
    bases[:, 0] = 1
    return tuple(np.cumprod(bases, axis=1))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


@dataclass
class Suffixes:
    """The kept suffixes of a text; hashes are those of words."""
    #: Words at which suffixes begin.
    starts: np.ndarray
    #: Hashes of their first words.
    prefixes: np.ndarray
    #: Hashes of all windows of a suffix taken together.
    surroundings: np.ndarray
    #: Hashes of all windows of min_words words in the text.
    windows: np.ndarray
    #: Where the windows of each suffix begin in this list, and its end.
    bounds: np.ndarray


def kept_suffixes(words: list[bytes], min_words: int = MIN_WORDS,
                  prefix: int = PREFIX) -> Suffixes:
    """The suffixes that begin at minimisers; each window belongs to the one it chooses."""
    if len(words) < min_words:
        none = np.zeros(0, np.int64)
        return Suffixes(none, none, none, none, np.zeros(1, np.int64))
    powers, inverse = _powers(1 << (len(words) - 1).bit_length())
    values = np.fromiter(map(crc32, words), np.uint64, len(words))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[:len(words)])))

    def hashed(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((sums[ends] - sums[begins]) * inverse[begins])

    places = np.arange(len(words) - prefix + 1)
    hashes = hashed(places, places + prefix)
    choices = sliding_window_view(hashes, min_words - prefix + 1).argmin(axis=1)
    begins = np.arange(len(choices))
    # Choices never go back, so the windows of a suffix stand in a row.
    starts, firsts = np.unique(choices + begins, return_index=True)
    bounds = np.append(firsts, len(choices))
    return Suffixes(starts, hashes[starts].view(np.int64),
                    hashed(firsts, bounds[1:] - 1 + min_words).view(np.int64),
                    hashed(begins, begins + min_words).view(np.int64), bounds)


def extend_match(a: list[bytes], b: list[bytes], i: int, j: int) -> tuple[int, int]:
    """The longest common passage through a[i] and b[j]: its begin in a and its length."""
    left = 0
    while left < min(i, j) and a[i - left - 1] == b[j - left - 1]:
        left += 1
    right = 0
    while right < min(len(a) - i, len(b) - j) and a[i + right] == b[j + right]:
        right += 1
    return i - left, left + right


def common_passages(text: bytes, other: bytes, starts: list[tuple[int, int]],
                    min_words: int) -> list[dict]:
    """Passages of at least min_words through the given pairs of words.

    None is reported that lies within another one.
    """
    a, b = folded_words(text), folded_words(other)
    rows: list[dict] = []

    def found(begin: int, end: int, shift: int | None = None) -> bool:
        return any(r["start_word"] <= begin and end <= r["start_word"] + r["n_words"]
                   and shift in (None, r["first_start_word"] - r["start_word"])
                   for r in reversed(rows))

    for i, j in sorted(starts):
        # All windows that chose this word lie between these two.
        least, most = max(0, i - min_words + PREFIX), min(len(a), i + min_words)
        if found(i, i + 1, j - i) or found(least, most):
            continue
        begin, length = extend_match(a, b, i, j)
        if length >= min_words and not found(begin, begin + length):
            rows = [r for r in rows if r["start_word"] < begin
                    or r["start_word"] + r["n_words"] > begin + length]
            rows.append({"start_word": begin, "first_start_word": begin - i + j,
                         "n_words": length})
    if rows:
        spans = folded_word_spans(text)
        ends = characters_before(text, np.array(
            [[spans[r["start_word"]][0], spans[r["start_word"] + r["n_words"] - 1][1]]
             for r in rows]))
        for row, (start, end) in zip(rows, ends.tolist()):
            row |= {"start": start, "end": end}
    return rows


def _suffixes(min_words: int, with_windows: bool = False):
    """A function from texts to their kept suffixes, if need be with the windows of each."""
    @F.arrow_udf("array<struct<prefix:long,around:long,word:int,windows:array<long>>>")
    def suffixes(values: pa.Array) -> pa.Array:
        found = [kept_suffixes(folded_words(value.as_py()), min_words) for value in values]
        begins = np.cumsum([0, *(len(f.starts) for f in found)])
        starts, prefixes, surroundings = (
            np.concatenate([getattr(f, name) for f in found] or [np.zeros(0, np.int64)])
            for name in ("starts", "prefixes", "surroundings"))
        bounds, windows = np.zeros(len(starts) + 1, np.int64), np.zeros(0, np.int64)
        if with_windows and found:
            windows = np.concatenate([f.windows for f in found])
            bounds[1:] = np.cumsum(np.concatenate([np.diff(f.bounds) for f in found]))
        return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(prefixes), pa.array(surroundings), pa.array(starts, pa.int32()),
             pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(windows))],
            ["prefix", "around", "word", "windows"]))

    return suffixes


def _window_holders(texts: DataFrame, suffixes: DataFrame, min_words: int) -> DataFrame:
    """For each suffix (around, at), the earliest places (first) that share a window with it."""
    suffixes = sent_if_small(suffixes)
    holders = sent_if_small(suffixes.select("at.doc_id").distinct())
    found = texts.join(holders, "doc_id", "left_semi").select(
        "doc_id", F.explode(_suffixes(min_words, True)("text")).alias("s")).select(
        F.struct("doc_id", "s.word").alias("at"), "s.windows")
    windows = materialize(found.join(suffixes, "at").select(
        "around", "at", F.explode("windows").alias("window")), "windows")
    common = windows.groupBy("window").agg(F.min("at").alias("first"), F.max("at").alias(
        "last")).where("first < last").select("window", "first")
    return windows.join(sent_if_small(common), "window", "left").select(
        "around", F.coalesce("first", "at").alias("first")).distinct()


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least min_words that a document shares with an earlier one.

    One row per passage: doc_id, first_doc_id (the smallest id that holds some min_words words
    of the passage), start_word and first_start_word (from 0), n_words, start and end (characters in
    the document's text). Words are compared without case and punctuation. Any min_words words
    that an earlier document has as well lie in a passage shared with the first such document,
    and every passage is as long as it can be. Documents with a null id or text, and those
    with fewer words, share nothing. Rows with the same id are taken as one document.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    array = materialize(texts.select("doc_id", F.explode(_suffixes(min_words)("text")).alias(
        "s")).select("s.prefix", "s.around", F.struct("doc_id", "s.word").alias("at")), "suffixes")
    runs = array.groupBy("prefix").agg(
        F.min("at.doc_id").alias("low"), F.max("at.doc_id").alias("high"),
        (F.min("around") < F.max("around")).alias("differ")).where("low < high")
    shared = materialize(array.join(sent_if_small(runs.select("prefix", "differ")), "prefix").select(
        "around", "at", "differ"), "shared-suffixes")
    firsts = shared.groupBy("around").agg(
        F.min("at").alias("first"), F.first("differ").alias("differ"))
    alike = firsts.where("not differ").select("around", "first")
    earliest = sent_if_small(alike.union(_window_holders(
        texts, firsts.where("differ").select("around", F.col("first").alias("at")), min_words)))
    pairs = shared.join(earliest, "around").where("first.doc_id < at.doc_id").groupBy(
        F.col("at.doc_id").alias("doc_id"), F.col("first.doc_id").alias("first_doc_id")).agg(
        F.collect_set(F.struct("at.word", F.col("first.word").alias("first_word")))
        .alias("starts")).checkpoint()

    involved = sent_if_small(pairs.select("doc_id").union(pairs.select("first_doc_id")).distinct())
    texts = texts.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    @F.arrow_udf("array<struct<start_word:int,first_start_word:int,n_words:int,start:int,end:int>>")
    def passages(text: pa.Array, other: pa.Array, starts: pa.Array) -> pa.Array:
        found = [common_passages(a.as_py(), b.as_py(), [tuple(s.values()) for s in at.as_py()],
                                 min_words) for a, b, at in zip(text, other, starts)]
        return pa.array(found, pa.list_(pa.struct([(name, pa.int32()) for name in (
            "start_word", "first_start_word", "n_words", "start", "end")])))

    others = texts.select(F.col("doc_id").alias("first_doc_id"), F.col("text").alias("other"))
    return pairs.join(texts, "doc_id").join(others, "first_doc_id").select(
        "doc_id", "first_doc_id", F.explode(passages("text", "other", "starts")).alias("p")
    ).select("doc_id", "first_doc_id", "p.*")
