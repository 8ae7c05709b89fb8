"""Language of texts and of the parts of mixed-language texts.

A model holds, for each language, how likely three letters in a row are and which scripts
it is written in. Each word gets a score for every language whose script it has. The
likeliest sequence of languages over a text's words (Viterbi), where each change costs a
penalty, then gives spans of one language.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a text without letters gets.
UNKNOWN = "und"

#: First and last code point of scripts; letters elsewhere count as one further script.
SCRIPTS = {
    "latin": (0x0041, 0x024F), "greek": (0x0370, 0x03FF), "cyrillic": (0x0400, 0x052F),
    "armenian": (0x0530, 0x058F), "hebrew": (0x0590, 0x05FF), "arabic": (0x0600, 0x077F),
    "devanagari": (0x0900, 0x097F), "bengali": (0x0980, 0x09FF), "tamil": (0x0B80, 0x0BFF),
    "telugu": (0x0C00, 0x0C7F), "thai": (0x0E00, 0x0E7F), "georgian": (0x10A0, 0x10FF),
    "latin additional": (0x1E00, 0x1EFF), "kana": (0x3040, 0x30FF), "han": (0x4E00, 0x9FFF),
    "hangul": (0xAC00, 0xD7AF),
}

SLOTS = 1 << 15

#: Letters of a language that must be in a script for it to count as one of its own.
SCRIPT_SHARE = 0.01

_CHARACTERS_AT_ONCE = 300_000

#: Words of a text that advance one after the other.
_BLOCK = 256


@cache
def _scripts() -> np.ndarray:
    """Script number of each code point; 0 for anything but letters."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    scripts = np.full(0x110000, len(SCRIPTS) + 1, np.uint8)
    for number, (first, last) in enumerate(SCRIPTS.values(), 1):
        scripts[first:last + 1] = number
    return np.where(letters, scripts, 0).astype(np.uint8)


def letter_slots(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position and script of each letter, and the slot of it with both its neighbours."""
    # Case changes that alter the length keep their first character, so offsets hold.
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower()[0] for c in text)
    points = np.frombuffer(f" {lower} ".encode("utf-32-le", "replace"), "<u4")
    scripts = _scripts()[points]
    points = np.where(scripts > 0, points, 32).astype(np.uint32)
    at = np.flatnonzero(scripts)
    mixed = (points[at - 1] * np.uint32(0x9E3779B1)) ^ (points[at] * np.uint32(0x85EBCA6B)) ^ (
        points[at + 1] * np.uint32(0xC2B2AE35))
    return at - 1, scripts[at], (mixed ^ mixed >> np.uint32(15)) & np.uint32(SLOTS - 1)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log probability by slot and language.
    slots: np.ndarray
    #: Added to a word's score by script and language.
    scripts: np.ndarray
    #: What a change of language between two words costs.
    penalty: float = 12.0

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First letter and number of letters of each word, and its score by language.

        Long texts are taken in parts that end at a space, as each letter takes many times its
        own memory.
        """
        none = np.zeros(0, np.int64)
        found = [(none, none, np.zeros((0, len(self.languages)), np.float32))]
        begin = 0
        while begin < len(text):
            end = text.find(" ", begin + _CHARACTERS_AT_ONCE)
            end = len(text) if end < 0 else end
            at, scripts, slots = letter_slots(text[begin:end])
            if len(at):
                first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
                scores = np.add.reduceat(self.slots[slots], first, axis=0)
                found.append((at[first] + begin, np.diff(first, append=len(at)),
                              scores + self.scripts[scripts[first]]))
            begin = end
        begins, letters, scores = map(np.concatenate, zip(*found))
        return begins, letters, scores

    def best_paths(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """The language number of each word, for each text.

        Texts are cut into blocks that advance together, one word a step, so a long text takes
        no more steps than others. What the blocks before it add up to for each language is
        worked out first, so the paths are those of whole texts.
        """
        width = min(_BLOCK, max(map(len, scores), default=0))
        if not width:
            return [np.zeros(0, np.int64)] * len(scores)
        counts = np.array([max(1, -(-len(own) // width)) for own in scores])
        firsts = np.cumsum(counts) - counts
        # Words added at the end have score 0 in every language and change no path.
        words = np.zeros((counts.sum() * width, len(self.languages)), np.float32)
        for first, own in zip(firsts, scores):
            words[first * width:first * width + len(own)] = own
        words = words.reshape(-1, width, len(self.languages))
        later = np.setdiff1d(np.arange(len(words)), firsts)

        best = np.zeros((len(words), len(self.languages)), np.float32)
        # Score of each block before a later one, by the language before and at its end.
        through = np.where(np.eye(len(self.languages), dtype=bool), 0, -1e9).astype(
            np.float32)[None].repeat(len(later), axis=0)
        for step in range(width if len(later) else 0):
            through = np.maximum(through, through.max(axis=2, keepdims=True) - self.penalty)
            through += words[later - 1, step, None]
        for block, gained in zip(later, through):
            reached = (best[block - 1][:, None] + gained).max(axis=0)
            best[block] = reached - reached.max()

        own_number = np.arange(len(self.languages))
        came_from = np.zeros(words.shape, np.int16)
        for step in range(width):
            switched = best.max(axis=1, keepdims=True) - self.penalty
            stay = best >= switched
            came_from[:, step] = np.where(stay, own_number, best.argmax(axis=1)[:, None])
            best = np.where(stay, best, switched) + words[:, step]

        last = best.argmax(axis=1)
        # The language before each later block, by the one at its end.
        entered = own_number[None].repeat(len(later), axis=0)
        for step in range(width - 1 if len(later) else -1, -1, -1):
            entered = np.take_along_axis(came_from[later, step], entered, axis=1).astype(np.int64)
        for block, before in zip(later[::-1], entered[::-1]):
            last[block - 1] = before[last[block]]
        path = np.zeros(words.shape[:2], np.int64)
        every = np.arange(len(words))
        for step in range(width - 1, -1, -1):
            path[:, step] = last
            last = came_from[every, step, last]
        flat = path.reshape(-1)
        return [flat[first * width:first * width + len(own)] for first, own in zip(firsts, scores)]

    def label(self, texts: list[str], with_spans: bool = True) -> list[dict]:
        """Main language, its share of the letters, and if asked for the spans of each text."""
        words = [self.word_scores(text) for text in texts]
        rows = []
        for text, (begins, letters, _), path in zip(
                texts, words, self.best_paths([w[2] for w in words])):
            if not len(path):
                rows.append({"language": UNKNOWN, "share": 0.0, "spans": []})
                continue
            by_language = np.bincount(path, letters, len(self.languages))
            main = int(by_language.argmax())
            changes = np.flatnonzero(np.diff(path, prepend=-1)) if with_spans else path[:0]
            starts = begins[changes].tolist()
            rows.append({
                "language": self.languages[main],
                "share": float(by_language[main] / by_language.sum()),
                "spans": [{"start": start, "end": end, "language": self.languages[path[i]]}
                          for i, start, end in zip(changes, starts, [*starts[1:], len(text)])]})
        return rows


def _sample(labelled: DataFrame, language: str, key: str, per_language: int) -> DataFrame:
    """About per_language rows of each language, chosen by a hash of the key."""
    counts = labelled.groupBy(language).count().collect()
    chance: Column = F.lit(0.0)
    for value, count in counts:
        chance = F.when(F.col(language) == value, min(1.0, per_language / count)).otherwise(chance)
    return labelled.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < chance * (1 << 20))


def fit_languages(labelled: DataFrame, key: str, text: str = "text", language: str = "lang",
                  per_language: int = 2000) -> LanguageModel:
    """Learn letter sequences and scripts of every language in the labelled rows.

    Rows without text or language are left out. About per_language whole texts of each
    language are read; the driver gets one count for each slot and language.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                _, scripts, slots = letter_slots(value)
                counts = found.setdefault(name, np.zeros(SLOTS + 256, np.int64))
                counts += np.concatenate((np.bincount(slots, minlength=SLOTS),
                                          np.bincount(scripts, minlength=256)))
        for name, counts in found.items():
            place = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"language": [name] * len(place), "place": place, "n": counts[place]})

    labelled = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    counts = _sample(labelled, language, key, per_language).select(language, text).mapInArrow(
        count, "language string, place long, n long").groupBy("language", "place").agg(
        F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["language"].to_pylist()))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((SLOTS, 1), np.float32),
                             np.zeros((256, 1), np.float32))
    table = np.zeros((SLOTS + 256, len(languages)))
    number = {name: i for i, name in enumerate(languages)}
    table[counts["place"].to_numpy(), [number[x] for x in counts["language"].to_pylist()]] = (
        counts["n"].to_numpy())
    slots, scripts = table[:SLOTS] + 0.1, table[SLOTS:]
    written = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    # A script that no language is written in rules out none of them.
    ruled_out = written.any(axis=1, keepdims=True) & ~written
    return LanguageModel(languages, np.log(slots / slots.sum(axis=0)).astype(np.float32),
                         np.where(ruled_out, -100, 0).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                  with_spans: bool = True) -> DataFrame:
    """Add columns language, language_share and language_spans (empty unless asked for).

    language is the one that holds most letters of the text; language_share is its part of
    them. Spans have a language and character offsets. A text that is null or has no letter
    is `und` with share 0 and no spans. Columns with one of the new names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    span = "array<struct<start:int,end:int,language:string>>"

    @F.arrow_udf(f"struct<language:string,share:double,spans:{span}>")
    def label(texts: pa.Array) -> pa.Array:
        rows: list[dict] = []
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text.as_py() or "")
            size += len(part[-1])
            if size > _CHARACTERS_AT_ONCE:
                rows += sent.value.label(part, with_spans)
                part, size = [], 0
        rows += sent.value.label(part, with_spans) if part else []
        spans = pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("language", pa.string())]))
        return pa.array(rows, pa.struct(
            [("language", pa.string()), ("share", pa.float64()), ("spans", spans)]))

    found = f"_{uuid.uuid4().hex}"
    return docs.withColumn(found, label(F.col(text))).withColumns({
        "language": F.col(found)["language"], "language_share": F.col(found)["share"],
        "language_spans": F.col(found)["spans"]}).drop(found)


def held_out(key: str) -> Column:
    """A fifth of the rows, by a checksum of the key, that models must not learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))
