"""Find passages of benchmark items inside documents.

Every window of ten consecutive item words is a pattern of one Aho-Corasick automaton, so
a document is scanned once however many items there are. The scan runs over the words
joined by single spaces, and each hit is mapped back to characters of the original text.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import characters_before, folded_word_spans, folded_words
from lapse.llm.workers import build_once

_HITS = "array<struct<item_id:string,first_word:int,last_word:int,start:int,end:int>>"


def item_windows(items: list[tuple[str | None, bytes]], window: int) -> dict[bytes, list[str | None]]:
    """Each window of item words, joined by spaces, with the items that hold it."""
    found: dict[bytes, list[str | None]] = defaultdict(list)
    for item_id, text in items:
        words = folded_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            holders = found[b" ".join(words[i:i + window])]
            if item_id not in holders:
                holders.append(item_id)
    return dict(found)


def _automaton(windows: dict[bytes, list[str | None]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for words, items in windows.items():
        # One character per byte: offsets found in the scan are byte offsets.
        key = f" {words.decode('latin-1')} "
        automaton.add_word(key, (len(key), words.count(b" ") + 1, items))
    automaton.make_automaton()
    return automaton


def find_items(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[dict]]:
    """The number of words, and the stretches of words that each item covers."""
    words = folded_words(text)
    joined = f" {b' '.join(words).decode('latin-1')} "
    matches = list(automaton.iter(joined)) if words and len(automaton) else []
    if not matches:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    firsts = np.searchsorted(spaces, [end - value[0] + 1 for end, value in matches])
    by_item: dict[str, list[list[int]]] = defaultdict(list)
    for first, length, items in sorted(
            (int(f), value[1], value[2]) for f, (_, value) in zip(firsts, matches)):
        for item in items:
            spans = by_item[item]
            if spans and first <= spans[-1][1] + 1:
                spans[-1][1] = max(spans[-1][1], first + length - 1)
            else:
                spans.append([first, first + length - 1])
    stretches = [(item, a, b) for item, spans in by_item.items() for a, b in spans]
    at = folded_word_spans(text)
    starts = characters_before(text, at[[a for _, a, _ in stretches], 0])
    ends = characters_before(text, at[[b for _, _, b in stretches], 1])
    return len(words), [
        {"item_id": item, "first_word": a, "last_word": b, "start": int(s), "end": int(e)}
        for (item, a, b), s, e in zip(stretches, starts, ends)]


def _slices(benchmark: DataFrame, item_id: str, item_text: str,
            slice_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in lists of bounded size, read one partition at a time."""
    part: list[tuple[str | None, bytes]] = []
    size = 0
    rows = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("string"), F.col(item_text).cast("binary"))
    for item, text in rows.toLocalIterator():
        part.append((item, bytes(text)))
        size += len(text)
        if size >= slice_bytes:
            yield part
            part, size = [], 0
    yield part


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 10,
                       slice_bytes: int = 2_000_000) -> DataFrame:
    """Add columns n_words, n_hit and hits to the documents.

    hits lists, for each item, the stretches of its windows in the document, in words and
    in characters of the original text (ends: last word inclusive, character exclusive).
    n_hit is the number of words in any stretch. An item shorter than a window counts as
    one window; items and documents without words, and null ones, match nothing. Items without
    an id count as one item whose id is null. Columns of the documents with one of the new names
    are replaced.

    The automaton is sent to every worker, so its size is bounded: items beyond
    slice_bytes of text go to further automata, each of which scans the documents again.
    """
    scans = []
    out = docs
    for k, items in enumerate(_slices(benchmark, item_id, item_text, slice_bytes)):
        if k and not items:
            break
        patterns = docs.sparkSession.sparkContext.broadcast(item_windows(items, window))
        scans.append(f"_scan_{uuid.uuid4().hex}")
        out = out.withColumn(scans[-1], _scan(patterns, uuid.uuid4().hex)(
            F.col(text).cast("binary")))
    hits: Column = F.flatten(F.array(*[F.col(scan)["hits"] for scan in scans]))
    out = out.withColumns({"n_words": F.col(scans[0])["n_words"], "hits": hits})
    covered = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h["first_word"], h["last_word"]))))
    return out.withColumn("n_hit", F.size(covered).cast("long")).drop(*scans)


def _scan(patterns, key: str):
    @F.arrow_udf(f"struct<n_words:long,hits:{_HITS}>")
    def scan(texts: pa.Array) -> pa.Array:
        automaton = build_once(key, lambda: _automaton(patterns.value))
        found = [find_items(text.as_py() or b"", automaton) for text in texts]
        kind = pa.list_(pa.struct([
            ("item_id", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()),
            ("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()),
             pa.array([hits for _, hits in found], kind)], ["n_words", "hits"])

    return scan


def contamination_report(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per document: how much of it is hit, and by how many items.

    All items without an id count as one, which the digest of the ids leaves out.
    """
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    return found.select(
        doc_id, "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
