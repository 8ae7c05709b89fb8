"""Byte-pair encoding and decoding with a public tokenizer file.

The last token of a word's encoding follows from the last tokens of its prefixes: it is the
one vocabulary entry that ends the word and can stand behind what comes before it. So the
distinct words of a batch are walked in the order of a trie, depth first, and a prefix that
several words share is worked out once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lapse.llm.workers import build_once

WORD_END = "</w>"

#: Strings that Python's split() drops but that are not white space in a tokenizer file.
_SEPARATORS = regex.compile("[\x1c-\x1f]")

#: Capitals of Unicode 16 and 17, which Python's tables may lack, and their small letters.
LATER_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3,
    0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
    **{capital: capital + 0x20 for capital in range(0x10D50, 0x10D66)},
    **{capital: capital + 0x1B for capital in range(0x16EA0, 0x16EB9)},
}
_LATER_CAPITAL = re.compile(f"[{''.join(map(chr, LATER_CAPITALS))}]")

#: Ranges with all letters and digits that came after Unicode 16. The regex module knows them, the
#: tokenizers library doesn't yet.
LATER_LETTERS = [
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC),
    (0x208F, 0x208F), (0x209D, 0x209F), (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4),
    (0xA7DD, 0xA7F1), (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959),
    (0x10EC5, 0x10EEE), (0x11B0A, 0x11B0A), (0x11DB0, 0x11DF1), (0x1246F, 0x1246F),
    (0x12475, 0x1247F), (0x12550, 0x12686),
    (0x16EA0, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA),
    (0x18D09, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DFFF), (0x1E6C0, 0x1E6FF), (0x2B73A, 0x2B73F),
    (0x2B81E, 0x2B81E), (0x2CEA2, 0x2CEAD), (0x323B0, 0x3FC3F),
]

#: Encodings kept within a partition; beyond this it starts anew, so memory is bounded.
KNOWN_WORDS = 250_000


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in the vocabulary, and their bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def with_known_letters(pattern: str) -> str:
    r"""The pattern (in the form of regex.V1) with \p{L} and \p{N} as of Unicode 16."""
    later = "".join(f"{chr(first)}-{chr(last)}" for first, last in LATER_LETTERS)
    for kind in r"\p{L}", r"\p{N}":
        pattern = pattern.replace(kind, f"[{kind}--[{later}]]")
    return pattern


class WordEncoder:
    """Encodes lower-case words that end with an end-of-word mark.

    `source` is the text of a tokenizer file of this kind: byte-level BPE with the suffix
    </w>, a split pattern, and special tokens that are matched in the raw text.
    """

    def __init__(self, source: str):
        file = json.loads(source)
        model, letters = file["model"], byte_letters()
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"not a byte-pair vocabulary with word ends in {WORD_END}")
        self.text = {i: token.encode() for token, i in model["vocab"].items()}
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for token, i in model["vocab"].items():
            ends = token.endswith(WORD_END)
            data = bytes(letters[c] for c in (token[:-len(WORD_END)] if ends else token))
            (self.final if ends else self.inner)[data] = i
        self.longest = max(map(len, [*self.inner, *self.final]))
        # For each merge of two tokens its rank, and for its result the rank and both parts.
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            left, right = model["vocab"][a], model["vocab"][b]
            self.rank[left, right] = rank
            self.made.setdefault(model["vocab"][a + b], (rank, left, right))
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.text |= {i: token.encode() for token, i in self.special.items()}
        self.specials = regex.compile(
            f"({'|'.join(map(regex.escape, self.special))})" if self.special else "(?!)()")
        pattern = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.ascii_pieces = regex.compile(pattern)
        self.pieces = regex.compile(with_known_letters(pattern), regex.V1)
        # Tokens that their own text is not encoded to never occur.
        for tokens in self.inner, self.final:
            for data, i in list(tokens.items()):
                if i in self.made:
                    rank, left, right = self.made[i]
                    if not self._undisturbed(left, right, rank):
                        del tokens[data]
        self.packed = {i: i.to_bytes(4, "little") for i in self.text}
        self.adjacent: dict[int, bool] = {}
        # Encodings by chunk of text; special tokens stand under their ids.
        self.known: dict[str | int, bytes] = dict(self.packed)

    def _undisturbed(self, left: int, right: int, until: int) -> bool:
        """Whether two neighbours form as they are, up to the merge of rank `until`.

        Their merges are undone from the last one back. In between, the two symbols at the
        border must never have had a merge that came before the one that consumed either.
        """
        left_until = right_until = until
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                left_until, _, left = made_left
            elif made_right:
                right_until, right, _ = made_right
            else:
                return True

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Token ids of each word as 32-bit little-endian integers."""
        adjacent, longest, packed = self.adjacent, self.longest, self.packed
        found: dict[bytes, bytes] = {}
        # For the first i bytes of the word: the last token, and where that token begins.
        last, begins = [-1], [0]
        before = b""
        for word in sorted(words):
            size = len(word)
            shared = 1
            while word[:shared] == before[:shared] and shared < size:
                shared += 1
            del last[shared:], begins[shared:]
            for end in range(shared, size + 1):
                tokens = self.inner if end < size else self.final
                for begin in range(end - longest if end > longest else 0, end):
                    token = tokens.get(word[begin:end])
                    if token is None:
                        continue
                    if begin:
                        pair = last[begin] << 32 | token
                        if pair not in adjacent:
                            adjacent[pair] = self._undisturbed(last[begin], token, len(self.rank))
                        if not adjacent[pair]:
                            continue
                    last.append(token)
                    begins.append(begin)
                    break
                else:
                    raise ValueError(f"the vocabulary has no symbol for {word[end - 1:end]!r}")
            ids, end = [], size
            while end:
                ids.append(packed[last[end]])
                end = begins[end]
            found[word] = b"".join(ids[::-1])
            # The last state belongs to the whole word, not to a prefix of others.
            del last[size:], begins[size:]
            before = word[:-1]
        return found

    def chunks(self, text: str) -> list[str | int]:
        """The text between white space, lower-cased and composed, and ids of special tokens."""
        found: list[str | int] = []
        for i, part in enumerate(self.specials.split(text)):
            if i % 2:
                found.append(self.special[part])
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                if _LATER_CAPITAL.search(part):
                    part = part.translate(LATER_CAPITALS)
            part = part.lower()
            found += regex.findall(r"\S+", part) if _SEPARATORS.search(part) else part.split()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as 32-bit little-endian integers."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        known = self.known
        chunked = [self.chunks(text) for text in texts]
        pieces = {chunk: (self.ascii_pieces if chunk.isascii() else self.pieces).findall(chunk)
                  for chunk in set().union(*chunked).difference(known)}
        words = self.encode_words({p.encode() for found in pieces.values() for p in found})
        for chunk, found in pieces.items():
            known[chunk] = b"".join([words[p.encode()] for p in found])
        return [b"".join(map(known.__getitem__, chunks)) for chunks in chunked]

    def forget(self) -> None:
        """Free what was learned from texts."""
        self.known = dict(self.packed)
        self.adjacent = {}

    def decode(self, ids: bytes) -> bytes:
        """The tokens' text, joined by spaces, as the file names no decoder."""
        return b" ".join([self.text[i] for i in np.frombuffer(ids, "<u4").tolist()])


def tokenizer_source(path: str | None = None) -> str:
    """The text of a tokenizer file; by default word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


_TEXTS_AT_ONCE = 250


def with_tokens(docs: DataFrame, text: str = "text", path: str | None = None,
                keep_ids: bool = True) -> DataFrame:
    """Add columns n_tokens, ids_sha256, decoded_sha256 and, if asked for, token_ids.

    token_ids is binary: 32-bit little-endian integers. A null text counts as empty. The
    file is read by the driver and sent to every worker; its size is that of a vocabulary.
    Columns of the documents with one of the new names are replaced.

    Rows are handed back a few hundred at a time, so a worker never holds the ids of more.
    """
    source = tokenizer_source(path)
    key = sha256(source.encode()).hexdigest()
    sent = docs.sparkSession.sparkContext.broadcast(source)
    fields = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    if keep_ids:
        fields["token_ids"] = "binary"
    docs = docs.drop(*fields)
    added_columns = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(added_columns).fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build_once(key, lambda: WordEncoder(sent.value))
        try:
            for batch in batches:
                for begin in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                    part = batch.slice(begin, _TEXTS_AT_ONCE)
                    texts = part.column(text).to_pylist()
                    ids = encoder.encode([value or "" for value in texts])
                    added = [
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array([sha256(i).hexdigest() for i in ids]),
                        pa.array([sha256(encoder.decode(i)).hexdigest() for i in ids]),
                        pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, *added[:len(fields)]], [*part.schema.names, *fields])
        finally:
            encoder.forget()

    return docs.mapInArrow(encode, schema)
