"""Encoding and decoding against the library that the vocabulary file is made for."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from lapse.llm.bpe import WordEncoder, tokenizer_source, with_tokens

TEXTS = [
    "", " ", "Hello  World's it'S I'LL 12é x\x00y\x1cz\x85", "<|endoftext|> a<|startoftext|>B <|END",
    "中文 ﬁ ΑΣ Σ İ 👩‍👩 a_b", "é 가", "hahahahahaha" * 50, "-" * 3000, "''s ''' 's",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_equals_library(library):
    rng = random.Random(6)
    letters = "aeinorst" * 3 + "bcdéüßñ'.,!0 9 \n" + "çk😀中"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(1500)]
    encoder = WordEncoder(tokenizer_source())
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids).decode() == library.decode(expected, skip_special_tokens=False)


def test_every_character_equals_library(library):
    encoder = WordEncoder(tokenizer_source())
    letters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    for begin in range(0, len(letters), 50_000):
        texts = [f"a{c}b {c}1" for c in letters[begin:begin + 50_000]]
        expected = library.encode_batch(texts, add_special_tokens=False)
        assert [text for text, ids, e in zip(texts, encoder.encode(texts), expected)
                if np.frombuffer(ids, "<u4").tolist() != e.ids] == []


def test_columns_and_odd_rows(spark, library):
    rows = [(i, text, "old") for i, text in enumerate([*TEXTS, None, TEXTS[2]])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    for row in with_tokens(frame).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        data = np.array(ids, "<u4").tobytes()
        assert (row.n_tokens, bytes(row.token_ids)) == (len(ids), data)
        assert row.ids_sha256 == sha256(data).hexdigest()
        assert row.decoded_sha256 == sha256(
            library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert with_tokens(frame.limit(0), keep_ids=False).count() == 0
