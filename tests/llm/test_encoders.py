"""Tokens found word by word equal those of whole texts. All texts are made
up for the tests: words between every kind of white space, odd letters and
special tokens spelled out."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripyard.llm import encoders
from tripyard.llm.encoders import WordEncoder, tokenizer_path

PARTS = [
    *("a", "b ", " ", "  ", "\n", " \n", "\t", "é", "É", "1", "!", "'s", "don't,", "Ġ", "日", "\x1c", "\x85", "\xa0", " ", "x y", "\r\n"),
    *("<|endoftext|>", "<|startoftext|>", "🙂", "\x00", "İ", "ΑΣ", "́", "w" * 70),
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    drawn = random.Random(1)
    texts = ["".join(drawn.choices(PARTS, k=drawn.randint(0, 14))) for _ in range(5000)]
    path = tokenizer_path(name)
    encoder, whole = WordEncoder(path), Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for begin in range(0, len(texts), 1000):
        ids, edges = encoder.encode(pa.array([*texts[begin : begin + 1000], None]))
        found = [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        assert found == [text.ids for text in whole[begin : begin + 1000]] + [[]]


def test_memory_for_known_words_is_bounded(monkeypatch):
    monkeypatch.setattr(encoders, "TABLE_BYTES", 100_000)
    encoder = WordEncoder(tokenizer_path("byte_bpe_50k.json"))
    for turn in range(20):
        unspaced = "".join(chr(0x4E00 + (turn * 997 + i) % 9000) for i in range(20_000))
        encoder.encode(pa.array([unspaced, " ".join(f"word{turn}x{i}" for i in range(900))]))
        assert encoder.keys.nbytes + encoder.sizes.nbytes + encoder.place.nbytes + encoder.ids.nbytes <= 100_000
    assert len(encoder.keys)
