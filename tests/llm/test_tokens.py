"""Token ids of texts made up of what is hard to cut, against the tokenizer on whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from carepath.llm import tokens

PARTS = [
    "a", "word", "Bé", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x1c", "\u0085", "\u00a0", "\u1680", "\u2003", "\u200b", "\u3000",
    ".", "!?", "'s", "1", "23", "ñ", "й", "中", "か", "한", "<|endoftext|>",
]


@pytest.mark.parametrize("slice_bytes", [1 << 20, 40])
def test_ids_equal_those_of_whole_texts(monkeypatch, slice_bytes):
    monkeypatch.setattr(tokens, "SLICE_BYTES", slice_bytes)
    draw = random.Random(4)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(25))) for _ in range(5000)] + [None, "", "x" * 5000, "long text " * 500]
    whole = Tokenizer.from_file(tokens.tokenizer_file())
    whole.encode_special_tokens = True
    expected = [np.array(x.ids, "<u4").tobytes() for x in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = tokens.Encoder(tokens.tokenizer_file())
    assert list(encoder.encode(texts)) == expected
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 10)  # forgets between slices
    assert list(encoder.encode(texts)) == expected
