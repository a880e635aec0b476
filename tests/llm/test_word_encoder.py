"""Word-by-word token ids equal those of whole texts, odd characters included."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from starmart.llm import word_encoder
from starmart.llm.packing import default_tokenizer

# Made up to be hard to cut: combining marks, letters that change length in lower case, special tokens, odd spaces.
ODD = ["", "it's", "ΟΔΟΣ. Σ", "J̌ ǰ", "İstanbul, x", "<|endoftext|> <|ENDOFTEXT|>.", "a..b", "1a. b2,", "a\x0bb.\x1cc", "don't.", "漢字. 🙂."]


def test_ids_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(word_encoder, "KNOWN_WORDS", 200)
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("aAbBzéÉßİıΣσ.,!'’ \n\t1٣̧́J<|>-ﬁ漢\x85", k=rng.randint(0, 40))) for _ in range(5000)]
    encoder = word_encoder.WordEncoder(default_tokenizer())
    for part in (texts[:2000], texts[2000:], texts[:50]):
        got = [ids for _, _, found in encoder.encode_column(pa.array(part)) for ids in found]
        want = [np.array(x.ids, "<u4").tobytes() for x in encoder.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        assert got == want
