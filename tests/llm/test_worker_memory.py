"""What worker processes keep or hold while they read words, on texts made up for the tests."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from cinerate.llm import packing, words


def test_long_texts_leave_nothing_behind():
    text = "ab " * (words.PASS_BYTES // 2)
    found = words.find_words(pa.array([text, "ab"]))
    assert len(set(found.hashes.tolist())) == 1
    assert all(len(known) <= words.PASS_BYTES + 1 for known in words._powers.values())


def test_new_words_are_encoded_some_at_a_time(monkeypatch):
    monkeypatch.setattr(packing, "WORDS_AT_ONCE", 10, raising=False)
    sizes = []

    def encode(texts, add_special_tokens):
        sizes.append(len(texts))
        return [SimpleNamespace(ids=[int(x), 7][:1 + int(x) % 2]) for x in texts]

    encoder = packing.WordEncoder.__new__(packing.WordEncoder)
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=encode)
    encoder._forget()
    encoder._learn(np.arange(25, dtype=np.uint64), [str(x) for x in range(25)])
    assert max(sizes) == 10 and sum(sizes) == 25
    assert [encoder.ids[b:b + n].tolist() for b, n in zip(encoder.begins, encoder.sizes)] == [[x, 7][:1 + x % 2] for x in range(25)]
