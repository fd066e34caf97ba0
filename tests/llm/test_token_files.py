"""Packed numbers and token files against what went in."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinerate.llm.simple8 import decode, encode
from cinerate.llm.token_files import read_token_files, write_token_files


@pytest.mark.parametrize("largest", [1, 2, 50, 49_000, 1 << 31, 1 << 59, (1 << 64) - 1])
def test_numbers_of_any_size_come_back(largest):
    random = np.random.default_rng(largest % 1000)
    for n in (0, 1, 7, 3000):
        numbers = random.integers(0, largest, n, np.uint64, endpoint=True)
        numbers = np.where(random.random(n) < 0.5, numbers, numbers % np.uint64(7))
        ends = np.unique(np.append(random.integers(1, n + 1, 5), n)) if n else np.zeros(0, np.int64)
        words, words_of_block = encode(numbers, ends)
        assert (decode(words, words_of_block, np.diff(ends, prepend=0)) == numbers).all()
        if n == 3000 and len(ends) > 2:  # some blocks alone
            begin, stop = words_of_block[0], words_of_block[:3].sum()
            assert (decode(words[begin:stop], words_of_block[1:3], np.diff(ends)[:2]) == numbers[ends[0]:ends[2]]).all()


def test_small_numbers_share_words():
    words, _ = encode(np.ones(600, np.uint64), np.array([600]))
    assert len(words) == 10


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("files", [1, 3, None, 50])
def test_files_hold_every_id_in_order(spark, scratch, tokenizer, files):
    texts = [None, "", " \n", "One", "# # é ü <|endoftext|> x", "word " * 5000, *(f"text number {i}, again and again" for i in range(300))]
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)] + [(0, None, "x"), (None, "without an id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5)  # ``file`` is a column of the files too
    write_token_files(docs, f"{scratch}/tokens", tokenizer, ignore_case=True, files=files)
    found = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r["start"])
    plain, start = Tokenizer.from_str(tokenizer), 0
    expected = []
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        expected.append((doc, start, len(ids) // 4, zlib.crc32(ids), ids))
        start += len(ids) // 4
    assert [tuple(r) for r in found] == expected


def test_no_documents(spark, scratch, tokenizer):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", tokenizer)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
