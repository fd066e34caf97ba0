"""Packing tokenised documents into as few sequences of fixed length as possible.

Each document's token ids are followed by an end id. Only documents longer than a sequence are cut. Then the pieces are
packed by patterns, short lists of lengths that together fill a sequence:

1. Spark counts the pieces of each length; this histogram has at most one entry for each possible length.
2. Patterns of two to four lengths that fill a sequence exactly are listed from the histogram, and non-negative least
   squares finds how often to use each so that the histogram is matched. The repeat counts are rounded down.
3. What is left is packed best fit: the longest piece first, completed exactly by one or two others if possible.

The plan only says how often to use each pattern. Every piece finds its place in it from its length and its number among
the pieces of that length, so no task ever sees all pieces.

Defined results: null and empty texts are a piece with only the end id; documents with a null id are packed too.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.llm.parts import look_up
from cinerate.llm.ranks import number_within
from cinerate.llm.words import find_words, passes, text_bytes
from cinerate.session import fresh_folder

# Distinct words whose ids a worker process keeps.
KNOWN_WORDS = 1_500_000
# Words that the tokenizer encodes at a time: what it returns for a word takes far more memory than the word's ids.
WORDS_AT_ONCE = 4_000


_BYTES = np.arange(256)
_LETTER = (_BYTES >= 0x41) & (_BYTES <= 0x5A) | (_BYTES >= 0x61) & (_BYTES <= 0x7A)
#: ASCII signs and digits, without the apostrophe, which may belong to the letters after it.
_SIGN = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER & (_BYTES != 0x27)


class WordEncoder:
    """Token ids of texts for tokenizers that drop blanks and never join words across them, nor letters and signs.

    Each distinct word, without the signs around it, is encoded once. Added tokens, such as an end of text, are found in
    the text as it is written, before it is cut into words.

    With ``ignore_case``, words that differ in the case of A-Z only are taken as one.
    """

    def __init__(self, tokenizer: str, ignore_case: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        from tokenizers import Tokenizer

        self.tokenizer, self.ignore_case = Tokenizer.from_str(tokenizer), ignore_case
        self.added = {token.content.encode(): i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.any_added = re.compile(b"|".join(map(re.escape, longest_first)) if self.added else b"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.words, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        sizes, ids = [], [self.ids]
        for some in itertools.batched(texts, WORDS_AT_ONCE):
            own = [x.ids for x in self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)]
            sizes += map(len, own)
            ids.append(np.fromiter(itertools.chain.from_iterable(own), np.uint32))
        sizes = np.array(sizes, np.int32)
        begins = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids = np.concatenate(ids)
        at = np.searchsorted(self.words, hashes)
        self.words, self.begins, self.sizes = (np.insert(old, at, new) for old, new in
                                               ((self.words, hashes), (self.begins, begins), (self.sizes, sizes)))

    def _take_out_added(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The texts with blanks in place of added tokens, and the bytes at which these began and their ids."""
        data, offsets = text_bytes(texts)
        raw = data.tobytes()
        found = [(*match.span(), self.added[match[0]]) for begin, end in itertools.pairwise(offsets.tolist())
                 for match in self.any_added.finditer(raw, begin, end)]
        if not found:
            return texts, np.zeros(0, np.int64), np.zeros(0, np.uint32)
        begins, ends, ids = np.array(found, np.int64).T
        data = data.copy()
        for begin, end in zip(begins.tolist(), ends.tolist()):
            data[begin:end] = 0x20
        blanked = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        return blanked, begins, ids.astype(np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's begin (one more entry at the end)."""
        texts, added_at, added = self._take_out_added(texts)
        words = find_words(texts, lower=self.ignore_case, apart=(_LETTER, _SIGN))
        distinct, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        new = ~look_up(distinct, self.words)[1]
        if new.any():
            data = words.data.tobytes()
            self._learn(distinct[new], [data[a:b].decode() for a, b in
                                        zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())])
        where = look_up(distinct, self.words)[0][number] if len(number) else number
        sizes = self.sizes[where]
        ends = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.repeat(self.begins[where] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        begins = np.concatenate([[0], ends])
        ids = np.insert(ids, begins[np.searchsorted(words.starts, added_at)], added)
        return ids, begins[words.first] + np.searchsorted(added_at, words.offsets)


_encoders: dict[tuple[int, bool], WordEncoder] = {}


def cut_into_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = 4096,
                    end_id: int = 1, ignore_case: bool = False, keep_ids: bool = True) -> DataFrame:
    """Pieces of at most ``length`` ids: ``doc_id, piece, start, length, ids_crc32`` and, with ``keep_ids``, ``ids``.

    ``tokenizer`` is the text of a tokenizer's JSON file, of the kind that ``WordEncoder`` names.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)
    key = (zlib.crc32(tokenizer.encode()), ignore_case)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = WordEncoder(shipped.value, ignore_case)
        for batch in batches:
            for rows in passes(batch, "text"):
                ids, first = _encoders[key].encode(rows["text"])
                pieces = []
                for doc, begin, end in zip(rows["id"].to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                    own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), length)):
                        data = own[start:start + length].tobytes()
                        pieces.append((doc, piece, start, len(data) // 4, zlib.crc32(data), data if keep_ids else None))
                columns = zip(*pieces)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    pieces = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if keep_ids else pieces.drop("ids")


def list_patterns(counts: np.ndarray, most: int = 60_000) -> np.ndarray:
    """Up to four lengths, filled up with 0, that add up to the sequence length; drawn by how common lengths are."""
    full = len(counts) - 1
    lengths = np.flatnonzero(counts[:full])
    if not len(lengths):
        return np.zeros((0, 4), np.int64)
    random = np.random.default_rng(0)
    share = counts[lengths] / counts[lengths].sum()
    draws = max(4, most // len(lengths) // 3)
    first = np.repeat(lengths, draws)
    second, third = (random.choice(lengths, len(first), p=share) for _ in range(2))
    none = np.zeros_like(first)
    found = []
    for given in ((first, none, none), (first, second, none), (first, second, third)):
        rest = full - sum(given)
        there = (rest > 0) & (counts[np.clip(rest, 0, full)] > 0)
        found.append(np.stack([*given, rest], 1)[there])
    return np.unique(np.sort(np.concatenate(found), 1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram, by multiplicative steps."""
    if not len(patterns):
        return np.zeros(0)
    wanted = counts.astype(float).copy()
    wanted[0] = 0
    used = (patterns > 0).astype(float)
    repeats = np.full(len(patterns), wanted.sum() / used.sum())
    aim = (wanted[patterns] * used).sum(1)
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), minlength=len(counts))
        repeats *= aim / np.maximum((made[patterns] * used).sum(1), 1e-12)
    return repeats


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with their repeat counts that use up the histogram ``counts`` (by length, the last is a sequence's)."""
    left, full = counts.astype(np.int64).copy(), len(counts) - 1
    plan = [((full,), int(left[full]))] if left[full] else []
    left[full] = 0

    def take(pattern: tuple[int, ...], most: int) -> None:
        times = min(most, *(int(left[x]) // pattern.count(x) for x in pattern))
        if times > 0:
            plan.append((pattern, times))
            for x in pattern:
                left[x] -= times

    patterns = list_patterns(left)
    repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        take(tuple(int(x) for x in patterns[i] if x), int(repeats[i]))
    while left.any():
        pattern, rest = [], full
        own = left.copy()
        while rest and own[1:rest + 1].any():
            there = np.flatnonzero(own[:rest + 1])
            best = int(there[-1])
            if pattern and best < rest:  # else exactly by two, if possible
                other = rest - there
                pairs = there[(own[other] > 0) & ((other != there) | (own[there] > 1))]
                best = int(pairs[-1]) if len(pairs) else best
            pattern.append(best)
            own[best] -= 1
            rest -= best
        take(tuple(pattern), len(counts) * int(left.max()))
    return plan


def pack(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence. ``length`` is the pieces' column too.

    The pieces are written once to the shared folder, so that they are neither tokenised nor numbered twice.
    """
    spark = pieces.sparkSession
    folder = fresh_folder(spark, "pieces")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.schema(pieces.withColumn("_row", F.lit(0).cast("long")).schema).parquet(folder)
    counts = np.zeros(length + 1, np.int64)
    for row in stored.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    # One entry for each place of a pattern: numbers from ``begin`` of a length go to sequences from ``sequence``.
    used, places, sequence = np.zeros(length + 1, np.int64), [], 0
    for pattern, times in plan_sequences(counts):
        offset = 0
        for size in pattern:
            places.append((size, used[size], sequence, offset))
            used[size] += times
            offset += size
        sequence += times
    sizes, begins, sequences, offsets = np.array(places or [(0, 0, 0, 0)], np.int64).T
    order = np.lexsort((begins, sizes))
    keys, begins, sequences, offsets = (sizes * (1 << 45) + begins)[order], begins[order], sequences[order], offsets[order]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(size: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy()
        at = np.searchsorted(keys, size.to_numpy() * (1 << 45) + number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + number - begins[at]), pa.array(offsets[at])],
                                          ["sequence_id", "offset"])

    placed = number_within(stored, "length", "_row", "_number").withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
