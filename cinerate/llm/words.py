"""Words and word windows of whole texts, found and fingerprinted on the bytes of an Arrow string column.

A task handles all texts of a batch as one byte array, so the work per text is a few vectorised passes instead of a
Python loop. Fingerprints are 64-bit; they depend only on the words, never on the position, the batch or the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one vectorised pass handles; a longer single text is handled alone.
PASS_BYTES = 512 << 10

_BYTES = np.arange(256)
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: a-z, 0-9 and every byte of a non-ASCII character; upper-case letters are lower-cased first.
LETTER_OR_DIGIT = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
#: A-Z to a-z, all other bytes unchanged.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(_BYTES + 1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; those for one pass are kept, more are made anew so that no process keeps them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, PASS_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= PASS_BYTES + 1:
            _powers[base] = known
    return known[:n]


class Words(NamedTuple):
    """Words of a column of texts: ``first[i]`` is the index of text i's first word, ``first[-1]`` the word count."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array and where each begins; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(column: pa.Array | pa.ChunkedArray, letters: np.ndarray = NOT_BLANK, lower: bool = False,
               apart: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Maximal runs of ``letters`` bytes in every text, with a fingerprint each.

    Runs are also cut between a byte of the one kind and a byte of the other kind that ``apart`` names.
    """
    data, offsets = text_bytes(column)
    seen = LOWER[data] if lower else data
    inside = letters[seen]
    edges = offsets[:-1][np.diff(offsets) > 0]
    joined = inside[1:] & inside[:-1]
    if apart:
        one, other = (kind[data] for kind in apart)
        joined &= ~(one[1:] & other[:-1] | other[1:] & one[:-1])
    before = np.empty_like(inside)
    before[1:] = joined
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = joined
    after[edges - 1] = False  # edges[0] is 0, so this also ends the last text
    ends = np.flatnonzero(inside & ~after) + 1
    if len(starts):
        values = np.where(letters, _CODES, np.uint64(0))[seen]
        values *= _power(_BASE, len(seen))
        hashes = np.add.reduceat(values, starts)
        hashes *= _power(pow(_BASE, -1, 1 << 64), len(seen))[starts]
        hashes = mix(hashes)
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def windows(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and first word of every run of ``size`` words within one text, in order.

    With ``short``, a text of fewer words, but not none, is one window of all its words.
    """
    counts = np.diff(words.first)
    n = len(words.hashes)
    left = np.repeat(words.first[1:], counts) - np.arange(n)
    starts = np.flatnonzero(left >= size)
    hashes = np.zeros(max(0, n - size + 1), np.uint64)
    if len(hashes):
        for k in range(size):
            hashes *= _STEP
            hashes += words.hashes[k:n - size + 1 + k]
    hashes = mix(hashes[starts] + np.uint64(size))
    few = np.flatnonzero((counts > 0) & (counts < size)) if short else ()
    if len(few):
        more = np.zeros(len(few), np.uint64)
        for i, text in enumerate(few):
            total = 0
            for h in words.hashes[words.first[text]:words.first[text + 1]].tolist():
                total = (total * int(_STEP) + h) & 0xFFFFFFFFFFFFFFFF
            more[i] = (total + int(counts[text])) & 0xFFFFFFFFFFFFFFFF
        starts = np.concatenate([starts, words.first[few]])
        hashes = np.concatenate([hashes, mix(more)])
        order = np.argsort(starts, kind="stable")
        starts, hashes = starts[order], hashes[order]
    return hashes, starts


def cut_words(words: Words, removed: np.ndarray, column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts without the removed words and the blanks after them."""
    following = np.append(words.starts[1:], len(words.data))
    last = words.first[1:][np.diff(words.first) > 0] - 1
    following[last] = words.offsets[1:][np.diff(words.first) > 0]
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts[removed]] += 1
    change[following[removed]] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets].astype(np.int64)
    kept = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(words.data[keep].tobytes()))
    return pc.if_else(pc.is_valid(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column), kept, None).cast(pa.string())


def passes(rows: pa.RecordBatch | pa.Table, text: str, most: int = PASS_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """``rows`` cut into pieces of about ``most`` bytes of text, whole texts only."""
    sizes = pc.fill_null(pc.binary_length(rows.column(text)), 0).to_numpy(zero_copy_only=False) \
        if isinstance(rows, pa.RecordBatch) else pc.fill_null(pc.binary_length(rows.column(text)), 0).to_numpy()
    if not len(sizes):
        return
    total = np.cumsum(sizes, dtype=np.int64)
    begin = 0
    while begin < len(sizes):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + most, side="right")))
        yield rows.slice(begin, end - begin)
        begin = end
