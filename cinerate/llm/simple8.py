"""Whole numbers packed into 64-bit words, a varying count to a word.

The four highest bits of a word are its selector. It says how many numbers share the other 60 bits, all with fields of
the same width, the first in the lowest bits. A number of more than 60 bits escapes this: it takes two words with
selectors of their own, for its lower and its upper half.

Numbers are packed in blocks of up to ``BLOCK``, and a block begins with a new word. Whoever knows at which word each
block begins can unpack all blocks at once, or only some of them.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: How many numbers a word holds, by selector; 0 is the lower half of an escaped number and 15 its upper half.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.append(60 // np.maximum(COUNTS[:15], 1), 32)
ESCAPE = 15
_LOWER_HALF = np.uint64(0xFFFFFFFF)


def _narrowest(numbers: np.ndarray) -> np.ndarray:
    """The selector with the narrowest fields that each number fits in."""
    if len(numbers) and numbers.max() < len(_SMALL):
        return _SMALL[numbers.astype(np.uint16)]
    return (1 + np.searchsorted(_LIMITS, numbers, side="right")).astype(np.uint8)


_LIMITS = np.uint64(1) << WIDTHS[1:15].astype(np.uint64)
_SMALL = (1 + np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right")).astype(np.uint8)


def encode(numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks, and how many words each block has. ``ends`` is where each block ends in ``numbers``."""
    if not len(numbers):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    # Each block is followed by as many zeros as the fullest word holds, so that no word reaches the next block.
    sizes, gap = np.diff(ends, prepend=0), int(COUNTS.max())
    begins = ends - sizes + gap * np.arange(len(ends))
    spread = np.zeros(len(numbers) + gap * len(ends), np.uint64)
    place = np.arange(len(numbers)) + np.repeat(gap * np.arange(len(ends)), sizes)
    spread[place] = numbers
    narrowest = np.zeros(len(spread), np.uint8)
    narrowest[place] = _narrowest(numbers)
    widest, reach = narrowest.copy(), 1  # the widest field that the next ``reach`` numbers need
    chosen = np.where(widest < ESCAPE, 14, ESCAPE).astype(np.uint8)
    for own in range(13, 0, -1):  # ever more numbers to a word, while all of them fit
        while reach < COUNTS[own]:
            step = min(reach, int(COUNTS[own]) - reach)
            np.maximum(widest[:-step], widest[step:], out=widest[:-step])
            reach += step
        chosen[widest <= own] = own
    # Walk from word to word through all blocks at once.
    is_head, at, end = np.zeros(len(spread), bool), begins, begins + sizes
    while len(at):
        inside = at < end
        at, end = at[inside], end[inside]
        is_head[at] = True
        at = at + COUNTS[chosen[at]]
    heads = np.flatnonzero(is_head)
    chosen = chosen[heads]
    after = np.cumsum(1 + (chosen == ESCAPE))
    words = np.zeros(after[-1], np.uint64)
    for own in np.unique(chosen).tolist():
        first, last = heads[chosen == own], after[chosen == own] - 1
        if own == ESCAPE:
            words[last - 1] = spread[first] & _LOWER_HALF
            words[last] = spread[first] >> np.uint64(32)
        else:
            packed = spread[first]
            for field in range(1, COUNTS[own]):
                packed |= spread[first + field] << np.uint64(field * WIDTHS[own])
            words[last] = packed
        words[last] |= np.uint64(own << 60)
    return words, np.diff(np.append(0, after)[np.searchsorted(heads, begins + sizes)], prepend=0)


def decode(words: np.ndarray, words_of_block: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all blocks, given how many words and how many numbers each block has."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    held = np.append(0, np.cumsum(COUNTS[selectors]))
    ends = np.cumsum(sizes)
    last = np.cumsum(words_of_block)
    # A block's last word may have empty fields, so each block's numbers are counted from its own beginning.
    begin = held[:-1] + np.repeat(ends - sizes - held[last - words_of_block], words_of_block)
    end = np.repeat(ends, words_of_block)
    numbers = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for own in np.unique(selectors).tolist():
        at = np.flatnonzero(selectors == own)
        if own == ESCAPE:
            numbers[begin[at]] = (words[at] & _LOWER_HALF) << np.uint64(32) | words[at - 1] & _LOWER_HALF
        elif own:
            shifts = (np.arange(COUNTS[own]) * WIDTHS[own]).astype(np.uint64)
            fields = begin[at, None] + np.arange(COUNTS[own])
            there = fields < end[at, None]
            numbers[fields[there]] = (words[at, None] >> shifts & np.uint64((1 << int(WIDTHS[own])) - 1))[there]
    return numbers
