"""Finding and removing passages of benchmark items in documents.

The items' words make one generalised suffix automaton, whose states are the word sequences that occur in them. Each
document's words are streamed through it; the automaton always knows the longest item passage that ends at the current
word. Where that is at least ``window`` words long, the words of the window are hits. An item of fewer words, but not
none, is one window as a whole.

Hits are cut out of every document, however little of it they are: a whole item may lie in a long text. A document is
contaminated if its hits make up at least ``coverage`` of its words.
Words are runs of letters a-z (after lower-casing A-Z), digits and non-ASCII characters.

Benchmarks of more than ``AUTOMATON_WORDS`` words are dealt into several automata, which the documents pass one after
another; only one part of the items is in the driver at a time. Documents are never shuffled.

Defined results: null and empty texts have no words and are clean; null items have no windows; an item with a null id
makes hits but isn't listed; repeated item ids are listed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.llm.words import LETTER_OR_DIGIT, cut_words, find_words, passes

AUTOMATON_WORDS = 200_000


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items of each window."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: dict[int, set] = {}
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for item, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.items.setdefault(self._shorten(state, window), set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(self._shorten(state, len(words)), []).append((len(words), item))
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.least = min((min(len(words), window) for _, words in items if words), default=window)

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of ``parent``'s longest sequence followed by ``word``, made apart if longer ones share it."""
        child = self.next[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        own = self._new(self.length[parent] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = own
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = own
            parent = self.link[parent]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def _shorten(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of the sequences of ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def stream(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """For each place where windows end: the index after the last word, the words they cover, the items."""
        state, length = 0, 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            length += 1
            covered, items = 0, set()
            if length >= self.window:
                covered, items = self.window, set(self.items[self._shorten(state, self.window)])
            if self.short:
                shorter = state
                while shorter > 0:
                    for size, item in self.short.get(shorter, ()):
                        if size <= length:
                            covered = max(covered, size)
                            items.add(item)
                    shorter = self.link[shorter]
            if covered:
                yield i, covered, items


def _hits(automaton: ItemAutomaton, words) -> tuple[np.ndarray, dict[int, set]]:
    """Which words lie in windows, and the items by text. Only runs of words that items have are streamed."""
    hit = np.zeros(len(words.hashes), bool)
    items: dict[int, set] = {}
    known = np.isin(words.hashes, automaton.vocabulary)
    text = words.text_of_word()
    if not known.any():
        return hit, items
    joined = known[1:] & known[:-1] & (text[1:] == text[:-1])
    begins = np.flatnonzero(known & ~np.concatenate([[False], joined]))
    ends = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1
    enough = ends - begins >= automaton.least
    for begin, end in zip(begins[enough].tolist(), ends[enough].tolist()):
        for at, covered, found in automaton.stream(words.hashes[begin:end].tolist()):
            hit[begin + at - covered:begin + at] = True
            items.setdefault(int(text[begin]), set()).update(found)
    return hit, items


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                              item_text_col: str = "text", window: int = 13, coverage: float = 0.05) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` (ids as ordered strings) and ``contaminated``.

    All texts lose their hits; texts without hits stay as they are. Columns of the four names that ``docs`` already has are
    replaced.
    """
    added = ("n_words", "n_hit", "items", "contaminated")
    names = [c for c in docs.columns if c not in added]
    marked = "_hit" + "_" * max(map(len, ("", *names)))  # no column of ``docs`` has this name
    size = benchmark.agg(F.sum(F.size(F.split(item_text_col, r"\s+")))).first()[0] or 0
    shards = max(1, math.ceil(size / AUTOMATON_WORDS))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"),
                             F.pmod(F.xxhash64(item_col, item_text_col), F.lit(shards)).alias("shard"))
    found = docs.select(*(F.col(f"`{c}`") for c in names), F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"), F.lit(b"").alias(marked))
    schema = ", ".join(f"`{c}` {kind}" for c, kind in found.dtypes)

    def stream(own: list[tuple[str | None, list[int]]], last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton(own, window)
            for batch in batches:
                for rows in passes(batch, text_col):
                    words = find_words(rows[text_col], LETTER_OR_DIGIT, lower=True)
                    hit, listed = _hits(automaton, words)
                    counts = np.diff(words.first)
                    known = [np.frombuffer(x, np.uint8) if x else None for x in rows[marked].to_pylist()]
                    for i, x in enumerate(known):
                        if x is not None:
                            hit[words.first[i]:words.first[i + 1]] |= np.unpackbits(x, count=counts[i]).astype(bool)
                    ids = [sorted({*old, *(x for x in listed.get(i, ()) if x is not None)})
                           for i, old in enumerate(rows["items"].to_pylist())]
                    text = words.text_of_word()
                    hits = np.bincount(text[hit], minlength=len(counts))
                    columns = {c: rows[c] for c in names}
                    marks = [b""] * len(counts)
                    if last:
                        columns[text_col] = cut_words(words, hit, rows[text_col])
                    else:
                        for i in np.flatnonzero(hits):
                            marks[i] = np.packbits(hit[words.first[i]:words.first[i + 1]]).tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [*columns.values(), pa.array(counts, pa.int64()), pa.array(hits, pa.int64()),
                         pa.array(ids, pa.list_(pa.string())), pa.array(marks, pa.binary())],
                        [*columns, "n_words", "n_hit", "items", marked])
        return run

    for shard in range(shards):
        rows = items.where(F.col("shard") == shard).select("item", "text").toArrow()
        words = find_words(rows["text"], LETTER_OR_DIGIT, lower=True)
        own = [(item, words.hashes[a:b].tolist()) for item, a, b in zip(rows["item"].to_pylist(), words.first, words.first[1:])]
        found = found.mapInArrow(stream(own, shard == shards - 1), schema)
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return found.drop(marked).withColumn("contaminated", (n_hit > 0) & (n_hit >= F.lit(coverage) * n_words - F.lit(1e-9)))
