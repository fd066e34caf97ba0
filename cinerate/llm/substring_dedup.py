"""Removing passages that repeat earlier documents.

A window is a run of consecutive words (13 by default). Each word covered by a window whose words also start in a
document with a smaller id is removed; windows are judged on the input texts, not on what is left of them.

1. Every part of the corpus sends fingerprints of its distinct windows, each with the smallest id that has it. That
   confirms which passages recur anywhere and which document has them first.
2. Every part compiles the recurring passages that occur in it into Aho-Corasick automata, whose letters are whole
   words, and streams all its documents through them to locate every occurrence.

The text is shuffled once, whatever the number of copies. An automaton holds at most ``AUTOMATON_PASSAGES`` pieces;
a part with more compiles several, one after another.

Defined results: a null text has no words and stays null; a text without words stays as it is; documents with a null
id are neither changed nor do they change others; copies that share one id do not remove each other's words.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.llm import parts
from cinerate.llm.words import cut_words, find_words, windows

AUTOMATON_PASSAGES = 100_000


def _recurring(words, hashes, starts, ids, known, shared, owners) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct windows that more than one document has: fingerprints in order, first owners, first words."""
    text = words.text_of_word()[starts]
    distinct, at, copies = np.unique(hashes, return_index=True, return_counts=True)
    where, there = parts.look_up(distinct, shared)
    owner = np.where(known[text[at]], ids[text[at]], np.iinfo(np.int64).max)
    if len(owners):
        owner = np.where(there, np.minimum(owner, owners[where]), owner)
    several = there | (copies > 1)
    return distinct[several], owner[several], starts[at[several]]


def _letters(words: np.ndarray) -> np.ndarray:
    """Three letters for each word number. A node of an automaton then has at most 128 children of one place."""
    return np.stack([0x100 + (words >> 14), 0x200 + (words >> 7 & 127), 0x300 + (words & 127)], 1)


def _locate(words, block: int, anchors: np.ndarray) -> np.ndarray:
    """First word of every occurrence, in any of the texts, of the ``block`` words at one of the ``anchors``."""
    found = [np.zeros(0, np.int64)]
    for begin in range(0, len(anchors), AUTOMATON_PASSAGES):
        own = anchors[begin:begin + AUTOMATON_PASSAGES]
        vocabulary = np.unique(words.hashes[(own[:, None] + np.arange(block)).ravel()])
        number, there = parts.look_up(words.hashes, vocabulary)
        # Only runs of at least ``block`` words of the passages can hold one; a word that none has ends each run.
        edges = np.flatnonzero(np.diff(there.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= block]
        change = np.bincount(edges[:, 0], minlength=len(there) + 2) - np.bincount(edges[:, 1] + 1, minlength=len(there) + 2)
        streamed = np.flatnonzero(np.cumsum(change)[:len(there)] > 0)
        letters = np.where(there[streamed, None], _letters(number[streamed]), 0x400)
        text = letters.astype("<u2").tobytes().decode("utf-16-le")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        passages = _letters(number[(own[:, None] + np.arange(block)).ravel()]).astype("<u2").tobytes().decode("utf-16-le")
        for i in range(0, len(passages), 3 * block):
            automaton.add_word(passages[i:i + 3 * block], i)
        automaton.make_automaton()
        ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
        found.append(streamed[ends // 3 - block + 1])
    return np.concatenate(found)


def _occurrences(words, size: int, hashes, starts, recurring, owners, first) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window that is one of the recurring ones, and the first document that has it.

    A window of ``size`` words holds a whole block of about half its length wherever such blocks are laid end to end.
    The automata look for these blocks; each window around a hit is then confirmed by its fingerprint.
    """
    block = (size + 1) // 2
    anchors = np.unique(-(-first // block) * block)
    hits = _locate(words, block, anchors)
    near = np.zeros(len(words.hashes) + size, bool)
    for k in range(size - block + 1):
        near[hits - k] = True  # an index below 0 wraps to the unused end
    at = np.flatnonzero(near[starts])
    where, there = parts.look_up(hashes[at], recurring)
    return starts[at[there]], owners[where[there]]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """``docs`` with the repeated passages cut out of the text, plus ``n_words`` and ``n_removed`` (of the input).

    Columns of these two names that ``docs`` already has are replaced.
    """
    n = parts.count_parts(docs, text_col)
    others = [c for c in docs.columns if c not in (id_col, text_col, "n_words", "n_removed")]
    dealt = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(n)).cast("int").alias("part"),
                        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        *(F.col(f"`{c}`").alias(f"other{i}") for i, c in enumerate(others)))

    def send(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        table = table.filter(pc.is_valid(table["id"])).sort_by("id")
        words = find_words(table["text"])
        hashes, starts = windows(words, window)
        at = np.sort(np.unique(hashes, return_index=True)[1])
        return parts.send(part, n, hashes[at], table["id"].to_numpy()[words.text_of_word()[starts[at]]])

    def clean(table: pa.Table, shared: pa.Table) -> pa.Table:
        table = table.sort_by("id")  # nulls are last
        known = pc.is_valid(table["id"]).to_numpy()
        ids = pc.fill_null(table["id"], 0).to_numpy()
        words = find_words(table["text"])
        hashes, starts = windows(words, window)
        shared_hashes, owners, _ = parts.unpack(shared, n)
        begins, owner = _occurrences(words, window, hashes, starts,
                                     *_recurring(words, hashes, starts, ids, known, shared_hashes, owners))
        text = words.text_of_word()
        begins = begins[known[text[begins]] & (owner < ids[text[begins]])]
        n_words = len(words.hashes)
        removed = np.cumsum(np.bincount(begins, minlength=n_words + 1)
                            - np.bincount(begins + window, minlength=n_words + 1))[:n_words] > 0
        counts = np.diff(words.first)
        gone = np.bincount(text[removed], minlength=len(counts))
        return pa.table([table["id"], cut_words(words, removed, table["text"]), pa.array(counts, pa.int64()),
                         pa.array(gone, pa.int64()), *(table[f"other{i}"] for i in range(len(others)))],
                        ["id", "text", "n_words", "n_removed", *(f"other{i}" for i in range(len(others)))])

    types = dict(dealt.dtypes)
    schema = ", ".join(["id long", "text string", "n_words long", "n_removed long",
                        *(f"other{i} {types[f'other{i}']}" for i in range(len(others)))])
    sent = dealt.groupBy("part").applyInArrow(send, parts.SENT)  # the same columns as below, so that texts move once
    cleaned = dealt.groupBy("part").cogroup(parts.shared_with_others(sent, n).groupBy("part")).applyInArrow(clean, schema)
    names = {id_col: "id", text_col: "text"} | {c: f"other{i}" for i, c in enumerate(others)}
    return cleaned.select(*(F.col(names[c]).alias(c) for c in docs.columns if c in names), "n_words", "n_removed")
