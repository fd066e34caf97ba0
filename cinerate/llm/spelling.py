"""Spelling variants: words that differ by one letter, grouped under the most common of them.

Two words are near if one inserted, deleted or replaced letter makes them equal. That is so exactly when the letters
that they share at the beginning and those that they share at the end together number at least one less than the longer
word has. Common beginnings and ends are found densely: words are rows of padded matrices of code points, and a block of
rows is compared with the rows a fixed distance further on, all at once.

Only blocks whose words may be near are compared. The places where the longer word can differ are cut into spans of two
letters; words that are near at a span have the same letters before and after it, so such words lie in one block. A block
therefore differs in up to three letters only, which bounds its size by the alphabet, not by the number of words (words
of more than ``2 * MOST_SPANS`` letters have longer spans, but share more letters).

A word's form is its most common near word, if that is ``ratio`` times as common as the word itself. Following the forms
leads to the root. Each form is ``ratio`` times as common as the one before, so these chains are short.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF of whole texts; A-Z are lower-cased.

Defined results: null and empty texts have no words; repeated rows count each time; of equally common near words the first
in code-point order is the form; a run of letters is one word at any length. Other columns don't matter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.session import fresh_folder

SPAN = 2
MOST_SPANS = 8
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Code points in a matrix, unless one block is larger.
MATRIX = 1 << 22

# In Latin-1 each of the letters is one byte; everything else becomes a blank.
_LETTERS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0xC0 else 0x20 for c in range(256))


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` of all words of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                               pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(counts) > COUNTED_WORDS:
                    yield found()
                    counts = Counter()
        yield found()

    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _spans(length: int) -> np.ndarray:
    """Where the spans of a word of ``length`` letters begin and end, the letter too many left out."""
    number = max(1, min(MOST_SPANS, -(-(length - 1) // SPAN)))
    return (length - 1) * np.arange(number + 1) // number


def _near_words(words: np.ndarray, length: int, span: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all near words whose longer one has ``length`` letters. Rows of one block lie next to each other."""
    sizes = np.char.str_len(words)
    left = np.ascontiguousarray(words.astype(f"U{length}")).view(np.uint32).reshape(-1, length)
    right = np.take_along_axis(left, (sizes[:, None] - 1 - np.arange(length)) % length, axis=1)  # from the last letter back
    bounds = _spans(length)
    one, other, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.arange(len(words))
    for distance in range(1, len(words)):
        rows = rows[:np.searchsorted(rows, len(words) - distance)]
        rows = rows[key[rows] == key[rows + distance]]
        if not len(rows):
            break
        a = rows[np.maximum(sizes[rows], sizes[rows + distance]) == length]
        b = a + distance
        least = np.minimum(sizes[a], sizes[b])
        begin, end = (np.minimum(np.where(same.all(1), length, same.argmin(1)), least)
                      for same in (left[a] == left[b], right[a] == right[b]))
        near = begin + end >= length - 1
        a, b, begin, end = a[near], b[near], begin[near], end[near]
        # Words may be near at several spans; the first of these counts.
        at = (begin[:, None] >= bounds[:-1]) & (end[:, None] >= length - 1 - bounds[1:])
        first = at.any(1) & (at.argmax(1) == span[a])
        one.append(a[first])
        other.append(b[first])
    return np.concatenate([*one, *other]), np.concatenate([*other, *one])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each word in each block: its near words' number, and the most common of them. Rows come in order of blocks."""
    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        length, key, span, n = (rows[c].to_numpy() for c in ("length", "key", "span", "n"))
        cuts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (length[1:] != length[:-1]), [True]]))
        begin = 0
        while begin < len(cuts) - 1:
            own = int(length[cuts[begin]])
            same = np.searchsorted(length[cuts[:-1]], own, side="right")
            end = max(begin + 1, min(same, np.searchsorted(cuts, cuts[begin] + MATRIX // own, side="right") - 1))
            part = slice(int(cuts[begin]), int(cuts[end]))
            begin = end
            words = np.array(rows["word"][part.start:part.stop].to_pylist())
            a, b = _near_words(words, own, span[part], key[part])
            order = np.lexsort((np.argsort(np.argsort(words))[b], -n[part][b], a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.diff(a, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[a[first]].tolist(), pa.string()), pa.array(np.diff(first, append=len(a)), pa.int64()),
                 pa.array(n[part][b[first]], pa.int64()), pa.array(words[b[first]].tolist(), pa.string())],
                ["word", "n_near", "form_n", "form"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]) if waiting else rows
        keys = rows["key"].to_numpy()
        last = len(keys) - int(np.argmax(np.append(keys[::-1] != keys[-1], True))) if len(keys) else 0
        yield from compared(rows.slice(0, last))
        waiting = rows.slice(last)
    if waiting:
        yield from compared(waiting)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` of each of the distinct ``words`` (``word, n``) that has near words.

    ``n_near`` is their number, ``form`` the most common one and ``form_n`` its count.
    """
    # The same spans as in ``_spans``; a word may be the longer or the shorter one of a pair.
    spans = words.withColumn("length", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)))
    spans = spans.withColumn("spans", F.expr(f"greatest(1, least({MOST_SPANS}, ceil((length - 1) / {SPAN})))").cast("int"))
    spans = spans.withColumn("span", F.explode(F.sequence(F.lit(0), F.col("spans") - 1)))
    before = F.expr("left(word, (length - 1) * span div spans)")
    after = F.expr("right(word, length - 1 - (length - 1) * (span + 1) div spans)")
    blocks = spans.select("length", F.xxhash64("length", "span", before, after).alias("key"), "span", "word", "n")
    compared = (blocks.repartition("length", "key").sortWithinPartitions("length", "key")
                .mapInArrow(_compare, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    folder = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _roots(forms: DataFrame, longest: float) -> DataFrame:
    """``word, root`` of all ``forms`` (``word, form``), of which up to ``longest`` follow one another."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, longest)))):  # each round makes the steps twice as long
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = _stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def group_spellings(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of at least ``least_length`` letters and ``least_count`` uses.

    ``form`` and ``form_n`` are null for a word without a form; it is its own root.
    """
    if ratio < 2:
        raise ValueError("a form must be more common than the word")
    words = _stored(count_words(docs, text_col).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = _stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "spellings")
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form is not null").select("word", "form"), math.log(most, ratio))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
