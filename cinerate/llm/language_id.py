"""Language identification in two steps: the family first, then the language within it.

A text's profile is how often each hashed sequence of two and three letters occurs in it. Families are found from the
data: the languages with the most alike mean profiles are joined until about the square root of their number is left.
Linear support vector machines tell families apart (one against the rest); within a family, one for each pair of
languages votes, so that closely related languages are separated by what distinguishes just these two.

Defined results: ``und`` with a score of 0 for null texts and texts without any letter, and for all texts if there
are none to learn from.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.llm.samples import labelled_texts
from cinerate.llm.words import LOWER, passes, text_bytes

SLOTS = 2048
UNKNOWN = "und"

_BYTES = np.arange(256)
#: Letters lower-cased; everything ASCII that is no letter is a blank.
_LETTERS = np.where((LOWER >= 0x61) & (LOWER <= 0x7A) | (_BYTES >= 0x80), LOWER, 0x20).astype(np.uint8)


def profiles(texts: pa.Array) -> np.ndarray:
    """One row for each text: square roots of the shares of its letter sequences, of length 1."""
    data, offsets = text_bytes(texts)
    letters = _LETTERS[data].astype(np.uint32)
    text = np.repeat(np.arange(len(texts), dtype=np.int64) * SLOTS, np.diff(offsets))
    counts = np.zeros(len(texts) * SLOTS)
    for size in (2, 3):
        if len(data) < size:
            continue
        slot = letters[:len(letters) - size + 1]
        for k in range(1, size):
            slot = slot * np.uint32(257) + letters[k:len(letters) - size + 1 + k]
        slot = (slot * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)
        whole = text[:len(slot)] == text[size - 1:]
        counts += np.bincount(text[:len(slot)][whole] + slot[whole], minlength=len(counts))
    counts = np.sqrt(counts.reshape(-1, SLOTS))
    return (counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def fit_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and, last, the bias of a linear support vector machine (squared hinge loss, both sides weigh alike)."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    now = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * rows.T @ (weight * slack * sign))
        ahead = new + step / (step + 3) * (new - now)
        now = new
    return now


class LanguageModel:
    """Machines for families and for the pairs of languages within each."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        names = sorted(set(languages.tolist()))
        means = {(name,): rows[languages == name].mean(0) for name in names}
        while len(means) > max(1, round(len(names) ** 0.5)):
            a, b = max(combinations(means, 2), key=lambda x: float(means[x[0]] @ means[x[1]]
                                                                   / np.linalg.norm(means[x[0]]) / np.linalg.norm(means[x[1]])))
            means[a + b] = (means.pop(a) * len(a) + means.pop(b) * len(b)) / (len(a) + len(b))
        self.families = sorted(means)
        self.family = [fit_machine(rows, np.isin(languages, family)) for family in self.families]
        self.pairs = [{(a, b): fit_machine(rows[own := np.isin(languages, (a, b))], languages[own] == a)
                       for a, b in combinations(sorted(family), 2)} for family in self.families]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and how sure it is, from 0 to 1."""
        if not self.families:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        rows = profiles(texts)
        sure = lambda machine, own: 1 / (1 + np.exp(-4 * (own @ machine[:-1] + machine[-1])))
        chances = np.stack([sure(machine, rows) for machine in self.family], 1)
        family = chances.argmax(1)
        names, scores = np.empty(len(rows), object), chances[np.arange(len(rows)), family].astype(float)
        for k, members in enumerate(self.families):
            own = np.flatnonzero(family == k)
            members = sorted(members)
            votes = np.zeros((len(own), len(members)))
            for (a, b), machine in self.pairs[k].items():
                chance = sure(machine, rows[own])
                votes[:, members.index(a)] += chance
                votes[:, members.index(b)] += 1 - chance
            names[own] = np.array(members, object)[votes.argmax(1)]
            scores[own] *= votes.max(1) / max(len(members) - 1, 1) if len(members) > 1 else 1
        return names, scores


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 300) -> LanguageModel:
    """Learn from the texts and languages of up to ``per_language`` documents of each language."""
    sample = labelled_texts(docs, docs, id_col, text_col, lang_col, per_language)
    slots = sample.select("label", _profile_column(F.col("text")).alias("profile")).toArrow()
    rows = np.frombuffer(b"".join(slots["profile"].to_pylist()), np.float32).reshape(-1, SLOTS)
    order = np.lexsort((rows[:, 0], slots["label"].to_numpy()))
    return LanguageModel(rows[order], slots["label"].to_numpy()[order].astype(object))


def _profile_column(text: Column) -> Column:
    @F.arrow_udf("binary")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for part in _cut(texts) for row in profiles(part)], pa.binary())
    return profile(text)


def _cut(texts: pa.Array):
    return (part["text"] for part in passes(pa.RecordBatch.from_arrays([texts], ["text"]), "text"))


def language_of(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for each text."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shipped.value.predict(part) for part in _cut(texts)]
        names = pa.array([name for own, _ in found for name in own], pa.string())
        scores = pa.array(np.concatenate([own for _, own in found]) if found else [], pa.float64())
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        return pa.StructArray.from_arrays([pc.if_else(letters, names, UNKNOWN), pc.if_else(letters, scores, 0.0)], ["lang", "score"])

    return predict(text)
