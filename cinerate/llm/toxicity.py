"""Toxicity by the nearest labelled examples.

A text's vector holds the TF-IDF weights of the terms, words and beginnings of words, that tell labelled examples apart. The examples lie in an inverted
index cut into blocks; each block knows, for each term, the largest weight in it. That bounds the cosine of a text with
all examples of the block, and a block is only looked at where its bound beats the nearest examples so far, so the
nearest examples are exact. They vote, weighted by their cosine; votes are turned into probabilities by a curve fitted
on the examples themselves, each judged by the others.

Defined results: null texts, empty texts and texts without any of the terms have no neighbours and get the score of a
text without votes, which is below one half. Without labelled texts that holds for all. Of examples with equal cosines those
in the block looked at first count; equal votes for and against give a score by the fitted curve. Repeated texts get equal
scores. A long text is one vector, made of all its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.llm.parts import look_up
from cinerate.llm.samples import labelled_texts
from cinerate.llm.words import LETTER_OR_DIGIT, LOWER, find_words, mix, passes

#: A term must separate the labels at least this well (chi-square) and occur in so many examples.
SIGNIFICANT = 25.0
#: And at least this well compared with the best term.
RELEVANT = 0.1
LEAST_EXAMPLES = 5
MOST_TERMS = 2000
#: Bytes of words' beginnings that are terms too, for languages that put words together.
BEGINNINGS = (4, 5, 6, 7)
BLOCK = 64
NEIGHBOURS = 15
#: Log-odds that a text without votes is toxic are this at most, however many labelled examples are toxic.
NO_VOTES = -1.0


def find_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words of all texts and of the words' beginnings, and the text that each is in."""
    words = find_words(texts, LETTER_OR_DIGIT, lower=True)
    padded = np.concatenate([LOWER[words.data], np.zeros(8, np.uint8)])
    eight = np.ndarray(len(words.data), "<u8", padded, strides=(1,))[words.starts]
    sizes, text = words.ends - words.starts, words.text_of_word()
    found, places = [words.hashes], [text]
    for size in BEGINNINGS:
        own = sizes > size
        found.append(mix((eight[own] & np.uint64((1 << 8 * size) - 1)) + np.uint64(size << 60)))
        places.append(text[own])
    return np.concatenate(found), np.concatenate(places)


class ExampleIndex:
    """Inverted index of labelled examples with the largest weights of each block."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, toxic: np.ndarray):
        parts = list(passes(pa.RecordBatch.from_arrays([texts], ["text"]), "text"))
        pairs, done = [np.zeros((2, 0), np.uint64)], 0
        for part in parts:
            found, text = find_terms(part["text"])
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            new = np.concatenate([[True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])])[:len(found)]
            pairs.append(np.stack([found[new], (text[new] + done).astype(np.uint64)]))
            done += len(part)
        found, text = np.concatenate(pairs, 1)
        terms, at = np.unique(found, return_inverse=True)
        label = toxic[text.astype(np.int64)]
        n, positive = len(toxic), max(int(toxic.sum()), 1)
        seen = np.bincount(at, minlength=len(terms))
        hits = np.bincount(at[label], minlength=len(terms))
        expected = seen * positive / n
        spread = expected * (1 - positive / n) * (1 - np.minimum(seen, n - 1) / n)
        power = np.where(seen >= LEAST_EXAMPLES, (hits - expected) ** 2 / np.maximum(spread, 1e-9), 0)
        chosen = np.argsort(-power, kind="stable")[:MOST_TERMS]
        chosen = np.sort(chosen[power[chosen] >= max(SIGNIFICANT, power.max(initial=0) * RELEVANT)])
        self.terms, self.rarity = terms[chosen], np.log(n / seen[chosen]).astype(np.float32)
        vectors = np.concatenate([self.vectors(*find_terms(part["text"]), len(part)) for part in parts])
        # Examples with the same strongest terms share blocks, which keeps the bounds low.
        order = np.lexsort((ids, vectors.argmax(1) if len(chosen) else ids, toxic))
        self.ids, self.toxic, vectors = ids[order], toxic[order].astype(np.float32), vectors[order]
        self.blocks = []
        for begin in range(0, len(vectors), BLOCK):
            own = vectors[begin:begin + BLOCK]
            postings = np.flatnonzero(own.any(0))
            self.blocks.append((begin, postings, own[:, postings].T.copy()))
        self.largest = np.stack([vectors[b:b + BLOCK].max(0) for b in range(0, len(vectors), BLOCK)], 1)
        self._calibrate(vectors)

    def vectors(self, found: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        at, there = look_up(found, self.terms)
        counts = np.bincount(text[there] * len(self.terms) + at[there], minlength=texts * len(self.terms))
        weights = np.log1p(counts.reshape(texts, len(self.terms))).astype(np.float32) * self.rarity
        return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)

    def nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and places of the ``k`` nearest examples, exactly; a cosine of 0 stands for none."""
        bounds = vectors @ self.largest
        best, place = np.zeros((len(vectors), k), np.float32), np.zeros((len(vectors), k), np.int64)
        for block in np.argsort(-bounds.sum(0), kind="stable"):
            open_ = np.flatnonzero(bounds[:, block] > best[:, -1])
            if len(open_):
                begin, postings, weights = self.blocks[block]
                cosines = np.hstack([best[open_], vectors[np.ix_(open_, postings)] @ weights])
                places = np.hstack([place[open_], np.broadcast_to(begin + np.arange(weights.shape[1]), (len(open_), weights.shape[1]))])
                order = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
                best[open_], place[open_] = np.take_along_axis(cosines, order, 1), np.take_along_axis(places, order, 1)
        return best, place

    def _votes(self, cosines: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The share of the weighted votes for toxic, with one vote against."""
        return (cosines * self.toxic[places]).sum(1) / (cosines.sum(1) + 1)

    def _calibrate(self, vectors: np.ndarray) -> None:
        cosines, places = self.nearest(vectors, NEIGHBOURS + 1)
        cosines = np.where(places == np.arange(len(vectors))[:, None], 0, cosines)
        votes = self._votes(cosines, places)
        features = np.stack([votes, np.ones_like(votes)], 1).astype(float)
        plain = np.array([8.0, -4.0])

        def loss(weights: np.ndarray) -> float:
            z = features @ weights
            return float((np.logaddexp(0, z) - self.toxic * z).sum() + 0.025 * ((weights - plain) ** 2).sum())

        weights = plain
        for _ in range(25):  # Newton steps of a logistic regression held near a plain curve
            p = np.exp(-np.logaddexp(0, -features @ weights))
            slope = features.T @ (p - self.toxic) + 0.05 * (weights - plain)
            bend = (features * (p * (1 - p))[:, None]).T @ features + 0.05 * np.eye(2)
            step, now = np.linalg.solve(bend, slope), loss(weights)
            while loss(weights - step) > now and np.abs(step).max() > 1e-9:
                step = step / 2
            weights = weights - step
        weights[1] = min(weights[1], NO_VOTES)
        self.curve = weights

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities, and the cosines and ids of the nearest examples."""
        cosines, places = self.nearest(self.vectors(*find_terms(texts), len(texts)), NEIGHBOURS)
        scores = 1 / (1 + np.exp(-(self._votes(cosines, places) * self.curve[0] + self.curve[1])))
        return scores, cosines, self.ids[places]


def fit_examples(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic",
                 per_label: int = 1500) -> ExampleIndex:
    """An index of up to ``per_label`` toxic and as many other documents."""
    rows = labelled_texts(docs, labels, id_col, text_col, label, per_label).toArrow().sort_by("id")
    if not len(rows):
        return ExampleIndex(np.zeros(1, np.int64), pa.array([""]), np.zeros(1, bool))  # an empty text, near to none
    return ExampleIndex(rows["id"].to_numpy(), rows["text"].combine_chunks(), rows["label"].to_numpy() == 1)


def toxicity_of(docs: DataFrame, index: ExampleIndex, text: Column) -> Column:
    """A struct of ``score`` and ``evidence``, the ids of the three nearest examples with their cosines."""
    shipped = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score: double, evidence: array<struct<id: long, cosine: double>>>")
    def judge(texts: pa.Array) -> pa.Array:
        scores, evidence = [], []
        for part in passes(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            own, cosines, ids = shipped.value.score(part["text"])
            scores.append(own)
            evidence += [[{"id": i, "cosine": c} for i, c in zip(a, b) if c > 0]
                         for a, b in zip(ids[:, :3].tolist(), cosines[:, :3].tolist())]
        kind = pa.list_(pa.struct([("id", pa.int64()), ("cosine", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                                           pa.array(evidence, kind)], ["score", "evidence"])

    return judge(text)
