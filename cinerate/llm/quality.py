"""Document quality by a byte-level convolutional network in numpy.

Every text is read as a whole, in overlapping chunks of 12 bytes, one every 4 bytes. Learned filters look at each
chunk's bytes, which are described by learned numbers, and at whether the chunk repeats what stood shortly before it.
The filters' answers are averaged over stretches of 64 bytes, so that single odd chunks don't count; the strongest
stretch of the text is kept for each filter, and these maxima are combined into one probability.

A text's score depends on its bytes alone, never on the texts around it. Equal texts get equal scores. A text of any length is
read to its end, a part at a time.

Defined results: null and empty texts are one stretch of zeros to the network and get its answer for that, from 0 to 1.
Without labelled texts every text gets one half.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.llm.samples import labelled_texts
from cinerate.llm.words import passes, text_bytes

CHUNK = 12
STEP = 4
STRETCH = 64
FILTERS = 24
CODES = 6
#: A chunk repeats something if it equals the bytes up to this far before it.
REPEATS = 32
#: Bytes of text in one pass; a chunk's numbers take about 20 times as much memory.
NETWORK_BYTES = 1 << 20


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes in whole stretches, whether each chunk repeats earlier bytes, and each text's first stretch.

    A stretch of zeros stands before the first text and after each text, so that no text reads another.
    """
    data, offsets = text_bytes(texts)
    stretches = np.maximum(1, -(-np.diff(offsets) // STRETCH))
    first = np.concatenate([[1], 1 + np.cumsum(stretches + 1)])
    padded = np.zeros(first[-1] * STRETCH + CHUNK + 4, np.uint8)
    for at, begin, end in zip((first * STRETCH).tolist(), offsets.tolist(), offsets[1:].tolist()):
        padded[at:at + end - begin] = data[begin:end]
    four = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    n = first[-1] * STRETCH // STEP
    now = four[:(n + 2) * STEP:STEP]
    repeats = np.zeros(n, bool)
    for back in range(2, REPEATS + 1):
        skip = -(-back // STEP)
        same = np.zeros(n + 2, bool)
        same[skip:] = (now[skip:] == four[skip * STEP - back::STEP][:n + 2 - skip]) & (now[skip:] != 0)
        repeats |= same[:-2] & same[1:-1] & same[2:]
    return padded, repeats, first


class Network:
    """Byte codes, filters with biases, and the weights that combine the pooled answers."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.codes = random.normal(0, 1, (256, CODES)).astype(np.float32)
        self.filters = random.normal(0, (CHUNK * CODES) ** -0.5, (CHUNK * CODES + 1, FILTERS)).astype(np.float32)
        self.filters[-1] = random.normal(0, 1, FILTERS)
        self.biases = np.zeros(FILTERS, np.float32)
        self.combine = random.normal(0, 0.3, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _inputs(self, padded: np.ndarray, repeats: np.ndarray, rows: np.ndarray) -> np.ndarray:
        codes = self.codes[padded[rows[:, None] * STEP + np.arange(CHUNK)]].reshape(len(rows), -1)
        return np.hstack([codes, repeats[rows, None]])

    def _answers(self, padded: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Each filter's answer to each chunk; ``padded`` goes on a little after the last one."""
        n = len(repeats)
        coded = self.codes[padded[:n * STEP + CHUNK - STEP]].reshape(-1)
        views = np.lib.stride_tricks.as_strided(coded, (n, CHUNK * CODES), (STEP * CODES * 4, 4))
        answers = views @ self.filters[:-1]
        answers += repeats[:, None] * self.filters[-1] + self.biases
        return np.maximum(answers, 0, out=answers)

    def _strongest(self, means: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The strongest stretch of each text for each filter. Zeros between texts don't count, and no answer is below 0."""
        means[first - 1] = 0
        return np.maximum.reduceat(means, first[:-1]) if len(first) > 1 else np.zeros((0, FILTERS), np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        padded, repeats, first = chunks(texts)
        per, parts = STRETCH // STEP, []
        for begin in range(0, len(repeats), NETWORK_BYTES // STEP):  # a long text in parts of whole stretches
            own = repeats[begin:begin + NETWORK_BYTES // STEP]
            parts.append(self._answers(padded[begin * STEP:], own).reshape(-1, per, FILTERS).mean(1))
        pooled = self._strongest(np.concatenate(parts), first)
        return 1 / (1 + np.exp(-(pooled * self.combine).sum(1).astype(float) - float(self.bias[0])))

    def _slopes(self, texts: pa.Array, good: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Slopes of the weighted logistic loss by codes, filters, biases, combine and bias."""
        padded, repeats, first = chunks(texts)
        answers, per = self._answers(padded, repeats), STRETCH // STEP
        means = answers.reshape(-1, per, FILTERS).mean(1)
        pooled = self._strongest(means, first)
        error = ((1 / (1 + np.exp(-(pooled @ self.combine + self.bias[0]))) - good) * weight).astype(np.float32)
        # Only each filter's strongest stretch of each text takes part.
        text = np.append(0, np.repeat(np.arange(len(pooled)), np.diff(first)))
        best = np.zeros(pooled.shape, np.int64)
        at, own = np.nonzero((means == pooled[text]) & (means > 0))
        best[text[at], own] = at + 1
        text, own = np.nonzero(best)
        rows = ((best[text, own] - 1)[:, None] * per + np.arange(per)).ravel()
        back = np.repeat(error[text] * self.combine[own] / per, per)
        own = np.repeat(own, per)
        active = answers[rows, own] > 0
        rows, own, back = rows[active], own[active], back[active]
        inputs = self._inputs(padded, repeats, rows)
        filters, biases = np.zeros_like(self.filters), np.bincount(own, back, minlength=FILTERS)
        for k in range(FILTERS):
            filters[:, k] = back[own == k] @ inputs[own == k]
        codes = np.zeros_like(self.codes)
        deltas = (back[:, None] * self.filters[:-1].T[own]).reshape(-1, CODES)
        byte = padded[rows[:, None] * STEP + np.arange(CHUNK)].ravel()
        for k in range(CODES):
            codes[:, k] = np.bincount(byte, deltas[:, k], minlength=256)
        return [codes, filters, biases, error @ pooled, error.sum(keepdims=True)]

    def fit(self, texts: pa.Array, good: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02, seed: int = 0) -> None:
        """Adam steps over small batches, both labels weighing alike."""
        if not len(good):
            self.combine[:] = 0
            return
        random = np.random.default_rng(seed)
        share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(good, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        own = [self.codes, self.filters, self.biases, self.combine, self.bias]
        mean, square, step = [np.zeros_like(x) for x in own], [np.zeros_like(x) for x in own], 0
        for epoch in range(epochs):
            order = random.permutation(len(good))
            for begin in range(0, len(order), batch):
                some = order[begin:begin + batch]
                step += 1
                now = rate * (1 - epoch / epochs)
                for x, m, s, slope in zip(own, mean, square, self._slopes(texts.take(pa.array(some)), good[some], weight[some])):
                    slope = slope / len(some) + 1e-4 * x
                    m += 0.1 * (slope - m)
                    s += 0.01 * (slope * slope - s)
                    x -= (now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality",
                per_label: int = 800, most_bytes: int = 1 << 14) -> Network:
    """A network that has learned from up to ``per_label`` good and as many poor documents of up to ``most_bytes``."""
    rows = labelled_texts(docs, labels, id_col, text_col, label, per_label, most_bytes).toArrow().sort_by("id")
    network = Network()
    network.fit(rows["text"].combine_chunks(), rows["label"].to_numpy() == 1)
    return network


def quality_of(docs: DataFrame, network: Network, text: Column) -> Column:
    """How likely each text is of good quality."""
    shipped = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        found = [shipped.value.score(part["text"]) for part in
                 passes(pa.RecordBatch.from_arrays([texts], ["text"]), "text", NETWORK_BYTES)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return judge(text)
