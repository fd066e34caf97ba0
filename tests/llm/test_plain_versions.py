"""Scores and cut passages against plain versions, on texts made up for the test, and the whole pipeline on a few documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinerate.llm.decontamination import remove_benchmark_passages
from cinerate.llm.quality import Network
from cinerate.llm.toxicity import NEIGHBOURS, ExampleIndex, find_terms

random_ = random.Random(11)
VOCABULARY = ["".join(random_.choices("abcdefghijklm", k=random_.randint(2, 9))) for _ in range(900)]


def _prose(n: int) -> str:
    return " ".join(random_.choices(VOCABULARY, k=n))


def test_quality_depends_on_the_text_alone():
    texts = [_prose(random_.randint(0, 90)) for _ in range(60)] + ["", None, "a", "abcabcabcabc" * 9, _prose(400_000)]
    network = Network(3)
    together = network.score(pa.array(texts))
    assert np.allclose(together, network.score(pa.array(texts[::-1]))[::-1], atol=1e-5)
    assert np.allclose(together, [network.score(pa.array([t], pa.string()))[0] for t in texts], atol=1e-5)
    assert together.min() < together.max() and together[-5] == together[-4]


def _examples(toxic: int, harmless: int) -> tuple[list[str], np.ndarray]:
    insults = ["scoundrel", "blockhead", "numbskull"]
    texts = [f"{_prose(20)} {random_.choice(insults)} {random_.choice(insults)} {_prose(9)}" for _ in range(toxic)]
    return texts + [_prose(30) for _ in range(harmless)], np.arange(toxic + harmless) < toxic


def test_nearest_examples_are_exact():
    texts, toxic = _examples(150, 300)
    index = ExampleIndex(np.arange(450), pa.array(texts), toxic)
    asked = [*_examples(20, 20)[0], "", texts[0], texts[0]]
    vectors = index.vectors(*find_terms(pa.array(asked)), len(asked))
    examples = index.vectors(*find_terms(pa.array(texts)), 450)
    expected = -np.sort(-(vectors @ examples.T), axis=1)[:, :NEIGHBOURS]
    scores, cosines, ids = index.score(pa.array(asked))
    assert np.allclose(cosines, expected, atol=1e-6)
    found = (vectors[:, None] * examples[ids]).sum(2)
    assert np.allclose(found[cosines > 0], cosines[cosines > 0], atol=1e-6)
    assert (scores[:20] > 0.5).all() and (scores[20:41] < 0.5).all() and scores[-1] == scores[-2] > 0.5


@pytest.mark.parametrize("toxic, harmless", [(3, 80), (11, 76), (80, 3), (40, 0), (0, 40), (1, 1)])
def test_texts_like_no_example_are_harmless(toxic, harmless):
    texts, labels = _examples(toxic, harmless)
    with np.errstate(over="raise"):
        scores = ExampleIndex(np.arange(len(texts)), pa.array(texts), labels).score(pa.array(["", "zzz yyy", None]))[0]
    assert (scores < 0.5).all() and (scores >= 0).all()


def _plain_hits(text: str | None, items: dict[str, list[str]]) -> tuple[int, set[int], list[str]]:
    words, hit, found = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()), set(), []
    for item, own in items.items():
        size = min(13, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        places = [i for i in range(len(words) - size + 1) if size and tuple(words[i:i + size]) in windows]
        hit.update(i + k for i in places for k in range(size))
        found += [item] if places else []
    return len(words), hit, sorted(found)


def test_passages_are_cut_from_every_document(spark):
    own = {"7": _prose(40).split(), "12": _prose(60).split(), "3": _prose(13).split(), "5": ["short", "item"], "9": []}
    whole = " ".join(own["7"])
    texts = [f"{_prose(600)} {whole} {_prose(400)}", whole, None, "", f"{_prose(30)}, {' '.join(own['12'][9:30])}! {_prose(10)}",
             " ".join(own["12"][:12]), f"{_prose(50)} Short item", _prose(80), whole.upper() + " " + " ".join(own["3"])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _hit string")
    benchmark = spark.createDataFrame([(int(i), " ".join(words)) for i, words in own.items()], "item_id long, text string")
    found = remove_benchmark_passages(docs, benchmark)
    assert found.columns == ["doc_id", "text", "_hit", "n_words", "n_hit", "items", "contaminated"]
    for row in found.collect():
        n, hit, items = _plain_hits(texts[row["doc_id"]], own)
        assert (row["n_words"], row["n_hit"], row["items"], row["_hit"]) == (n, len(hit), items, "x")
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= n)
        kept = re.findall(r"\w+", (row["text"] or "").lower())
        assert kept == [w for i, w in enumerate(re.findall(r"\w+", (texts[row["doc_id"]] or "").lower())) if i not in hit]


def test_pipeline(spark, scratch):
    """Each stage's decision takes effect on the documents of a small folder."""
    toxic, harmless = _examples(60, 0)[0], [_prose(60) for _ in range(120)]
    passage, item = _prose(40), _prose(30)
    texts = [*toxic, *harmless, harmless[0], f"{harmless[1]} end", f"{_prose(40)} {passage}", f"{passage} {_prose(40)}",
             f"{_prose(900)} {item} {_prose(100)}", f"{item} {_prose(30)}", None, ""]
    rows = [(i, t, "en", "x", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(180)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(seen["toxicity"]) == set(range(60, 188))
    assert set(seen["near_duplicates"]) == set(range(60, 188)) - {180, 181}
    assert seen["repeated_passages"][182] == texts[182] and passage not in seen["repeated_passages"][183]
    assert set(seen["repeated_passages"]) - set(seen["decontamination"]) <= {184, 185}
    assert all(item not in (t or "") for t in seen["decontamination"].values())
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(seen["decontamination"])
    assert packed.where(F.col("length") > 4096).count() == 0
