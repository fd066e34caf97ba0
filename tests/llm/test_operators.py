"""The text operators against plain versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinerate.llm import jaccard_join, jobs, nearest, url_filter
from cinerate.llm.decontamination import remove_benchmark_passages
from cinerate.llm.jaccard_join import join_near_duplicates
from cinerate.llm.language_id import fit_language_model, language_of
from cinerate.llm.nearest import nearest_neighbours
from cinerate.llm.packing import cut_into_pieces, pack, plan_sequences
from cinerate.llm.quality import fit_quality, quality_of
from cinerate.llm.sharding import deal_into_shards
from cinerate.llm.substring_dedup import remove_repeated_passages
from cinerate.llm.toxicity import fit_examples, toxicity_of
from cinerate.llm.url_filter import Rule, judge_urls

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
random_ = random.Random(5)
VOCABULARY = ["".join(random_.choices("abcdefgh", k=random_.randint(1, 6))) for _ in range(300)]


def _prose(n: int) -> str:
    return " ".join(random_.choices(VOCABULARY, k=n))


def _documents() -> list[tuple[int | None, str | None]]:
    """Made-up texts with copies, near copies, shared passages, repeated rows and odd texts."""
    base, passage = _prose(80), _prose(20)
    near = [re.sub(r"^\S+", "other", base), base + " end", " ".join(base.split()[:70])]
    texts = [base, base, *near, f"{_prose(9)} {passage} {_prose(5)}", f"{passage}\n{_prose(30)}", passage + "\t" + passage,
             None, "", " \n ", "One", "one", "é ü", "a " * 60, "a " * 90, _prose(3000)]
    rows = list(enumerate(texts + [_prose(random_.randint(1, 60)) for _ in range(20)]))
    random_.shuffle(rows)
    return rows + rows[:2]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # ``part`` and ``score`` are names that operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1.5) for i, t in rows] + [(None, "no id", "x", 2.5)],
                                 "doc_id long, text string, part string, score double").repartition(3)


def test_repeated_passages(docs, rows):
    first = {}
    words = [(i, BLANK.findall(t or "")) for i, t in rows]
    for i, own in words:
        for k in range(len(own) - 12):
            first[tuple(own[k:k + 13])] = min(first.get(tuple(own[k:k + 13]), i), i)
    expected = []
    for i, own in words:
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(13)}
        expected.append((i, len(own), len(gone), [w for k, w in enumerate(own) if k not in gone]))
    found = remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "part", "score", "n_words", "n_removed"]
    got = [(r["doc_id"], r["n_words"], r["n_removed"], BLANK.findall(r["text"] or "")) for r in found.collect() if r["doc_id"] is not None]
    assert sorted(got) == sorted(expected) and sum(x[2] for x in expected) > 100


def _plain_groups(rows):
    """Every pair compared."""
    sets = []
    for i, t in rows:
        own = BLANK.findall((t or "").lower())
        sets.append((i, {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()))
    group = list(range(len(sets)))
    for _ in sets:
        for (a, (_, x)), (b, (_, y)) in itertools.combinations(enumerate(sets), 2):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group[a] = group[b] = min(group[a], group[b])
    return sorted((i, len(x), min(j for k, (j, _) in enumerate(sets) if group[k] == group[n])) for n, (i, x) in enumerate(sets))


def test_near_duplicate_groups(docs, rows):
    expected = _plain_groups(rows)
    got = sorted(tuple(r) for r in join_near_duplicates(docs).where("doc_id is not null").collect())
    assert got == expected


def test_near_duplicates_without_an_id(spark):
    named, unnamed, single = _prose(60), _prose(60), _prose(60)
    rows = [(7, named), (3, f"{named} end"), (None, named), (None, unnamed), (None, unnamed), (None, f"{unnamed} end"), (None, single),
            (8, None), (9, None), (9, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    found = Counter((r["doc_id"], r["text"] and r["text"].removesuffix(" end")) for r in kept)
    assert found == Counter([(3, named), (None, unnamed), (None, single), (8, None), (9, None)])


def test_groups_larger_than_a_tile(spark, monkeypatch):
    """Made-up chains and crowds of near copies that hold together only by some of their pairs."""
    monkeypatch.setattr(jaccard_join, "TILE", 4)
    texts = []
    for _ in range(3):
        chain = _prose(130).split()
        texts += [" ".join(chain[k:k + 60]) for k in range(0, 70, 5)]  # each is only linked with its neighbours
    crowd = _prose(60)
    texts += [f"{crowd} {_prose(2)}" for _ in range(25)] + [f"{crowd} {_prose(40)}" for _ in range(6)]
    rows = list(enumerate(texts))
    random_.shuffle(rows)
    found = join_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == _plain_groups(rows)


def test_benchmark_passages(spark, docs, rows):
    long = next(t for _, t in rows if t and len(t.split()) == 3000).split()
    items = spark.createDataFrame([(1, " ".join(long[40:70])), (2, "ONE!"), (3, None), (4, ""), (1, " ".join(long[50:66])),
                                   (10, " ".join(long[2000:2013]))], "item_id long, text string")
    found = {r["doc_id"]: r for r in remove_benchmark_passages(docs, items).collect()}
    row = found[next(i for i, t in rows if t and len(t.split()) == 3000)]
    assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (3000, 43, ["1", "10"], False)
    for i, t in rows:
        if t in ("One", "one"):
            assert found[i]["contaminated"] and found[i]["items"] == ["2"] and found[i]["text"] == ""
        if not t:
            assert found[i]["n_words"] == 0 and not found[i]["contaminated"] and found[i]["text"] == t


def test_shards(docs, rows):
    found = deal_into_shards(docs, "doc_id", [1, 1, 2], grown=[1, 1, 2, 1]).toPandas()
    assert len(found) == len(rows) + 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert set(found["grown_shard"][found["grown_shard"] != found["shard"]]) <= {3}
    assert (found.groupby("doc_id")["shard"].nunique() == 1).all()


def test_packing(spark, docs, rows):
    from tokenizers import Tokenizer

    # Made up for the test: texts that contain the tokenizer's added tokens, whole, in capitals, and cut over two texts.
    marked = [(2000, "one <|endoftext|> two"), (2001, "<|startoftext|><|endoftext|>it<|endoftext|>'s"), (2002, "a <|ENDOFTEXT|> <|endof"),
              (2003, "text|> b"), (2004, "<|endoftext|>"), (2005, ""), (2006, "é<|endoftext|>\u0301 <<|startoftext|>>")]
    docs, rows = docs.unionByName(spark.createDataFrame(marked, "doc_id long, text string").coalesce(1), True), [*rows, *marked]

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = open(path, encoding="utf-8").read()
    tokenizer = Tokenizer.from_str(text)
    expected = []
    for i, t in [*rows, (None, "no id")]:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(str(i), k, b, len(ids[b:b + 512]), zlib.crc32(ids[b:b + 512].tobytes())) for k, b in enumerate(range(0, len(ids), 512))]
    packed = pack(cut_into_pieces(docs, text, length=512, ignore_case=True), 512).collect()
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed) == sorted(expected)
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and zlib.crc32(r["ids"]) == r["ids_crc32"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 512


def test_plans_use_up_any_histogram():
    random = np.random.default_rng(1)
    for scale in (0, 1, 50):
        counts = random.poisson(scale, 257)
        counts[0] = 0
        used = np.zeros(257, int)
        for pattern, times in plan_sequences(counts):
            assert sum(pattern) <= 256
            np.add.at(used, list(pattern), times)
        assert (used == counts).all()


@pytest.mark.parametrize("cell_rows, levels, block_queries", [(8192, 12, 50_000), (80, 2, 7)])
def test_neighbours(spark, monkeypatch, cell_rows, levels, block_queries):
    monkeypatch.setattr(nearest, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(nearest, "MOST_LEVELS", levels)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", block_queries)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(600, 12)).round(2)
    vectors[100:130] = vectors[5]  # equal vectors: ties go to the smaller id
    odd = [(900, None), (901, []), (902, [0.0] * 12), (903, [float("nan")] + [1.0] * 11), (904, [None] + [1.0] * 11), (905, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.pmod("vec_id", F.lit(20)) == 0, k=7).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(1)
        expected = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:7]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r for r, _, _ in own] == list(range(1, 8))
        assert all(abs(score - scores[i]) < 1e-9 for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(expected))
    assert len(got) == 30 * 7 and hits >= 0.9 * 30 * 7
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_urls(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "good.net", "/en/")]
    urls = ["http://A.Good.net/en/1", "http://good.net/de/", "http://xgood.net/en/", "https://net", "ftp://b.org?x/en/", None, "", "no scheme"]
    urls += [f"http://shop{i}.net/spam/{i}" for i in range(40)] + [f"http://good.net/en/page{i}" for i in range(40)]
    found = judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, rule string"), rules).collect()
    by = {r["url"]: (r["host"], r["path"], r["rule"]) for r in found}
    assert by["http://A.Good.net/en/1"] == ("a.good.net", "/en/1", "good.net/en/")
    assert by["http://good.net/de/"][2] == by["http://xgood.net/en/"][2] == "net/"
    assert by["https://net"] == ("net", "", None) and by["ftp://b.org?x/en/"] == ("b.org", "", None)
    assert by[None] == by[""] == by["no scheme"] == ("", "", None)
    assert {r["verdict"] for r in found} == {"allow", "block"} and len(found) == len(urls)


@pytest.mark.parametrize("common", [1 << 18, 300])
def test_scores_of_urls_are_exact(spark, monkeypatch, common):
    """Against counts in plain dictionaries, with and without runs that are too rare to be sent to all tasks."""
    monkeypatch.setattr(url_filter, "COMMON", common, raising=False)
    random = np.random.default_rng(4)
    urls = [f"http://{random.choice(['good.org', 'bad.net', 'other.com'])}/" + "".join(random.choice(list("abcdefghijklmnop-/é"), 25))
            for _ in range(1500)]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    held_out = {r["url"] for r in table.where(F.pmod(F.xxhash64("url"), F.lit(url_filter.HELD_OUT)) == 0).collect()}

    def runs(url):
        text = [-1] * 5 + list(url.encode())
        return [[tuple(text[i - k:i + 1]) for k in range(6)] for i in range(5, len(text))]

    both, seen = Counter(), Counter()
    for url in urls:
        if "other.com" not in url and url not in held_out:
            for run in itertools.chain.from_iterable(runs(url)):
                both["good.org" in url, run] += 1
                seen["good.org" in url, run[:-1]] += 1

    def likelihood(good, longer):
        p = 1 / 256
        for run in longer:
            p = (both[good, run] + 2 * p) / (seen[good, run[:-1]] + 2)
        return p

    found = judge_urls(table, [Rule("allow", "good.org", "/"), Rule("block", "bad.net", "/")]).collect()
    assert sorted(r["url"] for r in found) == sorted(urls)
    for row in found[:300]:
        own = runs(row["url"])
        expected = sum(np.log(likelihood(True, r) / likelihood(False, r)) for r in own) / len(own)
        assert abs(row["score"] - expected) < 1e-6


def test_learned_scores(spark):
    """Made-up labels: texts with an insult are toxic, shouted ones of poor quality, and each language has its letters."""
    rows = []
    for i in range(400):
        toxic, poor, lang = i % 4 == 0, i % 3 == 0, ("aa", "bb", "cc")[i % 3]
        words = ["".join(random_.choices({"aa": "abcde", "bb": "abcdf", "cc": "vwxyz"}[lang], k=4)) for _ in range(40)]
        words += ["dummkopf", "scoundrel"] if toxic else []
        random_.shuffle(words)
        text = " ".join(words)
        rows.append((i, text.upper().replace(" ", "!! ") if poor else text, lang, int(not poor), int(toxic)))
    rows += [(1000, None, None, None, None), (1001, "", "aa", None, None), (1002, "123", None, 1, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    learn = table.where("doc_id % 5 > 0")
    index, network, model = fit_examples(learn, learn), fit_quality(learn, learn), fit_language_model(learn)
    scored = table.select("*", toxicity_of(table, index, F.col("text")).alias("t"), quality_of(table, network, F.col("text")).alias("q"),
                          language_of(table, model, F.col("text")).alias("l")).toPandas()
    assert scored["t"].map(lambda x: 0 <= x["score"] <= 1).all() and scored["q"].between(0, 1).all()
    assert set(scored["l"][scored["doc_id"] >= 1000].map(lambda x: x["lang"])) == {"und"}
    held = scored[(scored["doc_id"] % 5 == 0) & (scored["doc_id"] < 1000)]
    assert (held["t"].map(lambda x: x["score"] >= 0.5) == (held["toxic"] == 1)).mean() > 0.95
    assert ((held["q"] >= 0.7) == (held["quality"] == 1)).mean() > 0.9
    assert (held["l"].map(lambda x: x["lang"]) == held["lang"]).mean() > 0.9


def test_empty_tables(docs):
    none = docs.limit(0)
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    assert remove_repeated_passages(none).count() == join_near_duplicates(none).count() == 0
    assert remove_benchmark_passages(none, items).count() == 0 and deal_into_shards(none, "doc_id", [1, 1]).count() == 0
    assert remove_benchmark_passages(docs, items).where("contaminated").count() == 0
    assert judge_urls(none.select("text"), [Rule("allow", "org", "/")], "text").count() == 0


EMPTY_TABLES = {"documents": "doc_id long, text string, lang string, n_chars long", "labels": "doc_id long, toxic int, quality int",
                "benchmark": "item_id long, text string", "pages": "page_id long, url string",
                "embeddings": "vec_id long, embedding array<float>"}


def test_jobs_on_empty_tables(spark, scratch):
    for name, schema in EMPTY_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.repeated_passages, jobs.sharded_documents, jobs.contaminated_documents, jobs.judged_urls, jobs.packed_documents,
                jobs.document_toxicity, jobs.document_languages, jobs.document_quality, jobs.near_duplicate_groups,
                jobs.embedding_neighbours, corpus_pipeline.run):
        assert job(spark, scratch).count() == 0, job.__name__


def test_nothing_to_learn_from(docs):
    """Every text gets the same defined score, and none is dropped as toxic."""
    none = docs.limit(0).select("doc_id", "text", F.lit(1).alias("toxic"), F.lit(1).alias("quality"), F.lit("aa").alias("lang"))
    index, network, model = fit_examples(docs, none), fit_quality(docs, none), fit_language_model(none)
    text = F.col("text")
    found = docs.select(toxicity_of(docs, index, text).alias("t"), quality_of(docs, network, text).alias("q"),
                        language_of(docs, model, text).alias("l")).distinct().collect()
    assert len(found) == 1 and found[0]["t"]["score"] < 0.5 and found[0]["t"]["evidence"] == []
    assert found[0]["q"] == 0.5 and tuple(found[0]["l"]) == ("und", 0.0)


def test_neighbours_of_very_different_lengths_are_all_found(spark):
    numbers = np.random.default_rng(1)
    vectors = numbers.normal(size=(1500, 768)) * np.exp(numbers.normal(size=(1500, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(4)
    got = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(table, F.pmod("vec_id", F.lit(20)) == 0).collect()}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    assert got == {(20 * i, int(j)) for i, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for j in row}


def test_chains_of_unrelated_documents_are_not_all_compared(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 16)
    tiled, links = [], jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", lambda sets, tiles, percent: (tiled.append(tiles.count()), links(sets, tiles, percent))[1])
    passages = [_prose(60) for _ in range(800)]
    # Each made-up document shares a quarter of its text with each of four others.
    texts = [" ".join(passages[j] for j in (i, (i + 1) % 400, 400 + i, 400 + (i + 7) % 400)) for i in range(400)]
    texts.append(texts[5] + " end")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in join_near_duplicates(table).collect()}
    assert found == {i: i for i in range(400)} | {400: 5}
    assert sum(tiled) < 4 * len(texts)
