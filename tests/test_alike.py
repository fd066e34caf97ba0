"""Viewers who rate alike, on made-up ratings with planted second accounts and one title that everyone rated."""

from __future__ import annotations

import numpy as np

from cinerate.operators import alike
from cinerate.operators.alike import viewers_alike
from cinerate.plans.merging import replaced_titles


def test_planted_pairs(spark, scratch, monkeypatch):
    monkeypatch.setattr(alike, "TITLE_PIECE", 20)
    random = np.random.default_rng(6)
    judged = np.zeros((400, 300))
    for u in range(300):
        judged[u, random.choice(299, random.integers(3, 40), replace=False)] = 1
    judged *= random.uniform(-1, 1, judged.shape)
    for u in range(300, 390):  # a second account, that leaves some out and judges a little differently
        own = judged[u - 300] * (random.random(300) < 0.9)
        judged[u] = np.clip(own * random.uniform(0.7, 1.3, 300), -1, 1)
    judged[:390, 299] = random.uniform(-0.2, 0.2, 390)
    rows = [(u, int(i), float(judged[u, i])) for u in range(390) for i in np.flatnonzero(judged[u])] + [(u, i, 0.0) for u in (395, 396) for i in range(9)]
    spark.createDataFrame(rows, "user_id long, item_id long, deviation double").repartition(4).write.parquet(f"{scratch}/judged")
    found = {(r[0], r[1]): r[2:] for r in viewers_alike(spark.read.parquet(f"{scratch}/judged")).collect()}
    lengths = np.linalg.norm(judged, axis=1)
    similar = judged @ judged.T / np.maximum(lengths[:, None] * lengths, 1e-12)
    common = (judged != 0).astype(int) @ (judged != 0).T
    expected = {(int(u), int(v)) for u, v in np.argwhere((similar.round(6) >= 0.7) & (common >= 5)) if u < v}
    assert len(expected) > 60 and set(found) <= expected and len(found) >= 0.95 * len(expected)
    for (u, v), (titles, similarity) in found.items():
        assert titles == common[u, v] and abs(similarity - similar[u, v]) < 1e-9


def test_few_unrelated_viewers_are_compared(spark):
    random = np.random.default_rng(8)  # with so many titles, cosines are near 0; with few, some viewers are alike by chance
    rows = [(u, [(i, float(d)) for i, d in enumerate(random.uniform(-1, 1, 600))]) for u in range(150)]
    viewers = spark.createDataFrame(rows, "user_id long, titles array<struct<item_id: long, deviation: double>>")
    for name in alike.SIDES:
        viewers = alike._with_sides(viewers, name)
    sides = [[(r[name] & (1 << 64) - 1) for name in alike.SIDES] for r in viewers.collect()]
    near = sum(sum((a ^ b).bit_count() for a, b in zip(u, v)) <= alike.MOST_BITS for n, u in enumerate(sides) for v in sides[:n])
    assert near < 0.02 * 150 * 149 / 2


def test_titles_under_several_ids(spark):
    titles = ["Tide, The (1999)", " tide,  the\t(1999) ", "TIDE, THE (1999)", "unknown", "Unknown ", "", "  ", "Été", "été", "Ete"]
    movies = spark.createDataFrame([(10 - i, t) for i, t in enumerate(titles)], "item_id long, title string")
    assert sorted(map(tuple, replaced_titles(movies).collect())) == [(3, 2), (9, 8), (10, 8)]
