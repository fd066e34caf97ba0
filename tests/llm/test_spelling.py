"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from cinerate.llm.spelling import group_spellings


def _without_one(word: str) -> set[str]:
    return {word[:i] + word[i + 1:] for i in range(len(word))}


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return a in _without_one(b) or b in _without_one(a)


def _plain(texts, least_length, least_count, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    forms, found = {}, []
    for word, n in counts.items():
        near = [x for x in counts if _near(word, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        found.append([word, forms[word], n, len(near), counts[best] if forms[word] else None])
    for row in found:
        root = row[0]
        while forms[root]:
            root = forms[root]
        row.insert(2, root)
    return sorted(map(tuple, found))


def test_variants(spark):
    """Made-up words that differ by a letter here and there, in long chains too."""
    random_ = random.Random(3)
    texts = [None, "", "12 34", "日本 Éclair éclair ÉCLAIR straße×straße", "a" * 3000 + " " + "a" * 2999, "a" * 3000]
    for base in ("responsible", "aabbaabb", "onetwo", "émigrés", "x", "ab"):
        words = {base}
        for _ in range(60):
            word = random_.choice(sorted(words))
            at, letter = random_.randrange(len(word) + 1), random_.choice("abé")
            words.add(random_.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]]) or "x")
        texts += [f"{word}, " * random_.choice([1, 2, 6, 7, 30, 160, 900]) for word in sorted(words)]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(4)
    for least_length, least_count, ratio in ((6, 5, 5), (1, 1, 2)):
        found = group_spellings(docs, "text", least_length, least_count, ratio)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        expected = _plain(texts, least_length, least_count, ratio)
        assert sorted(map(tuple, found.collect())) == expected
        assert any(root not in (word, form) for word, form, root, *_ in expected)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
    assert group_spellings(spark.createDataFrame([(None,), ("1 2",)], "text string")).count() == 0
