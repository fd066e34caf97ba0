"""Repaired conversations against a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from cinerate.llm import conversations
from cinerate.llm.conversations import cheapest_edits, digest_conversations, repair_conversations

random_ = random.Random(1)


def _search(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The least cost, then the least string of initials, for turns of (initial, must be deleted, truncated)."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def add(cost: int, initial: str, i: int, last: str, inserted: int = 0) -> None:
            rest = best(i, last, inserted)
            found.append((cost + rest[0], initial + rest[1]))

        if inserted < 2:
            add(3, "I", i, after[last], inserted + 1)
        if i < len(turns):
            initial, must_go, truncated = turns[i]
            add(4, "D", i + 1, last)
            if not must_go:
                add(3 + 3 * truncated, "R", i + 1, after[last])
                if initial == after[last] or initial == "s" and last == "":
                    add(3 * truncated, "K", i + 1, initial)
        return min(found, default=(1 << 30, ""))

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first():
    for _ in range(1500):
        turns = [(random_.choice("suaoua"), random_.random() < 0.15, random_.random() < 0.2) for _ in range(random_.randint(0, 12))]
        cost, edits = cheapest_edits("".join(chr(0x100 + ord(t)) if gone else t.upper() if cut else t for t, gone, cut in turns))
        assert (cost, "".join(edits).translate(str.maketrans("UAua", "RRII"))) == _search(turns)


@pytest.mark.parametrize("piece", [4096, 3])
def test_conversations(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    texts = ["Yes.", "No!", "Why?  \n", "cut", "", " \t", None, "Well. And"]
    rows = [(conv, random_.choice([None, *range(12)]), random_.choice(["user", "assistant", "system", "tool", None, ""]), random_.choice(texts))
            for conv in range(40) for _ in range(random_.randint(1, 9))]
    rows += [(100, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(40)] + [(100, 5, "assistant", "5.")] * 2
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int").repartition(3)
    report, repaired = repair_conversations(turns)
    reports, digests = {r["conv_id"]: r for r in report.collect()}, dict(digest_conversations(repaired).collect())
    kept = {}
    for r in sorted(repaired.collect(), key=lambda r: (r["place"], r["step"])):
        kept.setdefault(r["conv_id"], []).append(r)
    assert set(reports) == {r[0] for r in rows}
    for conv, found in reports.items():
        own = [(turn, role if role is not None else " ", text if text is not None else " ") for c, turn, role, text in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(f"{len(r[1])}:{r[1]}{r[2]}".encode()).hexdigest()))
        seen, faults, turns_ = set(), [], []
        for _, role, text in own:
            end = text.strip(" \t\n\v\f\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
            seen.add((role, text))
            turns_.append((role[:1] if role[:1] in ("s", "u", "a") else "o", faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
        numbers = [turn for turn, *_ in own if turn is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns_, turns_[1:]))
        assert tuple(found)[1:] == (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, *_search(turns_))
        result = kept.get(conv, [])
        roles = [r["role"][0] for r in result]
        assert "".join(roles[roles[:1] == ["s"]:]) == "ua" * (len(roles) // 2)
        assert "".join(r["edit"] for r in result) == found["audit"].replace("D", "")
        texts_kept = iter(text for (_, _, text), edit in zip(own, found["audit"].replace("I", "")) if edit != "D")
        assert [r["text"] for r in result] == ["" if r["edit"] == "I" else next(texts_kept) for r in result]
        if result:
            assert digests[conv] == hashlib.sha256("\n".join(f"{r['role']}:{r['text']}" for r in result).encode()).hexdigest()


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == digest_conversations(repaired).count() == 0
