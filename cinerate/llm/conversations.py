"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or one or more pairs of a user's and an assistant's turn, with at most one system
turn before them. Turns come in order of their number, those without one first. Each may be

* kept, at no cost;
* given the role user or assistant instead of its own, for 3;
* deleted, for 4; blank turns and those that repeat an earlier role and text must be;

and a turn with an empty text may be inserted anywhere, for 3. A truncated turn that isn't deleted, one that doesn't end
with a full stop, an exclamation or a question mark, costs another 3. Of equally cheap repairs the first is taken if each
edit is written as its initial (Delete, Insert, Keep, Rerole).

What a repair has to do next depends only on the last role. So four costs, one for each state, say all about the rest of a
conversation. They are worked out from its end, but kept only at checkpoints, one for about the square root of its turns;
a walk from its beginning then works out those in between again, one stretch at a time, and writes the cheapest edits.

Turns are put in order by their keys, without their texts, over ranges that may cut through a conversation. A turn then is
one letter and a number, and only these of a conversation meet in one task.

Defined results: null roles and texts are one blank; turns with equal numbers come in order of role and a digest of the
text; conversations without an id are one conversation. Other columns are dropped.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.session import fresh_folder

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns whose letters make one piece of a conversation.
PIECE = 4096

# States: nothing yet, after a system turn, after a user's turn, after an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the state that an inserted turn or a changed role leads to
_END = (0, 2 * INSERT, INSERT, 0)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

# A turn's letter: its role's initial (s, u, a, or o for any other), as a capital if it is truncated; by fault, a blank or
# repeated turn's letter lies further on in the alphabet of code points.
_BLANK, _DUPLICATE = 0x100, 0x200


def _keep(state: int, role: str) -> int | None:
    """The state after keeping a turn, if it may be kept."""
    if role == "s":
        return _SYSTEM if state == _START else None
    return _NEXT[state] if role == ("a" if state == _USER else "u") else None


@lru_cache(maxsize=100_000)
def _before(turn: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The costs before a turn from those after it, both less their least; and by how much the least has grown."""
    if ord(turn) >= _BLANK:
        return DELETE, after
    role, cut = turn.lower(), TRUNCATED if turn.isupper() else 0
    costs = []
    for state in range(4):
        kept = _keep(state, role)
        costs.append(min(DELETE + after[state], REROLE + cut + after[_NEXT[state]], *([] if kept is None else [cut + after[kept]])))
    costs[_USER] = min(costs[_USER], INSERT + costs[_ASSISTANT])
    for state in (_START, _SYSTEM, _ASSISTANT):
        costs[state] = min(costs[state], INSERT + costs[_USER])
    costs[_USER] = min(costs[_USER], INSERT + costs[_ASSISTANT])
    least = min(costs)
    return least, tuple(x - least for x in costs)


def cheapest_edits(turns: str) -> tuple[int, list[str]]:
    """The cost, and for each turn the edits up to it; a last entry has what is inserted after all turns.

    Edits are K, D, U and A (a role changed to user or assistant), u and a (a turn of that role inserted).
    """
    n = len(turns)
    step = max(1, math.isqrt(n))
    costs, total, checkpoints = _END, 0, {n: (0, _END)}
    for i in range(n - 1, -1, -1):
        more, costs = _before(turns[i], costs)
        total += more
        if i % step == 0:
            checkpoints[i] = total, costs
    whole, state, edits = total + costs[_START], _START, []
    for begin in range(0, n, step):
        end = min(begin + step, n)
        stretch = [checkpoints[end]]
        for i in range(end - 1, begin - 1, -1):
            more, costs = _before(turns[i], stretch[-1][1])
            stretch.append((stretch[-1][0] + more, costs))
        for i in range(begin, end):
            (base, now), (next_base, after) = stretch[end - i], stretch[end - i - 1]
            own = ""
            while True:
                left = base + now[state] - next_base
                needed = _NEXT[state]
                kept = None if ord(turns[i]) >= _BLANK else _keep(state, turns[i].lower())
                if left == DELETE + after[state]:
                    own += "D"
                elif now[state] == INSERT + now[needed]:
                    own += "u" if needed == _USER else "a"
                    state = needed
                    continue
                elif kept is not None and left == (TRUNCATED if turns[i].isupper() else 0) + after[kept]:
                    own += "K"
                    state = kept
                else:
                    own += "U" if needed == _USER else "A"
                    state = needed
                break
            edits.append(own)
    edits.append({_START: "", _SYSTEM: "ua", _USER: "a", _ASSISTANT: ""}[state])
    return whole, edits


def _plan(pieces: pa.Array) -> pa.Array:
    """The report on each conversation, given its pieces' letters, and the edits of each piece."""
    rows = []
    for own in pieces.to_pylist():
        turns = "".join(own)
        cost, edits = cheapest_edits(turns)
        initials = "".join(chr(ord(turn) % _BLANK).lower() for turn in turns)
        ends = np.cumsum([len(x) for x in own]).tolist()
        ends[-1] += 1  # the last piece has what follows all turns
        rows.append({
            "blank": sum(_BLANK <= ord(turn) < _DUPLICATE for turn in turns), "duplicate": sum(ord(turn) >= _DUPLICATE for turn in turns),
            "truncated": sum(turn.isupper() for turn in turns if turn.isascii()),
            "illegal": len(turns) - 1 - sum(map(initials.count, ("su", "ua", "au"))), "cost": cost,
            "audit": "".join(edits).translate(str.maketrans("UAua", "RRII")), "edits": [edits[a:b] for a, b in zip([0, *ends], ends)]})
    return pa.array(rows, _PLAN)


_PLAN = pa.struct([*((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
                   ("edits", pa.list_(pa.list_(pa.string())))])
_PLAN_TYPE = ("struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, "
              "edits: array<array<string>>>")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    folder = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the repaired turns.

    The report has ``conv_id``, ``gaps`` (numbers missing between the least and the greatest turn), ``blank``, ``duplicate``
    and ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles may not follow each other), ``cost``
    and ``audit``, the edits' initials. The repaired turns have ``conv_id, place, step, edit, turn, role, text``; within a
    conversation they are ordered by place and step.
    """
    given = turns.select(F.col(f"`{conv_col}`").alias("conv_id"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
                         F.coalesce(F.col(f"`{role_col}`"), F.lit(" ")).alias("role"),
                         F.coalesce(F.col(f"`{text_col}`"), F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row"))
    given = _stored(given, "turns")

    written = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    digest = F.md5(F.concat(F.char_length("role"), F.lit(":"), "role", "text"))
    keys = given.select("conv_id", "turn", "role", digest.alias("digest"), "row", initial.alias("initial"), (written == "").alias("blank"),
                        (~F.right(written, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    order = ("conv_id", "turn", "role", "digest", "row")
    ordered = _stored(keys.repartitionByRange(*order).sortWithinPartitions(*order)
                      .select("*", F.monotonically_increasing_id().alias("place")), "ordered-turns")

    first = ordered.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    further = {fault: "".join(chr(fault + ord(c)) for c in "suao") for fault in (_BLANK, _DUPLICATE)}
    letter = (F.when(F.col("blank"), F.translate("initial", "suao", further[_BLANK]))
              .when(F.col("first").isNull(), F.translate("initial", "suao", further[_DUPLICATE]))
              .when(F.col("truncated"), F.upper("initial")).otherwise(F.col("initial")))
    piece = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"), "row")))
    pieces = ordered.join(first, "place", "left").groupBy("conv_id", F.expr(f"place div {PIECE}")).agg(piece.alias("own"))
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("own")[0]["place"].alias("begin"), F.array_join("own.letter", "").alias("letters"), F.col("own.row").alias("rows")))).alias("own"))
    plan = F.arrow_udf(_plan, _PLAN_TYPE)
    plans = _stored(whole.select("conv_id", "own.begin", "own.rows", plan("own.letters").alias("plan")), "repairs")

    gaps = ordered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    same = F.col("a.conv_id").eqNullSafe(F.col("b.conv_id"))
    report = plans.alias("a").join(gaps.alias("b"), same).select(
        "a.conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *(f"plan.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")))

    edits = plans.select("conv_id", F.explode(F.arrays_zip("begin", "rows", F.col("plan.edits").alias("edits"))).alias("own"))
    edits = edits.select("conv_id", "own.begin", "own.rows", F.posexplode("own.edits").alias("at", "edits"))
    edits = edits.select("conv_id", (F.col("begin") + F.col("at")).alias("place"), F.get("rows", F.col("at")).alias("row"),
                         F.posexplode(F.split("edits", "")).alias("step", "edit"))
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant")
    inserted = edits.where(F.col("edit").isin("u", "a")).select(
        "conv_id", "place", "step", F.lit("I").alias("edit"), F.lit(None).cast("long").alias("turn"), role.alias("role"), F.lit("").alias("text"))
    kept = edits.where(F.col("edit").isin("K", "U", "A")).join(given.drop("conv_id"), "row").select(
        "conv_id", "place", "step", F.when(F.col("edit") == "K", "K").otherwise("R").alias("edit"), "turn",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(role).alias("role"), "text")
    return report, kept.unionByName(inserted)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, joined by line feeds, in order of place and step.

    A digest needs its lines one after another, so a conversation passes through one task, but is never held there.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if running is None or conv != now:
                    done += [(now, running.hexdigest())] if running else []
                    now, running = conv, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield found(done)
        yield found([(now, running.hexdigest())] if running else [])

    def found(done: list[tuple[int | None, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([h for _, h in done], pa.string())],
                                          ["conv_id", "sha256"])

    lines = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
            .mapInArrow(digest, "conv_id long, sha256 string"))
