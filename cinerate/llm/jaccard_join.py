"""Joining near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

Two documents are linked if their sets of n-grams have at least ``percent`` of their union in common. The result names
each document's group, the documents reachable by links; equal sets are taken as one from the start.

1. Every part of the corpus learns which of its n-grams other parts have too. A document can only have a partner if
   enough of its n-grams occur elsewhere; most documents are done here. Half of the n-grams, by their shortened
   fingerprints, are enough to tell, with as many misses allowed as for the whole set. An n-gram taken for another here
   only makes one more candidate.
2. N-grams have one global order, from rare to frequent. Linked documents share one of their first n-grams, so that the
   rest are only compared within candidate groups that such n-grams connect.
3. The order of fingerprints is cut into fragments. In each fragment, tasks count the overlaps of the pairs of up to
   twice ``TILE`` documents; the partial counts are then summed for each pair.
   A tile only returns as many links as connect its documents, never all pairs.
4. Of a large group, every piece first meets a single one. That connects near copies of one text, however many, at a cost
   that grows with their number only.
5. A large group may still be many unrelated documents in a chain, each with an n-gram of the next, and such chains grow
   faster than the corpus. So what is still apart is grouped anew, by pairs with enough first n-grams in common, and only
   what is outside the largest component of its new group meets the others there.

Defined results: a text of fewer words than an n-gram has, but not none, is one n-gram; null and empty texts have none,
link with nothing and are groups of their own; rows with a null id are in groups but never name them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.llm import parts
from cinerate.llm.components import connected_components
from cinerate.llm.words import find_words, mix, windows
from cinerate.operators.joins import lookup_join
from cinerate.session import fresh_folder

TILE = 256
FRAGMENTS = 4
#: Groups of up to ``TILE`` sets are dealt into so many tiles.
SHARED_TILES = 1 << 10
#: Fingerprints below this are the half that decides whether a document can have partners.
HALF = np.uint64(1 << 63)
_COLUMNS = 4096


def _sets(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text in order, the text of each, and a fingerprint of each text's set."""
    words = find_words(texts, lower=True)
    hashes, starts = windows(words, size, short=True)
    text = words.text_of_word()[starts]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:len(hashes)]
    hashes, text = hashes[new], text[new]
    sums = np.zeros(len(texts), np.uint64)
    np.add.at(sums, text, mix(hashes ^ np.uint64(0x5BD1E9955BD1E995)))
    return hashes, text, mix(sums).astype(np.int64)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common."""
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, at, counts = np.unique(every, return_inverse=True, return_counts=True)
    several = counts > 1
    column = (np.cumsum(several) - 1)[at]
    own = np.flatnonzero(several[at])
    own = own[np.argsort(column[own], kind="stable")]
    owner, column = owner[own], column[own]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(several.sum()), _COLUMNS):
        a, b = np.searchsorted(column, (begin, begin + _COLUMNS))
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - begin] = 1
        total += has @ has.T
    return total.astype(np.int32)


def _span(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    label = np.arange(len(links))
    while True:
        least = np.where(links, label[None], len(links)).min(1, initial=len(links))
        new = np.minimum(label, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


_PARTIAL = "tile long, group long, sets binary, sizes binary, overlaps binary"


def _count_overlaps(tile: pa.Table) -> pa.Table:
    """Overlaps within one fragment, for each group of a tile."""
    groups, ids, sizes = (tile[c].to_numpy() for c in ("group", "set", "n_shingles"))
    ngrams = tile["ngrams"].to_pylist()
    order = np.lexsort((ids, groups))
    new = np.concatenate([[True], (np.diff(groups[order]) != 0) | (np.diff(ids[order]) != 0)])
    order = order[new]  # equal sets of several parts count once
    rows = []
    for own in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        if len(own) > 1:
            overlaps = _overlaps([np.frombuffer(ngrams[i], np.uint64) for i in own])
            rows.append((tile["tile"][0].as_py(), int(groups[own[0]]), ids[own].tobytes(), sizes[own].tobytes(), overlaps.tobytes()))
    columns = list(zip(*rows)) or [[]] * 5
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["tile", "group", "sets", "sizes", "overlaps"])


def _connect(tile: pa.Table, percent: int) -> pa.Table:
    """Sum the fragments' overlaps for each pair of a tile, and return as many links as connect its sets."""
    groups: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for group, *columns in zip(*(tile[c].to_pylist() for c in ("group", "sets", "sizes", "overlaps"))):
        ids, sizes, overlaps = (np.frombuffer(x, kind) for x, kind in zip(columns, (np.int64, np.int64, np.int32)))
        groups.setdefault(group, []).append((ids, sizes, overlaps.reshape(len(ids), -1)))
    found = []
    for fragments in groups.values():
        ids, at = np.unique(np.concatenate([x[0] for x in fragments]), return_index=True)
        sizes = np.concatenate([x[1] for x in fragments])[at]
        total = np.zeros((len(ids), len(ids)), np.int64)
        for own, _, overlaps in fragments:
            place = np.searchsorted(ids, own)
            total[np.ix_(place, place)] += overlaps
        first = _span(total * (100 + percent) >= percent * (sizes[:, None] + sizes[None]))
        joined = first != np.arange(len(ids))
        found.append(np.stack([ids[joined], ids[first[joined]]]))
    pairs = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
    return pa.table([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def join_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5,
                         percent: int = 75) -> DataFrame:
    """Per document: its id, ``n_shingles`` (distinct n-grams) and ``component_id``, the smallest id in its group."""
    spark = docs.sparkSession
    n = parts.count_parts(docs, text_col)
    dealt = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(n)).cast("int").alias("part"),
                        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def send(table: pa.Table) -> pa.Table:
        hashes = np.unique(_sets(table["text"], ngram)[0])
        hashes = np.unique(parts.shorten(hashes[hashes < HALF], n))
        return parts.send(table["part"][0].as_py(), n, hashes, np.zeros(len(hashes), np.int64), parts.SHORT)

    def choose(table: pa.Table, shared: pa.Table) -> pa.Table:
        hashes, text, prints = _sets(table["text"], ngram)
        sizes = np.bincount(text, minlength=len(prints))
        firsts = np.zeros(len(prints), bool)
        firsts[np.unique(prints, return_index=True)[1]] = True
        own_text, own_hashes = text[firsts[text]], hashes[firsts[text]]
        distinct, inverse, local = np.unique(own_hashes, return_inverse=True, return_counts=True)
        others, _, counts = parts.unpack(shared, n, parts.SHORT)
        where, there = parts.look_up(parts.shorten(distinct, n), others)
        there &= distinct < HALF
        spread = np.where(there, counts[where] if len(counts) else 1, 1)
        met = (there | (local > 1))[inverse]
        half = own_hashes < HALF
        least = -(-sizes * percent // 100)
        seen = np.bincount(own_text[half], minlength=len(prints)), np.bincount(own_text[half & met], minlength=len(prints))
        candidate = firsts & (sizes > 0) & (seen[0] - seen[1] <= sizes - least)
        # The global order: the known half from rare to frequent, then the other half.
        order = np.lexsort((own_hashes, spread[inverse], ~half, own_text))
        begins = np.concatenate([[0], np.cumsum(np.bincount(own_text, minlength=len(prints)))])
        ngrams, keys = [None] * len(prints), [None] * len(prints)
        for i in np.flatnonzero(candidate):
            own = order[begins[i]:begins[i + 1]]
            ngrams[i] = np.sort(own_hashes[own]).tobytes()
            own = own[:sizes[i] - least[i] + 1]
            keys[i] = own_hashes[own][met[own] | ~half[own]].view(np.int64).tolist()
        return pa.table([table["id"], pa.array(sizes, pa.int64()), pc.if_else(pa.array(sizes > 0), pa.array(prints), None),
                         pa.array(ngrams, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                        ["id", "n_shingles", "set", "ngrams", "keys"])

    schema = "id long, n_shingles long, set long, ngrams binary, keys array<long>"
    sent = dealt.groupBy("part").applyInArrow(send, parts.SENT)
    chosen = dealt.groupBy("part").cogroup(parts.shared_with_others(sent, n, parts.SHORT).groupBy("part")).applyInArrow(choose, schema)
    folder = fresh_folder(spark, "ngram-sets")
    chosen.write.parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)

    listed = stored.where(F.col("keys").isNotNull()).select("set", "n_shingles", F.explode("keys").alias("key"))
    leaders = listed.groupBy("key").agg(F.min("set").alias("leader"), F.max("set").alias("last")).where("leader < last")
    groups = connected_components(listed.join(leaders, "key").where("leader < set").select("set", "leader"))
    compared = stored.where(F.col("ngrams").isNotNull()).select("set", "n_shingles", "ngrams")
    members = _members(groups)
    linked = connected_components(_links(compared, _first_tiles(members), percent))
    apart = fresh_folder(spark, "sets-apart")
    _still_apart(members, linked).write.parquet(apart)
    open_ = spark.read.schema("set long, component long").parquet(apart)
    if not open_.isEmpty():
        likely = _members(connected_components(_likely_links(listed.join(open_, "set"), percent)))
        links = _links(compared, _further_tiles(likely, linked), percent)
        linked = connected_components(links.unionByName(linked.toDF("a", "b")))

    sets = stored.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("id").alias("first"))
    named = sets.join(linked.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "first", F.coalesce("component", "set").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = stored.select("id", "n_shingles", "set").join(
        named.join(smallest, "component").select("set", "component_id"), "set", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _pieces(rows: Column) -> Column:
    """Into how many pieces of about ``TILE`` sets a number of sets is dealt."""
    return F.ceil(rows / TILE).cast("int")


def _meet(own: Column, others: Column) -> Column:
    """The tiles, one for each of ``others``, in which a piece of a group meets these pieces."""
    return F.transform(others, lambda other: F.xxhash64("group", F.least(own, other), F.greatest(own, other)))


def _first_tiles(members: DataFrame) -> DataFrame:
    """``set, group, tile``: small groups whole, several to a tile; of larger ones, each piece with the first."""
    pieces = members.groupBy("group").agg(F.count("*").alias("sets")).withColumn("pieces", _pieces(F.col("sets")))
    own = F.pmod(F.xxhash64("set"), F.col("pieces")).cast("int")
    met = F.when(own == 0, F.sequence(F.lit(1), F.col("pieces") - 1)).otherwise(F.array(F.lit(0)))
    shared = F.array(F.pmod(F.xxhash64("group"), F.lit(SHARED_TILES)))
    tiles = F.when(F.col("pieces") == 1, shared).otherwise(_meet(own, met))
    placed = lookup_join(members, pieces.select("group", "pieces"), "group", "inner", counts=pieces, count_col="sets")
    return placed.select("set", "group", F.explode(tiles).alias("tile"))


def _members(groups: DataFrame) -> DataFrame:
    """``set, group`` of all sets in connected components, the smallest ones included."""
    members = groups.select(F.col("node").alias("set"), F.col("component").alias("group"))
    return members.unionByName(members.select(F.col("group").alias("set"), "group").distinct())


def _with_component(members: DataFrame, linked: DataFrame) -> DataFrame:
    return members.join(linked.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "group", F.coalesce("component", "set").alias("component"))


def _still_apart(members: DataFrame, linked: DataFrame) -> DataFrame:
    """``set, component`` of the larger groups that the first links left in several components."""
    known = _with_component(members, linked)
    groups = known.groupBy("group").agg(F.count("*").alias("sets"), F.min("component").alias("first"), F.max("component").alias("last"))
    open_ = groups.where((F.col("sets") > TILE) & (F.col("first") < F.col("last")))
    return lookup_join(known, open_.select("group"), "group", "inner", counts=open_, count_col="sets").select("set", "component")


def _likely_links(listed: DataFrame, percent: int) -> DataFrame:
    """``a, b``: edges that connect all sets of different components that may be linked.

    ``listed`` has the first n-grams of each set as ``key``. Beyond them a set has one n-gram less than a partner must share
    at least, so two sets need as many first n-grams in common as their overlap would otherwise lack. An n-gram that more
    than ``TILE`` sets list connects them all, uncounted.
    """
    listed = listed.select("key", "set", "n_shingles", "component").distinct()
    keys = listed.groupBy("key").agg(F.count("*").alias("sets"), F.min("set").alias("leader"),
                                     F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    frequent = listed.join(keys.where(F.col("sets") > TILE), "key").where("leader < set").select(F.col("leader").alias("a"), F.col("set").alias("b"))
    rare = listed.join(keys.where(F.col("sets") <= TILE).select("key"), "key")
    one = rare.select("key", F.col("set").alias("a"), F.col("n_shingles").alias("size_a"), F.col("component").alias("in_a"))
    other = rare.select("key", F.col("set").alias("b"), F.col("n_shingles").alias("size_b"), F.col("component").alias("in_b"))
    least = F.ceil((F.col("size_a") + F.col("size_b")) * percent / (100 + percent) - 1e-6)
    larger = F.greatest("size_a", "size_b")
    pairs = one.join(other, "key").where((F.col("a") < F.col("b")) & (F.col("in_a") != F.col("in_b")) & (F.least("size_a", "size_b") >= least))
    shared = pairs.groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("shared"))
    enough = shared.where(F.col("shared") + F.ceil(larger * percent / 100 - 1e-6) - 1 >= least)
    return enough.select("a", "b").unionByName(frequent)


def _further_tiles(members: DataFrame, linked: DataFrame) -> DataFrame:
    """``set, group, tile`` of groups that are still in several components.

    Small groups are whole in one tile. In larger ones, the sets outside the largest component meet each other and those
    inside, which need not meet again.
    """
    known = _with_component(members, linked)
    sizes = known.groupBy("group", "component").agg(F.count("*").alias("sets"))
    groups = sizes.groupBy("group").agg(F.sum("sets").alias("sets"), F.max("sets").alias("inside"),
                                        F.max_by("component", F.struct("sets", "component")).alias("largest"))
    open_ = groups.where(F.col("sets") > F.col("inside"))
    placed = lookup_join(known, open_.select("group", "largest", (F.col("sets") <= TILE).alias("small"),
                                             _pieces(F.col("sets") - F.col("inside")).alias("outer"),
                                             _pieces(F.col("inside")).alias("inner")),
                         "group", "inner", counts=open_, count_col="sets")
    outside = F.col("component") != F.col("largest")
    own = F.when(outside, F.pmod(F.xxhash64("set"), F.col("outer"))).otherwise(
        F.col("outer") + F.pmod(F.xxhash64("set"), F.col("inner"))).cast("int")
    last = F.when(outside, F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1
    shared = F.array(F.pmod(F.xxhash64("group"), F.lit(SHARED_TILES)))
    tiles = F.when(F.col("small"), shared).otherwise(_meet(own, F.sequence(F.lit(0), last)))
    return placed.select("set", "group", F.explode(tiles).alias("tile"))


def _links(sets: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Links that connect the same sets as all links do, from the pairs of each group that meet in a tile."""
    tiled = sets.join(tiles, "set")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
        for batch in batches:
            every = [np.frombuffer(x, np.uint64) for x in batch["ngrams"].to_pylist()]
            pieces = [[x.tobytes() for x in np.split(own, np.searchsorted(own, borders))] for own in every]
            rows = pa.array(np.repeat(np.arange(len(every)), FRAGMENTS))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(rows) for c in ("tile", "group", "set", "n_shingles")),
                 pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(every))),
                 pa.array([x for own in pieces for x in own], pa.binary())],
                ["tile", "group", "set", "n_shingles", "fragment", "ngrams"])

    fragments = tiled.select("tile", "group", "set", "n_shingles", "ngrams").mapInArrow(
        cut, "tile long, group long, set long, n_shingles long, fragment int, ngrams binary")
    partial = fragments.groupBy("tile", "fragment").applyInArrow(_count_overlaps, _PARTIAL)
    return partial.groupBy("tile").applyInArrow(lambda tile: _connect(tile, percent), "a long, b long")
