"""Nearest neighbours by inner product, from low-dimensional stable projections in kd-trees.

One more component makes all vectors equally long, so that the largest inner product is the smallest distance. All
vectors are projected onto ``DIMENSIONS`` random directions with normal (2-stable) weights, made orthogonal: a squared
distance of d becomes about d times a chi-square number, and never more than d times the number of components. A kd-tree
of the projections deals the vectors into cells; each cell is a task with a kd-tree of its own, whose leaves are visited from
the nearest outwards. Their vectors are compared in full, until a vector as near as the k-th best so far would have shown up
with a probability of at least ``SURE``.

Every query starts in its own cell. What it finds there bounds how far it must look. The chi-square law holds for directions
drawn anew, not for rows that all differ in much the same direction: those may be missed together. So the second round only
leaves out cells and leaves that can't hold a nearer vector, and finds all nearest ones. Every vector is indexed; only the
tree's borders come from a sample of ``SAMPLE`` ones.

Defined results: vectors that are null, empty, all zero, of an unusual length or with null or non-finite components take
no part, as queries too. Of equal vectors only the k+1 smallest ids can be among anyone's k nearest, so hardly more are kept.
Repeated rows count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.session import fresh_folder

DIMENSIONS = 8
SURE = 0.97
SAMPLE = 20_000
CELL_ROWS = 8192
LEAF_ROWS = 128
MOST_LEVELS = 12
#: Queries that one task looks up in a cell. If there are more, they are dealt into blocks, each with a copy of the cells.
BLOCK_QUERIES = 50_000
#: So many more neighbours are kept on the way, as rounding may swap nearly equal ones.
SPARE = 4
#: What rounding may add to a squared distance, as a part of the squared lengths.
ROUNDING = 1e-9


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function for ``DIMENSIONS`` (an even number) degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(DIMENSIONS // 2))


class Tree:
    """A complete kd-tree of a few levels: leaves are numbered from 0, each with the box of its splits."""

    def __init__(self, points: np.ndarray, levels: int):
        self.levels = levels
        self.axis, self.at = np.zeros(1 << levels, np.int64), np.zeros(1 << levels)
        self.low = np.full((1 << levels, points.shape[1]), -np.inf)
        self.high = np.full((1 << levels, points.shape[1]), np.inf)
        self._split(points, 1, 0, 1 << levels)

    def _split(self, points: np.ndarray, node: int, begin: int, end: int) -> None:
        if end - begin < 2:
            return
        if len(points):
            self.axis[node] = axis = int(points.var(0).argmax())
            self.at[node] = np.median(points[:, axis])
        axis, at, middle = self.axis[node], self.at[node], (begin + end) // 2
        self.high[begin:middle, axis] = np.minimum(self.high[begin:middle, axis], at)
        self.low[middle:end, axis] = np.maximum(self.low[middle:end, axis], at)
        right = points[:, axis] >= at
        self._split(points[~right], 2 * node, begin, middle)
        self._split(points[right], 2 * node + 1, middle, end)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] >= self.at[node])
        return node - (1 << self.levels)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point to each leaf's box."""
        total = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            x = points[:, axis, None]
            total += np.maximum(0, np.maximum(self.low[:, axis] - x, x - self.high[:, axis])) ** 2
        return total


def _matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1) if len(rows) else np.zeros((0, 0))


def _may_hold(away: np.ndarray, reach: np.ndarray, length: int, certain: bool) -> np.ndarray:
    """Whether a box ``away`` from a query may hold a vector within ``reach``, both squared: at all, or with some probability."""
    ratio = away / reach
    return ratio <= length if certain else chi_square(ratio) < SURE


def _search(own: pa.Table, asking: pa.Table, directions: np.ndarray, longest: float, k: int, certain: bool) -> pa.Table:
    """The ``k`` vectors of a cell nearest to each query, as far as the stopping test lets it look."""
    if not len(own) or not len(asking):
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], ["query", "id", "score"])
    ids, vectors, queries = own["id"].to_numpy(), _matrix(own["vector"]), _matrix(asking["vector"])
    rest = np.sqrt(np.maximum(0, longest - (vectors ** 2).sum(1)))
    points = np.hstack([vectors, rest[:, None]]) @ directions
    asked = queries @ directions[:-1]
    tree = Tree(points, max(0, math.ceil(math.log2(len(points) / LEAF_ROWS))))
    order = np.argsort(tree.leaf(points), kind="stable")
    ids, vectors = ids[order], vectors[order]
    borders = np.searchsorted(tree.leaf(points)[order], np.arange(len(tree.low) + 1))
    away = tree.distances(asked)
    visits = np.argsort(away, axis=1, kind="stable")
    away = np.take_along_axis(away, visits, 1)
    base = (queries ** 2).sum(1) + longest  # a squared distance is this less twice the inner product
    best = np.full((len(queries), k), -np.inf)
    best[:, -1] = asking["least"].to_numpy()
    place = np.full((len(queries), k), -1)
    open_ = np.arange(len(queries))
    for turn in range(visits.shape[1]):
        bound = np.maximum(base[open_] - 2 * best[open_, -1], 0) + ROUNDING * base[open_]
        open_ = open_[_may_hold(away[open_, turn], bound, len(directions), certain)]
        if not len(open_):
            break
        leaves = visits[open_, turn]
        for leaf in np.unique(leaves):
            begin, end = borders[leaf], borders[leaf + 1]
            some = open_[leaves == leaf]
            scores = np.hstack([best[some], queries[some] @ vectors[begin:end].T])
            places = np.hstack([place[some], np.broadcast_to(np.arange(begin, end), (len(some), end - begin))])
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best[some], place[some] = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
    row, column = np.nonzero(place >= 0)
    found = place[row, column]
    scores = (queries[row] * vectors[found]).sum(1)  # in one order for equal vectors, so that ties stay ties
    return pa.table([pa.array(asking["id"].to_numpy()[row]), pa.array(ids[found]), pa.array(scores)], ["query", "id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", seed: int = 0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other vectors with the largest inner products, for each query row."""
    spark = vectors.sparkSession
    parts = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col(f"`{id_col}`").isNotNull() & finite & F.exists(parts, lambda x: x != 0))
              .select(F.col(f"`{id_col}`").cast("long").alias("id"), parts.alias("vector"), is_query.alias("asks")).distinct())
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("longest"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n, longest = usual["size"], usual["n"], usual["longest"]
    usable = usable.where(F.size("vector") == size)
    directions = np.linalg.qr(np.random.default_rng(seed).normal(size=(size + 1, DIMENSIONS)))[0] * math.sqrt(size + 1)
    kept = k + 1 + SPARE

    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    vectors_seen = _matrix(sample["vector"])
    rest = np.sqrt(np.maximum(0, longest - (vectors_seen ** 2).sum(1)))
    tree = Tree(np.hstack([vectors_seen, rest[:, None]]) @ directions, min(MOST_LEVELS, max(0, math.ceil(math.log2(n / CELL_ROWS)))))
    pieces = math.ceil(n / len(tree.low) / CELL_ROWS)  # beyond the tree's levels, each cell is cut into equal pieces

    @F.arrow_udf("int")
    def cell_of(rows: pa.Array) -> pa.Array:
        own = _matrix(rows)
        rest = np.sqrt(np.maximum(0, longest - (own ** 2).sum(1)))
        return pa.array(tree.leaf(np.hstack([own, rest[:, None]]) @ directions).astype(np.int32))

    copies = Window.partitionBy("vector").orderBy("id")
    indexed = (usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= kept)
               .select("id", "vector", (cell_of("vector") * pieces + F.pmod(F.xxhash64("id"), F.lit(pieces))).alias("cell")))
    asked = usable.where("asks")
    distinct = asked.groupBy("vector").agg(F.min("id").alias("id"))

    blocks = max(1, math.ceil(usual["asking"] / BLOCK_QUERIES))
    copied = indexed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(visits: DataFrame, certain: bool) -> DataFrame:
        """``visits``: the cells that each query, with the least score that helps it, looks into."""
        visits = visits.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        return copied.groupBy("cell", "block").cogroup(visits.groupBy("cell", "block")).applyInArrow(
            lambda own, asking: _search(own, asking, directions, longest, kept, certain), "query long, id long, score double")

    every_piece = F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))
    home = distinct.withColumn("home", cell_of("vector")).withColumn("piece", every_piece)
    folder = fresh_folder(spark, "neighbours")
    search(home.select("id", "vector", F.lit(float("-inf")).alias("least"),
                       (F.col("home") * pieces + F.col("piece")).alias("cell")), certain=False).write.parquet(folder)
    near = spark.read.schema("query long, id long, score double").parquet(folder)
    # A cell may hold fewer vectors than asked for; then there is no bound yet.
    least = near.groupBy(F.col("query").alias("id")).agg(F.get(F.sort_array(F.collect_list("score"), False), F.lit(kept - 1)).alias("least"))

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, bound = _matrix(batch["vector"]), batch["least"].to_numpy(zero_copy_only=False)
            away = tree.distances(own @ directions[:-1])
            base = (own ** 2).sum(1) + longest
            reach = np.maximum(base - 2 * bound, 0) + ROUNDING * base
            row, cell = np.nonzero(_may_hold(away, reach[:, None], size + 1, certain=True))
            rows = pa.array(np.repeat(row, pieces))
            cells = np.repeat(cell * pieces, pieces) + np.tile(np.arange(pieces), len(cell))
            yield pa.RecordBatch.from_arrays([*(batch[c].take(rows) for c in ("id", "vector", "least")), pa.array(cells.astype(np.int32))],
                                             ["id", "vector", "least", "cell"])

    # A score may be rounded otherwise next time, by a tiny part of the lengths' product.
    rounding = ROUNDING * F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x) * longest)
    visits = (distinct.join(least, "id", "left")
              .select("id", "vector", F.coalesce(F.col("least") - rounding, F.lit(float("-inf"))).alias("least"))
              .mapInArrow(go_on, "id long, vector array<double>, least double, cell int"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = (search(visits, certain=True).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
             .groupBy(F.col("query").alias("id"))
             .agg(F.array_sort(F.collect_list(F.struct("place", F.col("id").alias("vec_id"), "score"))).alias("found")))
    answers = asked.join(distinct.join(found, "id").select("vector", "found"), "vector")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("id")), 1, k)
    return (answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("place", "other"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "other.vec_id", "other.score"))
