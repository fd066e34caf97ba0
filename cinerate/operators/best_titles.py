"""The best unrated titles of many viewers, without scoring every viewer's every title.

A predictor gives each title a score, and a viewer's prediction never falls as that score rises. So a title that has a
better or equal score and a smaller id than another one stands before it in every viewer's ranking, whatever the viewer's
mean and however rounding makes predictions tie. The number of titles that stand before a title in this sense is its
depth. Someone who rated r titles has their k best unrated ones among the titles of a depth below r + k; of n titles these
are only some (r + k) * ln(n).

* Depths are counted while titles pass in order of their ids: first in ranges, where most titles turn out too deep for any
  viewer, then over what is left of all ranges. Only the largest scores so far are kept, as many as the largest depth asked
  for.
* Titles are gathered in lists of depths below 2, 4, 8 and so on, by falling scores; each viewer is joined to the shortest
  list that suffices. The prediction for its title number r + k is one that r + k titles reach, so only titles that reach it
  too are kept. These rows are about as many as the ratings themselves, and more only where predictions tie.

Titles without a score form a group of their own: each viewer's prediction is the same for all of them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.operators.joins import lookup_join

_TITLES = "method string, item_id bigint, score double"


def _with_depths(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Titles of a depth below ``most``. They come by method, those without a score first, then by id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best = None, []  # the largest scores of the group so far, in ascending order
        for batch in batches:
            kept, depths = [], []
            for i, (method, score) in enumerate(zip(batch["method"].to_pylist(), batch["score"].to_pylist())):
                if group != (method, score is None):
                    group, best = (method, score is None), []
                score = score or 0.0
                if len(best) >= most:
                    if score <= best[0]:
                        continue
                    depth = len(best) - bisect_left(best, score)
                    best.pop(0)
                else:
                    depth = len(best) - bisect_left(best, score)
                insort(best, score)
                kept.append(i)
                depths.append(depth)
            rows = batch.take(pa.array(kept, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in ("method", "item_id", "score")), pa.array(depths, pa.int64())],
                                             ["method", "item_id", "score", "depth"])
    return run


def title_depths(titles: DataFrame, most: int) -> DataFrame:
    """``method, item_id, score, depth`` of the titles with a depth below ``most``.

    ``titles`` must be stored, because putting them in order reads them twice.
    """
    order = (F.col("method"), F.col("score").isNotNull(), F.col("item_id"))
    ranges = (titles.select("method", "item_id", "score").repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_with_depths(most), f"{_TITLES}, depth bigint"))
    return (ranges.repartition("method").sortWithinPartitions(*order)
            .mapInArrow(_with_depths(most), f"{_TITLES}, depth bigint"))


def best_unrated(viewers: DataFrame, rated: DataFrame, titles: DataFrame, predict: Callable[[Column, Column], Column],
                 k: int = 5) -> DataFrame:
    """``method, user_id, rank, item_id, prediction`` of each viewer's ``k`` best titles that they have not rated.

    ``viewers`` has one row for each viewer, with ``user_id, rated`` (how many titles they rated) and whatever ``predict``
    needs; ``rated`` has the distinct pairs ``user_id, item_id``; ``titles`` has ``method, item_id, score``, stored.
    ``predict`` gives the prediction from the method and the score, which is null for titles without one. Best are those of
    the highest prediction, rounded to 6 places, then of the smallest id.
    """
    most = (viewers.agg(F.max("rated")).first()[0] or 0) + k
    levels = most.bit_length()  # depths below 2 ** levels cover every viewer
    level = F.ceil(F.log2(F.col("depth") + 1)).cast("int")
    lists = (title_depths(titles, 1 << levels).withColumn("level", F.explode(F.sequence(level, F.lit(levels))))
             .groupBy("method", "level").agg(F.sort_array(F.collect_list(F.struct("score", "item_id", "depth")), asc=False).alias("titles")))
    # Ranking takes much longer than the viewers' few bytes suggest, so they are dealt to all tasks whatever their size.
    tasks = int(viewers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = viewers.repartition(tasks, "user_id").withColumn("level", F.ceil(F.log2(F.col("rated") + k)).cast("int"))
    asked = asked.crossJoin(F.broadcast(titles.select("method").distinct()))  # the few methods

    def worse(score: Column) -> Column:
        return -F.round(predict(F.col("method"), score), 6)

    # Titles without a score come last and say nothing about others: then there is no last prediction to reach.
    last = F.get("titles", (F.col("rated") + (k - 1)).cast("int"))["score"]
    listed = lookup_join(asked, lists, ["method", "level"], "inner").withColumn("worst", F.when(last.isNotNull(), worse(last)))
    tried = listed.select(*asked.columns, "worst", F.explode("titles").alias("title")).where(F.col("title.depth") < F.col("rated") + k)
    first = tried.select("method", "user_id", worse(F.col("title.score")).alias("worse"), "title.item_id", "worst").where(
        F.col("worst").isNull() | (F.col("worse") <= F.col("worst")))
    unrated = first.drop("worst").join(rated, ["user_id", "item_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("method", "user_id").orderBy("worse", "item_id"))
    return (unrated.withColumn("rank", place).where(F.col("rank") <= k)
            .select("method", "user_id", "rank", "item_id", (-F.col("worse")).alias("prediction")))
