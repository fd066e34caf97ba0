"""Numbering the rows of each group without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pieces of a group that are numbered apart; a group may hold most of the rows.
PIECES = 256


def number_within(rows: DataFrame, group: str, row_id: str, name: str, pieces: int = PIECES) -> DataFrame:
    """``rows`` with ``name``: a number from 0 without gaps within ``group``.

    ``row_id`` must be unique and stored, not computed anew on each read. The rows of each group are spread over
    ``pieces`` by a hash of it; a small table of counts says where each piece begins. That table has at most
    ``pieces`` rows for each group, so groups must be few (shards, lengths), while their sizes don't matter.
    """
    piece = F.pmod(F.xxhash64(row_id), F.lit(pieces)).cast("int")
    spread = rows.withColumn("_piece", piece)
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    begins = (spread.groupBy(group, "_piece").count()
              .select(group, "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin")))
    within = Window.partitionBy(group, "_piece").orderBy(row_id)
    return (spread.withColumn("_within", F.row_number().over(within) - 1)
            .join(F.broadcast(begins), [group, "_piece"])
            .withColumn(name, (F.col("_begin") + F.col("_within")).cast("long"))
            .drop("_piece", "_begin", "_within"))
