"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.session import fresh_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two long columns) but the smallest of each component.

    ``component`` is that smallest node. In each round, every node hands its smallest neighbour to all neighbours; the
    number of rounds grows with the logarithm of the longest path. Rounds are written to the shared folder, so that a
    lost executor costs one round at most.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node > component").distinct()
    before = None
    while True:
        folder = fresh_folder(spark, "components")
        now.write.parquet(folder)
        stored = spark.read.schema("node long, component long").parquet(folder)
        state = tuple(stored.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return stored
        before = state
        both = stored.unionByName(stored.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
        met = both.join(least, "node")
        now = (met.select(F.greatest("component", "least").alias("node"), F.least("component", "least").alias("component"))
               .unionByName(least.select("node", F.col("least").alias("component"))).where("node > component").distinct())
