"""Viewers who judge the same titles in nearly the same way.

Viewers are compared by the cosine of their ratings' deviations. Two with a cosine of ``least`` over at least
``least_common`` titles are found without comparing everyone with everyone:

* Each viewer's titles are put in order, rarely rated ones first. From the first title that two viewers share, both must
  still have ``least_common`` titles, and the product of their weights for it plus that of the lengths of what comes after it
  must reach ``least``. So only viewers who meet at such a title are a pair at all. The most popular titles come last and
  hardly ever qualify, which is why a title that everyone rated doesn't make everyone a pair.
* Each viewer has 128 bits, one for the side of a random hyperplane that their vector lies on. Pairs of a cosine of 0.7 differ
  in 32 bits on average, unrelated ones in 64. Pairs that differ in more than ``MOST_BITS`` are left out; that loses about one
  in ten thousand of those just at 0.7, and fewer of those above, while one in a hundred of those at 0 is left.

What is left is compared title by title, so returned pairs are exact. A viewer's titles are gathered in one row to find the
bits; these are as many as the catalogue has at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.operators.joins import lookup_join
from cinerate.session import fresh_folder

LEAST_COMMON_TITLES = 5
LEAST_SIMILARITY = 0.7
MOST_BITS = 50

# The columns with 64 bits each.
SIDES = ("sides", "more_sides")

# Viewers of one title that one task pairs with all of them.
TITLE_PIECE = 1000


def _with_sides(viewers: DataFrame, name: str) -> DataFrame:
    """``viewers`` with 64 bits ``name``: on which side of a hyperplane ``titles`` lie, whose part for a title is a bit of its hash."""
    parts = F.transform("titles", lambda t: F.struct(F.xxhash64(t["item_id"], F.lit(name)).alias("hash"), t["deviation"].alias("part")))

    def side(i: Column) -> Column:
        total = F.aggregate("parts", F.lit(0.0), lambda s, t: s + F.when(F.getbit(t["hash"], i) == 1, t["part"]).otherwise(-t["part"]))
        return F.when(total > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    bits = F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda b, i: F.shiftleft(b, 1).bitwiseOR(side(i)))
    return viewers.withColumn("parts", parts).withColumn(name, bits).drop("parts")


def viewers_alike(judged: DataFrame, least_common: int = LEAST_COMMON_TITLES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``user_id, other_user_id, common_titles, similarity`` of pairs alike, the smaller id first.

    ``judged`` has one row ``user_id, item_id, deviation`` for each viewer and title, and must be stored. ``similarity`` counts
    once it is ``least`` when rounded to 6 places.
    """
    bound = least - 1e-6
    spark, folder = judged.sparkSession, fresh_folder(judged.sparkSession, "viewers-alike")
    raters = judged.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
    viewers = lookup_join(judged, raters, "item_id", "inner", counts=raters, count_col="raters").groupBy("user_id").agg(
        F.collect_list(F.struct("raters", "item_id", "deviation")).alias("titles")).where(F.size("titles") >= least_common)
    length = F.sqrt(F.aggregate("titles", F.lit(0.0), lambda s, t: s + t["deviation"] * t["deviation"]))
    viewers = viewers.withColumn("length", length).where("length > 0")
    for name in SIDES:
        viewers = _with_sides(viewers, name)

    # What a viewer has from a title on: the title itself and all that more viewers rated.
    rest = Window.partitionBy("user_id").orderBy(F.desc("raters"), F.desc("item_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    square = F.col("weight") * F.col("weight")
    (viewers.select("user_id", "length", *SIDES, F.size("titles").alias("titles"), F.explode("titles").alias("title"))
     .select("user_id", *SIDES, "titles", "title.raters", "title.item_id", (F.col("title.deviation") / F.col("length")).alias("weight"))
     .select("user_id", "item_id", "weight", *SIDES, "titles", F.row_number().over(rest).alias("left"), F.sum(square).over(rest).alias("reach"))
     .write.parquet(folder))
    weighed = spark.read.schema("user_id bigint, item_id bigint, weight double, sides bigint, more_sides bigint, titles int, left int, reach double").parquet(folder)

    meeting = weighed.where((F.col("left") >= least_common) & (F.sqrt("reach") >= bound)).select(
        "user_id", "item_id", "weight", *SIDES, "titles", F.sqrt(F.greatest(F.col("reach") - square, F.lit(0.0))).alias("after"))
    pieces = meeting.groupBy("item_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(TITLE_PIECE)).cast("int").alias("pieces"))
    meeting = meeting.join(pieces, "item_id")
    one = meeting.withColumn("piece", F.pmod(F.xxhash64("user_id"), F.col("pieces")).cast("int")).drop("pieces")
    other = meeting.select("item_id", *(F.col(c).alias(f"other_{c}") for c in ("user_id", "weight", "after", "titles", *SIDES)),
                           F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    bits = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in SIDES)
    may_be_alike = ((F.col("user_id") < F.col("other_user_id")) & (bits <= MOST_BITS)
                    & (F.col("weight") * F.col("other_weight") + F.col("after") * F.col("other_after") >= bound))
    # The viewer with fewer titles comes first, because a pair gets a row for each of them.
    first = F.col("titles") <= F.col("other_titles")
    pairs = one.join(other, ["item_id", "piece"]).where(may_be_alike).select(
        F.when(first, F.col("user_id")).otherwise(F.col("other_user_id")).alias("user_id"),
        F.when(first, F.col("other_user_id")).otherwise(F.col("user_id")).alias("other_user_id")).distinct()

    weights = weighed.select("user_id", "item_id", "weight")
    others = weights.select(F.col("user_id").alias("other_user_id"), "item_id", F.col("weight").alias("other_weight"))
    compared = pairs.join(weights, "user_id").join(others, ["other_user_id", "item_id"]).groupBy("user_id", "other_user_id").agg(
        F.count(F.lit(1)).alias("common_titles"), F.sum(F.col("weight") * F.col("other_weight")).alias("similarity"))
    return compared.where((F.col("common_titles") >= least_common) & (F.round("similarity", 6) >= least)).select(
        F.least("user_id", "other_user_id").alias("user_id"), F.greatest("user_id", "other_user_id").alias("other_user_id"),
        "common_titles", "similarity")
