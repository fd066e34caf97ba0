"""Uploaded text files: tab-separated rating exports and catalogue files.

Both readers scan text with ``spark.read.text`` and parse every line with
built-in string functions, so parsing runs inside whole-stage code
generation. A malformed line fails the load: a guard in the plan raises as
soon as any task meets one, whatever action runs the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.lines import parse_profile_lines, parse_rating_lines


def _fail_on_malformed(df: DataFrame, flag: str, what: str) -> DataFrame:
    # assert_true inside a filter survives column pruning, so even count() checks every line.
    return df.where(F.assert_true(F.col(flag), F.lit(f"malformed {what} line")).isNull())


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from tab-separated text: user, item, rating, then ignored fields.

    Fields are trimmed; a line with fewer than three fields, a non-integer id
    or a rating that is not a finite number in [1, 5] fails the load.
    """
    parsed = parse_rating_lines(spark.read.text(path), "value")
    return _fail_on_malformed(parsed, "well_formed", "rating").select("user_id", "item_id", "rating")


def read_personal(spark: SparkSession, path: str) -> DataFrame:
    """A catalogue file ``item_id,title[,rating]``; NULL rating means unrated.

    Quoted titles may contain commas. An empty rating, a missing one and the
    marker -999 mean unrated. Any other shape fails the load.
    """
    parsed = parse_profile_lines(spark.read.text(path), "value")
    return _fail_on_malformed(parsed, "well_formed", "catalogue").select("item_id", "title", "rating")


def write_ratings_text(ratings: DataFrame, path: str) -> None:
    """Write ratings as tab-separated lines (user, item, rating) to a new folder."""
    ratings.select(
        F.concat_ws("\t", F.col("user_id").cast("string"), F.col("item_id").cast("string"),
                    F.col("rating").cast("string")).alias("value")
    ).write.mode("errorifexists").text(path)


def write_personal_text(catalogue: DataFrame, path: str) -> None:
    """Write a catalogue as ``item_id,"title",rating`` lines to a new folder."""
    quoted = F.concat(F.lit('"'), F.replace(F.col("title"), F.lit('"'), F.lit('""')), F.lit('"'))
    catalogue.select(
        F.concat_ws(",", F.col("item_id").cast("string"), quoted,
                    F.coalesce(F.col("rating").cast("string"), F.lit(""))).alias("value")
    ).write.mode("errorifexists").text(path)
