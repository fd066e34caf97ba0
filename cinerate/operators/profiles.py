"""Uploaded catalogue (profile) lines: parsing, acceptance and the rows they add.

A profile is one new viewer's catalogue file. It is accepted for
recommendations iff every line is well formed, no title is listed twice and
at least one title is rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.functions.lines import parse_profile_lines as parse_lines


def parse_profile_lines(profile_lines: DataFrame) -> DataFrame:
    """profile_id, line_no, line, item_id, title, rating, well_formed."""
    return parse_lines(profile_lines.select("profile_id", "line_no", "line"))


def well_formed_lines(parsed: DataFrame) -> DataFrame:
    """profile_id, line_no, item_id, title, rating of well-formed lines."""
    return parsed.where("well_formed").select("profile_id", "line_no", "item_id", "title", "rating")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """profile_id, line_no, line of malformed lines, for quarantine."""
    return parsed.where(~F.col("well_formed")).select("profile_id", "line_no", "line")


def profile_report(parsed: DataFrame) -> DataFrame:
    """Per profile: lines, rated, unrated, malformed, repeated_items, accepted, reason.

    reason is NULL for accepted profiles, else 'malformed_line',
    'repeated_item' or 'no_rated_line' (the first that applies).
    """
    wf = F.col("well_formed")
    per_item = parsed.groupBy("profile_id", F.when(wf, F.col("item_id")).alias("_item")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(wf & F.col("rating").isNotNull()).alias("rated"),
        F.count_if(wf & F.col("rating").isNull()).alias("unrated"),
        F.count_if(~wf).alias("malformed"),
    )
    report = per_item.groupBy("profile_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("rated").cast("bigint").alias("rated"),
        F.sum("unrated").cast("bigint").alias("unrated"),
        F.sum("malformed").cast("bigint").alias("malformed"),
        F.count_if(F.col("_item").isNotNull() & ((F.col("rated") + F.col("unrated")) > 1)).alias("repeated_items"),
    )
    accepted = (F.col("malformed") == 0) & (F.col("repeated_items") == 0) & (F.col("rated") > 0)
    reason = (F.when(F.col("malformed") > 0, F.lit("malformed_line"))
              .when(F.col("repeated_items") > 0, F.lit("repeated_item"))
              .when(F.col("rated") == 0, F.lit("no_rated_line")))
    return report.withColumn("accepted", accepted).withColumn("reason", reason)


def accepted_profile_lines(parsed: DataFrame, report: DataFrame) -> DataFrame:
    """Well-formed lines of accepted profiles."""
    ok = report.where("accepted").select("profile_id")
    return well_formed_lines(parsed).join(ok, "profile_id", "left_semi")
