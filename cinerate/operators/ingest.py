"""Typed rows from uploaded rating lines, with malformed lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.functions.lines import parse_rating_lines

TYPED_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "rating"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line"]


class MalformedInput(ValueError):
    """Raised when a load that must be all-or-nothing meets a malformed line."""


def parsed_rating_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, line, user_id, item_id, rating, well_formed."""
    return parse_rating_lines(lines.select("file_name", "line_no", "line"))


def typed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("well_formed").select(*TYPED_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("well_formed")).select(*QUARANTINE_COLUMNS)


def malformed_summary(parsed: DataFrame) -> DataFrame:
    """One row: malformed count and the first malformed (file_name, line_no)."""
    bad = parsed.where(~F.col("well_formed"))
    return bad.agg(F.count(F.lit(1)).alias("malformed"),
                   F.min(F.struct("file_name", "line_no")).alias("first"))


def validation_report(parsed: DataFrame) -> DataFrame:
    """Per file: lines, malformed, first_malformed_line, passed."""
    bad = ~F.col("well_formed")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).alias("malformed"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_malformed_line"),
    ).withColumn("passed", F.col("malformed") == 0)
