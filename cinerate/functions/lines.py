"""Parsing of uploaded text lines with built-in string functions.

Two line formats arrive from uploads:

* rating exports: ``user<TAB>item<TAB>rating[<TAB>more fields]``;
* catalogue (profile) files: ``item_id,title[,rating]`` with optional double
  quotes around a field, doubled quotes inside a quoted field.

The parsers are DataFrame transforms made of several narrow projections:
each intermediate (the split fields, the trimmed tokens) is computed once
and reused, instead of one large expression that repeats the split for every
output column. They add typed columns and a ``well_formed`` flag, so callers
split good lines from quarantined ones in one pass without Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-field patterns: a 64-bit integer id and a finite decimal number. They end with \z, because $ also matches before a
# line break at the end.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# One catalogue field after its leading comma: characters other than comma and
# quote, or a quoted run up to the next quote (or the end of the line, when a
# quote is never closed). Matched over "," + line, left to right, so commas
# inside quotes never split and every field, even an empty one, is one match.
# The quantifiers are possessive: they never go back, so a field of any length
# takes a fixed amount of stack.
CATALOGUE_FIELD = r',([^",]*+(?:"[^"]*+(?:"|$)[^",]*+)*+)'

# Value that marks an unrated title in a catalogue file.
UNRATED_MARKER = -999.0


def parse_int64(field: Column) -> Column:
    """BIGINT of an optional minus sign and digits, NULL when not such a token or out of range."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """DOUBLE of a finite decimal token (sign, fraction, exponent allowed), else NULL."""
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_rating_lines(df: DataFrame, line: str = "line", lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Add user_id, item_id, rating and well_formed parsed from a tab-separated line.

    Fields are split at tabs and trimmed of white space; the line is well
    formed iff it has at least three fields, integer user and item ids and a
    finite decimal rating within [lo, hi]. Fields after the third are
    ignored. Typed columns are NULL on malformed lines.
    """
    cols = df.columns
    fields = df.withColumn("_f", F.transform(
        F.split(F.coalesce(F.col(line), F.lit("")), "\t", -1),
        lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")))
    typed = fields.select(
        *cols, F.size("_f").alias("_n"),
        parse_int64(F.get(F.col("_f"), 0)).alias("_user"),
        parse_int64(F.get(F.col("_f"), 1)).alias("_item"),
        parse_decimal(F.get(F.col("_f"), 2)).alias("_raw"),
    ).withColumn("_rating", _finite(F.col("_raw")))
    ok = F.coalesce(
        (F.col("_n") >= 3) & F.col("_user").isNotNull() & F.col("_item").isNotNull()
        & (F.col("_rating") >= F.lit(lo)) & (F.col("_rating") <= F.lit(hi)),
        F.lit(False))
    flagged = typed.withColumn("well_formed", ok)
    return flagged.select(
        *cols,
        F.when(F.col("well_formed"), F.col("_user")).alias("user_id"),
        F.when(F.col("well_formed"), F.col("_item")).alias("item_id"),
        F.when(F.col("well_formed"), F.col("_rating")).alias("rating"),
        "well_formed",
    )


def _unquote(t: Column) -> Column:
    """Drop enclosing double quotes of a trimmed field and undouble inner ones."""
    quoted = (F.length(t) >= 2) & F.startswith(t, F.lit('"')) & F.endswith(t, F.lit('"'))
    inner = F.substring(t, 2, F.greatest(F.length(t) - 2, F.lit(0)))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(t)


def parse_profile_lines(df: DataFrame, line: str = "line", lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Add item_id, title, rating and well_formed parsed from ``item_id,title[,rating]``.

    Commas inside double quotes do not split; each field is trimmed of
    blanks, then a field wholly enclosed in double quotes loses them and
    doubled inner quotes become one. Well formed iff two or three fields, an
    integer item id, a non-empty title and, when present, a third field that
    is empty, the unrated marker -999 in any decimal form, or a number within
    [lo, hi]. rating is NULL for unrated and malformed lines.
    """
    cols = df.columns
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.coalesce(F.col(line), F.lit(""))),
                               F.lit(CATALOGUE_FIELD), 1)
    fields = df.withColumn("_f", F.transform(raw, lambda x: _unquote(F.trim(x))))
    typed = fields.select(
        *cols, F.size("_f").alias("_n"),
        parse_int64(F.get(F.col("_f"), 0)).alias("_item"),
        F.get(F.col("_f"), 1).alias("_title"),
        F.get(F.col("_f"), 2).alias("_third"),
    ).withColumn("_raw", parse_decimal(F.col("_third"))).withColumn("_value", _finite(F.col("_raw")))
    v = F.col("_value")
    third_ok = (F.col("_third").isNull() | (F.col("_third") == F.lit(""))
                | (v == F.lit(UNRATED_MARKER)) | ((v >= F.lit(lo)) & (v <= F.lit(hi))))
    ok = F.coalesce(
        ((F.col("_n") == 2) | (F.col("_n") == 3)) & F.col("_item").isNotNull()
        & (F.length(F.col("_title")) > 0) & third_ok,
        F.lit(False))
    flagged = typed.withColumn("well_formed", ok)
    wf = F.col("well_formed")
    return flagged.select(
        *cols,
        F.when(wf, F.col("_item")).alias("item_id"),
        F.when(wf, F.col("_title")).alias("title"),
        F.when(wf & (v >= F.lit(lo)) & (v <= F.lit(hi)), v).cast("double").alias("rating"),
        "well_formed",
    )
