"""Loading uploaded files and the rating feed into clean typed tables.

Outputs are never overwritten in place: a replacing load writes a new
version of its table, an appending load adds a version holding only rows
whose keys the table does not have yet, so rerunning a load over the same
files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinerate.operators import ingest as I
from cinerate.operators import profiles as PR
from cinerate.operators.cleaning import invalid_ratings, valid_ratings
from cinerate.session import fresh_folder
from cinerate.sources.tables import RATING_COLUMNS, read_table
from cinerate.sources.versioned import append_new_rows, read_appended, read_current, write_version

TYPED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])


def load_rating_lines_strict(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """All-or-nothing load of ``rating_lines`` into a typed table at ``output_path``.

    Every line is validated first (one aggregation); if any is malformed
    the load raises ``MalformedInput`` and writes nothing. Otherwise the typed
    rows are written as a new version and returned.
    """
    parsed = I.parsed_rating_lines(read_table(spark, data_dir, "rating_lines"))
    summary = I.malformed_summary(parsed).first()
    if summary["malformed"]:
        first = summary["first"]
        raise I.MalformedInput(
            f"{summary['malformed']} malformed rating lines, first at {first['file_name']}:{first['line_no']}")
    write_version(I.typed_rows(parsed), output_path)
    return read_current(spark, output_path, schema=TYPED_SCHEMA)


def ingest_rating_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The typed table after an all-or-nothing load: every line, or no rows if any line is malformed."""
    output_path = output_path or fresh_folder(spark, "typed-ratings")
    try:
        return load_rating_lines_strict(spark, data_dir, output_path)
    except I.MalformedInput:
        return spark.createDataFrame([], TYPED_SCHEMA)


def ingest_rating_lines_quarantine(spark: SparkSession, data_dir: str, table_path: str | None = None,
                                   quarantine_path: str | None = None) -> DataFrame:
    """Append well-formed lines to a typed table and malformed ones, raw, to a quarantine table.

    Both tables are keyed by (file_name, line_no); lines already present are
    not added again. Returns the typed table.
    """
    table_path = table_path or fresh_folder(spark, "typed-ratings")
    quarantine_path = quarantine_path or fresh_folder(spark, "rating-lines-quarantine")
    # Parsing twice is cheaper than keeping a copy of all lines.
    parsed = I.parsed_rating_lines(read_table(spark, data_dir, "rating_lines"))
    append_new_rows(I.typed_rows(parsed), table_path, ["file_name", "line_no"])
    append_new_rows(I.quarantined_rows(parsed), quarantine_path, ["file_name", "line_no"])
    return read_appended(spark, table_path, schema=TYPED_SCHEMA)


def rating_lines_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: lines, malformed, first_malformed_line, passed."""
    return I.validation_report(I.parsed_rating_lines(read_table(spark, data_dir, "rating_lines")))


def ingest_profile_lines(spark: SparkSession, data_dir: str, table_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Parse catalogue lines: profile_id, line_no, item_id, title, rating; malformed lines quarantined."""
    table_path = table_path or fresh_folder(spark, "profile-rows")
    quarantine_path = quarantine_path or fresh_folder(spark, "profile-lines-quarantine")
    parsed = PR.parse_profile_lines(read_table(spark, data_dir, "profile_lines"))
    append_new_rows(PR.well_formed_lines(parsed), table_path, ["profile_id", "line_no"])
    append_new_rows(PR.malformed_lines(parsed), quarantine_path, ["profile_id", "line_no"])
    return read_appended(spark, table_path)


def clean_ratings(spark: SparkSession, data_dir: str, table_path: str | None = None,
                  quarantine_path: str | None = None) -> DataFrame:
    """Write distinct valid rows of ``ratings`` as the new clean table; invalid rows go to quarantine with a reason."""
    table_path = table_path or fresh_folder(spark, "clean-ratings")
    quarantine_path = quarantine_path or fresh_folder(spark, "ratings-quarantine")
    ratings = read_table(spark, data_dir, "ratings")
    write_version(valid_ratings(ratings).select(*RATING_COLUMNS), table_path)
    write_version(invalid_ratings(ratings), quarantine_path)
    return read_current(spark, table_path)
