"""JSON reports: nested result rows written as a new version of a report folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerate.sources.versioned import read_current, write_version


def write_report(report: DataFrame, path: str) -> str:
    """Write a (possibly nested) report as JSON lines; earlier reports stay as older versions.

    The report is written by the executors like any other DataFrame (JSON
    lines, one file per partition), never assembled on the Spark driver.
    """
    return write_version(report, path, fmt="json")


def read_report(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The current report, parsed with the schema it was written with."""
    return read_current(spark, path, schema=schema, fmt="json")


def publish(report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` once and return what was written, read back from the report folder.

    The computation runs exactly once (for the write); callers then read the
    small written report instead of re-running the plan or holding a cache.
    """
    write_report(report, path)
    return read_report(report.sparkSession, path, report.schema)
