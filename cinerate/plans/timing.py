"""Benchmark timings of the predictors: spread per session and method.

Each benchmark session runs every method several times; a measurement may
be stored twice (same timing_id) or lost (NULL duration).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.session import fresh_folder
from cinerate.sources.reports import publish
from cinerate.sources.tables import read_table


def duration_stats(timings: DataFrame) -> DataFrame:
    """Per (session_id, method): runs, min_us, max_us, mean_us, stddev_us (population).

    Rows sharing a timing_id are one measurement; NULL durations are ignored.
    """
    measurements = timings.dropDuplicates(["timing_id"]).where(F.col("duration_us").isNotNull())
    return measurements.groupBy("session_id", "method").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("duration_us").alias("min_us"),
        F.max("duration_us").alias("max_us"),
        F.avg("duration_us").alias("mean_us"),
        F.stddev_pop("duration_us").alias("stddev_us"),
    )


def duration_ratio(stats: DataFrame, numerator: str = "baseline", denominator: str = "global") -> DataFrame:
    """Per session: mean_us of one method over mean_us of another (NULL if either is absent)."""
    return stats.groupBy("session_id").agg(
        F.try_divide(F.max(F.when(F.col("method") == numerator, F.col("mean_us"))),
                     F.max(F.when(F.col("method") == denominator, F.col("mean_us")))).alias("ratio"))


def predictor_timing_report(spark: SparkSession, data_dir: str, report_path: str | None = None,
                            write: bool = True) -> DataFrame:
    """Per session and method: runs, min/max/mean/stddev in microseconds and the session's baseline-to-global ratio.

    The report is written as JSON (a new version; a fresh folder by default).
    """
    stats = duration_stats(read_table(spark, data_dir, "method_timings"))
    ratios = duration_ratio(stats).withColumnRenamed("ratio", "baseline_to_global")
    report = stats.join(ratios, "session_id").select(
        "session_id", "method", "runs", "min_us", "max_us", "mean_us", "stddev_us", "baseline_to_global")
    if write:
        return publish(report, report_path or fresh_folder(spark, "timing-report"))
    return report
