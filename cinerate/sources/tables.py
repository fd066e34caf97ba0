"""The tables of a rating service and how to read them.

A data folder holds one parquet dataset per table, named ``<table>.parquet``.
Schemas are declared, never inferred, so a file with drifting types fails
at read time instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("released_on", T.DateType()),
    T.StructField("video_released_on", T.DateType()),
    T.StructField("info_url", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

VIEWERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

RATING_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PROFILE_LINES_SCHEMA = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

METHOD_TIMINGS_SCHEMA = T.StructType([
    T.StructField("timing_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("repetition", T.IntegerType()),
    T.StructField("duration_us", T.DoubleType()),
    T.StructField("measured_at", T.TimestampType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "heldout_ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "viewers": VIEWERS_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "profile_lines": PROFILE_LINES_SCHEMA,
    "method_timings": METHOD_TIMINGS_SCHEMA,
}

RATING_COLUMNS = [f.name for f in RATINGS_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Size of a table's files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A glob matching exactly ``path``.

    File stream sources treat their path as a folder or a glob; a glob makes a
    single parquet file usable as a stream as well as a folder of arriving files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table; new files landing at its path are picked up."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(data_dir, name)))
