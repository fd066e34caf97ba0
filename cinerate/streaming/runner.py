"""Running a streaming job to the end of its available input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cinerate.session import fresh_folder
from cinerate.sources.tables import SCHEMAS, stream_path, table_path


# Keeps state on the executors' disks instead of in their heaps, so that it may outgrow memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Bounds a micro-batch when the caller doesn't.
MAX_FILES_PER_TRIGGER = 1000


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint and its outputs."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def folders(spark: SparkSession, name: str, work_dir: str | None) -> StreamFolders:
    return StreamFolders(work_dir.rstrip("/") if work_dir else fresh_folder(spark, name))


def source_stream(spark: SparkSession, data_dir: str, table: str, source: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table: its parquet path in ``data_dir``, or ``source`` (a folder or glob)."""
    path = source if source is not None else stream_path(table_path(data_dir, table))
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger or MAX_FILES_PER_TRIGGER).parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; errors propagate."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
