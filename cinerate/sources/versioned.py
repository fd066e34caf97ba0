"""Tables replaced by writing a new version instead of deleting the old one.

A versioned table is a folder of ``version=<n>/attempt=<k>`` sub-folders. A
writer adds a new version; an attempt is committed when it holds
``_SUCCESS``, and a version's content is its first committed attempt. A
write that fails half-way leaves an uncommitted attempt that readers skip;
the retry writes the next attempt beside it. Nothing is ever deleted, so a
failed or concurrent writer cannot destroy current content, and old versions
stay available until an operator removes them.

Keyed upsert logs use the same layout: each version holds changed rows only,
and the current content keeps, per key, the rows of the newest version that
mentions that key (merge on read). A compaction writes the merged content up
to some version as a base in ``_bases``; readers start from the newest base
and read only the versions after it, so reading cost stays bounded however
long a stream runs. (A table format with MERGE would do the same in place;
this layout needs nothing beyond parquet files.)
"""

from __future__ import annotations

import time
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COLUMN = "version"
ATTEMPT_COLUMN = "attempt"
BASES = "_bases"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _number(name: str, prefix: str) -> int | None:
    if not name.startswith(prefix + "="):
        return None
    try:
        return int(name.split("=", 1)[1])
    except ValueError:
        return None


def _listing(spark: SparkSession, path: str, prefix: str = VERSION_COLUMN) -> tuple[dict[int, int], dict[int, int]]:
    """({version: first committed attempt}, {version: number of attempt folders}) in two file-system calls."""
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return {}, {}
    root = path.rstrip("/")
    committed: dict[int, int] = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{prefix}=*/{ATTEMPT_COLUMN}=*/_SUCCESS")) or []:
        attempt_dir = status.getPath().getParent()
        v = _number(attempt_dir.getParent().getName(), prefix)
        a = _number(attempt_dir.getName(), ATTEMPT_COLUMN)
        if v is not None and a is not None and (v not in committed or a < committed[v]):
            committed[v] = a
    attempts: dict[int, int] = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{prefix}=*/{ATTEMPT_COLUMN}=*")) or []:
        v = _number(status.getPath().getParent().getName(), prefix)
        if v is not None:
            attempts[v] = attempts.get(v, 0) + 1
    return committed, attempts


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers below ``path``, ascending."""
    return sorted(_listing(spark, path)[0])


def next_version(spark: SparkSession, path: str) -> int:
    """A version number greater than every existing one (time based, monotonic)."""
    existing = _listing(spark, path)[1]
    candidate = int(time.time() * 1000)
    return max([candidate] + [v + 1 for v in existing])


def _attempt_path(path: str, version: int, attempt: int, prefix: str = VERSION_COLUMN) -> str:
    return f"{path.rstrip('/')}/{prefix}={version}/{ATTEMPT_COLUMN}={attempt}"


def _write_attempt(df: DataFrame, path: str, version: int, fmt: str, prefix: str = VERSION_COLUMN) -> str:
    committed, attempts = _listing(df.sparkSession, path, prefix)
    if version in committed:
        # A replayed streaming batch: its version is already written.
        return _attempt_path(path, version, committed[version], prefix)
    target = _attempt_path(path, version, attempts.get(version, 0), prefix)
    df.write.mode("errorifexists").format(fmt).save(target)
    return target


def write_version(df: DataFrame, path: str, version: int | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a version of the table at ``path``; returns the folder written (or found).

    Without ``version`` a new, greater version is added. With an explicit
    version (a streaming batch id) an already committed version is left as
    it is, so replaying a batch is idempotent.
    """
    if version is None:
        version = next_version(df.sparkSession, path)
    return _write_attempt(df, path, version, fmt)


def read_current(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version, or None when nothing was written yet."""
    committed = _listing(spark, path)[0]
    if not committed:
        return None
    newest = max(committed)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(_attempt_path(path, newest, committed[newest]))


def read_all_versions(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
                      below: int | None = None, after: int | None = None) -> DataFrame | None:
    """Committed versions as one DataFrame with a ``version`` column.

    ``below`` keeps versions smaller than it, which lets a replayed streaming
    batch see exactly the state its first attempt saw; ``after`` keeps
    versions greater than it.
    """
    committed = _listing(spark, path)[0]
    keep = sorted(v for v in committed if (below is None or v < below) and (after is None or v > after))
    if not keep:
        return None
    reader = spark.read.format(fmt).option("basePath", path)
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [
            T.StructField(VERSION_COLUMN, T.LongType()), T.StructField(ATTEMPT_COLUMN, T.IntegerType())]))
    # Only committed folders are listed; the version is read from the folder's name.
    log = reader.load([_attempt_path(path, v, committed[v]) for v in keep]).drop(ATTEMPT_COLUMN)
    return log.withColumn(VERSION_COLUMN, F.col(VERSION_COLUMN).cast("bigint"))


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All committed versions of an append-only table, without the version column."""
    log = read_all_versions(spark, path, schema=schema)
    return None if log is None else log.drop(VERSION_COLUMN)


def append_new_rows(df: DataFrame, path: str, keys: list[str], version: int | None = None) -> str:
    """Append the rows of ``df`` whose keys are not yet in the append-only table at ``path``.

    Running the same load twice adds nothing the second time (the second
    run writes an empty version, which records the run). Returns the
    version folder.
    """
    spark = df.sparkSession
    existing = read_all_versions(spark, path, below=version)
    fresh = df if existing is None else df.join(existing.select(*keys).distinct(), keys, "left_anti")
    return write_version(fresh, path, version=version)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Merge on read: per key, the rows of the newest version that mentions it."""
    newest = log.groupBy(*keys).agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
    return log.join(newest, keys + [VERSION_COLUMN], "left_semi").drop(VERSION_COLUMN)


def _bases(spark: SparkSession, path: str) -> dict[int, int]:
    return _listing(spark, f"{path.rstrip('/')}/{BASES}", "base")[0]


def state_upto(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame | None:
    """Merged content of a keyed log as of version ``upto`` (or now): newest base, then later versions."""
    bases = _bases(spark, path)
    usable = [b for b in bases if upto is None or b <= upto]
    base_no = max(usable) if usable else None
    versions = [v for v in committed_versions(spark, path) if upto is None or v <= upto]
    if base_no is None and len(versions) == 1:
        # Nothing to merge: one version holds the newest rows of all its keys. Rows without a key are left out, as in a merge.
        only = read_all_versions(spark, path, below=versions[0] + 1)
        return only.where(reduce(and_, [F.col(k).isNotNull() for k in keys])).drop(VERSION_COLUMN)
    log = read_all_versions(spark, path, after=base_no, below=None if upto is None else upto + 1)
    if base_no is None:
        return None if log is None else latest_per_key(log, keys)
    base_dir = _attempt_path(f"{path.rstrip('/')}/{BASES}", base_no, bases[base_no], "base")
    base = spark.read.parquet(base_dir).withColumn(VERSION_COLUMN, F.lit(base_no).cast("bigint"))
    return latest_per_key(base if log is None else base.unionByName(log), keys)


def read_keyed(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """Current content of a keyed upsert log."""
    return state_upto(spark, path, keys)


def compact(spark: SparkSession, path: str, keys: list[str], upto: int) -> None:
    """Write the merged content as of version ``upto`` as base ``upto`` (idempotent).

    The base holds one current row set per key; later readers skip every
    version at or below it.
    """
    if upto in _bases(spark, path):
        return
    state = state_upto(spark, path, keys, upto)
    if state is not None:
        _write_attempt(state, f"{path.rstrip('/')}/{BASES}", upto, "parquet", prefix="base")
