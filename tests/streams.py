"""Helpers that stage a table as a folder of arriving files for streaming tests."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import DataFrame


def stage_files(df: DataFrame, folder: str, parts: int, order_by: str) -> list[str]:
    """Write ``df`` as ``parts`` parquet files in ``order_by`` order; returns them in that order."""
    df.repartitionByRange(parts, order_by).sortWithinPartitions(order_by).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def deliver(files: list[str], inbox: str) -> None:
    """Copy files into the folder a stream watches (a new arrival for the stream)."""
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(inbox, os.path.basename(f)))
