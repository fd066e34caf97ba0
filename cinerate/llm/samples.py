"""Bounded samples of labelled documents, to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.pmod(F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")), F.lit(folds)) == fold


#: Sizes of the ranges, as a power of two, into which hashes are counted to learn how far a sample reaches.
RANGE_BITS = 52


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label: str, per_label: int,
                   most_bytes: int = 1 << 16) -> DataFrame:
    """``id, label, text`` of up to ``per_label`` documents of each label, by a hash of the id.

    Only ids are ranked, and only those in the ranges of hashes that the sample reaches, so that a label with many rows
    never lies in one task. The sample, which is bounded by the parameters, is then sent to the documents. Texts of over
    ``most_bytes`` are not learned from, so that the sample's size is bounded too. Rows without a label are left out.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label}`").alias("label")).dropna().distinct()
    known = known.withColumn("hash", F.xxhash64("id")).withColumn("range", F.shiftright("hash", RANGE_BITS))
    earlier = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    reached = (known.groupBy("label", "range").agg(F.count("*").alias("rows"))
               .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
               .where(F.col("before") < per_label).select("label", "range"))
    order = Window.partitionBy("label").orderBy("hash", "id")
    chosen = (known.join(F.broadcast(reached), ["label", "range"]).withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_label).select("id", "label"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return (texts.where(F.octet_length("text") <= most_bytes).join(F.broadcast(chosen), "id")
            .select("id", "label", "text"))
