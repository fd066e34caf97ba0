"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept, and all but the last return the columns of ``documents``.
``run`` writes every stage's result to the shared folder and reads it again, so that a lost executor never costs more
than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.llm.decontamination import remove_benchmark_passages
from cinerate.llm.jaccard_join import join_near_duplicates
from cinerate.llm.jobs import tokenizer_file
from cinerate.llm.packing import cut_into_pieces, pack
from cinerate.llm.samples import in_fold
from cinerate.llm.substring_dedup import remove_repeated_passages
from cinerate.llm.toxicity import fit_examples, toxicity_of
from cinerate.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half. One fold of the labels is left for evaluation."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    index = fit_examples(docs, labels)
    return docs.where(toxicity_of(docs, index, F.col("text"))["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    A document without an id goes by a number made from its text, so that copies without an id are one. These numbers are
    2**62 or more, so that documents with smaller ids are kept rather than those without one.
    """
    unnamed = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    numbered = docs.select(F.struct("*").alias("doc"), "text", F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("number"))
    groups = join_near_duplicates(numbered.select("number", "text"), "number")
    first = groups.where("number = component_id").select("number").distinct()
    return numbered.join(first, "number", "left_semi").dropDuplicates(["number", "text"]).select("doc.*")


def _with_new_size(cut: DataFrame, removed: str) -> DataFrame:
    """``cut`` with the number of characters that the texts have now, where words were removed."""
    return cut.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return _with_new_size(remove_repeated_passages(docs), "n_removed").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words lies in passages of benchmark items, without these passages."""
    found = remove_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _with_new_size(found.where(~F.col("contaminated")), "n_hit").select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack(cut_into_pieces(docs, tokenizer_file(), ignore_case=True, keep_ids=False))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
