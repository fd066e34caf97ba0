"""The operators applied to the tables of a data folder, each over whole tables and whole texts."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.llm.decontamination import remove_benchmark_passages
from cinerate.llm.jaccard_join import join_near_duplicates
from cinerate.llm.language_id import fit_language_model, language_of
from cinerate.llm.nearest import nearest_neighbours
from cinerate.llm.packing import cut_into_pieces, pack
from cinerate.llm.quality import fit_quality, quality_of
from cinerate.llm.samples import in_fold
from cinerate.llm.sharding import deal_into_shards
from cinerate.llm.substring_dedup import remove_repeated_passages
from cinerate.llm.token_files import read_token_files, write_token_files
from cinerate.llm.toxicity import fit_examples, toxicity_of
from cinerate.llm.url_filter import Rule, judge_urls
from cinerate.session import fresh_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed because an earlier document has their passage, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 16 equal shards by their id, and where each would go if there were one more shard."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"))
    return deal_into_shards(docs, "doc_id", [1.0] * 16, grown=[1.0] * 17)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside passages of benchmark items, and a digest of the items' ids."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = remove_benchmark_passages(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


#: Hosts and paths that are blocked or allowed whatever their pages' URLs look like.
URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, by rule or by its spelling."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer that lower-cases and drops blanks, from ``folder`` or the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pack(cut_into_pieces(docs, tokenizer_file(), ignore_case=True, keep_ids=False))


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of all documents' token ids in order of the documents' ids, and what a reader finds in them."""
    folder = fresh_folder(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file(), ignore_case=True)
    return read_token_files(spark, folder, keep_ids=False)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels outside one fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 0)
    index = fit_examples(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(docs, index, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.evidence")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from those outside one fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 5, 0)
    model = fit_language_model(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), language_of(docs, model, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels outside one fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 4, 2)
    network = fit_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(docs, network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: distinct 5-word shingles, and the smallest id among the documents linked to it."""
    return join_near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, F.pmod("vec_id", F.lit(20)) == 0)
