"""Files of token ids in a fixed order of documents, packed into 64-bit words.

Each document's ids are followed by an end id and packed in blocks (see ``simple8``). A file has one row for each
document, in ascending order of the documents' ids, and all documents of a file come before those of the next:

* ``file``, ``begin``: the file's number, and the ids of the documents before this one in the same file;
* ``doc_id``, ``n_tokens``;
* ``block_words``: how many words each block takes, as 32-bit numbers; ``words``: the blocks' words.

The files are Parquet, so that Spark publishes them only when they are complete, on any storage, and readers fetch only
the columns they need. Texts are read and tokenised once and never shuffled; only their packed ids are put in order.

Defined results: null and empty texts have only the end id; documents without an id come first; repeated ids stand next
to each other, those with fewer ids first. Other columns are not stored. A text is encoded whole, whatever its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerate.llm.packing import WordEncoder
from cinerate.llm.simple8 import BLOCK, decode, encode
from cinerate.llm.words import passes

_COLUMNS = "file int, doc_id long, n_tokens long, block_words binary, words binary"
_encoders: dict[tuple[int, bool], WordEncoder] = {}


def _slices(data: bytes, sizes: np.ndarray) -> list[bytes]:
    ends = np.cumsum(sizes).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _add_begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the ids before each document in its file. Rows come in order, and a task may have several files."""
    now, before = -1, 0
    for batch in batches:
        file, sizes = batch["file"].to_numpy(), batch["n_tokens"].to_numpy()
        begin = np.cumsum(sizes) - sizes
        new = np.flatnonzero(np.diff(file, prepend=now))
        begin -= np.append(-before, begin[new])[np.searchsorted(new, np.arange(len(file)), side="right")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(begin, pa.int64())], [*batch.schema.names, "begin"])
        if len(file):
            now, before = int(file[-1]), int(begin[-1] + sizes[-1])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2,
                      ignore_case: bool = False, files: int | None = None) -> None:
    """Write the token ids of all documents to ``folder``, which must not exist.

    ``tokenizer`` is the text of a tokenizer's JSON file, of the kind that ``WordEncoder`` names. The documents are dealt
    into ``files`` ranges of ids with about as many documents each, by default as many as the session's shuffle partitions.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / files for i in range(1, files)]
    bounds = np.unique(np.array(named.stat.approxQuantile("id", shares, 0.1 / files) if shares else [], np.int64))
    shipped = spark.sparkContext.broadcast(tokenizer)
    key = (zlib.crc32(tokenizer.encode()), ignore_case)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = WordEncoder(shipped.value, ignore_case)
        for batch in batches:
            for rows in passes(batch, "text"):
                ids, first = _encoders[key].encode(rows["text"])
                ids = np.insert(ids, first[1:], end_id)
                sizes = np.diff(first) + 1
                blocks = -(-sizes // BLOCK)
                number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                ends = np.repeat(np.cumsum(sizes) - sizes, blocks) + np.minimum((number + 1) * BLOCK, np.repeat(sizes, blocks))
                words, words_of_block = encode(ids, ends)
                words_of_doc = np.add.reduceat(words_of_block, np.cumsum(blocks) - blocks)
                lowest = np.iinfo(np.int64).min  # documents without an id come first
                file = np.searchsorted(bounds, rows["id"].fill_null(lowest).to_numpy(), side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file, pa.int32()), rows["id"], pa.array(sizes, pa.int64()),
                     pa.array(_slices(words_of_block.astype("<i4").tobytes(), blocks * 4), pa.binary()),
                     pa.array(_slices(words.astype("<u8").tobytes(), words_of_doc * 8), pa.binary())],
                    ["file", "doc_id", "n_tokens", "block_words", "words"])

    ordered = named.mapInArrow(run, _COLUMNS).repartition("file").sortWithinPartitions("file", "doc_id", "n_tokens", "words")
    ordered.mapInArrow(_add_begin, f"{_COLUMNS}, begin long").write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, with ``keep_ids``, ``ids`` as little-endian 32-bit numbers.

    ``start`` counts the ids of all documents before this one, over all files.
    """
    files = spark.read.schema(f"{_COLUMNS}, begin long").parquet(folder)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    sizes = files.groupBy("file").agg(F.max(F.col("begin") + F.col("n_tokens")).alias("size"))
    starts = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in passes(batch, "words"):
                sizes = rows["n_tokens"].to_numpy()
                blocks = -(-sizes // BLOCK)
                of_block = np.full(blocks.sum(), BLOCK)
                of_block[np.cumsum(blocks) - 1] = sizes - (blocks - 1) * BLOCK
                words, words_of_block = (np.frombuffer(b"".join(rows[c].to_pylist()), kind)
                                         for c, kind in (("words", "<u8"), ("block_words", "<i4")))
                ids = _slices(decode(words, words_of_block, of_block).astype("<u4").tobytes(), sizes * 4)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["start"], rows["n_tokens"], pa.array(map(zlib.crc32, ids), pa.int64()),
                     pa.array(ids if keep_ids else [None] * len(ids), pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    found = (files.join(F.broadcast(starts), "file").withColumn("start", F.col("file_start") + F.col("begin"))
             .select("doc_id", "start", "n_tokens", "block_words", "words")
             .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))
    return found if keep_ids else found.drop("ids")
