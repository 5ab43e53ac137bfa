"""Token ids in Parquet files that can be read selectively."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import add_shard_offset, map_batches, read_table
from panelkit.llm.token_cache import token_cache
from panelkit.session import new_run_dir

FILE_SCHEMA = "shard int, doc_id long, start long, n_tokens long, ids array<int>"

#: Ids repeat, so they are dictionary-encoded; document ids and starts ascend, so version 2 pages store their differences.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start": "false",
    "parquet.dictionary.page.size": str(1 << 20),
}
ROWS_PER_BATCH = 500


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode ``doc_id`` and ``text`` of ``docs`` into Parquet files in ascending ``doc_id`` order.

    Every file is one range of documents (``shard``), sorted, with the ids as a
    list column. Small pages and their indexes let a reader fetch the tokens of
    a few documents, or the counts alone, without reading the rest. A document
    ends with ``end_id``; NULL texts are empty and repeated rows stay repeated.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, total = token_cache(tokenizer_file), 0
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                encoded = [ids + end for ids in cache.encode(batch.column("text").to_pylist())]
                sizes = np.array([len(ids) // 4 for ids in encoded], np.int64)
                ends = np.cumsum(sizes)
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                columns = [batch.column("shard"), batch.column("doc_id"), pa.array(ends - sizes + total), pa.array(sizes), ids]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "doc_id", "start", "n_tokens", "ids"])
                total += int(ends[-1])

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    encoded = map_batches(ranged.withColumn("shard", F.spark_partition_id()), encode, FILE_SCHEMA)
    sizes = {"parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes)}
    encoded.write.options(**LAYOUT, **sizes).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` of written files.

    Only the columns that a query uses are read; the starts need the counts, not the ids.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    return add_shard_offset(files, files.groupBy("shard").agg(F.sum("n_tokens").alias("shard_amount")), "start")


def checksum_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``ids`` column, the last one, by the CRC-32 of its little-endian 32-bit integers."""
    for batch in batches:
        lists = batch.column("ids")
        offsets = 4 * lists.offsets.to_numpy().astype(np.int64)
        values = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], names=[*batch.schema.names[:-1], "ids_crc32"])


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    path = new_run_dir(spark, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file, end_id=1)
    read = read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids")
    return map_batches(read, checksum_ids, "doc_id long, start long, n_tokens long, ids_crc32 long")
