"""Token-id tables: documents encoded once, stored as Parquet lists, read selectively.

A table holds one row per document in ascending id order: the document's id, its
token ids as a list column, their number, and the place of its first id in the
file. Ids are dictionary encoded (a vocabulary fits one dictionary page), the
growing columns are delta encoded, and small pages with page indexes let a
reader fetch some documents, or only the counts, without reading the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.batches import in_parts
from waybill.llm.tokens import END_ID, shared_encoder

#: Parquet writer settings of a token table: delta encoding where a dictionary
#: doesn't pay, row groups of 64 MB, pages of at most 1,000 documents.
WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "1000",
}


def write_token_table(documents: DataFrame, path: str, tokenizer_json: str) -> None:
    """Encode the text of ``documents`` and write the token table at ``path``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text has only the end id. Rows are dealt out by ranges of ``doc_id``
    (a null id comes first, equal ids stay as separate rows), so each file holds
    one stretch of the order and no task holds more than its range.
    """

    def encode(batches):
        encoder, end = shared_encoder(tokenizer_json), END_ID.to_bytes(4, "little")
        file_no, start = TaskContext.get().partitionId(), 0
        for batch in in_parts(batches):
            ids = [encoder.encode(text or "") + end for text in batch.column("text").to_pylist()]
            counts = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
            ends = np.cumsum(counts)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()),
                pa.Array.from_buffers(pa.int32(), int(ends[-1]) if len(ends) else 0, [None, pa.py_buffer(b"".join(ids))]),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), file_no), pa.int32()), pa.array(start + ends - counts), pa.array(counts), lists],
                names=["doc_id", "file_no", "start_in_file", "n_tokens", "token_ids"],
            )
            start += int(ends[-1]) if len(ends) else 0

    id_type = documents.schema["doc_id"].dataType.simpleString()
    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"doc_id {id_type}, file_no int, start_in_file long, n_tokens long, token_ids array<int>")
        .write.options(**WRITER_OPTIONS)
        .parquet(f"{path}/tokens")
    )
    stored = documents.sparkSession.read.parquet(f"{path}/tokens")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    (
        stored.groupBy("file_no")
        .agg(F.sum("n_tokens").alias("file_tokens"))
        .select("file_no", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
        .coalesce(1)
        .write.parquet(f"{path}/files")
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: doc_id, start (ids before it), n_tokens, token_ids.

    Columns and rows that a caller doesn't use are never read: counts cost no
    token pages, and a filter on ``doc_id`` reads only the pages that hold it.
    """
    stored = spark.read.parquet(f"{path}/tokens")
    return stored.join(spark.read.parquet(f"{path}/files"), "file_no").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "token_ids"
    )


def with_checksum(table: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the CRC-32 of the ids as unsigned
    little-endian 32-bit integers."""

    def digest(batches):
        for batch in batches:
            lists = batch.column("token_ids")
            ids = memoryview(np.ascontiguousarray(lists.flatten().to_numpy(), dtype="<i4")).cast("B")
            ends = (lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()) * 4 if len(lists) else [0]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            kept = [batch.column(name) for name in batch.schema.names if name != "token_ids"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], names=[*names, "ids_crc32"])

    names = [name for name in table.columns if name != "token_ids"]
    schema = ", ".join(f"{name} {table.schema[name].dataType.simpleString()}" for name in names)
    return table.select(*names, "token_ids").mapInArrow(digest, f"{schema}, ids_crc32 long")
