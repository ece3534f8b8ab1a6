"""Write documents as files of range-coded token ids, and read them back.

A token file is a Parquet table of segments in id order.  A segment holds whole
documents: their ids, lengths and one payload of independent, checksummed blocks.  Spark's
writer commits the files, so lost executors leave no half-written ones.
"""

from __future__ import annotations

from array import array
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.id_coder import decode_ids, encode_ids
from riskloom.llm.tokens import encoder, vocabulary_path
from riskloom.session import fresh_path

#: Ids from which on a segment is full; a single longer document makes a longer one.
SEGMENT_IDS = 2_000_000
#: Id that ends every document.
END_ID = 2


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode all texts in ascending id order and write them to the new folder ``path``.

    Null and empty texts are ``end_id`` alone.  Null ids come first; repeated rows are
    written each for itself.
    """
    tokens, end = vocabulary_path(vocabulary), array("I", [end_id]).tobytes()

    def code(batches):
        part, segment, first = TaskContext.get().partitionId(), 0, 0
        numbers, counts, blobs, size = [], [], [], 0

        def row():
            ids = np.frombuffer(b"".join(blobs), "<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([first], pa.int64()),
                pa.array([numbers], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
                pa.array([encode_ids(ids)], pa.binary())], ["part", "segment", "first", "doc_ids", "lengths", "payload"])

        encode = encoder(tokens).encode
        for batch in batches:
            for number, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py()) + end
                numbers.append(number.as_py())
                counts.append(len(ids) // 4)
                blobs.append(ids)
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield row()
                    segment, first = segment + 1, first + size
                    numbers, counts, blobs, size = [], [], [], 0
        if numbers:
            yield row()

    (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("body"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(code, "part int, segment int, first bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, and on request its ``ids``.

    ``start`` counts the ids of all documents before it.  A damaged block raises an error.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    names = ["part", "doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * keep_ids
    kinds = [pa.int32(), *[pa.int64()] * 4] + [pa.binary()] * keep_ids

    def decode(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("part", "first", "doc_ids", "lengths", "payload")}
                ids, at, rows = decode_ids(row["payload"]).tobytes(), 0, []
                for number, n in zip(row["doc_ids"], row["lengths"]):
                    mine = ids[4 * at:4 * (at + n)]
                    rows.append((row["part"], number, row["first"] + at, n, crc32(mine)) + (mine,) * keep_ids)
                    at += n
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), kinds)], names)

    rows = files.mapInArrow(decode, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
                            + ", ids binary" * keep_ids)
    return rows.join(offsets, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), *names[3:])


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: places, lengths and checksums."""
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path := fresh_path(spark, "token-files"))
    return read_token_files(spark, path)
