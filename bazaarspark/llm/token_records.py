"""Token ids of a corpus as length-delimited binary records with an offset index.

A record is the payload's length (8 bytes), the masked checksum of those 8
bytes (4), the payload, its masked checksum (4) and a line feed. The payload is
a flag (1 byte: bit 0 set if the document has a number, bit 1 if ids take four
bytes), the document's number (8) and its ids, two or four bytes each. All
numbers are little-endian. Checksums are CRC-32, rotated by 15 bits and raised
by a constant, so that a checksum of stored checksums stays useful.

Files are written by Spark's own writer, so they commit per task, survive lost
executors and can lie on any file system that Spark reaches.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarspark.llm.common import bound_batches, input_partitions, map_batches
from bazaarspark.llm.tokens import word_encoder

INDEX = ("id long, file string, offset long, size long, n_tokens long, tokens_before long, ids_crc32 long")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(number: int | None, ids: bytes) -> bytes:
    """The record of one document, without the line feed; ids as unsigned 32-bit bytes."""
    values = np.frombuffer(ids, "<u4")
    wide = bool(len(values)) and int(values.max()) > 0xFFFF
    payload = struct.pack("<Bq", (number is not None) | wide << 1, number or 0) + (ids if wide else values.astype("<u2").tobytes())
    size = struct.pack("<Q", len(payload))
    return size + struct.pack("<I", masked_checksum(size)) + payload + struct.pack("<I", masked_checksum(payload))


def unframe(data: memoryview, at: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Number and ids (unsigned 32-bit) of the record at ``at``, and where the next one begins."""
    size, crc = struct.unpack_from("<QI", data, at)
    end = at + 12 + size
    if masked_checksum(data[at:at + 8]) != crc or masked_checksum(data[at + 12:end]) != struct.unpack_from("<I", data, end)[0]:
        raise ValueError(f"damaged record at byte {at}")
    flag, number = struct.unpack_from("<Bq", data, at + 12)
    ids = np.frombuffer(data[at + 21:end], "<u4" if flag & 2 else "<u2").astype("<u4")
    return number if flag & 1 else None, ids, end + 5


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Write every document's ids and ``end_id`` to ``path/data`` in ascending key order, then ``path/index``.

    Files follow each other by name. Missing keys come first; a missing text
    has the end id only. The index has a row per record: key, file, offset and
    size in bytes, tokens, tokens before it in its file, checksum of the ids.
    It is made from the written files, whose checksums that verifies.
    """
    spark = docs.sparkSession
    bound_batches(spark)

    @F.arrow_udf("binary")
    def record(numbers: pa.Array, texts: pa.Array) -> pa.Array:
        encoder, end = word_encoder(tokenizer), struct.pack("<I", end_id)
        return pa.array([frame(n, ids + end) for n, ids in zip(numbers.to_pylist(), encoder.encode_all(texts))], pa.binary())

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    (rows.repartitionByRange(input_partitions(docs), "id").sortWithinPartitions("id", "text")
         .select(record("id", "text").cast("string").alias("value"))
         .write.option("lineSep", "\n").text(f"{path}/data"))

    def entries(batches):
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                data, at, before, out = memoryview(content.as_buffer()), 0, 0, []
                while at < len(data):
                    number, ids, end = unframe(data, at)
                    out.append((number, file.as_py().rsplit("/", 1)[-1], at, end - at, len(ids), before, zlib.crc32(ids.tobytes())))
                    at, before = end, before + len(ids)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.string() if i == 1 else pa.int64()) for i, x in enumerate(zip(*out))],
                                                     [x.split()[0] for x in INDEX.split(", ")])

    map_batches(_files(spark, path), entries, INDEX).write.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/data").select("path", "content")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index, with ``start``: the tokens of all records before each, over all files."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    # One row per file goes through this window, not one per record.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
                  .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    return index.join(files, "file").withColumn("start", F.col("_before") + F.col("tokens_before")).drop("_before")


def read_tokens(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """(id, tokens array<long>) of the records in ``wanted``, rows of the index in any order; of all without it."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index") if wanted is None else wanted
    places = index.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    files = _files(spark, path).withColumn("file", F.element_at(F.split("path", "/"), -1)).join(places, "file")

    def records(batches):
        for batch in batches:
            for content, offsets in zip(batch["content"], batch["offsets"].to_pylist()):
                data = memoryview(content.as_buffer())
                for at in offsets:
                    number, ids, _ = unframe(data, at)
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))],
                                                     ["id", "tokens"])

    return map_batches(files.select("content", "offsets"), records, "id long, tokens array<long>")
