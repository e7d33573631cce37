"""Token sequences as length-delimited binary records, with an offset index.

A record is framed as

    length of the payload      unsigned 64 bits
    masked CRC-32 of the above unsigned 32 bits
    payload                    document id (signed 64 bits), then the token ids
    masked CRC-32 of the above unsigned 32 bits
    newline                    one byte, never looked at

all little-endian, token ids in 2 or 4 bytes each.  Spark's own writer commits
the files, so retried tasks leave no second copy and any file system it knows
will do.  Files are numbered in the order of their documents.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from vigil.llm.encoding import worker_encoder
from vigil.session import join_path

MASK = 0xA282EAD8

# Stands for a null document id.
NO_ID = -(1 << 63)

_HEAD = struct.Struct("<QI")
_TAIL = struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that a checksum of data that holds
    checksums stays meaningful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """The record of ``payload`` without the closing newline."""
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, _TAIL.pack(masked_crc(length)), payload, _TAIL.pack(masked_crc(payload))))


def record_at(content: bytes, offset: int) -> tuple[bytes, int]:
    """The payload of the record at ``offset`` and where the next one starts.
    Raises ValueError if a checksum doesn't fit."""
    length, length_crc = _HEAD.unpack_from(content, offset)
    if masked_crc(content[offset:offset + 8]) != length_crc:
        raise ValueError(f"damaged record length at {offset}")
    end = offset + _HEAD.size + length
    payload = content[offset + _HEAD.size:end]
    if masked_crc(payload) != _TAIL.unpack_from(content, end)[0]:
        raise ValueError(f"damaged record at {offset}")
    return payload, end + _TAIL.size + 1


def write_token_records(docs: DataFrame, folder: str, end_id: int | None = None,
                        tokenizer_path: str | None = None) -> int:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each and write the
    records below ``folder`` in ascending doc_id order; returns the bytes per id.

    Null and empty texts give a record with the end id alone.  Null ids come
    first; rows that share an id are ordered by text.  An empty table leaves an
    empty folder.  Other columns are not read.
    """
    from vigil.llm.encoding import id_width, load_tokenizer

    width = id_width(load_tokenizer(tokenizer_path))
    end = b"" if end_id is None else end_id.to_bytes(width, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            yield pd.DataFrame({"record": [
                frame(int(doc_id).to_bytes(8, "little", signed=True) + encoder.encode(text) + end)
                for doc_id, text in zip(batch["doc_id"], batch["text"])]})
            encoder.trim()

    ordered = (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    records = ordered.mapInPandas(encode, "record binary")
    # The text writer copies strings byte by byte, whatever they hold.
    records.select(F.col("record").cast("string").alias("value")).write.text(join_path(folder, "records"))
    return width


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(join_path(folder, "records"))
            .select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long").alias("file_no"), "content"))


def write_offset_index(spark: SparkSession, folder: str, width: int) -> None:
    """Read all records below ``folder``, checking both checksums, and write
    where each one is: file_no, offset, doc_id, n_tokens, and ids_crc32, the
    CRC-32 of its ids as 4-byte values."""

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_no, content in zip(batch["file_no"], batch["content"]):
                offset, rows = 0, []
                while offset < len(content):
                    payload, after = record_at(content, offset)
                    ids = np.frombuffer(payload, f"<u{width}", offset=8)
                    rows.append((file_no, offset, int.from_bytes(payload[:8], "little", signed=True),
                                 len(ids), zlib.crc32(ids.astype("<u4"))))
                    offset = after
                yield pd.DataFrame(rows, columns=["file_no", "offset", "doc_id", "n_tokens", "ids_crc32"])

    (_files(spark, folder)
     .mapInPandas(locate, "file_no long, offset long, doc_id long, n_tokens long, ids_crc32 long")
     .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
     .write.parquet(join_path(folder, "index")))


def read_offset_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index below ``folder`` with ``start``, the number of ids in
    all records before.  Totals per file are summed first, so that no task has
    to see every record."""
    index = spark.read.parquet(join_path(folder, "index"))
    totals = index.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("file_no", (F.sum("total").over(Window.orderBy("file_no")) - F.col("total")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file_no").orderBy("offset")) - F.col("n_tokens")
    return (index.withColumn("within", within).join(before, "file_no")
            .withColumn("start", F.col("before") + F.col("within")).drop("before", "within"))


def read_shuffled(spark: SparkSession, folder: str, width: int, seed: int = 0) -> DataFrame:
    """(doc_id, token_ids) of all records in an order that ``seed`` decides.
    Each file is opened once and its records are cut out at the offsets of the
    index."""
    places = (spark.read.parquet(join_path(folder, "index"))
              .groupBy("file_no").agg(F.collect_list("offset").alias("offsets")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content, offsets in zip(batch["content"], batch["offsets"]):
                payloads = [record_at(content, int(offset))[0] for offset in offsets]
                yield pd.DataFrame({
                    "doc_id": [int.from_bytes(payload[:8], "little", signed=True) for payload in payloads],
                    "token_ids": [np.frombuffer(payload, f"<u{width}", offset=8).astype("int32") for payload in payloads]})

    order = F.xxhash64("doc_id", "token_ids", F.lit(seed))
    return (_files(spark, folder).join(places, "file_no").select("content", "offsets")
            .mapInPandas(cut, "doc_id long, token_ids array<int>")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
            .withColumn("order", order).repartition("order").sortWithinPartitions("order").drop("order"))
