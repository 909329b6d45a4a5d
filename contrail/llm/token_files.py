"""Token id files: ids in document order, stored as compressed byte or bit planes.

A table of files, written and read by Spark. Each row is a segment of whole
documents: their ids and lengths, the segment's place in its part of the
order, and the token ids in blocks of fixed size. In a block, the first bytes
(or bits) of all ids come first, then the second ones and so on; neighbours in
such a plane are alike, and each plane is compressed by itself. ``sizes`` is
the index of these chunks: the compressed length of every plane of every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tokens import map_encoded, tokenizer_file
from contrail.session import work_path
from contrail.sources.tables import read_table

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
SCHEMA = "part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, bits boolean, block_ids int, sizes array<int>, data binary"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of unsigned 32-bit ids."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if bits:
        planes = np.packbits(np.unpackbits(np.ascontiguousarray(planes)[:, :, None], axis=2).transpose(0, 2, 1).reshape(32, -1), axis=1)
    return [p.tobytes() for p in planes]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that ``to_planes`` took apart."""
    table = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=1)[:, :n].reshape(4, 8, n), axis=1).reshape(4, n)
    return np.ascontiguousarray(table.T).view("<u4").ravel()


def _segment(part: int, start: int, documents: list, bits: bool, block_ids: int) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(d[1] for d in documents), "<u4")
    pack = zstandard.ZstdCompressor(level=3).compress
    chunks = [pack(p) for at in range(0, len(ids), block_ids) for p in to_planes(ids[at:at + block_ids], bits)]
    row = {"part": part, "start": start, "n_ids": len(ids), "doc_ids": [d[0] for d in documents],
           "lengths": [len(d[1]) // 4 for d in documents], "bits": bits, "block_ids": block_ids,
           "sizes": [len(c) for c in chunks], "data": b"".join(chunks)}
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_(), pa.int32(), pa.list_(pa.int32()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, bits: bool = False,
                      block_ids: int = BLOCK_IDS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write their ids, ``end_id`` after each, in ascending id order.

    Rows without an id come first; rows of equal id follow one another in the
    order of their text's hash. A null text is written as ``end_id`` alone.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = ["doc_id", F.xxhash64("text")]

    def segments(part, documents):
        start, size, held = 0, 0, []
        for document in documents:
            held.append(document)
            size += len(document[1]) // 4
            if size >= SEGMENT_IDS:
                yield _segment(part, start, held, bits, block_ids)
                start, size, held = start + size, 0, []
        if held:
            yield _segment(part, start, held, bits, block_ids)

    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    map_encoded(ordered, tokenizer, end_id.to_bytes(4, "little"), SCHEMA, segments).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents as stored: ``doc_id, start, n_tokens, ids``.

    ``start`` counts all ids before the document, over all files; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def documents(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum([0, *row["sizes"]])
                planes = [unpack(row["data"][a:b]) for a, b in zip(ends, ends[1:], strict=False)]
                step = 32 if row["bits"] else 4
                ids, left = [], row["n_ids"]
                for k in range(0, len(planes), step):
                    ids.append(from_planes(planes[k:k + step], min(row["block_ids"], left)))
                    left -= len(ids[-1])
                data = np.concatenate(ids).tobytes()
                cuts = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(row["doc_ids"]), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(cuts[:-1] + row["start"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                    pa.array([data[4 * a:4 * b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                ], names=["part", "doc_id", "at", "n_tokens", "ids"])

    read = files.mapInArrow(documents, "part int, doc_id long, at long, n_tokens long, ids binary")
    # One row for each written part.
    return read.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all ``documents`` to files, read them back and report each document's place and checksum."""
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
