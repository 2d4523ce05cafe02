"""Token-id files: all ids one after another, with Elias-Fano coded document boundaries.

A file set is a Parquet folder, so any store that Spark writes to can hold it. Each row is
a block of documents: their ids as little-endian integers, and where each document ends as
an Elias-Fano sequence, which takes about two bits a document more than the entropy of
the gaps and still answers "where does document k end" without decoding the rest.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.tokens import encoder

DOCS_PER_BLOCK = 2048
_HEADER = struct.Struct("<QQB")  # count, largest value, low bits
_SAMPLE = 256
BLOCK = "part int, block int, n_tokens long, doc_ids array<long>, ends binary, ids binary, id_bytes int"
DOCUMENT = "doc_id long, n_tokens long, ids_crc32 long, part int, block int, offset long, position int"


def ef_encode(values: np.ndarray) -> bytes:
    """Codes ascending non-negative integers.

    Each value's low bits are stored as they are; its high part as the number of zeros
    before a one in a bit string. The places of every 256th one follow, for ``ef_select``.
    """
    count, largest = len(values), int(values[-1]) if len(values) else 0
    low = max(0, (largest // count).bit_length() - 1) if count else 0
    values = values.astype(np.int64)
    lows = np.packbits((values[:, None] >> np.arange(low)) & 1, bitorder="little") if low else np.zeros(0, np.uint8)
    ones = (values >> low) + np.arange(count)
    highs = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
    highs[ones] = 1
    return _HEADER.pack(count, largest, low) + lows.tobytes() + ones[::_SAMPLE].astype("<u4").tobytes() + np.packbits(highs, bitorder="little").tobytes()


def _parts(data: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    count, _, low = _HEADER.unpack_from(data)
    rest = np.frombuffer(data, np.uint8, offset=_HEADER.size)
    a = (count * low + 7) // 8
    b = a + 4 * -(-count // _SAMPLE)
    return count, low, rest[:a], rest[a:b].view("<u4"), rest[b:]


def ef_decode(data: bytes) -> np.ndarray:
    """All values of a coded sequence."""
    count, low, lows, _, highs = _parts(data)
    if not count:
        return np.zeros(0, np.int64)
    high = np.flatnonzero(np.unpackbits(highs, bitorder="little"))[:count] - np.arange(count)
    bits = np.unpackbits(lows, bitorder="little")[: count * low].reshape(count, low).astype(np.int64)
    return (high << low) | (bits << np.arange(low)).sum(axis=1)


def ef_select(data: bytes, k: int) -> int:
    """The value at place ``k``, reading only the bits between two sampled ones."""
    count, low, lows, samples, highs = _parts(data)
    if not 0 <= k < count:
        raise IndexError(k)
    at = int(samples[k // _SAMPLE])
    stop = int(samples[k // _SAMPLE + 1]) + 1 if k // _SAMPLE + 1 < len(samples) else 8 * len(highs)
    bits = np.unpackbits(highs[at // 8 : -(-stop // 8)], bitorder="little")
    bits[: at % 8] = 0
    one = at // 8 * 8 + int(np.flatnonzero(bits)[k % _SAMPLE])
    own = np.unpackbits(lows[k * low // 8 : (k * low + low + 7) // 8], bitorder="little")[k * low % 8 :][:low]
    return ((one - k) << low) | int((own.astype(np.int64) << np.arange(low)).sum())


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Writes every document's ids and ``end_id`` to a new file set at ``path``, by ascending doc_id.

    Rows without a doc_id come first; rows that share one are ordered by a hash of their text.
    A null or empty text is one id long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, made = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, bounds = tokens.encode(batch.column(1))
            places = np.arange(len(bounds) - 1)
            out = np.insert(ids, bounds[1:], end_id)
            ends = bounds[1:] + places + 1
            for k in range(0, len(ends), DOCS_PER_BLOCK):
                own = ends[k : k + DOCS_PER_BLOCK]
                first = int(ends[k - 1]) if k else 0
                row = {
                    "part": part, "block": made, "n_tokens": int(own[-1]) - first, "doc_ids": batch.column(0)[k : k + DOCS_PER_BLOCK].to_pylist(),
                    "ends": ef_encode(own - first), "ids": out[first : own[-1]].tobytes(), "id_bytes": tokens.width.itemsize,
                }
                made += 1
                yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.binary()), ("ids", pa.binary()), ("id_bytes", pa.int32())]))

    keys = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    ordered = keys.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: its place among all ids, its length and the crc32 of its ids.

    ``part``, ``block``, ``offset`` and ``position`` locate its ids in the files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, docs, coded, raw, width = (batch.column(k)[row] for k in range(6))
                ends = ef_decode(coded.as_py())
                begins = np.append(0, ends[:-1])
                ids = np.frombuffer(raw.as_buffer(), f"<u{width.as_py()}").astype("<u4")
                crc = np.array([zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)], np.int64)
                size = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(ends - begins), pa.array(crc), pa.array(np.full(size, part.as_py(), np.int32)), pa.array(np.full(size, block.as_py(), np.int32)), pa.array(begins), pa.array(np.arange(size, dtype=np.int32))],
                    names=["doc_id", "n_tokens", "ids_crc32", "part", "block", "offset", "position"],
                )

    files = spark.read.schema(BLOCK).parquet(path)
    documents = files.select("part", "block", "doc_ids", "ends", "ids", "id_bytes").mapInArrow(run, DOCUMENT)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One narrow row per block of documents, so their running total fits one task.
    blocks = files.select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("block_start"))
    return documents.join(blocks, ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "part", "block", "offset", "position"
    )


def read_ids(spark: SparkSession, path: str, chosen: DataFrame) -> DataFrame:
    """Token ids of chosen documents of a file set: part, block, position, doc_id and ids.

    ``chosen`` has the columns part, block and position of ``read_tokens``. Of each block only
    the boundaries of its chosen documents are decoded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block, docs, ends, raw, width, positions in zip(*batch.columns, strict=True):
                coded, places = ends.as_py(), positions.as_py()
                begins = [ef_select(coded, k - 1) if k else 0 for k in places]
                ids = np.frombuffer(raw.as_buffer(), f"<u{width.as_py()}")
                own = [ids[begin : ef_select(coded, k)].astype(np.int64) for begin, k in zip(begins, places, strict=True)]
                size = len(places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * size, pa.int32()), pa.array([block.as_py()] * size, pa.int32()), positions.values, docs.values.take(positions.values), pa.array(own, pa.list_(pa.int64()))],
                    names=["part", "block", "position", "doc_id", "ids"],
                )

    wanted = chosen.groupBy("part", "block").agg(F.collect_set("position").alias("positions"))
    blocks = spark.read.schema(BLOCK).parquet(path).join(wanted, ["part", "block"])
    return blocks.select("part", "block", "doc_ids", "ends", "ids", "id_bytes", "positions").mapInArrow(run, "part int, block int, position int, doc_id long, ids array<long>")
