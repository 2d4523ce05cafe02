"""Token counts that are computed once per distinct text and tokenizer, and kept."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE = "tokenizer string, digest binary, n_tokens long"
#: Texts given to the tokenizer at a time.
TEXTS_PER_CALL = 64


@lru_cache(maxsize=2)
def _processor(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer's file; counts of another version are never reused."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _count(tokenizer_path: str, version: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(tokenizer_path)
        for batch in batches:
            counts = []
            for k in range(0, batch.num_rows, TEXTS_PER_CALL):
                counts += map(len, processor.encode(batch.column(1)[k : k + TEXTS_PER_CALL].to_pylist(), num_threads=1))
            columns = [pa.array([version] * len(counts)), batch.column(0), pa.array(np.array(counts, np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["tokenizer", "digest", "n_tokens"])

    return run


def token_counts(spark: SparkSession, docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of every text by a sentencepiece model: doc_id, n_bytes, n_tokens, over_limit.

    Texts whose digest the cache at ``cache_path`` holds for this tokenizer are not encoded
    again; each other distinct text is encoded once and appended to it. The only
    normalisation that never changes a count is taking null as the empty text. Each row
    gets its count, repeated rows too. Two runs that append at the same time may both
    store a count; readers take one.
    """
    version = tokenizer_version(tokenizer_path)
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache_path)
    text = F.coalesce(docs["text"], F.lit(""))
    keyed = docs.select(docs["doc_id"].alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))

    def cached() -> DataFrame:
        stored = spark.read.schema(CACHE).parquet(cache_path)
        return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    distinct = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(cached(), "digest", "left_anti").select("digest", "text")
    misses.mapInArrow(_count(tokenizer_path, version), CACHE).write.mode("append").parquet(cache_path)
    return keyed.drop("text").join(cached(), "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
