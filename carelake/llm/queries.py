"""The operators applied to a folder of tables: each function takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    decontamination,
    fingerprints,
    language,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    simhash,
    token_counts,
    token_files,
)
from carelake.llm.scratch import Scratch

END_OF_TEXT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how like it is to an edited copy and to the next document."""
    return fingerprints.compare_edited(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 4096. Starts from an empty cache."""
    cache = Scratch(spark, "token-counts").path
    return token_counts.token_counts(spark, _table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), cache)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 4096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to files and lists what the files hold."""
    path = f"{Scratch(spark, 'token-files').path}/tokens"
    token_files.write_tokens(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document keeps once passages of earlier documents are removed."""
    return repeated_passages.remove_repeats(_table(spark, folder, "documents"))


def _share(doc_id: str, parts: int) -> Column:
    """Remainder of the crc32 of the id as text; null ids give null."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(_share("doc_id", 5) != 0))
    held_out = F.coalesce(_share("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    return language.identify(docs, profiles).select("doc_id", held_out, "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    weights = quality.train(docs, _table(spark, folder, "labels").where(_share("doc_id", 3) != 1))
    held_out = F.coalesce(_share("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return quality.score(docs, weights).select("doc_id", held_out, "score", "predicted")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with contexts learned from all of them."""
    docs = _table(spark, folder, "documents")
    return personal_data.find(docs, personal_data.learn_contexts(docs))


def near_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of those that differ in few bits."""
    return simhash.near_copies(_table(spark, folder, "documents"))
