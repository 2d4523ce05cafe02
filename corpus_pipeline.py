"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists each stage's name and function. A function takes the session, the documents
that the stage before kept, and the folder of the other tables; all but the last return
documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import decontamination, language, near_duplicates, packing, personal_data
from carelake.llm.queries import END_OF_TEXT, tokenizer_file
from carelake.llm.scratch import Scratch


def _measured(docs: DataFrame) -> DataFrame:
    """Documents whose texts were changed, with their lengths brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without letters or unlike every language that the documents are labelled with."""
    return language.in_known_languages(docs, *language.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts benchmark passages out, and drops documents that mostly consist of them."""
    return _measured(decontamination.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _measured(personal_data.masked(docs, personal_data.learn_contexts(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``; each stage's result is written and read again."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, folder), name)
    return docs
