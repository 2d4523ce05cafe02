"""Text quality by logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.words import WORDS_AND_SYMBOLS, Words, chain, word_blocks

#: Weights of the model; each word or symbol run, and each pair of them, falls on one.
BUCKETS = 1 << 18
#: Labelled documents of each class, at most, that the model is trained on (a random share).
DOCS_PER_CLASS = 6_000
#: Models trained side by side on parts of the sample and averaged; passes over each part.
PARTS, PASSES = 6, 4
#: Follow-the-regularised-leader: learning rate, its smoothing, and the penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.1


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of a block, and the text each belongs to.

    A word that follows itself makes one common pair, whatever the word.
    """
    pairs = chain(words.hash, 2)
    pairs[words.hash[: len(pairs)] == words.hash[1:][: len(pairs)]] = np.uint64(0)
    inside = words.doc[: len(pairs)] == words.doc[1:][: len(pairs)]
    mask = np.uint64(BUCKETS - 1)
    return np.concatenate([words.hash & mask, pairs[inside] & mask]).astype(np.int64), np.concatenate([words.doc, words.doc[: len(pairs)][inside]])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow-the-regularised-leader over one part of the sample: (quality, text) to (bucket, weight)."""
    examples = []
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for words in word_blocks(batch.column(1), WORDS_AND_SYMBOLS):
            buckets, doc = _features(words)
            order = np.argsort(doc, kind="stable")
            for k, own in enumerate(np.split(buckets[order], np.searchsorted(doc[order], np.arange(1, words.last - words.first)))):
                if len(own):
                    which, counts = np.unique(own, return_counts=True)
                    examples.append((which, counts / len(own), labels[words.first + k]))
    z, n, bias_z, bias_n = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0

    def weight(z, n):
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(5)
    for _ in range(PASSES):
        for k in order.permutation(len(examples)):
            which, share, label = examples[k]
            own, bias = weight(z[which], n[which]), -bias_z / ((BETA + np.sqrt(bias_n)) / ALPHA)
            error = _sigmoid(own @ share * SCALE + bias) - label
            gradient = error * share * SCALE
            z[which] += gradient - (np.sqrt(n[which] + gradient**2) - np.sqrt(n[which])) * ALPHA**-1 * own
            n[which] += gradient**2
            bias_z += error - (np.sqrt(bias_n + error**2) - np.sqrt(bias_n)) / ALPHA * bias
            bias_n += error**2
    if examples:
        weights = np.append(weight(z, n), -bias_z / ((BETA + np.sqrt(bias_n)) / ALPHA))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(weights[used], 1.0))], names=["bucket", "weight"])


#: Features are shares of a text's words, scaled to a useful range.
SCALE = 20.0


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the buckets, and the bias last.

    ``labels`` has doc_id and quality (1 good, 0 bad); of repeated rows the highest counts.
    Parts of the sample train in parallel and are averaged, so no task sees more than its part.
    """
    labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sizes = {row["quality"]: row["count"] for row in labels.groupBy("quality").count().collect()}
    chosen = labels.sampleBy("quality", {label: min(1.0, DOCS_PER_CLASS / size) for label, size in sizes.items()}, seed=3)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most two classes of bounded size
    parts = texts.repartition(PARTS, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).select(F.col("quality").cast("int"), "text")
    weights = np.zeros(BUCKETS + 1)
    models = 0.0
    for row in parts.mapInArrow(_train, "bucket long, weight double").groupBy("bucket").agg(F.sum("weight").alias("weight")).collect():
        if row["bucket"] < 0:
            models = row["weight"]
        else:
            weights[row["bucket"]] = row["weight"]
    return weights / max(models, 1.0)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Chance that each text is good: doc_id, score (0 to 1) and predicted (1 from 0.5 up).

    Texts without words, null ones too, get the score of the bias alone.
    """
    weights = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for words in word_blocks(batch.column(1), WORDS_AND_SYMBOLS):
                buckets, doc = _features(words)
                size = words.last - words.first
                sums.append(np.bincount(doc, weights[buckets], size) / np.maximum(1, np.bincount(doc, minlength=size)))
            scores = _sigmoid(np.concatenate(sums) * SCALE + float(weights[-1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, "doc_id long, score double, predicted int")
