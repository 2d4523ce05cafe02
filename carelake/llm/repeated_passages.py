"""Passages that repeat across documents, found at one length and then at about twice that length."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.scratch import Scratch
from carelake.llm.words import SPACED, Words, chain, windows, word_blocks

WINDOW = 13
REPORT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the hash of its anchor.

    The anchor is the half-length run with the smallest hash in the window. Equal windows
    have equal anchors, so only windows whose anchor repeats can repeat themselves; and
    neighbouring windows mostly share theirs, so there are few.
    """
    half = window // 2 + 1
    at, _ = windows(words, window)
    short = chain(words.hash, half)
    least = short[: max(0, len(words.hash) - window + 1)].copy()
    for k in range(1, window - half + 1):
        np.minimum(least, short[k : k + len(least)], out=least)
    return at, least[at]


def _emit(doc_ids: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    """Distinct (doc_id, hash) rows."""
    ids, values = np.concatenate([*doc_ids, np.zeros(0, np.int64)]), np.concatenate([*hashes, np.zeros(0, np.uint64)])
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values.view(np.int64))], names=["doc_id", "hash"])


def _distinct(doc: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the first of each (document, value)."""
    order = np.lexsort((values, doc))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(doc[order]) != 0) | (values[order][1:] != values[order][:-1])
    return order[new]


def _halves(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, ids, hashes = batch.column(0).to_numpy(), [], []
            for words in word_blocks(batch.column(1), SPACED):
                at, anchors = _anchors(words, window)
                # Runs of equal anchors are cut first; what is left is sorted.
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (words.doc[at[1:]] != words.doc[at[:-1]])
                doc, anchors = words.doc[at[new]], anchors[new]
                first = _distinct(doc, anchors)
                ids.append(owners[words.first + doc[first]])
                hashes.append(anchors[first])
            yield _emit(ids, hashes)

    return run


def _candidates(window: int):
    """Whole windows whose anchor is listed: (doc_id, text, anchors) to (doc_id, hash)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, ids, hashes = batch.column(0).to_numpy(), [], []
            for words in word_blocks(batch.column(1), SPACED):
                at, anchors = _anchors(words, window)
                chosen = _listed(words, at, anchors, batch.column(2))
                at, hashed = at[chosen], chain(words.hash, window)[at[chosen]]
                first = _distinct(words.doc[at], hashed)
                ids.append(owners[words.first + words.doc[at[first]]])
                hashes.append(hashed[first])
            yield _emit(ids, hashes)

    return run


def _listed(words: Words, at: np.ndarray, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which windows have a hash in the list of their own document."""
    chosen = np.zeros(len(at), bool)
    bounds = np.searchsorted(words.doc[at], np.arange(words.last - words.first + 1))
    for k in range(words.last - words.first):
        own = lists[words.first + k]
        if own.is_valid and bounds[k] < bounds[k + 1]:
            chosen[bounds[k] : bounds[k + 1]] = np.isin(hashes[bounds[k] : bounds[k + 1]], own.values.to_numpy().view(np.uint64))
    return chosen


def _remove(window: int, with_text: bool):
    """Takes out the words of listed windows: (doc_id, text, repeats) to the report."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, digests, texts = [], [], [], []
            for words in word_blocks(batch.column(1), SPACED):
                at, hashed = windows(words, window)
                repeats = at[_listed(words, at, hashed, batch.column(2))]
                change = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(change, repeats, 1)
                np.add.at(change, repeats + window, -1)
                gone = np.cumsum(change)[:-1] > 0
                bounds, data = words.text_bounds(), words.data.tobytes()
                totals.append(words.counts())
                removed.append(np.bincount(words.doc[gone], minlength=words.last - words.first))
                for k in range(words.last - words.first):
                    own = slice(bounds[k], bounds[k + 1])
                    if removed[-1][k]:
                        left = ~gone[own]
                        kept = b" ".join([data[a:b] for a, b in zip(words.start[own][left].tolist(), words.end[own][left].tolist(), strict=True)])
                    else:
                        kept = b" ".join(data[words.bounds[k] : words.bounds[k + 1]].split())
                    digests.append(hashlib.sha256(kept).hexdigest())
                    if with_text:
                        texts.append(kept.decode())
            columns = [batch.column(0), *(pa.array(np.concatenate([*x, np.zeros(0, np.int64)])) for x in (totals, removed)), pa.array(digests, pa.string())]
            names = [c.split()[0] for c in REPORT.split(", ")]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.string())] * with_text, names=names + ["kept_text"] * with_text)

    return run


def _per_document(hashes: DataFrame, name: str) -> DataFrame:
    """One row per document with its hashes; bounded by the document's own length."""
    return hashes.groupBy("doc_id").agg(F.collect_list("hash").alias(name))


def remove_repeats(docs: DataFrame, window: int = WINDOW, with_text: bool = False) -> DataFrame:
    """Removes passages that a document with a smaller doc_id has too.

    Words stand between ASCII white space and count as written. A word is removed if it lies
    in ``window`` consecutive words that also occur in a document with a smaller doc_id,
    judged on the texts as they came. Runs of half the length are looked up first; only those
    that repeat are extended to the full window. Returns doc_id, n_words, n_removed,
    kept_sha256 (of the kept words joined by one space) and, if asked for, that ``kept_text``.
    Null texts have no words. Rows without a doc_id, and rows that share one, are not
    compared with each other.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    known = docs.where("doc_id is not null")
    halves = known.mapInArrow(_halves(window), "doc_id long, hash long")
    repeated = halves.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("hash")
    extend = known.join(_per_document(halves.join(repeated, "hash"), "anchors"), "doc_id")
    whole = scratch.store(extend.select("doc_id", "text", "anchors").mapInArrow(_candidates(window), "doc_id long, hash long"), "windows")
    first = whole.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    repeats = _per_document(whole.join(first, "hash").where("doc_id > low"), "repeats")
    schema = REPORT + ", kept_text string" * with_text
    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(_remove(window, with_text), schema)
