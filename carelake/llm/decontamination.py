"""Benchmark passages in training documents: finding them and taking them out."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.automaton import Automaton
from carelake.llm.scratch import Scratch
from carelake.llm.words import ALNUM_FOLDED, Words, word_blocks

WINDOW = 10
#: Documents of which benchmark passages cover more than this share of words are dropped whole.
MOST_COVERED = 0.5
#: Bytes of benchmark text (about 100,000 words) in one automaton, which takes about 1 KB a word in
#: every worker. A larger benchmark is searched for in several jobs.
BYTES_PER_PART = 600_000
HITS = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"

Items = list[tuple[int, str | None]]


class Matcher:
    """Streams the words of texts through an automaton of benchmark items."""

    def __init__(self, items: Items, window: int):
        self.names = [item for item, _ in items]
        hashes: dict[int, np.ndarray] = {}
        for words in word_blocks(pa.array([text for _, text in items], pa.string()), ALNUM_FOLDED):
            bounds = words.text_bounds()
            for k in range(words.last - words.first):
                hashes[words.first + k] = words.hash[bounds[k] : bounds[k + 1]]
        self.vocabulary = np.unique(np.concatenate([*hashes.values(), np.zeros(0, np.uint64)]))
        self.automaton = Automaton.build({k: np.searchsorted(self.vocabulary, v).tolist() for k, v in hashes.items()}, window)

    def hits(self, words: Words) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which words lie in a benchmark passage, and the items found in each text.

        Only runs of words that all occur in the benchmark can match; the rest is skipped.
        """
        hit, found = np.zeros(len(words.hash), bool), {}
        if not len(self.vocabulary) or not len(words.hash):
            return hit, found
        place = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words.hash
        starts = known.copy()
        starts[1:] &= ~known[:-1] | (words.doc[1:] != words.doc[:-1])
        ends = known.copy()
        ends[:-1] &= ~known[1:] | (words.doc[1:] != words.doc[:-1])
        first, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        long_enough = end - first >= self.automaton.shortest
        for a, b in zip(first[long_enough].tolist(), end[long_enough].tolist(), strict=True):
            spans, items = self.automaton.match(place[a:b].tolist())
            for x, y in spans:
                hit[a + x : a + y] = True
            if items:
                found.setdefault(int(words.doc[a]), set()).update(items)
        return hit, found


Found = Iterator[tuple[Words, np.ndarray, dict[int, set[str]]]]
#: Reads a batch of documents and the column number of their texts: blocks of words, which of
#: them lie in passages, and the item_ids found in each text.
Search = Callable[[pa.RecordBatch, int], Found]


def _matching(items: Items, window: int) -> Search:
    """Searches texts for these items; the automaton is built once in each task."""
    built: list[Matcher] = []

    def blocks(batch: pa.RecordBatch, at: int) -> Found:
        if not built:
            built.append(Matcher(items, window))
        for words in word_blocks(batch.column(at), ALNUM_FOLDED):
            hit, which = built[0].hits(words)
            yield words, hit, {text: {str(built[0].names[x]) for x in own} for text, own in which.items()}

    return blocks


def _looked_up(batch: pa.RecordBatch, at: int) -> Found:
    """What earlier searches found, from the last column of the batch."""
    known = batch.column(batch.num_columns - 1).to_pylist()
    for words in word_blocks(batch.column(at), ALNUM_FOLDED):
        hit, named, bounds = np.zeros(len(words.hash), bool), {}, words.text_bounds()
        for k in range(words.last - words.first):
            if own := known[words.first + k]:
                for first, end in zip(own["firsts"], own["ends"], strict=True):
                    hit[bounds[k] + first : bounds[k] + end] = True
                named[k] = set(own["items"])
        yield words, hit, named


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text))


def _passages(docs: DataFrame, items: Items, window: int) -> DataFrame:
    """For every text with passages of these items: its key, the runs of words in them, and the item_ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _matching(items, window)
        for batch in batches:
            rows: dict[str, list] = {"row": [], "firsts": [], "ends": [], "items": []}
            for words, hit, named in search(batch, 1):
                bounds = words.text_bounds()
                for k, own in named.items():
                    edges = _edges(hit[bounds[k] : bounds[k + 1]])
                    for name, value in zip(rows, (words.first + k, edges[::2], edges[1::2], sorted(own)), strict=True):
                        rows[name].append(value)
            keys = batch.column(0).take(pa.array(rows.pop("row"), pa.int64()))
            lists = [pa.array(rows[name], pa.list_(kind)) for name, kind in (("firsts", pa.int32()), ("ends", pa.int32()), ("items", pa.string()))]
            yield pa.RecordBatch.from_arrays([keys, *lists], names=["key", *rows])

    texts = docs.select(_text_key(docs["text"]).alias("key"), docs["text"])
    key = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(run, f"key {key}, firsts array<int>, ends array<int>, items array<string>").dropDuplicates(["key"])


def _prepare(docs: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, Search]:
    """Documents, and how to find passages in batches of them.

    A benchmark of bounded size is sent to every task. A larger one is divided by a hash of its
    texts, and each part searched for in a job of its own; what they find is stored, and
    joined to the documents as an additional last column.
    """
    items = benchmark.select("item_id", benchmark["text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // BYTES_PER_PART) or 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    if parts == 1:
        return docs, _matching([tuple(row) for row in items.collect()], window)
    scratch = Scratch(docs.sparkSession, "benchmark-passages")
    found = [scratch.store(_passages(docs, [tuple(row) for row in items.where(part == k).collect()], window), f"part-{k}") for k in range(parts)]
    together = [F.flatten(F.collect_list(name)).alias(name) for name in ("firsts", "ends", "items")]
    passages = reduce(DataFrame.unionByName, found).groupBy("key").agg(*together)
    name = "_" + max(docs.columns, key=len)  # longer than any other, so it is new
    passages = passages.select("key", F.struct("firsts", "ends", "items").alias(name))
    return docs.join(passages, _text_key(docs["text"]) == passages["key"], "left").select(docs["*"], passages[name]), _looked_up


def _digest(items: set) -> str:
    return hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document lies in benchmark passages.

    Words are runs of letters and digits, in lower case A-Z. A passage is any ``window``
    consecutive words of an item, or a whole shorter item. Returns doc_id, n_words, n_hit (words in
    passages), n_items, items_sha256 (of the found item_ids, sorted as text and joined by
    commas) and contaminated, one row per row of ``docs``. Null texts have no words.
    """
    rows, search = _prepare(docs.select(docs["doc_id"].cast("long"), docs["text"]), benchmark, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, items = [], [], []
            for words, hit, named in search(batch, 1):
                size = words.last - words.first
                counts.append(words.counts())
                hits.append(np.bincount(words.doc[hit], minlength=size))
                items += [named.get(k, set()) for k in range(size)]
            n_hit = np.concatenate([*hits, np.zeros(0, np.int64)])
            columns = [batch.column(0), np.concatenate([*counts, np.zeros(0, np.int64)]), n_hit, [len(x) for x in items], list(map(_digest, items)), n_hit > 0]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[c.split()[0] for c in HITS.split(", ")])

    return rows.mapInArrow(run, HITS)


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_covered: float = MOST_COVERED) -> DataFrame:
    """Documents without their benchmark passages.

    Each run of words in passages is cut out of the text, with what stands between those
    words. Documents with more than ``most_covered`` of their words in passages are dropped.
    All other columns and all untouched texts stay as they are.
    """
    rows, search = _prepare(docs, benchmark, window)
    at, width = docs.columns.index("text"), len(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column(at).to_pylist(), np.ones(batch.num_rows, bool)
            for words, hit, _ in search(batch, at):
                size = words.last - words.first
                covered, bounds = np.bincount(words.doc[hit], minlength=size), words.text_bounds()
                keep[words.first : words.last] = covered <= most_covered * words.counts()
                for k in np.flatnonzero(covered).tolist():
                    own = slice(bounds[k], bounds[k + 1])
                    texts[words.first + k] = _cut(words, own, hit[own], int(words.bounds[k]), int(words.bounds[k + 1]))
            changed = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield changed.select(list(range(width))).filter(pa.array(keep))

    return rows.mapInArrow(run, docs.schema)


def _edges(hit: np.ndarray) -> list[int]:
    """Where runs of hit words begin and end, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()


def _cut(words: Words, own: slice, hit: np.ndarray, begin: int, end: int) -> str:
    """A text without its runs of hit words."""
    edges = _edges(hit)
    starts, ends, kept = words.start[own], words.end[own], []
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        kept.append(words.data[begin : starts[a]])
        begin = int(ends[b - 1])
    return np.concatenate([*kept, words.data[begin:end]]).tobytes().decode()
