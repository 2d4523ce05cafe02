"""Packing documents into training sequences of near-equal length.

Each document becomes its token ids and an end id. Whole windows are cut off first; what
is left of each document is balanced over windows by multiway differencing: partial
partitions are merged so that the fullest window of one meets the emptiest of the other.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from carelake.llm.tokens import encoder

#: Windows balanced at a time, and the largest piece that is balanced, as a share of a window.
GROUP_WINDOWS = 256
LARGEST_SHARE = 4

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_tokens long"
)


def balance(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each item when items are divided over ``windows`` with near-equal totals.

    Karmarkar-Karp differencing: of the two partial partitions with the largest spread, the
    fullest window of one is joined with the emptiest of the other. Only sums are merged;
    which window an item came to is read off the merges in reverse. Ties go by item number.
    """
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, item, sums))
    heapq.heapify(heap)
    merges: list[tuple[int, int, np.ndarray]] = []  # the two partitions, and how the joined windows were sorted
    while len(heap) > 1:
        _, one, sums = heapq.heappop(heap)
        _, other, others = heapq.heappop(heap)
        joined = sums + others[::-1]  # both are in descending order
        order = np.argsort(-joined, kind="stable")
        joined = joined[order]
        heapq.heappush(heap, (int(joined[-1] - joined[0]), len(sizes) + len(merges), joined - joined[-1]))
        merges.append((one, other, order))
    window, placed = np.zeros(len(sizes), np.int64), {heap[0][1]: np.arange(windows)} if heap else {}
    for number in range(len(merges) - 1, -1, -1):
        one, other, order = merges[number]
        unsorted = np.empty(windows, np.int64)
        unsorted[order] = placed.pop(len(sizes) + number)
        placed[one], placed[other] = unsorted, unsorted[::-1]
    for item, where in placed.items():
        window[item] = where[0]
    return window


def fill(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Balanced windows of at most ``capacity``: as few as hold the total, more if one overflows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balance(sizes.tolist(), windows)
        if np.bincount(window, sizes, windows).max() <= capacity:
            return window
        windows += 1


def pieces_of(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts documents into whole windows and smaller rests: document, start and length of each."""
    part = capacity // LARGEST_SHARE
    doc, start, length = [], [], []
    for k, total in enumerate(lengths.tolist()):
        at = 0
        while at < total:
            size = capacity if total - at >= capacity else min(part, total - at)
            doc.append(k)
            start.append(at)
            length.append(size)
            at += size
    return np.array(doc, np.int64), np.array(start, np.int64), np.array(length, np.int64)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Packs every document; one row per piece, with the sequence and the offset it goes to.

    Ids are those of the tokenizer without special tokens, then ``end_id``, so an empty or
    null text is one id long. Pieces of a sequence leave no gap. Documents are packed where
    they are read, a batch at a time; no text or id is shuffled. Repeated rows are packed
    each on their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, made = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, bounds = tokens.encode(batch.column(1))
            totals = np.diff(bounds) + 1
            doc, start, length = pieces_of(totals, capacity)
            sequence, offset, filled = np.zeros_like(doc), np.zeros_like(doc), length.copy()
            whole = length == capacity
            sequence[whole] = made + np.arange(whole.sum())
            made += int(whole.sum())
            rest = np.flatnonzero(~whole)
            edges = np.cumsum(length[rest]) // (capacity * GROUP_WINDOWS)
            for group in np.split(rest, np.flatnonzero(np.diff(edges)) + 1) if len(rest) else []:
                window = fill(length[group], capacity)
                order = np.argsort(window, kind="stable")
                for members in np.split(group[order], np.flatnonzero(np.diff(window[order])) + 1):
                    sequence[members] = made
                    offset[members] = np.cumsum(length[members]) - length[members]
                    filled[members] = length[members].sum()
                    made += 1
            crc = []
            for k, a, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True):
                own = ids[bounds[k] + a : min(bounds[k] + a + n, bounds[k + 1])].astype("<u4")
                ends = a + n == totals[k]
                crc.append(zlib.crc32(np.append(own, np.uint32(end_id)).astype("<u4") if ends else own))
            columns = [batch.column(0).take(pa.array(doc)), start, length, np.array(crc, np.int64), totals[doc], sequence + (task << 40), offset, filled]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])
        tokens.forget()

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, PIECES)
