"""Hard negatives for training embeddings: unlike-labelled vectors that score almost as high as a positive.

Vectors are packed into blocks, and blocks of anchors meet blocks of all vectors. A block
also stores the mean and the deviation of short segments of each vector. The inner product
of two segments is the product of their means, times their length, plus or minus at most the
product of their deviations; so a score is bounded without reading the vectors. Whole
vectors give the first, rough bound, which halves and then quarters refine; only vectors that
some anchor may still need are scored exactly. That saves work where neighbouring components
resemble each other; where they are unrelated, nearly all vectors are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.scratch import Scratch

#: Segments whose mean and deviation are stored; coarser ones are put together from them.
SEGMENTS = 16
#: Segments a vector is cut into at each step of the refinement.
LEVELS = (1, 4, 16)
#: Vectors in a block.
BLOCK = 2048
#: Scores up to this size are exact whole numbers in double precision.
LARGEST_SCORE = 2.0**53
BLOCKS = "ids binary, labels binary, vectors binary, means binary, deviations binary, wanted binary"


def _unpack(value: pa.Scalar, kind: str, width: int = 0) -> np.ndarray:
    found = np.frombuffer(value.as_buffer(), kind)
    return found.reshape(-1, width) if width else found


def _pack(width: int, scale: float):
    """Blocks of vectors as whole numbers, padded with zeros to ``width``, with the statistics of their segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(k, BLOCK)
                lists = batch.column(2)
                sizes = lists.value_lengths().to_numpy()
                vectors = np.zeros((batch.num_rows, width))
                vectors[np.arange(width) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
                parts = vectors.reshape(batch.num_rows, SEGMENTS, -1)
                wanted = batch.column(3).to_pylist()
                columns = [
                    batch.column(0).to_numpy().astype("<i8"), batch.column(1).to_numpy().astype("<i8"), vectors,
                    parts.mean(axis=2), parts.std(axis=2), np.array([x or [] for x in wanted], "<i8") if wanted else np.zeros(0, "<i8"),
                ]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=[c.split()[0] for c in BLOCKS.split(", ")])

    return run


class _Block:
    """One side of a comparison, read from a row of blocks."""

    def __init__(self, batch: pa.RecordBatch, row: int, first: int, width: int):
        at = lambda k: batch.column(first + k)[row]
        self.ids, self.labels = _unpack(at(0), "<i8"), _unpack(at(1), "<i8")
        self.vectors = _unpack(at(2), "<f8", width)
        self.length = width // SEGMENTS
        self.means, self.deviations = _unpack(at(3), "<f8", SEGMENTS), _unpack(at(4), "<f8", SEGMENTS)
        self.wanted = _unpack(at(5), "<i8").reshape(len(self.ids), -1)
        self.norm = np.sqrt(np.square(self.vectors).sum(axis=1).max(initial=0))

    def summary(self, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Means and deviations of longer segments, scaled so that their products add up to parts of a score."""
        means = self.means.reshape(len(self.ids), segments, -1)
        joint = means.mean(axis=2)
        squares = np.square(self.deviations).reshape(means.shape) + np.square(means - joint[:, :, None])
        length = self.length * SEGMENTS // segments
        return joint * np.sqrt(length), np.sqrt(squares.mean(axis=2) * length)


def _scores(anchors: _Block, own: np.ndarray, rows: _Block, chosen: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact scores of the anchors ``own`` with those of the rows ``chosen`` that may score between ``low`` and ``high``.

    Returns the rows that are left and a matrix of scores, anchor by row.
    """
    slack = 1e-3 + 1e-11 * anchors.norm * rows.norm  # rounding of the bounds
    for segments in LEVELS:
        (mean, deviation), (row_mean, row_deviation) = anchors.summary(segments), rows.summary(segments)
        middle, spread = mean[own] @ row_mean[chosen].T, deviation[own] @ row_deviation[chosen].T + slack
        possible = (middle + spread >= low[:, None]) & (middle - spread <= high[:, None])
        chosen = chosen[possible.any(axis=0)]
    return chosen, anchors.vectors[own] @ rows.vectors[chosen].T


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line of ``scores`` the positions of its ``count`` best allowed entries: highest first, ties by smaller id."""
    held = np.where(allowed, scores, -np.inf)
    if held.shape[1] > count:
        allowed = allowed & (held >= np.partition(held, -count, axis=1)[:, -count][:, None])
    line, entry = np.nonzero(allowed)
    order = np.lexsort((ids[entry], -scores[line, entry], line))
    line, entry = line[order], entry[order]
    place = np.arange(len(line)) - np.searchsorted(line, line)
    return line[place < count], entry[place < count]


def _search(width: int, count: int, window: tuple[int, int] | None):
    """Best rows of every block for each anchor, among those of its label; or, with a ``window``, for each
    score that its positives have, among other labels within so many per cent of that score.

    What earlier blocks gave the same anchors raises the score that later ones must reach.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, reached = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                anchors, rows = _Block(batch, k, 0, width), _Block(batch, k, 6, width)
                if anchors.norm * rows.norm >= LARGEST_SCORE:
                    raise ValueError("vectors are too long for exact scores; use a smaller scale")
                if last is None or not np.array_equal(last, anchors.ids):
                    last, reached = anchors.ids, np.full((len(anchors.ids), max(1, anchors.wanted.shape[1])), -np.inf)
                found = []
                for label in np.unique(anchors.labels):
                    own = np.flatnonzero(anchors.labels == label)
                    if window is None:
                        chosen = np.flatnonzero(rows.labels == label)
                        chosen, scores = _scores(anchors, own, rows, chosen, reached[own, 0], np.full(len(own), np.inf))
                        cases = [(0, rows.ids[chosen] != anchors.ids[own][:, None])]
                    else:
                        chosen, wanted = np.flatnonzero(rows.labels != label), anchors.wanted[own]
                        least = np.maximum(wanted * window[0] / 100, reached[own])
                        chosen, scores = _scores(anchors, own, rows, chosen, least.min(axis=1), wanted.max(axis=1) * window[1] / 100)
                        cases = [(p, (100 * scores >= window[0] * wanted[:, [p]]) & (100 * scores <= window[1] * wanted[:, [p]])) for p in range(wanted.shape[1])]
                    for p, allowed in cases:
                        line, entry = _best(scores, rows.ids[chosen], allowed, count)
                        full = np.flatnonzero(np.bincount(line, minlength=len(own)) == count)
                        ends = np.searchsorted(line, full, side="right") - 1
                        reached[own[full], p] = np.maximum(reached[own[full], p], scores[full, entry[ends]])
                        goal = anchors.wanted[own[line], p] if window else np.zeros(len(line), np.int64)
                        found.append((anchors.ids[own[line]], goal, rows.ids[chosen[entry]], scores[line, entry].astype(np.int64)))
                columns = [np.concatenate(x) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "goal", "vec_id", "score"])

    return run


FOUND = "anchor_id long, goal long, vec_id long, score long"


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: float = 256) -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` chooses the anchors among its rows.
    Components are multiplied by ``scale`` and rounded down, so that scores (inner products) are
    exact. An anchor's positives are its best other vectors with the same label. For each, the
    best vectors of other labels are returned whose score lies within ``window`` per cent of the
    positive's; higher scores come first, ties by smaller vec_id. Anchors without positives, and
    positives without such negatives, give no rows.

    Rows without vec_id, label or vector, or with a null or non-finite component, take no part.
    Shorter vectors are padded with zeros. Of rows that share a vec_id the one with the smallest
    label, then vector, counts. Scores must stay below 2^53; a larger one is an error.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("is_anchor")).alias("row"))
    rows = scratch.store(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // SEGMENTS)) * SEGMENTS
    none = F.lit(None).cast("array<long>").alias("wanted")
    pack = lambda df, name: scratch.store(df.mapInArrow(_pack(width, scale), BLOCKS), name)
    anchors = rows.where("is_anchor")
    blocks = pack(rows.select("vec_id", "label", "embedding", none), "blocks")

    # A stated set of anchors meets all rows, block by block.
    meet = lambda chosen: chosen.toDF(*[f"anchor_{c}" for c in chosen.columns]).crossJoin(blocks)
    near = meet(pack(anchors.select("vec_id", "label", "embedding", none), "anchors")).mapInArrow(_search(width, positives, None), FOUND)
    near = scratch.store(_ranked(near, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("goal")), "positives")
    # Every anchor gets as many goals as it may have positives; repeated ones are found once.
    goals = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("goal")).alias("goals"))
    filled = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda k: F.element_at("goals", F.least(k, F.size("goals"))))
    wanted = anchors.join(goals, anchors["vec_id"] == goals["anchor_id"]).select("vec_id", "label", "embedding", filled.alias("wanted"))
    hard = meet(pack(wanted, "wanted")).mapInArrow(_search(width, negatives, window), FOUND).distinct()
    hard = _ranked(hard, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return near.join(hard, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("goal").alias("positive_score"), "negative_score"
    )
