"""Near-duplicate documents: MinHash signatures in bands, exact confirmation, connected components.

Documents with equal shingle sets form a class, of which one represents all. Candidates
are representatives that share a band of their signatures. Each band's members are first
compared with one hub, which connects most copies of a text. Members of bands that are not
connected by then are compared only where they share one of their rarest shingles, which
linked documents always do. So large groups of copies never produce all their pairs, and no
link that joins two components goes unseen. Tables that grow with the documents are merged,
not broadcast: a broadcast takes the memory of the driver and of every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.components import components
from carelake.llm.scratch import Scratch
from carelake.llm.words import SPACED_FOLDED, chain, mix, shingle_sets

SHINGLE_WORDS = 5
#: Two documents at the least similarity, 0.75, share no band with a chance of (1 - 0.75**4)**32, about 5e-6.
BANDS, ROWS = 32, 4
#: Signatures of linked documents agree in fewer than half of 128 places with a chance below 1e-8.
LEAST_AGREEMENT = 0.5
SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
SETS = "doc_id long, shingles array<long>"


def _universal(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``count`` universal hash functions."""
    numbers = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return numbers[:count] | np.uint64(1), numbers[count:]


def _minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set, in 32 bits."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[k : k + 1024, None] * factors + offsets).min(axis=0))
    return (least >> np.uint64(32)).astype("<u4")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, offsets = _universal(BANDS * ROWS)
    salt = np.uint64(0xA0761D6478BD642F)
    for batch in batches:
        sizes, first, second, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column(1), SHINGLE_WORDS, SPACED_FOLDED):
            sizes.append(len(shingles))
            first.append(shingles.sum())
            second.append(mix(shingles ^ salt).sum())
            signatures.append(_minima(shingles, factors, offsets).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)), pa.array(signatures, pa.binary())],
            names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
        )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u4").reshape(-1, ROWS).astype(np.uint64)
        keys = np.array([chain(signatures[:, k], 1) for k in range(ROWS)])
        mixed = mix(sum(keys[k] * np.uint64(2 * k + 3) for k in range(ROWS)) + np.tile(np.arange(BANDS, dtype=np.uint64), batch.num_rows))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)), pa.array(mixed.view(np.int64))], names=["doc_id", "band"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), SHINGLE_WORDS, SPACED_FOLDED))
        bounds = np.append(0, np.cumsum([len(x) for x in sets])).astype(np.int32)
        values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, values)], names=["doc_id", "shingles"])


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose signatures agree often enough."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u4").reshape(-1, BANDS * ROWS) for k in (2, 3))
        yield batch.select([0, 1]).filter(pa.array((a == b).mean(axis=1) >= LEAST_AGREEMENT))


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return run


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with the value of a and of b."""
    of = lambda side: values.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")).hint("merge")
    return pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", f"{column}_a", f"{column}_b")


def _confirmed(pairs: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that are linked, as u and v: by signature first, then by their full sets."""
    close = _with_both(pairs, signed, "signature").mapInArrow(_agree, "a long, b long")
    return _with_both(close, sets, "shingles").mapInArrow(_confirm(percent), "a long, b long").toDF("u", "v")


def _open(members: DataFrame) -> DataFrame:
    """Members of bands whose members are not all connected yet."""
    bands = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return members.join(bands.select("band").hint("merge"), "band")


def _rare_pairs(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different components that may be linked: a and b.

    Each document's shingles are put in one common order, rarest first. If two documents are
    linked, then behind the first shingle that they share both have enough left to reach the
    overlap that their sizes demand. So only the first few shingles of a document matter, and
    a copy with many words of its own meets no other copy at all. Of the documents that hold
    a shingle, those of the largest component are not paired among themselves.
    """
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    held = candidates.join(sizes.hint("merge"), "component").join(sets.hint("merge"), "doc_id").select("doc_id", "component", "members", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("holders"), F.min("n").alias("least"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.struct("members", "component")).alias("main"),
    ).where("holders > 1")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.coalesce("holders", F.lit(1)), "shingle"))
    demand = lambda a, b: F.ceil(percent * (a + b) / (100 + percent))
    left = F.col("n") - F.col("place") + 1
    ranked = held.join(common.hint("merge"), "shingle", "left").withColumn("place", place)
    ranked = ranked.where((F.col("low") < F.col("high")) & (left >= demand(F.col("n"), F.col("least"))))
    ranked = ranked.select("shingle", "doc_id", "component", "n", left.alias("left"), (F.col("component") == F.col("main.component")).alias("in_main"))
    x, y = ranked.where("not in_main").alias("x"), ranked.alias("y").hint("merge")
    enough = F.least("x.left", "y.left") >= demand(F.col("x.n"), F.col("y.n"))
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & enough)
    return met.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def _links(docs: DataFrame, members: DataFrame, signed: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Confirmed links (u, v) that connect all that the members of common bands connect.

    The hub of a band is the member that shares most bands with others, which tends to be the
    original of many copies.
    """
    texts = docs.join(members.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = scratch.store(texts.mapInArrow(_shingles, SETS), "sets")
    hubs = members.groupBy("band").agg(F.max(F.struct("weight", "doc_id")).alias("hub")).select("band", F.col("hub.doc_id").alias("hub"))
    met = members.join(hubs.hint("merge"), "band").where("doc_id != hub")
    pairs = met.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    links = scratch.store(_confirmed(pairs, signed, sets, percent), "hub-links")
    joined = components(links, scratch).select(F.col("u").alias("doc_id"), F.col("v").alias("lowest"))
    # A hub has met all members of its band, so it need not be compared there again.
    rest = met.join(joined.hint("merge"), "doc_id", "left").select("band", "doc_id", F.coalesce("lowest", "doc_id").alias("component"))
    candidates = scratch.store(_open(rest).select("doc_id", "component").distinct(), "candidates")
    more = scratch.store(_confirmed(_rare_pairs(candidates, sets, percent), signed, sets, percent), "rare-links")
    return links.unionAll(more)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by shared word shingles: doc_id, n_shingles, component_id, kept.

    Two documents are linked if they share at least ``percent`` per cent of their distinct
    five-word shingles (in lower case A-Z, split at ASCII white space; a shorter text is one
    shingle). ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks
    it. Texts without words are linked with nothing. Every row is returned: those without a
    doc_id stand alone with a null component and are kept; rows that share a doc_id are one
    document with the union of their links.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    signed = scratch.store(docs.mapInArrow(_sign, SIGNED), "signed")
    worded = signed.where("n_shingles > 0 and doc_id is not null")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = worded.groupBy(*same_set).agg(F.min("doc_id").alias("class"))
    classed = worded.select("doc_id", *same_set).join(classes.hint("merge"), same_set).select("doc_id", "class")
    originals = worded.join(classes.select(F.col("class").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi").select("doc_id", "signature")
    originals = scratch.store(originals, "originals")

    banded = scratch.store(originals.mapInArrow(_bands, "doc_id long, band long"), "bands")
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = scratch.store(banded.join(shared.hint("merge"), "band"), "shared-bands")
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    members = members.select("band", "doc_id").join(weights.hint("merge"), "doc_id")
    links = _links(docs, members, originals.dropDuplicates(["doc_id"]), percent, scratch)

    equal = classed.where("doc_id != class").select(F.col("doc_id").alias("u"), F.col("class").alias("v"))
    joined = components(equal.unionAll(links), scratch)
    reached = joined.select(F.col("u").alias("doc_id"), F.col("v").alias("lowest"))
    component = F.coalesce("lowest", "doc_id")
    return signed.select("doc_id", "n_shingles").join(reached.hint("merge"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, of each near-duplicate group only those with the smallest doc_id."""
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
