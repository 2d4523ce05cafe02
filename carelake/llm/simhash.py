"""Near copies by SimHash: fingerprints of 64 bits, and groups of those that differ in few bits.

Finding all pairs of fingerprints within four bits needs keys that survive the differing
bits. A fingerprint is cut into three segments. Of two linked fingerprints either one
segment is the same, or two segments differ in exactly one bit each: otherwise at least
five bits would differ. The first case is met by the segment itself as key. For the second,
segments are decoded with the binary Golay code, whose codewords lie seven bits apart: of
two segments that differ in one bit, the codeword nearest to one is always among those
within four bits of the other. Either way few differing bits are left for the rest of the
fingerprint, so one of a few blocks of it is the same too and completes the key. Linked
fingerprints thus share a key, and others hardly ever do.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import components
from carelake.llm.scratch import Scratch

SHINGLE_WORDS = 4
HASH_SEED = 42
#: Fingerprints that differ in at most so many bits are linked. The keys below are made for this number.
DISTANCE = 4
#: First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Generator polynomial of the Golay code of 23 bits, 12 of them free: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: Hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16
#: Fingerprints with a common key are compared in groups of about this size first.
GROUP = 32


# Fingerprints ---------------------------------------------------------------------

def _shingle_hashes(text: str) -> Iterator[np.ndarray]:
    """The hashes of a text's word shingles, repeats included, in arrays of bounded size."""
    words = text.encode().lower().split()  # bytes: only A-Z are folded, only ASCII white space splits
    if not words:
        return
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, width = ends - lengths, min(SHINGLE_WORDS, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    for k in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[k : k + HASHES_AT_ONCE].tolist(), ends[k : k + HASHES_AT_ONCE].tolist(), strict=True)
        yield np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")


def fingerprint(text: str | None) -> int:
    """Each bit is the one that most shingle hashes have there; ties, and texts without words, give 0."""
    counts, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text or ""):
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signed = pa.array([fingerprint(text.as_py()) for text in batch.column(1)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), signed], names=["doc_id", "fp"])


# Keys -----------------------------------------------------------------------------

def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator; those of codewords are 0."""
    out, rest = np.zeros(len(words), np.int64), 1
    for bit in range(23):
        out ^= np.where(words >> bit & 1, rest, 0)
        rest <<= 1
        rest ^= GENERATOR if rest >> 11 else 0
    return out


def _corrections() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder the changes of up to four bits that lead to a codeword, least first, and how many there are.

    The code is perfect: exactly one of up to three bits exists. Where it takes three, there are five of four bits.
    """
    changes = np.array([sum(1 << bit for bit in bits) for weight in range(5) for bits in itertools.combinations(range(23), weight)])
    remainders = _syndromes(changes)
    order = np.argsort(remainders, kind="stable")
    counts = np.bincount(remainders, minlength=2048)
    table = np.zeros((2048, counts.max()), np.int64)
    table[remainders[order], np.arange(len(changes)) - np.repeat(np.cumsum(counts) - counts, counts)] = changes[order]
    return table, counts


class _Codewords:
    """The codewords near each of many segments, as numbers of 12 bits."""

    def __init__(self, words: np.ndarray, table: np.ndarray, counts: np.ndarray):
        remainders = _syndromes(words)
        self.near = (words[:, None] ^ table[remainders]) >> 11
        self.nearest = self.near[:, 0]
        self.counts = counts[remainders]


def keys_of(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints (as signed 64-bit numbers): positions in the input, and a key for each.

    Any two fingerprints that differ in at most ``DISTANCE`` bits share a key.
    """
    table, counts = _corrections()
    plain = fingerprints.view(np.uint64)
    parts = [(plain >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    widths = [width for _, width in SEGMENTS]
    at, keys = [], []

    def add(kind: int, rows: np.ndarray, found: np.ndarray, rest: np.ndarray, width: int, errors: int) -> None:
        """If at most ``errors`` bits of ``rest`` differ, one of one more blocks is the same, and makes the key rarer."""
        size = -(-width // (errors + 1))
        for block in range(errors + 1):
            held = rest[rows] >> block * size & ((1 << size) - 1)
            at.append(rows)
            keys.append((kind * (DISTANCE + 1) + block) << 34 | held << 25 | found)

    for kind, part in enumerate(parts):
        i, j = (k for k in range(len(parts)) if k != kind)
        add(kind, np.arange(len(plain)), part, parts[j] << widths[i] | parts[i], widths[i] + widths[j], DISTANCE)
    odd = [np.bitwise_count(part) & 1 for part in parts]
    decoded = [_Codewords(part, table, counts) for part in parts]
    for kind, (i, j) in enumerate(itertools.combinations(range(len(parts)), 2), len(parts)):
        third = 3 - i - j
        # One bit apart means that one of the two has an even number of set bits, the other an odd one. The even one
        # gives its own codeword of segment i and all near ones of segment j, the odd one the other way round.
        for role, (one, many) in enumerate(((i, j), (j, i))):
            chosen = np.flatnonzero(odd[i] == role)
            several = decoded[many].counts[chosen]
            rows = np.repeat(chosen, several)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(several) - several, several)
            own, near = decoded[one].nearest[rows], decoded[many].near[rows, place]
            first, second = (own, near) if role == 0 else (near, own)
            found = (odd[j][rows] ^ role).astype(np.int64) << 24 | first << 12 | second
            add(kind, rows, found, parts[third], widths[third], DISTANCE - 2)
    return np.concatenate(at), np.concatenate(keys)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch.column(0).to_numpy()
        at, keys = keys_of(fingerprints)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fingerprints[at])], names=["key", "fp"])


# Groups ---------------------------------------------------------------------------

def _close_pairs(members: DataFrame, together: list[str]) -> DataFrame:
    """Links u, v between fingerprints of different components that agree in the columns ``together``."""
    x, y = members.alias("x"), members.alias("y").hint("merge")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in together]
    apart = (F.col("x.fp") < F.col("y.fp")) & (F.col("x.component") != F.col("y.component"))
    near = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= DISTANCE
    return x.join(y, [*same, apart, near]).select(F.col("x.fp").alias("u"), F.col("y.fp").alias("v")).distinct()


def _connected(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest fingerprint reachable from each linked one (u, v). ``members`` has the fingerprints of each key.

    A few dozen fingerprints with one key are all compared. Larger numbers are first dealt into
    small groups at random, which joins copies of one text without listing all their pairs;
    only members that are still in different components then meet. Nothing is left out: the
    last comparison covers every pair that no link has joined. Tables that grow with the
    fingerprints are merged, never broadcast, which would take the driver's memory.
    """
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = scratch.store(members.join(sizes.hint("merge"), "key").withColumn("component", F.col("fp")), "members-0")
    links, before, turn = [], None, 0
    while True:
        group = F.pmod(F.xxhash64("fp", F.lit(turn)), F.ceil(F.col("size") / GROUP))
        links.append(scratch.store(_close_pairs(members.withColumn("part", group), ["key", "part"]), f"links-{turn}"))
        joined = components(_union(links), scratch)
        reached = joined.select(F.col("u").alias("fp"), F.col("v").alias("low"))
        large = members.where(F.col("size") > GROUP).drop("component").join(reached.hint("merge"), "fp", "left")
        large = large.select("key", "fp", "size", F.coalesce("low", "fp").alias("component"))
        parts = large.groupBy("key", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
        open_keys = parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("inside")).where("n * n > inside")
        open_keys = scratch.store(open_keys, f"open-{turn}")
        pairs, rows = open_keys.agg(F.sum((F.col("n") ** 2 - F.col("inside")) / 2), F.sum("n")).first()
        if not pairs:
            return joined
        turn += 1
        members = scratch.store(large.join(open_keys.select("key").hint("merge"), "key", "left_semi"), f"members-{turn}")
        scratch.drop(f"members-{turn - 1}")
        if pairs <= GROUP * rows or (before and pairs > before / 2):
            links.append(scratch.store(_close_pairs(members, ["key"]), "links-last"))
            return components(_union(links), scratch)
        before = pairs


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionAll(table)
    return out


#: A fingerprint that more than one row in so many has is looked up in a broadcast table, which cannot have more rows.
HOT_SHARE = 1000


def _look_up(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """Each row's ``component_id`` by its fingerprint. Fingerprints of very many rows are not gathered in one task."""
    rows = classes.agg(F.sum("copies")).first()[0] or 0
    hot = F.broadcast(classes.where(F.col("copies") > rows / HOT_SHARE).select("fp", "component_id"))
    rest = signed.join(hot.select("fp"), "fp", "left_anti").join(classes.select("fp", "component_id").hint("merge"), "fp")
    return signed.join(hot, "fp").select("doc_id", "fp", "component_id").unionAll(rest.select("doc_id", "fp", "component_id"))


def near_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits: doc_id, fingerprint, component_id.

    The fingerprint comes from shingles of four words, repeats included (lower case A-Z, split at
    ASCII white space; a shorter text is one shingle). Null and empty texts, and those without
    words, have the fingerprint zero and are linked like any other. ``component_id`` is the
    smallest doc_id reachable over links of at most four differing bits. Every row is returned:
    rows that share a doc_id are documents of their own, and rows without a doc_id belong to
    their group too (its component is null only if no member has a doc_id). Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    signed = scratch.store(docs.mapInArrow(_sign, "doc_id long, fp long"), "signed")
    classes = scratch.store(signed.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "classes")
    joined = _connected(classes.select("fp").mapInArrow(_keys, "key long, fp long"), scratch)
    rooted = classes.join(joined.select(F.col("u").alias("fp"), F.col("v").alias("low")).hint("merge"), "fp", "left").withColumn("root", F.coalesce("low", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = scratch.store(rooted.join(lowest.hint("merge"), "root").select("fp", "copies", "component_id"), "components")
    return _look_up(signed, classes).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
