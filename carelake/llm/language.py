"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and their longest length in bytes of UTF-8.
RANKS = 300
LONGEST = 3
#: Bytes and number of texts whose n-grams are counted at once (a longer text is taken whole).
BLOCK_BYTES = 1 << 18
BLOCK_TEXTS = 1 << 12
#: Texts whose best score is below this are taken to be in none of the languages, however few n-grams they have.
LEAST_SCORE = 0.2
#: Other languages of the same script score more. So the least score is learned for each range of n-gram counts
#: (by lower ends) from texts that the profiles have not seen: all but this share of them score more, with room to spare.
GRAM_RANGES = (0, 8, 16, 24, 32, 48, 64, 96, 128, 192, 256)
LOWEST_SHARE = 0.001
ROOM = 0.9
#: Texts that are scored with their beginnings at a time.
SCORED_TEXTS = 64
#: Scores that a range needs for that; with fewer, it takes the lower of its neighbours' least scores.
LEAST_SCORED = 50
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_SPACE = 32


def _byte_classes() -> np.ndarray:
    """Letters stand for themselves; all else is a space. Bytes beyond ASCII count as letters."""
    table = np.full(256, _SPACE, np.uint8)
    for byte in [*range(97, 123), *range(128, 256)]:
        table[byte] = byte
    return table


_LETTERS = _byte_classes()


def _codes(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams of 1 to 3 bytes in words and at their ends, as numbers, by length, and the place of a letter in each."""
    for size in range(1, LONGEST + 1):
        code = data[: len(data) - size + 1].astype(np.int32)
        for k in range(1, size):
            code = (code << 8) | data[k : len(data) - size + 1 + k]
        # Only the ends of an n-gram may be spaces, and only one of two.
        letter = np.arange(len(code)) + size // 2
        if size == 2:
            letter -= data[letter] == _SPACE
        inner = np.flatnonzero(data[letter] != _SPACE)
        yield code[inner], letter[inner]


def _classes(text: bytes) -> np.ndarray:
    """Letters of a text, with single spaces around and between its words."""
    data = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    return data[np.append(True, (data[1:] != _SPACE) | (data[:-1] != _SPACE))]


def _grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, as numbers, and their counts."""
    return np.unique(np.concatenate([code for code, _ in _codes(_classes(text))]), return_counts=True)


def _ranked_by_text(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent n-grams of each text: the text's number, the place (from 0) and the n-gram.

    They come in this order; ties go to the smaller n-gram. Texts without letters have none.
    """
    data = _LETTERS[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    kept = np.append(True, (data[1:] != _SPACE) | (data[:-1] != _SPACE))
    data, owner = data[kept], np.append(0, owner)[kept]
    found, counts = np.unique(np.concatenate([(owner[letter] << 24) | code for code, letter in _codes(data)]), return_counts=True)
    if not len(found):
        return found, found, found
    most = int(counts.max())
    bits = most.bit_length() + 24
    found = np.sort(((found >> 24) << bits) | ((most - counts) << 24) | (found & 0xFFFFFF))
    owners = found >> bits
    begins = np.flatnonzero(np.diff(owners, prepend=-1))
    places = np.arange(len(found)) - np.repeat(begins, np.diff(np.append(begins, len(found))))
    chosen = places < RANKS
    return owners[chosen], places[chosen], found[chosen] & 0xFFFFFF


def _lower(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.binary()).to_pylist()


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts, at most ``BLOCK_BYTES`` and ``BLOCK_TEXTS`` at a time."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        if block and (size + len(text) > BLOCK_BYTES or len(block) == BLOCK_TEXTS):
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums n-gram counts by mark and language within each batch: (held_out, lang, text) to (held_out, lang, gram, n)."""
    for batch in batches:
        held_out, langs = np.array(batch.column(0).to_pylist(), bool), np.array(batch.column(1).to_pylist())
        for mark, lang in itertools.product((False, True), np.unique(langs)):
            chosen = (langs == lang) & (held_out == mark)
            if not chosen.any():
                continue
            found = [_grams(b" ".join(block)) for block in _blocks(_lower(batch.column(2).filter(pa.array(chosen))))]
            grams, place = np.unique(np.concatenate([grams for grams, _ in found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts for _, counts in found]), len(grams))
            columns = [pa.array(np.full(len(grams), mark)), pa.array([str(lang)] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["held_out", "lang", "gram", "n"])


def _profiles(labelled: DataFrame, held_out: Column) -> tuple[dict[str, list[int]], dict[str, list[int]]]:
    """Profiles of all texts and of those not ``held_out``, from one pass over the texts."""
    rows = labelled.select(held_out.alias("held_out"), "lang", "text").dropna(subset=["lang", "text"])
    counted = rows.mapInArrow(_count, "held_out boolean, lang string, gram long, n long").groupBy("held_out", "lang", "gram").agg(F.sum("n").alias("n"))
    # What is not held out counts in both.
    both = counted.select(F.explode(F.when(F.col("held_out"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))).alias("part"), "lang", "gram", "n")
    both = both.groupBy("part", "lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("part", "lang").orderBy(F.desc("n"), "gram"))
    profiles: tuple[dict[str, list[int]], dict[str, list[int]]] = ({}, {})
    for row in both.withColumn("rank", rank).where(F.col("rank") <= RANKS).orderBy("part", "lang", "rank").collect():
        profiles[row["part"]].setdefault(row["lang"], []).append(row["gram"])
    return profiles


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """The ranked n-grams of each language in ``labelled`` (columns text and lang).

    All rows count but those without a language or text.
    """
    return _profiles(labelled, F.lit(True))[0]


class Comparer:
    """Out-of-place distances between a text's ranked n-grams and every profile."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.places = np.full((len(self.langs), len(self.grams) + 1), RANKS, np.int64)
        for k, lang in enumerate(self.langs):
            self.places[k, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def best(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Of each text the nearest language, how near it is (1: the same order, 0: nothing in common), and the n-grams compared."""
        langs, scores, compared = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        done = 0
        for block in _blocks(texts) if len(self.grams) else ():
            owners, places, ranked = _ranked_by_text(block)
            if len(ranked):
                at = np.minimum(np.searchsorted(self.grams, ranked), len(self.grams) - 1)
                known = self.places[:, np.where(self.grams[at] == ranked, at, len(self.grams))]
                begins = np.flatnonzero(places == 0)
                distance = np.add.reduceat(np.where(known < RANKS, np.abs(known - places), RANKS), begins, axis=1)
                sizes, nearest = np.diff(np.append(begins, len(ranked))), np.argmin(distance, axis=0)
                which = done + owners[begins]
                scores[which] = 1.0 - distance[nearest, np.arange(len(begins))] / (RANKS * sizes)
                compared[which] = sizes
                for k, lang in zip(which.tolist(), nearest.tolist(), strict=True):
                    langs[k] = self.langs[lang]
            done += len(block)
        return langs, scores, compared


def _predictions(texts: pa.Array, comparer: Comparer) -> tuple[list[str], np.ndarray, np.ndarray]:
    letters = [lower if text.is_valid and _LETTER.search(text.as_py()) else b"" for text, lower in zip(texts, _lower(texts), strict=True)]
    return comparer.best(letters)


def _range(grams: np.ndarray) -> np.ndarray:
    """The place in ``GRAM_RANGES`` of each number of n-grams."""
    return np.searchsorted(GRAM_RANGES, grams, side="right") - 1


def _beginnings(text: str) -> Iterator[str]:
    """The whole text and its first 1, 2, 4, 8 ... words, as far as those can fill all ranges."""
    words = text.split(None, 512)
    yield text
    for power in range(10):
        if 1 << power < len(words):
            yield " ".join(words[: 1 << power])


def learn(labelled: DataFrame) -> tuple[dict[str, list[int]], list[float]]:
    """The profiles of ``learn_profiles``, and the score that a text needs to count as one of its languages.

    There is a score for each of ``GRAM_RANGES``. For these, profiles of four fifths of the texts are
    compared with all the others and with their beginnings, which stand for short texts.
    """
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    profiles, seen = _profiles(labelled, held_out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparer = Comparer(seen)
        for batch in batches:
            for k in range(0, batch.num_rows, SCORED_TEXTS):
                texts = batch.column(0).slice(k, SCORED_TEXTS).to_pylist()
                _, scores, grams = _predictions(pa.array([part for text in texts for part in _beginnings(text)], pa.string()), comparer)
                yield pa.RecordBatch.from_arrays([pa.array(_range(grams)), pa.array(scores)], names=["range", "score"])

    scored = labelled.where(held_out & F.col("lang").isNotNull()).select("text").dropna().mapInArrow(run, "range long, score double").where("score > 0").groupBy("range")
    rows = scored.agg(F.count("score").alias("n"), F.percentile_approx("score", LOWEST_SHARE).alias("low")).collect()
    return profiles, _least_scores({row["range"]: (row["n"], row["low"]) for row in rows})


def learn_least_scores(labelled: DataFrame) -> list[float]:
    """The scores of ``learn`` alone."""
    return learn(labelled)[1]


def _least_scores(found: dict[int, tuple[int, float]]) -> list[float]:
    """A least score for each range from the number and the lowest of its scores.

    A range with few scores takes the lowest of its own and those of the nearest ranges with enough on
    both sides. If none has enough, the lowest score of all counts everywhere.
    """
    enough = {k: low for k, (n, low) in found.items() if n >= LEAST_SCORED}
    every = min((low for _, low in found.values()), default=0.0)
    least = []
    for k in range(len(GRAM_RANGES)):
        near = [enough[x] for x in (max((x for x in enough if x <= k), default=None), min((x for x in enough if x >= k), default=None)) if x is not None]
        own = [found[k][1]] if k in found else []
        least.append(max(LEAST_SCORE, ROOM * (enough[k] if k in enough else min([*near, *own]) if near else every)))
    return least


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The nearest language of every text: doc_id, lang_pred and score (0 to 1).

    Texts that are null or have no letter get ``und`` and 0; ties go to the first name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparer = Comparer(profiles)
        for batch in batches:
            langs, scores, _ = _predictions(batch.column(1), comparer)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, "doc_id long, lang_pred string, score double")


def in_known_languages(docs: DataFrame, profiles: dict[str, list[int]], least_scores: list[float]) -> DataFrame:
    """The rows of ``docs`` whose text resembles one of the languages; columns stay as they are.

    ``least_scores`` come from ``learn_least_scores``. Without any profile there is nothing to
    compare with, and all rows stay.
    """
    if not profiles:
        return docs
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparer = Comparer(profiles)
        for batch in batches:
            _, scores, grams = _predictions(batch.column(at), comparer)
            yield batch.filter(pa.array(scores >= np.array(least_scores)[_range(grams)]))

    return docs.mapInArrow(run, docs.schema)
