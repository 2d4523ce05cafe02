"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Texts arrive as Arrow columns, whose UTF-8 bytes lie one after another. A word is a run
of bytes of one kind; its hash is a polynomial over the bytes, summed per run, so no
Python object is made per word. Texts are worked through in blocks of about a megabyte,
which bounds the memory whatever the size of the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1B54A32D192ED03)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """For each byte its kind (0 separates words) and the value it adds to a hash."""

    kind: np.ndarray
    value: np.ndarray


def alphabet(kinds: dict[int, bytes], fold_case: bool) -> Alphabet:
    """``kinds`` lists the bytes of each kind; ``fold_case`` hashes A-Z as a-z."""
    kind = np.zeros(256, np.uint8)
    for number, members in kinds.items():
        kind[np.frombuffer(members, np.uint8)] = number
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return Alphabet(kind, np.where(kind > 0, mix((codes + np.uint64(1)) * _STEP) | np.uint64(1), np.uint64(0)))


_SPACES = b"\t\n\v\f\r "
_ALNUM = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_VISIBLE = bytes(sorted(set(range(256)) - set(_SPACES)))

#: Words between ASCII white space; upper and lower case A-Z are one.
SPACED_FOLDED = alphabet({1: _VISIBLE}, fold_case=True)
#: Words between ASCII white space, as written.
SPACED = alphabet({1: _VISIBLE}, fold_case=False)
#: Runs of letters and digits (all code points beyond ASCII count as letters).
ALNUM_FOLDED = alphabet({1: _ALNUM}, fold_case=True)
#: Runs of letters and digits, and runs of ASCII symbols, as written.
WORDS_AND_SYMBOLS = alphabet({1: _ALNUM, 2: bytes(sorted(set(_VISIBLE) - set(_ALNUM)))}, fold_case=False)


@dataclass(frozen=True)
class Words:
    """The words of texts ``first`` to ``last`` (exclusive) of a column, in order."""

    first: int
    last: int
    doc: np.ndarray  # the text of each word, counted from ``first``
    hash: np.ndarray
    start: np.ndarray  # byte positions in ``data``
    end: np.ndarray
    data: np.ndarray  # the UTF-8 bytes of these texts
    bounds: np.ndarray  # where each text begins in ``data``, and the end

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.last - self.first)

    def text_bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words."""
        return np.searchsorted(self.doc, np.arange(self.last - self.first + 1))


def word_blocks(texts: pa.Array, letters: Alphabet) -> Iterator[Words]:
    """Splits every text of a column; null texts have no words. A text is never divided."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        yield _split(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], letters)
        first = last


def _split(first: int, last: int, data: np.ndarray, bounds: np.ndarray, letters: Alphabet) -> Words:
    kind = letters.kind[data]
    begins, ends = kind > 0, kind > 0
    changes = kind[1:] != kind[:-1]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    changes[edges - 1] = True  # words do not run from one text into the next
    begins[1:] &= changes
    ends[:-1] &= changes
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(first, last, none, none.astype(np.uint64), none, none, data, bounds)
    spans = np.diff(start, append=len(data))
    place = np.arange(start[0], len(data)) - np.repeat(start, spans)
    powers = np.cumprod(np.full(int(spans.max()), _BASE, np.uint64))
    hashed = np.add.reduceat(letters.value[data[start[0] :]] * powers[place], start - start[0])
    return Words(first, last, np.searchsorted(bounds, start, side="right") - 1, mix(hashed), start, end, data, bounds)


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive entries, in order."""
    size = len(hashes) - length + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:size].copy()
    for k in range(1, length):
        out *= _STEP
        out += hashes[k : k + size]
    return mix(out)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` words that lies in one text."""
    hashed = chain(words.hash, length)
    inside = np.flatnonzero(words.doc[: len(hashed)] == words.doc[length - 1 :][: len(hashed)])
    return inside, hashed[inside]


def shingle_sets(texts: pa.Array, length: int, letters: Alphabet) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``length`` words, as ascending hashes.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    for words in word_blocks(texts, letters):
        at, hashed = windows(words, length)
        shingle_bounds = np.searchsorted(words.doc[at], np.arange(words.last - words.first + 1))
        word_bounds = words.text_bounds()
        for k in range(words.last - words.first):
            own = hashed[shingle_bounds[k] : shingle_bounds[k + 1]]
            if len(own):
                yield np.unique(own)
            else:
                few = words.hash[word_bounds[k] : word_bounds[k + 1]]
                yield chain(few, len(few)) if len(few) else few
