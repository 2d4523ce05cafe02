"""Token ids of whole texts with the ``tokenizers`` library, encoding each distinct word once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids one Python worker keeps (about 200 bytes each); others are encoded again.
REMEMBERED_WORDS = 400_000
#: Bytes of text worked on at a time, which bounds a worker's memory (a longer text is taken whole).
SLICE_BYTES = 8 << 20
_BEYOND_LATIN = "\u0180"


@lru_cache(maxsize=2)
def encoder(path: str) -> "Encoder":
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return Encoder(path)


class Encoder:
    """Ids of texts, without added special tokens, exactly as the library gives them.

    A tokenizer that drops white space never joins what stands on both sides of it, so a
    text's ids are those of its words one after another. Likewise a full stop or comma at
    the end of a word of ASCII letters is always a token of its own. Other tokenizers get
    whole texts. Words of Latin letters alone need none of the tokenizer's normalising and
    splitting once they are in lower case; they go to its model directly. The lower case of a
    capital I with a dot ends in a combining dot, which is no letter and is split off.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known: dict[str, bytes] = {}
        one, two, both, space, comma = self._encode(["a", "b", "a b", " ", "a,"])
        self.by_word = not space and both == one + two and comma == one + self._encode([","])[0]
        self._mark_ids = np.zeros(256, self.width)
        for mark in ".,":
            self._mark_ids[ord(mark)] = np.frombuffer(self._encode([mark])[0], self.width)[0]
        self._letters = Tokenizer(self.tokenizer.model)
        bytes_only = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), bytes_only])
        probe = ["word", "unbelievably", "été", "größe", "ñandú"]
        self._direct = self.by_word and self._encode_letters(probe) == self._encode([x.title() for x in probe])

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)  # without offsets
        return [np.array(x.ids, self.width).tobytes() for x in found]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words of letters, joined by full stops and cut there again."""
        found: list[bytes] = []
        stop = self._mark_ids[ord(".")]
        for k in range(0, len(words), 1000):
            (part,) = self._letters.encode_batch_fast([" . ".join(words[k : k + 1000])], add_special_tokens=False)
            ids = np.array(part.ids, self.width)
            data, size = ids.tobytes(), self.width.itemsize
            ends = np.append(np.flatnonzero(ids == stop), len(ids)) * size
            begins = np.append(0, ends[:-1] + size)
            found += [data[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
        return found

    def forget(self) -> None:
        """Lets go of the remembered words, so that a worker kept for other tasks is small."""
        self._known = {}
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's begin, with the total at the end."""
        rows = max(1, len(texts) * SLICE_BYTES // max(1, texts.nbytes))
        parts = [self._encode_slice(texts[k : k + rows]) for k in range(0, len(texts), rows)]
        pa.default_memory_pool().release_unused()
        totals = np.cumsum([0, *(bounds[-1] for _, bounds in parts)])
        bounds = [start + bounds[1:] for start, (_, bounds) in zip(totals[:-1], parts, strict=True)]
        return np.concatenate([np.zeros(0, self.width), *(ids for ids, _ in parts)]), np.concatenate([np.zeros(1, np.int64), *bounds])

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            parts = self._encode(texts.to_pylist())
            lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // self.width.itemsize
            return np.frombuffer(b"".join(parts), self.width), np.append(0, np.cumsum(lengths))
        words = pc.ascii_split_whitespace(texts)
        word_bounds = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)))
        stems, marks = _without_marks(words.flatten())
        distinct = stems.dictionary_encode()
        parts = self._words(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // self.width.itemsize
        pool = np.frombuffer(b"".join([*parts, bytes(self.width.itemsize)]), self.width)  # one more, for a mark after the last word
        begins = np.cumsum(lengths) - lengths
        which = distinct.indices.to_numpy()
        token_bounds = np.append(0, np.cumsum(lengths[which] + (marks > 0)))
        source = np.repeat(begins[which] - token_bounds[:-1], np.diff(token_bounds))
        source += np.arange(token_bounds[-1])
        ids = pool.take(source)
        marked = np.flatnonzero(marks)
        ids[token_bounds[marked + 1] - 1] = self._mark_ids[marks[marked]]
        return ids, token_bounds[word_bounds]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each of some distinct words."""
        found = list(map(self._known.get, words))
        missing = [k for k, ids in zip(words, found, strict=True) if ids is None]
        if not missing:
            return found
        direct = [k for k in missing if k.isalpha() and (k.isascii() or (k.lower().isalpha() and max(k) < _BEYOND_LATIN))] if self._direct else []
        new = dict(zip(direct, self._encode_letters([k.lower() for k in direct]), strict=True))
        others = [k for k in missing if k not in new]
        new.update(zip(others, self._encode(others), strict=True))
        self._known.update(islice(new.items(), max(0, REMEMBERED_WORDS - len(self._known))))
        return [new[k] if ids is None else ids for k, ids in zip(words, found, strict=True)]


def _without_marks(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words without a single stop or comma that follows an ASCII letter, and that mark's byte (or 0).

    Words that may hold the name of a special token stay as they are; others get lower case a-z.
    """
    plain = pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))
    bare = pc.utf8_rtrim(plain, characters=".,")
    cut = (pc.binary_length(plain).to_numpy() - pc.binary_length(bare).to_numpy()) == 1
    last, before = _byte_from_end(plain, 1), _byte_from_end(plain, 2)
    cut &= (before >= ord("a")) & (before <= ord("z"))
    return pc.if_else(pa.array(cut), bare, plain), np.where(cut, last, 0)


def _byte_from_end(words: pa.Array, back: int) -> np.ndarray:
    """The byte ``back`` places before each word's end, or 0 where the word is shorter."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1]
    at = offsets[1:] - back
    data = np.append(np.frombuffer(data, np.uint8), np.uint8(0)) if data is not None else np.zeros(1, np.uint8)
    return np.where(at >= offsets[:-1], data[np.maximum(at, 0)], 0)
