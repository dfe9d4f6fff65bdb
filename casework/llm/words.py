"""Words and word n-grams of many texts at once, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words are represented by 64-bit keys, so that a
task can handle millions of them without a Python object for each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Letters and digits, lower-cased, and all bytes beyond ASCII; other signs become spaces.
_PLAIN = np.array([_LOWER[c] if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Longer words are hashed one by one; shorter ones a byte position at a time.
_LONG = 48


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every output bit depends on every input bit (one-to-one)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # all texts' bytes (lower-cased if asked for)
    start: np.ndarray  # of each word in data
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray  # of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and offsets; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if isinstance(texts, pa.ChunkedArray):  # more than 2 GB
        texts = pa.concat_arrays([c.cast(pa.large_binary()) for c in texts.chunks])
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def _keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    length = end - start
    short = np.minimum(length, _LONG + 1).astype(np.uint8)
    order = np.argsort(short, kind="stable")[::-1]
    longer = len(short) - np.cumsum(np.bincount(short, minlength=_LONG + 2))  # words longer than k bytes
    at, found = start[order], np.zeros(len(start), np.uint64)
    for k in range(_LONG):
        m = longer[k]
        if not m:
            break
        found[:m] = (found[:m] ^ (found[:m] >> np.uint64(29))) * _STEP + data[at[:m] + k] + np.uint64(1)
    keys = np.empty_like(found)
    keys[order] = found
    for i in np.flatnonzero(length > _LONG):
        keys[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]].tobytes())
    return mix(keys)


def find_words(texts: pa.ChunkedArray | pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """The words of each text.

    With ``lower``, the letters A to Z are lower-cased first; with ``plain``, ASCII punctuation
    separates words as well.
    """
    data, offsets = text_bytes(texts)
    if lower or plain:
        data = (_PLAIN if plain else _LOWER)[data]
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words don't run across texts
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _keys(data, start, end))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all runs of ``n`` words of one text, and the index of each run's first word."""
    count = max(0, len(words.key) - n + 1)
    keys = np.full(count, n, np.uint64)
    for j in range(n):
        keys = keys * _STEP + words.key[j : j + count]
    text = words.text
    whole = np.flatnonzero(text[:count] == text[n - 1 :]) if count else np.zeros(0, np.int64)
    return mix(keys[whole]), whole
