"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

The functions run inside Arrow-batched tasks. They read the UTF-8 bytes of a string column in
place, so no Python string is made for a word, and they work through a batch in slices of a few
megabytes, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; a longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
#: Longer words go through a digest instead of eight bytes at a time.
LONG_WORD = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that belong to words when words end at ASCII white space (space and 0x09 to 0x0D).
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

#: Bytes that belong to words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_M1 = np.uint64(0xFF51AFD7ED558CCD)
_M2 = np.uint64(0xC4CEB9FE1A85EC53)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_S33 = np.uint64(33)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> _S33)) * _M1
    h = (h ^ (h >> _S33)) * _M2
    return h ^ (h >> _S33)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, bytes and text offsets of consecutive slices; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = texts.cast(pa.large_string())
    buffers = wide.buffers()
    n = len(wide)
    offsets = np.frombuffer(buffers[1], dtype=np.int64, count=n + 1 + wide.offset)[wide.offset:] if n else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if n and buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where each text's words begin."""
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    np.take(word_bytes, data, out=inside[:n])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    joined = cuts[inside[cuts] & inside[cuts - 1]]  # the words on both sides of a text's border touch
    starts[joined] = True
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end."""
    n = len(data)
    padded = np.zeros(n + 8, dtype=np.uint8)
    padded[:n] = data
    lengths = ends - starts
    eight = np.ndarray((n + 1,), dtype="<u8", buffer=padded, strides=(1,))
    h = lengths.astype(np.uint64) * _STEP
    rest, at, left = None, starts, lengths
    while len(at):
        chunk = eight[at]
        short = left < 8
        chunk[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        if rest is None:
            h = mix(h ^ chunk)
        else:
            h[rest] = mix((h[rest] + _STEP) ^ chunk)
        more = np.flatnonzero((left > 8) & (left <= LONG_WORD))
        rest = more if rest is None else rest[more]
        at, left = at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(padded[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        h[i] = np.frombuffer(digest, dtype="<u8")[0]
    return h


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII letters lower-cased."""
    return np.take(_LOWER, data)


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, ASCII letters lower-cased, and where each text's words begin.

    Text i has the words ``begins[i]`` to ``begins[i + 1]``.
    """
    low = lower_case(data)
    starts, ends, begins = word_bounds(low, offsets, word_bytes)
    return hash_ranges(low, starts, ends), begins


def hash_grams(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; the last k - 1 positions have none."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    h = words[:n].copy()
    for i in range(1, k):
        h = mix(h * _M1 + words[i:i + n] + _STEP)
    return h


def growing_grams(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """``hash_grams`` of one word, two words and so on."""
    grams = words
    yield grams
    for k in range(1, longest):
        grams = mix(grams[:max(0, len(words) - k)] * _M1 + words[k:] + _STEP)
        yield grams


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted different values; many times faster than ``np.unique`` on millions of integers."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def binary_column(parts: list[np.ndarray]) -> pa.Array:
    """One binary value for each numpy array."""
    return pa.array([p.tobytes() for p in parts], type=pa.binary())
