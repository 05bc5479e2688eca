"""Words of whole text batches as 64-bit hashes, found in the UTF-8 bytes without making a string per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: An odd base for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text hashed at a time; the arrays of hashes take about thirty times as much.
HASHED_BYTES = 1 << 20
_powers = {b: np.ones(1, np.uint64) for b in (BASE, INVERSE)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Word bytes: all but ASCII white space.
NOT_SPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Word bytes: ASCII digits and lower-case letters, and everything beyond ASCII.
ALPHANUMERIC = (np.arange(256) >= 0x80) | np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; a permutation of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def byte_values(seed: int) -> np.ndarray:
    """A 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE) + np.uint64(seed))


BYTE_VALUES = byte_values(0)


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """n+1 values from which `span_hashes` takes the hash of any span of n bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans' contents; equal contents have equal hashes wherever they stand."""
    return (prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start]


class Words(NamedTuple):
    hashes: np.ndarray
    #: n+1 bounds of the texts in `hashes`.
    bounds: np.ndarray


def text_bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and their n+1 bounds. Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of `word_bytes` in texts that stand one after another; no run crosses their `bounds`."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    seams = bounds[1:-1]
    seams = seams[inside[seams] & inside[seams + 1]]
    starts[seams] = ends[seams] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def words_of(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of each text with A-Z in lower case: longest runs of `word_bytes`. Null has none."""
    data, bounds = text_bytes_of(texts)
    data = LOWER[data]
    start, end = word_spans(data, bounds, word_bytes)
    hashes = mix(span_hashes(prefix_hashes(data), start, end) + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(start, bounds))
