"""Vectorised word and shingle hashes of Arrow text columns.

A word is a run of bytes that are no separators, after lower-casing A-Z. Its hash is a
polynomial over its bytes, taken from running sums over the whole column, so the cost is a few
numpy passes and no Python object per word. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def byte_table(separators: bytes) -> np.ndarray:
    """Maps A-Z to lower case and separators to 0; other bytes stay (byte 0 becomes 255)."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SPACED = byte_table(WHITE_SPACE)
UNPUNCTUATED = byte_table(WHITE_SPACE + PUNCTUATION)


@dataclass
class Words:
    """Words of ``len(first) - 1`` texts; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    up = np.full(CHUNK_BYTES + 1, BASE, dtype=_U)
    down = np.full(CHUNK_BYTES + 1, inverse, dtype=_U)
    up[0] = down[0] = 1
    letters = mix(np.arange(1, 257, dtype=_U) * _U(BASE))
    return np.multiply.accumulate(up), np.multiply.accumulate(down), letters


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down, letters = _powers()
    out = np.empty(len(starts), dtype=_U)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + CHUNK_BYTES, side="right"))
        if j <= i:  # one word longer than a chunk
            digest = hashlib.blake2b(data[base : ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        span = data[base : ends[j - 1]]
        sums = np.zeros(len(span) + 1, dtype=_U)
        np.cumsum(letters[span] * up[: len(span)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(_U))
        i = j
    return out


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, offsets) of runs of texts of about ``limit`` bytes."""
    texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED) -> Words:
    """The words of the texts that lie end to end in ``data``."""
    data = table[data]
    inside = data != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    stops[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(_hash_words(data, starts, ends), np.searchsorted(starts, offsets), starts, ends)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text after text, and where each text's begin.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    h, counts = words.hashes, np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(_U)
    for k in range(size):
        more = h[np.minimum(at + k, max(len(h) - 1, 0))] if len(at) else out
        out = np.where(k < length, mix(out + more * _U(2 * k + 3)), out)
    return out, first
