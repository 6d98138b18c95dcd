"""Hashed word shingles of whole texts, straight from Arrow's string buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes hashed at a time; a text or word beyond it is still hashed whole.
WINDOW_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD,
                 0xC4CEB9FE1A85EC53], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[0]
    x = (x ^ (x >> np.uint64(27))) * _ODD[1]
    return x ^ (x >> np.uint64(31))


_VALUES = mix(_LOWER + np.uint64(1))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base, and of its inverse modulo 2**64."""
    base, inverse = int(_PRIME), pow(int(_PRIME), -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, x, np.uint64))]) for x in (base, inverse))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 bytes, in order; A-Z count as a-z.

    Words are runs without spaces and the control characters 9 to 13. The text is
    cut into windows between words, so that memory doesn't grow with its length.
    """
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + WINDOW_BYTES)
        while end < len(data) and not _WHITE[data[end - 1]]:
            gap = np.flatnonzero(_WHITE[data[end:end + WINDOW_BYTES]])
            end = end + int(gap[0]) + 1 if len(gap) else min(len(data), end + WINDOW_BYTES)
        part = data[at:end]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~_WHITE[part]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _cached_powers(len(part))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * power[:len(part)])])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


_POWERS = _powers(0)


def _cached_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS
    if len(_POWERS[0]) <= n:
        _POWERS = _powers(max(n, WINDOW_BYTES))
    return _POWERS


def shingle_set(data: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of ``size`` words.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    words = word_hashes(data)
    if not len(words):
        return words
    length = min(size, len(words))
    total = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        total += words[k:len(words) - length + 1 + k] * _ODD[k % 5] * np.uint64(2 * (k // 5) + 1)
    total = np.sort(mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def character_shingles(data: np.ndarray, edges: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``size`` characters from each character on, for UTF-8 texts that lie one after the other.

    ``edges`` says where each text begins, and where the last one ends. A shorter text
    has one shingle, the whole of it. Returns all hashes and where those of each text
    begin. A-Z count as a-z.
    """
    places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(places[:-1], edges)
    held = np.maximum(np.diff(first) - size + 1, 1)
    starts = np.cumsum(held) - held
    at = np.arange(held.sum()) + np.repeat(first[:-1] - starts, held)
    begin, end = places[at], places[np.minimum(at + size, np.repeat(first[1:], held))]
    power, inverse = _cached_powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * power[:len(data)])])
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64)), starts


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow array, without copies; none for null."""
    if pa.types.is_large_string(texts.type) or not pa.types.is_string(texts.type):
        texts = texts.cast(pa.string())
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    missing = texts.is_null().to_numpy(zero_copy_only=False)
    for k in range(len(texts)):
        yield data[0:0] if missing[k] else data[offsets[k]:offsets[k + 1]]
