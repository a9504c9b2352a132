"""64-bit hashes of words, shingles and byte spans, computed with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SEGMENT_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (splitmix64's last steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * BASE + np.uint64(seed)) | np.uint64(1)


BYTE_VALUES = constants(256, 1)
PLACE_VALUES = constants(64, 2)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.ones(size + 1, np.uint64)
    up, down = steps.copy(), steps.copy()
    up[1:], down[1:] = BASE, BASE_INVERSE
    return np.cumprod(up), np.cumprod(down)


class SpanHasher:
    """Hashes of any spans of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(max(1 << 16, 1 << int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


#: Bytes that separate words: ASCII white space, and for looser comparison all ASCII signs too.
WHITE_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def lower_case(text: bytes) -> np.ndarray:
    """The bytes of a text with A-Z in lower case."""
    data = np.frombuffer(text, np.uint8)
    return np.where((data - np.uint8(65)) < 26, data + np.uint8(32), data)


def words_of(data: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first positions of the words in a byte array, in order."""
    apart = np.ones(len(data) + 2, np.int8)
    apart[1:-1] = separators[data]
    edges = np.flatnonzero(np.diff(apart))
    if not len(edges):
        return np.zeros(0, np.uint64), edges
    return SpanHasher(data)(edges[::2], edges[1::2]), edges[::2]


def segments(data: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """A long text in segments of about ``SEGMENT_BYTES`` that end between words."""
    at = 0
    while len(data) - at > SEGMENT_BYTES:
        end = at + SEGMENT_BYTES
        while end < len(data) and not separators[data[end]]:
            ahead = np.flatnonzero(separators[data[end:end + SEGMENT_BYTES]])
            end = min(len(data), end + (int(ahead[0]) if len(ahead) else SEGMENT_BYTES))
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z in lower case, in order."""
    return np.concatenate([words_of(part)[0] for part in segments(lower_case(text))])


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    Fewer words make one shingle of them all; no words make none.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return words
    width = min(width, len(words))
    runs = len(words) - width + 1
    total = np.full(runs, width, np.uint64)
    for k in range(width):
        total += words[k:k + runs] * PLACE_VALUES[k]
    return np.unique(mix(total))


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)
