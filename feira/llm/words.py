"""Words, word hashes and n-gram hashes of one text, computed on its UTF-8 bytes with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes have 64 bits and depend only on a word's bytes, so they agree between
executors and runs.
"""

from __future__ import annotations

import numpy as np

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

# Bytes hashed at once; a longer text is worked through in blocks that end between words.
BLOCK = 1 << 19

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True

_STEP = 0x9E3779B97F4A7C15          # odd, so that it has an inverse modulo 2**64
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones((2, 1), np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    """Powers of the step and of its inverse, up to exponent n."""
    global _powers
    if _powers.shape[1] <= n:
        factors = np.ones((2, max(n + 1, 1 << 16)), np.uint64)
        factors[0, 1:], factors[1, 1:] = _STEP, _STEP_INVERSE
        _powers = np.multiply.accumulate(factors, axis=1)
    return _powers


def _hash_block(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    powers = _power_table(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[0, :len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers[1, starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of the text, in order."""
    data = np.frombuffer(text, np.uint8)
    parts, at = [], 0
    while at < len(data):
        size = BLOCK
        while at + size < len(data):
            gaps = np.flatnonzero(_IS_SPACE[data[at:at + size]])
            if len(gaps):
                size = int(gaps[-1]) + 1
                break
            size *= 2       # one word longer than a block
        parts.append(_hash_block(data[at:at + size]))
        at += size
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of n consecutive words; empty when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    h = np.full(count, n, np.uint64)
    for k in range(n):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[k:k + count]
    return mix(h)


def shingles(text: bytes, n: int) -> np.ndarray:
    """The text's distinct n-word runs as sorted hashes, letters A-Z in lower case.

    A text with fewer than n words, but at least one, has a single shingle: all its words.
    """
    words = word_hashes(text.lower())
    if 0 < len(words) < n:
        return ngram_hashes(words, len(words))
    return np.unique(ngram_hashes(words, n))
