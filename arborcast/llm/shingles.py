"""Hashes of the words and word sequences of many texts at once.

Works on the bytes of a whole Arrow column, so the cost per word is a few
array operations. Words are runs of characters other than ASCII white space,
with the letters A to Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a block is cut at white space.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.arange(1, 257, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_PLACE = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) for k in range(64)]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(max(n, BLOCK), base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of the bytes that end at white space or at the end."""
    start = 0
    while start < len(data):
        end = min(start + BLOCK, len(data))
        if end < len(data):
            blanks = np.flatnonzero(_BLANK[data[start:end]])
            while not len(blanks) and end < len(data):
                blanks = np.flatnonzero(_BLANK[data[end:end + BLOCK]]) + (end - start)
                end = min(end + BLOCK, len(data))
            end = start + int(blanks[-1]) + 1 if len(blanks) else len(data)
        yield start, end
        start = end


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts in a row, and where each text's words begin (one more at the end)."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for start, end in _blocks(data):
        block = data[start:end]
        blank = _BLANK[block]
        edge = np.empty(len(block) + 1, bool)  # before this byte a word can begin or end
        edge[0] = edge[-1] = True
        np.not_equal(blank[1:], blank[:-1], out=edge[1:-1])
        edge[offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, end)] - start] = True
        cuts = np.flatnonzero(edge)
        word = ~blank[cuts[:-1]]
        begins, ends = cuts[:-1][word], cuts[1:][word]
        power, inverse = _tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_LETTER[block] * power[:len(block)], out=sums[1:])
        hashes.append(scramble((sums[ends] - sums[begins]) * inverse[begins]))
        places.append(begins + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def hash_sequences(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for the ``n`` words from each word on; empty with fewer words."""
    count = max(len(words) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out += words[k:k + count] * _PLACE[k]
    return scramble(out)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``n``-word shingles.

    A text with fewer words has its whole sequence as one shingle, and a text
    without words has none.
    """
    words, starts = hash_words(texts)
    whole = hash_sequences(words, n)
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        own = whole[a:b - n + 1] if b - a >= n else hash_sequences(words[a:b], min(n, b - a)) if b > a else whole[:0]
        sets.append(np.unique(own))
    return sets
