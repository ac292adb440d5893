"""Counts of the words and phrases of many texts at once, on Arrow columns.

A phrase can only be frequent if the two phrases of one word less in it are.
The frequent phrases of a length are known as a set of bits, one for each
hash value's leading part. It takes little memory and misses none of them. It may
let a rare phrase pass, which costs a count but changes no result.

Pairs of numbers fall into square tiles. A tile with many pairs is counted in
an array with a place for every possible pair; the pairs of all other tiles are
sorted. As frequent words are met early and get low numbers, most pairs lie in a few tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

TILE_BITS = 10
# A tile is counted by address when it has a pair for every so many of its places.
_PLACES_PER_PAIR = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True
_BETWEEN = _ENDS_PIECE.copy()
_BETWEEN[[*b" \t"]] = True


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def word_hashes(words: pa.Array, lang: str) -> np.ndarray:
    own = hash_array(np.array([lang], object), categorize=False)
    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False) ^ own


def longer_hashes(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at their end."""
    return (phrases ^ phrases >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + words


def phrase_hashes(phrases: pa.Array, lang: str, size: int) -> np.ndarray:
    """Hashes of phrases of ``size`` words, which are joined by single spaces."""
    words = word_hashes(pc.list_flatten(pc.split_pattern(phrases, " ")), lang).reshape(-1, size)
    found = words[:, 0]
    for k in range(1, size):
        found = longer_hashes(found, words[:, k])
    return found


def bit_places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Each hash value's place among ``bits`` bits, a power of two."""
    return hashes >> np.uint64(65 - bits.bit_length())


def may_hold(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = bit_places(hashes, 8 * len(known))
    return (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes, or one text where it is longer."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield texts.slice(start, end - start)
        start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words of the texts, and the words' numbers in a row with -1 between pieces and texts."""
    texts = texts.drop_null().cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    if not len(data):
        return pa.array([], pa.large_string()), np.empty(0, np.int64)
    data, between = _LOWER[data], _BETWEEN[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(between[1:], between[:-1], out=edge[1:-1])
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets - offsets[0]] = True
    edge |= starts
    cuts = np.flatnonzero(edge)
    parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
    word = ~between[cuts[:-1]]
    ends_piece = starts[cuts[:-1]] | np.logical_or.reduceat(_ENDS_PIECE[data], cuts[:-1])
    # Each part that ends a piece gives a -1; a text's first word gets one before it.
    count = word.astype(np.int64) + ends_piece
    numbers = np.full(count.sum(), -1)
    numbers[(np.cumsum(count) - 1)[word]] = np.asarray(parts.indices)[word]
    return parts.dictionary, numbers


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of numbers and how often each occurs."""
    if not len(left):
        return left, right, np.empty(0, np.int64)
    tile = pair_keys(left >> TILE_BITS, right >> TILE_BITS)
    order = np.argsort(tile, kind="stable")
    left, right, tile = left[order], right[order], tile[order]
    bounds = np.append(np.flatnonzero(np.diff(tile, prepend=tile[0] - 1)), len(tile))
    dense = np.flatnonzero(np.diff(bounds) * _PLACES_PER_PAIR >= 1 << 2 * TILE_BITS)
    sparse, found, side = np.ones(len(tile), bool), [], (1 << TILE_BITS) - 1
    for a, b in zip(bounds[dense], bounds[dense + 1]):
        counts = np.bincount((left[a:b] & side) << TILE_BITS | right[a:b] & side)
        place = np.flatnonzero(counts)
        found.append((left[a] >> TILE_BITS << TILE_BITS | place >> TILE_BITS, right[a] >> TILE_BITS << TILE_BITS | place & side, counts[place]))
        sparse[a:b] = False
    keys, counts = np.unique(pair_keys(left[sparse], right[sparse]), return_counts=True)
    found.append((keys >> 32, keys & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(part) for part in zip(*found))


def _join(left: pa.Array, right: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(left, right, pa.scalar(" ", pa.large_string()))


def count_phrases(texts: pa.Array, lang: str, known: list[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """The texts' phrases of one word more than ``known`` has sets of bits, and how often each occurs.

    Phrases with a part that isn't known to be frequent are left out. Without sets, these are all words.
    """
    words, numbers = split_words(texts)
    if not known:
        return words, np.bincount(numbers[numbers >= 0], minlength=len(words))
    word = found = np.append(word_hashes(words, lang), np.uint64(0))[numbers]
    frequent = (numbers >= 0) & may_hold(known[0], word)
    for size, bits in enumerate(known[1:], 2):
        found = longer_hashes(found[:-1], word[size - 1:])
        frequent = frequent[:-1] & frequent[1:] & may_hold(bits, found)
    start = np.flatnonzero(frequent[:-1] & frequent[1:])
    phrases, left = words, numbers[start]
    for k in range(1, len(known)):
        keys, left = np.unique(pair_keys(left, numbers[start + k]), return_inverse=True)
        phrases = _join(phrases.take(pa.array(keys >> 32)), words.take(pa.array(keys & 0xFFFFFFFF)))
    left, right, counts = count_pairs(left, numbers[start + len(known)])
    return _join(phrases.take(pa.array(left)), words.take(pa.array(right))), counts
