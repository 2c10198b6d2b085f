"""Hashes of five-word shingles for whole batches of texts, in numpy."""

from __future__ import annotations

import numpy as np

WORDS = 5
PRIME = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are split at ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass") + b" ", dtype=np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    change = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = change[::2], change[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    # Eight bytes at a time: the hash of a word sums its keyed eight-byte pieces.
    place = np.arange(len(data)) - np.repeat(np.r_[0, start], np.diff(np.r_[0, start, len(data)]))
    keys = _mix((place.astype(np.uint64) + np.uint64(1)) * PRIME)
    sums = np.add.reduceat(np.where(inside, (data.astype(np.uint64) + np.uint64(1)) * keys, np.uint64(0)), start)
    return _mix(sums + (end - start).astype(np.uint64))


def shingle_hashes(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted; a shorter text is one shingle of all its words."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    length = min(WORDS, len(words))
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        total = _mix(total + words[k:len(words) - length + 1 + k])
    return np.unique(total)
