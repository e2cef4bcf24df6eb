"""Hashes of words and word sequences, computed over whole texts with NumPy."""

from __future__ import annotations

import hashlib

import numpy as np

WINDOW = 1 << 18
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(WINDOW + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_CODES = mix(_LOWER + np.uint64(1))
_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def word_hashes(text: bytes, separators: np.ndarray = SPACES, most: int | None = None) -> np.ndarray:
    """One 64-bit hash per word, or per first ``most`` bytes of it; A-Z taken as lower case.

    A running polynomial over the bytes gives every word's hash as a
    difference; it restarts at word bounds so that its tables stay small.
    """
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], separators[data], [True]))))
    starts, ends = edges[::2], edges[1::2]
    if most:
        ends = np.minimum(ends, starts + most)
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        stop = int(np.searchsorted(ends, starts[at] + WINDOW, "right"))
        if stop <= at:  # one word longer than the window
            word = text[starts[at]:ends[at]].lower()
            hashes[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            at += 1
            continue
        low, high = starts[at], ends[stop - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODES[data[low:high]] * _POWERS[:high - low], out=sums[1:])
        first = starts[at:stop] - low
        hashes[at:stop] = (sums[ends[at:stop] - low] - sums[first]) * _INVERSES[first]
        at = stop
    return mix(hashes)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; a shorter text is one run."""
    if not len(words):
        return words
    length = min(length, len(words))
    found = words[:len(words) - length + 1].copy()
    for k in range(1, length):
        found = found * np.uint64(_BASE) + words[k:len(words) - length + 1 + k]
    return mix(found + np.uint64(length))


def byte_gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` bytes, upper and lower case apart."""
    count = len(data) - length + 1
    hashes = np.empty(max(0, count), np.uint64)
    for low in range(0, count, WINDOW - length):
        part = data[low:low + WINDOW - 1].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[:len(part)], out=sums[1:])
        found = (sums[length:] - sums[:-length]) * _INVERSES[:len(sums) - length]
        hashes[low:low + len(found)] = found
    return mix(hashes)
