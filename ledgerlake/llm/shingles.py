"""Hashes of words and of runs of words, equal on every machine."""

from __future__ import annotations

import re

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * MIX[1]
    values = (values ^ (values >> np.uint64(27))) * MIX[2]
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of a text, in order; the same words as ``WORD`` finds.

    White space is ASCII, so words can be told apart in the UTF-8 bytes. A hash
    is made from the sum of one scrambled number for each byte and its place in the word.
    """
    codes = np.frombuffer((text or "").encode(), np.uint8)
    inside = ~SPACE[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    place = np.arange(1, lengths.sum() + 1) - np.repeat(first, lengths)
    letters = (place * 256 + codes[inside]).view(np.uint64) * MIX[0]
    letters ^= letters >> np.uint64(32)
    letters *= MIX[1]
    return mix(np.add.reduceat(letters, first))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, from the hashes of runs of about half that length."""
    if size == 1:
        return words
    half = (size + 1) // 2
    parts = run_hashes(words, half)
    count = max(len(words) - size + 1, 0)
    return mix(parts[:count] * MIX[0] + parts[size - half:size - half + count])
