"""A minimal perfect hash over 64-bit keys, built and probed with numpy.

Keys go through levels of bit arrays. On each level a key that is alone on its
bit stays there; keys that meet go on to the next, smaller level. A key's slot
is the number of set bits before its own, so n keys get the slots 0 to n - 1
at a few bits a key.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.words import mixed

#: Bits of a level for each key that enters it.
ROOM = 1.6


def _bit_of(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    return mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(width)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(widths of the levels, their bits packed in 64-bit words) for distinct keys."""
    widths, parts = [], []
    left = keys
    while len(left):
        width = 64 * (int(len(left) * ROOM) // 64 + 1)
        bit = _bit_of(left, len(widths), width).astype(np.int64)
        alone = np.bincount(bit, minlength=width) == 1
        parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
        widths.append(width)
        left = left[~alone[bit]]
    return np.array(widths, np.int64), np.concatenate(parts) if parts else np.empty(0, np.uint64)


def slots(widths: np.ndarray, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The slot of each key; a key that was not built in gets any slot, or -1."""
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    found = np.full(len(keys), -1, np.int64)
    left, first = np.arange(len(keys)), 0
    for level, width in enumerate(widths.tolist()):
        bit = _bit_of(keys[left], level, width)
        word = first + (bit >> np.uint64(6)).astype(np.int64)
        place = bit & np.uint64(63)
        here = (words[word] >> place) & np.uint64(1) == 1
        lower = words[word] & ((np.uint64(1) << place) - np.uint64(1))
        found[left[here]] = (before[word] + np.bitwise_count(lower))[here]
        left, first = left[~here], first + width // 64
    return found
