"""Words, word hashes and shingle hashes of texts, for use inside tasks.

Words are separated by ASCII white space and ASCII letters are lower-cased;
``bytes.split`` and ``bytes.lower`` do exactly that on UTF-8.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Words of more bytes are hashed one by one.
LONG_WORD = 64
#: Odd multiplier that spreads the words of a shingle by position.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def lower_words(text: str | None) -> list[bytes]:
    return text.encode().lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered while a task runs."""

    #: The memory is emptied at this many words, which only costs hashing them again.
    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; none if there are fewer words."""
    count = len(hashes) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for offset in range(size):
        total = total * SPREAD + hashes[offset:offset + count]
    return mixed(total)


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and last two bytes of every lower-cased word of all texts, and how many words each text has.

    Eight bytes of all words are hashed at a time, which takes a fraction of the time of a lookup by word.
    """
    parts = [text.encode() if text else b"" for text in texts]
    data = b" " + b" ".join(parts).lower() + b" " * 9
    codes = np.frombuffer(data, np.uint8)
    space = _SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begins, ends = edges[::2], edges[1::2]
    lengths = ends - begins
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mixed(lengths.astype(np.uint64))
    left = np.flatnonzero(lengths <= LONG_WORD)
    for done in range(0, LONG_WORD, 8):
        if done:
            left = left[lengths[left] > done]
        unused = 8 * np.maximum(8 + done - lengths[left], 0).astype(np.uint64)
        hashes[left] = mixed(hashes[left] * SPREAD + (eights[begins[left] + done] << unused))
    for long in np.flatnonzero(lengths > LONG_WORD).tolist():
        hashes[long] = xxh3_64_intdigest(data[begins[long]:ends[long]])
    last = codes[ends - 1].astype(np.int64)
    endings = np.where(lengths > 1, codes[ends - 2] + (last << 8), last)
    bounds = np.searchsorted(begins, np.cumsum([1, *(len(part) + 1 for part in parts)]))
    return hashes, endings, np.diff(bounds)
