"""Words of a text as 64-bit keys, for the numpy operators.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
Texts come in as UTF-8 bytes (``cast(text as binary)``); None counts as empty.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words that one Python worker remembers; when full, it forgets them and goes on.
REMEMBERED = 400_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


class _Keys(dict):
    def __missing__(self, word: bytes | str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        key = self[word] = xxhash.xxh3_64_intdigest(word)
        return key


_keys = _Keys()


def word_keys(words: list[bytes] | list[str]) -> np.ndarray:
    """The 64-bit key of each word."""
    return np.fromiter(map(_keys.__getitem__, words), np.uint64, len(words))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys scrambled so that every bit depends on all bits."""
    keys = (keys ^ (keys >> _SHIFT)) * _MIX
    keys = (keys ^ (keys >> _SHIFT)) * _MIX
    return keys ^ (keys >> _SHIFT)


def window_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """A key for each window of ``size`` neighbouring words, in order."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    found = keys[:n].copy()
    for k in range(1, size):
        found = mixed(found * _ODD + keys[k : k + n])
    return found
