"""Token ids of many texts by a tokenizer file, each distinct word encoded once.

Byte-pair tokenizers first split a text at white space, and no token crosses such a split.
So the ids of a text are those of its words in turn, a space belonging to the word after it,
and a worker remembers the ids of words it has met. Text that looks like a special token is
ordinary text.

New words are encoded many at a time, joined to one string, which spares most of the cost of a
call for each. Where one word ends and the next begins follows from the bytes that tokens stand for.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Words that one Python worker remembers, some 200 bytes each; when full, it keeps only
#: those it is just using.
REMEMBERED = 1_500_000
#: Characters that are split into words at a time.
GROUP_CHARS = 1_000_000
#: New words that are encoded as one string.
JOINED = 2_000
#: Letters before this one keep their length in bytes when a tokenizer composes or lowers them.
_FIRST_ODD = "\u0130"

# White space as tokenizers see it; Python's own class has four control characters more.
_SPACE = r"\t-\r \x85\xa0  -     　"
_WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name``, read where the job starts, so executors need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._ids: dict[str, bytes] = {}
        # In byte-level vocabularies each character of a token stands for one byte.
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        ending = self._tokenizer.model.end_of_word_suffix or ""
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, found in vocabulary.items():
            self._bytes[found] = len(token.removesuffix(ending))
        alone = self._tokenizer.encode(" a", add_special_tokens=False).ids
        self._space = 2 - int(self._bytes[alone].sum())  # 1 if white space is dropped

    def _encode_joined(self, words: list[str]) -> list[str]:
        """Learns words that start with a space; returns those left to encode one by one."""
        groups = [words[at : at + JOINED] for at in range(0, len(words), JOINED)]
        left: list[str] = []
        found = self._tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found, strict=True):
            ids = np.array(encoding.ids, "<u4")
            ends = np.cumsum(self._bytes[ids])
            borders = np.cumsum([len(word.encode()) - self._space for word in group])
            cuts = np.searchsorted(ends, borders)
            if cuts[-1] != len(ids) - 1 or (ends[cuts] != borders).any():
                left += group
                continue
            data, at = ids.tobytes(), 0
            for word, end in zip(group, (4 * cuts + 4).tolist(), strict=True):
                self._ids[word] = data[at:end]
                at = end
        return left

    def _learn(self, words: set[str]) -> None:
        known = self._ids
        new = {word for word in words if word not in known}  # a difference would go through all known
        if len(self._ids) + len(new) > REMEMBERED:
            self._ids = {word: self._ids[word] for word in words - new}
        joined = [word for word in new if word[0] == " " and len(word) > 1 and max(word) < _FIRST_ODD]
        todo = [*new.difference(joined), *self._encode_joined(joined)]
        for word, found in zip(
            todo, self._tokenizer.encode_batch_fast(todo, add_special_tokens=False), strict=True
        ):
            self._ids[word] = array("I", found.ids).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; None counts as empty."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(_WORD.findall(text or ""))
            size += len(text or "")
            if size >= GROUP_CHARS:
                yield from self._encoded(group)
                group, size = [], 0
        yield from self._encoded(group)

    def _encoded(self, group: list[list[str]]) -> Iterator[bytes]:
        self._learn(set().union(*group))
        for words in group:
            yield b"".join(map(self._ids.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    """One encoder for each worker and tokenizer, with what it remembers."""
    return Encoder(tokenizer)
