"""Fast whole-text tokenization with a vocabulary that drops white space.

Such a tokenizer treats each word on its own, so the ids of a text are those of
its words, and words are looked up in a table that fills as they appear and lasts
as long as the Python process. Only ASCII words, and ASCII punctuation after a
letter, are taken apart here; the tokenizer reads all else, and whole texts that
hold one of its added tokens.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from tokenizers import Tokenizer

PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
MOST_WORDS = 500_000

#: Printable characters that byte-level vocabularies use for the bytes of the same number.
_PLAIN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte: other bytes follow from 256 on."""
    rest = [b for b in range(256) if b not in _PLAIN]
    return {b: chr(b) for b in _PLAIN} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _packed(ids: Iterable[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


class WordIds(dict):
    """Ids of words, as little-endian unsigned 32-bit integers, by the word's bytes."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.letters = _byte_letters()
        self.added = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = ids = self._ascii(word.lower()) if word.isascii() else self._other(word)
        return ids

    def _other(self, word: bytes) -> bytes:
        core = word.rstrip(PUNCTUATION)
        if len(core) < len(word) and core.decode().lower()[-1:].isalpha():  # as below, but after a letter only
            return self[core] + self[word[len(core) :]]
        return self._encode(word)

    def _ascii(self, word: bytes) -> bytes:
        core = word.rstrip(PUNCTUATION)
        if len(core) < len(word) and core[-1:].isalnum():  # the punctuation is a run of its own
            return self[core] + self[word[len(core) :]]
        if word.isalpha():  # one run of letters: straight to the merges
            letters = "".join(map(self.letters.__getitem__, word))
            return _packed(token.id for token in self.tokenizer.model.tokenize(letters))
        return self._encode(word)

    def _encode(self, text: bytes) -> bytes:
        return _packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def text(self, text: bytes) -> bytes:
        lower = text.lower()
        if any(token in lower for token in self.added):  # these are matched before words are
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """The table of this vocabulary that all tasks of the process share."""
    return WordIds(vocabulary)
