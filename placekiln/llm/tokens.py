"""Fast encoding of whole texts with a tokenizer file of the ``tokenizers`` library.

Byte-pair encoding never merges across words, so a text's ids are its words' ids in a row.
Words repeat far more often than texts, so each worker process remembers the ids of the
words it has met.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from string import punctuation

from tokenizers import Tokenizer

# A worker forgets its words when it knows this many, which bounds its memory.
REMEMBERED_WORDS = 1_200_000

_PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# White space to Python but not to the tokenizers' patterns.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: visible
    Latin-1 characters for themselves, the others as 256, 257, ... in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class _UnusualSpacing(Exception):
    """The text cannot be cut at its spaces."""


class WordEncoder(dict):
    """Encodes texts; as a dict, it maps a word to its ids as little-endian unsigned 32-bit
    integers. Strings of special tokens in a text become these tokens, as the library has it."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenize = self.tokenizer.model.tokenize
        self.symbols = _byte_symbols()
        self.lowers = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str("Ä") == "ä"
        self.marks: dict[str, bytes] = {}
        self.keeps_spaces = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0] != "a"

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        # Letters and the punctuation after them are encoded apart.
        letters = word.rstrip(punctuation)
        if letters != word and letters.isalpha():
            self[word] = ids = self[letters] + self._mark(word[len(letters) :])
            return ids
        piece = word
        if self.keeps_spaces:
            body = word.removeprefix("\n")
            if not body or body[0].isspace() or body[-1].isspace():
                raise _UnusualSpacing
            piece = word if word[0] == "\n" else " " + word
        self[word] = ids = self._ids(piece)
        return ids

    def _mark(self, mark: str) -> bytes:
        """The ids of a run of punctuation; short ones are remembered."""
        if mark in self.marks:
            return self.marks[mark]
        ids = self._ids(mark)
        if len(mark) <= 3:
            self.marks[mark] = ids
        return ids

    def _ids(self, piece: str) -> bytes:
        """The ids of a short text. Plain words skip the slow general splitting."""
        if not _PLAIN.fullmatch(piece):
            return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        word = (piece.lower() if self.lowers else piece).encode().decode("latin-1").translate(self.symbols)
        return array("I", [token.id for token in self.tokenize(word)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if any(x in text for x in _SEPARATORS) or any(x in text for x in self.special):
            return self._ids(text)
        if not self.keeps_spaces:
            return b"".join(map(self.__getitem__, text.split()))
        first, *others = text.replace("\n", " \n").split(" ")
        try:
            if first[-1:].isspace() or not first and others:
                raise _UnusualSpacing
            return self._ids(first) + b"".join(map(self.__getitem__, others))
        except _UnusualSpacing:
            return self._ids(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it stays between batches and tasks."""
    return WordEncoder(path)
