"""Texts cut into the pieces that a BPE tokenizer merges one at a time.

Merges never cross from one piece (pre-token) to the next and pieces recur, so
a table of pieces already seen answers most of a text; only new ones go through
the merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from typing import Any

from tokenizers import Tokenizer

# Pieces remembered per Python worker in each of two generations, and the longest
# one remembered; beyond these, pieces are simply merged again.
REMEMBERED = 250_000
LONGEST = 64
# The published split pattern of byte-level BPE vocabularies, in the classes of
# the standard library: letters, digits and signs.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"

# Classes of published split patterns, written for the standard library.
STANDARD_CLASSES = {r"[^\s\p{L}\p{N}]": r"(?:[^\s\w]|_)", r"[\p{L}]": r"[^\W\d_]", r"[\p{N}]": r"\d"}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


_TO_CHARACTER = {b: c for c, b in byte_characters().items()}


def written_in_bytes(piece: str) -> str:
    """A piece with one printable character for each of its UTF-8 bytes."""
    return piece.encode().decode("latin-1").translate(_TO_CHARACTER)


class Splitter:
    """Cuts texts where the tokenizer's own pre-tokenizer does.

    The split pattern is run once over a whole text.  Regular expression
    libraries may disagree on the class of a character, so each character is
    compared with the pre-tokenizer when first met; a text with one that
    differs is cut by the pre-tokenizer itself.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str):
        self._exact, self._find = tokenizer.pre_tokenizer, re.compile(pattern).findall
        self._same: set[str] = set()
        self._different: set[str] = set()

    def _cut_exactly(self, text: str) -> list[str]:
        return [text[start:stop] for _, (start, stop) in self._exact.pre_tokenize_str(text)]

    def _compare(self, character: str) -> None:
        # A letter joins letters, a digit digits, a sign signs and a space nothing.
        probe = f"a{character}a 1{character}1 .{character}. {character}"
        same = self._find(probe) == self._cut_exactly(probe)
        (self._same if same else self._different).add(character)

    def cut(self, text: str) -> list[str]:
        met = set(text)
        for character in met - self._same - self._different:
            self._compare(character)
        return self._find(text) if met <= self._same else self._cut_exactly(text)


class PieceTable(dict):
    """Values of pieces, computed by ``merge`` when first met.

    ``merge`` takes a piece as :func:`written_in_bytes` gives it.  A full table
    becomes the older generation, from which pieces met again move to the new
    one, so frequent pieces are never forgotten.
    """

    def __init__(self, merge: Callable[[str], Any]):
        super().__init__()
        self._merge = merge
        self._older: dict[str, Any] = {}

    def __missing__(self, piece: str) -> Any:
        value = self._older.pop(piece, None)
        if value is None:
            value = self._merge(written_in_bytes(piece))
        if len(self) >= REMEMBERED:
            self._older = dict(self)
            self.clear()
        if len(piece) <= LONGEST:
            self[piece] = value
        return value


class TextTable:
    """Values of a text's pieces in order, special tokens included.

    Special tokens are found in the raw text before anything else and take
    their values from ``special``.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str, merge: Callable[[str], Any], special: dict[str, Any]):
        self._normalizer, self._splitter = tokenizer.normalizer, Splitter(tokenizer, pattern)
        self._pieces, self._special = PieceTable(merge), special
        self._find_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _plain(self, text: str) -> list:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return list(map(self._pieces.__getitem__, self._splitter.cut(text)))

    def values(self, text: str | None) -> list:
        """One value for each piece or special token; none for a null text."""
        if not text:
            return []
        if not self._find_special or not self._find_special.search(text):
            return self._plain(text)
        parts = self._find_special.split(text)
        # Special tokens stand at the odd places.
        return [x for i, part in enumerate(parts) for x in ([self._special[part]] if i % 2 else self._plain(part))]
