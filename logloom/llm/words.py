"""Token ids of texts by a saved tokenizer, with the ids of words remembered.

A text is cut where the tokenizer never joins characters, and each piece is encoded once.  Plain words,
with or without punctuation behind them, go straight to the tokenizer's model, which
is several times as fast as encoding them like a text; all other pieces are encoded as the library does.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from logloom.llm.bpe import LOOSE_BLANK, Memory

#: A word of ASCII or Latin-1 letters and the punctuation behind it.  Apostrophes may begin a suffix of their own.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

#: Characters that Python takes for white space and tokenizers don't.
SEPARATORS = re.compile(r"[\x1c-\x1f]")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts without special tokens; their strings in a text are ordinary text."""

    def __init__(self, saved: str):
        self.saved, self.tokenizer = saved, Tokenizer.from_str(saved)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, byte_letters()
        steps, before = repr(self.tokenizer.normalizer), repr(self.tokenizer.pre_tokenizer)
        self.spaced = self.tokenizer.normalizer is None and before.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in before
        #: White space is dropped and case is folded before words are cut out.
        self.folded = "Lowercase" in steps and r"\s+" in steps and "Removed" in before and "ByteLevel" in before and "add_prefix_space=False" in before
        self.pieces, self.marks, self.later = Memory(self.encode_piece), Memory(self.encode_unit), Memory(self.encode_later)

    def __reduce__(self):
        return WordEncoder, (self.saved,)

    def encode_piece(self, piece: str) -> bytes:
        lines = piece.split("\n")
        if self.spaced and len(lines) > 1 and all(line and line == line.rstrip() and not line[0].isspace() for line in [lines[0].removeprefix(" "), *lines[1:]]):
            return self.pieces["\n"].join(map(self.pieces.__getitem__, lines))  # a single line end is always a token of its own
        plain = PLAIN.fullmatch(piece)
        if not plain:
            return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        word, marks = plain.groups()
        if marks:
            return self.pieces[word] + self.marks[marks]
        return self.encode_unit(word.lower() if self.folded else word)

    def encode_unit(self, unit: str) -> bytes:
        """The ids of characters that the tokenizer keeps together."""
        written = unit if unit.isascii() and unit[0] != " " else unit.encode().decode("latin-1").translate(self.letters)
        return self.encode_written(written)

    def encode_written(self, written: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def encode_later(self, piece: str) -> bytes:
        """The ids of a piece and of the blank before it, which is not in ``piece``."""
        if piece.isascii() and piece.isalpha():
            return self.encode_written(self.letters[32] + piece)
        plain = PLAIN.fullmatch(piece)
        if plain and plain[2] and piece[0] != " ":
            return self.later[plain[1]] + self.marks[plain[2]]
        first, *lines = piece.split("\n")
        if lines and all(line and line == line.strip() for line in [first, *lines]):
            return self.pieces["\n"].join([self.later[first], *map(self.pieces.__getitem__, lines)])
        return self.encode_piece(" " + piece)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as 32-bit integers."""
        if self.folded and not SEPARATORS.search(text):
            pieces = (text if "Σ" in text else text.lower()).split()  # Python lowers this letter by its place in the word
        elif self.spaced and not LOOSE_BLANK.search(text):
            first, *later = text.split(" ")  # such a tokenizer always cuts before a single blank
            return np.frombuffer(self.pieces[first] + b"".join(map(self.later.__getitem__, later)), np.uint32)
        else:
            pieces = [text]
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.uint32)
