"""Token ids of whole texts by a public tokenizer file, word by word.

Encoding each distinct word once is several times faster than encoding every
text. It gives the same ids because both kinds of tokenizer file split texts
at white space before they merge anything. Ids come as little-endian unsigned
32-bit integers in one byte string per text.
"""

from __future__ import annotations

import json
import os
import re
import struct

REMEMBERED_BYTES = 280 << 20  # of pieces and their ids, with what Python needs to hold them
ENTRY_BYTES = 170
LONGEST = 200  # characters of a piece worth remembering
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"  # as the tokenizers see white space
_WIDE_GAP = re.compile(r"\s\s")
# Of a wide gap, the last white-space character belongs to the word after it.
_GAPS_AND_WORDS = re.compile(f"{_SPACE}+(?={_SPACE}{_OTHER})|{_SPACE}?{_OTHER}+|{_SPACE}+")
# A word of Latin letters, perhaps with marks after it: both tokenizer kinds cut between the two.
_MARKED_WORD = re.compile(r"([ \t\n\r]?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)\Z")
_PACKED = [struct.Struct(f"<{n}I").pack for n in range(32)]
# Byte-level files spell printable bytes as themselves and the others, in order, from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELLING = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(0x100 + i) for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Encodes texts with a file of the tokenizers library, without special tokens.

    Files whose normalizer folds white space drop it altogether, so words are
    encoded alone. In byte-level files a space belongs to the word after it
    and a line break is a token; the rest of a wider gap is a piece of its own.
    As a dictionary, it holds the ids of the pieces seen so far, up to a number
    of bytes; long pieces are encoded each time.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            normalizer = json.dumps(json.load(f)["normalizer"])
        self.drops_space, self.lower_case = normalizer != "null", '"Lowercase"' in normalizer
        self.parts: dict[str, bytes] = {}
        self.held = [0, 0]

    def encode(self, text: bytes) -> bytes:
        for i, seen in enumerate((self, self.parts)):  # apart, so that one helps to fill the other again
            if self.held[i] > REMEMBERED_BYTES // 2:
                seen.clear()
                self.held[i] = 0
        return b"".join(map(self.__getitem__, text.split() if self.drops_space else _pieces(text.decode())))

    def __missing__(self, piece) -> bytes:
        text = piece.decode() if self.drops_space else _spelled(piece)
        marked = _MARKED_WORD.match(text)
        if not marked:
            ids = self._part(text, False)
        elif marked[2]:
            ids = self._part(marked[1], True) + self._part(marked[2], False)
        else:
            ids = self._part(text, True)
        if len(text) <= LONGEST:
            self[piece] = ids
            self.held[0] += ENTRY_BYTES + len(text) + len(ids)
        return ids

    def _part(self, text: str, is_word: bool) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            if is_word and text[0] not in "\t\n\r":
                # Such a word is not split further, so the merges can start at once.
                word = text.lower() if self.lower_case else text
                spelled = (word.replace(" ", _SPELLING[0x20]) if word.isascii()
                           else word.encode().decode("latin-1").translate(_SPELLING))
                found = [t.id for t in self.model.tokenize(spelled)]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = _PACKED[len(found)](*found) if len(found) < len(_PACKED) else struct.pack(f"<{len(found)}I", *found)
            if len(text) <= LONGEST:
                self.parts[text] = ids
                self.held[1] += ENTRY_BYTES + len(text) + len(ids)
        return ids


def _pieces(text: str) -> list:
    """Words that follow a space; with its line break one that follows that; others, and gaps, as tuples."""
    if _WIDE_GAP.search(text):
        found = _GAPS_AND_WORDS.findall(text)
        return [p[1:] if p[0] == " " and not p[1:2].isspace() and len(p) > 1 else (p,) for p in found]
    first, *rest = text.replace("\n", " \n").split(" ")
    return [(first,), *rest]


def _spelled(piece) -> str:
    return piece[0] if isinstance(piece, tuple) else piece if piece[:1] == "\n" else " " + piece
