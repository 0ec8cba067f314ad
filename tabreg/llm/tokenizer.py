"""Token ids of whole texts with a word-level BPE tokenizer, encoding each distinct word once."""

from __future__ import annotations

import os
import unicodedata

import numpy as np
from tokenizers import Tokenizer

from tabreg.functions.shipping import ship_by_value
from tabreg.llm.words import WordTable

#: Marks that the tokenizer keeps apart from the letters before them.
MARKS = b".,;:!?%$&*#|"


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's JSON, read where the job starts; tasks get its text, not its path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> str:
    """The character that byte-level BPE writes for each byte: itself if printable, else 256 on."""
    spare = iter(range(256, 512))
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return "".join(chr(b) if b in printable else chr(next(spare)) for b in range(256))


class WordEncoder:
    """Encodes texts word by word, with the ids that the tokenizer gives the whole text.

    Holds for tokenizers that drop white space, lower-case, and split letters from marks
    before the byte-level BPE: then no token spans two words. A word of letters, with or
    without marks behind it, goes straight to the BPE model; any other word takes the
    tokenizer's full path.
    """

    def __init__(self, json_text: str):
        self.full = Tokenizer.from_str(json_text)
        self.model = self.full.model
        self.letters = byte_letters()
        self.pieces = WordTable(self.encode_piece)
        self.words = WordTable(self.encode_word)

    def encode_piece(self, piece: bytes) -> bytes:
        mapped = piece.decode() if piece.isalpha() else piece.decode("latin-1").translate(self.letters)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(mapped)])

    def encode_word(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters only
            return self.encode_piece(word) if word.islower() else self.words[word.lower()]
        core = word.rstrip(MARKS)
        if core.isalpha():
            return self.words[core.lower()] + self.pieces[word[len(core):]]
        text = core.decode("utf-8")
        if text.isalpha() and (text.isascii() or unicodedata.is_normalized("NFC", text)):
            lower = "".join(map(str.lower, text)).encode()
            marks = word[len(core):]
            return self.pieces[lower] + (self.pieces[marks] if marks else b"")
        ids = self.full.encode(word.decode("utf-8"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        return b"".join(map(self.words.__getitem__, text.split()))


ship_by_value(__name__)
