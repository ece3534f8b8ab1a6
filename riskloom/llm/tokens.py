"""Token ids of whole texts from a byte-level BPE vocabulary file.

A byte-level BPE never merges across a space that a visible character follows,
so a text splits at those spaces into pieces that encode independently.  Each
worker encodes a piece once and keeps its packed ids.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

#: Parts of pieces whose ids a worker keeps.
PARTS_KEPT = 100_000

#: How byte-level BPE vocabularies split text before merging.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: A space that white space or the end follows; U+180E counts as white space in some engines.
_WIDE_SPACE = re.compile(r" (?=[\s᠎]|$)")
_SPLIT_SPACE = re.compile(r" (?=[^\s᠎])")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def spaced_pieces(text: str) -> list[str]:
    """Split before every space that a visible character follows; that space is dropped."""
    return text.split(" ") if not _WIDE_SPACE.search(text) else _SPLIT_SPACE.split(text)


def byte_symbols() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class PieceIds(dict):
    """Packed ids of pieces that follow a space, encoded on first use.

    Holds two generations of at most ``limit`` pieces, so memory is bounded and
    frequent pieces survive a turnover.
    """

    def __init__(self, encoder: "IdEncoder", limit: int):
        super().__init__()
        self.encoder, self.limit, self.older = encoder, limit, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ends = self.encoder.line_ends
            if piece[-1:] in ends and piece[:-1].isalpha():
                ids = self[piece[:-1]] + ends[piece[-1]]
            else:
                ids = self.encoder.encode_piece(" " + piece)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class IdEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids, special strings included."""

    def __init__(self, path: str, pieces_kept: int = 500_000):
        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        self.symbols = byte_symbols()
        self.space = chr(self.symbols[ord(" ")])
        self.special = {token.content: array("I", [number]).tobytes()
                        for number, token in tokenizer.get_added_tokens_decoder().items()}
        self.special_split = re.compile("|".join(
            f"({re.escape(s)})" for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.line_ends = {c: self._merge(c) for c in ".,"}
        # Punctuation, line ends and first words of lines come back in many different pieces.
        self.part = lru_cache(PARTS_KEPT)(self._merge)
        self.pieces = PieceIds(self, pieces_kept)

    def _merge(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            known = word.replace(" ", self.space)  # every other printable character stands for itself
        else:
            known = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.symbols)
        return array("I", [t.id for t in self.model.tokenize(known)]).tobytes()

    def encode_piece(self, piece: str) -> bytes:
        if piece[1:].isalpha() and piece[0] == " ":
            return self._merge(piece)
        return b"".join([self.part(word) for word in SPLIT.findall(piece)])

    def encode_alone(self, piece: str) -> bytes:
        """Ids of one piece or special string, without keeping them."""
        return self.special.get(piece) or self.encode_piece(piece)

    def _encode_plain(self, text: str) -> bytes:
        first, *rest = spaced_pieces(text)
        return self.encode_piece(first) + b"".join(map(self.pieces.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.special_split.search(text):
            return self._encode_plain(text)
        parts = [p for p in self.special_split.split(text) if p]
        return b"".join([self.special.get(p) or self._encode_plain(p) for p in parts])


_encoders: dict[str, IdEncoder] = {}


def encoder(path: str) -> IdEncoder:
    """The encoder of this Python worker for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = IdEncoder(path)
    return _encoders[path]
