"""Words of UTF-8 text, lower-casing A-Z only."""

from __future__ import annotations

_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
#: Maps A-Z to a-z and every other ASCII character that is no letter or digit to a space.
_WORD_BYTES = bytes(b if b in _KEPT else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return text.lower().split()
