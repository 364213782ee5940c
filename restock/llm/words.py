"""The two word definitions of the text operators, over UTF-8 bytes.

Bytes split and fold case for ASCII only, which is just what both definitions
ask, and do so many times faster than a pattern over characters.
"""

from __future__ import annotations

# A-Z become a-z; digits, a-z and every byte of a non-ASCII character stay; all else separates.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased runs between ASCII white space, punctuation included."""
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()
