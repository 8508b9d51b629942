"""Cut texts into the pre-tokens of byte-level BPE tokenizers."""

from __future__ import annotations

import re

import regex

#: The split pattern of the byte-level vocabularies: contractions, words, numbers and
#: other signs, each with one leading space, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for texts of ASCII characters only, where the standard library's engine is three times as fast.
ASCII_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""

_any = regex.compile(PATTERN)
_ascii = re.compile(ASCII_PATTERN)


def split(text: str) -> list[str]:
    """The pre-tokens of a text, in order; joined they give the text back."""
    return _ascii.findall(text) if text.isascii() else _any.findall(text)


def byte_letters() -> dict[int, int]:
    """A printable character for every byte, as ``str.translate`` wants it.

    Bytes that print as themselves in Latin-1 stay; the others take the
    characters from U+0100 on, in order. Byte-level vocabularies spell their
    pieces this way.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}
