"""Hashed word features of a text."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
from pandas.util import hash_array

# Runs of letters and digits (beyond ASCII too), and runs of punctuation.
_PARTS = re.compile(rb"[0-9a-z_\x80-\xff]+|[^0-9a-z_\x80-\xff\s]+").findall
REPEAT = np.uint32(crc32(b" again"))


def word_hashes(text: str | None) -> np.ndarray:
    """32-bit hashes of a text's words and punctuation runs, in order; A-Z count as a-z."""
    parts = _PARTS((text or "").encode().lower())
    return np.fromiter(map(crc32, parts), np.uint32, len(parts))


def word_keys(text: str | None) -> np.ndarray:
    """64-bit hashes of the same words, for tables in which no two words may share an entry."""
    return hash_array(np.array(_PARTS((text or "").encode().lower()), object), categorize=False)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before it."""
    return (words[:-1] * np.uint32(0x9E3779B1)) ^ (words[1:] * np.uint32(0x85EBCA77))


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Places in a table of ``2 ** bits`` entries."""
    return (hashes * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - bits)
