"""Convert texts to arrays of 64-bit word hashes.

A word is a lowercased run of letters, marks and digits. In scripts written without spaces, each
character is treated as a word.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from crewlens.llm.workers import MIB, lengths_to_offsets, to_python_strings

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Inclusive code point range of the kana and Han blocks.
CJK_RANGE = (0x3040, 0x9FFF)

# Small enough that the arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = MIB // 4
WHITESPACE_PATTERN = re.compile(r"\s")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values. Only 0 maps to 0."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order, and the offsets that delimit each text's hashes."""
    strings = to_python_strings(texts)
    hashes, starts = zip(*_hash_in_chunks(" ".join([*strings, ""])), strict=True)
    text_starts = lengths_to_offsets([len(text) + 1 for text in strings])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def window_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash each sliding window of `len(mask)` words, using only positions where `mask` is 1."""
    hashes = np.zeros(max(len(words) - len(mask) + 1, 0), np.uint64)
    multipliers = (
        mix64(np.arange(len(mask), dtype=np.uint64) * GOLDEN_GAMMA + int(mask, 2)) | 1
    )
    for offset, bit in enumerate(mask):
        if bit == "1":
            hashes += words[offset : offset + len(hashes)] * multipliers[offset]
    return hashes


def _hash_in_chunks(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word hashes and start offsets, splitting long text at whitespace to limit memory."""
    chunk_start = 0
    while chunk_start < len(text):
        space_match = WHITESPACE_PATTERN.search(text, chunk_start + MIB)
        chunk_end = space_match.end() if space_match else len(text)
        hashes, starts = _hash_words(code_points(text[chunk_start:chunk_end]))
        yield hashes, starts + chunk_start
        chunk_start = chunk_end


def _hash_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    char_hashes = _character_hash_table()[codes]
    is_word_start = char_hashes != 0
    is_non_cjk_word_char = is_word_start & (
        (codes < CJK_RANGE[0]) | (codes > CJK_RANGE[1])
    )
    is_word_start[1:] &= ~(is_non_cjk_word_char[1:] & is_non_cjk_word_char[:-1])
    starts = np.flatnonzero(is_word_start)
    # Polynomial hash, divided by the power at the word's start to make it position-independent.
    char_hashes *= np.cumprod(np.full(len(codes), GOLDEN_GAMMA, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(codes), pow(GOLDEN_GAMMA, -1, 2**64), np.uint64)
    )
    return mix64(np.add.reduceat(char_hashes, starts) * inverse_powers[starts]), starts


@cache
def _character_hash_table() -> np.ndarray:
    """Build a table of case-insensitive hashes by code point, with 0 for word separators."""
    characters = map(chr, range(sys.maxunicode + 1))
    lower_codes = (
        ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LMN") for c in characters
    )
    return mix64(np.fromiter(lower_codes, np.uint64))
