"""Encode text with a `tokenizers` file, caching the token ids of distinct pre-tokens.

Subword tokenizers never merge across pre-tokens, and pre-tokens repeat heavily in a corpus. Texts
are therefore split with vectorized operations, and each worker encodes only its cache misses.
"""

import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from crewlens.llm.id_cache import IdCache, IdLists
from crewlens.llm.workers import MIB, lengths_to_offsets, to_python_strings, utf8_bytes

SLICE_BYTES = 2 * MIB
MAX_FILE_BYTES = 64 * MIB
CACHED_PRETOKENS = 2**20

# End of the Latin, Greek and Cyrillic range, whose letters never combine with adjacent ones.
ALPHABETS_END = 0x530

# Punctuation that ends a word. Excludes apostrophes and special-token brackets, which might not.
PUNCTUATION = ',.;:!?"#$%&()*+-/='

# Sample text used to detect tokenizers that use context across whitespace or punctuation.
PROBE_TEXT = (
    "It's 3.14, e.g. a.com;b:\n\nThe  end.\n\tx\u00a0 \u00e9!? 1,000\r\n \u4e2d\u6587. a.\nThe\n\u00e9 "
    + "".join(f"in{punct}the a{punct} " for punct in PUNCTUATION)
)


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


IS_SPACE = _byte_mask(b" \t\n\r")
IS_PUNCTUATION = _byte_mask(PUNCTUATION.encode())
IS_SENTENCE_END = _byte_mask(b".!?")
IS_LETTER = _byte_mask(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
# UTF-8 lead bytes of letters in the alphabets above. No whitespace character starts with one.
MAY_START_WORD = IS_LETTER | _byte_mask(bytes(range(0xC3, 0xD5)))
# Second-to-last UTF-8 bytes of non-ASCII whitespace characters.
MAY_BE_WIDE_SPACE = _byte_mask(b"\x80\x81\x9a\xa0\xc2")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, raising `ValueError` if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


@dataclass(frozen=True)
class PreTokens:
    """Texts split at unambiguous pre-token boundaries.

    Splits occur before whitespace, between a word and punctuation, and between a single line feed
    and a word. Rarer boundaries are left to the tokenizer, so a part may span a few pre-tokens.
    """

    data: np.ndarray
    cuts: np.ndarray
    text_bounds: np.ndarray
    distinct: pa.Array
    index: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split: bool = True) -> "PreTokens":
        data, bounds = utf8_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if split:
            candidates = np.flatnonzero(data[1:] <= ord("?")) + 1
            byte = data[candidates]
            prev_byte = data[candidates - 1]
            after_space = (prev_byte <= 0x20) | (
                (prev_byte >= 0x80) & MAY_BE_WIDE_SPACE[data[candidates - 2]]
            )
            is_split[candidates] = (IS_SPACE[byte] & ~after_space) | (
                IS_PUNCTUATION[byte] & IS_LETTER[prev_byte]
            )
            line_starts = candidates[is_split[candidates] & (byte == ord("\n"))] + 1
            is_split[line_starts] = MAY_START_WORD[data.take(line_starts, mode="clip")]
        is_split[bounds] = True
        offsets = np.flatnonzero(is_split)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        encoded = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *buffers
        ).dictionary_encode()
        text_bounds = np.searchsorted(offsets, bounds)
        return cls(
            data, offsets, text_bounds, encoded.dictionary, encoded.indices.to_numpy()
        )

    def sentence_starts(self) -> np.ndarray:
        """Return indices of pre-tokens starting with a line break, or whitespace after `[.!?]`."""
        byte = self.data[self.cuts[1:-1]]
        prev_byte = self.data[self.cuts[1:-1] - 1]
        is_line_break = (byte == ord("\n")) | (byte == ord("\r"))
        return (
            np.flatnonzero(
                is_line_break | (IS_SPACE[byte] & IS_SENTENCE_END[prev_byte])
            )
            + 1
        )


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated token ids of a batch of documents, with document and sentence offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_starts: np.ndarray


class Encoder:
    """Tokenizer wrapper with a bounded cache that produces the same ids as encoding full texts.

    Broadcast it so that each Python worker reuses one instance, and its cache, across tasks.
    No special tokens are added, and nothing is truncated or padded.
    """

    def __init__(self, path: str):
        self._definition = read_vocabulary(path)

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Default to single-threaded tokenization because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> IdCache:
        return IdCache(CACHED_PRETOKENS, max(self.tokenizer.get_vocab().values()))

    @cached_property
    def respects_cuts(self) -> bool:
        """Whether pre-splitting preserves the token ids. If not, texts are encoded unsplit."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        probe_text = PROBE_TEXT + "".join(
            f"a  {token.content} b" for token in added_tokens
        )
        pretokens = PreTokens.of(pa.array([probe_text]))
        split_encoding = self._encode(
            to_python_strings(pretokens.distinct.take(pretokens.index))
        )
        return np.array_equal(split_encoding.ids, self._encode([probe_text]).ids)

    @cached_property
    def _plain_words(self) -> tuple[re.Pattern, dict[int, str]]:
        """A regex for letter-only words and a translation table to the subword model's input.

        Normalization and pre-tokenization cost three times as much as the model, and for these
        words they only remap characters. The mapping is derived by preprocessing each letter
        inside a sample word.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()

        def preprocess(word: str) -> str:
            normalized = normalizer.normalize_str(word) if normalizer else word
            pretokens = pre_tokenizer.pre_tokenize_str(normalized)
            return pretokens[0][0] if len(pretokens) == 1 else ""

        char_map = {}
        if pre_tokenizer and not any(
            token.content.strip().isalpha() for token in added_tokens
        ):
            prefix = preprocess(" a")
            for letter in filter(str.isalpha, map(chr, range(ALPHABETS_END))):
                if (word := preprocess(f" a{letter}a")).startswith(
                    prefix
                ) and word.endswith("a"):
                    char_map[letter] = word[len(prefix) : -1]
        if not char_map or not prefix.endswith("a"):
            return re.compile("(?!)"), {}
        space_pattern = " ?" if preprocess("a") == "a" else " "
        pattern = re.compile(f"{space_pattern}[{''.join(char_map)}]+")
        return pattern, str.maketrans(char_map | {" ": prefix[:-1]})

    def pretokens(self, texts: pa.Array) -> PreTokens:
        return PreTokens.of(texts, self.respects_cuts)

    def lookup(self, pretokens: pa.Array) -> IdLists:
        """Return the token ids of distinct pre-tokens, encoding only cache misses."""
        is_hit, cached = self._cache.get(pretokens)
        misses = pretokens.filter(~is_hit)
        encoded = self._encode(to_python_strings(misses))
        self._cache.put(misses, encoded)
        return cached.interleaved(encoded, is_hit)

    def encode(self, texts: pa.Array, end_id: int) -> EncodedBatch:
        """Encode each text and append `end_id` to its token ids."""
        pretokens = self.pretokens(texts)
        pretoken_ids, lengths = self.lookup(pretokens.distinct)
        token_counts = lengths[pretokens.index]
        starts = lengths_to_offsets(token_counts)
        shifts = lengths_to_offsets(lengths)[pretokens.index] - starts[:-1]
        ids = pretoken_ids[np.repeat(shifts, token_counts) + np.arange(starts[-1])]
        bounds = starts[pretokens.text_bounds]
        sentence_starts = starts[pretokens.sentence_starts()]
        return EncodedBatch(
            np.insert(ids, bounds[1:], end_id),
            bounds + np.arange(len(bounds)),
            sentence_starts + np.searchsorted(bounds[1:], sentence_starts, "right"),
        )

    def _encode(self, strings: list[str]) -> IdLists:
        (pattern, char_map), tokenizer = self._plain_words, self.tokenizer
        is_plain = np.fromiter(map(bool, map(pattern.fullmatch, strings)), bool)
        translated = [
            word.translate(char_map) for word in compress(strings, is_plain.tolist())
        ]
        tokens = list(map(tokenizer.model.tokenize, translated))
        fallback_ids = [
            tokenizer.encode(string, add_special_tokens=False).ids
            for string in compress(strings, (~is_plain).tolist())
        ]
        plain_ids = _to_id_lists(
            tokens, map(attrgetter("id"), chain.from_iterable(tokens))
        )
        return plain_ids.interleaved(
            _to_id_lists(fallback_ids, chain.from_iterable(fallback_ids)), is_plain
        )


def _to_id_lists(token_lists: list[list], ids: Iterable[int]) -> IdLists:
    return IdLists(
        np.fromiter(ids, np.uint32), np.fromiter(map(len, token_lists), np.int64)
    )
