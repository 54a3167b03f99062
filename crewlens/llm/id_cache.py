"""A fixed-size cache of encoded pre-tokens with vectorized lookups."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from crewlens.llm.words import GOLDEN_GAMMA, mix64
from crewlens.llm.workers import utf8_bytes

KEY_BYTES = 32
IDS_PER_SLOT = 16


class IdLists(NamedTuple):
    """A ragged array of token ids, stored as flattened ids and an id count per string."""

    ids: np.ndarray
    lengths: np.ndarray

    def interleaved(self, other: "IdLists", row_mask: np.ndarray) -> "IdLists":
        """Interleave lists, taking from `self` where `row_mask` is true and `other` elsewhere."""
        lengths = np.empty(len(row_mask), np.int64)
        lengths[row_mask], lengths[~row_mask] = self.lengths, other.lengths
        id_mask = np.repeat(row_mask, lengths)
        ids = np.empty(len(id_mask), np.uint32)
        ids[id_mask], ids[~id_mask] = self.ids, other.ids
        return IdLists(ids, lengths)


class IdCache:
    """A direct-mapped cache of token ids for pre-tokens under 32 bytes.

    A new entry evicts the previous one in its slot. Slots store the full pre-token, so hash
    collisions cannot cause false hits.
    """

    def __init__(self, slots: int, max_id: int):
        self._keys = np.zeros((slots, KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((slots, IDS_PER_SLOT), np.min_scalar_type(max_id))
        self._lengths = np.full(slots, -1, np.int8)

    def __len__(self) -> int:
        return np.count_nonzero(self._lengths >= 0)

    def get(self, pretokens: pa.Array) -> tuple[np.ndarray, IdLists]:
        """Return a mask of cache hits and the token ids for those hits."""
        keys, slots = compute_keys_and_slots(pretokens, KEY_BYTES, len(self._keys))
        lengths = self._lengths[slots]
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1) & (lengths >= 0)
        lengths = lengths[is_hit]
        ids = self._ids.take(slots[is_hit], axis=0)[_prefix_mask(lengths, IDS_PER_SLOT)]
        return is_hit, IdLists(ids, lengths)

    def put(self, pretokens: pa.Array, encoded: IdLists) -> None:
        """Cache the pre-tokens whose bytes and token ids fit in a slot."""
        keys, slots = compute_keys_and_slots(pretokens, KEY_BYTES, len(self._keys))
        key_fits = keys.view(np.uint8)[:, -1] < KEY_BYTES
        cacheable_idx = np.flatnonzero(key_fits & (encoded.lengths <= IDS_PER_SLOT))
        insert_mask = np.zeros(len(slots), bool)
        insert_mask[
            cacheable_idx[np.unique(slots[cacheable_idx], return_index=True)[1]]
        ] = True

        slots = slots[insert_mask]
        lengths = encoded.lengths[insert_mask]
        ids = np.zeros((len(slots), IDS_PER_SLOT), self._ids.dtype)
        ids[_prefix_mask(lengths, IDS_PER_SLOT)] = encoded.ids[
            np.repeat(insert_mask, encoded.lengths)
        ]
        self._keys[slots], self._ids[slots], self._lengths[slots] = (
            keys[insert_mask],
            ids,
            lengths,
        )


def compute_keys_and_slots(
    strings: pa.Array, width: int, slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each string into a `width`-byte key of 64-bit words and compute its hash table slot.

    The last byte of a key stores the string's length, capped at `width` for oversized strings.
    """
    data, offsets = utf8_bytes(strings)
    lengths = np.diff(offsets).clip(max=width)
    packed = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    packed *= _prefix_mask(lengths, width)
    packed[:, -1] = lengths
    keys = packed.view(np.uint64)
    hashes = np.zeros(len(lengths), np.uint64)
    for word in keys.T:
        hashes = mix64(hashes + word + GOLDEN_GAMMA)
    return keys, (hashes % slots).view(np.int64)


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask with `width` columns where the first `lengths[i]` entries of row i are true."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)
