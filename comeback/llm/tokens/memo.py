"""Cache token ids per word, since most words recur many times in a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from comeback.llm.arrays import RaggedArray, to_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")

# Maps a binary column of UTF-8 words to the token ids of each word.
WordEncoder = Callable[[pa.Array], RaggedArray]

_SLOT_BITS = 22
_KEY_BYTES = 16
# Padding that extends a word to the key width, indexed by word length. 0xFF never occurs in UTF-8.
_KEY_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    "<u8"
)


class WordCache:
    """A direct-mapped cache around a word encoder, with vectorized lookups over a whole batch.

    The key is the word itself, so there are no false hits. Long words are not cached, and the cache
    is cleared once its token ids exceed `max_bytes`. This bounds memory without affecting results.
    """

    def __init__(self, encode_words: WordEncoder, max_bytes: int = 32 * 2**20):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._entry_in_slot = np.zeros(2**_SLOT_BITS, np.int32)
        # Entry 0 is the empty word, a sentinel that all unused slots point to.
        self._keys = _KEY_PADDING[:1]
        self._offsets = np.zeros(2, np.int32)
        self._n_entries = 1
        self._ids = np.zeros(0, np.uint8)

    def __call__(self, words: pa.Array) -> RaggedArray:
        if self._offsets[self._n_entries] > self._max_bytes:
            self._entry_in_slot[:], self._n_entries = 0, 1
        keys, is_cacheable = _keys(RaggedArray.of_binary(words))
        slots = _slots(keys)
        entries = self._entry_in_slot.take(slots)
        key_mismatch = self._keys.take(entries, axis=0) != keys
        misses = np.flatnonzero(key_mismatch[:, 0] | key_mismatch[:, 1])
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            entries[misses] = self._n_entries + new_words.indices.to_numpy()
            self._append(self._encode_words(new_words.dictionary))
            to_cache = misses[is_cacheable[misses]]
            self._keys[entries[to_cache]], self._entry_in_slot[slots[to_cache]] = (
                keys[to_cache],
                entries[to_cache],
            )
        cached_ids = to_binary_array(self._ids, self._offsets[: self._n_entries + 1])
        return RaggedArray.of_binary(cached_ids.take(entries), TOKEN_ID_DTYPE)

    def _append(self, token_ids: RaggedArray) -> None:
        first_entry = self._n_entries
        used_bytes = self._offsets[self._n_entries]
        self._n_entries += len(token_ids.offsets) - 1
        self._keys = _ensure_capacity(self._keys, self._n_entries)
        self._offsets = _ensure_capacity(self._offsets, self._n_entries + 1)
        self._ids = _ensure_capacity(self._ids, used_bytes + token_ids.values.nbytes)
        self._offsets[first_entry : self._n_entries + 1] = (
            used_bytes + token_ids.offsets * TOKEN_ID_DTYPE.itemsize
        )
        self._ids[used_bytes : used_bytes + token_ids.values.nbytes] = (
            token_ids.values.view(np.uint8)
        )


def _keys(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's padded prefix as two uint64s, and whether the word is shorter than a key."""
    padded = np.concatenate([words.values, np.zeros(_KEY_BYTES, np.uint8)])
    sliding_windows = np.ndarray(
        len(words.values) + 1, f"V{_KEY_BYTES}", padded, strides=1
    )
    lengths = np.minimum(words.lengths, _KEY_BYTES)
    keys = sliding_windows[words.offsets[:-1]].view("<u8").reshape(-1, 2)
    keys |= _KEY_PADDING.take(lengths, axis=0)
    return keys, lengths < _KEY_BYTES


def _slots(keys: np.ndarray) -> np.ndarray:
    hashes = keys[:, 0] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 32
    hashes += keys[:, 1]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _ensure_capacity(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    resized = np.empty((2 * size, *values.shape[1:]), values.dtype)
    resized[: len(values)] = values
    return resized
