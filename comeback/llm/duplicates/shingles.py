"""Convert texts to sets of word shingles.

Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
than the shingle width produces a single shingle of all its words. A text with no words has none.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from comeback.llm.arrays import RaggedArray


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes that are stable across tasks."""
    word_ids, vocabulary = _encode_words(texts, width)
    vocab_words = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, [*vocab_words, b""]), np.uint64)[
        word_ids.values
    ]
    shingles = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles += word_hashes[offset : offset + len(shingles)]
        mix_hashes(shingles)
    return _to_shingle_sets(shingles, word_ids.offsets, width)


def encode_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as collision-free ids, comparable only within this call."""
    word_ids, _ = _encode_words(texts, width)
    shingles = word_ids.values[: max(len(word_ids.values) - width + 1, 0)].astype(
        np.int64
    )
    for offset in range(1, width):
        shingles, _ = pd.factorize(
            shingles << 32 | word_ids.values[offset : offset + len(shingles)]
        )
    return _to_shingle_sets(shingles, word_ids.offsets, width)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers in place."""
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 32
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values


def _encode_words(texts: pa.Array, width: int) -> tuple[RaggedArray, pa.Array]:
    """Tokenize and dictionary-encode texts, padding short ones with the id `len(vocabulary)`."""
    normalized = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalized, ""), None, normalized)
    )
    encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    pad_positions = np.repeat(np.cumsum(lengths), pad_lengths)
    word_ids = np.insert(
        encoded.indices.to_numpy(), pad_positions, len(encoded.dictionary)
    )
    return RaggedArray.of_lengths(word_ids, lengths + pad_lengths), encoded.dictionary


def _to_shingle_sets(
    shingles: np.ndarray, word_offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    shingle_sets = []
    for start, end in zip(
        word_offsets[:-1].tolist(), word_offsets[1:].tolist(), strict=True
    ):
        ordered = np.sort(shingles[start : max(end - width + 1, start)])
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets
