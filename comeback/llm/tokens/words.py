"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

A word is a run of letters, digits, other visible characters or whitespace. A single space attaches
to the following word, and English contractions are separate words. Whole batches are split with
vectorized operations, which is many times faster than matching the tokenizer's regex.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from comeback.llm.arrays import RaggedArray

# Contraction suffixes (after the apostrophe) in the byte-level pre-tokenizer regex.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _DIGIT, _OTHER, _SPACE, _UNSEEN = range(5)

# Byte-level vocabularies map visible bytes to themselves and the rest to code points from 256 up.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


def to_byte_level_strings(words: RaggedArray) -> list[str]:
    """Convert words to their byte-level vocabulary representation, one character per byte."""
    data, offsets = words
    characters = BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
    return [characters[begin:end] for begin, end in pairwise(offsets.tolist())]


def added_tokens(tokenizer_config: dict) -> dict[str, int]:
    """Return the added tokens of a parsed tokenizer file as a mapping from content to id."""
    return {token["content"]: token["id"] for token in tokenizer_config["added_tokens"]}


def is_plain_bpe(tokenizer_config: dict) -> bool:
    """Check that a tokenizer pre-tokenizes like `WordSplitter` and then only applies BPE merges."""
    model = tokenizer_config["model"]
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in tokenizer_config["added_tokens"]
            for flag in unsupported_flags
        )
    )


class WordSplitter:
    """Splits texts into words. An added token is always a separate word."""

    def __init__(self, added_tokens: Collection[str]):
        longest_first = sorted(
            (token.encode() for token in added_tokens), key=len, reverse=True
        )
        self._added = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if added_tokens
            else None
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._ascii_kinds = bytes(
            _classify_character(chr(byte)) if byte < 128 else 0 for byte in range(256)
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words as one binary array, along with each text's offsets into it."""
        data, text_offsets = RaggedArray.of_binary(texts)
        raw = data.tobytes()
        added_spans = self._added_spans(raw, text_offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        for begin, end in added_spans:
            is_boundary[[begin, end]] = True

        char_classes = self._byte_kinds(raw, data)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_trailing_whitespace(
            is_word_start, data, char_classes == _SPACE, is_boundary
        )
        _split_contractions(is_word_start, data, is_boundary)
        for begin, end in added_spans:
            is_word_start[begin + 1 : end] = False

        word_offsets = np.flatnonzero(is_word_start)
        return RaggedArray(data, word_offsets).to_binary(), np.searchsorted(
            word_offsets, text_offsets
        )

    def _added_spans(
        self, raw: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if self._added is None:
            return []
        text_spans = pairwise(text_offsets.tolist())
        return [
            match.span()
            for span in text_spans
            for match in self._added.finditer(raw, *span)
        ]

    def _byte_kinds(self, raw: bytes, data: np.ndarray) -> np.ndarray:
        """Label each byte with the class of the character it belongs to."""
        char_classes = np.frombuffer(raw.translate(self._ascii_kinds), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        encoded = data[non_ascii]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNSEEN]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(encoded >= 0xC0) - 1
        ]
        return char_classes


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _split_trailing_whitespace(
    is_word_start: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; if it is a space, attach it to the word."""
    is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_prefix_space = is_run_end & (data[:-1] == ord(" "))
    is_word_start[1:-1] &= ~is_prefix_space
    is_word_start[:-2] |= is_prefix_space
    split_positions = np.flatnonzero(is_run_end ^ is_prefix_space)
    while (is_continuation_byte := data[split_positions] & 0xC0 == 0x80).any():
        split_positions -= is_continuation_byte
    is_word_start[split_positions] = True


def _split_contractions(
    is_word_start: np.ndarray, data: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
