"""Turning a column of texts into token ids.

Ids travel between operators as binary values of little-endian unsigned 32-bit integers. Spark
moves those as one piece, `crc32` and `sha2` apply to them, and `numpy.frombuffer` reads them.
"""

import json
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from comeback.llm.arrays import RaggedArray
from comeback.llm.tokens.memo import TOKEN_ID_DTYPE, WordEncoder, WordCache
from comeback.llm.tokens.words import (
    WordSplitter,
    added_tokens,
    is_plain_bpe,
    to_byte_level_strings,
)

# From a column of texts to a column of ids.
Encoder = Callable[[pa.Array], pa.Array]

# This byte never occurs in UTF-8, so no merge that was learnt from text involves it.
_SEPARATOR = 0xFF
_WORDS_PER_CALL = 10


def build_cached_encoder(definition: dict, encode_words: WordEncoder) -> Encoder:
    """An encoder of whole texts that hands a word to `encode_words` only when it is new."""
    splitter = WordSplitter(added_tokens(definition))
    memo = WordCache(encode_words)

    def encode(texts: pa.Array) -> pa.Array:
        words, text_offsets = splitter.split(texts)
        ids = memo(words)
        return RaggedArray(ids.values, ids.offsets[text_offsets]).to_binary()

    return encode


def build_library_encoder(file_content: str) -> Encoder:
    """The ids that the tokenizers library gives, without special tokens, truncation or padding.

    Byte-level tokenizers work word by word, so the library sees each distinct word just once.
    """
    tokenizer = Tokenizer.from_str(file_content)
    definition = json.loads(file_content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(each.ids, TOKEN_ID_DTYPE).tobytes() for each in encodings],
            pa.binary(),
        )

    with_separator = (
        token for token in definition["model"]["vocab"] if chr(_SEPARATOR) in token
    )
    if is_plain_bpe(definition) and list(with_separator) == [chr(_SEPARATOR)]:
        return build_cached_encoder(
            definition, _build_model_encoder(tokenizer, definition)
        )
    return encode_texts


def cache_per_worker[T](spark: SparkSession, make: Callable[[], T]) -> Callable[[], T]:
    """Ship `make` once, and let each Python worker keep its result from task to task."""
    shipped = spark.sparkContext.broadcast({"make": cloudpickle.dumps(make)})

    def get() -> T:
        kept = shipped.value
        if "made" not in kept:
            kept["made"] = cloudpickle.loads(kept["make"])()
        return kept["made"]

    return get


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """The `library_encoder` of a tokenizer file, for tasks. Executors need no copy of the file."""
    return cache_per_worker(
        spark, partial(build_library_encoder, Path(tokenizer_path).read_text("utf-8"))
    )


def append_end_id(ids: pa.Array, end_id: int) -> RaggedArray:
    """The ids of each document, followed by the id that marks its end."""
    ended = pc.binary_join_element_wise(
        ids, np.array(end_id, TOKEN_ID_DTYPE).tobytes(), b""
    )
    return RaggedArray.of_binary(ended, TOKEN_ID_DTYPE)


def _build_model_encoder(tokenizer: Tokenizer, definition: dict) -> WordEncoder:
    """The library's BPE model. It gets a few words at a time, which a byte keeps apart."""
    tokenize = tokenizer.model.tokenize
    separator = definition["model"]["vocab"][chr(_SEPARATOR)]
    added = added_tokens(definition)
    added_words = pa.array(list(added), pa.binary())
    added_ids = pa.array(
        [np.array(token, TOKEN_ID_DTYPE).tobytes() for token in added.values()],
        pa.binary(),
    )

    def encode_words(words: pa.Array) -> RaggedArray:
        closed = pc.binary_join_element_wise(words, b"", bytes([_SEPARATOR]))
        data, offsets = RaggedArray.of_binary(closed)
        strings = to_byte_level_strings(
            RaggedArray(data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data)))
        )
        ids = np.array(
            [token.id for string in strings for token in tokenize(string)],
            TOKEN_ID_DTYPE,
        )
        lengths = np.diff(np.flatnonzero(ids == separator), prepend=-1) - 1
        merged = RaggedArray.of_lengths(ids[ids != separator], lengths).to_binary()
        special = added_ids.take(pc.index_in(words, added_words))
        return RaggedArray.of_binary(pc.coalesce(special, merged), TOKEN_ID_DTYPE)

    return encode_words
