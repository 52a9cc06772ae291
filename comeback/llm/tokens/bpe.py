"""Encode and decode a corpus with a byte-level BPE tokenizer file."""

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from comeback.llm.arrays import Batches, RaggedArray, slice_batches
from comeback.llm.inputs import select_id_and_text, repartition_if_small
from comeback.llm.tokens.encoding import Encoder, cache_per_worker, build_cached_encoder
from comeback.llm.tokens.memo import TOKEN_ID_DTYPE
from comeback.llm.tokens.speculation import SpeculativeEncoder
from comeback.llm.tokens.vocabulary import Vocabulary

_ENCODED_SCHEMA = "doc_id BIGINT, ids BINARY"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text STRING"


class BytePairCodec:
    """A BPE codec, backed by `SpeculativeEncoder`, whose output matches the `tokenizers` library.

    Encoding and decoding are row-wise and need no shuffle. Null and duplicate document ids pass
    through, texts may be any length, empty input gives empty output, and other columns are ignored.
    """

    def __init__(self, tokenizer_path: str):
        self._file_content = Path(tokenizer_path).read_text("utf-8")
        vocabulary = Vocabulary.of(json.loads(self._file_content))
        self._token_bytes = pa.array([*vocabulary.token_bytes, b""], pa.binary())

    def encode(self, docs_df: DataFrame, and_decode: bool = False) -> DataFrame:
        """Tokenize `text` and return `doc_id` and `ids`, without adding special tokens.

        A null text has no tokens. With `and_decode`, also apply `decode` in the same pass.
        """
        get_encoder = cache_per_worker(
            docs_df.sparkSession, partial(_build_encoder, self._file_content)
        )
        token_bytes = self._token_bytes

        def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": get_encoder()(batch["text"])}
                )

        texts_df = repartition_if_small(select_id_and_text(docs_df))
        if and_decode:
            return texts_df.mapInArrow(
                lambda batches: _decode_batches(token_bytes, encode_batches(batches)),
                _DECODED_SCHEMA,
            )
        return texts_df.mapInArrow(encode_batches, _ENCODED_SCHEMA)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `ids` and the decoded `text`, including special tokens.

        Null `ids` decode to an empty string, unknown token ids are skipped, and invalid UTF-8 is
        replaced with U+FFFD.
        """
        ids_df = encoded_df.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "ids")
        return ids_df.mapInArrow(
            partial(_decode_batches, self._token_bytes), _DECODED_SCHEMA
        )


def _build_encoder(file_content: str) -> Encoder:
    tokenizer_config = json.loads(file_content)
    return build_cached_encoder(
        tokenizer_config, SpeculativeEncoder(Vocabulary.of(tokenizer_config))
    )


def _decode_batches(
    token_bytes: pa.Array, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        token_ids = RaggedArray.of_binary(batch["ids"], TOKEN_ID_DTYPE)
        tokens = token_bytes.take(np.minimum(token_ids.values, len(token_bytes) - 1))
        data, token_offsets = RaggedArray.of_binary(tokens)
        texts = RaggedArray(data, token_offsets[token_ids.offsets]).to_binary()
        yield batch.append_column("text", _decode_utf8(texts))


def _decode_utf8(texts: pa.Array) -> pa.Array:
    try:
        return pc.cast(texts, pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
