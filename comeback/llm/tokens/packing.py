"""Pack documents into training sequences: concatenate all token ids and split at a fixed length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from comeback.llm.arrays import Batches, slice_batches
from comeback.llm.inputs import select_id_and_text, repartition_if_small
from comeback.llm.staging import materialize
from comeback.llm.tokens.encoding import broadcast_encoder, append_end_id
from comeback.llm.tokens.memo import TOKEN_ID_DTYPE
from comeback.llm.tokens.offsets import with_global_start

SEQUENCE_LENGTH = 2048

_ENCODED_SCHEMA = (
    "doc_id BIGINT, part BIGINT, local_start BIGINT, n_ids BIGINT, ids BINARY"
)


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize and concatenate the documents, and return one piece per (document, sequence) pair.

    Each piece has `doc_id`, `start` (offset in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` (offset in the sequence) and `ids`. All sequences but the last are full.
    Documents keep the input's partition order, so no text or tokens are shuffled; sort or randomize
    the input for a different order. Texts are tokenized once and staged in the shared workspace.

    A null or empty text becomes just `end_id`, and a long text spans multiple sequences. Every row
    is packed, even with a null or duplicate id. Empty input gives empty output. Other columns are
    ignored.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one id")
    get_encoder = broadcast_encoder(docs_df.sparkSession, tokenizer_path)

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in slice_batches(batches, "text"):
            token_ids = append_end_id(get_encoder()(batch["text"]), end_id)
            columns = {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), TaskContext.get().partitionId()),
                "local_start": token_offset + token_ids.offsets[:-1],
                "n_ids": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }
            token_offset += len(token_ids.values)
            yield pa.record_batch(columns)

    encoded_df = with_global_start(
        materialize(
            repartition_if_small(select_id_and_text(docs_df)).mapInArrow(
                encode_batches, _ENCODED_SCHEMA
            )
        )
    )
    id_width = TOKEN_ID_DTYPE.itemsize
    seq_len = sequence_length
    # Taking the length of `ids` here makes Spark fetch it once per document rather than per piece.
    last_offset_sql = f"global_start + octet_length(ids) DIV {id_width} - 1"
    sequence_ids_sql = f"explode(sequence(global_start DIV {seq_len}, ({last_offset_sql}) DIV {seq_len})) AS sequence_id"
    return encoded_df.selectExpr("*", sequence_ids_sql).selectExpr(
        "doc_id",
        f"greatest(sequence_id * {seq_len} - global_start, 0) AS start",
        f"least((sequence_id + 1) * {seq_len} - global_start, n_ids) - start AS length",
        "n_ids AS doc_tokens",
        "sequence_id",
        f"(global_start + start) % {seq_len} AS offset",
        f"substring(ids, {id_width} * start + 1, {id_width} * length) AS ids",
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 1
) -> DataFrame:
    """Concatenate pieces into sequences with `sequence_id`, `n_tokens`, `ids` and `boundaries`.

    Each boundary (`offset`, `doc_id`, `start`, `length`) lets a trainer mask attention across
    documents. `ids` is padded to `sequence_length` unless the token count is a power of two.
    """
    sorted_pieces_sql = (
        "array_sort(collect_list(struct(offset, doc_id, start, length, ids))) AS pieces"
    )
    boundary_sql = "struct(p.offset, p.doc_id, p.start, p.length)"
    concat_ids_sql = (
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
    )
    padded_size_sql = f"{TOKEN_ID_DTYPE.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {sequence_length})"
    return (
        pieces_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), expr(sorted_pieces_sql))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad({concat_ids_sql}, {padded_size_sql}, X'{np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()}') AS ids",
            f"transform(pieces, p -> {boundary_sql}) AS boundaries",
        )
    )
