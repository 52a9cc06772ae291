"""Packing preserves every token ID, leaves no gaps, and records every document boundary."""

from itertools import groupby

import numpy as np
import pytest

from comeback.llm.tokens.memo import TOKEN_ID_DTYPE
from comeback.llm.tokens.packing import assemble_sequences, split_into_pieces
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows


def test_pieces_fill_sequences_and_reconstruct_documents(spark, tokenizer_path, ids_of):
    docs_df = make_documents_df(
        spark, make_edge_case_rows(), ["ids", "start", "part", "offset"]
    )
    pieces_df = split_into_pieces(docs_df, tokenizer_path, sequence_length=100)
    pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    restored = []
    global_offset = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 100)
        assert 0 < piece.length == len(piece.ids) // 4 <= 100 - piece.offset
        if piece.start == 0:
            restored.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (restored[-1][0], len(restored[-1][2]))
        restored[-1][2].extend(np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist())
        global_offset += piece.length
    assert_same_rows(
        restored,
        [(n, len(ids_of(t)) + 1, [*ids_of(t), 1]) for n, t in make_edge_case_rows()],
    )

    sequences = assemble_sequences(pieces_df, 100).orderBy("sequence_id").collect()
    pieces_by_sequence = (
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    )
    for sequence, group in zip(sequences, pieces_by_sequence, strict=True):
        assert sequence.ids[: 4 * sequence.n_tokens] == b"".join(
            piece.ids for piece in group
        )
        assert sequence.boundaries == [
            (p.offset, p.doc_id, p.start, p.length) for p in group
        ]


@pytest.mark.parametrize(
    ("n_docs", "last"), [(8, [1] * 8), (11, [1] * 3 + [7] * 5), (12, [1] * 4)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_path, n_docs, last
):
    pieces_df = split_into_pieces(
        make_documents_df(spark, [(1, "")] * n_docs), tokenizer_path, 8
    )
    last_sequence = max(assemble_sequences(pieces_df, 8, pad_id=7).collect())
    assert np.frombuffer(last_sequence.ids, TOKEN_ID_DTYPE).tolist() == last


def test_empty_input_produces_no_sequences(spark, tokenizer_path):
    assert assemble_sequences(
        split_into_pieces(make_documents_df(spark, []), tokenizer_path)
    ).isEmpty()
