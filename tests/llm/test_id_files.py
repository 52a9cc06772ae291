"""Round-trip, compression and corruption tests for the range coder, blocks and token ID files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from comeback.llm.arrays import RaggedArray
from comeback.llm.tokens import blocks, range_coder
from comeback.llm.tokens.id_files import read_id_files, write_id_files
from comeback.llm.tokens.memo import TOKEN_ID_DTYPE
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows


def bits_per_symbol(symbols, alphabet_size):
    encoded = range_coder.encode(symbols, alphabet_size)
    assert (range_coder.decode(encoded, len(symbols), alphabet_size) == symbols).all()
    return 8 * len(encoded) / len(symbols)


@pytest.mark.parametrize("alphabet", [1, 2, 256, 50_257, 2**20])
@pytest.mark.parametrize("length", [1, 2, 255, 257, 40_001])
def test_arbitrary_symbols_round_trip(alphabet, length):
    bits_per_symbol(
        np.random.default_rng(length).integers(0, alphabet, length), alphabet
    )
    bits_per_symbol(np.full(length, alphabet - 1), alphabet)


def test_independent_symbols_compress_close_to_entropy():
    probabilities = 1 / np.arange(1, 501) / (1 / np.arange(1, 501)).sum()
    symbols = np.random.default_rng(1).choice(500, 400_000, p=probabilities)
    assert (
        bits_per_symbol(symbols, 500) < -(probabilities @ np.log2(probabilities)) + 0.4
    )


@pytest.mark.parametrize("order", [1, 2])
def test_symbols_predictable_from_context_compress_well(order):
    rng = np.random.default_rng(order)
    symbols = rng.integers(0, 101, 200_000)
    is_noise = rng.random(200_000) < 0.05
    for i in np.flatnonzero(~is_noise):
        symbols[i] = (2 * symbols[i - 1] + (order - 1) * symbols[i - 2] + 1) % 101
    assert bits_per_symbol(symbols, 101) < 2


def test_adaptive_model_learns_from_every_step():
    lanes = np.random.default_rng(1).integers(1, 5, range_coder._lane_shape(12_800))
    lanes[:, :16] = lanes[:, ::6] = 0
    assert bits_per_symbol(lanes.ravel(), 1000) < 5


def test_carry_propagates_through_max_value_words():
    max_uint32 = 2**32 - 1
    assert range_coder._propagate_carries(
        np.array([7, max_uint32, max_uint32, max_uint32 + 3])
    ).tolist() == [8, 0, 0, 2]


def test_detects_block_corruption_or_truncation_at_every_offset():
    doc_ids = pa.array([None, -(2**63), 2**63 - 1])
    block = blocks.pack_block(
        doc_ids,
        RaggedArray.of_lengths(np.arange(0, 90, 3, dtype=TOKEN_ID_DTYPE), [1, 9, 20]),
    )
    assert blocks.unpack_block(block)[0] == doc_ids
    for offset in range(len(block)):
        bit_flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupted in (block[:offset], bit_flipped):
            with pytest.raises(blocks.CorruptBlockError):
                blocks.unpack_block(corrupted)


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_rows_round_trip_in_order_and_truncated_file_raises(
    spark, tmp_path, tokenizer_path, ids_of
):
    docs = make_documents_df(spark, make_edge_case_rows()[::-1], ["ids", "tie_break"])
    output_dir = f"{tmp_path}/a b%20"
    manifest = write_id_files(docs, output_dir, tokenizer_path, block_ids=300).collect()
    assert 1 < len({entry.file for entry in manifest}) < len(manifest)
    Path(output_dir, "shard-000001-of-a-lost-task.ids").write_bytes(b"half a block")

    expected, start = [], 0
    for doc_id, text in sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is not None, row[0])
    ):
        ids = np.array([*ids_of(text), 0], TOKEN_ID_DTYPE)
        expected.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    assert_same_rows(read_id_files(spark, output_dir), expected)

    shard_path = Path(output_dir, manifest[0].file)
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(Exception, match=manifest[0].file):
        read_id_files(spark, output_dir).collect()


def test_empty_input_round_trips(spark, tmp_path, tokenizer_path):
    write_id_files(make_documents_df(spark, []), str(tmp_path), tokenizer_path)
    assert read_id_files(spark, str(tmp_path)).collect() == []
