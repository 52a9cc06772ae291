"""Tests comparing both encoders and the decoder with the tokenizers library."""

import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from comeback.llm.inputs import resolve_tokenizer_path
from comeback.llm.tokens.bpe import BytePairCodec
from comeback.llm.tokens.encoding import build_library_encoder, build_cached_encoder
from comeback.llm.tokens.memo import TOKEN_ID_DTYPE, WordCache
from comeback.llm.tokens.speculation import SpeculativeEncoder
from comeback.llm.tokens.vocabulary import Vocabulary
from comeback.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_words,
)
from tests.support import assert_same_rows

FRAGMENTS = [*" \n\t'stmdlA1. é", "re", "ve", "ll", "  ", "<|endoftext|>", "<|", " the"]
TEXTS = st.text(max_size=30) | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(
    "".join
)


def decode_id_lists(column):
    return [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in column.to_pylist()]


@pytest.fixture(scope="module")
def definition(tokenizer_path):
    return json.loads(Path(tokenizer_path).read_text("utf-8"))


@pytest.fixture(scope="module")
def speculative(definition):
    return SpeculativeEncoder(Vocabulary.of(definition))


def test_both_encoders_match_library_token_ids(definition, speculative, ids_of):
    encoders = build_cached_encoder(definition, speculative), build_library_encoder(
        json.dumps(definition)
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(TEXTS, max_size=6))
    def check(texts):
        for encode in encoders:
            assert decode_id_lists(encode(pa.array(texts, pa.string()))) == list(
                map(ids_of, texts)
            )

    check()


def test_only_incorrect_proposals_fall_back_to_bpe_merge(
    speculative, ids_of, monkeypatch
):
    texts = [
        " the",
        " antidisestablishment",
        *(f" {word}" for word in set(make_words(1, 300))),
    ]
    column = pa.array(texts, pa.binary())
    proposals = [proposal.tolist() for proposal in speculative.propose(column).lists()]
    mispredicted = [
        text.encode()
        for text, ids in zip(texts, proposals, strict=True)
        if ids != ids_of(text)
    ]
    merge_calls = []
    original_merge = speculative.merge
    monkeypatch.setattr(
        speculative,
        "merge",
        lambda word: merge_calls.append(word) or original_merge(word),
    )
    assert decode_id_lists(speculative(column).to_binary()) == list(map(ids_of, texts))
    assert merge_calls == mispredicted and 0 < len(mispredicted) < len(texts)


@pytest.mark.parametrize("seed", range(5))
def test_random_merges_with_ties_and_unreachable_tokens_match_library(definition, seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        if (
            "".join(pair := rng.choices(tokens, k=2)) not in tokens
            and len("".join(pair)) < 7
        ):
            tokens.append("".join(pair))
            merges.append(pair)
    vocab = {token: i for token, i in definition["model"]["vocab"].items() if i < 256}
    vocab |= {token: i for i, token in enumerate(tokens[2:], 256)}
    model = definition["model"] | {"vocab": vocab, "merges": merges}
    small_definition = definition | {"model": model, "added_tokens": []}
    texts = [
        "".join(letters)
        for size in range(1, 11)
        for letters in product("ab", repeat=size)
    ]
    actual = SpeculativeEncoder(Vocabulary.of(small_definition))(
        pa.array(texts, pa.binary())
    )
    reference = Tokenizer.from_str(json.dumps(small_definition))
    assert decode_id_lists(actual.to_binary()) == [
        reference.encode(text).ids for text in texts
    ]


def test_word_cache_is_correct_after_eviction(speculative, ids_of):
    cache = WordCache(speculative, max_bytes=3000)
    for seed in (1, 1, 2, 3, 1):
        texts = [
            *make_words(seed, 200),
            "x" * 15,
            "x" * 16,
            "x" * 17,
            "\x00",
            "\x00\x00",
        ]
        assert decode_id_lists(cache(pa.array(texts, pa.binary())).to_binary()) == list(
            map(ids_of, texts)
        )


def test_non_byte_level_tokenizer_requires_library_encoder():
    path = resolve_tokenizer_path(name="word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:-1]
    reference = Tokenizer.from_file(path)
    actual = build_library_encoder(Path(path).read_text("utf-8"))(pa.array(texts))
    assert decode_id_lists(actual) == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        BytePairCodec(path)


def test_edge_case_rows_round_trip(spark, tokenizer_path, ids_of):
    codec = BytePairCodec(tokenizer_path)
    docs = make_documents_df(spark, make_edge_case_rows(), ["ids"])
    expected = [
        (n, np.array(ids_of(text), TOKEN_ID_DTYPE).tobytes(), text or "")
        for n, text in make_edge_case_rows()
    ]
    assert_same_rows(codec.decode(codec.encode(docs)), expected)
    assert_same_rows(codec.encode(docs, and_decode=True), expected)
    assert codec.decode(codec.encode(docs.limit(0))).isEmpty()


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(
    spark, tokenizer, tokenizer_path
):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(94, 190), 50256, 99999], k=9) for _ in range(200)]
    rows = [
        (n, np.array(ids, TOKEN_ID_DTYPE).tobytes()) for n, ids in enumerate(id_lists)
    ]
    encoded = create_local_df(spark, [*rows, (-1, None)], "doc_id BIGINT, ids BINARY")
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    decoded = BytePairCodec(tokenizer_path).decode(encoded).drop("ids")
    assert_same_rows(decoded, [*enumerate(expected), (-1, "")])
