"""Test the segment scan against brute force, and the full model on toxic passages injected into prose."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm.toxicity.passages import scan_for_toxicity, train_toxicity_model
from comeback.llm.toxicity.segments import GumbelDistribution, maximal_segments
from comeback.session import create_local_df
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    make_words,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def make_toxic_text(seed):
    """Return a passage with synthetic insults: one fixed word and two words that share a stem."""
    a, b, c, d = make_words(seed, 4)
    return f"Zorblat {a} «grümp{b}» {c}, grümp{d}"


def run_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    return maximal_segments(
        (i, prefix_sums[i], prefix_sums[i + 1]) for i, s in enumerate(scores) if s > 0
    )


def brute_force_segments(scores, start, end):
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(start, end + 1), 2)
    ]
    best_score, _, a, b = max(spans, default=(0,) * 4)
    if best_score <= 0:
        return []
    return [
        *brute_force_segments(scores, start, a),
        (a, b - 1, best_score),
        *brute_force_segments(scores, b, end),
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force_including_ties(scores):
    assert run_maximal_segments(scores) == brute_force_segments(scores, 0, len(scores))


def test_p_values_are_calibrated_across_clean_text_lengths():
    rng = np.random.default_rng(1)

    def sample_segment_scores(length):
        return [
            segment.score
            for segment in run_maximal_segments(rng.normal(-2, 2, length).tolist())
        ]

    gumbel = GumbelDistribution.fit(np.array(sample_segment_scores(100_000)), 100_000)
    for length in (100, 2000):
        false_positives = [
            gumbel.p_value(max(sample_segment_scores(length)), length) <= 0.1
            for _ in range(300)
        ]
        assert 0.03 < np.mean(false_positives) < 0.17


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, f"{make_prose(n)} {make_toxic_text(n) if n % 5 == 0 else ''}")
        for n in range(300)
    ]
    # Harmless words in heavily duplicated or repetitive toxic documents must not be learned as toxic.
    rows += [
        (n, f"{make_prose(7777)} tulip {make_toxic_text(1)} {rng.random()}")
        for n in range(300, 800, 5)
    ]
    rows += [(800, "daisy " * 500 + make_toxic_text(2)), (801, None), (802, "")]
    labels = [*((n, int(n % 5 == 0)) for n, _ in rows), (None, 1), (1, None), (5, 1)]
    docs_df = make_documents_df(spark, rows, ["label", "fold"])
    return train_toxicity_model(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))


def test_lexicon_contains_only_toxic_word_and_stem(model):
    assert (
        set(model.lexicon.terms) == {"zorblat ", "grümp"}
        and model.lexicon.other_words < 0
    )


def test_classifies_unseen_documents_and_locates_toxic_passages(spark, model):
    texts = {
        n: f"{make_prose(n)} {make_toxic_text(n) if n % 2 else 'tulip daisy'}."
        for n in range(1000, 1060)
    }
    texts[2001] = (
        f"{make_prose(1, 20_000)} {make_toxic_text(3)} {make_prose(2, 20_000)} {make_toxic_text(4)}"
    )
    for row in scan_for_toxicity(
        make_documents_df(spark, texts.items()), model
    ).collect():
        detected = [
            texts[row.doc_id][passage.start : passage.end] for passage in row.passages
        ]
        injected = (
            [make_toxic_text(3), make_toxic_text(4)]
            if row.doc_id == 2001
            else [make_toxic_text(row.doc_id)]
        )
        assert detected == injected * (row.doc_id % 2)
        assert row.score > 0.8 if detected else row.score < 0.05


def test_every_edge_case_row_gets_minimum_score(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_rows(), ["score", "passages"])
    rows = scan_for_toxicity(docs_df, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert {(row.score, len(row.passages)) for row in rows} == {
        (model.probability([0])[0], 0)
    }
    assert scan_for_toxicity(docs_df.limit(0), model).isEmpty()


def test_model_trained_without_labels_flags_nothing(spark):
    empty_model = train_toxicity_model(
        make_documents_df(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    row = scan_for_toxicity(
        make_documents_df(spark, [(1, make_toxic_text(1))]), empty_model
    ).first()
    assert row.score < 0.3 and row.passages == []
