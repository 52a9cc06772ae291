"""Test text statistics and robust estimates against plain Python, and both filters on injected junk."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from comeback.llm.quality import mcd, rules
from comeback.llm.quality.classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from comeback.llm.quality.outliers import flag_outliers
from comeback.llm.quality.rules import RuleEnsemble
from comeback.llm.quality.statistics import with_text_counts
from comeback.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_junk_text,
    make_edge_case_rows,
    make_prose,
    make_words,
)
from tests.support import assert_same_rows, get_executed_plan

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def reference_text_stats(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "b\n", " \n", "<\U0001f600>\t", "a\r\n"]
    random_texts = ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "x " * 8, "x " * 9]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts_df = with_text_counts(
        make_documents_df(spark, list(enumerate(texts)))
    ).select(*columns)
    assert_same_rows(
        counts_df,
        [(n, *reference_text_stats(text or "")) for n, text in enumerate(texts)],
    )


def test_chi_square_quantiles_match_published_tables():
    assert mcd.chi_square_quantile(0.975, 5) == pytest.approx(12.833, abs=1e-3)
    assert mcd.chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)


@pytest.mark.usefixtures("many_partitions")
def test_mcd_is_accurate_on_clean_data_and_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0.2], [0, 0.2, 1]])
    clean = rng.multivariate_normal([1, 2, 3], covariance, 8000)
    contaminated = np.r_[clean, rng.normal([-6, 9, 3], 0.3, (2000, 3))]
    rows = [("clean", x) for x in clean.tolist()] + [
        ("spoilt", x) for x in contaminated.tolist()
    ]
    points_df = create_local_df(spark, rows, "scope STRING, x ARRAY<DOUBLE>")
    estimates = {
        row.scope: row for row in mcd.fit(points_df, [0.01] * 3, 0.75).collect()
    }
    for scope, tolerance in [("clean", 0.15), ("spoilt", 0.5)]:
        assert estimates[scope].center == pytest.approx([1, 2, 3], abs=0.15)
        expected_precision = np.linalg.inv(covariance)[np.triu_indices(3)]
        assert estimates[scope].precision == pytest.approx(
            expected_precision, rel=tolerance
        )


def test_outliers_are_flagged_relative_to_their_source(spark):
    def make_text_with_repeat(n_filler_words):
        return " ".join(
            [*make_words(1, 15), *make_words(2, n_filler_words), *make_words(1, 15)]
        )

    # Each case is (row, expected base_failed, expected kept).
    cases = [
        *(
            ((n, make_prose(n, 30 + 5 * n), "en", "news"), False, True)
            for n in range(200)
        ),
        *(
            ((n, make_junk_text(n), "en", "news"), False, False)
            for n in range(200, 215)
        ),
        *(
            ((n, make_junk_text(3 * n + 2, n), None, "tables"), False, True)
            for n in range(300, 355)
        ),
        *[((400, make_prose(400), "en", "news"), False, True)] * 900,
        ((401, make_prose(401), "en", None), False, True),
        ((402, make_junk_text(2), "en", "small"), False, False),
        ((None, make_prose(403, 30_000), "xx", "small"), False, True),
        *(
            ((n, text, None, None), True, False)
            for n, text in enumerate(EDGE_CASE_TEXTS, 500)
        ),
        ((600, make_prose(600, 19), "en", "news"), True, False),
        ((601, make_prose(601, 20), "en", "news"), False, True),
        ((602, make_text_with_repeat(70), "en", "news"), False, True),
        ((603, make_text_with_repeat(69), "en", "news"), True, False),
    ]
    docs_df = make_documents_df(
        spark, [row for row, *_ in cases], ["x", "scope", "kept", "words", "row_key"]
    )
    flagged_df = flag_outliers(docs_df).select("doc_id", "base_failed", "kept")
    assert_same_rows(
        flagged_df, [(row[0], *expected_flags) for row, *expected_flags in cases]
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(flagged_df)
    )


def test_repeated_lines_or_words_alone_reject_document(spark):
    # Both synthetic texts are repetitive, but neither contains a repeated word 8-gram.
    short_lines = random.Random(1).choices(make_words(1, 6), k=200)
    repeated_words = (
        " ".join(word for word in make_words(2, 12) for _ in range(6)).capitalize()
        + "."
    )
    repetitive_rows = [
        (-1, "\n".join([make_prose(1000, 500), *short_lines])),
        (-2, repeated_words),
    ]
    rows = [*repetitive_rows, *((n, make_prose(n, 30 + 20 * n)) for n in range(80))]
    flagged_df = flag_outliers(make_documents_df(spark, rows)).select(
        "doc_id", "n_repeat_words", "kept"
    )
    assert_same_rows(flagged_df, [(n, 0, n >= 0) for n, _ in rows])


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(1)
    rule_matches = rng.random((3000, 30)) < 0.3
    labels = rng.random(3000) < 1 / (
        1 + np.exp(1 - 3 * rule_matches[:, 0] + 2 * rule_matches[:, 1])
    )
    intercept, *weights = rules._fit_lasso_logistic(rule_matches, labels, 0.01)
    gradients = (
        (labels - 1 / (1 + np.exp(-intercept - rule_matches @ weights)))
        @ rule_matches
        / 3000
    )
    assert (
        np.flatnonzero(weights).tolist() == [0, 1]
        and np.abs(gradients[2:]).max() < 0.01
    )
    assert gradients[:2] == pytest.approx([0.01, -0.01], abs=1e-5)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_prose(n, 20 + n) if n % 4 else make_junk_text(n, 20 + n))
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(400)),
        (1, 1),
        (None, 0),
        (2, None),
        (999, 0),
    ]
    docs_df = make_documents_df(spark, rows, ["label"])
    return train_quality_model(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))


def test_small_rule_ensemble_classifies_unseen_documents(spark, model):
    assert (
        1 <= len(model.rules) <= 30 and RuleEnsemble.from_json(model.to_json()) == model
    )
    rows = [
        (n, make_prose(n) if n % 2 else make_junk_text(n)) for n in range(1000, 1100)
    ]
    docs_df = make_documents_df(spark, rows, ["score", "document", "length", "a.b"])
    filtered_df = drop_low_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.where("doc_id % 2 = 1"))
    assert not re.search("Python|Arrow|Pandas|Join", get_executed_plan(filtered_df))


def test_every_edge_case_row_is_scored(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_rows(), ["score", "n_words"])
    scores = score_quality(docs_df, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert (
        all(0 <= row.score <= 1 for row in scores)
        and dict(scores)[-3] == dict(scores)[-2]
    )
    assert score_quality(docs_df.limit(0), model).isEmpty()


def test_single_class_training_returns_smoothed_sample_prior(spark):
    docs_df = make_documents_df(spark, [(n, make_prose(n)) for n in range(20)])
    labels_df = create_local_df(spark, [(n, 1) for n in range(20)], LABEL_SCHEMA)
    assert train_quality_model(docs_df, labels_df, max_rows=8) == RuleEnsemble(
        np.log(9)
    )
