"""Tests comparing ranks, ROC metrics and calibration with brute force across many partitions."""

from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from comeback.functions.metrics import model_quality, ceil_percent_of
from comeback.functions.visits import VISIT_KEY
from comeback.jobs import JOBS
from comeback.operators import calibration, roc, uncertainty
from comeback.operators.ordering import with_rank, with_running_totals
from comeback.session import create_local_df
from comeback.sources.tables import Table
from tests.shops import (
    START_TIME,
    epoch_to_datetime,
    make_return_purchase,
    session,
    write,
)
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    pairwise_auc,
    to_tuples,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SCORED_SCHEMA = "model STRING, score DOUBLE, label BIGINT"
SCORES = st.sampled_from([0.0, 1e-300, 0.5, 1.0]) | st.floats(0, 1)
SCORED_ROWS = st.lists(
    st.tuples(st.sampled_from("abc"), SCORES, st.integers(0, 1)), max_size=80
)
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.mark.parametrize(
    "name",
    [
        "rank_by_probability",
        "gains_table",
        "targeting_lift",
        "roc_curve",
        "best_threshold",
    ]
    + ["auc_by_segment", "export_target_audience", "encode_features"],
)
def test_results_are_partition_invariant(spark, messy_shop, name):
    assert_matches_reference_sql(JOBS[name](spark, messy_shop), name, messy_shop)


def test_ranks_and_running_totals_treat_null_as_a_group(spark):
    rows = [(group, value) for group in ("a", None) for value in range(40, 0, -1)]
    df = create_local_df(spark, rows[::-1], "grp STRING, value BIGINT")
    ranks = [(group, value, 41 - value, 40) for group, value in rows]
    assert_same_rows(with_rank(df, ["grp"], [desc("value")]), ranks)
    totals = [(group, value, sum(range(value, 41)), 820) for group, value in rows]
    assert_same_rows(
        with_running_totals(df, ["grp"], [desc("value")], ["value"]), totals
    )


@FAST_HYPOTHESIS_SETTINGS
@given(SCORED_ROWS)
def test_auc_matches_pairwise_reference(spark, rows):
    expected = []
    for model, model_rows in groupby(sorted(rows), key=lambda row: row[0]):
        _, scores, labels = zip(*model_rows, strict=True)
        expected.append((model, len(labels), sum(labels), pairwise_auc(scores, labels)))
    assert_same_rows(
        roc.roc_auc(create_local_df(spark, rows, SCORED_SCHEMA), ["model"]), expected
    )


def test_auc_of_empty_input_returns_one_row_graded_poor(spark):
    assert to_tuples(
        roc.compute_graded_auc(create_local_df(spark, [], SCORED_SCHEMA))
    ) == [(0, 0, None, "poor")]


def test_model_quality_thresholds_are_exclusive(spark):
    auc_df = spark.sql("SELECT explode(array(0.91D, 0.9, 0.8, 0.7, NULL)) AS auc")
    grades = [grade for (grade,) in to_tuples(auc_df.selectExpr(model_quality("auc")))]
    assert grades == ["good", "fair", "not great", "poor", "poor"]


def test_ceil_percent_of_uses_exact_arithmetic(spark):
    cases = {
        (100, 7): 7,
        (101, 7): 8,
        (1, 6): 1,
        (1000, 0.1): 1,
        (10**18, 6): 6 * 10**16,
    }
    result_df = spark.range(1).selectExpr(
        *(ceil_percent_of(f"{n}L", percent) for n, percent in cases)
    )
    assert list(result_df.first()) == list(cases.values())


def reference_isotonic_fit(counts):
    """Compute each fitted value as the max over starts of the min over ends of the interval mean."""
    cum_rows, cum_positives = (
        [0, *accumulate(column)] for column in zip(*counts, strict=True)
    )
    ends = range(1, len(cum_rows))
    return [
        max(
            min(
                (cum_positives[j] - cum_positives[i]) / (cum_rows[j] - cum_rows[i])
                for j in ends[point:]
            )
            for i in range(point + 1)
        )
        for point in range(len(counts))
    ]


@pytest.mark.parametrize("slices_per_merge", [2, 64])
def test_isotonic_fit_matches_reference(spark, monkeypatch, slices_per_merge):
    monkeypatch.setattr(calibration, "_SLICES_PER_MERGE", slices_per_merge)
    rng = np.random.default_rng(5)
    scores = rng.integers(0, 60, 500) / 59
    probs = {
        "up": scores,
        "down": 1 - scores,
        "flat": 0.3,
        "none": 0,
        "hump": np.sin(3 * scores),
    }
    rows = [("single", 0.5, 1)]
    expected = [("single", 0.5, 1, 1, 1.0)]
    for model, prob in probs.items():
        labels = (rng.random(len(scores)) < prob).astype(int)
        rows += [
            (model, score, label) for score, label in zip(scores, labels, strict=True)
        ]
        counts = {
            s: (int(sum(scores == s)), int(labels @ (scores == s)))
            for s in sorted(scores)
        }
        fitted = zip(
            counts.items(), reference_isotonic_fit(counts.values()), strict=True
        )
        expected += [(model, score, *count, rate) for (score, count), rate in fitted]
    assert_same_rows(
        calibration.fit_isotonic(create_local_df(spark, rows, SCORED_SCHEMA)), expected
    )


def test_auc_interval_approximates_bootstrap_interval(spark):
    rng = np.random.default_rng(11)
    base_scores = np.arange(30.0)
    samples = {
        "plain": (rng.normal(1, 1, 60), rng.normal(0, 1, 400)),
        "useless": (rng.random(30), rng.random(30)),
        "sharp": (rng.normal(3.2, 1, 30), rng.normal(0, 1, 30)),
        "mostly_tied": (rng.random(30) < 0.15, rng.random(300) < 0.02),
        "one_buyer_last": (np.append(base_scores[1:] + 50, -1), base_scores),
        "one_pair_wrong": (base_scores + 28.5, base_scores),
        "one_pair_right": (base_scores, base_scores + 28.5),
        "perfect": (base_scores + 50, base_scores),
        "all_tied": (np.ones(30), np.ones(30)),
    }
    rows = [
        (model, float(score), label)
        for model, class_scores in (samples | {"one_class": ([], base_scores)}).items()
        for label, scores in zip((1, 0), class_scores, strict=True)
        for score in scores
    ]
    intervals = uncertainty.auc_interval(
        create_local_df(spark, rows, SCORED_SCHEMA), ["model"]
    ).collect()
    assert {interval.model for interval in intervals} == samples.keys()
    for interval in intervals:
        positives, negatives = (
            np.asarray(scores, float) for scores in samples[interval.model]
        )
        concordance = (np.sign(positives[:, np.newaxis] - negatives) + 1) / 2
        pos_weights, neg_weights = (
            rng.multinomial(n, [1 / n] * n, 20_000) / n for n in concordance.shape
        )
        low, high = np.percentile(
            ((pos_weights @ concordance) * neg_weights).sum(axis=1), [2.5, 97.5]
        )
        assert interval.roc_auc == pytest.approx(concordance.mean())
        bounds = pytest.approx((low, high), abs=(high - low) / 4 + 1e-12)
        assert (interval.auc_low, interval.auc_high) == bounds, interval.model


def test_audience_export_overwrites_table_and_preserves_ids(
    spark, small_shop, tmp_path
):
    JOBS["export_target_audience"](spark, small_shop, str(tmp_path), percent=50)
    JOBS["export_target_audience"](spark, small_shop, str(tmp_path))
    audience_df = Table(spark, f"{tmp_path}/audience").read()
    assert_matches_reference_sql(audience_df, "export_target_audience", small_shop)


def test_stored_calibration_preserves_positive_count(spark, messy_shop, tmp_path):
    JOBS["calibrate_scores"](spark, messy_shop, str(tmp_path))
    mapping_pdf = Table(spark, f"{tmp_path}/calibration").read().toPandas()
    for _, points in mapping_pdf.sort_values("score").groupby("model"):
        assert points.calibrated.is_monotonic_increasing
        assert points.n_rows @ points.calibrated == pytest.approx(
            points.n_positive.sum()
        )


def test_calibration_maps_new_scores_to_step_at_or_below(spark):
    fitted = [
        ("a", 0.2, 0.0),
        ("a", 0.3, 0.0),
        ("a", 0.5, 0.25),
        ("a", 0.9, 1.0),
        ("b", 0.6, 0.5),
    ]
    mapping_df = create_local_df(
        spark, fitted, "model STRING, score DOUBLE, calibrated DOUBLE"
    )
    cases = {0.0: 0.0, 0.2: 0.0, 0.49: 0.0, 0.5: 0.25, 0.89: 0.25, 0.9: 1.0, 1.0: 1.0}
    expected = [("a", *case) for case in cases.items()] * 2 + [
        ("b", 0.1, 0.5),
        ("c", 0.5, None),
    ]
    scores_df = create_local_df(
        spark, [row[:2] for row in expected], "model STRING, score DOUBLE"
    )
    assert_same_rows(calibration.with_calibrated_score(scores_df, mapping_df), expected)


def test_calibration_is_fitted_only_on_scores_before_cutoff(spark, tmp_path):
    def make_score(visitor, offset_seconds):
        fields = {
            "model": "bold",
            "score": 0.75,
            "scored_at": epoch_to_datetime(START_TIME + offset_seconds),
        }
        return {"fullvisitorid": visitor, "visitid": 1} | fields

    data_dir = write(
        tmp_path,
        web_sessions=[*map(session, "abcde"), make_return_purchase("a")],
        outside_scores=[
            *(make_score(visitor, -1) for visitor in "abcd"),
            make_score("e", 0),
        ],
    )
    result_df = JOBS["backtest_calibration"](
        spark, data_dir, f"{epoch_to_datetime(START_TIME):%Y%m%d}"
    )
    assert_same_rows(result_df, [("bold", 1, 0.0, 0.75, 0.25, 0.75**2, 0.25**2)])


def test_paired_auc_interval_matches_pairwise_reference(spark, messy_shop):
    outcomes_pdf = run_reference_sql("score_outcomes", messy_shop).to_pandas()
    paired_pdf = outcomes_pdf.pivot(
        index=["label", *VISIT_KEY], columns="model", values="score"
    ).dropna()
    intervals = JOBS["auc_gain_interval"](spark, messy_shop).orderBy("model").collect()
    assert [row[:2] for row in intervals] == [
        ("scorer_2", "scorer_1"),
        ("scorer_3", "scorer_2"),
    ]

    def compute_concordance(model):
        positives, negatives = (
            paired_pdf.loc[label][model].to_numpy() for label in (1, 0)
        )
        return (np.sign(positives[:, np.newaxis] - negatives) + 1) / 2

    for row in intervals:
        gains = compute_concordance(row.model) - compute_concordance(row.baseline)
        per_visit_gains = gains.mean(axis=0), gains.mean(axis=1)
        std_error = np.sqrt(
            sum(values.var(ddof=1) / len(values) for values in per_visit_gains)
        )
        bounds = (
            gains.mean() - 1.959964 * std_error,
            gains.mean() + 1.959964 * std_error,
        )
        assert row[2:] == pytest.approx(
            (len(paired_pdf), gains.mean(), std_error, *bounds)
        )
