"""Estimates stay within their documented error bounds of the exact values."""

from datetime import timedelta

import numpy as np
import pytest

from comeback.definitions import build_definition_sql
from comeback.operators.estimates import (
    PERCENTILES,
    estimate_auc,
    estimate_targeting_cutoff,
)
from comeback.operators.roc import roc_auc
from comeback.plans.exploration.estimates import (
    approx_engagement_quantiles,
    approx_rolling_conversion,
)
from comeback.plans.scores.campaigns import approx_targeting_cutoff
from comeback.plans.scores.quality import approx_auc
from tests.support import connect_duckdb, run_reference_sql, to_tuples


@pytest.fixture(params=["medium_shop", "messy_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_rolling_conversion(spark, shop):
    visits = connect_duckdb(shop).sql("""
        SELECT fullvisitorid AS id, date, try_strptime(date, '%Y%m%d') AS day, totals.transactions
        FROM web_sessions
        WHERE id IS NOT NULL AND day IS NOT NULL AND regexp_full_match(date, '[0-9]{8}')
        """).df()
    parsed_dates = dict(zip(visits.date, visits.day, strict=True))
    estimates = approx_rolling_conversion(spark, shop).collect()
    assert sorted(row.date for row in estimates) == sorted(parsed_dates)
    for row in estimates:
        window = visits[
            visits.day.between(
                parsed_dates[row.date] - timedelta(days=29), parsed_dates[row.date]
            )
        ]
        assert row.n_sessions == len(window)
        assert row.visitors == pytest.approx(window.id.nunique(), rel=0.05, abs=2)
        assert row.purchasers == pytest.approx(
            window.dropna().id.nunique(), rel=0.05, abs=2
        )
        assert row.conversion_rate == row.purchasers / row.visitors


def test_engagement_quantiles(spark, shop):
    visits = connect_duckdb(shop).sql(f"""
        SELECT will_buy_on_return_visit AS label, totals.pageviews,
            coalesce(totals.timeonsite, 0) AS time_on_site
        FROM web_sessions JOIN ({build_definition_sql("return_buyer_label")}) USING (fullvisitorid)
        WHERE totals.newvisits = 1
        """).df()
    estimates = to_tuples(approx_engagement_quantiles(spark, shop))
    assert len(estimates) == visits.label.nunique() * 2 * len(PERCENTILES)
    for label, measure, percentile, n_values, estimate in estimates:
        values = visits[visits.label == label][measure].dropna().to_numpy()
        assert n_values == len(values) and estimate in values
        assert 100 * (values < estimate).mean() <= percentile + 0.5
        assert 100 * (values <= estimate).mean() >= percentile - 0.5


def assert_aucs_agree(estimates, exact):
    exact = {row[0]: row[:4] for row in to_tuples(exact)}
    estimates = {row[0]: row for row in to_tuples(estimates)}
    assert estimates.keys() == exact.keys()
    for model, (*counts, auc) in exact.items():
        assert estimates[model] == (*counts, pytest.approx(auc, abs=0.002))


def test_auc(spark, shop):
    assert_aucs_agree(
        approx_auc(spark, shop), run_reference_sql("evaluate_scores", shop)
    )


def test_auc_with_tied_skewed_and_single_class_scores(spark):
    scored_df = (
        spark.range(0, 60_000, 1, 6)
        .selectExpr("BIGINT(rand(1) < 0.04) AS buys", "rand(2) AS noise")
        .selectExpr("*", "(noise + 0.3 * buys) / 1.3 AS x")
        .selectExpr(
            """stack(4, 'crowded', pow(x, 60), buys, 'tied', IF(x < 0.7, 0.01, round(x, 1)), buys,
                        'no_buyer', x, 0L, 'all_buy', x, 1L) AS (model, score, label)"""
        )
    )
    assert_aucs_agree(estimate_auc(scored_df), roc_auc(scored_df, ["model"]))


def assert_valid_cutoffs(cutoffs, scores):
    assert sorted(row.model for row in cutoffs) == sorted(scores.model.unique())
    for row in cutoffs:
        model_scores = scores[scores.model == row.model].score.to_numpy()
        expected_counts = (
            len(model_scores),
            np.sum(model_scores > row.cutoff),
            np.sum(model_scores == row.cutoff),
        )
        assert (
            row.n_rows,
            row.n_above,
            row.n_tied,
        ) == expected_counts and row.n_tied > 0
        assert row.n_above <= 0.061 * len(
            model_scores
        ) and row.n_above + row.n_tied >= 0.059 * len(model_scores)


def test_targeting_cutoff(spark, shop):
    scores = run_reference_sql("valid_scores", shop).to_pandas()
    assert_valid_cutoffs(approx_targeting_cutoff(spark, shop).collect(), scores)


def test_targeting_cutoff_for_small_group_sizes(spark):
    scores_df = spark.range(1, 260).selectExpr(
        "id AS model", "explode(sequence(1, id)) AS score"
    )
    assert_valid_cutoffs(
        estimate_targeting_cutoff(scores_df).collect(), scores_df.toPandas()
    )
