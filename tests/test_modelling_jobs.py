"""Test modelling jobs: row preservation, metrics, and out-of-time AUC vs. a time-on-site baseline."""

import json
import time
from types import SimpleNamespace

import numpy as np
import pytest

from comeback.functions.visits import LABEL
from comeback.models import search
from comeback.models.evaluation import shuffle_losses
from comeback.models.selection import Trial
from comeback.models.store import ModelStore
from comeback.models.training import train
from comeback.operators.backtesting import build_monthly_folds
from comeback.operators.features import (
    FEATURES,
    NUMERIC_FEATURES,
    SESSION_ID,
    Periods,
    build_session_features,
    extract_visit_features,
)
from comeback.plans.datasets.feature_sets import encode_features
from comeback.plans.modelling import evaluation, experiments, scoring, training, tuning
from comeback.plans.modelling.catalog import Experiment
from comeback.session import run_with_deadline
from comeback.sources.sessions import read_sessions
from comeback.sources.tables import Table
from comeback.streaming.live_scores import stream_score_first_visits
from tests.shops import make_messy_tables, make_return_purchase, session, write
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    mean_log_loss,
    pairwise_auc,
    to_tuples,
)

PASSTHROUGH_COLUMNS = [SESSION_ID, LABEL, *FEATURES]


@pytest.fixture(scope="module")
def splits(medium_shop):
    return dict(
        list(
            run_reference_sql("session_features", medium_shop)
            .to_pandas()
            .groupby("split")
        )
    )


def time_on_site_baseline_auc(pdf):
    return pairwise_auc(pdf.time_on_site, pdf[LABEL])


def assert_preserves_input_rows(result_df, data_dir, split):
    expected = [
        row[1:]
        for row in to_tuples(run_reference_sql("session_features", data_dir))
        if row[0] == split
    ]
    assert_same_rows(result_df.select(PASSTHROUGH_COLUMNS), expected)


def test_basic_model_is_maximum_likelihood_fit(spark, medium_shop):
    summary = training.train_logistic_basic(spark, medium_shop).first()
    pdf = run_reference_sql("basic_features", medium_shop).to_pandas().assign(one=1)
    weights = [summary.intercept, summary.weight_bounces, summary.weight_time_on_site]
    columns = ["one", "bounces", "time_on_site"]
    pdf["prob"] = 1 / (1 + np.exp(-(pdf[columns] @ weights)))
    train_pdf = pdf[pdf.split == "train"]
    eval_pdf = pdf[pdf.split == "eval"]

    assert (summary.n_rows, summary.n_positive) == (
        len(train_pdf),
        train_pdf[LABEL].sum(),
    )
    assert list(
        (train_pdf.prob - train_pdf[LABEL]) @ train_pdf[columns]
    ) == pytest.approx([0] * 3, abs=1e-4)
    assert summary.log_loss == pytest.approx(
        mean_log_loss(train_pdf.prob, train_pdf[LABEL])
    )
    metrics = evaluation.evaluate_logistic_basic(spark, medium_shop).first()
    assert metrics.n_rows == len(eval_pdf)
    assert metrics.roc_auc == pytest.approx(
        pairwise_auc(eval_pdf.prob, eval_pdf[LABEL])
    )


def test_reported_weights_reproduce_rich_model(spark, medium_shop, splits):
    terms = training.train_logistic_rich(spark, medium_shop).collect()
    weights = {(term.feature, term.level): term.weight for term in terms}

    def predict_proba(pdf):
        log_odds = np.full(len(pdf), weights["intercept", None])
        for name in FEATURES:
            if name in NUMERIC_FEATURES:
                log_odds += weights[name, None] * pdf[name].fillna(
                    splits["train"][name].mean()
                )
            else:
                log_odds += [weights.get((name, level), 0) for level in pdf[name]]
        return 1 / (1 + np.exp(-log_odds))

    source_counts = {
        term.level: term.n_rows for term in terms if term.feature == "source"
    }
    assert source_counts == splits["train"].source.value_counts(dropna=False).to_dict()
    auc = evaluation.evaluate_logistic_rich(spark, medium_shop).first().roc_auc
    assert auc == pytest.approx(
        pairwise_auc(predict_proba(splits["eval"]), splits["eval"][LABEL])
    )
    assert auc > time_on_site_baseline_auc(splits["eval"])

    gain_rows = experiments.feature_group_gains(spark, medium_shop).collect()
    gains = {row.feature_set: row for row in gain_rows}
    loss = mean_log_loss(predict_proba(splits["train"]), splits["train"][LABEL])
    assert gains["all"].train_log_loss == pytest.approx(loss, abs=1e-6)
    assert gains["base"].auc_gain == 0 < gains["all"].auc_gain
    for row in gains.values():
        assert (row.n_train, row.n_eval) == (len(splits["train"]), len(splits["eval"]))
        assert (
            gains["all"].train_log_loss
            <= row.train_log_loss
            <= gains["base"].train_log_loss
        )


def test_forest_reports_correct_summary_and_beats_baseline(spark, medium_shop, splits):
    summary = training.train_boosted_forest(spark, medium_shop).first()
    experiment = Experiment(spark, medium_shop)
    train_pdf = (
        experiment.model("boosted_forest")
        .score(experiment.rows("boosted_forest", "train"))
        .toPandas()
    )
    assert (summary.n_rows, summary.n_positive) == (
        len(splits["train"]),
        train_pdf[LABEL].sum(),
    )
    assert (
        summary.n_trees == 8 * summary.n_rounds >= 16 and 1 <= summary.max_depth <= 10
    )
    assert summary.log_loss == pytest.approx(
        mean_log_loss(train_pdf.prob, train_pdf[LABEL])
    )
    assert summary.log_loss < mean_log_loss(train_pdf[LABEL].mean(), train_pdf[LABEL])

    auc = evaluation.evaluate_boosted_forest(spark, medium_shop).first().roc_auc
    assert auc > time_on_site_baseline_auc(splits["eval"])
    importance_pdf = evaluation.permutation_importance(spark, medium_shop).toPandas()
    assert (
        set(importance_pdf.feature) == set(FEATURES)
        and importance_pdf.importance.max() > 0
    )
    assert set(importance_pdf.base_auc) == {auc} and set(importance_pdf.n_rows) == {
        len(splits["eval"])
    }


def test_permutation_lowers_auc_for_predictive_but_not_constant_feature(spark):
    df = spark.range(12_000).selectExpr(
        "id AS telling", "'x' AS constant", "INT(id >= 9000) AS y"
    )
    model = train(df, "logistic_reg", "y", l2_reg=0.1)
    importances = {
        r.feature: r
        for r in shuffle_losses(model, df, ["telling", "constant"]).collect()
    }
    assert importances["telling"].shuffled_auc == pytest.approx(0.5, abs=0.03)
    assert (importances["constant"].base_auc, importances["constant"].importance) == (
        1,
        0,
    )
    empty_input_result_df = shuffle_losses(model, df.limit(0), list(importances))
    assert_same_rows(
        empty_input_result_df, [(name, 0, None, None, None) for name in importances]
    )


def test_scorecard_matches_metrics_computed_from_scores(spark, medium_shop):
    scorecards = {
        row.model: row
        for row in evaluation.model_scorecard(spark, medium_shop).collect()
    }
    experiment = Experiment(spark, medium_shop)
    pdf = (
        experiment.model("logistic_rich")
        .score(experiment.rows("logistic_rich", "eval"))
        .toPandas()
    )
    y_pred, y_true = pdf.prob > 0.5, pdf[LABEL] == 1
    precision = y_true[y_pred].mean()
    recall = y_pred[y_true].mean()
    assert len(scorecards) == 3
    assert scorecards["logistic_rich"][-5:] == pytest.approx(
        (
            mean_log_loss(pdf.prob, y_true),
            precision,
            recall,
            (y_pred == y_true).mean(),
            2 / (1 / precision + 1 / recall),
        )
    )


@pytest.mark.parametrize(
    "job", [training.train_boosted_trees, training.train_neural_net]
)
def test_other_models_score_every_evaluation_row(spark, medium_shop, job):
    result_df = job(spark, medium_shop)
    assert_preserves_input_rows(result_df, medium_shop, "eval")
    pdf = result_df.toPandas()
    assert pdf.groupby(list(FEATURES), dropna=False).prob.nunique().max() == 1
    assert pairwise_auc(pdf.prob, pdf[LABEL]) > time_on_site_baseline_auc(pdf)


@pytest.mark.parametrize("shop", ["medium_shop", "messy_shop"])
def test_predictions_preserve_rows_and_sort_predicted_buyers_first(
    spark, request, tmp_path, shop
):
    data_dir = request.getfixturevalue(shop)
    comparison_df = scoring.compare_stored_predictions(spark, data_dir)
    jobs = {
        "prob_a": scoring.predict_logistic_rich,
        "prob_b": scoring.predict_boosted_forest,
    }
    for column, job in jobs.items():
        result_df = job(spark, data_dir, str(tmp_path))
        assert_preserves_input_rows(result_df, data_dir, "score")
        pdf = result_df.toPandas()
        assert pdf[f"predicted_{LABEL}"].is_monotonic_decreasing
        assert (pdf[f"predicted_{LABEL}"] == (pdf.prob_1 > 0.5)).all()
        assert np.allclose(pdf.prob_0 + pdf.prob_1, 1)
        assert_same_rows(
            comparison_df.select(SESSION_ID, column),
            result_df.select(SESSION_ID, "prob_1"),
        )
        stored_df = Table(spark, f"{tmp_path}/predictions").read()
        assert stored_df.where(f"size(predicted_{LABEL}_probs) = 2").count() == len(pdf)


def test_target_list_is_ranked_by_score_and_achieves_lift(
    spark, medium_shop, splits, tmp_path
):
    result_df = scoring.target_new_visitors(spark, medium_shop, str(tmp_path))
    pdf = result_df.toPandas().sort_values(
        ["prob", SESSION_ID], ascending=[False, True]
    )
    n_targets = -(-6 * len(splits["score"]) // 100)
    assert list(pdf.score_rank) == list(range(1, len(splits["score"]) + 1))
    assert list(pdf.targeted) == list(pdf.score_rank <= n_targets)

    targets = Table(spark, f"{tmp_path}/targets").read().collect()
    assert [row.score_rank for row in targets] == list(range(1, n_targets + 1))
    lift = Table(spark, f"{tmp_path}/lift").read().first().lift
    assert lift == pytest.approx(pdf[pdf.targeted][LABEL].mean() / pdf[LABEL].mean())
    assert lift >= 2


def test_streaming_scores_match_batch_scores_from_pinned_model(spark, tmp_path):
    sessions = make_messy_tables()["web_sessions"]
    data_dir = write(tmp_path / "in", web_sessions=sessions[:400])
    job_dirs = str(tmp_path / "out"), str(tmp_path / "models")
    stream_score_first_visits(spark, data_dir, *job_dirs)
    model = ModelStore(spark, job_dirs[1]).load("logistic_rich")

    write(data_dir, web_sessions=sessions[300:])
    experiment = Experiment(spark, data_dir, job_dirs[1])
    experiment.train("logistic_rich")
    streamed_df = stream_score_first_visits(spark, data_dir, *job_dirs).drop(
        "predicted"
    )
    batch_df = model.score(
        extract_visit_features(experiment.sessions.where("date >= '20170701'"), "date")
    )
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns))


def test_stored_encoding_can_be_loaded(spark, messy_shop, tmp_path):
    expected_df = encode_features(spark, messy_shop, str(tmp_path)).where(
        "kind = 'level'"
    )
    levels_df = ModelStore(spark, str(tmp_path)).load("encoding").levels
    assert_same_rows(
        levels_df.select("feature", "level"), expected_df.select("feature", "level")
    )


def test_objective_increases_with_l2_penalty(spark, messy_shop):
    reg_path_pdf = (
        experiments.regularization_path(spark, messy_shop)
        .toPandas()
        .sort_values("step")
    )
    assert list(reg_path_pdf.l2_reg) == list(experiments.L2_PENALTIES)
    assert reg_path_pdf.objective.is_monotonic_increasing

    experiment = Experiment(spark, messy_shop)
    train_df = experiment.rows("logistic_rich", "train").drop("split", SESSION_ID)
    standalone_model = train(train_df, "logistic_reg", l2_reg=0.1)
    eval_pdf = standalone_model.score(
        experiment.rows("logistic_rich", "eval")
    ).toPandas()
    metrics = mean_log_loss(eval_pdf.prob, eval_pdf[LABEL]), pairwise_auc(
        eval_pdf.prob, eval_pdf[LABEL]
    )
    assert list(reg_path_pdf.iloc[-1])[2:] == pytest.approx(
        [standalone_model.objective, *metrics]
    )


def test_backtest_does_not_leak_future_data_into_training(spark, tmp_path):
    sessions = [
        *(session(f"idle{n}", date="20170110", timeonsite=n) for n in range(5)),
        *(
            session(visitor, date="20170131", timeonsite=900)
            for visitor in ("early", "edge", "undated")
        ),
        session("too_old", date="20160731"),
        make_return_purchase("early", date="20170228"),
        make_return_purchase("edge", date="20170301"),
        make_return_purchase("undated", date=None),
        *[session("march_idle", date="20170301", timeonsite=3)] * 2,
        session("march_buyer", date="20170331", timeonsite=800),
        make_return_purchase("march_buyer", date="20171224"),
    ]
    data_dir = write(tmp_path, web_sessions=sessions)
    result_df = experiments.rolling_backtest(
        spark, data_dir, months=["201702", "201703", "201704"]
    )
    assert to_tuples(result_df) == [
        ("201702", 8, 0, 0, 0, None),
        ("201703", 8, 1, 2, 1, 1.0),
        ("201704", 10, 2, 0, 0, None),
    ]


def test_fold_features_are_point_in_time_correct(spark, messy_shop):
    sessions_df = read_sessions(spark, messy_shop)
    fold = build_monthly_folds(sessions_df, "20160801", ["201702", "201705"])["201705"]

    def build_expected(df, *date_range):
        periods = Periods(("19700101",) * 2, ("19700102",) * 2, score=date_range)
        return build_session_features(df, periods, ["score"]).select(LABEL, *FEATURES)

    assert_same_rows(
        fold.train,
        build_expected(sessions_df.where("date < '20170501'"), "20160801", "20170501"),
    )
    assert_same_rows(fold.test, build_expected(sessions_df, "20170501", "20170531"))


def assert_best_model_is_stored(spark, data_dir, leaderboard, name):
    experiment = Experiment(spark, data_dir)
    pdf = (
        experiment.store.load(name)
        .score(experiment.rows("logistic_rich", "eval", "score"))
        .toPandas()
    )
    aucs = [
        pairwise_auc(split_pdf.prob, split_pdf[LABEL])
        for _, split_pdf in pdf.groupby("split")
    ]
    assert list(leaderboard.place) == list(range(1, len(leaderboard) + 1))
    assert [leaderboard.roc_auc[0], leaderboard.test_auc[0]] == pytest.approx(aucs)
    assert leaderboard.test_auc[1:].isna().all()


def rank_candidates_by_auc(result_df):
    return (
        result_df.where("place IS NOT NULL")
        .toPandas()
        .sort_values(
            ["roc_auc", "candidate"], ascending=[False, True], ignore_index=True
        )
    )


def test_tuning_stores_best_candidate(spark, medium_shop, splits, tmp_path):
    leaderboard = rank_candidates_by_auc(
        tuning.tune_model(spark, medium_shop, str(tmp_path))
    )
    assert set(leaderboard.candidate) == set(tuning.CANDIDATES)
    assert leaderboard.roc_auc[0] > time_on_site_baseline_auc(splits["eval"])
    assert_best_model_is_stored(spark, medium_shop, leaderboard, "tuned")
    stored_row = (
        Table(spark, f"{tmp_path}/leaderboard")
        .read()
        .where("candidate = 'trees_6'")
        .first()
    )
    assert json.loads(stored_row.options)["max_tree_depth"] == 6


def test_search_tries_all_model_types_and_stores_best(spark, medium_shop, splits):
    result_df = tuning.automatic_model_search(spark, medium_shop)
    statuses = [row.status for row in result_df.collect()]
    leaderboard = rank_candidates_by_auc(result_df)
    assert statuses == ["finished"] * len(leaderboard) + ["skipped"] * (
        3 + 6 + 2 - len(leaderboard)
    )
    model_types = {json.loads(options)["model_type"] for options in leaderboard.options}
    assert model_types == {
        "logistic_reg",
        "boosted_tree_classifier",
        "neural_net",
        "ensemble",
    }
    assert leaderboard.roc_auc[0] > time_on_site_baseline_auc(splits["eval"])
    assert_best_model_is_stored(spark, medium_shop, leaderboard, "searched")


def test_search_raises_with_zero_time_budget(spark, messy_shop):
    with pytest.raises(
        ValueError, match="No candidate could be fitted within the time budget"
    ):
        tuning.automatic_model_search(spark, messy_shop, budget_seconds=0)


def test_search_reports_cancelled_and_skipped_trials(spark, monkeypatch):
    def make_stub_spec(fit_fn):
        return SimpleNamespace(describe=dict, fit=lambda training: fit_fn())

    monkeypatch.setattr(search.TrainingSet, "learn", lambda *args: None)
    monkeypatch.setattr(
        search,
        "measure",
        lambda name, options, model, _: Trial(name, options, "finished", model),
    )
    # Build a new query for each fit, since a cancelled DataFrame fails immediately if rerun.
    slow_spec = make_stub_spec(
        lambda: spark.range(10**15).selectExpr("max(hash(id))").toArrow()
    )
    fast_spec = make_stub_spec(object)
    candidate_groups = [
        {"instant": fast_spec},
        {"endless": slow_spec, "later": fast_spec},
    ]
    df = spark.range(1)
    deadline = time.monotonic() + 10
    trials = search.search(
        df, df, "id", {"raw": None}, slow_spec, candidate_groups, deadline
    )
    assert {trial.name: trial.status for trial in trials} == {
        "raw/probe": "cancelled",
        "raw/instant": "finished",
        "raw/endless": "cancelled",
        "raw/later": "skipped",
        "ensemble_of_2": "skipped",
    }


def test_job_exceeding_deadline_is_cancelled(spark):
    slow_df = spark.range(10**15).selectExpr("max(xxhash64(id))")
    assert run_with_deadline(spark, time.monotonic() + 1, slow_df.toArrow) is None
    assert run_with_deadline(spark, time.monotonic() + 600, spark.range(3).count) == 3
    with pytest.raises(Exception, match="on time"):
        run_with_deadline(
            spark,
            time.monotonic() + 600,
            spark.sql("SELECT raise_error('on time')").collect,
        )
    with pytest.raises(Exception, match="no_such_table"):
        run_with_deadline(
            spark,
            time.monotonic() + 1,
            lambda: time.sleep(1) or spark.table("no_such_table"),
        )
