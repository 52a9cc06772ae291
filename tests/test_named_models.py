"""Tests for training, applying, querying, refreshing and explaining named models."""

import random
from itertools import combinations
from math import comb

import numpy as np
import pytest

from comeback.functions.visits import LABEL, VISIT_KEY
from comeback.models import explanation
from comeback.models.store import ModelStore
from comeback.operators.features import (
    FEATURES,
    SESSION_ID,
    Periods,
    build_scoring_features,
)
from comeback.plans.modelling import named
from comeback.session import create_local_df
from comeback.sources.inputs import read_input
from comeback.sources.schemas import SESSION_SCHEMA
from comeback.sources.sessions import read_sessions
from comeback.sources.tables import Table
from tests.shops import make_messy_tables, session, update, write
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    mean_log_loss,
    pairwise_auc,
    crash_before_commit,
)

FOREST_OPTIONS = '{"num_parallel_tree": 2, "min_split_loss": 0, "max_tree_depth": 3, "max_iterations": 2}'
FOREST_PARAMETERS = {"model_type": "Boosted_Tree_Classifier", "options": FOREST_OPTIONS}
VISIT_SCHEMA = ", ".join(
    map(" ".join, zip(FEATURES, ["LONG"] * 4 + ["STRING"] * 5, strict=True))
)
BASELINE_VISIT = (0, 0, 10, 1, "a", "a", "A", "a", "")
EFFECT_COLUMNS = [f"effect_{name}" for name in FEATURES]


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def summary(spark, messy_shop, model_dir):
    return named.train_model(
        spark, messy_shop, model_dir, name="shop.forest", **FOREST_PARAMETERS
    ).first()


@pytest.fixture(scope="module")
def model(spark, model_dir, summary):
    return ModelStore(spark, model_dir).load(summary.model)


@pytest.fixture(scope="module")
def splits(spark, messy_shop, model):
    features_df = spark.createDataFrame(
        run_reference_sql("session_features", messy_shop)
    )
    return dict(list(model.score(features_df).toPandas().groupby("split")))


def test_training_summary_matches_stored_model(spark, model_dir, summary, splits):
    train_pdf = splits["train"]
    eval_pdf = splits["eval"]
    assert summary[1:5] == ("boosted_tree_classifier", "20160801", "20170430", 9)
    assert summary[5:8] == (len(train_pdf), train_pdf[LABEL].sum(), 3)
    assert summary.log_loss == pytest.approx(
        mean_log_loss(train_pdf.prob, train_pdf[LABEL])
    )
    assert summary.roc_auc == pytest.approx(
        pairwise_auc(eval_pdf.prob, eval_pdf[LABEL])
    )
    assert (
        ModelStore(spark, model_dir).card(summary.model).options["num_parallel_tree"]
        == 2
    )


def test_rejects_invalid_names_and_train_eval_overlap(
    spark, messy_shop, model_dir, summary
):
    with pytest.raises(ValueError, match=r"Unknown columns \['colour'\]"):
        named.train_model(spark, messy_shop, features=["colour", "medium"])
    with pytest.raises(ValueError, match="both the label and a feature"):
        named.train_model(spark, messy_shop, label="bounces")
    with pytest.raises(FileNotFoundError, match="No model named 'logistic_rich'"):
        named.apply_named_model(
            spark, messy_shop, None, model_dir, name="logistic_rich"
        )
    overlapping = Periods(train=("20160801", "20170101"), eval=("20170430", "20170630"))
    with pytest.raises(ValueError, match="was trained on 20160801 to 20170430"):
        named.apply_named_model(
            spark, messy_shop, None, model_dir, overlapping, summary.model
        )


def test_stored_model_produces_target_audience(
    spark, messy_shop, model_dir, summary, splits, tmp_path
):
    dirs = messy_shop, str(tmp_path), model_dir
    result_df = named.apply_named_model(spark, *dirs, name=summary.model)
    actual_pdf = result_df.toPandas().sort_values("score_rank")
    n_targets = -(-6 * len(splits["score"]) // 100)
    expected_pdf = splits["score"].sort_values(
        ["prob", SESSION_ID], ascending=[False, True]
    )
    columns = [SESSION_ID, "prob"]
    assert actual_pdf[columns].values.tolist() == expected_pdf[columns].values.tolist()
    assert list(actual_pdf.targeted) == [
        rank < n_targets for rank in range(len(expected_pdf))
    ]
    assert set(actual_pdf.eval_auc) == {summary.roc_auc}
    tables = ("evaluation", "predictions", "targets", "lift")
    row_counts = [
        Table(spark, f"{tmp_path}/{table}").read().count() for table in tables
    ]
    assert row_counts == [1, len(actual_pdf), n_targets, 1]


def test_stored_model_is_queryable_through_sql_views(
    spark, messy_shop, model_dir, summary, splits
):
    result_df = named.query_model_views(
        spark, messy_shop, model_dir, names=[summary.model]
    )
    expected = [
        (
            pdf.channelgrouping.iloc[0],
            len(pdf),
            int(pdf[LABEL].sum()),
            int(sum(pdf.prob > 0.5)),
        )
        + (pdf.prob.sum(), pdf.prob.max(), summary.roc_auc)
        for _, pdf in splits["score"].groupby("channelgrouping", dropna=False)
    ]
    assert_same_rows(result_df.drop("model", "model_quality"), expected)
    assert "roc_auc" in spark.table("shop_forest_evaluations").columns


def test_incremental_refresh_matches_full_recompute(
    spark, model_dir, summary, model, tmp_path
):
    tables = make_messy_tables()
    tables["web_sessions"].append(session("leaves", date="20170701"))
    tables["session_updates"] += [
        update(9001, 1, session("leaves", date="20170702")),
        update(9002, 2, session("leaves", date="20170702", newvisits=None)),
        update(9003, 0, session("joins", date="20170801")),
    ]
    random.Random(1).shuffle(tables["session_updates"])
    data_dir = write(tmp_path / "in", web_sessions=tables["web_sessions"])
    args = spark, data_dir, str(tmp_path / "out"), model_dir
    write(data_dir, session_updates=tables["session_updates"][::2])
    with crash_before_commit("predictions_updates", write_number=2):
        named.refresh_predictions(*args, name=summary.model)
    write(data_dir, session_updates=tables["session_updates"][1::2])
    result = named.refresh_predictions(*args, name=summary.model).toArrow()

    merged = (
        run_reference_sql("updated_sessions", data_dir)
        .select(SESSION_SCHEMA.names)
        .to_pylist()
    )
    features_df = build_scoring_features(
        read_sessions(spark, write(tmp_path / "merged", web_sessions=merged))
    )
    expected_df = model.score(features_df).select(*VISIT_KEY, *FEATURES, "prob")
    assert_same_rows(result.drop_columns("updated"), expected_df)
    updated_keys = {
        (row["fullvisitorid"], row["visitid"]) for row in tables["session_updates"]
    }
    for row in result.to_pylist():
        assert row["updated"] == (
            (row["fullvisitorid"], row["visitid"]) in updated_keys
        )


def test_effects_match_brute_force_shapley_values(spark, model, summary):
    visits = [
        (6, 1, 900, None, None, "x=y", "never seen", "", "it's"),
        (0, 1, *BASELINE_VISIT[2:]),
    ]
    subsets = [
        frozenset(indices)
        for size in range(10)
        for indices in combinations(range(9), size)
    ]
    baseline_df = create_local_df(spark, [BASELINE_VISIT], VISIT_SCHEMA)
    visits_df = create_local_df(spark, visits, VISIT_SCHEMA)
    explained = explanation.explain_boosted(
        visits_df, summary.model, model, baseline_df
    ).collect()
    for visit, row in zip(visits, explained, strict=True):
        samples = [
            tuple((visit if i in subset else BASELINE_VISIT)[i] for i in range(9))
            for subset in subsets
        ]
        samples_df = create_local_df(spark, samples, VISIT_SCHEMA)
        scored_df = model.log_odds(samples_df, "z").select(*FEATURES, "z")
        log_odds_by_sample = {
            tuple(sample[:9]): sample.z for sample in scored_df.collect()
        }
        log_odds = {
            subset: log_odds_by_sample[sample]
            for subset, sample in zip(subsets, samples, strict=True)
        }
        shapley_values = [
            sum(
                (log_odds[s | {i}] - log_odds[s]) / (9 * comb(8, len(s)))
                for s in subsets
                if i not in s
            )
            for i in range(9)
        ]
        assert (row.base, row.log_odds) == pytest.approx(
            (log_odds[subsets[0]], log_odds[subsets[-1]])
        )
        assert [row[name] for name in EFFECT_COLUMNS] == pytest.approx(
            shapley_values, abs=1e-12
        )
    assert (
        np.count_nonzero(explained[0][-9:])
        > 2
        >= np.count_nonzero(explained[1][-9:]) + 1
    )


def test_imported_tree_explanation_matches_hand_computed_values(spark, tmp_path):
    nodes = [
        dict(
            feature="pageviews", threshold=5, null_left=False, left_node=1, right_node=2
        ),
        {"leaf": 1.0},
        {
            "feature": "medium",
            "levels": ["a"],
            "null_left": True,
            "left_node": 3,
            "right_node": 4,
        },
        {"leaf": 3.0},
        {"leaf": 9.0},
    ]
    data_dir = write(
        tmp_path, imported_trees=[{"tree_id": 1, "model": "m", "nodes": nodes}]
    )
    visit = (3, 0, 10, None, "a", "b", "A", "a", "")
    # Both visits are equally frequent, so the baseline takes the lowest non-null values.
    baseline_df = explanation.compute_baseline_visit(
        create_local_df(spark, [visit, BASELINE_VISIT], VISIT_SCHEMA)
    )
    assert baseline_df.first() == BASELINE_VISIT
    visits_df = create_local_df(spark, [visit], VISIT_SCHEMA)
    trees_df = read_input(spark, data_dir, "imported_trees")
    # Marginal contributions when added first or second: 2 or 8 for pageviews, 0 or 6 for medium.
    expected = ("m", *visit, 1.0, 9.0, 0.0, 0.0, 0.0, 5.0, 0.0, 3.0, 0.0, 0.0, 0.0)
    assert explanation.explain_imported(visits_df, trees_df, baseline_df).collect() == [
        expected
    ]
