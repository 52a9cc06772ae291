"""Tests for the trainers, using independent single-node references, and for the model store."""

import numpy as np
import pandas as pd
import pytest

from comeback.models import blocks
from comeback.models.design import ConvergenceError
from comeback.models.ensemble import Ensemble
from comeback.models.evaluation import MEAN_LOG_LOSS
from comeback.models.store import ModelStore
from comeback.models.training import ModelSpec, train
from comeback.operators import joins
from comeback.session import create_local_df
from tests.support import assert_same_rows, mean_log_loss, pairwise_auc

VISIT_SCHEMA = "pages BIGINT, seconds DOUBLE, constant BIGINT, site STRING, land STRING, buys BIGINT"
SITES = [None, "", "a", "A", "x=y"]
EDGE_CASE_ROWS = [
    (None, None, None, None, None, None),
    (10**12, float("nan"), -5, "never seen", "", 1),
    (-(10**12), 1e300, 7, "", "never seen", 0),
    (1, float("-inf"), 7, "a", "N", 0),
]
SMALL_FOREST_OPTIONS = {
    "num_parallel_tree": 4,
    "max_tree_depth": 3,
    "max_iterations": 2,
}


def generate_visits(seed, size=1500):
    """Generate synthetic visits with effects for pages and site and a seconds-land interaction."""
    rng = np.random.default_rng(seed)
    pages = rng.integers(1, 9, size)
    seconds = rng.exponential(100, size).round()
    site = rng.integers(0, len(SITES), size)
    country = rng.integers(0, 2, size)
    log_odds = (
        0.3 * pages + 0.4 * site - 3 + np.where(country, 1, -1) * (seconds - 100) / 40
    )
    labels = rng.random(size) < 1 / (1 + np.exp(-log_odds))
    return [
        (None if p == 4 else int(p), s, 7, SITES[i], "NS"[j], int(label))
        for p, s, i, j, label in zip(pages, seconds, site, country, labels, strict=True)
    ]


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_df(spark, generate_visits(1), VISIT_SCHEMA)


def fit_reference_logistic_regression(pdf, l2_reg):
    """Fit a logistic regression on a dense one-hot matrix; return probabilities and objective."""
    numeric = pdf[["pages", "seconds"]].astype(float)
    numeric = numeric.fillna(numeric.mean())
    dummies = pd.get_dummies(pdf[["site", "land"]].map(repr))
    design = np.c_[
        np.ones(len(pdf)), (numeric - numeric.mean()) / numeric.std(ddof=0), dummies
    ]
    penalty = np.diag([0] + [l2_reg] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - pdf.buys) / len(pdf) + penalty @ weights
        hessian = (design.T * probs * (1 - probs)) @ design / len(pdf) + penalty
        weights -= np.linalg.pinv(hessian, rcond=1e-10) @ gradient
    return probs, mean_log_loss(probs, pdf.buys) + weights @ penalty @ weights / 2


@pytest.mark.parametrize("l2_reg", [0, 0.05])
def test_logistic_regression_converges_to_optimum(rows, l2_reg):
    model = train(rows, "logistic_reg", "buys", l2_reg=l2_reg)
    scored_pdf = model.score(rows).toPandas()
    probs, objective = fit_reference_logistic_regression(scored_pdf, l2_reg)
    assert scored_pdf.prob.to_numpy() == pytest.approx(probs, abs=1e-8)
    assert model.objective == pytest.approx(objective, abs=1e-10)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("module", "limit"),
    [(blocks, "MAX_FETCHED_VALUES"), (joins, "MAX_BROADCAST_BYTES")],
)
def test_logistic_regression_matches_reference_above_size_limits(
    rows, monkeypatch, module, limit
):
    monkeypatch.setattr(module, limit, 0)
    model = train(rows, "logistic_reg", "buys", l2_reg=0.01)
    scored_pdf = model.score(rows).toPandas()
    probs, objective = fit_reference_logistic_regression(scored_pdf, 0.01)
    assert scored_pdf.prob.to_numpy() == pytest.approx(probs, abs=1e-5)
    assert model.objective == pytest.approx(objective, abs=1e-8)


def test_high_cardinality_weights_converge_to_optimum(spark):
    df = spark.range(20_000).selectExpr(
        "IF(id % 3 = 0, 'direct', STRING(id % 4999)) AS site",
        "STRING(id % 7) AS land",
        "INT(pmod(xxhash64(id), 20) <= id % 7) AS buys",
    )
    model = train(df, "logistic_reg", "buys", l2_reg=0.001)
    scored_pdf = model.score(df).toPandas()
    gradient = (scored_pdf.prob - scored_pdf.buys).groupby(scored_pdf.site).sum() / len(
        scored_pdf
    )
    weights = (
        model.terms().where("feature = 'site'").toPandas().set_index("level").weight
    )
    assert len(weights) == 5000 and (gradient + 0.001 * weights).abs().max() < 1e-10


def generate_high_cardinality_visits(spark, start, end):
    """Generate visits with thousands of rare sites, many single-class, each tied to one medium."""
    return (
        spark.range(start, end)
        .selectExpr(
            "id",
            "IF(id % 3 = 0, -1, pmod(xxhash64(id, 1), 3001)) AS number",
            "STRING(number) AS site",
            "STRING(number % 4) AS medium",
            "STRING(id % 7) AS land",
            "id % 11 AS pages",
            "INT(pmod(xxhash64(id), 30) <= id % 7 + id % 11) AS buys",
        )
        .drop("number")
    )


def test_unregularized_rare_level_fit_converges_quickly_and_is_partition_invariant(
    spark, configure, monkeypatch
):
    original_sum, shapes = blocks.ArrowBlocks.sum, []

    def spy_sum(self, summarize, shape):
        shapes.append(shape)
        return original_sum(self, summarize, shape)

    monkeypatch.setattr(blocks.ArrowBlocks, "sum", spy_sum)

    def fit_and_score_holdout():
        shapes.clear()
        model = train(
            generate_high_cardinality_visits(spark, 0, 20_000).drop("id"),
            "logistic_reg",
            "buys",
        )
        assert len(shapes) <= 15 and shapes[0][-1] == 2 + 256 + 5 + 7
        return (
            model.score(generate_high_cardinality_visits(spark, 20_000, 22_000))
            .toPandas()
            .sort_values("id")
            .prob
        )

    baseline_probs = fit_and_score_holdout()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 500)
    monkeypatch.setattr(blocks, "MAX_FETCHED_VALUES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert list(fit_and_score_holdout()) == pytest.approx(
        list(baseline_probs), abs=1e-6
    )


def test_converges_when_multiple_categorical_features_have_rare_levels(rows):
    model = train(rows, "logistic_reg", "buys", shared_levels=1)
    scored_pdf = model.score(rows).toPandas()
    probs, objective = fit_reference_logistic_regression(scored_pdf, 0)
    assert scored_pdf.prob.to_numpy() == pytest.approx(probs, abs=1e-6)
    assert model.objective == pytest.approx(objective, abs=1e-9)


def test_raises_convergence_error_at_max_iterations(rows):
    with pytest.raises(ConvergenceError, match="not converged in 2 passes"):
        train(rows, "logistic_reg", "buys", max_iterations=2)


def test_separable_classes_give_finite_weights_and_near_zero_loss(spark):
    data = [("rare buyer", 1), *[("common", 0)] * 500, *[("also buys", 1)] * 3]
    model = train(
        create_local_df(spark, data, "site STRING, buys BIGINT"), "logistic_reg", "buys"
    )
    weights = {term.level: term.weight for term in model.terms().collect()}
    assert weights["common"] == 0 and 10 < weights["rare buyer"] < 50
    assert model.objective < 1e-6


def test_stump_leaf_values_match_closed_form(spark):
    counts = {(0, 0): 30, (0, 1): 10, (1, 0): 10, (1, 1): 30}
    rows = [key for key, count in counts.items() for _ in range(count)]
    rows = create_local_df(spark, rows, "x BIGINT, buys BIGINT")
    options = {"max_iterations": 1, "learn_rate": 0.5, "l2_reg": 6.0}
    model = train(rows, "boosted_tree_classifier", "buys", **options)
    # At the initial probability of 0.5, each leaf has gradient magnitude 10 and Hessian 10.
    prob = 1 / (1 + np.exp(-0.5 * 10 / (10 + 6)))
    assert_same_rows(
        model.score(rows).select("x", "prob").distinct(), [(0, 1 - prob), (1, prob)]
    )


def test_max_leaf_value_clips_leaf_values(spark):
    df = create_local_df(spark, [(0, 0)] * 95 + [(1, 1)] * 5, "x BIGINT, buys BIGINT")
    options = {"max_iterations": 1, "l2_reg": 0.0, "min_tree_child_weight": 0.0}
    for limit, expected_max in [(2.0, 2), (float("inf"), 20)]:
        model = train(
            df, "boosted_tree_classifier", "buys", max_leaf_value=limit, **options
        )
        assert model.groves[0].value.max() == pytest.approx(expected_max)


def test_boosting_stops_early_when_training_loss_plateaus(spark):
    counts = {(0, 0): 30, (0, 1): 10, (1, 0): 10, (1, 1): 30}
    rows = [key for key, count in counts.items() for _ in range(count)]
    rows = create_local_df(spark, rows, "x BIGINT, buys BIGINT")
    # Successive boosting rounds reduce the loss by 13.6%, 4.2%, 1.4% and 0.4%.
    assert (
        len(
            train(
                rows, "boosted_tree_classifier", "buys", learn_rate=0.5, l2_reg=0
            ).groves
        )
        == 4
    )


def fit_reference_tree(features, gradient, hessian, depth, l2_reg):
    """Fit a tree with exact greedy splits and return each row's leaf value."""

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + l2_reg)

    leaf_values = np.full(len(gradient), -gradient.sum() / (hessian.sum() + l2_reg))
    splits = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    if depth and splits:
        left = max(splits, key=lambda mask: score_node(mask) + score_node(~mask))
        for mask in (
            (left, ~left)
            if score_node(left) + score_node(~left) > score_node(left | ~left)
            else ()
        ):
            subset = features[mask], gradient[mask], hessian[mask]
            leaf_values[mask] = fit_reference_tree(*subset, depth - 1, l2_reg)
    return leaf_values


@pytest.mark.usefixtures("many_partitions")
def test_boosted_trees_match_single_node_reference(spark):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 4, (900, 3))
    labels = (
        rng.random(900) < (2 + features[:, 0] * features[:, 1] + features[:, 2]) / 16
    ) * 1
    df = create_local_df(
        spark, np.c_[features, labels].tolist(), "a INT, b INT, c INT, buys INT"
    )
    options = {
        "max_tree_depth": 3,
        "max_iterations": 3,
        "learn_rate": 0.5,
        "l2_reg": 2.0,
    }
    model = train(df, "boosted_tree_classifier", "buys", min_split_loss=0, **options)

    margin = np.full(900, np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(3):
        prob = 1 / (1 + np.exp(-margin))
        derivatives = prob - labels, prob * (1 - prob)
        margin += 0.5 * fit_reference_tree(features, *derivatives, depth=3, l2_reg=2.0)
    probs = 1 / (1 + np.exp(-margin))
    expected = [
        (*row, prob) for row, prob in zip(features.tolist(), probs, strict=True)
    ]
    assert_same_rows(model.score(df).select("a", "b", "c", "prob"), expected)
    assert model.log_loss == pytest.approx(mean_log_loss(probs, labels))


def test_parallel_trees_differ_and_each_option_takes_effect(rows):
    def fit(**overrides):
        return train(
            rows, "BOOSTED_TREE_CLASSIFIER", "buys", **SMALL_FOREST_OPTIONS | overrides
        )

    forest = fit()
    assert (forest.n_trees, forest.depth) == (8, 3)
    assert all(len(set(trees.value[: trees.n_trees])) == 4 for trees in forest.groves)
    assert fit(max_tree_depth=1).depth == 1
    assert fit(num_parallel_tree=2).n_trees == 4
    assert fit(L2_reg=50).log_loss > forest.log_loss


def test_forest_is_partition_invariant(rows, configure, monkeypatch):
    baseline_model = train(
        rows, "boosted_tree_classifier", "buys", **SMALL_FOREST_OPTIONS
    )
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        }
    )
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 30)
    monkeypatch.setattr(blocks, "MAX_FETCHED_VALUES", 0)
    partitioned_model = train(
        rows, "boosted_tree_classifier", "buys", **SMALL_FOREST_OPTIONS
    )
    assert_same_rows(partitioned_model.score(rows), baseline_model.score(rows))


def test_training_tolerates_cache_eviction_before_every_pass(spark, rows, monkeypatch):
    baseline_model = train(
        rows, "boosted_tree_classifier", "buys", **SMALL_FOREST_OPTIONS
    )
    original_sum_sparse = blocks.ArrowBlocks.sum_sparse
    evicted_rdds = []

    def evict_and_sum(*args):
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs().values()
        evicted_rdds.extend(rdd.unpersist(True) for rdd in cached_rdds)
        return original_sum_sparse(*args)

    monkeypatch.setattr(blocks.ArrowBlocks, "sum_sparse", evict_and_sum)
    model = train(rows, "boosted_tree_classifier", "buys", **SMALL_FOREST_OPTIONS)
    assert evicted_rdds and model.log_loss == pytest.approx(baseline_model.log_loss)


@pytest.fixture(scope="module")
def models(rows):
    base_models = {
        "linear": train(rows, "logistic_reg", "buys"),
        "forest": train(rows, "boosted_tree_classifier", "buys", num_parallel_tree=4),
        "network": train(rows, "neural_net", "buys"),
    }
    return base_models | {"ensemble": Ensemble(list(base_models.values()))}


@pytest.mark.parametrize("name", ["forest", "network", "ensemble"])
def test_nonlinear_models_capture_interaction_on_holdout(spark, models, name):
    holdout_df = create_local_df(spark, generate_visits(2), VISIT_SCHEMA)
    pdf = models[name].score(models["linear"].score(holdout_df, "linear")).toPandas()
    assert pairwise_auc(pdf.prob, pdf.buys) > pairwise_auc(pdf.linear, pdf.buys) + 0.1


@pytest.mark.parametrize("name", ["linear", "forest", "network", "ensemble"])
def test_save_and_load_preserves_predictions_on_unlabelled_edge_cases(
    spark, models, tmp_path, name
):
    unlabelled_df = create_local_df(
        spark, generate_visits(3, 20) + EDGE_CASE_ROWS, VISIT_SCHEMA
    ).drop("buys")
    ModelStore(spark, str(tmp_path / "new")).save("shop.returns", models[name])
    loaded_model = ModelStore(spark, str(tmp_path / "new")).load("shop.returns")
    predictions_df = loaded_model.predict(unlabelled_df)
    assert predictions_df.columns == [
        *unlabelled_df.columns,
        "predicted_buys",
        "predicted_buys_probs",
    ]

    probs = []
    for *_, predicted, (positive, negative) in predictions_df.collect():
        assert (positive.label, negative.label, predicted) == (
            1,
            0,
            positive.prob > 0.5,
        )
        assert (
            0 <= positive.prob <= 1
            and positive.prob + negative.prob == pytest.approx(1)
        )
        probs.append(positive.prob)
    assert sorted(probs) == sorted(
        row.prob for row in models[name].score(unlabelled_df).collect()
    )


def test_log_loss_is_exact_for_extreme_outlier(spark, models):
    outlier_df = create_local_df(
        spark, [(2000, 1.0, 7, "a", "N", 0)], VISIT_SCHEMA.replace("buys", "label")
    )
    for model in (models["linear"], Ensemble([models["linear"]] * 2)):
        scored_df = model.log_odds(outlier_df, "log_odds")
        loss, log_odds = scored_df.selectExpr(MEAN_LOG_LOSS, "max(log_odds)").first()
        assert loss == pytest.approx(log_odds) and log_odds > 300


def test_training_treats_infinity_as_missing(rows):
    def compute_objective(sql_literal):
        modified_df = rows.selectExpr(
            f"IF(pages = 1, DOUBLE({sql_literal}), seconds) AS seconds", "buys"
        )
        return train(modified_df, "logistic_reg", "buys").objective

    assert compute_objective("'inf'") == pytest.approx(compute_objective("NULL"))


def test_save_overwrites_model_with_same_name(spark, models, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No model named 'best'"):
        store.load("best")
    store.save("best", models["forest"])
    store.save("best", models["linear"])
    assert store.load("best").model_type == "logistic_reg"
    with pytest.raises(ValueError, match="not a model name"):
        store.load("../best")


@pytest.mark.parametrize(
    "model_type", ["logistic_reg", "boosted_tree_classifier", "neural_net"]
)
@pytest.mark.parametrize("condition", ["buys = 0", "buys = 1", "false"])
def test_training_requires_both_classes(rows, model_type, condition):
    with pytest.raises(ValueError, match="needs both classes of buys"):
        train(rows.where(condition), model_type, "buys")


@pytest.mark.parametrize("label", ["2 * buys", "nullif(buys, 0)"])
def test_rejects_non_binary_labels(rows, label):
    with pytest.raises(ValueError, match="neither 0 nor 1"):
        train(rows.selectExpr("pages", f"{label} AS buys"), "logistic_reg", "buys")


@pytest.mark.parametrize(
    ("model_type", "options", "message"),
    [
        ("k_means", {}, "Unknown model type"),
        ("logistic_reg", {"max_tree_depth": 3}, r"no options \['max_tree_depth'\]"),
        ("logistic_reg", {"l2_reg": -1}, "must not be negative"),
        ("boosted_tree_classifier", {"num_parallel_tree": 0}, "from 1 to 32"),
        ("boosted_tree_classifier", {"max_tree_depth": 30}, "must not exceed"),
        ("neural_net", {"hidden_units": ()}, "must be given"),
    ],
)
def test_rejects_unknown_model_types_and_invalid_options(model_type, options, message):
    with pytest.raises(ValueError, match=message):
        ModelSpec(model_type, **options)
