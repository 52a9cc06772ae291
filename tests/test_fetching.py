"""Test how much data training and model jobs collect to the driver when rows span many tasks."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from comeback.functions.visits import VISITOR_ID
from comeback.jobs import JOBS
from comeback.models import blocks, boosting, splitting
from comeback.models.training import train
from comeback.operators import joins
from comeback.plans.modelling.catalog import Experiment
from tests.support import assert_same_rows, get_executed_plan

# A node's split decision takes seven numbers, whereas its histogram takes hundreds.
BYTES_PER_NODE = 64
# Allows for the partial loss sums from eight tasks.
BYTES_PER_STEP = 160
DEEP_FOREST_OPTIONS = {"num_parallel_tree": 8, "max_tree_depth": 6, "max_iterations": 2}


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected during the test."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


@pytest.fixture
def broadcast_rows(spark):
    """Return a callable listing the row count of each broadcast in the test so far, including automatic ones."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_scala_seq(sequence):
        return (sequence.apply(index) for index in range(sequence.size()))

    def get_last_execution_id():
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def get_broadcast_row_counts(first_execution_id):
        counts = []
        for execution_id in range(first_execution_id, get_last_execution_id()):
            nodes, values = iter_scala_seq(
                status_store.planGraph(execution_id).allNodes()
            ), status_store.executionMetrics(execution_id)
            for node in (node for node in nodes if node.name() == "BroadcastExchange"):
                metric_ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in iter_scala_seq(node.metrics())
                }
                values_by_id = {
                    pair._1(): pair._2() for pair in iter_scala_seq(values.toSeq())
                }
                counts.append(
                    int(
                        values_by_id.get(
                            metric_ids["number of output rows"], "0"
                        ).replace(",", "")
                    )
                )
        return counts

    return partial(get_broadcast_row_counts, get_last_execution_id())


@pytest.fixture
def visits(spark):
    """Return synthetic visits whose purchase probability depends on all three features."""
    return spark.range(40_000).selectExpr(
        "pmod(xxhash64(id, 1), 20) AS pages",
        "pmod(xxhash64(id, 2), 25) AS seconds",
        "STRING(id % 200) AS site",
        "INT(pmod(xxhash64(id), 40) < pages * seconds % 17 + id % 200 / 10) AS buys",
    )


def estimate_split_decision_bytes(forest):
    return sum(
        BYTES_PER_NODE * len(trees.value) + BYTES_PER_STEP for trees in forest.groves
    )


def test_distributed_training_finds_same_splits_and_collects_only_splits(
    visits, fetched, configure, monkeypatch
):
    baseline_model = train(
        visits, "boosted_tree_classifier", "buys", **DEEP_FOREST_OPTIONS
    )
    original_task_sums = blocks.ArrowBlocks.task_sums
    evicted_rdds = []

    def evict_cache_then_sum(*args):
        cached_rdds = visits.sparkSession.sparkContext._jsc.getPersistentRDDs().values()
        evicted_rdds.extend(rdd.unpersist(True) for rdd in cached_rdds)
        return original_task_sums(*args)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(blocks.ArrowBlocks, "task_sums", evict_cache_then_sum)
    monkeypatch.setattr(splitting, "VALUES_PER_TASK", 10_000)
    fetched.clear()
    distributed_model = train(
        visits, "boosted_tree_classifier", "buys", **DEEP_FOREST_OPTIONS
    )
    assert (
        evicted_rdds
        and distributed_model.depth == 6
        and sum(fetched) <= estimate_split_decision_bytes(distributed_model)
    )
    for actual, expected in zip(
        distributed_model.groves, baseline_model.groves, strict=True
    ):
        for name, values in vars(expected).items():
            np.testing.assert_allclose(getattr(actual, name), values, atol=1e-9)


def test_regression_collect_size_does_not_grow_with_task_count(
    visits, fetched, configure
):
    baseline_model = train(visits, "logistic_reg", "buys")
    single_task_bytes = max(fetched)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    distributed_model = train(visits, "logistic_reg", "buys")
    assert max(fetched) < 1.1 * single_task_bytes
    assert distributed_model.objective == pytest.approx(
        baseline_model.objective, abs=1e-12
    )


def test_forest_broadcasts_only_informative_levels(spark, broadcast_rows):
    # Synthetic referrers: one good, one bad, and 5,000 with a single non-converting visitor each.
    visits_df = spark.range(15_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'good' WHEN 1 THEN 'bad' ELSE STRING(id) END AS site",
        "INT(id % 12 = 0) AS buys",
    )
    forest = train(
        visits_df, "boosted_tree_classifier", "buys", max_iterations=1, max_tree_depth=2
    )
    bins = {row.site: row["_bins"][0] for row in forest.with_bins(visits_df).collect()}
    assert bins.pop("bad") < forest.binning.neutral < bins.pop("good")
    assert list(bins.values()) == [forest.binning.neutral] * 5000
    assert broadcast_rows() == [2, 2]


def test_regression_does_not_broadcast_high_cardinality_levels(spark, broadcast_rows):
    # Synthetic visits with two high-cardinality categorical features and one with three levels.
    visits_df = spark.range(6000).selectExpr(
        "IF(id % 2 = 0, 'direct', STRING(pmod(xxhash64(id, 1), 500))) AS site",
        "STRING(pmod(xxhash64(id, 2), 300)) AS campaign",
        "STRING(id % 3) AS device",
        "INT(pmod(xxhash64(id), 10) <= id % 3) AS buys",
    )
    model = train(visits_df, "logistic_reg", "buys", l2_reg=0.01, shared_levels=3)
    assert set(broadcast_rows()) == {3}
    scored = model.score(visits_df).toPandas()
    terms = model.terms().toPandas()
    for feature in ("site", "campaign", "device"):
        gradients = (scored.prob - scored.buys).groupby(scored[feature]).sum() / len(
            scored
        )
        weights = terms[terms.feature == feature].set_index("level").weight
        assert (gradients + 0.01 * weights).abs().max(skipna=False) < 1e-7


def test_model_views_reuse_one_buyers_broadcast(spark, messy_shop, monkeypatch):
    monkeypatch.setattr(joins, "_AUTOMATIC_BROADCAST_BYTES", 0)
    plan = get_executed_plan(JOBS["query_model_views"](spark, messy_shop))
    assert plan.count("Scan ExistingRDD[fullvisitorid") == 1


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "job",
    [
        "evaluate_boosted_forest",
        "predict_boosted_forest",
        "explain_stored_model",
        "compare_stored_predictions",
    ],
)
def test_forest_training_job_does_not_collect_histograms(
    spark, messy_shop, tmp_path, fetched, configure, monkeypatch, job
):
    original_grow = boosting._grow
    collected_sizes = []

    def grow_spy(*args):
        fetched.clear()
        trees = original_grow(*args)
        collected_sizes.extend(fetched)
        return trees

    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(boosting, "_grow", grow_spy)
    assert JOBS[job](spark, messy_shop, model_dir=str(tmp_path)).count()
    forest = Experiment(spark, messy_shop, str(tmp_path)).store.load("boosted_forest")
    assert 0 < sum(collected_sizes) <= estimate_split_decision_bytes(forest)


@pytest.mark.parametrize(
    "job",
    [
        "evaluate_boosted_forest",
        "predict_boosted_forest",
        "explain_stored_model",
        "compare_stored_predictions",
    ],
)
def test_model_job_does_not_broadcast_buyers_on_large_input(
    spark, messy_shop, tmp_path, configure, monkeypatch, job
):
    original_broadcast = broadcast
    broadcast_columns = set()

    def broadcast_spy(df):
        broadcast_columns.update(df.columns)
        return original_broadcast(df)

    def train_and_run_job(model_dir):
        experiment = Experiment(spark, messy_shop, model_dir)
        experiment.train("boosted_forest", max_iterations=1, max_tree_depth=2)
        return JOBS[job](spark, messy_shop, model_dir=model_dir).toArrow()

    expected = train_and_run_job(str(tmp_path / "few"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "_AUTOMATIC_BROADCAST_BYTES", 0)
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    assert_same_rows(train_and_run_job(str(tmp_path / "many")), expected)
    assert len(expected) and broadcast_columns and VISITOR_ID not in broadcast_columns
