"""Query plan tests for properties small results cannot show, such as pruning and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from comeback.jobs import JOBS
from comeback.models.encoding import ModelInputs, TrainingSet
from comeback.models.logistic import LogisticOptions, fit_logistic_family
from comeback.operators import joins, loading
from comeback.operators.estimates import estimate_auc
from comeback.operators.features import build_session_features
from comeback.operators.labels import with_label
from comeback.operators.ordering import with_range_slice
from comeback.operators.roc import roc_auc
from comeback.operators.scores import with_outcome
from comeback.sources.inputs import read_input
from comeback.sources.sessions import read_sessions
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def kiosk_sessions(spark):
    """Return skewed sessions in which one visitor ID accounts for a third of the rows."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 'kiosk', STRING(id)) AS fullvisitorid",
        "xxhash64(id) AS visitid",
        "named_struct('transactions', id % 2, 'newvisits', IF(id % 5 = 0, NULL, 1)) AS totals",
    )


@pytest.mark.parametrize("attach", [with_label, with_outcome])
def test_label_join_splits_skewed_partition(kiosk_sessions, attach, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    labelled_df = attach(
        kiosk_sessions.select("fullvisitorid", "visitid"), kiosk_sessions
    )
    assert "Join(skew=true)" in get_executed_plan(
        labelled_df.groupBy("fullvisitorid").max()
    )


def test_range_slices_stay_balanced_with_skewed_scores(kiosk_sessions, many_partitions):
    scores_df = kiosk_sessions.selectExpr(
        "IF(rand(1) < 0.8, 0.07, rand(2)) AS score", "visitid"
    )
    slice_sizes_df = (
        with_range_slice(scores_df, ["score", "visitid"]).groupBy("slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2 * 60_000 / 32


def test_broadcasts_only_when_measured_size_is_within_limit(spark, monkeypatch):
    def get_join_plan():
        filtered_df = spark.range(10_000_000).filter("id < 9")
        return get_executed_plan(
            spark.range(99).join(joins.broadcast_if_small(filtered_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_session_features_prune_products_and_push_down_filters(spark, small_shop):
    plan = get_executed_plan(
        build_session_features(read_sessions(spark, small_shop), splits=["eval"])
    )
    assert "product" not in "".join(re.findall("ReadSchema: .*", plan))
    assert (
        "EqualTo(totals.newvisits,1)" in plan
        and "GreaterThanOrEqual(date,20170501)" in plan
    )


@pytest.mark.parametrize(
    ("name", "leaves"),
    [
        ("conversion_rate", "fullvisitorid transactions"),
        ("return_buyer_label", "fullvisitorid transactions newvisits"),
        ("checkout_progress", "fullvisitorid visitid action_type"),
        (
            "top_products",
            "v2productname v2productcategory productquantity localproductrevenue",
        ),
        ("browsed_then_bought", "fullvisitorid newvisits action_type v2productname"),
        (
            "visitor_history_features",
            "fullvisitorid visitstarttime transactions timeonsite",
        ),
    ],
)
def test_job_reads_only_required_fields(spark, small_shop, name, leaves):
    plan = get_executed_plan(JOBS[name](spark, small_shop))
    read_schemas = "".join(re.findall("ReadSchema: .*", plan))
    assert set(re.findall(r"(\w+):(?:string|bigint)", read_schemas)) == set(
        leaves.split()
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_nest_logs_uses_two_shuffles(spark, small_shop, monkeypatch):
    monkeypatch.setattr(loading, "checkpoint", lambda df: df)
    logs = [
        read_input(spark, small_shop, log)
        for log in ("visit_log", "hit_log", "product_log")
    ]
    assert (
        get_executed_plan(loading.nest_logs(*logs).sessions).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_logistic_family_scores_with_one_scan_and_one_join_per_categorical_feature(
    spark,
):
    df = spark.range(200).selectExpr(
        "id", "STRING(id % 3) AS site", "INT(id % 5 = 0) AS buys"
    )
    training_set = TrainingSet.learn(
        df, "buys", ModelInputs.from_columns(df, ["id", "site"])
    )
    variants = {name: LogisticOptions(features=(name,)) for name in ("id", "site")}
    plan = get_executed_plan(fit_logistic_family(training_set, variants).log_odds(df))
    assert (plan.count("Range ("), plan.count("Join ")) == (1, 1)


def test_roc_auc_shuffles_only_slice_totals_after_sorting_scores(spark):
    plan = get_executed_plan(
        roc_auc(spark.range(99).selectExpr("id / 99 AS score", "id % 2 AS label"))
    )
    assert plan.count("Window [") == plan.count("Exchange rangepartitioning") == 1


def test_approximate_auc_shuffles_only_sketches(spark):
    scored_df = spark.range(99).selectExpr(
        "id % 3 AS model", "id / 99 AS score", "id % 2 AS label"
    )
    assert (
        get_executed_plan(estimate_auc(scored_df)).count("Exchange hashpartitioning")
        == 1
    )
