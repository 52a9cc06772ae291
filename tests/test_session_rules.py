"""Tests for visit, label and feature semantics on a dataset small enough to verify by hand."""

import pytest

from comeback.operators.features import Periods
from comeback.plans.datasets import feature_sets, labelling
from comeback.plans.exploration import reports
from comeback.plans.ingestion import loads
from tests.shops import (
    DAY,
    START_TIME,
    hit,
    product,
    make_return_purchase,
    session,
    write,
)
from tests.support import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    mugs = product("mug", "home", 2, 25_000_000)
    cap = product("cap", "wear", 1, 9_990_000)
    cart_mugs = product("mug", "home", 3)
    gift_mug = product("mug", "gift", 1, 1_005_000)
    sessions = [
        session("A", 1, "20160801", hits=[hit("0", None), hit("3", [cart_mugs]), "2"]),
        make_return_purchase("A", 2, hits=[hit("6", [mugs, cap])]),
        session("B", 1, "20170430", transactions=1, hits=[hit("6", [gift_mug])]),
        session(
            "C", 1, "20170501", bounces=1, hits=[hit("0", [product("pen", "office")])]
        ),
        make_return_purchase("C", 2, transactions=0),
        session("D", 1, "20170630", hits=[]),
        session("E", 1, "20170701", hits=None),
        make_return_purchase("F", 7, hits=[hit("6", [cap, cap])]),
        session("1", 23, "20170101", timeonsite=30, hits=["1"]),
        session("12", 3, "20170102", timeonsite=30, hits=["2"]),
        session("G", 1, "20170801", hits=["10", "9"]),
        session("G", 2, "20170801", newvisits=0, transactions=1),
        session("H", 1, "20170802"),
    ]
    return write(tmp_path_factory.mktemp("rules"), web_sessions=sessions)


def test_zero_transactions_count_as_conversion_but_not_positive_label(spark, shop):
    assert to_tuples(reports.conversion_rate(spark, shop)) == [(10, 5, 0.5)]
    labels = dict(to_tuples(labelling.return_buyer_label(spark, shop)))
    assert {visitor for visitor, label in labels.items() if label} == {"A", "F"}
    assert to_tuples(reports.return_buyer_rate(spark, shop)) == [(10, 2, 0.2, 0.25)]


def test_top_products_are_sorted_and_revenue_rounds_half_up(spark, shop):
    assert to_tuples(reports.top_products(spark, shop)) == [
        ("cap", "wear", 3, 29.97),
        ("mug", "home", 5, 25.0),
        ("mug", "gift", 1, 1.01),
        ("pen", "office", None, None),
    ]


def test_basic_features_keep_visits_with_no_hits_or_identical_features(spark, shop):
    train_rows = [
        ("train", 0, 0, 1),
        ("train", 0, 0, 0),
        ("train", 0, 30, 0),
        ("train", 0, 30, 0),
    ]
    eval_rows = [("eval", 1, 0, 0), ("eval", 0, 0, 0)]
    assert_same_rows(feature_sets.basic_features(spark, shop), train_rows + eval_rows)


def test_session_features_merge_colliding_ids_and_use_numeric_max(spark, shop):
    features_df = feature_sets.session_features(spark, shop)
    assert_same_rows(
        features_df.select(features_df.columns[:4]),
        [
            ("train", "A1", 1, 3),
            ("train", "B1", 0, 6),
            ("train", "123", 0, 2),
            ("eval", "C1", 0, 0),
            ("score", "G-1", 0, 10),
        ],
    )
    collisions = [("123", "1", 23, 2, 1), ("123", "12", 3, 2, 1)]
    assert_same_rows(loads.session_id_collisions(spark, shop), collisions)


def test_periods_are_configurable(spark, shop):
    periods = Periods(
        ("20170101", "20170101"), ("20170102", "20170102"), ("20170802", "20171231")
    )
    split_df = feature_sets.first_visit_split(spark, shop, periods).select(
        "split", "fullvisitorid"
    )
    assert_same_rows(split_df, [("train", "1"), ("eval", "12"), ("score", "H")])


@pytest.mark.parametrize(
    "train",
    [("2016-08-01", "20170430"), ("20170430", "20160801"), ("20160801", "20170501")],
)
def test_rejects_malformed_reversed_and_overlapping_periods(train):
    with pytest.raises(ValueError, match="period"):
        Periods(train=train)


def test_label_horizon_is_start_exclusive_and_end_inclusive(spark, tmp_path):
    delays = {
        "at_once": 0,
        "soon": 1,
        "just_in_time": 30 * DAY,
        "too_late": 30 * DAY + 1,
    }
    sessions = [
        *(session(visitor) for visitor in delays),
        *(
            make_return_purchase(visitor, start=START_TIME + delay)
            for visitor, delay in delays.items()
        ),
        session("decided", start=START_TIME + 1),
        session("undecided", start=START_TIME + 2),
    ]
    labels_df = labelling.label_within_horizon(
        spark, write(tmp_path, web_sessions=sessions)
    )
    assert dict(to_tuples(labels_df.select("fullvisitorid", "label_30d"))) == {
        "at_once": 0,
        "soon": 1,
        "just_in_time": 1,
        "too_late": 0,
        "decided": 0,
        "undecided": None,
    }
